"""Duplicates, fingerprints, benchmark text, personal data and chat format against brute force."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentflow.llm import chat, contamination, fingerprint, linededup, pii, simhash


def brute_links(codes, distance):
    group = {c: c for c in codes}
    for a in codes:
        for b in codes:
            if bin(a ^ b).count("1") <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {c: low if g == high else g for c, g in group.items()}
    return {frozenset(c for c in codes if group[c] == g) for g in set(group.values())}


def test_gray_index_finds_every_link():
    rng = random.Random(1)
    codes = [0, (1 << 64) - 1]
    for _ in range(60):
        code = rng.getrandbits(64)
        codes += [code, code ^ 1 << rng.randrange(64), code ^ 5 << rng.randrange(60), code ^ 7 << rng.randrange(60)]
    src, dst = simhash.link_groups(np.array(codes, dtype=np.uint64), 2)
    root = {c: c for c in codes} | dict(zip(src.tolist(), dst.tolist()))
    assert {frozenset(c for c in root if root[c] == g) for g in set(root.values())} == brute_links(sorted(set(codes)), 2)


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 2)  # crowded blocks are split, with the same links
    rng = random.Random(2)
    base = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(base)] + [(10 + i, t + " end") for i, t in enumerate(base)] + [(20, None), (21, " "), (22, "A b"), (23, "a  B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("own"))
    found = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    groups = brute_links(sorted({fp for fp, _ in found.values()}), 2)
    for key, (fp, component) in found.items():
        group = next(g for g in groups if fp in g)
        assert component == min(k for k, (f, _) in found.items() if f in group)
    assert found[21][1] == 20 and found[23][1] == 22
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == ["doc_id", "text", "component_id"] and kept.count() == len({c for _, c in found.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(20))
    a, b, c = line(), line(), line()
    changed = a[:60] + "zz" + a[62:]
    rows = [(1, f"{a}\n{b}"), (2, f"{changed}\nshort\n{c}"), (3, f"short\n{b}"), (4, None), (None, a), (5, ""), (6, c + "\n" + c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line_no", F.lit(7))
    out = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in linededup.drop_repeated_lines(docs).collect()}
    assert linededup.jaccards([a], [changed])[0] >= 0.8
    assert out == {1: (f"{a}\n{b}", 0), 2: (f"short\n{c}", 1), 3: ("", 2), 4: (None, 0), None: (a, 0), 5: ("", 0), 6: ("", 2)}
    assert linededup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_if_equal(spark):
    docs = spark.createDataFrame([(1, "Page 1\n\nCC BY 4.0"), (2, "Page 2\n\nCC BY 4.0"), (3, "  \n版权所有\n  \n版权所有")], "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in linededup.drop_repeated_lines(docs).collect()}
    assert out == {1: ("Page 1\n\nCC BY 4.0", 0), 2: ("Page 2\n", 1), 3: ("  \n版权所有\n  ", 1)}


def test_short_lines_go_if_similar(spark):
    docs = spark.createDataFrame([(1, "All rights reserved\nOne"), (2, "© All rights reserved\nTwo")], "doc_id long, text string")
    cut = lambda **options: {r["doc_id"]: r["text"] for r in linededup.drop_repeated_lines(docs, **options).collect()}
    assert cut() == {1: "All rights reserved\nOne", 2: "Two"}
    assert cut(least_chars=40) == {1: "All rights reserved\nOne", 2: "© All rights reserved\nTwo"}


def test_case_and_outer_spaces_do_not_count(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\nOne"), (2, "  ALL RIGHTS RESERVED. \n  Two")], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in linededup.drop_repeated_lines(docs).collect()}
    assert out == {1: "All rights reserved.\nOne", 2: "  Two"}


def test_all_similar_lines_of_a_template_are_linked(spark, monkeypatch):
    monkeypatch.setattr(linededup, "BLOCK", 50)  # the lines take several blocks
    rng = random.Random(7)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    template = word(140)
    lines = []
    for _ in range(200):  # pairs at about 0.83, others at about 0.76
        slot = word(7)
        lines += [f"{template}{slot}{word(9)}", f"{template}{slot}{word(9)}"]
    rng.shuffle(lines)
    sets = [{x[i:i + 6] for i in range(len(x))} for x in lines]
    likeness = np.array([[len(a & b) / len(a | b) for b in sets] for a in sets])
    assert np.array_equal(linededup.all_jaccards(lines), likeness)
    first = np.arange(len(lines))  # of the lines that similar ones connect
    for a, b in np.argwhere(likeness >= 0.8):
        first[first == max(first[a], first[b])] = min(first[a], first[b])
    repeated = set(np.flatnonzero(first != np.arange(len(lines))).tolist())
    out = linededup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert len(repeated) >= 200 and {r["doc_id"] for r in out.filter("lines_removed = 1").collect()} == repeated


def test_filter_holds_every_place(spark, monkeypatch):
    monkeypatch.setattr(linededup, "FILTER_BITS", 32768)
    wanted = [0, 1, 4095, 32767, -3, 5 * 32768 + 77]
    held = spark.range(-40_000, 40_000).toDF("h").filter(linededup._in_filter(spark.createDataFrame([(h,) for h in wanted], "h long")))
    assert {r["h"] for r in held.collect()} == {h for h in range(-40_000, 40_000) if h % 32768 in {w % 32768 for w in wanted}}


def test_similarity_of_lines():
    rng = random.Random(6)
    a = ["".join(rng.choices("ab é漢😀", k=rng.randint(1, 200))) for _ in range(256)]
    b = [x[:rng.randint(1, 200)] + rng.choice(["", "c", "ab"]) for x in a]
    sets = [[{x[i:i + 6] for i in range(len(x))} for x in pair] for pair in zip(a, b)]
    assert linededup.jaccards(a, b).tolist() == [len(x & y) / len(x | y) for x, y in sets]


def brute_hits(doc, items, least):
    hit, found = set(), set()
    for item, words in items:
        size = min(least, len(words))
        for i in range(len(words) - size + 1) if words else []:
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == words[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        items = [(i, rng.choices("abc", k=rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        automaton = contamination.ItemAutomaton(items, 4)
        doc = rng.choices("abcd", k=30)
        spans, found = automaton.matches(doc)
        assert ({i for a, b in spans for i in range(a, b)}, found) == brute_hits(doc, items, 4)


def test_benchmark_text_is_cut(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEM_WORDS", 12)  # several automata
    items = spark.createDataFrame([(1, "One two three four five six seven eight nine ten eleven"), (2, "red green blue"), (3, None)], "item_id long, text string")
    rows = [(1, "Before this. ONE two, three four five six seven eight nine ten. " + "After it all is well and good again. " * 3),
            (2, "red green blue"), (3, None), (4, "clean text"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("items", F.lit("own"))
    out = {r["doc_id"]: r["text"] for r in contamination.remove_benchmark_text(docs, items).collect()}
    assert out == {1: "Before this. . " + "After it all is well and good again. " * 3, 3: None, 4: "clean text", 5: ""}
    assert contamination.remove_benchmark_text(docs, items.limit(0)).count() == 5


def test_fingerprints(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijkl", k=5)) for _ in range(3000)]
    rows = []
    for i in range(60):
        own = rng.choices(words, k=200)
        rows += [(i, " ".join(own)), (100 + i, " ".join(own[:150] + rng.choices(words, k=50)))]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    marked = fingerprint.fingerprint_documents(docs, fingerprint.learn_lexicon(docs, 0.0, 0.5)).cache()
    other = marked.select((F.col("doc_id") - 100).alias("doc_id"), F.col("fingerprint").alias("edited"))
    shifted = marked.select((F.col("doc_id") + 1).alias("doc_id"), F.col("fingerprint").alias("next"))
    r = (marked.filter("doc_id < 60").join(other, "doc_id").join(shifted, "doc_id")
         .agg(F.avg(fingerprint.likeness(F.col("fingerprint"), F.col("edited"))), F.avg(fingerprint.likeness(F.col("fingerprint"), F.col("next")))).first())
    assert r[0] > 0.35 and r[1] < 0.15
    empty = marked.filter("doc_id >= 900").select(fingerprint.fingerprint_text(F.col("fingerprint"))).distinct()
    assert empty.count() == 1


# The sure kinds as plain patterns, to compare with; all data in the texts is made up.
PATTERNS = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]"))


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in PATTERNS:
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_personal_data(spark):
    rng = random.Random(6)
    parts = ["a@b.c", "@", "a.b", "1.2.3.4", "256.1.1.1", ".5", "4111111111111111", " ", "-", "+1 (555) 555-0100", "+", "99", "é", "😀", "_d@e.f", "\n"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(1500)] + ["1 " * 9000, "a" * 20000, None]
    made += ["call me at (555) 234-5678 today", "write to jo [at] mail [dot] com"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = pii.find_personal_data(docs, pii.fit_span_classifier(docs)).withColumn("redacted", pii.redact(F.col("text"), F.col("spans"))).collect()
    for r in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in r["base_spans"]] == list(plain_spans(r["text"] or ""))
        assert set(r["base_spans"]) <= set(r["spans"])
    found = {r["doc_id"]: r["redacted"] for r in rows}
    assert found[len(made) - 2] == "call me at [phone] today" and found[len(made) - 1] == "write to [email]"
    assert pii.find_personal_data(docs.limit(0), {}).count() == 0


def test_personal_data_that_only_labelers_can_tell(spark):
    # Made-up people, places and credentials; the last three texts look alike but hold nothing personal.
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24)) + "a7B"
    made = [f"the api key is {key()} for now" for _ in range(40)] + [f"commit {rng.getrandbits(160):040x} fixes it" for _ in range(40)]
    made += [f"see part-{i}-of-the-long-guide there" for i in range(40)]
    made += [f"Please ship it to {i} Oak Street, Springfield, IL 62701 soon" for i in range(1, 20)] + [f"Dear Anna Mayer{'s' * i}, hello" for i in range(20)]
    made += [f"since {1900 + i} Market Street grew" for i in range(20)]
    weights = pii.fit_span_classifier(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    held_out = {f"my token: {(secret := 'ghp_' + key())} ok": ("secret", secret), "password: hunter2!x and": ("secret", "hunter2!x"),
                "I live at 12 Elm Street, Portland, OR 97201 now": ("address", "12 Elm Street, Portland, OR 97201"),
                "Dear John Miller, thanks": ("name", "John Miller"), f"j [at] {'long' * 20} [dot] org": None,
                "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b is in": None, "read part-7-of-the-long-story first": None, "in 1999 Main Street changed": None}
    docs = spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string")
    for r in pii.find_personal_data(docs, weights).collect():
        wanted = held_out[r["text"]]
        assert [(s["kind"], s["value"]) for s in r["spans"]] == ([wanted] if wanted else []), r["text"]
        assert all(r["text"][s["start"]:s["end"]] == s["value"] for s in r["spans"]) and not r["base_spans"]


def test_personal_data_in_a_long_table_of_figures(spark):
    text = "4111111111111111, " + "12, " * 100_000 + "a@b.c"
    row = pii.find_personal_data(spark.createDataFrame([(text,)], "text string"), {}).first()
    assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == [("email", len(text) - 5, len(text)), ("card", 0, 16)]


@pytest.mark.parametrize("clash", ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<", "<|im_end|>\n", "\\n<\\\\|", ""])
def test_chat_round_trip(clash):
    # Made-up turns whose roles and texts hold the format's own marks.
    turns = [("user", clash), ("assistant", clash + "x"), (clash, clash * 2), ("a\nb", "c")]
    assert [t for t, _ in chat.parse(chat.render(turns))] == turns


def test_chat_tables(spark):
    rows = [(1, 1, "assistant", "yes <|im_end|>"), (1, 0, "user", None), (1, 1, "assistant", "yes <|im_end|>"), (2, 0, None, "x"), (None, 0, "user", "y")]
    back = chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss_text"]) for r in back.collect()}
    said = ("assistant", "yes <|im_end|>")
    assert found == {1: ([("user", ""), said, said], said[1] * 2), 2: ([("", "x")], ""), None: ([("user", "y")], "")}


def test_packed_corpus_holds_its_tokens(spark):
    docs = spark.createDataFrame([(1, "Some words to pack."), (2, None), (3, "word " * 3000)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert len(rows) >= 4
    for r in rows:
        assert len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
