"""Quality, language and token counts on small made-up texts."""

import os
import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentflow.llm import language, packing, quality, tokencount


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ENGLISH = "the house and the garden of this old town were quiet when they came with bread for what is a day".split()
GERMAN = "das haus und der garten von dieser alten stadt waren ruhig als sie mit brot für den tag kamen".split()


def texts(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(8, 60))).capitalize() + "." for _ in range(n)]


def test_language_held_out_accuracy():
    model = language.fit(texts(ENGLISH, 150, 1) + texts(GERMAN, 150, 2), ["en"] * 150 + ["de"] * 150)
    model = pickle.loads(pickle.dumps(model))
    names, scores = model.classify(texts(ENGLISH, 50, 3) + texts(GERMAN, 50, 4))
    assert np.mean([n == w for n, w in zip(names, ["en"] * 50 + ["de"] * 50)]) > 0.95
    assert ((scores > 0) & (scores <= 1)).all()
    assert model.classify([None, "", "12 !?"])[0] == ["und"] * 3


def test_language_without_labels():
    assert language.fit([], []).classify(["text"])[0] == ["und"]


def test_quality_held_out_accuracy():
    good, rng = texts(ENGLISH, 400, 5), random.Random(6)
    # Made-up junk: shouting, and one word over and over.
    junk = [" ".join(w.upper() + "!!" for w in rng.choices(ENGLISH, k=30)) for _ in range(60)]
    junk += [" ".join([rng.choice(ENGLISH).capitalize()] * 40) for _ in range(60)]
    rows = [(t, 1) for t in good] + [(t, 0) for t in junk]
    rng.shuffle(rows)
    model = quality.fit([t for t, _ in rows[:400]], [y for _, y in rows[:400]], {0: 120, 1: 400})
    scores = pickle.loads(pickle.dumps(model)).score([t for t, _ in rows[400:]])
    assert np.mean((scores >= 0.3) == [y == 1 for _, y in rows[400:]]) > 0.95
    assert len(model.score([None, "", "a" * 100_000])) == 3


def test_quality_with_one_label():
    assert quality.fit(["a"], [1], {1: 1}).score(["x", None]).tolist() == [1.0, 1.0]


def test_token_counts_equal_the_library(vocabulary):
    rng = random.Random(7)
    parts = ["a", "b", "'s", "'re", "'r", "'ll", "' ", "'", " ", "  ", "\n", "\t", "12", "!", "é", "漢", "<|endoftext|>",
             "the", " The", " ", "\U000FFFFF", "ing", "\r\n", "\x00"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["word " * 4000, "x" * 3000, ""]
    with open(vocabulary, encoding="utf-8") as f:
        counter = tokencount.TokenCounter(f.read())
    library = Tokenizer.from_file(vocabulary)
    for start in range(0, len(made), 100):
        few = made[start:start + 100]
        assert counter.count(few).tolist() == [len(e.ids) for e in library.encode_batch(few, add_special_tokens=False)]


def test_packing_plan_fills_sequences():
    rng = random.Random(8)
    counts = {}
    for _ in range(3000):
        n = rng.choice([rng.randint(1, 64), 40, 23])
        counts[n] = counts.get(n, 0) + 1
    plan = packing.plan_sequences(counts, 64)
    fill = {}
    for length, n in counts.items():
        own = plan[plan[:, 0] == length]
        for rank in range(n):
            line = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            run, slot = divmod(rank - line[1], line[2])
            fill.setdefault(line[3] + run, []).append((line[4] + slot * length, length))
    for pieces in fill.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    least = -(-sum(k * n for k, n in counts.items()) // 64)
    large = sum(n for k, n in counts.items() if k > 32)
    assert len(fill) <= max(least, large) * 1.02 + 1


def test_packed_pieces_hold_the_library_ids(spark, vocabulary):
    rows = [(1, "some text here"), (2, None), (2, None), (3, "word " * 100), (None, "<|endoftext|> x"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = packing.pack_documents(docs, vocabulary, capacity=32, with_ids=True).collect()
    library = Tokenizer.from_file(vocabulary)
    found = {}
    for r in sorted(packed, key=lambda r: r["piece"]):
        assert len(r["ids"]) == r["length"] <= 32
        if r["doc_id"] != 2:
            found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert found == {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in rows if k != 2}
    assert sum(r["doc_id"] == 2 for r in packed) == 2
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packing_takes_a_million_spaces(spark, vocabulary):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = {r["doc_id"]: r["n"] for r in packing.pack_documents(docs, vocabulary).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert packed == {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_quality_reads_labels_of_documents(spark):
    good, poor = "a calm sentence about rivers and trees", "BUY now!!! $$$ click click"
    docs = spark.createDataFrame([(i, [good, poor][i % 2] + f" {i}") for i in range(60)] + [(60, None), (None, good)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)] + [(99, 1), (None, 1), (41, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs.withColumn("score", F.lit("own")), quality.fit_quality_model(docs, labels)).collect()
    assert len(scored) == 62 and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["predicted"] == 1 - r["doc_id"] % 2 for r in scored if r["doc_id"] is not None and r["doc_id"] < 60)
    assert quality.score_quality(docs.limit(0), quality.fit_quality_model(docs, labels.limit(0))).count() == 0
