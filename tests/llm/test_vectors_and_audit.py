"""Hard negatives, near-duplicate embeddings and the filter audit against brute force."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentflow.llm import filteraudit, hardnegatives, vectordedup

ODD = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.0, 0.0]]
SCHEMA = "vec_id long, embedding array<float>, label int, found string"


def made_up(spark, rows):
    """The rows with a further column that clashes with the operators' own names."""
    return spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)


def clustered(seed, groups=12, members=9, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    vectors = [(c + rng.normal(size=width) * s).astype(np.float32) for c in centres for s in np.linspace(0, 0.5, members)]
    return [v.tolist() for v in vectors]


@pytest.mark.parametrize("scale", [1, 1e6])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hardnegatives, "CANDIDATES", 40)  # several blocks of each kind
    monkeypatch.setattr(hardnegatives, "ANCHORS", 5)
    monkeypatch.setattr(hardnegatives, "FIRST_DEPTH", 2)
    vectors = [[x * scale for x in v] for v in clustered(1)]
    vectors += [vectors[3]] * 8 + [[0.0] * 12]  # ties, and an anchor without a direction
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(500 + i, v, 1) for i, v in enumerate(ODD[:1] + ODD[2:5])] + [(None, vectors[0], 1), (600, vectors[0], None), rows[0]]
    found = hardnegatives.hard_negatives(made_up(spark, rows + odd), F.col("vec_id") % 9 == 0)
    whole = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] for v in vectors], dtype=object)
    expected = []
    for a in range(0, len(rows), 9):
        score = whole @ whole[a]
        order = sorted(range(len(rows)), key=lambda i: (-score[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            near = [i for i in order if i % 3 != a % 3 and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected += [(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(near)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_nothing(spark):
    assert hardnegatives.hard_negatives(made_up(spark, [(1, [1.0], 1)]), F.lit(True)).count() == 0
    assert hardnegatives.hard_negatives(made_up(spark, []), F.col("vec_id") % 2 == 0).count() == 0


def test_search_stops_before_all_rows_are_read():
    rng = np.random.default_rng(5)
    rows = np.floor(256 * rng.normal(size=(4000, 2)))
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                reads.append(len(at))
            return np.asarray(super().__getitem__(at))

    lists = hardnegatives.SortedLists(rows)
    lists.rows = rows.view(Counted)
    (best, _), = lists.best(np.array([256.0, 100.0]), np.ones(4000, bool), [(-np.inf, np.inf)], 5)
    assert best.tolist() == np.argsort(-(rows @ [256.0, 100.0]), kind="stable")[:5].tolist()
    assert sum(reads) < 2000


def components(linked):
    label = np.arange(len(linked))
    while True:
        lower = np.array([min(label[i], *label[row]) if row.any() else label[i] for i, row in enumerate(linked)])
        if (lower == label).all():
            return label
        label = lower


@pytest.mark.parametrize("blocks", [1, 4])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(vectordedup, "BOX_ROWS", 16)
    monkeypatch.setattr(vectordedup, "AT_ONCE", 7)
    vectors = clustered(2)
    vectors += [vectors[5]] * 20 + [[x * 3 for x in vectors[7]], vectors[2][:8]]  # copies, a longer copy, a shorter vector
    rows = [(i, v, None) for i, v in enumerate(vectors)]
    odd = [(500 + i, v, 1) for i, v in enumerate(ODD)]
    out = vectordedup.near_duplicate_vectors(made_up(spark, rows + odd + [(None, vectors[0], 1), rows[0]]), blocks=blocks)
    assert out.columns == ["vec_id", "n_links", "component_id"]
    full = np.array([v + [0.0] * (12 - len(v)) for v in vectors], np.float32).astype(float)
    unit = full / np.linalg.norm(full, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    expected = [(i, int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), components(linked)))]
    assert sorted(map(tuple, out.collect())) == expected + [(r[0], 0, r[0]) for r in odd]
    assert vectordedup.near_duplicate_vectors(made_up(spark, [])).count() == 0


def test_every_pair_in_range_meets_in_one_box():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 3))
    corners = vectordedup.cut_boxes(points[:100], 8)
    point, box, visiting = vectordedup.boxes_in_range(points, corners, 0.2)
    home = dict(zip(point[~visiting].tolist(), box[~visiting].tolist()))
    seen = set(zip(point.tolist(), box.tolist()))
    assert len(home) == 300
    for a, b in itertools.combinations(range(300), 2):
        if ((points[a] - points[b]) ** 2).sum() <= 0.2:
            assert ((a, home[b]) in seen) if home[a] <= home[b] else ((b, home[a]) in seen)


def test_trie_keeps_the_least_key_of_each_text():
    texts = ["", "a", "ab", "abc", "abd", "b", "ab", "a" * 5000, "a" * 5000 + "b", "\U0001f600x", "\U0001f600y", "ab"]
    trie = filteraudit.TextTrie()
    ends = [trie.add(t, k) for k, t in zip([5, 4, 9, 3, 2, 1, 7, 8, 6, 10, 11, None], texts)]
    assert [e.least for e in ends] == [5, 4, 7, 3, 2, 1, 7, 8, 6, 10, 11, 7]


def audited(rows, labels):
    """The audit by its definition, text by text."""
    least = {}
    for key, _, text in rows:
        least[text or ""] = min(least.get(text or "", key), key)
    failing = {}
    for key, part, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": re.search(r"[#$%&*|]", text),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": key > least[text]}
        failing[key] = part or "", {f for f in fails if fails[f]}
    out = {}
    for part, order, step in itertools.product({p for p, _ in failing.values()}, itertools.permutations("ABCDE"), range(5)):
        own = {k: f for k, (p, f) in failing.items() if p == part}
        letter, gone = order[step], {k for k, f in own.items() if f & set(order[:step])}
        removed = {k for k, f in own.items() if letter in f} - gone
        out[part, "".join(order), step + 1] = [
            len(own) - len(gone) - len(removed), len(removed), sum(letter in own[k] for k in gone), sum(f == {letter} for f in own.values()),
            sum(labels.get(k, (0, 0))[0] == 1 for k in removed), sum(labels.get(k, (0, 0))[1] == 1 for k in removed)]
    shapley = {}
    for (part, order, step), row in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    return sorted((*k, *row, shapley[k[0], k[1][k[2] - 1]]) for k, row in out.items())


def test_filter_audit_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(filteraudit, "RANGE_BYTES", 3000)  # prefixes grow
    monkeypatch.setattr(filteraudit, "TRIE_BYTES", 5000)  # copies meet in the second step only
    many = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", "a b", many, many + " #", many.upper(), "x " * 250, many, "x " * 250, many[:-1], "İ " + many] + [many] * 9
    rows = [(i, ["web", None, "", "books"][i % 4], t) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 3: (1, 1), 7: (1, 0), 8: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, source string, text string, failed string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(3, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    out = filteraudit.audit_filters(docs, marks)
    assert out.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, out.collect())) == audited(rows, labels)
    assert filteraudit.audit_filters(docs.limit(0), marks).count() == 0
