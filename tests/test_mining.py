"""Itemsets, rules and duplicate detection against brute force."""

import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from talentflow.operators import duplicates as D
from talentflow.plans import mining
from talentflow.plans.modelling import marts_of


def skill_sets(spark, folder):
    m = marts_of(spark, folder)
    return [set(s["skill_name"] for s in r["skills"]) for r in m.skill_lists.collect()]


def test_three_skill_stacks_and_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sets = skill_sets(spark, folder)
    n = len(sets)
    count = Counter()
    for s in sets:
        for k in (1, 2, 3):
            for c in itertools.combinations(sorted(s), k):
                count[c] += 1
    floor = max(1, 0.01 * n)
    want = {c: v for c, v in count.items() if len(c) == 3 and v >= floor}
    got = {(r[0], r[1], r[2]): r[3] for r in mining.three_skill_stacks(spark, folder).collect()}
    assert got == want
    rules = {}
    for items, v in count.items():
        if len(items) < 2 or v < floor:
            continue
        for cons in items:
            ante = tuple(x for x in items if x != cons)
            conf = v / count[ante]
            if conf >= 0.3:
                rules[(ante, cons)] = (v, round(conf, 9), round(conf / (count[(cons,)] / n), 9))
    got_rules = {(tuple(r[0]), r[1]): (r[2], round(r[3], 9), round(r[4], 9))
                 for r in mining.skill_association_rules(spark, folder).collect()}
    assert got_rules == rules


def test_cross_board_duplicates(spark):
    # Made-up postings for the test.
    rows = [("1", "Data  Engineer", "c1", "l1", "2026-01-01 00:00:00"),
            ("2", "data engineer", "c1", "l1", "2026-01-02 00:00:00"),
            ("3", "Data Engineer ", "c1", "l2", "2026-01-03 00:00:00"),
            ("4", "data engineer", None, "l1", "2026-01-04 00:00:00"),
            ("5", "   ", "c1", "l1", "2026-01-05 00:00:00")]
    df = spark.createDataFrame(rows, "source_id string, title string, company_sk string, location_sk string, "
                                     "loaded_at string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    got = {r["source_id"]: (r["group_key"], r["group_size"], r["keep"]) for r in D.cross_board_duplicates(df).collect()}
    assert got == {"1": ("1", 2, False), "2": ("1", 2, True)}


def test_clusters_follow_chains(spark):
    # A chain: 1-2 share a title, 2-3 share a long description, 3-4 share a title.
    long_a, long_b = "a " * 150, "b " * 150
    rows = [("1", "t1", "c", "x"), ("2", "t1", "c", long_a), ("3", "t2", "c", long_a), ("4", "t2", "c", "y"),
            ("5", "t9", "c", "z"), ("6", "t8", None, long_b), ("7", "t7", None, long_b)]
    df = spark.createDataFrame(rows, "source_id string, title string, company_sk string, description string")
    got = {r[0]: (r[1], r[2]) for r in D.duplicate_posting_clusters(df).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4), "6": ("6", 2), "7": ("6", 2)}


def test_finished_components_take_no_part_in_later_rounds(spark, monkeypatch):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(200)]
    pairs = [(i, i + 1) for i in range(1000, 7000, 2)]
    tangle = [(rng.randrange(8000, 8300), rng.randrange(8000, 8300)) for _ in range(200)]
    edges = [rng.choice([(a, b), (b, a)]) for a, b in chain + pairs + tangle]
    least = {v: v for e in edges for v in e}
    while any(least[a] != least[b] for a, b in edges):
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    df, stored = spark.createDataFrame(edges, "src long, dst long"), []
    store = type(df).checkpoint

    def counted(self, *args):
        out = store(self, *args)
        stored.append(out.count())
        return out

    monkeypatch.setattr(type(df), "checkpoint", counted)
    assert {r["v"]: r["label"] for r in D.connected_components(df).collect()} == least
    assert sum(stored) < 4 * len(least)


def test_near_duplicates(spark):
    # Made-up descriptions: b is a with one word changed, c is a copy of a,
    # d is unrelated.
    base = " ".join(f"word{i}" for i in range(60))
    near = base.replace("word30", "changed")
    rows = [("a", base), ("b", near), ("c", base), ("d", " ".join(f"other{i}" for i in range(60))), ("e", "too short")]
    df = spark.createDataFrame(rows, "source_id string, description string")
    got = {(r[0], r[1]): r[2] for r in D.near_duplicate_descriptions(df).collect()}
    sa = {" ".join(base.split()[i:i + 5]) for i in range(56)}
    sb = {" ".join(near.split()[i:i + 5]) for i in range(56)}
    j = len(sa & sb) / len(sa | sb)
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got[("a", "c")] == 1.0 and abs(got[("a", "b")] - j) < 1e-9


def test_near_duplicates_never_send_shingles_through_the_driver(spark, workdir):
    # Made-up descriptions, each with a near copy.
    texts = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(20)]
    rows = [(f"{side}{i:02d}", t.replace("x30", "x99") if side == "b" else t) for i, t in enumerate(texts) for side in "ab"]
    spark.createDataFrame(rows, "source_id string, description string").write.parquet(f"{workdir}/postings")
    plans = []
    write = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (plans.append(self._df), write(self, *a, **k))[1])
        found = D.near_duplicate_descriptions(spark.read.parquet(f"{workdir}/postings"))
    assert {(r[0], r[1]) for r in found.collect()} == {(f"a{i:02d}", f"b{i:02d}") for i in range(20)}
    for frame in (*plans, found):
        plan = frame._jdf.queryExecution().sparkPlan().toString()
        assert not re.findall(r"BroadcastHashJoin \[(?:bucket|k[ab]#\d+\], \[k[ab]).*", plan)
