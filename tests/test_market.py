"""Salary estimates, missing skill words, employers, roles, places and search."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from talentflow.operators import employers, places, roles, salaries, terms
from talentflow.operators.marts import Marts, current_postings
from talentflow.sources.search_index import SearchIndex


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.1", "raw_postings.parquet")).persist()


@pytest.fixture(scope="module")
def small(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "raw_postings.parquet"))


def skills_of(row):
    return {s.strip().lower() for s in row["extracted_skills"] or [] if s and s.strip()}


def estimates(raw):
    return {r[0]: r[1] for r in salaries.salary_estimates(current_postings(raw)).collect()}


def test_hidden_salaries_are_estimated_about_as_well_as_by_country(spark, raw):
    truth = {r["source_id"]: (r["country"], float(r["salary_midpoint"])) for r in current_postings(raw).filter("salary_midpoint > 0").collect()}
    hidden = F.pmod(F.xxhash64("source_id"), F.lit(10)) == 3
    bounds = [F.when(~hidden, F.col(c)).alias(c) for c in ("salary_min", "salary_max")]
    found = estimates(raw.select(*[c for c in raw.columns if not c.startswith("salary_")], *bounds))
    off = [k for k in truth if k in found]
    usual = {}
    for k, (country, mid) in truth.items():
        if k not in found:
            usual.setdefault(country, []).append(mid)
    error = lambda guess: np.median([abs(guess(k) - truth[k][1]) / truth[k][1] for k in off])
    assert len(off) > 500 and error(found.get) <= 1.15 * error(lambda k: np.median(usual[truth[k][0]]))


def test_without_common_skills_the_country_decides(spark):
    schema = "source_id string, country string, skills array<string>, midpoint double"
    disclosed = spark.createDataFrame([("a", "UK", ["sql"], 10.0), ("b", "UK", ["git"], 30.0), ("c", "US", [], 50.0)], schema)
    wanted = spark.createDataFrame([("d", "UK", ["sql"], None), ("e", "US", None, None)], schema)
    assert {r["source_id"]: r["estimate"] for r in salaries.estimate(disclosed, wanted).collect()} == {"d": 20.0, "e": 50.0}


def test_estimates_follow_the_pay_of_a_skill(spark, raw, workdir):
    mentions = Counter(s for r in current_postings(raw).select("extracted_skills").collect() for s in skills_of(r))
    top = mentions.most_common(1)[0][0]
    has = F.exists(F.coalesce("extracted_skills", F.array().cast("array<string>")), lambda s: F.lower(F.trim(s)) == top)
    doubled = raw.select(*[(F.col(c) * F.when(has, 2).otherwise(1)).cast("decimal(12,2)").alias(c) if c.startswith("salary_") else c for c in raw.columns])
    before, after = estimates(raw), estimates(doubled)
    own = {r["source_id"] for r in current_postings(raw).select("source_id", "extracted_skills").collect() if top in skills_of(r)}
    ratio = lambda inside: np.median([after[k] / before[k] for k in before if (k in own) == inside])
    assert ratio(True) >= 1.5 and ratio(False) <= 1.2
    errors = os.path.join(workdir, "errors")
    salaries.salary_estimates(current_postings(raw), errors)
    report = spark.read.parquet(errors).first()
    assert report["postings"] > 500 and report["median_error"] <= 1.15 * report["country_median_error"]


def test_estimates_without_or_with_few_salaries(small):
    none = small.withColumn("salary_min", F.lit(None).cast("decimal(12,2)"))
    assert set(estimates(none).values()) == {None} and not estimates(small.limit(0))
    one = small.withColumn("salary_min", F.when(F.col("id") == small.agg(F.max("id")).first()[0], 10).cast("decimal(12,2)"))
    one = one.withColumn("salary_max", F.when(F.col("salary_min").isNotNull(), 20).cast("decimal(12,2)"))
    assert set(estimates(one).values()) == {15.0}


def test_skill_words_that_the_taxonomy_lacks(spark, data_root, raw):
    postings = current_postings(raw)
    found = {r["word"]: r for r in terms.taxonomy_gap_terms(postings).collect()}
    assert "python" not in found and "k8s" not in found and sorted(r["rank"] for r in found.values()) == list(range(1, len(found) + 1))
    words = Counter(w for (d,) in postings.select("description").collect() for w in set(re.findall(r"(?:[^\W_]|[+#])+", (d or "").lower())))
    assert all(r["postings"] == words[w] >= 10 for w, r in found.items())
    custom = [r[0] for r in spark.read.parquet(os.path.join(data_root, "sf0.1", "custom_skills.parquet")).select("skill").collect()]
    wanted = [s for s in custom if s in words and words[s] >= 0.005 * postings.count()]
    assert len(wanted) > 8 and sum(found[s]["rank"] <= 100 for s in wanted) >= 0.8 * len(wanted)
    assert terms.taxonomy_gap_terms(postings.limit(0)).count() == 0


def test_employer_keys(spark):
    # Made-up names.
    names = {"blueview  ltd": "blueview", "blueview plc": "blueview", "blueview labs": "blueview labs", "café & co. gmbh": "cafe and co",
             "ltd": "ltd", "ltd ltd": "ltd", "a plc limited": "a", "!!!": "!!!", "łódź-data": "łodz data", "limitedness inc": "limitedness", "data limited uk": "data limited uk"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in df.select("name", employers.employer_key(F.col("name"))).collect()} == names


def test_employers_share_their_postings(small):
    marts = Marts.from_staging(small)
    rows = employers.resolve_employers(marts).collect()
    assert len(rows) == marts.dim_company.count()
    each = {r["employer_key"]: (r["employer_name"], r["employer_postings"]) for r in rows}
    assert sum(n for _, n in each.values()) == marts.fct_postings.filter("company_sk IS NOT NULL").count()
    assert all(each[r["employer_key"]] == (r["employer_name"], r["employer_postings"]) for r in rows)
    counts = Counter(r[0] for r in marts.fct_postings.select("company_sk").collect())
    for key, (name, _) in each.items():
        assert name == min((r for r in rows if r["employer_key"] == key), key=lambda r: (-counts[r["company_sk"]], r["company_name"]))["company_name"]


def test_roles_are_close_to_the_best_of_ten_searches(spark, small, workdir):
    postings = {r["source_id"]: skills_of(r) for r in current_postings(small).collect()}
    postings = {k: v for k, v in postings.items() if v}
    found = {r["source_id"]: r for r in roles.role_archetypes(current_postings(small), profiles_path=os.path.join(workdir, "profiles")).collect()}
    assert found.keys() == postings.keys()
    names, keys = sorted(set().union(*postings.values())), sorted(postings)
    points = np.array([[n in postings[k] for n in names] for k in keys], float)
    cost = lambda label: sum(((points[label == c] - points[label == c].mean(axis=0)) ** 2).sum() for c in set(label.tolist()))
    best = np.inf
    for seed in range(10):
        centres = points[np.random.default_rng(seed).choice(len(points), 8, replace=False)]
        for _ in range(40):
            label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[label == c].mean(axis=0) if (label == c).any() else centres[c] for c in range(8)])
        best = min(best, cost(label))
    assert cost(np.array([found[k]["role"] for k in keys])) <= 1.05 * best
    sizes = Counter(r["role"] for r in found.values())
    assert [sizes[i + 1] for i in range(8)] == sorted(sizes.values(), reverse=True)
    same = {}
    assert all(same.setdefault(frozenset(postings[k]), r["role"]) == r["role"] for k, r in found.items())
    for role in sizes:
        skills = Counter(s for k, r in found.items() if r["role"] == role for s in postings[k])
        assert next(r for r in found.values() if r["role"] == role)["role_skills"] == sorted(skills, key=lambda s: (-skills[s], s))[:5]
    assert {r["role"]: r["postings"] for r in spark.read.parquet(os.path.join(workdir, "profiles")).collect()} == sizes


def test_few_skill_sets_are_roles_of_their_own(small):
    few = current_postings(small).withColumn("extracted_skills", F.split(F.when(F.length("title") % 3 == 0, "a,b").when(F.length("title") % 3 == 1, "B ,a"), ","))
    assert {(r["role"], tuple(r["role_skills"])) for r in roles.role_archetypes(few).collect()} == {(1, ("a", "b"))}
    assert roles.role_archetypes(few.limit(0)).count() == 0


def test_each_place_level_equals_its_own_count(small):
    postings, expected = current_postings(small).collect(), {}
    for r in postings:
        for level, kept in (("city", 3), ("state", 2), ("country", 1), ("total", 0)):
            place = tuple(r[c] if i < kept else None for i, c in enumerate(("country", "state", "city")))
            n, firms, skills = expected.setdefault((level, *place), ([], set(), Counter()))
            n.append(1)
            firms |= {r["company_sk"]} - {None}
            skills.update(skills_of(r))
    found = places.demand_by_place_level(current_postings(small)).collect()
    assert len(found) == len(expected)
    for r in found:
        n, firms, skills = expected[r["level"], r["country"], r["state"], r["city"]]
        assert (r["postings"], r["employers"]) == (len(n), len(firms)) and r["top_skills"] == sorted(skills, key=lambda s: (-skills[s], s))[:5]
    assert places.demand_by_place_level(current_postings(small).limit(0)).count() == 0


def test_search_ranks_as_a_plain_scoring(spark, small, workdir):
    index = SearchIndex(workdir)
    index.build(current_postings(small))
    cut = lambda text: [w.lower() for w in re.findall(r"(?:[^\W_]|[+#])+", text)]
    texts = {r["source_id"]: Counter(cut(f"{r['title']} {r['description'] or ''}")) for r in current_postings(small).collect()}
    mean = sum(t.total() for t in texts.values()) / len(texts)
    holds = Counter(w for t in texts.values() for w in t)
    phrases = ["Data Engineer", "data engineer", "kafka streaming, python python", "no-such-word", "", None, "excel"]
    expected = []
    for phrase in {p.lower() for p in phrases if p is not None}:
        words, scored = set(cut(phrase)), []
        for key, t in texts.items():
            parts = [math.log(1 + (len(texts) - holds[w] + 0.5) / (holds[w] + 0.5)) * 2.2 * t[w] / (t[w] + 0.3 + 0.9 * t.total() / mean) for w in words if t[w]]
            if parts:
                scored.append((-round(sum(parts), 9), key))
        expected += [(phrase, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:10])]
    found = index.search(spark, spark.createDataFrame([(p,) for p in phrases], "phrase string")).collect()
    assert sorted((r["phrase"], r["rank"], r["source_id"]) for r in found) == sorted(e[:3] for e in expected)
    assert sorted(r["score"] for r in found) == pytest.approx(sorted(e[3] for e in expected), abs=2e-9)


def test_search_index_is_written_where_its_postings_are(spark, workdir):
    # Made-up postings; the last one has no word at all.
    rows = [("1", "Data Engineer", "data and more data"), ("2", "Baker", None), ("3", "-", "...")]
    plans, write = [], DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (plans.append(self._df._jdf.queryExecution().optimizedPlan().toString()), write(self, *a, **k))[1])
        SearchIndex(workdir).build(spark.createDataFrame(rows, "source_id string, title string, description string"))
    assert not re.findall("Repartition|Rebalance|Sort |Aggregate", plans[0])
    entries = {(r["source_id"], r["word"]): (r["length"], r["n"]) for r in spark.read.parquet(os.path.join(workdir, "entries")).collect()}
    assert entries == {("1", "data"): (6, 3), ("1", "engineer"): (6, 1), ("1", "and"): (6, 1), ("1", "more"): (6, 1), ("2", "baker"): (1, 1)}
    assert spark.read.parquet(os.path.join(workdir, "totals")).first()[:] == (3, 7 / 3)
