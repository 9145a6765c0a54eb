"""Duplicate postings: same job under different ids, chains of duplicates, and
near-identical descriptions.

Groups are formed by aggregation and joined back (a hot group is reduced
map-side and split by adaptive skew handling), never by pairing all members.
Connected components merge linked members round by round, over star edges (each
member linked to its group's least id). Near-duplicates use
MinHash signatures with banded locality-sensitive hashing; candidate pairs
are confirmed with the exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.text import WHITESPACE_CLASS, collapse_ws
from talentflow.session import scratch_path, shared_dir


def title_norm(col: Column) -> Column:
    """Lower-cased, white-space runs made one space, trimmed."""
    return collapse_ws(F.lower(col))


def cross_board_duplicates(postings: DataFrame) -> DataFrame:
    """Postings sharing (normalised title, company, location) with another."""
    p = (postings.select("source_id", "company_sk", "location_sk", "loaded_at",
                         title_norm(F.col("title")).alias("title_norm"))
         .filter(F.col("company_sk").isNotNull() & (F.col("title_norm") != "")))
    key = ["title_norm", "company_sk", "location_sk"]
    groups = (p.groupBy(*key)
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("source_id").alias("group_key"),
                   F.max_by("source_id", F.struct("loaded_at", "source_id")).alias("keeper"))
              .filter(F.col("group_size") >= 2))
    return (p.join(groups, key)
            .select("source_id", "title_norm", "company_sk", "location_sk", "group_key", "group_size",
                    (F.col("source_id") == F.col("keeper")).alias("keep")))


def _star_edges(members: DataFrame, key: list[str]) -> DataFrame:
    """Edges (src, dst) from every member of a group of 2+ to the group's least id."""
    groups = (members.groupBy(*key).agg(F.min("source_id").alias("root"), F.count(F.lit(1)).alias("n"))
              .filter("n >= 2"))
    return (members.join(groups, key).filter(F.col("source_id") != F.col("root"))
            .select(F.col("source_id").alias("src"), F.col("root").alias("dst")))


#: Rounds of the search for components that prefer the least vertex; later ones go by hash.
ORDERED_ROUNDS = 2


def _merge_near(edges: DataFrame, seed: int | None) -> tuple[DataFrame, DataFrame]:
    """(v, near): a vertex of its component that stands for each vertex, and the edges left between those.

    It is the first neighbour's first neighbour, by value or, with a ``seed``,
    by hash. A vertex counts as its own neighbour.
    """
    place = lambda c: F.col(c) if seed is None else F.xxhash64(F.lit(seed), c)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    first = (both.groupBy(F.col("src").alias("v")).agg(F.min_by("dst", place("dst")).alias("near"))
             .select("v", F.when(place("near") < place("v"), F.col("near")).otherwise(F.col("v")).alias("near")))
    near = (first.join(first.select(F.col("v").alias("near"), F.col("near").alias("next")), "near")
            .select("v", F.col("next").alias("near")).checkpoint())
    left = (edges.join(near.select(F.col("v").alias("src"), F.col("near").alias("a")), "src")
            .join(near.select(F.col("v").alias("dst"), F.col("near").alias("b")), "dst").filter("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct().checkpoint())
    return near, left


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected edge list (src, dst) with the least
    vertex of its component.

    Each round merges vertices with a near one and goes on with the edges
    between merged ones, until none is left. Finished components take no part
    in later rounds. The first rounds prefer the least vertex, which finishes
    stars; the others use a new random order each, which also leaves only a
    part of long chains. So all rounds together handle a few times the rows of
    the first, however many there are.
    """
    shared_dir(edges.sparkSession)
    left, merged = edges.select("src", "dst").checkpoint(), []
    while not merged or not left.isEmpty():
        near, left = _merge_near(left, None if len(merged) < ORDERED_ROUNDS else len(merged))
        merged.append(near)
    labels = merged.pop()
    while merged:
        if len(merged) == ORDERED_ROUNDS:  # merged by hash, so any vertex may stand for the component
            labels = labels.checkpoint()
            labels = labels.join(labels.groupBy("near").agg(F.min("v").alias("least")), "near").select("v", F.col("least").alias("near"))
        labels = (merged.pop().join(labels.select(F.col("v").alias("near"), F.col("near").alias("last")), "near", "left")
                  .select("v", F.coalesce("last", "near").alias("near")))
    return labels.withColumnRenamed("near", "label").checkpoint()


def duplicate_posting_clusters(postings: DataFrame, min_description: int = 200) -> DataFrame:
    """Clusters of postings linked by (normalised title, company) or by an
    identical description of at least ``min_description`` characters."""
    shared_dir(postings.sparkSession)
    # The link keys of every posting, computed once: both key kinds read them.
    keys = postings.select("source_id", title_norm(F.col("title")).alias("t"), "company_sk",
                           collapse_ws(F.col("description")).alias("d")).checkpoint()
    by_title = keys.select("source_id", "t", "company_sk").filter(F.col("company_sk").isNotNull() & (F.col("t") != ""))
    by_desc = (keys.select("source_id", "d").filter(F.length("d") >= min_description)
               .select("source_id", F.sha2("d", 256).alias("d_hash"), "d"))
    edges = _star_edges(by_title, ["t", "company_sk"]).unionByName(_star_edges(by_desc, ["d_hash", "d"]))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("source_id"), F.col("label").alias("cluster_id"), "cluster_size"))


def description_words(description: Column) -> Column:
    """Lower-cased words of a description; none for a null one."""
    return F.filter(F.split(F.lower(F.coalesce(description, F.lit(""))), f"{WHITESPACE_CLASS}+"), lambda w: w != "")


def shingle_set(words: Column, k: int = 5) -> Column:
    """Hashed set of the runs of k consecutive words; there must be k at least."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - k),
                                        lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, k), " "))))


# Multipliers and offsets of the multiply-shift hash family behind the MinHash
# signature, drawn once from a fixed seed so that signatures are reproducible.
_RNG = np.random.default_rng(20240611)
_MULT = _RNG.integers(1, 2**32, size=1024, dtype=np.uint32) | np.uint32(1)
_ADD = _RNG.integers(0, 2**32, size=1024, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted different hashes of the runs of k consecutive words, given by their hashes."""
    x = np.asarray(words, np.int64).view(np.uint64)
    n = len(x) - k + 1
    hashed = x[:n].copy()
    for i in range(1, k):
        hashed = (hashed ^ hashed >> np.uint64(31)) * _MIX + x[i:n + i]
    return np.unique((hashed ^ hashed >> np.uint64(31)) * _MIX)


def _buckets(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket per band: a hash of the least values that its ``rows`` hash functions give."""
    n = bands * rows
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = (short[None, :] * _MULT[:n, None] + _ADD[:n, None]).min(axis=1).astype(np.uint64).reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in least.T:
        key = (key ^ column) * _MIX
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def sketch(words: Column, k: int, bands: int, rows: int) -> Column:
    """(set_key, buckets) of the shingle set of a text, given by the hashes of its words.

    Both are null if the text has fewer than k words. Equal sets have equal keys. For each of ``bands * rows`` multiply-shift hash
    functions the least hashed shingle is taken; each ``rows`` of them give a bucket.
    """
    if bands * rows > len(_MULT):
        raise ValueError(f"at most {len(_MULT)} hash functions")

    @F.pandas_udf("set_key binary, buckets array<bigint>")
    def sketched(col: pd.Series) -> pd.DataFrame:
        keys, buckets = [], []
        for hashes in col:
            hashed = _shingle_hashes(hashes, k) if len(hashes) >= k else None
            keys.append(None if hashed is None else hashlib.blake2b(hashed.tobytes(), digest_size=16).digest())
            buckets.append(None if hashed is None else _buckets(hashed, bands, rows))
        return pd.DataFrame({"set_key": keys, "buckets": buckets})

    return sketched(words)


def near_duplicate_descriptions(postings: DataFrame, threshold: float = 0.8, bands: int = 20,
                                rows: int = 8) -> DataFrame:
    """Pairs (a < b) whose description shingle sets have Jaccard similarity of
    at least ``threshold``, found through MinHash LSH.

    Identical shingle sets are grouped first so that exact copies are paired
    directly and enter the hashing once. A pair with similarity J shares at
    least one band with probability 1 - (1 - J^rows)^bands: 97% at J = 0.8 for
    the defaults. Every candidate is confirmed with its exact similarity, and
    only candidates have their shingles in a table.
    """
    spark, k = postings.sparkSession, 5
    path = scratch_path(spark, "description-sketches")
    words = F.transform(description_words(F.col("description")), lambda w: F.xxhash64(w))
    (postings.select("source_id", "description", sketch(words, k, bands, rows).alias("s"))
     .select("source_id", "description", "s.*").write.parquet(path))
    stored = spark.read.parquet(path).filter("set_key IS NOT NULL")  # texts of fewer words have none
    banded = (stored.select("set_key", "buckets").dropDuplicates(["set_key"])
              .select("set_key", F.explode("buckets").alias("bucket")))
    # The planner takes arrays for short, so it would send these tables to every
    # executor through the driver; merge joins keep them where they are.
    left, right = banded.alias("l").hint("merge"), banded.alias("r")
    path = scratch_path(spark, "description-candidates")
    (left.join(right, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.set_key") < F.col("r.set_key")))
     .select(F.col("l.set_key").alias("ka"), F.col("r.set_key").alias("kb")).distinct().write.parquet(path))
    cand = spark.read.parquet(path)
    wanted = cand.select(F.col("ka").alias("set_key")).union(cand.select("kb")).distinct()
    sets = (stored.select("set_key", "description").join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])
            .select("set_key", description_words(F.col("description")).alias("w")).select("set_key", shingle_set(F.col("w"), k).alias("sh")))
    scored = (cand.join(sets.withColumnsRenamed({"set_key": "ka", "sh": "sa"}).hint("merge"), "ka")
              .join(sets.withColumnsRenamed({"set_key": "kb", "sh": "sb"}).hint("merge"), "kb")
              .select("ka", "kb", F.size(F.array_intersect("sa", "sb")).alias("both"), (F.size("sa") + F.size("sb")).alias("all"))
              .select("ka", "kb", (F.col("both") / (F.col("all") - F.col("both"))).alias("similarity"))
              .filter(F.col("similarity") >= threshold))
    members = stored.select("set_key", "source_id")
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (scored.join(ma, F.col("ka") == F.col("ma.set_key")).join(mb, F.col("kb") == F.col("mb.set_key"))
              .select(F.least("ma.source_id", "mb.source_id").alias("source_id_a"),
                      F.greatest("ma.source_id", "mb.source_id").alias("source_id_b"), "similarity"))
    within = (ma.join(mb, (F.col("ma.set_key") == F.col("mb.set_key")) & (F.col("ma.source_id") < F.col("mb.source_id")))
              .select(F.col("ma.source_id").alias("source_id_a"), F.col("mb.source_id").alias("source_id_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
