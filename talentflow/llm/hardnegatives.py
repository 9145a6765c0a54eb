"""Hard negatives for contrastive training, by the threshold algorithm of Fagin.

An anchor's positives are the best rows of its label; hard negatives are rows
of other labels that score almost as high as a positive, but not higher. Both
are searched in sorted lists, one for each dimension. An anchor reads every
list from the end where its own component makes products largest, and scores
each row that it meets with all dimensions. What the rows still unread could
reach at best, the threshold, falls with every step. The search ends once it
lies strictly below the last place of every window, as equal scores are told
apart by id.

Candidates and anchors are dealt into blocks. Every block of candidates meets
every block of anchors in a task, and only the few best of each leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.vectors import is_finite, matrix, one_row_per_key
from talentflow.session import scratch_path

#: Components are compared as whole numbers: this many steps to one.
SCALE = 256
#: Rows of a task: candidates in its lists, and anchors that search them.
CANDIDATES, ANCHORS = 8192, 2048
#: List entries read before the threshold is first looked at; their number then doubles.
FIRST_DEPTH = 16


class SortedLists:
    """Whole-number vectors with a sorted list for each dimension. Rows are in order of their ids."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows.T, axis=1)
        self.values = np.take_along_axis(rows.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of the first ``k`` eligible rows whose score lies in each window, ends included."""
        n = len(self.rows)
        used = np.flatnonzero(anchor) if anchor.any() else np.arange(len(anchor))
        rising, falling = used[anchor[used] > 0], used[anchor[used] <= 0]
        unread, scores = np.ones(n, bool), np.zeros(n, anchor.dtype)
        depth = 0
        while True:
            until = min(n, 2 * depth or FIRST_DEPTH)
            met = np.zeros(n, bool)
            met[self.order[rising, n - until:n - depth]] = True
            met[self.order[falling, depth:until]] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            new = new[eligible[new]]
            scores[new] = self.rows[new] @ anchor
            depth = until
            found, own = [], np.flatnonzero(eligible & ~unread)
            own = own[np.argsort(-scores[own], kind="stable")]
            for low, high in windows:
                inside = own[(scores[own] >= low) & (scores[own] <= high)][:k]
                found.append((inside, scores[inside]))
            products = np.concatenate([self.values[rising, n - depth], self.values[falling, depth - 1]]).astype(float)
            products *= anchor[np.concatenate([rising, falling])]
            at_best = products.sum() + np.abs(products).sum() * 2.0 ** -40  # never less for rounding
            if not unread.any() or all(at_best < (s[-1] if len(s) == k else low) for (_, s), (low, _) in zip(found, windows)):
                return found


def _searched(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], width: int, k: int,
              least_percent: int | None = None) -> DataFrame:
    """(anchor, positive, positive_score, found, score): the best rows of each block for each anchor.

    Without ``least_percent`` those of the anchor's own label; else, for each
    positive in its ``wanted``, those of other labels that score no more than
    the positive and at least that share of it.
    """
    ranges = least_percent is not None
    shape = "anchor long, positive long, positive_score long, found long, score long"

    def search(searching: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(searching):
            rows = rows.sort_by("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            numbers, queries = (np.floor(SCALE * matrix(t["vector"], width)) for t in (rows, searching))
            longest = max((x ** 2).sum(axis=1).max() for x in (numbers, queries))
            kind = np.float64 if longest < 2 ** 53 else np.int64  # doubles are faster, and exact up to there
            lists, queries = SortedLists(numbers.astype(kind)), queries.astype(kind)
            wanted = searching["wanted"].to_pylist() if ranges else [[{"positive": None, "positive_score": None}]] * len(searching)
            for anchor, label, query, windows in zip(searching["id"].to_pylist(), searching["label"].to_pylist(), queries, wanted):
                eligible = labels != label if ranges else (labels == label) & (ids != anchor)
                limits = [(-(-w["positive_score"] * least_percent // 100), w["positive_score"]) for w in windows] if ranges else [(-np.inf, np.inf)]
                for w, (found, scores) in zip(windows, lists.best(query, eligible, limits, k)):
                    out += [(anchor, w["positive"], w["positive_score"], i, int(s)) for i, s in zip(ids[found].tolist(), scores.tolist())]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "positive_score", "found", "score"])

    own, other = blocks
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_a", block(own)).withColumn("_c", every(other))
    right = candidates.withColumn("_c", block(other)).withColumn("_a", every(own))
    return left.groupBy("_a", "_c").cogroup(right.groupBy("_a", "_c")).applyInArrow(search, shape)


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, least_percent: int = 80, vector: str = "embedding",
                   label: str = "label", key: str = "vec_id") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors as whole numbers, ``SCALE``
    steps to one, rounded down. Each anchor has the ``k`` best other rows of
    its label as positives, and for each of them the ``k`` best rows of other
    labels that score at most what the positive does, and at least
    ``least_percent`` of it. A positive that scores below zero therefore has
    none. Equal scores are in order of ids.

    Rows without key, label or vector, or with a component that is null or no
    finite number, take no part; nor do vectors so long that scores would not
    fit 64 bits. Of rows that share a key the one with the greatest label and
    vector counts. Shorter vectors are filled up with zeros.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).filter(F.col("label").isNotNull() & is_finite(F.col("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda n, x: n + F.floor(x.cast("double") * SCALE).cast("double") ** 2)
    path = scratch_path(vectors.sparkSession, "scored-vectors")
    one_row_per_key(rows.filter(length < 2.0 ** 63), "id", "label", "vector", "anchor").write.parquet(path)
    stored = vectors.sparkSession.read.parquet
    size = stored(path).agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    blocks = (-(-size["anchors"] // ANCHORS) or 1, -(-size["rows"] // CANDIDATES) or 1)
    width = size["width"] or 1
    anchors, candidates = stored(path).filter("anchor").drop("anchor"), stored(path).drop("anchor")
    positives = _first(_searched(anchors, candidates, blocks, width, k), k, "anchor")
    wanted = (positives.filter("score >= 0").groupBy(F.col("anchor").alias("id"))
              .agg(F.collect_list(F.struct(F.col("found").alias("positive"), F.col("score").alias("positive_score"))).alias("wanted")))
    negatives = _first(_searched(anchors.join(wanted, "id"), candidates, blocks, width, k, least_percent), k, "anchor", "positive")
    return negatives.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
                            "positive_score", F.col("score").alias("negative_score"))
