"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked. Fingerprints are dealt out by blocks of bits: if at most ``distance``
bits differ, at least one of ``distance + 1`` blocks is equal, so linked
fingerprints meet in a task. There they are sorted by Gray rank, where
neighbours share many bits. An upper node keeps the bits that all below it
share, a lower one only those that it adds, so a search adds up differences on
its way down and leaves a whole group as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes
from talentflow.operators.duplicates import connected_components
from talentflow.session import scratch_path

#: Children of an index node, and fingerprints searched at a time.
FANOUT = 8
AT_ONCE = 2048
#: Fingerprints that share a block of bits are dealt by more bits beyond this number.
CROWD = 200_000
_ALL = (1 << 64) - 1


def simhash(text: str | None, width: int = 3) -> int:
    """Bits set in over half the hashes of the text's shingles of ``width`` words.

    A-Z are lower-cased; words are split at ASCII white space. A text of fewer
    words is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= width:
        return xxhash.xxh64_intdigest(joined, 42)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    cuts = zip((ends - size)[:1 - width].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in cuts], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_of(text: Column, width: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    limit_batch_bytes()

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order where adjacent codes differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct 64-bit codes in Gray order under nodes of shared bits."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, zeros = self.codes, ~self.codes
        levels = [(ones, zeros)]  # bits that are one, and zero, in all codes below a node
        while len(levels[-1][0]) > FANOUT:
            starts = np.arange(0, len(levels[-1][0]), FANOUT)
            levels.append(tuple(np.bitwise_and.reduceat(x, starts) for x in levels[-1]))
        self.levels = []  # top down: the pattern, and which of its bits no upper node holds
        above = np.zeros(0, np.uint64)
        for ones, zeros in reversed(levels):
            shared = ones | zeros
            own = shared & ~above[np.arange(len(ones)) // FANOUT] if len(above) else shared
            self.levels.append((ones, own))
            above = shared

    def pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions (first < second) whose codes differ in at most ``distance`` bits."""
        n = len(self.codes)
        for start in range(0, n, AT_ONCE):
            query = np.arange(start, min(n, start + AT_ONCE))
            top = len(self.levels[0][0])
            who, node = np.repeat(query, top), np.tile(np.arange(top), len(query))
            apart = np.zeros(len(who), np.uint8)
            for depth, (pattern, own) in enumerate(self.levels):
                if depth:
                    who, apart = np.repeat(who, FANOUT), np.repeat(apart, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                below = FANOUT ** (len(self.levels) - 1 - depth)
                keep = (node < len(pattern)) & ((node + 1) * below > who + 1)  # codes after the query only
                who, node, apart = who[keep], node[keep], apart[keep]
                apart = apart + np.bitwise_count((self.codes[who] ^ pattern[node]) & own[node])
                keep = apart <= distance
                who, node, apart = who[keep], node[keep], apart[keep]
            if len(who):
                yield who, node


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def link_groups(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (code, first code of its group) that join all codes within ``distance`` of each other, directly or by others."""
    index = GrayIndex(np.unique(codes))
    parent = np.arange(len(index.codes))
    for a, b in index.pairs(distance):
        while len(a):
            a, b = _roots(parent, a), _roots(parent, b)
            low, high = np.minimum(a, b), np.maximum(a, b)
            a, b = low[low < high], high[low < high]
            np.minimum.at(parent, b, a)
    root = _roots(parent, np.arange(len(parent)))
    linked = np.flatnonzero(root != np.arange(len(parent)))
    return index.codes[linked], index.codes[root[linked]]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _blocks(held: int, parts: int) -> list[int]:
    """``held`` with each of ``parts`` shares of the other bits added."""
    free = [b for b in range(64) if not held >> b & 1]
    return [held | sum(1 << b for b in share.tolist()) for share in np.array_split(np.array(free, dtype=int), parts) if len(share)]


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(src, dst): links that join all distinct values of ``fp`` within ``distance`` bits, at most one a block each."""
    parts = distance + 1
    masks = _blocks(0, parts)
    dealt = fingerprints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    for _ in range(2):  # after that, a block leaves too few other bits for a crowd
        block = F.col("fp").bitwiseAND(F.col("mask"))
        crowded = dealt.groupBy("mask", block.alias("block")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD)
        if crowded.isEmpty():
            break
        finer = {m: _blocks(m, parts) for m in masks}
        split = F.create_map(*[x for m, own in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(o)) for o in own]))])
        dealt = (dealt.withColumn("block", block).join(crowded, ["mask", "block"], "left")
                 .select("fp", F.explode(F.when(F.col("n").isNull(), F.array("mask")).otherwise(split[F.col("mask")])).alias("mask")))
        masks = [*masks, *(m for own in finer.values() for m in own)]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = [b["fp"].to_numpy().view(np.uint64) for b in batches]
        if codes:
            src, dst = link_groups(np.concatenate(codes), distance)
            yield pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return (dealt.repartition("mask", F.col("fp").bitwiseAND(F.col("mask"))).select("fp")
            .mapInPandas(search, "src long, dst long").distinct())


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fp, component_id): the fingerprint of every document and the least key
    of those that links reach from it, its own included.

    Null and empty texts have fingerprint zero and are linked like others. A
    component whose rows all lack a key has a null id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    docs.select(key, simhash_of(F.col(text), width).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fp").agg(F.min(key).alias("least"))
    labels = connected_components(link_fingerprints(distinct.select("fp"), distance))
    roots = (distinct.join(labels.withColumnRenamed("v", "fp"), "fp", "left")
             .select("fp", "least", F.coalesce("label", "fp").alias("root")))
    ids = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(roots.join(ids, "root").select("fp", "component_id"), "fp").select(key, "fp", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, distance: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that are the least key of their component, with their columns.

    Rows without a key stay: there is nothing to tell them apart by. Of rows
    that share a key, all stay or go together.
    """
    kept = near_duplicates(docs, width, distance, text, key).filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(kept, key, "left_anti")
