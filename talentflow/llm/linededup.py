"""Removal of lines that recur across documents, also with small changes.

Equal lines meet by their hash. For the others, MinHash signatures over
character shingles are cut into bands; lines that share a band are candidates,
and the Jaccard similarity of their shingle sets decides. Each is compared with
the first line of the band, and where that does not join them all, with all
others. Linked lines form components by union-find over distributed tables, and
the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_digest

from talentflow.llm.batches import limit_batch_bytes
from talentflow.operators.duplicates import connected_components
from talentflow.session import scratch_path

#: Characters in a shingle; signature values in a band; bands. Lines with a
#: similarity of 0.8 share one of 14 bands of five in 996 of 1000 cases.
SHINGLE = 6
BAND = 5
BANDS = 14
#: Parts that band keys are dealt into, a power of two. Each part is sorted in memory.
PARTS = 256
#: Characters of blank lines.
BLANK = " \t\x0b\f\r"
#: Lines in a block; two blocks are compared at once.
BLOCK = 256
#: Bits of the filter that finds candidate lines again (8 MB).
FILTER_BITS = 1 << 26
_RNG = np.random.default_rng(20250301)
_FACTORS = _RNG.integers(1, 1 << 32, BAND * BANDS, dtype=np.uint32) | np.uint32(1)
_POWERS = _RNG.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all (non-empty) lines, and where each line's begin.

    Shingles at the end of a line are filled up. Between two lines lie a few
    of fill signs only, which count for the line before.
    """
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    fill = "\0" * (SHINGLE - 1)
    points = np.frombuffer((fill.join(lines) + fill).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    n = len(points) - SHINGLE + 1
    hashed = points[:n] * _POWERS[0]
    step = np.empty_like(hashed)
    for i in range(1, SHINGLE):
        hashed += np.multiply(points[i:n + i], _POWERS[i], out=step)
    hashed ^= np.right_shift(hashed, np.uint64(29), out=step)
    hashed *= _MIX
    return hashed, np.cumsum(size + SHINGLE - 1) - (size + SHINGLE - 1)


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of ``BANDS`` keys for each (non-empty) line."""
    hashed, starts = shingle_hashes(lines)
    short = (hashed >> np.uint64(32)).astype(np.uint32)
    keys, mixed = np.empty((len(lines), BANDS), np.uint64), np.empty_like(short)
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, np.uint64)
        for factor in _FACTORS[band * BAND:(band + 1) * BAND]:
            key = (key ^ np.minimum.reduceat(np.multiply(short, factor, out=mixed), starts)) * _MIX
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys


def own_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all (non-empty) lines without those between lines, and the line of each."""
    hashed, starts = shingle_hashes(lines)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    real = np.ones(len(hashed), bool)
    between = (starts + size)[:-1, None] + np.arange(SHINGLE - 1)
    real[between.ravel()] = False
    return hashed[real], np.repeat(np.arange(len(lines), dtype=np.uint64), size)


def jaccards(a: list[str], b: list[str]) -> np.ndarray:
    """Similarity of the shingle sets of each line of ``a`` and the line of ``b`` beside it.

    Sets hold hashes of 55 bits. A number is made of the pair, the hash and the
    side, so one sort brings a shingle of both lines together. At most 256 pairs.
    """
    marked = []
    for side, lines in enumerate((a, b)):
        hashed, pair = own_shingles(lines)
        marked.append(pair << np.uint64(56) | hashed >> np.uint64(9) << np.uint64(1) | np.uint64(side))
    found = np.sort(np.concatenate(marked))
    found = found[np.append(True, found[1:] != found[:-1])]
    shared = found[1:][found[1:] >> np.uint64(1) == found[:-1] >> np.uint64(1)]
    count = lambda x: np.bincount((x >> np.uint64(56)).astype(np.int64), minlength=len(a))
    both = count(shared)
    return both / (count(found) - both)


def all_jaccards(lines: list[str]) -> np.ndarray:
    """Similarity of the shingle sets of each line and each other, as a matrix.

    Shared shingles are counted by products of 0-1 matrices, which have a row
    for each line and a column for each shingle that several lines have.
    """
    n = len(lines)
    hashed, line = own_shingles(lines)
    low = np.uint64(n.bit_length())  # the low bits of a hash give way to the line, so one sort brings both in order
    cells = np.sort(hashed >> low << low | line)
    cells = cells[np.append(True, cells[1:] != cells[:-1])]
    line, kinds = (cells & np.uint64((1 << int(low)) - 1)).astype(np.int64), cells >> low
    shingle = np.cumsum(np.append(False, kinds[1:] != kinds[:-1]))
    size = np.bincount(line, minlength=n)
    common = np.bincount(shingle) > 1
    line, shingle = line[common[shingle]], (np.cumsum(common) - 1)[shingle[common[shingle]]]
    shared = np.zeros((n, n))
    width = 4096
    for first in range(0, int(common.sum()), width):
        low, high = np.searchsorted(shingle, [first, first + width])
        holds = np.zeros((n, shingle[high - 1] - first + 1), np.float32)
        holds[line[low:high], shingle[low:high] - first] = 1
        shared += holds @ holds.T
    np.fill_diagonal(shared, size)
    return shared / (size[:, None] + size - shared)


def joining_links(lines: list[str], joined: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """The fewest links of similar lines that join all that similar lines connect.

    Lines marked as ``joined`` are connected already.
    """
    similar = all_jaccards(lines) >= threshold
    left, links = np.ones(len(lines), bool), []
    while left.any():
        ahead = [int(left.argmax())]
        left[ahead] = False
        while ahead:
            i = ahead.pop()
            found = np.flatnonzero(left & (similar[i] | joined & joined[i]))
            left[found] = False
            ahead += found.tolist()
            links += [(i, j) for j in found.tolist() if not (joined[i] and joined[j])]
    return links


def _lines(docs: DataFrame, text: str, key: str, least_signed: int | None = None) -> DataFrame:
    """(key, same, line_no, line, h): lines that are not blank, with their hash.

    Case and outer spaces do not count, as boilerplate is often set in capitals
    or indented. ``same`` tells rows apart that share a key but not the text.
    With ``least_signed``, the band keys of lines of so many characters come
    instead of the lines, once in a task.
    """
    limit_batch_bytes()
    texts = (docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).alias("key"), F.xxhash64(text).alias("same"), F.col(text).cast("binary").alias("text")))
    last = "bands array<bigint>" if least_signed is not None else "line string"
    schema = T.StructType([*texts.schema.fields[:2], *T.StructType.fromDDL(f"line_no int, h bigint, {last}").fields])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            at, numbers, lines = [], [], []
            for i, whole in enumerate(batch.column("text").to_pylist()):
                for n, line in enumerate(whole.decode("utf-8", "replace").split("\n")):
                    if line.strip(BLANK):
                        at.append(i)
                        numbers.append(n)
                        lines.append(line.strip(" ").lower())
            h = np.frombuffer(b"".join(xxh3_64_digest(x.encode()) for x in lines), np.int64)
            if len(seen) > 500_000:
                seen.clear()
            values = pa.array(lines, pa.string()) if least_signed is None else _new_bands(lines, h, seen, least_signed)
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key").take(at), batch.column("same").take(at), pa.array(numbers, pa.int32()),
                                              pa.array(h), values], schema.names)

    return texts.mapInArrow(cut, schema)


def _new_bands(lines: list[str], h: np.ndarray, seen: set[int], least: int) -> pa.Array:
    """The band keys of each line of ``least`` characters whose hash was not ``seen`` yet, null for the others."""
    new = []
    for i, x in enumerate(h.tolist()):
        if x not in seen and len(lines[i]) >= least:
            seen.add(x)
            new.append(i)
    keys = [band_keys([lines[i] for i in new[k:k + 200]]) for k in range(0, len(new), 200)]
    place = np.full(len(lines), -1)
    place[new] = np.arange(len(new))
    values = pa.array(np.concatenate([np.zeros((0, BANDS), np.uint64), *keys]).view(np.int64).ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(new) + 1, dtype=np.int32) * BANDS), values)
    return lists.take(pa.array(place, mask=place < 0))


def _dealt(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(part, bands, lines): the band keys of many lines, dealt into parts by key, each with the hash of its line."""
    for batch in batches:
        if len(batch):
            bands, lines = np.concatenate(batch["bands"].tolist()), np.repeat(batch["h"].to_numpy(), BANDS)
            parts = bands & (PARTS - 1)
            order = np.argsort(parts, kind="stable")
            found, starts = np.unique(parts[order], return_index=True)
            yield pd.DataFrame({"part": found, "bands": np.split(bands[order], starts[1:]), "lines": np.split(lines[order], starts[1:])})


def _met(part: pd.DataFrame) -> pd.DataFrame:
    """Candidates from all band keys of a part: the least line of a band as ``a`` with each other."""
    bands, lines = np.concatenate(part["bands"].tolist()), np.concatenate(part["lines"].tolist())
    order = np.argsort(bands)
    bands, lines = bands[order], lines[order]
    starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
    lead = np.repeat(np.minimum.reduceat(lines, starts), np.diff(np.append(starts, len(bands))))
    return pd.DataFrame({"a": lead, "b": lines})[lead != lines].drop_duplicates()


def _in_filter(wanted: DataFrame) -> Column:
    """Whether ``h`` may be one of the wanted hashes: a bit for each, in a map of fixed size."""
    place = F.pmod("h", F.lit(FILTER_BITS)) + 1  # from 1, as bucket numbers: place 0 would fall in a bucket 0
    parts = (wanted.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts:
        at = (r["part"] - 1) * 4096
        bits[at:at + len(r["bits"])] = np.frombuffer(bytes(r["bits"]), np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def held(places: pd.Series) -> pd.Series:
        p = places.to_numpy() - 1
        return pd.Series((shared.value[p >> 3] >> (p & 7).astype(np.uint8) & 1).astype(bool))

    return held(place)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of stored rows with one row per group, whose ``size`` is its number of rows.

    Groups that hold over a thousandth of all rows are fewer than a thousand,
    so they are broadcast and their rows stay where they are; only the others
    are shuffled.
    """
    least = rows.count() / 1000
    large = F.broadcast(groups.filter(F.col(size) > least))
    others = rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) <= least), key)
    return rows.join(large, key).unionByName(others)


def _links_among(tried: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links of lines that were compared with the same line ``a``, where not all are similar to it.

    Many lines are dealt into blocks by their hash, and each two blocks meet
    in a row of their own. A row gives no more links than it has lines.
    """
    crowds = tried.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.count_if("similar").alias("near")).filter("n > 1 AND near < n").drop("near")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (join_groups(tried, crowds, "a", "n").select("a", F.col("b").alias("h"), "similar", F.pmod("b", blocks).alias("own"), blocks.alias("blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    rows = (dealt.join(texts, "h").groupBy("a", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(F.struct("h", "similar", "line")).alias("all"))
            .select(F.col("all.h").alias("h"), F.col("all.similar").alias("similar"), F.col("all.line").alias("line")))

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [(h[i], h[j]) for h, similar, lines in zip(batch["h"], batch["similar"], batch["line"])
                     for i, j in joining_links(list(lines), np.array(similar, bool), threshold)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return rows.mapInPandas(link, "a long, b long")


def similar_lines(signed: DataFrame, lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(a, b): hashes of different lines with a similarity of ``threshold`` or more.

    ``signed`` has the band keys of each line in ``lines``. The links join all
    lines that are connected by such pairs within bands, without a row for each
    pair.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "line-candidates")
    (signed.filter("bands IS NOT NULL").select("h", "bands").mapInPandas(_dealt, "part long, bands array<bigint>, lines array<bigint>")
     .groupBy("part").applyInPandas(_met, "a long, b long").distinct().write.parquet(path))
    pairs = spark.read.parquet(path)
    wanted = pairs.select(F.col("a").alias("h")).union(pairs.select("b")).distinct()
    path = scratch_path(spark, "candidate-texts")
    lines.filter(_in_filter(wanted)).groupBy("h").agg(F.first("line").alias("line")).write.parquet(path)
    texts = spark.read.parquet(path)

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = a.tolist(), b.tolist()
        return pd.Series(np.concatenate([np.zeros(0), *(jaccards(x[i:i + 256], y[i:i + 256]) for i in range(0, len(x), 256))]))

    path = scratch_path(spark, "compared-lines")
    (pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("line_a")), "a")
     .join(texts.select(F.col("h").alias("b"), F.col("line").alias("line_b")), "b")
     .select("a", "b", (similarity("line_a", "line_b") >= threshold).alias("similar")).write.parquet(path))
    tried = spark.read.parquet(path)
    return tried.filter("similar").select("a", "b").union(_links_among(tried, texts, threshold))


def _fewer_links(links: DataFrame) -> DataFrame:
    """(src, dst): links that join the same lines as links (a, b), but hardly more than one for each line.

    A line met with several others, mostly the same few, is linked with the
    least of them, and so are the others.
    """
    met = links.groupBy("b").agg(F.min("a").alias("dst"), F.collect_set("a").alias("others"))
    return met.select(F.explode(F.array_append("others", F.col("b"))).alias("src"), "dst").filter("src != dst").distinct()


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, least_chars: int = 0, text: str = "text",
                        key: str = "doc_id") -> DataFrame:
    """The rows with repeated lines cut from the text, and ``lines_removed``.

    Of equal and similar lines the first by key, then line number, stays. If ``least_chars`` is given, shorter
    lines go only if they equal another. Blank
    lines and rows with a null key or text are left alone. Equal rows count as
    one. An own column ``lines_removed`` is replaced.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c != "lines_removed"]
    path = scratch_path(spark, "lines")
    _lines(docs, text, key, least_chars).write.parquet(path)
    signed = spark.read.parquet(path)
    places = signed.drop("bands")
    links = scratch_path(spark, "line-links")  # stored, as similarities are costly and links are read from both ends
    _fewer_links(similar_lines(signed, _lines(docs, text, key).select("h", "line"), threshold)).write.parquet(links)
    labels = connected_components(spark.read.parquet(links))
    at = F.struct("key", "same", "line_no")
    path = scratch_path(spark, "distinct-lines")
    (places.groupBy("h").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).join(labels.withColumnRenamed("v", "h"), "h", "left")
     .select("h", "first", "n", F.coalesce("label", "h").alias("root")).write.parquet(path))
    distinct = spark.read.parquet(path)
    groups = (distinct.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("lines"), F.count(F.lit(1)).alias("size"))
              .filter("lines > 1").drop("lines"))
    path = scratch_path(spark, "repeated-lines")
    join_groups(distinct.select("h", "n", "root"), groups, "root", "size").select("h", "kept", "n").write.parquet(path)
    drops = (join_groups(places, spark.read.parquet(path), "h", "n").filter(at != F.col("kept"))
             .groupBy("key", "same").agg(F.collect_set("line_no").alias("_drop")))
    joined = docs.select(*own).join(drops.withColumnsRenamed({"key": "_key", "same": "_same"}),
                                    (F.col(key) == F.col("_key")) & (F.xxhash64(text) == F.col("_same")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_drop", i)), "\n")
    return joined.select(*[F.when(F.col("_drop").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else c for c in own],
                         F.coalesce(F.size("_drop"), F.lit(0)).alias("lines_removed"))
