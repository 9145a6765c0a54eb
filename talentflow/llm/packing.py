"""Packing of token sequences with little waste: minimum bin slack.

Each sequence takes the longest piece left and, of all pieces left, the set
that fills the rest best. A bitset holds the sums that the available lengths
can reach (subset-sum dynamic programming), so the fullest set is exact. The
plan needs only how many pieces of each length there are, at most one number a
token of capacity, whatever the size of the corpus: it is made once, and
sequences with the same lengths share a line of it. Pieces then find their
place by their rank among those of their length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentflow.llm.batches import limit_batch_bytes
from talentflow.llm.tokencount import PATTERN, byte_signs
from talentflow.session import scratch_path

#: Groups into which the pieces of one length are dealt for ranking.
SPREAD = 64


@lru_cache(2)
def _encoding(name: str) -> tiktoken.Encoding:
    """The byte-level BPE file as an encoding; its ids are in the order of the merges."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        file = json.load(f)
    signs = byte_signs()
    special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    ranks = {bytes(signs[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(name, pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(2)
def _slow_encoding(name: str) -> Tokenizer:
    """The same file read by a library that is slower but takes any text."""
    return Tokenizer.from_file(SparkFiles.get(name))


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0,
                 text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32 and, if wanted, ids.

    A document is its token ids and ``end_id``; a null text has no ids of its
    own. Only a document over the capacity is cut: its pieces fill a sequence
    each, but for the first, which holds the rest.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = vocabulary_file.rstrip("/").rpartition("/")[2]
    limit_batch_bytes()
    shape = "struct<first:int, crc:array<long>" + (", ids:array<array<int>>>" if with_ids else ">")

    @F.pandas_udf(shape)
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoding, rows = _encoding(name), []
        for value in texts:
            try:
                ids = encoding.encode_to_numpy(value or "", allowed_special="all", disallowed_special=())
            except ValueError:  # its word splitter gives up on about a million spaces in a row
                ids = _slow_encoding(name).encode(value, add_special_tokens=False).ids
            ids = np.append(ids, end_id)
            ids = ids.astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [ids[:first], *(ids[i:i + capacity] for i in range(first, len(ids), capacity))]
            rows.append((first, [zlib.crc32(c.tobytes()) for c in cuts], *([[c.astype("i4") for c in cuts]] * with_ids)))
        return pd.DataFrame(rows, columns=["first", "crc", "ids"][:2 + with_ids])

    each = docs.select(key, encode(F.col(text)).alias("_d"))
    cut = each.select(key, F.col("_d.first").alias("_first"), F.posexplode("_d.crc").alias("piece", "ids_crc32"),
                      *([F.col("_d.ids").alias("_ids")] if with_ids else []))
    piece = F.col("piece")
    return cut.select(key, "piece", F.when(piece == 0, 0).otherwise(F.col("_first") + (piece - 1) * capacity).cast("long").alias("start"),
                      F.when(piece == 0, F.col("_first")).otherwise(capacity).cast("long").alias("length"), "ids_crc32",
                      *([F.expr("_ids[piece]").alias("ids")] if with_ids else []))


def _fullest(counts: dict[int, int], room: int) -> Counter:
    """Of the lengths available, the set whose sum comes nearest to ``room`` without exceeding it."""
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, share = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            share = min(share, left)
            steps.append((length, share, reached))
            reached |= reached << length * share & mask
            left -= share
            share *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += share
            total -= length * share
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Lines (length, first rank, pieces in a sequence, first sequence, offset), by length and rank.

    A line says where the pieces of one length lie in a run of sequences that
    all hold the same lengths.
    """
    left, used, lines, sequence = dict(counts), Counter(), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = _fullest({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            n = chosen[length]
            lines.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(lines), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: every piece once, no gaps, no overlap.

    ``pieces`` needs a ``length`` of 1 to ``capacity``. They are read more than
    once, so pass a stored table. Equal rows are interchangeable. A piece that
    fills a sequence gets one of its own where it lies, with a number below
    zero. The others of a length are ranked in ``SPREAD`` groups, so a length
    that many pieces have is not ranked in one task.
    """
    spark = pieces.sparkSession
    own = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    full = pieces.filter(F.col("length") == capacity).select(*own, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    dealt = pieces.filter(F.col("length") < capacity).withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(SPREAD)).cast("int"))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: Counter = Counter()
    firsts = []
    for r in sorted(sizes, key=lambda r: (r["length"], r["_group"])):
        firsts.append((r["length"], r["_group"], counts[r["length"]]))
        counts[r["length"]] += r["n"]
    lines: dict[int, list] = {}
    for length, *line in plan_sequences(dict(counts), capacity).tolist():
        lines.setdefault(length, []).append(tuple(line))
    # Both tables are bounded by the capacity: SPREAD rows a length, and a plan row a length.
    firsts = spark.createDataFrame(firsts, "length long, _group int, _first long")
    plan = spark.createDataFrame(list(lines.items()), "length long, _lines array<struct<rank:long,pieces:long,sequence:long,offset:long>>")
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order))
    among, line = F.col("_among"), F.col("_line")
    placed = (dealt.withColumn("_rank", rank).join(F.broadcast(firsts), ["length", "_group"]).join(F.broadcast(plan), "length")
              .withColumn("_among", F.col("_first") + F.col("_rank") - 1)
              .withColumn("_line", F.element_at(F.filter("_lines", lambda x: x["rank"] <= among), -1)).withColumn("_among", among - line["rank"])
              .select(*own, (line["sequence"] + F.floor(among / line["pieces"])).alias("sequence_id"),
                      (line["offset"] + among % line["pieces"] * F.col("length")).alias("offset")))
    return placed.unionByName(full)


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0, text: str = "text",
                   key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces of token ids and pack them into sequences.

    The pieces are stored under the shared folder first: texts are encoded once.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, vocabulary_file, capacity, end_id, text, key, with_ids).write.parquet(path)
    return pack(spark.read.parquet(path), capacity, (key, "piece", "ids_crc32"))
