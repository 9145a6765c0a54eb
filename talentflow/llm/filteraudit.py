"""How text filters interact: what each removes, first, later or alone, in every order.

Each text fails some filters; a set of letters says which. All that the audit
reports follows from how many texts have each set, so texts are read once.

One filter is for repetitions: a text that stands at a smaller key already.
Full texts are put into compressed tries, whose terminals hold the least key.
Every task first does so with what it reads, so that of many equal texts one
a task remains. These go on to ranges of texts, cut by prefixes: a prefix that
too many texts share is made longer until its texts fit a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes
from talentflow.session import scratch_path

#: Bytes of text in a trie of the first step, and in a range of the second.
TRIE_BYTES, RANGE_BYTES = 32 << 20, 32 << 20
#: Signs of the shortest prefixes.
PREFIX = 8
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))


class Node:
    __slots__ = ("run", "below", "least")

    def __init__(self, run: str, below: dict[str, Node] | None = None):
        self.run, self.below, self.least = run, below or {}, None


class TextTrie:
    """A compressed trie: a node holds a run of signs, a terminal the least key of its text."""

    def __init__(self):
        self.top = Node("")

    def add(self, text: str, key: int | None) -> Node:
        """The terminal of a text after its key is taken in; no key is greater than every other."""
        node, at = self.top, 0
        while at < len(text):
            parent, node = node, node.below.get(text[at])
            if node is None:
                node = parent.below[text[at]] = Node(text[at:])
                break
            if not text.startswith(node.run, at):
                same = _shared(node.run, text[at:at + len(node.run)])
                upper = parent.below[text[at]] = Node(node.run[:same], {node.run[same]: node})
                node.run = node.run[same:]
                node = upper
            at += len(node.run)
        if key is not None and (node.least is None or key < node.least):
            node.least = key
        return node


def _shared(a: str, b: str) -> int:
    """How many signs both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def failed_filters(text: str) -> str:
    """The letters of the filters that a text fails by itself.

    A: under 200 words. B: under half of the words differ. C: over 2 of 100
    signs are capitals A-Z. D: it holds a sign of markup or code.
    """
    plain = text.encode("utf-8", "surrogatepass")
    words = plain.split()  # bytes are split at ASCII white space only
    return "".join(letter for letter, fails in zip(FILTERS, (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(plain) - len(plain.translate(None, CAPITALS))) > 2 * len(text),
        len(plain.translate(None, SYMBOLS)) < len(plain))) if fails)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["key", "part", "failed", "text"][:len(rows[0])])


def _check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, part, failed, text): what every text fails, and the text where no smaller key with it was seen yet."""
    trie, rows, held = TextTrie(), [], 0
    judged = lambda: _batch([(key, part, failed, text) if key == end.least else (key, part, failed + "E", None)
                             for key, part, failed, text, end in rows])
    for batch in batches:
        for key, part, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            rows.append((key, part, failed_filters(text), text, trie.add(text, key)))
            held += len(text)
            if held > TRIE_BYTES:
                yield judged()
                trie, rows, held = TextTrie(), [], 0
    if rows:
        yield judged()


def _check_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, part, failed) of all texts of a range."""
    trie, rows = TextTrie(), []
    for batch in batches:
        rows += [(key, part, failed, trie.add(text, key)) for key, part, failed, text in zip(*(c.to_pylist() for c in batch.columns))]
    for at in range(0, len(rows), 10_000):
        yield _batch([(key, part, failed + ("E" if end.least not in (None, key) else ""))
                      for key, part, failed, end in rows[at:at + 10_000]])


def by_text_range(texts: DataFrame) -> DataFrame:
    """Stored rows dealt into ranges of ``text`` that fit a task; equal texts share a range.

    Ranges are cut at prefixes. One that over ``RANGE_BYTES`` of text share is
    doubled in length, as long as that can part its texts.
    """
    spark, size = texts.sparkSession, PREFIX
    dealt = texts.withColumn("prefix", F.substring("text", 1, size))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    while True:
        full = (dealt.filter(F.length("prefix") == size).groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("bytes"), F.max(F.length("text")).alias("longest"))
                .filter((F.col("bytes") > RANGE_BYTES) & (F.col("longest") > size)).select("prefix").collect())
        if not full:
            break
        size *= 2  # there is at most one such prefix for each RANGE_BYTES of text
        longer = F.broadcast(spark.createDataFrame(full, "prefix string").withColumn("full", F.lit(True)))
        dealt = (dealt.join(longer, "prefix", "left")
                 .withColumn("prefix", F.when(F.col("full"), F.substring("text", 1, size)).otherwise(F.col("prefix"))).drop("full"))
    ranges = max(spark.sparkContext.defaultParallelism, total // RANGE_BYTES + 1)
    return dealt.repartitionByRange(ranges, "prefix").select(*texts.columns)


def failures(docs: DataFrame, part: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, part, failed): the letters of all filters that each text fails, E included.

    E: an equal text stands at a smaller key. A null text is empty, a null
    part the empty string. A null key is greater than every other.
    """
    path = scratch_path(docs.sparkSession, "checked-texts")
    limit_batch_bytes()
    (docs.select(F.col(key).cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")), F.col(text))
     .mapInArrow(_check, "key long, part string, failed string, text string").write.parquet(path))
    stored = docs.sparkSession.read.parquet(path)
    first = by_text_range(stored.filter("text IS NOT NULL")).mapInArrow(_check_range, "key long, part string, failed string")
    return stored.filter("text IS NULL").drop("text").unionByName(first)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter does there.

    kept: texts left after it; removed: taken by it; redundant: failing it, but
    gone before; unique_fails: failing nothing else; good_lost and toxic_lost:
    removed although ``quality`` is 1, and with ``toxic`` 1; shapley: what the
    filter removes in all orders together. A text without labels is neither
    good nor toxic, one with several is what any of them says. An empty table
    gives no rows.
    """
    marks = (labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("key"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    sets = (failures(docs, part, text, key).join(marks, "key", "left").groupBy("part", "failed")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed"))
             .withColumn("fails", F.expr("contains(failed, filter)")))
    total = lambda value, where: F.sum(F.when(F.expr(where), F.col(value)).otherwise(0)).alias
    return (steps.groupBy("part", "filter_order", "step", "filter")
            .agg(total("n", "NOT gone AND NOT fails")("kept"), total("n", "NOT gone AND fails")("removed"), total("n", "gone AND fails")("redundant"),
                 total("n", "failed = filter")("unique_fails"), total("good", "NOT gone AND fails")("good_lost"),
                 total("toxic", "NOT gone AND fails")("toxic_lost"))
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter"))
