"""Near-duplicate embeddings by an exact join in subspaces.

Two unit vectors with a cosine of c are at a squared distance of 2 - 2c. A
rotation spreads the differences evenly over all dimensions, which are then
cut into blocks. If the whole squared distance is within a limit, then at
least one block's is within that block's share of it. So the vectors are
joined by range in each block, and pairs within its share are compared in full.

For the range join each block's space is cut into boxes that hold about as
many vectors each. A vector lives in one box and visits later ones that are
within range of it, so every pair meets once in a block. Only the first block
that finds a pair counts it. Pairs never leave their task: it adds up links
per vector and keeps just enough of them to connect what is linked. Equal
vectors go through all this as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.batches import limit_batch_bytes
from talentflow.llm.linededup import join_groups
from talentflow.llm.vectors import is_finite, matrix, one_row_per_key
from talentflow.operators.duplicates import connected_components
from talentflow.session import scratch_path

#: Vectors meant to live in a box, the most boxes of a block, and sampled vectors a box that place them.
BOX_ROWS, MOST_BOXES, SAMPLED = 16384, 1024, 64
#: Vectors compared at a time with those of a box.
AT_ONCE = 512
#: What rounding may add to a squared distance.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each line divided by its length; lines of zeros stay."""
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))
    return scaled / np.where(length > 0, length, 1)


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Fixed random signs, then the Hadamard transform; the width must be a power of two.

    It only adds and subtracts line by line, so a vector gives the same numbers in every task.
    """
    rows, width = vectors.shape
    out, half = vectors * np.random.default_rng(7).choice([-1.0, 1.0], width), 1
    while half < width:
        pairs = out.reshape(rows, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return out / np.sqrt(width)


def cut_boxes(points: np.ndarray, boxes: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of boxes that fill the space, each with about as many of the points."""
    cut = [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while len(cut) < boxes:
        halves = []
        for own, low, high in cut:
            axis = np.ptp(own, axis=0).argmax() if len(own) else 0
            middle = np.median(own[:, axis]) if len(own) else max(low[axis], min(high[axis], 0.0))
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = middle
            side = own[:, axis] < middle
            halves += [(own[side], low, below), (own[~side], above, high)]
        cut = halves
    return np.array([c[1] for c in cut]), np.array([c[2] for c in cut])


def boxes_in_range(points: np.ndarray, corners: tuple[np.ndarray, np.ndarray], limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, box, whether it only visits): the box of each point, and later ones within the squared distance."""
    apart = np.zeros((len(points), len(corners[0])))
    for x, low, high in zip(points.T, corners[0].T, corners[1].T):
        apart += np.maximum(0, np.maximum(low - x[:, None], x[:, None] - high)) ** 2
    home = apart.argmin(axis=1)
    point, box = np.nonzero((apart <= limit) & (np.arange(apart.shape[1]) >= home[:, None]))
    return point, box, box > home[point]


def _root(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[at], at):
        at = up
    return at


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find over arrays: the sets of each ``a`` and ``b`` become one."""
    while len(a):
        a, b = _root(parent, a), _root(parent, b)
        low, high = np.minimum(a, b), np.maximum(a, b)
        a, b = low[low < high], high[low < high]
        np.minimum.at(parent, b, a)


class Box:
    """The vectors living in one box of one block, met by others in batches."""

    def __init__(self, block: int, blocks: int, least: float):
        self.block, self.blocks, self.least = block, blocks, least
        self.share = (2 - 2 * least + SLACK) / blocks
        self.home: list[np.ndarray] | None = None

    def _part(self, turned: np.ndarray) -> np.ndarray:
        size = turned.shape[1] // self.blocks
        return turned[:, self.block * size:(self.block + 1) * size]

    def _linked(self, units: np.ndarray, turned: np.ndarray, first: int | None) -> tuple[np.ndarray, np.ndarray]:
        """(line, home): pairs that this block counts; from ``first`` on lines are homes, which meet earlier ones only."""
        _, _, home_units, home_turned, _, _, met = self.home
        part = self._part(turned)
        met = met if first is None else met[:first + len(part)]
        # One product gives all squared distances: (-2a, |a|^2, 1) by (b, 1, |b|^2).
        query = np.column_stack([-2 * part, (part ** 2).sum(axis=1), np.ones(len(part))]).astype(np.float32)
        i, j = np.divmod(np.flatnonzero(query @ met.T <= self.share + 1e-5), len(met))
        if first is not None:
            i, j = i[j < first + i], j[j < first + i]
        kept = []
        for at in range(0, len(i), 1 << 16):
            p, q = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
            apart = ((turned[p] - home_turned[q]) ** 2).reshape(len(p), self.blocks, -1).sum(axis=2) <= self.share
            counted = (apart.argmax(axis=1) == self.block) & apart[:, self.block]
            counted[counted] = (units[p[counted]] * home_units[q[counted]]).sum(axis=1) >= self.least
            kept.append((p[counted], q[counted]))
        return tuple(np.concatenate(x) for x in zip(*kept)) if kept else (i, j)

    def meet(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, visiting: bool) -> list[np.ndarray]:
        """Links of these vectors with those living here; they come to live here unless visiting.

        Returns [src, dst, links] of the visitors that have links.
        """
        units = unit(vectors)
        turned, first = rotated(units), None
        if not visiting:
            part = self._part(turned)
            met = np.column_stack([part, np.ones(len(ids)), (part ** 2).sum(axis=1)]).astype(np.float32)
            new = [ids, copies, units, turned, np.zeros(len(ids), np.int64), np.arange(len(ids)), met]
            first = len(self.home[0]) if self.home else 0
            if self.home:
                new[5] += first
                new = [np.concatenate(x) for x in zip(self.home, new)]
            self.home = new
        elif self.home is None:
            return [np.zeros(0, np.int64)] * 3
        home_ids, home_copies, _, _, links, parent, _ = self.home
        out = []
        for at in range(0, len(ids), AT_ONCE):
            here = slice(at, at + AT_ONCE)
            line, home = self._linked(units[here], turned[here], None if visiting else first + at)
            np.add.at(links, home, copies[here][line])
            own = np.zeros(len(ids[here]), np.int64)
            np.add.at(own, line, home_copies[home])
            if visiting:  # all that one visitor is linked with is connected through it
                who, start = np.unique(line, return_index=True)
                _unite(parent, home[start][np.searchsorted(who, line)], home)
                out.append((ids[here][who], home_ids[home[start]], own[who]))
            else:
                links[first + at:first + at + len(own)] += own
                _unite(parent, first + at + line, home)
        return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3

    def leave(self) -> list[np.ndarray]:
        """[src, dst, links] of the vectors living here that have links."""
        if self.home is None:
            return [np.zeros(0, np.int64)] * 3
        ids, _, _, _, links, parent, _ = self.home
        linked = np.flatnonzero((links > 0) | (parent != np.arange(len(parent))))
        return [ids[linked], ids[_root(parent, linked)], links[linked]]


def link_vectors(vectors: DataFrame, least_cosine: float, blocks: int) -> DataFrame:
    """(src, dst, links) of stored distinct vectors (id, copies, vector).

    The sum of ``links`` over a ``src`` counts the vectors, copies included,
    with a cosine of ``least_cosine`` or more; the pairs (src, dst) connect
    all that is linked.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(blocks, 1 << ((size["width"] or 1) - 1).bit_length())
    boxes = min(MOST_BOXES, 1 << (max(1, -(-size["rows"] // BOX_ROWS)) - 1).bit_length())
    part = width // blocks
    corners = [(np.full((1, part), -np.inf), np.full((1, part), np.inf))] * blocks
    if boxes > 1:
        drawn = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(size["rows"])) < boxes * SAMPLED
        sample = rotated(unit(matrix(vectors.filter(drawn).select("vector").toArrow()["vector"], width)))
        corners = [cut_boxes(sample[:, b * part:(b + 1) * part], boxes) for b in range(blocks)]
    share = (2 - 2 * least_cosine + SLACK) / blocks
    limit_batch_bytes()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = rotated(unit(matrix(batch["vector"], width)))
            for b in range(blocks):
                point, box, visiting = boxes_in_range(turned[:, b * part:(b + 1) * part], corners[b], share)
                rows = batch.take(pa.array(point))
                yield pa.record_batch([pa.array(b * boxes + box), pa.array(visiting), *rows.columns], names=["cell", "visiting", *rows.schema.names])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda found: pa.record_batch([pa.array(x, pa.int64()) for x in found], names=["src", "dst", "links"])
        cell, box = None, None
        for batch in batches:
            cells, visiting = batch["cell"].to_numpy(), batch["visiting"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(cells * 2 + visiting, prepend=-1, append=-1))
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if cells[start] != cell:
                    if box:
                        yield row(box.leave())
                    cell, box = cells[start], Box(int(cells[start]) // boxes, blocks, least_cosine)
                run = batch.slice(start, end - start)
                yield row(box.meet(run["id"].to_numpy(), run["copies"].to_numpy(), matrix(run["vector"], width), bool(visiting[start])))
        if box:
            yield row(box.leave())

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.select("id", "copies", "vector").mapInArrow(deal, f"cell long, visiting boolean, id long, copies long, vector {kind}")
    return (dealt.repartition(blocks * boxes, "cell").sortWithinPartitions("cell", "visiting")
            .mapInArrow(search, "src long, dst long, links long"))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.9, blocks: int = 4, vector: str = "embedding",
                           key: str = "vec_id") -> DataFrame:
    """(key, n_links, component_id): for each vector how many others have a cosine
    of ``least_cosine`` or more with it, and the least key that links reach.

    ``blocks`` is a power of two, at most the number of dimensions. Vectors
    that are null or all zeros, or hold a component that is null or no finite
    number, link with nothing. Shorter vectors are filled up with zeros. Rows
    without a key are left out; of those that share one, the greatest counts.
    """
    spark = vectors.sparkSession
    path, distinct, found = (scratch_path(spark, name) for name in ("vectors", "distinct-vectors", "vector-links"))
    rows = one_row_per_key(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")), "id", "vector")
    usable = is_finite(F.col("vector")) & F.exists(F.coalesce("vector", F.array()), lambda x: x != 0)
    hashes = [F.when(usable, F.xxhash64(F.lit(i), "vector")).alias(f"h{i}") for i in (1, 2)]
    rows.select("id", *hashes, F.when(usable, F.col("vector")).alias("vector")).write.parquet(path)
    rows = spark.read.parquet(path)
    (rows.filter("h1 IS NOT NULL").groupBy("h1", "h2")
     .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).write.parquet(distinct))
    groups = spark.read.parquet(distinct)
    link_vectors(groups, least_cosine, blocks).write.parquet(found)
    links = spark.read.parquet(found)
    labels = connected_components(links.filter("src != dst").select("src", "dst"))
    counted = (groups.select("h1", "h2", "id", "copies").join(links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links")), "id", "left")
               .join(labels.withColumnRenamed("v", "id"), "id", "left")
               .select(F.struct("h1", "h2").alias("h"), "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("label", "id").alias("component_id")))
    narrow = rows.select("id", F.struct("h1", "h2").alias("h"), F.col("h1").isNull().alias("alone"))
    joined = join_groups(narrow.filter("NOT alone").drop("alone"), counted, "h", "copies").select("id", "n_links", "component_id")
    alone = narrow.filter("alone").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).withColumnRenamed("id", key)
