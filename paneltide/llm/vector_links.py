"""Near duplicates among embedding vectors of the same label, by an inverted multi-index.

Each half of the vectors has its own codebook, and the pairs of codes make up a
grid of cells. A vector is filed in one cell and visits the cells nearest to it,
in order of distance, as far as nearly all neighbours at the least similarity lie
within reach; only vectors that meet in a cell are compared.

Many near copies of one vector would all meet in one cell. There, all vectors
within half the greatest angle of the cell's mean are links of each other, so they
are compared with others as one ball. Where its bounds leave open which of its
members are linked to another vector, the members are compared themselves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import read_table, rewritten
from paneltide.llm.components import connected_components

SAMPLE = 16384  # vectors that the codebooks are learnt from
MOST_CODES = 1024  # a half's codebook
BLOCK = 2048  # vectors compared with as many others at a time
NEAR = 1e-9  # angles this close to a bound are compared, not concluded
FOUND = "row long, ball long, links long, other long, settled boolean"


class Grid(NamedTuple):
    """A codebook for each half of the vectors, and how much further than the nearest cell a visit goes."""

    books: tuple[np.ndarray, np.ndarray]
    slack: float

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half to each code, beyond that to the nearest one."""
        parts = np.split(vectors, [self.books[0].shape[1]], axis=1)
        far = [(book**2).sum(1) - 2 * part @ book.T for part, book in zip(parts, self.books, strict=True)]
        return [d - d.min(1, keepdims=True) for d in far]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.excess(vectors))
        return first * len(self.books[1]) + second

    def visits(self, vectors: np.ndarray) -> list[list[int]]:
        """The cells within the slack for each vector, nearest first."""
        first, second = self.excess(vectors)
        orders = first.argsort(1), second.argsort(1)
        return [self._traverse(*row) for row in zip(first, second, *orders, strict=True)]

    def _traverse(self, first: np.ndarray, second: np.ndarray, order: np.ndarray, other: np.ndarray) -> list[int]:
        """Multi-sequence traversal: each cell taken brings in its next neighbour in either half."""
        heap, out = [(0.0, 0, 0)], []
        while heap:
            far, i, j = heapq.heappop(heap)
            if far > self.slack:
                break
            out.append(int(order[i]) * len(other) + int(other[j]))
            if j + 1 < len(other):
                heapq.heappush(heap, (first[order[i]] + second[other[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(order):
                heapq.heappush(heap, (first[order[i + 1]] + second[other[0]], i + 1, 0))
        return out


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """K-means centres; one without points moves to a random point."""
    book = points[rng.permutation(len(points))[:size]]
    for _ in range(12):
        nearest = ((book**2).sum(1) - 2 * points @ book.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[rng.integers(len(points), size=len(book))])
    return book


def fit_grid(sample: np.ndarray, codes: int, least: float, recall: float) -> Grid:
    """Codebooks of ``sample`` (unit vectors) without its near copies, and the slack that reaches ``recall``.

    A large sample of a larger table may hold no two near duplicates, so the
    slack is measured on made neighbours: each sampled vector turned in a random
    direction as far as ``least`` allows, the hardest links to find.
    """
    rng = np.random.default_rng(0)
    earlier = [np.triu(sample[i : i + BLOCK] @ sample.T >= least, i + 1).any(0) for i in range(0, len(sample), BLOCK)]
    distinct = sample[~np.any(earlier, axis=0)]
    half = sample.shape[1] // 2
    grid = Grid((_codebook(distinct[:, :half], codes, rng), _codebook(distinct[:, half:], codes, rng)), 0.0)
    some = distinct[:4096]
    turn = rng.normal(size=some.shape)
    turn -= (turn * some).sum(1, keepdims=True) * some
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-300)
    beside = least * some + np.sqrt(1 - least**2) * turn
    reach, places = [], np.arange(len(some))
    for here, there in ((some, beside), (beside, some)):
        codes_there = [d.argmin(1) for d in grid.excess(there)]
        reach.append(sum(d[places, c] for d, c in zip(grid.excess(here), codes_there, strict=True)))
    return grid._replace(slack=float(np.quantile(np.minimum(*reach), recall)))


def units(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision; missing dimensions count as zero."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _smallest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest name that each side's nodes reach by links between the two sides."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, most).min(1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], most).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare(asking: pa.Table, stored: pa.Table, width: int, least: float) -> pa.Table:
    """Links between visiting balls and those of a cell: their number per ball, and a tie that keeps them together.

    A link counts for the visitor, and for the other side too unless that side
    visits the visitor's cell and so finds the link itself. Pairs that the
    bounds don't settle are returned as such.
    """
    names = ["row", "ball", "links", "other", "settled"]
    out = [np.zeros((0, 5), np.int64)]
    there = {c: stored[c].to_numpy() for c in ("row", "ball", "members", "radius")}
    vectors, angle = units(stored["vector"], width) if len(stored) else None, np.arccos(least)
    visited = stored["visits"].to_pylist()
    steps = max(map(len, visited), default=0)
    visited = np.array([v + [-1] * (steps - len(v)) for v in visited], np.int64).reshape(len(visited), steps)
    for start in range(0, len(asking) if len(stored) else 0, BLOCK):
        some = asking.slice(start, BLOCK)
        here = {c: some[c].to_numpy() for c in ("row", "ball", "members", "radius", "cell")}
        cosine = units(some["vector"], width) @ vectors.T
        reach = here["radius"][:, None] + there["radius"]
        apart = np.arccos(np.clip(cosine, -1, 1))
        other = here["row"][:, None] != there["row"]
        linked = np.where(reach == 0, cosine >= least, apart + reach <= angle - NEAR) & other
        open_ = (reach > 0) & ~linked & (apart - reach <= angle + NEAR) & other
        finds_itself = np.zeros_like(linked)
        for step in range(steps):
            finds_itself |= visited[:, step] == here["cell"][:, None]
        rows, columns = linked.any(1), linked.any(0)
        if rows.any():
            left, right = _smallest(linked[np.ix_(rows, columns)], here["ball"][rows], there["ball"][columns])
            once = linked & ~finds_itself
            for side, kept, links, tie in (
                (here, rows, linked @ there["members"], left),
                (there, columns, here["members"] @ once, right),
            ):
                out.append(np.column_stack([side["row"][kept], side["ball"][kept], links[kept], tie, np.ones(len(tie), np.int64)]))
        i, j = np.nonzero(open_ & (~finds_itself | (here["ball"][:, None] < there["ball"])))
        out.append(np.column_stack([here["row"][i], here["ball"][i], 0 * i, there["ball"][j], 0 * i]))
    table = np.concatenate(out)
    return pa.table([*table[:, :4].T, table[:, 4].astype(bool)], names=names)


def _met(asking: DataFrame, stored: DataFrame, width: int, least: float) -> DataFrame:
    """``compare`` of all that share a ``place``; crowded places are dealt to several tasks in blocks."""
    crowds = asking.groupBy("place").agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    asking = asking.join(crowds, "place", "left").withColumn("i", part).withColumn("j", every).drop("parts")
    stored = stored.join(crowds, "place", "left").withColumn("j", part).withColumn("i", every).drop("parts")
    stored = stored.toDF(*stored.columns)  # columns of its own, as both sides may come from one table
    pairs = asking.groupBy("place", "i", "j").cogroup(stored.groupBy("place", "i", "j"))
    return pairs.applyInArrow(lambda a, b: compare(a, b, width, least), FOUND)


def _cosine(a: str, b: str) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def linked_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.98) -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links (others of its label with a cosine of ``least``), component_id and kept.

    ``vectors`` has vec_id, embedding and label; other columns are left out.
    ``component_id`` is the smallest vec_id that links lead to, and the row with
    that id is kept. ``recall`` is the share of the hardest links that the visits
    are laid out to find; each link found is exact. Rows whose label is null, or
    whose vector is null, zero or holds null or non-finite numbers, have no
    links. Repeated rows are links of each other. An empty table gives no rows.
    """
    known = rewritten(vectors.select("vec_id", "label", F.col("embedding").alias("vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = known.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    count, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone
    share = F.pmod(F.xxhash64("row"), F.lit(2**40)) < int(2**40 * min(1, SAMPLE / count))
    sample = units(usable.where(share).select("vector").limit(2 * SAMPLE).toArrow()["vector"], width)
    grid = fit_grid(sample, min(MOST_CODES, 2 + int((count / BLOCK) ** 0.5)), least, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = units(batch["vector"], width)
            yield batch.append_column("cell", pa.array(grid.cells(vectors))).append_column("unit", pa.array(list(vectors), pa.list_(pa.float64())))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = grid.visits(units(batch["vector"], width)) if len(batch) else []
            own = batch["cell"].to_pylist()
            visits = [v if c in v else [c, *v] for v, c in zip(near, own, strict=True)]
            yield batch.append_column("visits", pa.array(visits, pa.list_(pa.int64())))

    fields = usable.select("row", "label", "vector")
    ddl = lambda df: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    filed = fields.mapInArrow(file, ddl(fields) + ", cell long, unit array<double>")
    mean = vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean")
    middles = filed.groupBy("label", "cell").agg(mean, (-1 - F.min("row")).alias("middle"))
    near = F.acos(F.least(F.lit(1.0), _cosine("unit", "mean")))
    placed = filed.join(middles, ["label", "cell"]).withColumn("angle", near)
    inside = F.col("angle") <= float(np.arccos(least)) / 2 - NEAR
    placed = placed.select("row", "label", "cell", "vector", F.when(inside, F.col("middle")).otherwise(F.col("row")).alias("ball"), "angle", F.when(inside, F.col("mean")).alias("mean"))
    placed = rewritten(placed, "placed")

    cores = placed.where("ball < 0").groupBy("ball", "label", "cell").agg(F.first("mean").alias("vector"), F.count("*").alias("members"), F.max("angle").alias("radius"))
    lone = placed.where("ball >= 0").select("ball", "label", "cell", F.col("vector").cast("array<double>").alias("vector"), F.lit(1).cast("long").alias("members"), F.lit(0.0).alias("radius"))
    balls = cores.unionByName(lone).withColumn("row", F.col("ball"))
    balls = rewritten(balls.mapInArrow(visit, ddl(balls) + ", visits array<long>"), "balls")
    met = _met(
        balls.withColumn("place", F.explode("visits")).withColumn("place", F.struct("label", "place")),
        balls.withColumn("place", F.struct("label", F.col("cell").alias("place"))),
        width,
        least,
    )
    met = rewritten(met, "met")
    # Balls are numbered below zero and single vectors from zero, so an open pair's smaller number is a ball.
    pairs = met.where("NOT settled").select(F.least("ball", "other").alias("place"), F.greatest("ball", "other").alias("ball")).distinct()
    member = placed.select("row", "ball", "cell", F.col("vector").cast("array<double>").alias("vector"), F.lit(1).cast("long").alias("members"), F.lit(0.0).alias("radius"), F.array().cast("array<long>").alias("visits"))
    hosts = member.withColumn("place", F.col("ball")).join(pairs.select("place").distinct(), "place", "left_semi")
    singly = rewritten(_met(member.join(pairs, "ball"), hosts, width, least), "members")

    ties = met.where("settled").union(singly).select(F.col("ball").alias("a"), F.col("other").alias("b"))
    groups = connected_components(ties).select(F.col("node").alias("ball"), "component")
    whole = met.where("settled").groupBy("ball").agg(F.sum("links").alias("of_ball")).join(cores.select("ball", "members"), "ball", "full")
    whole = whole.select("ball", (F.coalesce("of_ball", F.lit(0)) + F.coalesce("members", F.lit(1)) - 1).alias("of_ball"))
    own = singly.groupBy("row").agg(F.sum("links").alias("of_row"))
    found = placed.select("row", "ball").join(whole, "ball", "left").join(groups, "ball", "left").join(own, "row", "left")
    found = known.select("row", "vec_id").join(found, "row", "left").select(
        "vec_id",
        (F.coalesce("of_ball", F.lit(0)) + F.coalesce("of_row", F.lit(0))).alias("n_links"),
        F.coalesce("component", "ball").alias("component"),
    )
    found = rewritten(found, "links")
    first = found.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("first"))
    named = found.join(first, "component", "left").select("vec_id", "n_links", F.coalesce("first", "vec_id").alias("component_id"))
    return named.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``linked_vectors`` of the embeddings table."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
