"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A tree parts the 64-bit fingerprints by their Hamming distance from chosen
points. By the triangle inequality, two fingerprints within some reach of each
other have distances from any point that differ by that reach at most; so a
fingerprint near a boundary also visits the shard on its other side, and each
shard finds its own pairs exactly.

Over all 64 bits most fingerprints lie near some boundary. So each of a few bands
of bits has a tree of its own: fingerprints that differ in two bits are equal in
one of three bands, and there their reach is zero and nobody has to visit. Each
fingerprint then goes to one shard for each band, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed, evenly_drawn, read_table
from paneltide.llm.components import connected_components
from paneltide.llm.repeats import mixed

SHARD = 4096
MOST_LEVELS = 10


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Only A to Z are lower-cased; words are runs of anything but ASCII white
    space. A text of fewer words is one shingle; one without words gets zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(np.int64)[0])


def fingerprints(text: str, shingle: int) -> Column:
    """``fingerprint`` of a column of whole texts."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(compute, "long")(text)


class VantageTree:
    """A balanced tree over a sample; node i has the children 2i+1 and 2i+2, and the last level are shards."""

    def __init__(self, sample: np.ndarray, levels: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.levels, self.points, self.radii = levels, np.zeros(2**levels - 1, np.uint64), np.zeros(2**levels - 1, np.int64)
        groups = {0: sample}
        for node in range(2**levels - 1):
            group = groups.pop(node)
            self.points[node] = random.choice(group if len(group) else sample)
            distance = np.bitwise_count(group ^ self.points[node]).astype(np.int64)
            self.radii[node] = np.median(distance) if len(group) else 32
            groups[2 * node + 1], groups[2 * node + 2] = group[distance <= self.radii[node]], group[distance > self.radii[node]]

    def route(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``values``, their shards, and whether each is at home there or visits.

        Of two fingerprints that a node parts, the outer one visits the inner
        side; that is enough for them to meet once.
        """
        at, node, home = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
        for _ in range(self.levels):
            distance = np.bitwise_count(values[at] ^ self.points[node]).astype(np.int64) - self.radii[node]
            inner, outer = np.where(home, distance <= 0, distance <= reach), np.where(home, distance > 0, distance > -reach)
            visit = home & outer & (distance <= reach)
            at = np.concatenate([at[inner], at[outer], at[visit]])
            home = np.concatenate([home[inner], home[outer], np.zeros(visit.sum(), bool)])
            node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2, 2 * node[visit] + 1])
        return at, node, home


def link_shard(values: np.ndarray, homes: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all pairs of a shard within ``reach``; its first ``homes`` values are at home.

    Pairs are found in blocks and merged at once, so that a dense group leaves
    one link for each member, not one for each pair.
    """
    root = np.arange(len(values))
    step = max(1, 4_000_000 // max(1, len(values)))
    for start in range(0, homes, step):
        near = np.bitwise_count(values[start : min(start + step, homes), None] ^ values[None, start:]) <= reach
        first, second = np.nonzero(near)
        first, second = first + start, second + start
        while len(first):
            a, b = root[first], root[second]
            open_ = a != b
            first, second, a, b = first[open_], second[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    tied = np.flatnonzero(root != np.arange(len(values)))
    return values[tied], values[root[tied]]


def bands_of(count: int) -> np.ndarray:
    """Masks that part 64 bits into ``count`` bands."""
    edges = [64 * i // count for i in range(count + 1)]
    return np.array([2**high - 2**low for low, high in zip(edges, edges[1:], strict=False)], np.uint64)


def near_links(distinct: DataFrame, max_bits: int, shard_rows: int = SHARD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    The trees are built on a sample of at most 65,536 fingerprints and have at most
    1,024 shards. Where these would grow beyond about ``shard_rows``, a hash of the
    band parts them further.
    """
    spark, count = distinct.sparkSession, distinct.count()
    levels = min(MOST_LEVELS, max(0, int(np.ceil(np.log2(max(1, count / shard_rows))))))
    parts = max(1, -(-count // (shard_rows * 2**levels)))
    sample = np.array([r[0] for r in evenly_drawn(distinct, "fingerprint", 64 * 2**levels).collect()], np.int64).view(np.uint64)
    trees = spark.sparkContext.broadcast([(band, VantageTree(sample & band, levels)) for band in bands_of(max_bits + 1)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for number, (band, tree) in enumerate(trees.value):
                at, leaf, _ = tree.route(values & band, 0)
                part = (mixed(values[at] & band) % np.uint64(parts)).astype(np.int64)
                shard = ((number << levels) + leaf) * parts + part
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values[at].view(np.int64))], ["shard", "fingerprint"])

    def link(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = link_shard(values, len(values), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = distinct.mapInArrow(route, "shard long, fingerprint long")
    return routed.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are compared once. Null, empty and blank texts share fingerprint
    zero. An empty table gives no rows; repeated rows give repeated results.
    """
    marked = checkpointed(docs.select("doc_id", fingerprints("text", shingle).alias("fingerprint")))
    groups = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(groups.select("fingerprint"), max_bits))
    tied = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    tied = tied.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = tied.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = tied.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
