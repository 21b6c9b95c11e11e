"""Merkle manifest of a dataset: one digest for all of it, and a proof for each row.

A row's leaf is the digest of its fields. Each part of the dataset, such as the
documents of one language, has a binary tree over its leaves in order of their
key, and another tree over the parts' roots gives the digest of the dataset. With
its proof, anyone can tell whether a row is the one that went into the dataset,
without the other rows.

Trees are built in blocks of at most 2^10 nodes. In a block, the binary digits of
a node's rank are grouped away one after the other, lowest first, which nests the
two children of every node in it; one transform of the finished block then lists
every leaf with the digests beside its way up. The blocks' own roots are the
nodes of the next, 1,024 times smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed
from paneltide.operators.ordering import numbered

BITS = 10  # a block holds at most 2^BITS nodes
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` if missing."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(steps: Column, leaf: Column) -> Column:
    """The dataset's digest as it follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of a proof: all digests beside the way from the leaf to the root, in order."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per (part, block): its root and, under ``c``, the children of every node.

    ``nodes`` has part, rank (from 0), height (levels of the part's tree that are
    still to build), hash and entry. A block lies in one task from the first
    digit to the last.
    """
    digits = [F.getbit("rank", F.lit(i)).alias(f"d{i}") for i in range(BITS)]
    block = F.shiftright("rank", BITS).alias("block")
    level = nodes.select("part", block, "height", *digits, F.struct("hash", "entry").alias("node"))
    level = level.repartition("part", "block")
    for i in range(BITS):
        left = [f"d{j}" for j in range(i + 1, BITS)]
        pair = F.sort_array(F.collect_list(F.struct(F.col(f"d{i}").alias("digit"), "node")))
        level = level.groupBy("part", "block", "height", *left).agg(pair.alias("c"))
        below = F.transform("c", lambda child: child["node"]["hash"])
        joint = F.when(F.col("height") > i, digest(F.array_join(below, ""))).otherwise(below[0])
        level = level.select("part", "block", "height", *left, F.struct(joint.alias("hash"), "c").alias("node"))
    return level


def _leaves(node: Column, height: Column, above: Column) -> Column:
    """All leaves of a block, each with its steps up to the block's root and then those ``above`` it."""

    def within(node: Column, level: int, steps: list[Column]) -> Column:
        if level < 0:
            own = F.filter(F.array(*reversed(steps)), lambda s: s.isNotNull())
            return F.array(F.struct(node["hash"].alias("hash"), node["entry"].alias("entry"), F.concat(own, above).alias("steps")))

        def child(one: Column) -> Column:
            other = F.when(F.size(node["c"]) == 2, node["c"][F.lit(1) - one["digit"]]["node"]["hash"]).otherwise("")
            left = one["digit"] == 0
            step = F.struct(F.when(left, "").otherwise(other).alias("before"), F.when(left, other).otherwise("").alias("after"))
            return within(one["node"], level - 1, [*steps, F.when(height > level, step)])

        return F.flatten(F.transform(node["c"], child))

    return within(node, BITS - 1, [])


def _height(size: Column) -> Column:
    """Levels of a binary tree over ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _climbed(nodes: DataFrame, in_parts: bool) -> DataFrame:
    """(part, hash, entry, steps, subroot, root) of every node, with its steps up to the root of all parts.

    A block meets the steps above it in a grouping by its number, which takes one
    row for each.
    """
    blocks = checkpointed(_nested(nodes))
    top = F.col("node.hash").alias("hash")
    if not blocks.where(F.col("height") > BITS).isEmpty():
        higher = F.greatest(F.col("height") - BITS, F.lit(0)).alias("height")
        up = _climbed(blocks.select("part", F.col("block").alias("rank"), higher, top, F.struct("part", "block").alias("entry")), in_parts)
    elif in_parts:
        roots = numbered(blocks.select("part", "block", top), [], [F.col("part").asc()])
        entry = F.struct("part", "block").alias("entry")
        up = _climbed(roots.select(F.lit(0).alias("part"), (F.col("position") - 1).alias("rank"), _height(F.col("group_rows")).alias("height"), "hash", entry), False)
        up = up.withColumn("subroot", F.col("hash"))
    else:
        up = blocks.select(F.struct("part", "block").alias("entry"), F.array().cast(STEPS).alias("steps"), top.alias("subroot"), top.alias("root"))
    ways = up.select("entry.part", "entry.block", F.struct("steps", "subroot", "root").alias("way"))
    met = blocks.select("part", "block", F.struct("height", "node").alias("tree")).unionByName(ways, allowMissingColumns=True)
    met = met.groupBy("part", "block").agg(F.first("tree", True).alias("tree"), F.first("way", True).alias("way"))
    leaves = F.explode(_leaves(F.col("tree.node"), F.col("tree.height"), F.col("way.steps"))).alias("leaf")
    return met.select("part", leaves, "way.subroot", "way.root").select("part", "leaf.*", "subroot", "root")


def prove(rows: DataFrame, leaf: Column, part: str, key: str) -> DataFrame:
    """(row, leaf, steps, subroot, root) of every row: its digest, its proof, and the digests of its part and of all.

    ``row`` holds the given columns, whatever their names, so pass only those
    that are needed further on. Parts follow their name and the leaves of a part
    ``key``, missing ones first in both; rows that share a key follow their
    digest, and repeated rows are leaves of their own. An empty table has no
    proofs. Only digests and the given columns are sorted, never long texts
    that merely enter ``leaf``.
    """
    hashed = checkpointed(rows.select(F.col(part).alias("part"), F.col(key).alias("key"), leaf.alias("hash"), F.struct("*").alias("entry")))
    ranked = numbered(hashed, ["part"], [F.col("key").asc(), F.col("hash").asc()], "place", "size")
    nodes = ranked.select("part", (F.col("place") - 1).alias("rank"), _height(F.col("size")).alias("height"), "hash", "entry")
    return _climbed(nodes, True).select(F.col("entry").alias("row"), F.col("hash").alias("leaf"), "steps", "subroot", "root")


def document_leaf(n_chars: Column) -> Column:
    """Digest of a document's fields, with ``n_chars`` as given."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))


def verified_documents(docs: DataFrame, shown: Column) -> DataFrame:
    """Per document: its place in the manifest of ``docs``, and whether the copy that was shown belongs there.

    ``shown`` is the number of characters that the copy claims; its other fields
    are those of the document. ``folded_root`` follows from the copy and the
    document's proof, and ``verified`` says that it is the manifest's root. Null
    fields count as such, and languages are the manifest's parts.
    """
    as_shown = F.when(shown.eqNullSafe(F.col("n_chars")), None).otherwise(document_leaf(shown))
    rows = docs.select("doc_id", "lang", as_shown.alias("as_shown"), document_leaf(F.col("n_chars")).alias("own"))
    proven = prove(rows, F.col("own"), "lang", "doc_id")
    root = folded(F.col("steps"), F.coalesce("row.as_shown", "leaf"))
    out = proven.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"), root.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
