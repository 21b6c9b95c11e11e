"""The dataset manifest against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paneltide.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    fields = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return h(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the digests beside its way up."""
    beside, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(own):
            beside[i] += [nodes[place ^ 1]] if place ^ 1 < len(nodes) else []
        own = [place // 2 for place in own]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def plain_manifest(rows) -> dict:
    """(leaf, subroot, root, proof) by doc_id."""
    parts: dict = {}
    for row in rows:
        parts.setdefault(row["lang"], []).append(row)
    names = sorted(parts, key=lambda n: (n is not None, (n or "").encode()))
    trees = []
    for name in names:
        parts[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
        trees.append(plain_tree([plain_leaf(r) for r in parts[name]]))
    root, above = plain_tree([t[0] for t in trees])
    return {
        (row["doc_id"], plain_leaf(row)): (subroot, root, h(*beside[i], *up))
        for name, (subroot, beside), up in zip(names, trees, above, strict=True)
        for i, row in enumerate(parts[name])
    }


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, hash int"


@pytest.mark.parametrize("bits", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BITS", bits)
    sizes = {"en": 37, None: 5, "": 1, "é": 16, "de": 2, "zz": 3}
    made = [(100 * p + i, f"text é {i}" * (i % 4), lang, None if i % 5 == 0 else "web", None if i % 3 == 0 else i, "x", 1)
            for p, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    made += [(None, None, "en", None, None, None, None)]
    docs = spark.createDataFrame(made, SCHEMA).repartition(5)
    expected = plain_manifest(docs.collect())
    got = manifest.verified_documents(docs, F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))).collect()
    assert len(got) == len(made)
    for row in got:
        assert expected[row["doc_id"], row["leaf"]] == (row["subroot"], row["root"], row["proof_sha256"])
    honest = {d[0] for d in made if d[0] is None or d[0] % 2 or d[4] is None}
    assert {r["doc_id"] for r in got if r["verified"]} == honest


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_have_no_proof(spark):
    twice = spark.createDataFrame([(1, "a", "en", "web", 1, None, None)] * 3, SCHEMA)
    got = manifest.verified_documents(twice, F.col("n_chars")).collect()
    assert len(got) == 3 and all(r["verified"] for r in got) and len({r["proof_sha256"] for r in got}) == 2
    assert manifest.verified_documents(twice.where("doc_id > 1"), F.col("n_chars")).collect() == []
