"""The corpus operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import platform
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from paneltide.llm import byte_bpe, chat, packing, passages, personal_data, quality, simhash, toxicity, vector_search
from paneltide.llm.common import evenly_drawn, tidy
from paneltide.llm.components import connected_components
from paneltide.llm.toxicity import BLOCK_CHARS, blocks_by_length

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts() -> list[str | None]:
    """Random prose with repeated passages, copies, blanks and odd characters; all of it is made up."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta.", "éta", "漢字", "x1", "don't", "\x1c", "of", "the"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(120)
    texts = [prose(rng.randint(1, 90)) for _ in range(12)]
    texts += [prose(9) + " " + shared + " " + prose(9) for _ in range(3)] + [shared, shared, "ab" * 600, "a" * 900]
    return texts + [None, "", "  \n\t ", "one", "two  words\n", " a\n\n b  c ", "<|endoftext|> </s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, cut string, n_chars long").repartition(3).cache()


def plain(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_byte_bpe_equals_tiktoken_and_decodes(spark, docs):
    ranks = byte_bpe.read_ranks(RANKS)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.bpe_of(ranks).ids, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks).withColumn("back", byte_bpe.decoder(spark, ranks)("token_ids"))
    for row in encoded.collect():
        text = row["text"] or ""
        assert row["token_ids"] == own.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


def test_quality_counts():
    text = "a b c\na b c\n\n  \nx $# y\n"
    assert quality.count_text(text)[:5] == (9, 10, 2, 1, 6)
    assert quality.count_text(None) == quality.count_text("") == (0,) * len(quality.COUNTS)


def test_forests_reject_odd_rows_and_keep_usual_ones():
    rng = np.random.default_rng(1)
    usual, odd = rng.normal(5, 0.3, (400, 3)), rng.normal([5, 9, 5], 0.3, (40, 3))
    rows, good = np.vstack([usual, odd]), np.arange(440) < 400
    rejected = quality.QualityForests(rows, good, lost=0.02).excess(rows) >= 0
    assert rejected[good].mean() < 0.06 and rejected[~good].mean() > 0.8


def test_every_labelled_text_counts_for_the_thresholds(spark, monkeypatch):
    """30,000 made-up rows of counts, every tenth of them bad by its many symbols."""
    bad, tallies = F.col("id") % 10 == 0, []
    of = {"n_words": F.lit(100), "word_chars": 400 + F.col("id") % 90, "n_symbols": F.when(bad, 60).otherwise(sum(F.col("id") % n for n in (7, 11, 13)))}
    counts = [of.get(c, F.lit(0)).cast("long").alias(c) for c in quality.COUNTS]
    labelled = spark.range(30_000).select(F.col("id").alias("doc_id"), *counts, F.when(bad, 0).otherwise(1).alias("quality"))
    calibrate = quality.QualityForests.calibrate
    monkeypatch.setattr(quality.QualityForests, "calibrate", lambda self, tally, lost: (tallies.append(tally), calibrate(self, tally, lost))[1])
    forests = quality.fit_forests(labelled)
    for number in range(len(forests.parts)):
        assert tallies[-1][tallies[-1][:, 0] == number][:, 2:4].sum(0).tolist() == [27_000, 3_000]
    rows = np.zeros((2, len(quality.COUNTS)), np.int64)
    rows[:, :3] = [[100, 440, 60], [100, 440, 14]]
    assert (forests.excess(quality.rule_features(rows)) >= 0).tolist() == [True, False]


def test_quality_without_labels_uses_the_fixed_rules(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels).collect()
    assert len(judged) == docs.count()
    assert all(r["kept"] != r["base_failed"] for r in judged)


def test_toxicity_on_held_out_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.9


def test_toxicity_learns_from_every_line():
    clean, toxic = "calm words here\ntalk here", "calm words here\nvile talk here"
    model = toxicity.ToxicityField.fit([clean, toxic] * 20, np.array([0, 1] * 20))
    pairs = np.array([[6 * 20, 0], [20, 0]]) + 1  # of neighbouring words: both clean, clean then toxic, toxic then clean, both toxic
    assert np.allclose(np.exp(model.moves), pairs / pairs.sum(1, keepdims=True))


def test_marginals_equal_enumeration():
    model = toxicity.ToxicityField()
    evidence = np.array([0.3, -1.0, 2.0, 0.5])
    weights = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        score = sum(evidence[i] for i in range(4) if path[i]) + sum(model.moves[a, b] for a, b in zip(path, path[1:], strict=False))
        for i, state in enumerate(path):
            weights[i, state] += np.exp(score)
    found = model.marginals([np.zeros(0), evidence, evidence[:1]])
    assert np.allclose(found[1], weights[:, 1] / weights.sum(1)) and len(found[0]) == 0


def test_chat_reads_back_what_went_in(spark):
    # Made-up turns that spell out the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "[\\INST] <\\\\s>"), (1, 2, None, None), (2, 0, "system", "[/ROLE]"), (2, None, "assistant", "")]
    ranks = byte_bpe.read_ranks(RANKS)
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks)
    back = {r["conv_id"]: r for r in chat.read_conversations(formatted, ranks).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "</s>[INST] ok"), ("assistant", "[\\INST] <\\\\s>"), ("", "")]
    assert [tuple(t) for t in back[2]["turns"]] == [("assistant", ""), ("system", "[/ROLE]")]
    assert back[1]["loss_text"] == "[\\INST] <\\\\s>" and back[2]["loss_text"] == ""


def test_packing_keeps_every_id_once(docs):
    tokenizer = Tokenizer.from_str(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, packing.tokenizer_file(), length=64).collect()
    for doc_id, text in plain(docs).items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["token_bytes"]) for p in own), np.uint32).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    filled = Counter()
    for piece in pieces:
        filled[piece["sequence_id"]] += piece["length"]
    assert all(n == 64 for s, n in filled.items() if s < max(filled))


def test_near_duplicates_equal_brute_force(docs):
    found = simhash.near_duplicates(docs).collect()
    marks = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in found}
    group = {d: d for d in marks}
    for _ in marks:
        group = {d: min(group[e] for e in marks if (marks[d] ^ marks[e]).bit_count() <= 2) for d in marks}
    assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c = ("one two three four five", "six seven eight nine ten", "red green blue black white")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (None, c)])


def test_vantage_tree_finds_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 600, dtype=np.uint64)
    values = np.unique(np.r_[base, base[:200] ^ np.uint64(1 << 40), base[:100] ^ np.uint64(5)])
    at, shard, home = simhash.VantageTree(values, 4).route(values, 2)
    assert home.sum() == len(values)
    places = {}
    for a, s, h in zip(at.tolist(), shard.tolist(), home.tolist(), strict=True):
        places.setdefault(a, {})[s] = h
    for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)), strict=True):
        assert any(s in places[b] and (h or places[b][s]) for s, h in places[a].items())


def test_bands_lose_no_pair_of_fingerprints(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 500, dtype=np.uint64)
    bits = np.uint64(1) << rng.integers(0, 64, (2, 500), dtype=np.uint64)
    values = np.unique(np.r_[base, base ^ bits[0] ^ bits[1], base[:90] ^ bits[1, :90], np.uint64(0)])
    distinct = spark.createDataFrame([(v,) for v in values.view(np.int64).tolist()], "fingerprint long")
    found = connected_components(simhash.near_links(distinct, 2, shard_rows=20)).collect()
    group = {r["node"] & (2**64 - 1): r["component"] for r in found}
    for a, b in np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)):
        assert group[int(values[a])] == group[int(values[b])]
    assert all((np.bitwise_count(values ^ np.uint64(v)) <= 2).sum() > 1 for v in group)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 120)}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)  # small numbers, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, values array<double>"), F.col("vec_id") % 50 == 0, shard_rows=90, query_rows=3)
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_vectors_that_share_an_id_answer_each_other_but_not_themselves(spark):
    rows = [(0, [3.0]), (0, [3.0]), (7, [2.0]), (8, [])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, values array<double>"), F.col("vec_id") == 0, k=2)
    assert Counter(map(tuple, found.collect())) == {(0, 1, 0, 9): 2, (0, 2, 7, 6): 2}
    empty = vector_search.top_k(spark.createDataFrame([(0, []), (1, [])], "vec_id long, values array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in empty.collect()] == [(0, 1, 1, 0)]


def test_columns_with_names_of_inner_ones_pass_unchanged(spark):
    # Made-up address.
    text = "write to someone@mail.example.com " * 30
    names = ["row", "runs", "listed", "others", "identifiers", "at"]
    docs = spark.createDataFrame([(i, text, *names) for i in range(3)], ["doc_id", "text", *names])
    for found in (passages.remove_repeated_bytes(docs), passages.remove_repeated_words(docs), personal_data.redact(docs)):
        assert found.drop("cut").columns == docs.columns
        assert [tuple(r) for r in found.select(*names).collect()] == [tuple(names)] * 3


def test_drawn_rows_are_those_of_lowest_hash(spark):
    ids = spark.range(20_000).repartition(5)
    drawn = {r["id"] for r in evenly_drawn(ids, "id", 50).collect()}
    assert drawn == {r["id"] for r in ids.orderBy(F.xxhash64("id")).limit(50).collect()}
    assert evenly_drawn(ids.limit(7), "id", 50).count() == 7


def test_toxicity_fit_leaves_out_the_longest_texts_beyond_its_bound(spark):
    docs = spark.createDataFrame([(i, "calm words " + ("vile talk" if i % 2 else "here")) for i in range(40)] + [(40, "odd " * 9000), (1, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels, class_chars=5000)
    assert "vile" in model.weights and "odd" not in model.weights


def test_personal_data_by_rule_and_by_context(spark):
    # Made-up addresses and numbers.
    texts = [f"é write to user{i}@mail.example.com or call +1 (555) 555-01{i}{i}" for i in range(5)]
    texts += ["please write to k9-unit", "a@b.c%d@e.f 999.1.1.1 10.0.0.1 4111 1111 1111 1111 0", None, "", "9" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for doc_id, text in enumerate(texts):
        assert [tuple(s) for s in found[doc_id]["email"]] == [m.span() for m in re.finditer(email, text or "")]
    assert len(found[6]["ip"]) == 1 and [tuple(s) for s in found[5]["other"]] == [(16, 23)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert masked[0] == "é write to <email> or call <phone>" and masked[7] is None and masked[5].endswith("<other>")


def test_rules_find_what_plain_searches_find_with_one_search_per_text(spark):
    # Made-up pieces of addresses and numbers.
    rng = random.Random(5)
    pieces = ["a", "é.", "@", "a@b.c", "_d@e.f", "@@", "k9", " ", "\n", " - ", "1.2.3.4", ".5", "999.", "4111 1111 1111 1111", "-0", "+49 (30) 1234567", "漢1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(400)] + [None, "", "@", " 7"]
    marked = personal_data.mark_rules(spark.createDataFrame([(0, t) for t in texts], "doc_id long, text string"))
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "ip": r"[0-9]++(?:\.[0-9]++){3}",
        "card": r"[0-9](?:[ -]?[0-9])++",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    good = {
        "email": lambda m: True,
        "ip": lambda m: all(int(n) < 256 for n in m.split(".")),
        "card": lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    for row in marked.collect():
        text = row["text"] or ""
        for kind, pattern in plain.items():
            assert [tuple(s) for s in row[kind]] == [m.span() for m in re.finditer(pattern, text) if good[kind](m[0])], (kind, text)
        words = [m for m in re.finditer(r"[^ \n]+", text) if re.search("[0-9@]", m[0])]
        before = [text[a:b][-80:].lower() for a, b in zip([0, *(m.end() for m in words)], [m.start() for m in words], strict=False)]
        assert [tuple(w) for w in row["identifiers"]] == [(*m.span(), m[0], b) for m, b in zip(words, before, strict=True)]
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(plain) + 1


def test_numbers_written_with_blanks_are_whole_identifiers(spark):
    # Made-up numbers.
    texts = [f"so call me at +1 (555) 555-01{i:02}, thanks" for i in range(12)]
    texts += ["call me at 555-0199", "call me at 555 123 4567, or at 9", "call me at 030 / 12 34 for 5 days", "call me at 12 10.0.0.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert masked[0] == "so call me at <phone>, thanks"
    assert [masked[i] for i in range(12, 16)] == ["call me at <other>", "call me at <other> or at 9", "call me at <other> for 5 days", "call me at <other> <ip>"]


def test_ordinary_words_before_some_addresses_are_no_context(spark):
    # Made-up addresses.
    texts = [f"one of the user{i}@mail.example.com" for i in range(4)] + ["most of the people " * 200, "the last of the 1990s"]
    texts += [f"please  write to user{i}@mail.example.com" for i in range(4)] + ["write to k9-unit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: len(r["other"]) for r in personal_data.find_personal_data(docs).collect()}
    assert found[5] == 0 and found[10] == 1


def test_word_pairs_and_all_words_are_counted_in_one_pass(spark):
    texts = ["Call  me at one", "call\nme", " call me now ", "call me ", None, "", "a b c d"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    times = personal_data.occurrences(rows, spark.createDataFrame([("call me",), ("not there",)], "pattern string"))
    found = {r["pattern"]: r["times"] for r in times.collect()}
    assert found["call me"] == 2 and "not there" not in found
    assert sum(found.values()) == sum(len(re.split(r"\s+", t)) for t in texts if t is not None)
    assert times._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_repeated_words_equal_brute_force(docs):
    first, texts = {}, plain(docs)
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    for row in passages.remove_repeated_words(docs.drop("cut")).collect():
        words = texts[row["doc_id"]].encode().split()
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < row["doc_id"] for j in range(i, i + 13)}
        assert row["cut"]["kept"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_bytes_equal_brute_force(docs):
    texts = {d: t.encode() for d, t in plain(docs).items()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in passages.remove_repeated_bytes(docs.drop("cut")).collect():
        text = texts[row["doc_id"]]
        gone = {j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        assert hashlib.sha256(bytes(row["cut"]["kept"])).digest() == hashlib.sha256(kept).digest()


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_odd_and_empty_tables(spark, odd, empty):
    table = spark.read.parquet(f"{odd}/documents.parquet").withColumn("others", F.lit(1)).withColumn("email", F.lit("x"))
    table = table.where("false") if empty else table.orderBy("doc_id").limit(150)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, odd)
        assert name == "packing" or out.columns == table.columns
        assert (out.count() == 0) == empty


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="only this C library gives memory back on request")
def test_a_tidy_task_gives_back_the_memory_it_freed():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    kept = []

    def task(batches):
        for _ in batches:
            pieces = [bytes(2_000 + i % 7) for i in range(50_000)]
            kept.append(pieces[-1])  # holds the end of the heap, so that nothing below it is given back unasked
            yield len(pieces)

    before = resident()
    assert list(tidy(task)(iter([1]))) == [50_000]
    assert resident() - before < 40_000_000


def test_blocks_by_length_hold_every_text_once_and_stay_small():
    sizes = np.array([0, 300_000, 5_000_000, 10, 700_000, 0, 900_000, 400_000])
    blocks = blocks_by_length(sizes)
    assert sorted(np.concatenate(blocks).tolist()) == list(range(len(sizes)))
    assert all(sizes[b[:-1]].sum() <= BLOCK_CHARS for b in blocks)
    assert blocks_by_length(sizes[:0]) == []
