"""Whole results of the corpus operators against plain versions on random texts, and very long texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from paneltide.llm import byte_bpe, chat, packing, passages, personal_data, quality, simhash, vector_search

WORD = r"[^\x20\x09-\x0D]+"


def random_texts(letters: str, count: int, longest: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(0, longest))) for _ in range(count)]


def test_quality_counts_equal_plain_ones():
    for text in [*random_texts("ab é#|\n\t\x0b\x1c ", 400, 60, 1), *random_texts("ab \n", 200, 200, 2)]:
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert tuple(quality.count_text(text)[:5]) == expected, text


def test_fingerprints_equal_plain_ones():
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text in ["", "One", "one TWO", *random_texts("aBÉ \n ", 300, 60, 3)]:
        words = re.findall(WORD, text.translate(lower))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) & (2**64 - 1) == bits, text


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_spans_by_rule_equal_plain_ones(spark):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"[^0-9]", "", m)) <= 15),
    }
    # Random characters; any identifier among them is made up.
    texts = random_texts("a@.é-", 300, 40, 4) + random_texts("0125.", 300, 40, 5) + random_texts("1234567890 -", 600, 40, 6)
    rng = random.Random(10)
    numbers = lambda n: "".join(rng.choice("0123456789") + rng.choice(["", "", " ", "-"]) for _ in range(n))
    texts += [f"{numbers(rng.randint(15, 20))}x +{numbers(rng.randint(7, 16))}" for _ in range(600)]
    texts += random_texts("+12() .-x", 300, 60, 7) + ["😀 a@b.c", "4111 1111-1111 1111", "٣.1.1.1.1"]
    rows = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(rows).collect()}
    assert len(found) == len(texts) + 1
    seen = Counter()
    for i, text in enumerate([*texts, ""]):
        for kind, (pattern, valid) in rules.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            seen[kind] += len(expected)
            assert [tuple(s) for s in found[i][kind]] == expected, (kind, text)
    assert min(seen[k] for k in rules) > 5


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up turns from pieces of the template's own marks.
    rng, pieces = random.Random(8), ["</s>", "[INST]", "[/INST]", "\\", "<", "ok", " ", "é", "\n"]
    say = lambda: rng.choice([None, "", "".join(rng.choices(pieces, k=6))])
    turns = [(c, t, rng.choice(["system", "user", "assistant"]), say()) for c in range(-1, 60) for t in range(rng.randint(1, 6))]
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat.conversation_digests(table, ranks).collect()
    assert len(found) == 61
    for row in found:
        mine = [(role, text or "") for c, _, role, text in turns if c == row["conv_id"]]
        loss = "".join(text for role, text in mine if role == "assistant")
        expected = (len(mine), digest("".join(f"{r}\n{t}\n" for r, t in mine)), len(loss), digest(loss))
        assert tuple(row)[1:5] == expected, mine


def test_components_are_scaled_down_to_whole_numbers(spark):
    vectors = [[0.1, -0.1], [0.0, -1 / 512], [3.0, 1e-9], None, [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {r[0]: r[1] for r in table.select("vec_id", vector_search.scaled_values().alias("v")).collect()}
    for i, vector in enumerate(vectors):
        usable = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        assert found[i] == ([math.floor(256 * float(np.float32(x))) for x in vector] if usable else None)


@pytest.mark.parametrize("by", ["words", "bytes"])
def test_a_text_of_many_megabytes_loses_just_what_it_repeats(spark, by):
    numbers = np.random.default_rng(9).integers(0, 2**40, 600_000)
    long, half = " ".join(map(str, numbers)), " ".join(map(str, numbers[:300_000]))
    table = spark.createDataFrame([(1, long), (2, f"before {half} after"), (3, "")], "doc_id long, text string")
    if by == "words":
        kept = {r[0]: r[1] for r in passages.remove_repeated_words(table).select("doc_id", "cut.kept").collect()}
        assert kept == {1: long, 2: "before after", 3: ""}
    else:
        # The blank behind the passage is the same in both texts, so it goes too.
        kept = {r[0]: bytes(r[1]).decode() for r in passages.remove_repeated_bytes(table).select("doc_id", "cut.kept").collect()}
        assert kept == {1: long[len(half) + 1 :], 2: "before after", 3: ""}


@pytest.mark.parametrize("by", ["words", "bytes"])
def test_texts_without_repeats_are_kept_without_python(spark, by):
    texts = [None, "", " \t", "one", " two\x0bthree\x1cfour \n\r five\x00\xa0é ", *random_texts("ab é\t\n\x0b\x0c\r\x1c\x85", 40, 60, 9)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = (passages.remove_repeated_words if by == "words" else passages.remove_repeated_bytes)(table).select("doc_id", "cut.*")
    plain = [(text or "").encode() for text in texts]
    if by == "words":
        expected = [(i, len(raw.split()), 0, b" ".join(raw.split()).decode()) for i, raw in enumerate(plain)]
    else:
        expected = [(i, len(raw), 0, 0, raw) for i, raw in enumerate(plain)]
    assert sorted(map(tuple, found.collect())) == expected
    assert found._jdf.queryExecution().optimizedPlan().toString().count("[cut(") == 1  # for texts with repeats alone


def word_ids(encoder: packing.WordEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, ends = encoder.encode(pa.array(texts, pa.string()))
    return [some.tolist() for some in np.split(ids, ends[:-1])]


@pytest.fixture(scope="module")
def whole_tokenizer():
    tokenizer = Tokenizer.from_str(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_word_ids_equal_those_of_the_tokenizer(whole_tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_PARTS", 2000)  # so that the encoder forgets now and then
    encoder = packing.WordEncoder(packing.tokenizer_file(), end_id=1)
    letters = "abSTsé ÉÀ×÷ßÿª'\\!.,-12\n\t\x0b\x0c\r\x1c\x85\xa0\u0301\u0331HhIİΣσЖж中</w>|_\x00\x7f"
    texts = [None, "", " ", "It's <|endoftext|>, DON'T 2019!", *random_texts(letters, 3000, 30, 11)]
    for some in (texts[:1], texts[:1500], texts[1500:]):
        assert word_ids(encoder, some) == [[*whole_tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in some]


def test_numbers_and_joined_words_are_encoded_by_their_parts(whole_tokenizer):
    texts = ["In 2019, 3.14 (or 22/7)", "state-of-the-art E.G. a+b=c", "Élan... vital!"]
    encoder = packing.WordEncoder(packing.tokenizer_file(), end_id=1)
    encoder.whole = None  # the slow way, word by word, is not needed for these
    assert word_ids(encoder, texts) == [[*whole_tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
