"""Toxicity by a linear-chain conditional random field over a text's words.

The field has two states, clean and toxic. A word's evidence for the toxic
state is a sum of weights for its first four, five and six letters, so that
unseen forms of a known stem count too. Forward and backward passes give
each word's probability of being toxic; a document's score is a logistic
function of these, and words above one half are its offending spans.

Only documents are labelled. A word of a toxic document counts as toxic in
training if it or its stem is found almost only in toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneltide.llm.common import evenly_drawn, read_table, tidy

REMEMBERED_WORDS = 200_000
BLOCK_CHARS = 1_000_000
not_letters = re.compile(r"[\W\d_]+").sub


def word_parts(word: str) -> set[str]:
    """What a word is known by: the first four, five and six of its letters, in lower case."""
    word = word.lower()
    if not word.isalpha():
        word = not_letters("", word)
    return {word[:4], word[:5], word[:6]}


def blocks_by_length(sizes: np.ndarray) -> list[np.ndarray]:
    """The places of all texts, longest first, in blocks of a bounded total size (or one long text)."""
    order = np.argsort(-sizes, kind="stable")
    block = (np.cumsum(sizes[order]) - sizes[order]) // BLOCK_CHARS
    return np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []


class WordTable:
    """The distinct words of the training texts, each with the numbers of its parts."""

    def __init__(self, texts: list[str]):
        self.word_ids: dict[str, int] = {}
        self.texts = [np.array([self.word_ids.setdefault(w, len(self.word_ids)) for w in t.split()], np.int64) for t in texts]
        self.part_ids: dict[str, int] = {}
        own = [[self.part_ids.setdefault(p, len(self.part_ids)) for p in sorted(word_parts(w))] for w in self.word_ids]
        self.starts = np.r_[0, np.cumsum([len(o) for o in own])].astype(np.int64)
        self.parts = np.array([p for o in own for p in o], np.int64)

    def spread(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All parts of the given words, and for each part the place of its word."""
        counts = self.starts[words + 1] - self.starts[words]
        owner = np.repeat(np.arange(len(words)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.parts[self.starts[words][owner] + inside], owner

    def toxic_words(self, toxic: np.ndarray, least: int = 4, purity: float = 0.97) -> np.ndarray:
        """Which words have a part found in at least ``least`` toxic texts and hardly in clean ones.

        The rates allow for how many texts of each class there are.
        """
        counts = np.zeros((2, len(self.part_ids)))
        for words, label in zip(self.texts, toxic, strict=True):
            counts[int(label)][np.unique(self.spread(np.unique(words))[0])] += 1
        clean, bad = (counts[0] + 0.5) / max(1, (toxic == 0).sum()), counts[1] / max(1, (toxic == 1).sum())
        marked = (counts[1] >= least) & (bad >= purity * (bad + clean))
        words = np.repeat(np.arange(len(self.word_ids)), np.diff(self.starts))
        return np.bincount(words, marked[self.parts], len(self.word_ids)) > 0


@dataclass
class ToxicityField:
    """Weights of the field and of the document score."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.log(np.array([[0.98, 0.02], [0.7, 0.3]])))
    bias: float = -4.0
    score_weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 0.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def evidence(self, texts: Iterable[str]) -> list[np.ndarray]:
        """For each text, each word's log odds of the toxic state on its own."""
        out, weight = [], self.weights.get
        for text in texts:
            words = text.split()
            if new := [w for w in set(words) if w not in self.known]:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                    new = list(set(words))
                for word in new:
                    self.known[word] = self.bias + sum(weight(p, 0.0) for p in word_parts(word))
            out.append(np.fromiter(map(self.known.__getitem__, words), np.float64, len(words)))
        return out

    def marginals(self, evidence: list[np.ndarray]) -> list[np.ndarray]:
        """Each word's probability of the toxic state, given its whole text.

        All texts move on together, longest first, word by word: at step t only
        the texts with more than t words take part.
        """
        order = sorted(range(len(evidence)), key=lambda i: -len(evidence[i]))
        lengths = np.array([len(evidence[i]) for i in order], np.int64)
        if not len(lengths) or lengths[0] == 0:
            return [np.zeros(0) for _ in evidence]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        starts = np.r_[0, np.cumsum(active)]
        places = [starts[: n] + row for row, n in enumerate(lengths)]
        flat = np.empty(starts[-1])
        for i, at in zip(order, places, strict=True):
            flat[at] = evidence[i]
        (stay, go), (back, keep) = np.exp(self.moves)
        forward, after = flat.copy(), np.zeros_like(flat)
        for t in range(1, len(active)):
            odds = np.exp(np.clip(forward[starts[t - 1] : starts[t - 1] + active[t]], -50, 50))
            forward[starts[t] : starts[t + 1]] += np.log((go + keep * odds) / (stay + back * odds))
        for t in range(len(active) - 2, -1, -1):
            there = slice(starts[t + 1], starts[t + 2])
            odds = np.exp(np.clip(after[there] + flat[there], -50, 50))
            after[starts[t] : starts[t] + active[t + 1]] = np.log((back + keep * odds) / (stay + go * odds))
        chance = 1 / (1 + np.exp(-np.clip(forward + after, -50, 50)))
        out: list[np.ndarray] = [np.zeros(0)] * len(evidence)
        for i, at in zip(order, places, strict=True):
            out[i] = chance[at]
        return out

    def chances(self, texts: list[str]) -> list[np.ndarray]:
        """``marginals`` of whole texts, block by block."""
        out: list[np.ndarray] = [np.zeros(0)] * len(texts)
        for some in blocks_by_length(np.array([len(t) for t in texts], np.int64)):
            for j, chance in zip(some, self.marginals(self.evidence(texts[j] for j in some)), strict=True):
                out[j] = chance
        return out

    @staticmethod
    def summary(chances: list[np.ndarray]) -> np.ndarray:
        """What the document score looks at: a constant, the surest word, and how many toxic words are expected."""
        return np.array([[1.0, c.max(initial=0.0), np.log1p(c.sum())] for c in chances]).reshape(-1, 3)

    def score(self, chances: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.summary(chances) @ self.score_weights))

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, rounds: int = 12, rate: float = 1.0) -> ToxicityField:
        """Learn from whole texts and their labels by gradient ascent on the likelihood of the word tags."""
        model = cls()
        if not len(texts) or toxic.all() or not toxic.any():
            return model
        table = WordTable(texts)
        suspect = table.toxic_words(toxic)
        # A line is a sequence of its own in training.
        lines = []
        for text, words, label in zip(texts, table.texts, toxic, strict=True):
            ends = np.cumsum([len(line.split()) for line in text.split("\n")])
            for line in np.split(words, ends[:-1]):
                if len(line):
                    lines.append((line, suspect[line] & bool(label)))
        tags = [tag for _, tag in lines]
        offsets = np.r_[0, np.cumsum([len(tag) for tag in tags])]
        part, owner = table.spread(np.concatenate([line for line, _ in lines]))
        truth = np.concatenate(tags).astype(np.float64)
        pairs = np.zeros((2, 2)) + 1
        for tag in tags:
            np.add.at(pairs, (tag[:-1].astype(int), tag[1:].astype(int)), 1)
        model.moves = np.log(pairs / pairs.sum(1, keepdims=True))
        weights, squares = np.zeros(len(table.part_ids)), np.full(len(table.part_ids), 1e-6)
        for _ in range(rounds):
            scores = model.bias + np.bincount(owner, weights[part], len(truth))
            chance = np.concatenate(model.marginals(np.split(scores, offsets[1:-1])))
            step = np.bincount(part, (truth - chance)[owner], len(weights)) - 0.01 * weights
            squares += step * step
            weights += rate * step / np.sqrt(squares)
        model.weights = {p: w for p, w in zip(table.part_ids, weights.tolist(), strict=True) if abs(w) > 1e-3}
        model._fit_score(texts, toxic)
        return model

    def _fit_score(self, texts: list[str], toxic: np.ndarray) -> None:
        """Newton steps for the logistic document score."""
        x = self.summary(self.chances(texts))
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (toxic - p) - 0.1 * w
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        self.score_weights = w


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1_500, class_chars: int = 30_000_000) -> ToxicityField:
    """Fit on at most ``per_class`` toxic and as many clean documents, drawn evenly by a hash of the id.

    ``labels`` gives ``toxic`` (0 or 1) by ``doc_id``; rows without it are left out.
    Rows that share an id count as one document. Should the texts drawn for a
    class hold more than ``class_chars`` characters, its longest ones are left out.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    drawn = [evenly_drawn(known.where(F.col("toxic") == k), "doc_id", per_class) for k in (0, 1)]
    texts = docs.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.length("text"), "doc_id"))
    rows = texts.withColumn("so_far", so_far).where(F.col("so_far") <= class_chars).orderBy("doc_id").collect()
    return ToxicityField.fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityField) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, the character offsets of offending words.

    Whole texts are read; null and empty ones get the score of a text without
    toxic words. Repeated rows get equal scores, and an empty table gives no rows.
    Other columns pass unchanged; any named like these two are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, spans array<struct<start:int,end:int>>")
    @tidy
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:  # it may hold thousands of texts, so only a block of them is unpacked at a time
            scores, spans = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for some in blocks_by_length(pc.fill_null(pc.binary_length(batch), 0).to_numpy().astype(np.int64)):
                texts = [batch[i].as_py() or "" for i in some.tolist()]
                chances = shared.value.marginals(shared.value.evidence(texts))
                scores[some] = shared.value.score(chances)
                for place, text, chance in zip(some.tolist(), texts, chances, strict=True):
                    if hits := set(np.flatnonzero(chance >= 0.5).tolist()):
                        spans[place] = [{"start": m.start(), "end": m.end()} for i, m in enumerate(re.finditer(r"\S+", text)) if i in hits]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, kind)], ["score", "spans"])
        shared.value.known.clear()

    judged = docs.withColumn("toxicity", judge("text"))
    return judged.withColumn("toxic_spans", F.col("toxicity.spans")).withColumn("toxicity", F.col("toxicity.score"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt without the labels of held-out ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
