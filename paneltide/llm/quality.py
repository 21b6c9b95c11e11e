"""Quality rules on whole texts, with an isolation forest over their statistics.

A text's statistics are simple counts. Two fixed rules reject texts that are
very short or mostly repetition. The isolation forest judges the rest: random
splits part unusual statistics from the others early, so a short path through
the trees marks an anomaly. As the method has it, each tree grows on a few texts of
its own, drawn from all that are labelled good. The score from which a text is
rejected is set on every labelled text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed, evenly_drawn, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?"
DIGITS = b"0123456789"
TREES, TREE_ROWS = 50, 256
STEPS = 10_000  # scores from 0 to 1 are told apart in this many steps to set a threshold
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits"]


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``. A missing text counts as an empty one.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line. ``n_repeat_words`` counts
    words inside three-word windows that occur twice or more in the text.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeats = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift : shift + len(starts)] |= starts
        repeats = int(covered.sum())
    without = [len(raw) - len(raw.translate(None, some)) for some in (SYMBOLS, CAPITALS, MARKS, DIGITS)]
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE.encode()))
    return (len(words), len(text) - spaces, without[0], len(lines) - len(set(lines)), repeats, *without[1:])


def count_texts(texts: pa.Array) -> pa.Array:
    """``count_text`` of each text, as a struct."""
    rows = np.array([count_text(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)


def rule_features(counts: np.ndarray) -> np.ndarray:
    """Statistics that the forest splits on, from rows of counts: rates, which do not grow with a text's length."""
    words, chars, symbols, lines, repeats, capitals, marks, digits = counts.astype(np.float64).T
    n = np.maximum(words, 1)
    return np.column_stack(
        [chars / n, symbols / n, lines / n, repeats / n, capitals / np.maximum(chars, 1), marks / n, digits / np.maximum(chars, 1)]
    )


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over n points ends a search."""
    n = np.maximum(n, 1).astype(np.float64)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Trees in arrays of shape (trees, nodes); the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    scale: float
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, sample: int = TREE_ROWS, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        levels = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        shape = (trees, 2 ** (levels + 1) - 1)
        forest = cls(np.full(shape, -1, np.int64), np.zeros(shape), np.zeros(shape), 1.0)
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]
            forest._grow(tree, 0, 0, levels, chosen, random)
        forest.scale = float(max(_expected_depth(np.array(min(sample, len(rows)))), 1e-9))
        return forest

    def _grow(self, tree: int, node: int, depth: int, levels: int, rows: np.ndarray, random: np.random.Generator) -> None:
        low, high = rows.min(0), rows.max(0)
        usable = np.flatnonzero(high > low)
        if depth == levels or len(rows) < 2 or not len(usable):
            self.depth[tree, node] = depth + _expected_depth(np.array(len(rows)))
            return
        feature = random.choice(usable)
        split = random.uniform(low[feature], high[feature])
        left = rows[:, feature] <= split
        self.feature[tree, node], self.split[tree, node] = feature, split
        self._grow(tree, 2 * node + 1, depth + 1, levels, rows[left], random)
        self._grow(tree, 2 * node + 2, depth + 1, levels, rows[~left], random)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score of each row, from 0 (usual) to 1 (isolated at once)."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[each, np.maximum(feature[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


def calibrated_threshold(good: np.ndarray, bad: np.ndarray, lowest: np.ndarray, highest: np.ndarray, lost: float) -> float:
    """The lowest score to reject at which no more than ``lost`` of the good rows go.

    ``good`` and ``bad`` count the rows at each of some ascending steps, and ``lowest`` and
    ``highest`` are the scores at its ends. Among the thresholds that keep this bound, it
    is the one that gains the most bad rows for each good one lost.
    """
    if not good.sum() or not bad.sum():
        return float("inf")
    false, true = (np.cumsum(n[::-1])[::-1] / n.sum() for n in (good, bad))
    gain = np.where(false <= lost, true - 5 * false, -1.0)
    best = int(gain.argmax())
    if gain[best] <= 0:
        return float("inf")
    below = highest[best - 1] if best else lowest[best]
    return float((lowest[best] + below) / 2)


class QualityForests:
    """One forest for each statistic and one for all together; any of them can reject a text.

    A text that is odd in one respect only would look usual to most trees of the
    joint forest. Thresholds come from the rows given, until ``calibrate`` sets them by more.
    """

    def __init__(self, features: np.ndarray, good: np.ndarray, lost: float):
        each = [[j] for j in range(features.shape[1])]
        self.parts = [(columns, IsolationForest.fit(features[good][:, columns], trees=TREES)) for columns in [*each, sum(each, [])]]
        self.calibrate(self.tally(features, good), lost)

    def tally(self, features: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Rows of forest, step of the score, how many good and bad texts are at it, and their lowest and highest score."""
        rows = []
        for number, (columns, forest) in enumerate(self.parts):
            scores = forest.score(features[:, columns])
            order = np.argsort(scores)
            scores = scores[order]
            steps, starts = np.unique(np.floor(scores * STEPS), return_index=True)
            counts = [np.add.reduceat(some[order].astype(np.float64), starts) for some in (good, ~good)]
            ends = np.r_[starts[1:], len(scores)] - 1
            rows.append(np.column_stack([np.full(len(steps), number), steps, *counts, scores[starts], scores[ends]]))
        return np.concatenate(rows)

    def calibrate(self, tally: np.ndarray, lost: float) -> None:
        """Set each forest's threshold by the summed ``tally`` of all labelled texts; ``lost`` bounds the share of good ones it rejects."""
        for number, (_, forest) in enumerate(self.parts):
            own = tally[tally[:, 0] == number]
            forest.threshold = calibrated_threshold(*own[np.argsort(own[:, 1])].T[2:], lost)

    def excess(self, features: np.ndarray) -> np.ndarray:
        """How far the most alarmed forest's score lies above its threshold; 0 or more rejects."""
        return np.max([np.maximum(f.score(features[:, c]) - f.threshold, -1.0) for c, f in self.parts], axis=0)


def fit_forests(labelled: DataFrame, lost: float = 0.01) -> QualityForests | None:
    """Forests and their thresholds from all rows with ``doc_id``, the counts and ``quality`` (1 good, 0 bad).

    The driver gets the few rows that the trees grow on, and how many texts have each score.
    """
    good = evenly_drawn(labelled.where("quality = 1"), "doc_id", TREES * TREE_ROWS).select(*COUNTS).collect()
    if len(good) < 20:
        return None
    forests = QualityForests(rule_features(np.array(good, np.int64)), np.ones(len(good), bool), lost)
    shared = labelled.sparkSession.sparkContext.broadcast(forests)
    names = ["forest", "step", "good", "bad", "lowest", "highest"]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *counts, quality = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                rows = shared.value.tally(rule_features(np.column_stack(counts)), quality == 1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T], names)

    tallied = labelled.select(*COUNTS, "quality").mapInArrow(tally, ", ".join(f"{n} double" for n in names))
    summed = tallied.groupBy("forest", "step").agg(F.sum("good"), F.sum("bad"), F.min("lowest"), F.max("highest")).collect()
    forests.calibrate(np.array(summed), lost)
    return forests


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_pct: int = 50) -> DataFrame:
    """Each document's counts, whether a fixed rule rejects it, how far its anomaly score exceeds the bound, and whether it is kept.

    ``labels`` gives ``quality`` for some ``doc_id``. All labelled documents set the
    thresholds; every document is judged, by its whole text. Null and empty
    texts have no words and fail the length rule. With fewer than 20 good labelled
    rows, or no bad ones, only the fixed rules reject. Repeated rows give repeated
    results, and an empty table gives no rows.
    """
    text_counts = F.arrow_udf(count_texts, ", ".join(f"{name} long" for name in COUNTS))
    counted = checkpointed(docs.select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*"))
    known = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    forest = docs.sparkSession.sparkContext.broadcast(fit_forests(checkpointed(counted.join(known, "doc_id"))))

    @F.arrow_udf("double")
    def anomaly(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            counts = np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns])
            yield pa.array(np.full(len(counts), -1.0) if forest.value is None else forest.value.excess(rule_features(counts)))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("anomaly", anomaly(*COUNTS))
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < 0))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
