"""Quality of documents from a conditional random field that labels every line good or bad."""

from __future__ import annotations

import re
from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import fold, read_table, sampled
from tidewater.llm.toxicity import fit_linear

_MARKS = re.compile(r"[^\w\s.,;:!?'\"()-]")
_DIGITS = re.compile(r"\d")
_PUNCTUATION = re.compile(r"[.,;:!?]")
#: Steps into which each measure of a line is cut; a step is a feature of its own.
STEPS = {
    "words": (1, 3, 8, 20, 60),
    "word length": (2.5, 4, 5.5, 8, 12),
    "share of different words": (0.1, 0.3, 0.5, 0.7, 0.9),
    "share of the most frequent word": (0.05, 0.1, 0.2, 0.5),
    "share of marks": (0.001, 0.02, 0.1, 0.3),
    "share of digits": (0.001, 0.05, 0.2, 0.5),
    "share of capitals": (0.001, 0.1, 0.3, 0.6),
    "earlier copies of the line": (1, 2, 5),
    "share of words said twice in a row": (0.02, 0.2, 0.6),
    "punctuation per word": (0.02, 0.1, 0.4, 0.9),
}
_EDGES = [np.array(edges) for edges in STEPS.values()]
_START = np.cumsum([0] + [len(edges) + 1 for edges in _EDGES])
WIDTH = int(_START[-1])


def _measures(line: str, copies: int) -> tuple[float, ...]:
    words, size = line.split(), len(line) or 1
    counts = Counter(words)
    n = len(words) or 1
    return (
        len(words), (size - n + 1) / n, len(counts) / n, max(counts.values(), default=0) / n if n > 1 else 0,
        len(_MARKS.findall(line)) / size, len(_DIGITS.findall(line)) / size, sum(map(str.isupper, line)) / size, copies,
        sum(map(eq, words, words[1:])) / n, len(_PUNCTUATION.findall(line)) / n,
    )


def describe_lines(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The step of every measure of each line, the lines' lengths, and the number of lines per text.

    Blank lines are left out, but a text without any other has one empty line.
    """
    measured, lengths, sizes = [], [], []
    for text in texts:
        lines, seen = [s for s in (text or "").split("\n") if s and not s.isspace()] or [""], Counter()
        for line in lines:
            measured.append(_measures(line, seen[line]))
            seen[line] += 1
            lengths.append(len(line) + 1)
        sizes.append(len(lines))
    values = np.array(measured, float).reshape(-1, len(_EDGES))
    steps = [np.searchsorted(edges, values[:, i], "right") + start for i, (edges, start) in enumerate(zip(_EDGES, _START[:-1], strict=True))]
    return np.column_stack(steps), np.array(lengths), np.array(sizes, int)


def _products(matrices: np.ndarray, longest: int) -> np.ndarray:
    """For every line the first row of the product of all matrices up to it, scaled to sum to one.

    ``matrices`` has the shape (2, 2, lines).  The matrix of a text's first line has equal rows,
    which takes away all that came before.  Products of runs of doubling length give all of them
    in a few steps over whole arrays.
    """
    out, step = matrices / matrices.sum((0, 1)), 1
    while step < longest:
        left, right = out[:, :, :-step], out[:, :, step:]
        joined = left[:, 0, None] * right[None, 0] + left[:, 1, None] * right[None, 1]
        out = np.concatenate([out[:, :, :step], joined / joined.sum((0, 1))], axis=2)
        step *= 2
    return out[0] / out[0].sum(0)


class LineField:
    """A linear chain over the lines of a text, each good (1) or bad (0).

    A line's own features and those of the lines before and after it speak for its label, and so
    do the labels next to it.  ``weights`` holds the features' weights for good lines (own,
    before, after), then one for each pair of neighbouring labels, then the intercept.
    ``scale`` turns the log-odds of a text's good share into those of a good text.
    """

    def __init__(self):
        self.weights = np.zeros(3 * WIDTH + 5)
        self.scale = np.array([1.0, 0.0])

    def marginals(self, steps: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By the forward-backward rule: each line's chance to be good, that of each pair of labels
        of a line and the one before, and the log-chance that all lines of a text are good."""
        first = np.cumsum(sizes) - sizes
        last = first + sizes - 1
        inner = np.ones(len(steps), bool)
        inner[first] = False
        own, before, after = self.weights[:-5].reshape(3, WIDTH)
        score = own[steps].sum(1) + self.weights[-1]
        score[1:] += np.where(inner[1:], before[steps[:-1]].sum(1), 0)
        score[:-1] += np.where(inner[1:], after[steps[1:]].sum(1), 0)
        good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        emit = np.stack([1 - good, good])
        moves = np.exp(self.weights[-5:-1].reshape(2, 2))
        longest = int(sizes.max(initial=1))

        onward = moves[:, :, None] * emit
        onward[:, :, first] = emit[:, first]
        ahead = _products(onward, longest)
        back = moves.T[:, :, None] * emit
        back[:, :, last] = emit[:, last]
        behind = _products(back[:, :, ::-1], longest)[:, ::-1]

        chance = ahead * behind / emit
        chance = chance[1] / chance.sum(0)
        pairs = np.zeros((2, 2, len(steps)))
        pairs[:, :, 1:] = ahead[:, None, :-1] * moves[:, :, None] * behind[None, :, 1:]
        pairs /= np.maximum(pairs.sum((0, 1)), 1e-300)
        pairs[:, :, first] = 0
        # Chance that a line is good if the one before is, multiplied along the text.
        step = np.where(inner, pairs[1, 1] / np.maximum(pairs[1].sum(0), 1e-300), chance)
        return chance, pairs, np.add.reduceat(np.log(np.maximum(step, 1e-300)), first)

    def fit(self, texts: list[str | None], quality: np.ndarray, turns: int = 300, penalty: float = 0.1) -> LineField:
        """Learns from labelled texts whose lines have no labels of their own.

        All lines of a good text are good, and a bad text has at least one bad line.  The
        likelihood of just that is climbed by steps of its slope.
        """
        steps, lengths, sizes = describe_lines(texts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        first = np.cumsum(sizes) - sizes
        inner = np.ones(len(steps), bool)
        inner[first] = False
        mean, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for turn in range(1, turns + 1):
            chance, pairs, all_good = self.marginals(steps, sizes)
            odds = np.exp(np.minimum(all_good, -1e-9))
            pull = np.where(quality == 1, 1.0, -odds / (1 - odds))[text]
            missing = pull * (1 - chance)
            slope = np.zeros_like(self.weights)
            slope[-1] = missing.sum()
            for part, of, to in ((0, slice(None), slice(None)), (1, slice(None, -1), slice(1, None)), (2, slice(1, None), slice(None, -1))):
                weight = missing[to] if part == 0 else missing[to] * inner[1:]
                slope[part * WIDTH : (part + 1) * WIDTH] = np.bincount(
                    steps[of].ravel(), np.repeat(weight, steps.shape[1]), WIDTH)
            slope[-5:-1] = ((np.array([[0, 0], [0, 1]])[:, :, None] - pairs) @ (pull * inner)).ravel()
            slope[:-1] -= penalty * self.weights[:-1]
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            self.weights = self.weights + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        share = self._good_share(steps, lengths, sizes)
        slope, intercept = fit_linear(share[:, None], quality.astype(float), penalty=0.01)
        self.scale = np.array([max(slope, 0.0), intercept])
        return self

    def _good_share(self, steps: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-odds of the share of each text, by length, that is expected to lie in good lines."""
        chance, _, _ = self.marginals(steps, sizes)
        first = np.cumsum(sizes) - sizes
        share = np.clip(np.add.reduceat(chance * lengths, first) / np.add.reduceat(lengths, first), 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def quality(self, texts: list[str | None]) -> np.ndarray:
        """The chance of each text to be good."""
        if not len(texts):
            return np.zeros(0)
        odds = self._good_share(*describe_lines(texts)) * self.scale[0] + self.scale[1]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_quality(labelled: DataFrame, fit_rows: int = 4000) -> LineField:
    """A field fitted on about ``fit_rows`` rows of (text, quality), drawn at random if there are more.

    Rows whose quality is not 0 or 1 are left out; null texts count as empty.  Without rows every
    line is as likely good as bad.
    """
    usable = labelled.where("quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    rows = sampled(usable, fit_rows).toPandas()
    field = LineField()
    if len(rows):
        field.fit(rows["text"].to_list(), rows["quality"].to_numpy())
    return field


def score_quality(documents: DataFrame, field: LineField) -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, for null and empty texts too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.quality(texts.to_list()))

    return documents.withColumn("score", score("text"))


def labelled_documents(spark: SparkSession, sf_dir: str, documents: DataFrame, rows: int = 4000) -> DataFrame:
    """Texts with a quality label, without those whose CRC-32 fold of 4 is 2; about ``rows`` of them."""
    labels = sampled(read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2).where("quality in (0, 1)"), rows)
    return documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "quality").distinct()), "doc_id")


def document_quality(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    field = fit_quality(labelled_documents(spark, sf_dir, documents))
    return score_quality(documents, field).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
