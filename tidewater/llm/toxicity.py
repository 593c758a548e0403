"""Toxicity scores by weak supervision: many voters, a generative label model, a linear classifier."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import fold, read_table, sampled, saved

_WORD = re.compile(r"[^\W\d_]+")
#: Insults common in English, French, German and Spanish, as a first lexicon voter.
INSULTS = frozenset(
    "idiot moron stupid loser scum trash clown pathetic worthless disgusting dumb bastard bitch "
    "connard salaud idiote imbécile crétin ordure arschloch dummkopf trottel abschaum "
    "imbécil estúpido gilipollas cabrón basura escoria".split()
)
#: Somebody is spoken to.
ADDRESSED = frozenset("you your du dein ihr euer tu toi vous votre eres vosotros usted".split())
_MASKED = re.compile(r"[*@#$]+[a-z]{1,4}\b")
#: Learnt terms are dealt over so many lexicon voters, by rank.
LEXICONS = 4
VOTERS = LEXICONS + 6


@dataclass
class Lexicon:
    """Learnt terms that speak for toxicity, with their place in the classifier's input."""

    place: dict[str, int]


def learn_terms(labelled: DataFrame, max_terms: int, min_texts: int = 3) -> Lexicon:
    """Terms whose presence goes with the label, from rows of (text, toxic).

    Copies must not make a term look frequent, so texts that share their two smallest word hashes
    count once.
    """

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(_WORD.findall((text or "").lower()))
                if words:
                    origin = hash(tuple(nsmallest(2, map(xxhash.xxh64_intdigest, words))))
                    rows += [(w, int(toxic), origin) for w in words | {""}]
            yield pd.DataFrame(rows, columns=["term", "toxic", "origin"])

    per_term = (
        labelled.mapInPandas(occurrences, "term string, toxic int, origin long").distinct()
        .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("yes"), F.count_if(F.col("toxic") == 0).alias("no"))
    )
    per_term = saved(per_term.where(F.expr(f"yes + no >= {min_texts}")), "terms")
    texts = per_term.where("term = ''").first()
    if texts is None:
        return Lexicon({})
    yes, no = texts["yes"], texts["no"]
    odds = F.log((F.col("yes") + 0.1) / (yes + 0.2)) - F.log((F.col("no") + 0.1) / (no + 0.2))
    ranked = per_term.where("term <> ''").withColumn("odds", odds)
    telling = ranked.where((F.col("odds") > math.log(20)) & (F.col("yes") >= min_texts))
    best = telling.orderBy(F.desc(F.col("odds") * F.col("yes")), "term").limit(max_terms).collect()
    return Lexicon({r["term"]: i for i, r in enumerate(best)})


def _evidence(text: str | None, lexicon: Lexicon) -> tuple[int, list[int], int]:
    """Votes as bits, places of the learnt terms found (repeats included), and number of words."""
    text = text or ""
    words = _WORD.findall(text.lower())
    found = [lexicon.place[w] for w in words if w in lexicon.place]
    kinds = set(found)
    votes = [any(k % LEXICONS == i for k in kinds) for i in range(LEXICONS)]
    votes += [
        not INSULTS.isdisjoint(words), len(kinds) >= 2, len(found) * 100 >= len(words) > 0,
        _MASKED.search(text) is not None, "!!" in text, not ADDRESSED.isdisjoint(words),
    ]
    return sum(1 << i for i, vote in enumerate(votes) if vote), found, len(words)


def _forest(votes: np.ndarray, posterior: np.ndarray, n: np.ndarray) -> list[int]:
    """For each voter the voter it depends on most, given the label: a maximum spanning tree."""
    k = votes.shape[1]
    shared = np.zeros((k, k))
    for label in (posterior * n, (1 - posterior) * n):
        total = label.sum() + 1
        for i in range(k):
            for j in range(i):
                for a in (0, 1):
                    for b in (0, 1):
                        both = (label * (votes[:, i] == a) * (votes[:, j] == b)).sum() + 0.25
                        one, two = (label * (votes[:, i] == a)).sum() + 0.5, (label * (votes[:, j] == b)).sum() + 0.5
                        shared[i, j] += both * math.log(both * total / one / two)
    shared += shared.T
    parent, linked = [-1] * k, {0}
    while len(linked) < k:
        i, j = max(((i, j) for i in linked for j in range(k) if j not in linked), key=lambda x: shared[x])
        parent[j] = i
        linked.add(j)
    return parent


def label_model(patterns: pd.DataFrame, turns: int = 40, trust: float = 2.0) -> dict[int, float]:
    """Probability of toxicity for every combination of votes.

    ``patterns`` counts texts (``n``) by votes and, where it is known, ``toxic``.  The model has
    a hidden label on which every vote depends, and lets each voter also depend on the one
    other voter it agrees with most beyond the label, so that voters who repeat each other are
    not counted as independent evidence.  Expectation maximisation fits accuracies and
    correlations to all texts; known labels stay fixed.  The fitted belief weighs as much as
    ``trust`` labelled texts with the same votes.
    """
    bits = patterns["votes"].to_numpy(np.int64)
    votes = (bits[:, None] >> np.arange(VOTERS)) & 1
    n, known = patterns["n"].to_numpy(float), patterns["toxic"].to_numpy(float)
    posterior = np.where(np.isnan(known), np.where(votes[:, : LEXICONS + 2].sum(1) >= 2, 0.9, 0.05), known)
    parent = _forest(votes, posterior, n)
    for _ in range(turns):
        score = np.zeros((2, len(n)))
        for label, weight in enumerate(((1 - posterior) * n, posterior * n)):
            score[label] = math.log(weight.sum() + 1)
            for i, above in enumerate(parent):
                given = votes[:, above] if above >= 0 else np.zeros(len(n), np.int64)
                yes = np.bincount(given, weight * votes[:, i], 2) + 0.1
                every = np.bincount(given, weight, 2) + 0.2
                share = (yes / every)[given]
                score[label] += np.log(np.where(votes[:, i] == 1, share, 1 - share))
        fitted = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
        posterior = np.where(np.isnan(known), fitted, known)
    # Where labelled texts cast the very same votes, they correct the model's belief.
    belief = pd.DataFrame({"votes": bits, "fitted": fitted, "yes": np.nan_to_num(known) * n, "n": ~np.isnan(known) * n})
    belief = belief.groupby("votes").agg({"fitted": "first", "yes": "sum", "n": "sum"})
    return ((belief["yes"] + trust * belief["fitted"]) / (belief["n"] + trust)).to_dict()


def _inputs(terms: list[np.ndarray], votes: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    """Classifier input: each term's presence, then amounts, shares and pattern votes."""
    x = np.zeros((len(terms), width + 7), np.float32)
    for row, found in zip(x, terms, strict=True):
        if len(found):
            row[found] = 1
            row[width] = min(len(set(found)), 4)
            row[width + 1] = math.log1p(len(found))
    x[:, width + 2] = np.minimum([len(t) for t in terms] / np.maximum(words, 1) * 50, 2)
    for i in range(4):
        x[:, width + 3 + i] = (votes >> (LEXICONS + (0, 3, 4, 5)[i])) & 1
    return x


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, turns: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``y``; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x.T * (p * (1 - p)).astype(x.dtype)) @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _votes_of(lexicon):
    """A function for mapInPandas that puts votes, terms found and word count in the place of ``text``."""

    def votes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_evidence(text, lexicon.value) for text in batch.pop("text")]
            yield batch.assign(votes=[r[0] for r in rows], terms=[r[1] for r in rows], words=[r[2] for r in rows])

    return votes_of


class ToxicityModel:
    """A linear classifier over the terms and patterns that the voters look for."""

    def __init__(self, lexicon, weights: np.ndarray):
        self._lexicon, self._weights = lexicon, weights

    def _score(self, terms: list[np.ndarray], votes: np.ndarray, words: np.ndarray) -> np.ndarray:
        x = _inputs(terms, votes, words, len(self._lexicon.value.place))
        return 1 / (1 + np.exp(-np.clip(x @ self._weights[:-1] + self._weights[-1], -50, 50)))

    def of_evidence(self):
        """Column function of (terms, votes, words)."""

        @F.pandas_udf("double")
        def score(terms: pd.Series, votes: pd.Series, words: pd.Series) -> pd.Series:
            return pd.Series(self._score(list(terms), votes.to_numpy(), words.to_numpy()))

        return score

    def of_text(self):
        """Column function of a text."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            votes, terms, words = zip(*(_evidence(t, self._lexicon.value) for t in texts), strict=True) if len(texts) else ((), (), ())
            return pd.Series(self._score(list(terms), np.array(votes, np.int64), np.array(words, np.int64)))

        return score


def fit_toxicity(
    documents: DataFrame, labelled: DataFrame, max_terms: int = 400, fit_rows: int = 20_000
) -> tuple[ToxicityModel, DataFrame]:
    """The fitted model and the evidence found in every row of (doc_id, text).

    ``labelled`` has (text, toxic) with toxic 0 or 1; other rows are left out.  All of them give
    the lexicon voters their terms, so they should be a bounded sample; the classifier is
    fitted on them and on about ``fit_rows`` texts on which some voter spoke.  The label model rests
    on the votes of all rows.  Null and empty texts get the score of a text without evidence;
    repeated rows are scored alike.  Without labelled rows only the built-in voters speak.
    """
    usable = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = saved(usable, "labelled")
    lexicon = documents.sparkSession.sparkContext.broadcast(learn_terms(sample, max_terms))
    votes_of, found = _votes_of(lexicon), "votes int, terms array<int>, words long"
    evidence = saved(documents.select("doc_id", "text").mapInPandas(votes_of, f"doc_id long, {found}"), "evidence")
    known = saved(sample.mapInPandas(votes_of, f"toxic int, {found}"), "known")

    counted = evidence.groupBy("votes").agg(F.count("*").alias("n")).withColumn("toxic", F.lit(None).cast("int"))
    patterns = counted.unionByName(known.groupBy("votes", "toxic").agg(F.count("*").alias("n"))).toPandas()
    width = len(lexicon.value.place) + 7
    if not len(patterns):
        return ToxicityModel(lexicon, np.zeros(width + 1)), evidence
    belief = label_model(patterns)
    rows = known.select("votes", "terms", "words")
    spoken, silent = evidence.select(rows.columns).where("votes > 0"), evidence.select(rows.columns).where("votes = 0")
    rows = rows.unionByName(sampled(spoken, fit_rows)).unionByName(sampled(silent, 1000)).toPandas()
    x = _inputs(list(rows["terms"]), rows["votes"].to_numpy(), rows["words"].to_numpy(), width - 7)
    return ToxicityModel(lexicon, fit_linear(x, rows["votes"].map(belief).to_numpy())), evidence


def labelled_texts(spark: SparkSession, sf_dir: str, documents: DataFrame, rows: int = 20_000) -> DataFrame:
    """Texts with a toxicity label, without those whose CRC-32 fold of 3 is 1.

    Of more labels than that, about ``rows`` drawn at random are used.  They go to the documents,
    so no text is shuffled to find its label.
    """
    labels = sampled(read_table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1), rows)
    return documents.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic").distinct()), "doc_id")


def drop_toxic(documents: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    model, _ = fit_toxicity(documents, labelled)
    return documents.where(model.of_text()("text") < threshold)


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    documents = read_table(spark, sf_dir, "documents")
    model, evidence = fit_toxicity(documents, labelled_texts(spark, sf_dir, documents))
    return evidence.select("doc_id", model.of_evidence()("terms", "votes", "words").alias("score")).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
