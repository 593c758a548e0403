"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import fold, read_table, saved

#: Bytes of context before a byte; a counted gram is the context and the byte.
ORDER = 3
#: Language of texts without any letter.
UNDETERMINED = "und"
_BLOCK = 1 << 20
#: Masks for the last 0 to ORDER + 1 bytes of a gram.
_LOW = [np.uint32((1 << 8 * k) - 1) for k in range(ORDER + 2)]


def _bytes_of(text: str | None) -> bytes:
    """The lower-cased text behind ORDER line ends, its first context."""
    return b"\n" * ORDER + (text or "").lower().encode("utf-8", "replace")


def _count_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.zeros(max(0, len(data) - ORDER), np.uint32)
    for i in range(ORDER + 1):
        grams |= data[i : i + len(grams)].astype(np.uint32) << np.uint32(8 * (ORDER - i))
    return np.unique(grams, return_counts=True)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each byte gram occurs in each language, over all rows of (text, lang).

    Tasks count before anything is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer(b"".join(map(_bytes_of, texts)), np.uint8)
                parts = found.setdefault(str(lang), [])
                parts += [_count_grams(data[at : at + 8 * _BLOCK + ORDER]) for at in range(0, len(data), 8 * _BLOCK)]
                if len(parts) >= 16:
                    found[str(lang)] = [merged(parts)]
        for lang, parts in found.items():
            grams, counts = merged(parts)
            yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": counts})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTree:
    """Frozen code lengths of one language; its size is that of the different grams counted.

    Lists are by length of context.  A byte's code length is what its context charges for the
    length at which the byte is found, less the logarithm of its count there.
    """

    grams: list[np.ndarray]  # sorted; the context and the byte
    logs: list[np.ndarray]  # log2 of each gram's count
    contexts: list[np.ndarray]  # sorted
    charges: list[np.ndarray]  # (context, length at which the byte is found; the last if nowhere)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram after the bytes before it."""
        found, log = np.full(len(grams), ORDER + 1), np.zeros(len(grams))
        left = np.arange(len(grams))
        for k in range(ORDER, -1, -1):
            at, hit = _find(self.grams[k], grams[left] & _LOW[k + 1])
            found[left[hit]], log[left[hit]] = k, self.logs[k][at[hit]]
            left = left[~hit]
        charge, left = np.zeros(len(grams)), np.arange(len(grams))
        for k in range(ORDER, -1, -1):
            at, hit = _find(self.contexts[k], (grams[left] >> np.uint32(8)) & _LOW[k])
            charge[left[hit]] = self.charges[k][at[hit], found[left[hit]]]
            left = left[~hit]
        return charge - log


def context_tree(grams: np.ndarray, n: np.ndarray) -> ContextTree:
    """The frozen tree of one language from its different grams and their counts.

    In each length of context a byte has its count's share of the total plus the number of
    different bytes; the rest is the escape to the next shorter context, where bytes already
    ruled out do not count.  What no length has seen is coded evenly over the byte values left.
    """
    keys, counts, contexts, totals, kinds, repeated = [], [], [], [], [], []
    for k in range(ORDER + 1):
        key, where = np.unique(grams.astype(np.uint32) & _LOW[k + 1], return_inverse=True)
        keys.append(key)
        counts.append(np.bincount(where, n))
        context, where = np.unique(key >> np.uint32(8), return_inverse=True)
        contexts.append(context)
        totals.append(np.bincount(where, counts[k]))
        kinds.append(np.bincount(where))
        # What the next shorter context has counted of the bytes that this one knows.
        repeated.append(np.bincount(where, counts[k - 1][_find(keys[k - 1], key & _LOW[k])[0]]) if k else None)
    charges = []
    for start in range(ORDER + 1):
        charge = np.zeros((len(contexts[start]), ORDER + 2), np.float32)
        escapes, known, ruled_out = np.zeros(len(charge)), 0, 0
        for k in range(start, -1, -1):
            at = _find(contexts[k], contexts[start] & _LOW[k])[0]
            new = kinds[k][at] - known
            whole = np.log2(np.maximum(totals[k][at] - ruled_out + new, 1))
            charge[:, k] = escapes + whole
            escapes += np.where(new > 0, whole - np.log2(np.maximum(new, 1)), 0)
            known, ruled_out = kinds[k][at], repeated[k][at] if k else 0
        charge[:, ORDER + 1] = escapes + np.log2(np.maximum(256 - known, 1))
        charges.append(charge)
    return ContextTree(keys, [np.log2(c).astype(np.float32) for c in counts], contexts, charges)


@dataclass
class ContextTrees:
    """One tree for each language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Total bits of each text (rows) under each language's tree (columns)."""
        total = np.zeros((len(texts), len(self.languages)))
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def add() -> None:
            grams, n, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
            kinds, where = np.unique(grams, return_inverse=True)
            for column, tree in enumerate(self.trees):
                total[:, column] += np.bincount(rows, n * tree.bits(kinds)[where], len(texts))
            parts.clear()

        size = 0
        for row, text in enumerate(texts):
            data = np.frombuffer(_bytes_of(text), np.uint8)
            for at in range(0, len(data) - ORDER, _BLOCK):
                grams, n = _count_grams(data[at : at + _BLOCK + ORDER])
                parts.append((grams, n, np.full(len(grams), row)))
                size += len(grams)
                if size >= _BLOCK:
                    add()
                    size = 0
        if parts:
            add()
        return total


def context_trees(grams: pd.DataFrame) -> ContextTrees:
    """Builds the frozen trees from rows of (lang, gram, n)."""
    groups = {str(lang): context_tree(own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in grams.groupby("lang")}
    return ContextTrees(sorted(groups), [groups[lang] for lang in sorted(groups)])


def stored_trees(counts: DataFrame) -> DataFrame:
    """One row (lang, tree) for each language in rows of (lang, gram, n), built in a task of its own.

    Counts travel as arrays, one for each language and task that summed them.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"lang": [], "gram": [], "n": []}), *batches])
        for lang, own in rows.groupby("lang"):
            yield pd.DataFrame({"lang": [lang], "grams": [own["gram"].to_numpy(np.uint32).tobytes()], "n": [own["n"].to_numpy(np.int64).tobytes()]})

    def build(packed: pd.DataFrame) -> pd.DataFrame:
        grams, n = np.frombuffer(b"".join(packed["grams"]), np.uint32), np.frombuffer(b"".join(packed["n"]), np.int64)
        trees = context_trees(pd.DataFrame({"lang": packed["lang"].iloc[0], "gram": grams, "n": n}))
        return pd.DataFrame({"lang": trees.languages, "tree": [pickle.dumps(tree) for tree in trees.trees]})

    packed = counts.mapInPandas(pack, "lang string, grams binary, n binary")
    return packed.groupBy("lang").applyInPandas(build, "lang string, tree binary")


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added (columns of these names are replaced).

    ``labelled`` rows (text, lang) train one tree per language; rows with a null in either are
    left out.  A text goes to the language under which it has the shortest code; ties go to the
    first in alphabetical order.  ``score`` is that language's share of the probability, all
    languages being equally likely before.  Texts that are null or have no letter, and all
    texts when nothing is labelled, get ``und`` with score 0.
    """
    rows = saved(stored_trees(gram_counts(labelled)), "trees").orderBy("lang").collect()
    learnt = ContextTrees([r["lang"] for r in rows], [pickle.loads(r["tree"]) for r in rows]) if rows else None
    trees = documents.sparkSession.sparkContext.broadcast(learnt)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        if trees.value is None or not any(known):
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(known), "score": 0.0})
        bits = trees.value.code_lengths(texts.tolist())
        best = bits.argmin(1)
        share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        names = np.array(trees.value.languages, object)[best]
        return pd.DataFrame({"lang_pred": np.where(known, names, UNDETERMINED), "score": np.where(known, share, 0.0)})

    kept = documents.drop("lang_pred", "score")
    return kept.select(F.struct("*").alias("row"), identify("text").alias("found")).select("row.*", "found.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them.

    Documents whose CRC-32 fold of 4 is 2 are held out.
    """
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), documents.where(~held_out))
    return saved(found.select("doc_id", "held_out", "lang_pred", "score"), "languages")
