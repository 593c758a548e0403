"""Alignment of two tokenizers: which ids of one stand for the same bytes as which ids of the other."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import read_table, saved

#: Where a text may be cut without changing its tokens: at a space that follows other than white space.
_BOUNDARY = re.compile(r"(?<=\S) (?!\Z)")
#: Most characters of the texts that are aligned together.
CHARACTERS = 4_000_000
#: Segments whose alignment a worker remembers.
SEGMENTS = 250_000


def _printable() -> dict[str, int]:
    """The character that stands for each byte in the entries of a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted numbers without repeats; for long arrays faster than numpy's own function."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])[: len(numbers)]]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs of neighbouring elements, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Vocabularies:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes of their entries.

    ``same[a]`` is the B id with the bytes of A id ``a``, or -1.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte_of = _printable()
        entries = self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(byte_of[c] for c in entry) if byte_of.keys() >= set(entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("tokenizer B has pieces that reach over the end of a word")
        id_b = {text: i for i, text in enumerate(self.bytes_b) if self.b.is_byte(i)}
        id_b |= {text: i for i, text in enumerate(self.bytes_b) if not self.b.is_byte(i)}
        self.same = np.array([id_b.get(text, -1) for text in self.bytes_a])
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))


class Aligner:
    """Aligns texts segment by segment and remembers the segments seen.

    Neither tokenizer has a token that reaches from other than white space over a following
    space, so the tokens of a text are those of its segments.  A pair of overlapping tokens is
    the number ``a * len(B) + b``.
    """

    def __init__(self, vocabularies: Vocabularies):
        self.v, self.width = vocabularies, len(vocabularies.bytes_b)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: the tokens do not give back the segment
        self.counts = np.zeros((0, 4), np.int64)  # tokens of A, tokens of B, groups, links
        self.links = np.zeros(0, np.int64)

    def _learn(self, segments: list[str]) -> None:
        """Encodes many segments at a time; if bytes are lost, halves show in which segment."""
        v = self.v
        loose = [s for s in segments if s[-1].isspace()]
        segments = [s for s in segments if not s[-1].isspace()]
        lines = [" ".join(segments[i : i + 500]) for i in range(0, len(segments), 500)] + loose
        segments += loose
        ids_a, ids_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in range(0, len(lines), 20):  # few at a time, as each token takes much room while it is encoded
            part = lines[i : i + 20]
            ids_a += [np.array(e.ids, np.int64) for e in v.a.encode_batch_fast([" " + line for line in part], add_special_tokens=False)]
            ids_b += [np.array(ids, np.int64) for ids in v.b.encode(part, num_threads=1)]
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        text = "".join([" " + line for line in lines]).encode()
        if any(b"".join(map(table.__getitem__, ids.tolist())) != text for ids, table in ((a, v.bytes_a), (b, v.bytes_b))):
            if len(segments) > 1:
                half = len(segments) // 2
                self._learn(segments[:half])
                return self._learn(segments[half:])
            a = b = a[:0]
            text = b""
        # Tokens lie end to end, so each piece between two neighbouring ends is one pair's overlap.
        end_a, end_b = np.cumsum(v.length_a[a]), np.cumsum(v.length_b[b])
        ends = np.sort(np.concatenate([end_a, end_b]))
        shared, ends = ends[:-1][ends[1:] == ends[:-1]], _distinct(ends)
        links = a[np.searchsorted(end_a, ends)] * self.width + b[np.searchsorted(end_b, ends)]
        last = np.cumsum([len(s.encode()) + 1 for s in segments]) if text else np.zeros(1, np.int64)  # where each segment ends
        counts = np.column_stack([np.diff(np.searchsorted(side, last, "right"), prepend=0) for side in (end_a, end_b, shared, ends)])

        def names(ids: np.ndarray, end: np.ndarray) -> list[str]:
            text, cut = list(map(str, ids.tolist())), [0, *(np.searchsorted(end, shared) + 1).tolist()]
            return [text[i] if j == i + 1 else ",".join(text[i:j]) for i, j in zip(cut, cut[1:])]

        named, at = [f"{x}|{y}" for x, y in zip(names(a, end_a), names(b, end_b), strict=True)], 0
        for segment, n in zip(segments, counts[:, 2].tolist(), strict=True):
            self.place[segment] = len(self.groups)
            self.groups.append(";".join(named[at : at + n]) if n else None)
            at += n
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, links])

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Per text its segments and the digest of its groups; the segments' links and counts."""
        if len(self.groups) > SEGMENTS:
            self._forget()
        parts = [_BOUNDARY.split(text) if text else [] for text in texts]
        if new := list(set(chain.from_iterable(parts)) - self.place.keys()):
            self._learn(new)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        found = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        lost = np.bincount(np.repeat(np.arange(len(parts)), sizes), self.counts[found, 0] == 0, len(parts)) > 0
        found = [found[:0] if bad else part for part, bad in zip(np.split(found, np.cumsum(sizes)[:-1]), lost, strict=True)]
        digests = [
            hashlib.sha256(";".join(map(self.groups.__getitem__, part.tolist())).encode()).hexdigest() if len(part) else ""
            for part in found]
        every = np.concatenate(found)
        used, local = np.zeros(len(self.groups), bool), np.zeros(len(self.groups), np.int64)
        used[every] = True
        used = np.flatnonzero(used)
        local[used] = np.arange(len(used))
        # The links of each segment used, one segment after the other.
        n = self.counts[used, 3]
        start = np.cumsum(self.counts[:, 3])[used] - n
        links = self.links[_runs(start, n)]
        return np.split(local[every], np.cumsum([len(part) for part in found])[:-1]), digests, links, self.counts[used]


def _pair_type(pairs: int) -> str:
    return "<u4" if pairs <= 1 << 32 else "<i8"


ALIGNED = (
    "chunk long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, segments binary, "
    "links binary, sizes binary, pairs array<long>, texts array<long>"
)


def _aligner(tokenizers):
    """A function for mapInPandas that aligns texts in chunks.

    It gives a row per document with the numbers of its segments, and a row per chunk with the
    links of these segments and, for each irregular pair, how many texts hold it.  Pairs of equal
    bytes are counted in a vector over the vocabulary, which makes one more row per task.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(Vocabularies(*tokenizers.value))
        same, width = aligner.v.same, aligner.width
        regular, chunk = np.zeros(len(same), np.int64), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).to_numpy(np.int64)
            for _, docs in batch.groupby(np.cumsum(sizes) // CHARACTERS):
                segments, digests, links, counts = aligner.align(docs["text"].to_list())
                n_links = counts[:, 3]
                # Distinct pairs of each text, through its distinct segments.
                owner = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
                owner, kept = np.divmod(_distinct(owner * len(counts) + np.concatenate(segments)), max(len(counts), 1))
                at = _runs((np.cumsum(n_links) - n_links)[kept], n_links[kept])
                held = _distinct(np.repeat(owner, n_links[kept]) * (len(same) * width) + links[at]) % (len(same) * width)
                equal = same[held // width] == held % width
                regular += np.bincount(held[equal] // width, minlength=len(same))
                pairs, texts = np.unique(held[~equal], return_counts=True)
                totals = np.array([counts[s].sum(0) for s in segments])
                yield pd.DataFrame({
                    "chunk": chunk, "doc_id": docs["doc_id"].to_numpy(), "n_a": totals[:, 0], "n_b": totals[:, 1],
                    "n_groups": totals[:, 2], "n_links": totals[:, 3], "groups_sha256": digests,
                    "segments": [s.astype("<i4").tobytes() for s in segments],
                    "links": None, "sizes": None, "pairs": None, "texts": None})
                yield pd.DataFrame({
                    "chunk": [chunk], "doc_id": None, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": None,
                    "segments": None, "links": [links.astype(_pair_type(len(same) * width)).tobytes()], "sizes": [n_links.astype("<i4").tobytes()],
                    "pairs": [pairs], "texts": [texts]})
                chunk += 1
        ids = np.flatnonzero(regular)
        yield pd.DataFrame({
            "chunk": [-1], "doc_id": None, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": None,
            "segments": None, "links": None, "sizes": None, "pairs": [ids * width + same[ids]], "texts": [regular[ids]]})

    return align


def align_tokenizers(documents: DataFrame, definition: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of two tokenizers on every text of (doc_id, text).

    ``definition`` is the JSON of a byte-level tokenizer A, which encodes a space and the text;
    ``model`` is a sentencepiece model B, which adds that space itself.  Two token occurrences
    are linked if their bytes overlap; ends that both share cut the text into groups.

    Returns two tables.  The first has a row per document: ``doc_id``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to a B id with which the A id is
    linked in most texts), ``count_sum`` (over the links, the number of texts that hold the
    linked pair) and ``groups_sha256``.  The second has ``a``, ``b`` and ``texts`` for every
    linked pair of ids.  Null and empty texts, and those that either tokenizer does not give
    back byte by byte, have no tokens: their numbers are 0 and the digest is empty.

    Most links join ids with equal bytes.  They are counted in vectors over the vocabulary; only
    the others are shuffled, once per chunk of texts.
    """
    spark = documents.sparkSession
    tokenizers = spark.sparkContext.broadcast((definition, model))
    v = Vocabularies(definition, model)
    same, width = v.same, len(v.bytes_b)
    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    aligned = saved(rows.mapInPandas(_aligner(tokenizers), ALIGNED), "aligned")
    found = aligned.where("pairs is not null").select(F.col("chunk").alias("part"), F.inline(F.arrays_zip("pairs", "texts")).alias("pair", "texts"))
    counted = saved(found.groupBy("pair").agg(F.sum("texts").alias("texts"), (F.max("part") < 0).alias("equal")), "pair-counts")
    a, b = F.expr(f"pair div {width}").cast("int"), (F.col("pair") % width).cast("int")

    # Both vectors have one entry for each A id.
    regular, most = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    equal = counted.where("equal").select(a.alias("a"), "texts")
    highest = counted.groupBy(a.alias("a")).agg(F.max("texts").alias("texts"))
    for vector, table in ((regular, equal), (most, highest)):
        for i, texts in table.collect():
            vector[i] = texts
    vectors = spark.sparkContext.broadcast((same, regular, most))

    def judge(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        same, regular, most = vectors.value
        chunk, docs = docs[docs["links"].notna()].iloc[0], docs[docs["links"].isna()]
        links = np.frombuffer(chunk["links"], _pair_type(len(same) * width)).astype(np.int64)
        sizes = np.frombuffer(chunk["sizes"], "<i4")
        counts = counts.sort_values("pair")
        a, b = links // width, links % width
        texts, other = regular[a], same[a] != b
        texts[other] = counts["texts"].to_numpy()[np.searchsorted(counts["pair"].to_numpy(), links[other])]
        sums = np.concatenate([[[0, 0]], np.cumsum(np.column_stack([texts == most[a], texts]), 0)])
        ends = np.cumsum(sizes)
        of_segment = sums[ends] - sums[ends - sizes]
        totals = np.array([of_segment[np.frombuffer(s, "<i4")].sum(0) for s in docs["segments"]]).reshape(-1, 2)
        return docs[["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]].assign(n_best=totals[:, 0], count_sum=totals[:, 1])

    per_chunk = found.where("part >= 0").select("part", "pair").join(counted.where("not equal"), "pair")
    judged = aligned.where("chunk >= 0").drop("pairs", "texts").groupBy("chunk").cogroup(per_chunk.groupBy("part")).applyInPandas(
        judge, "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    judged = judged.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        "groups_sha256")
    return judged, counted.select(a.alias("a"), b.alias("b"), "texts")


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """The two published tokenizers in the folder that TOKENIZER_DIR names, unless another is given."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers align on every document."""
    return align_tokenizers(read_table(spark, sf_dir, "documents"), *tokenizer_files())[0]
