"""Near-duplicate documents by 64-bit SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.tables import read_table, saved

#: Words hashed at a time, so that a very long text needs no more memory than this many words.
WORDS_AT_ONCE = 1 << 18


def _word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs that share ``overlap`` words with the run before."""
    carry: list[bytes] = []
    at, step = 0, WORDS_AT_ONCE * 8
    while at < len(text):
        end = min(len(text), at + step)
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = carry + text[at:end].split()
        yield words
        carry, at = words[len(words) - overlap:] if overlap and len(words) >= overlap else words, end


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space.  A bit is one when more
    than half of the shingles' XXH64 values (seed 42) have it.  A text with fewer words than a
    shingle counts as one shingle; without words (or null) the fingerprint is zero.
    """
    ones, total = np.zeros(64, np.int64), 0
    words: list[bytes] = []
    digest = xxhash.xxh64_intdigest
    for words in _word_runs((text or "").encode("utf-8", "surrogatepass").lower(), shingle - 1):
        if len(words) < shingle:
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        cuts = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist(), strict=True)
        hashes = np.array([digest(line[s:e], 42) for s, e in cuts], "<u8")
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return digest(b" ".join(words), 42) if words else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return signed


def reference_fingerprints(n: int) -> list[int]:
    """``n`` fixed pseudo-random signed 64-bit fingerprints to measure distances to."""
    return [int(v) for v in np.random.default_rng(64).integers(-(1 << 63), 1 << 63, n, np.int64)]


def _distance_table(fingerprint: Column, pivots: list[int]) -> Column:
    """Hamming distances to up to eight pivots, one byte each, packed into a long."""
    table = F.lit(0).cast("long")
    for i, pivot in enumerate(pivots):
        distance = F.bit_count(fingerprint.bitwiseXOR(F.lit(pivot))).cast("long")
        table = table.bitwiseOR(F.shiftleft(distance, 8 * i))
    return table


def _largest_difference(a: Column, b: Column, pivots: int) -> Column:
    def at(table: Column, i: int) -> Column:
        return F.shiftright(table, 8 * i).bitwiseAND(F.lit(255))

    return F.greatest(*(F.abs(at(a, i) - at(b, i)) for i in range(pivots)))


def _bands(blocks: int, max_bits: int) -> list[int]:
    """Signed masks of every choice of ``blocks - max_bits`` out of ``blocks`` bit ranges.

    Fingerprints that differ in at most ``max_bits`` bits agree on at least one whole mask.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    ranges = [sum(1 << b for b in range(s, e)) for s, e in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(ranges, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, blocks: int = 7, pivots: int = 8) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (signed longs) at most ``max_bits`` bits apart.

    Pairs meet only where they agree on a mask that every pair in reach shares, so no
    fingerprint is compared with all others.  There the distance tables decide: by the
    triangle inequality two fingerprints in reach differ by at most ``max_bits`` in their
    distance to any pivot, so a larger coordinate difference discards the pair.  Survivors
    are verified by their own distance.

    Each fingerprint becomes one row per mask, which the size Spark estimates for a broadcast
    leaves out, so the join asks for a shuffle; the driver holds none of these rows.
    """
    references = reference_fingerprints(pivots)
    masks = F.array(*(F.lit(m) for m in _bands(blocks, max_bits)))
    rows = fingerprints.select(
        F.col("fingerprint").alias("f"), _distance_table(F.col("fingerprint"), references).alias("t"),
        F.posexplode(masks).alias("band", "mask"),
    ).select("f", "t", "band", F.col("f").bitwiseAND(F.col("mask")).alias("part"))
    x, y = rows.alias("x"), rows.alias("y")
    near = (
        (F.col("x.band") == F.col("y.band")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.f") < F.col("y.f"))
        & (_largest_difference(F.col("x.t"), F.col("y.t"), pivots) <= max_bits)
        & (F.bit_count(F.col("x.f").bitwiseXOR(F.col("y.f"))) <= max_bits)
    )
    return x.join(y.hint("merge"), near).select(F.col("x.f").alias("a"), F.col("y.f").alias("b"))


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 7, pivots: int = 8
) -> DataFrame:
    """Groups the rows of (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns, for every row, ``doc_id``, ``text_hash`` (XXH64 of the text), ``fingerprint`` (a
    signed long) and ``first``, the group's leading row as (no_id, doc_id, text_hash): the one
    with the smallest doc_id, rows without one coming last.  Null and empty texts have
    fingerprint zero and form a group like any other; repeated rows share one.  Equal
    fingerprints count once in the search for links, however many rows have them.
    """
    rows = saved(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _fingerprints(shingle)("text").alias("fingerprint")), "fingerprints")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min(key).alias("own")), "distinct")
    members = components(fingerprint_links(distinct, max_bits, blocks, pivots))
    members = saved(members.unionByName(members.select(F.col("component").alias("node"), "component").distinct()), "members")
    linked = members.join(distinct, members["node"] == distinct["fingerprint"])
    leaders = linked.groupBy("component").agg(F.min("own").alias("leader"))
    labels = members.join(leaders, "component").select(F.col("node").alias("fingerprint"), "leader")
    firsts = distinct.join(labels, "fingerprint", "left").select("fingerprint", F.coalesce("leader", "own").alias("first"))
    return rows.join(firsts, "fingerprint").select("doc_id", "text_hash", "fingerprint", "first")


def _same_row(row: str) -> Column:
    """Whether row ``d`` of a table of documents has the id and the text hash of ``row``."""
    same_id = F.col("d.doc_id").eqNullSafe(F.col(f"{row}.doc_id"))
    return same_id & (F.xxhash64("d.text") == F.col(f"{row}.text_hash"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay.  Null and empty texts are near-duplicates of each other; of a repeated row
    one copy stays.  Only ids and hashes of the rows to drop are joined with the documents, which
    Spark sends to them while they are small, so texts are shuffled just for repeated rows.
    """
    groups = near_duplicate_groups(documents, shingle, max_bits)
    leads = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    rows = saved(groups.select("doc_id", "text_hash", leads.alias("leads")), "leading")
    repeated = rows.where("leads").groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")
    repeated = saved(repeated, "repeated")
    dropped = saved(rows.where("NOT leads").select("doc_id", "text_hash").unionByName(repeated), "dropped")
    kept = documents.alias("d").join(dropped.alias("x"), _same_row("x"), "left_anti")
    if repeated.isEmpty():
        return kept
    copies = documents.alias("d").join(repeated.alias("r"), _same_row("r"), "left_semi")
    return kept.unionByName(copies.dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, named by its smallest doc_id."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )
