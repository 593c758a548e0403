"""Packing tokenized documents into fixed-length training sequences by sum of squares."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.tables import read_table, saved
from tidewater.llm.tokens import tokenizer_definition, word_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, capacity: int = 2048, definition: str | None = None) -> DataFrame:
    """Tokenizes whole texts and cuts only documents longer than ``capacity``.

    A document is its token ids followed by id 0; a null text has the closing id alone.
    Returns one row per piece with its start, its length and the CRC-32 of its ids.
    """
    definition = definition or tokenizer_definition()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with word_tokenizer(definition) as tokenizer:
            for batch in batches:
                rows = []
                for doc_id, ids in zip(batch["doc_id"].tolist(), tokenizer.encode(batch["text"].tolist()), strict=True):
                    ids = memoryview(ids + b"\0\0\0\0")
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item, placed one after another in the given order.

    An item goes where the sum, over residual gaps, of the squared number of open bins with
    that gap becomes smallest; opening a new bin is one of the choices, full bins do not
    count.  Ties go to the smallest gap.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i, size in enumerate(lengths.tolist()):
        # Change of the sum for each gap from ``size`` to ``capacity``; the last is a new bin.
        change = 2 * (open_bins[: capacity - size + 1] - open_bins[size:]) + 2
        change[0] = 1 - 2 * open_bins[size]
        change[:-1][open_bins[size:capacity] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * open_bins[capacity - size] + 1 if size < capacity else 0
        gap = size + int(change.argmin())
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = members[gap].pop()
            open_bins[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > size:
            members[gap - size].append(number)
            open_bins[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_task: int = 250_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have a ``length`` up to ``capacity``.

    Rows are dealt evenly into groups of about ``pieces_per_task`` and each group is packed on
    its own, longest first, so that neither memory nor time of a task grows with the corpus;
    a group leaves at most a few bins partly open.  ``pieces`` must be a stored table, as its
    rows are counted first and must come out alike if a task is repeated.
    """
    groups = max(1, -(-pieces.count() // pieces_per_task))
    schema = pieces.drop("sequence_id", "offset")
    columns = schema.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("length", ascending=False, kind="stable")
        bins, offsets = sum_of_squares(rows["length"].to_numpy(np.int64), capacity)
        first = TaskContext.get().partitionId() << 40
        rows = rows.assign(sequence_id=first + bins, offset=offsets)
        for at in range(0, len(rows), 10_000):
            yield rows.iloc[at : at + 10_000]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.schema)
    return schema.select(columns).repartition(groups).mapInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenizes ``documents`` and packs their pieces into sequences of ``capacity`` tokens.

    Null and empty texts take one token.  Repeated rows are packed as often as they occur.
    An empty table gives an empty result.  Columns besides doc_id and text are ignored.
    """
    pieces = saved(token_pieces(documents, capacity, tokenizer_definition(tokenizer_path)), "pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
