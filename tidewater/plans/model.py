"""Specs of warehouse tables: keys, columns, unknown members and checks.

A builder takes ``view`` (source name -> rows visible at the batch cutoff), the
window ``(L, N]`` and the dimensions as refreshed in this batch, and returns the
batch's change set: natural keys plus attributes.  The shared upsert gives keys
and lineage.  Builders compute every column any schema version has; the table's
current column list decides what is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

#: Cutoffs of the default schedule: the initial cutoff and three batches.
INITIAL_CUTOFF = "2012-12-01"
SCHEDULE = ("2014-01-01", "2015-01-01", "2019-01-01")
LINEAGE = ("load_date", "last_load_date")


@dataclass
class TableSpec:
    name: str
    kind: str  # "dimension", "fact" or "date"
    key: str | None
    natural_keys: tuple[str, ...]
    columns: tuple[str, ...]
    build: Callable
    order: tuple = ()
    unknown: dict | None = None
    name_column: str | None = None
    unknown_label: str = "Unknown"
    not_null: tuple[str, ...] = ()
    relationships: tuple = ()  # (column, dimension, dimension key)
    null_safe: bool = False
    helpers: tuple[str, ...] = ()
    depends: tuple[str, ...] = ()
    version: int = 1
    partition_by: str | None = None  # date column whose month partitions a fact
    options: dict = field(default_factory=dict)  # named arguments of the builder
