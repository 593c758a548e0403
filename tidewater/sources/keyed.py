"""Tables of one row per key, split by ranges of a numeric id.

A change set is merged only with the parts that hold its ids; every other part stays as it is.
Each version is a small file that names the folder of every part, published by a rename, so a
stopped write leaves the version before it in place and a repeated one changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.store import child_names, path_exists, read_text, write_text

#: Ids that share a part.
IDS_PER_PART = 1_000_000


class KeyedTable:
    """Versions of a table below ``folder``, split by ``part_by`` into parts of ``ids_per_part`` ids
    (IDS_PER_PART unless given).

    Rows without a ``part_by`` value have a part of their own."""

    def __init__(self, spark: SparkSession, folder: str, part_by: str, ids_per_part: int | None = None):
        self.spark, self.folder, self.part_by = spark, folder.rstrip("/"), part_by
        self.ids_per_part = ids_per_part or IDS_PER_PART

    def _file(self, version: str) -> str:
        return f"{self.folder}/versions/{version}.json"

    def versions(self) -> list[str]:
        """Names of the published versions, in alphabetical order."""
        return sorted(n[:-5] for n in child_names(self.spark, f"{self.folder}/versions") if n.endswith(".json"))

    def has(self, version: str) -> bool:
        return path_exists(self.spark, self._file(version))

    def describe(self, version: str | None) -> dict:
        """A version's ``parts`` (part -> folder), ``schema`` and ``notes``; empty for no version."""
        if version is None:
            return {"parts": {}, "schema": None, "notes": {}}
        return json.loads(read_text(self.spark, self._file(version)))

    def _part(self):
        return F.coalesce(F.floor(F.col(self.part_by) / self.ids_per_part).cast("string"), F.lit("none"))

    def touched(self, rows: DataFrame) -> set[str]:
        """The parts to which the ids in ``rows`` belong."""
        return {r[0] for r in rows.select(self._part()).distinct().collect()}

    def read(self, version: str | None, parts: Iterable[str] | None = None) -> DataFrame | None:
        """A version's rows, or only those of some ``parts``; None if it has no such part."""
        about = self.describe(version)
        wanted = about["parts"] if parts is None else {p: about["parts"][p] for p in parts if p in about["parts"]}
        if not about["parts"]:
            return None
        reader = self.spark.read.schema(about["schema"])
        if not wanted:
            return self.spark.createDataFrame([], about["schema"])
        return reader.option("recursiveFileLookup", "true").parquet(*sorted(wanted.values()))

    def merge(self, version: str, before: str | None, changes: DataFrame,
              combine: Callable[[DataFrame | None], DataFrame], notes: Callable[[DataFrame], dict] | None = None) -> None:
        """Publishes ``version``: the parts that ``changes`` touches, remade from those of version ``before``.

        ``combine`` gets the old rows of these parts (None for a new table) and returns their new
        rows.  ``notes`` may read the written rows and return values to keep with the version."""
        about, parts = self.describe(before), self.touched(changes)
        rows = combine(self.read(before, parts))
        folder = f"{self.folder}/parts/{uuid.uuid4().hex}"
        rows.withColumn("_part", self._part()).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        made = {n.split("=", 1)[1]: f"{folder}/{n}" for n in child_names(self.spark, folder) if n.startswith("_part=")}
        kept = {p: f for p, f in about["parts"].items() if p not in parts}
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        fresh = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*made.values()) if made else rows.limit(0)
        about = {"parts": kept | made, "schema": schema, "notes": about["notes"] | (notes(fresh) if notes else {})}
        write_text(self.spark, self._file(version), json.dumps(about))
