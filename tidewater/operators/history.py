"""Ledger logic: last cutoffs, batch completion, latest success, pending migrations, trimming.

Ledgers hold one row per table and batch, so the jobs read their decisions
(scalars) on the driver; every rule is still a DataFrame expression that can be
inspected and tested on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ts

TABLE_LEDGER = (
    "table_name string, schema_name string, cutoff timestamp_ntz, last_cutoff timestamp_ntz, status string, "
    "processed_at timestamp_ntz, table_schema string, row_count bigint, rows_written bigint, rows_total bigint, "
    "spec_version int, location string"
)
BATCH_LEDGER = "schema_name string, cutoff timestamp_ntz, status string, processed_at timestamp_ntz, provenance string"
MIGRATION_LEDGER = (
    "table_name string, schema_name string, migration string, applied_at timestamp_ntz, status string, "
    "processed_at timestamp_ntz"
)
#: What a migration changed about batches recorded before it: their columns and, where data was rewritten, the folder.
REVISION_LEDGER = (
    "table_name string, schema_name string, cutoff timestamp_ntz, table_schema string, location string, "
    "applied_at timestamp_ntz"
)

#: The definition that built a warehouse table's batch; a later row for the same batch replaces an earlier one.
DEFINITION_LEDGER = "table_name string, cutoff timestamp_ntz, definition string"


def successes(ledger: DataFrame, schema_name: str) -> DataFrame:
    return ledger.filter((F.col("status") == "Success") & (F.col("schema_name") == schema_name))


def last_cutoffs(
    spark: SparkSession, ledger: DataFrame, schema_name: str, tables: Sequence[str], initial, cutoff
) -> DataFrame:
    """Per listed table: its greatest successful cutoff (else ``initial``) and whether it is due."""
    wanted = spark.createDataFrame([(t,) for t in tables], "table_name string")
    done = successes(ledger, schema_name).groupBy("table_name").agg(F.max("cutoff").alias("_last"))
    last = F.coalesce(F.col("_last"), ts(initial))
    return wanted.join(done, "table_name", "left").select(
        "table_name", last.alias("last_cutoff"), (last < ts(cutoff)).alias("is_due")
    )


def latest_success(ledger: DataFrame, table: str, schema_name: str = "staging") -> DataFrame:
    """The successful ledger row with the greatest cutoff for one table (none if it never succeeded)."""
    rows = successes(ledger, schema_name).filter(F.col("table_name") == table)
    return rows.orderBy(F.col("cutoff").desc()).limit(1)


def completed_batch(
    batches: DataFrame, ledger: DataFrame, schema_name: str, tables: Sequence[str], cutoff, processed_at, provenance=""
) -> DataFrame:
    """The batch row to add for ``cutoff``: one row only if every expected table succeeded
    at it and the batch is not yet recorded, else no row."""
    spark = ledger.sparkSession
    expected = spark.createDataFrame([(t,) for t in tables], "table_name string")
    done = successes(ledger, schema_name).filter(F.col("cutoff") == ts(cutoff)).select("table_name").distinct()
    missing = expected.join(done, "table_name", "left_anti")
    already = batches.filter((F.col("schema_name") == schema_name) & (F.col("cutoff") == ts(cutoff)))
    candidate = spark.createDataFrame(
        [(schema_name, "Success", provenance)], "schema_name string, status string, provenance string"
    ).select("schema_name", ts(cutoff).alias("cutoff"), "status", ts(processed_at).alias("processed_at"), "provenance")
    blocked = missing.select(F.lit(schema_name).alias("schema_name")).unionByName(already.select("schema_name"))
    return candidate.join(blocked, "schema_name", "left_anti")


def pending_migrations(declared: DataFrame, migration_ledger: DataFrame, table_ledger: DataFrame) -> DataFrame:
    """Declared migrations without a successful record dated at or before the table's last
    successful cutoff, in declared order.  ``declared``: position, migration, table_name, schema_name."""
    last = (
        table_ledger.filter(F.col("status") == "Success")
        .groupBy("schema_name", "table_name")
        .agg(F.max("cutoff").alias("_last"))
    )
    applied = migration_ledger.filter(F.col("status") == "Success").select(
        "schema_name", "table_name", F.col("migration").alias("_m"), F.col("applied_at")
    )
    d = declared.join(last, ["schema_name", "table_name"], "left")
    cond = (
        (d["schema_name"] == applied["schema_name"])
        & (d["table_name"] == applied["table_name"])
        & (d["migration"] == applied["_m"])
        & (applied["applied_at"] <= d["_last"])
    )
    return d.join(applied, cond, "left_anti").select("position", "migration", "table_name", "schema_name").orderBy(
        "position"
    )


def trim_table_ledger(ledger: DataFrame, cutoff, dropped: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Keeps successful rows at or before the target; a dropped table loses all its rows."""
    kept = ledger.filter((F.col("status") == "Success") & (F.col("cutoff") <= ts(cutoff)))
    if dropped:
        spark = ledger.sparkSession
        gone = spark.createDataFrame(list(dropped), "schema_name string, table_name string")
        kept = kept.join(gone, ["schema_name", "table_name"], "left_anti")
    return kept


def trim_migration_ledger(ledger: DataFrame, cutoff) -> DataFrame:
    """Migration rows dated at or after the target go."""
    return ledger.filter(F.col("applied_at") < ts(cutoff))


def trim_batch_ledger(batches: DataFrame, table_ledger: DataFrame, cutoff) -> DataFrame:
    """Batch rows after the target go, once no table row after it remains for that layer."""
    later = table_ledger.filter(F.col("cutoff") > ts(cutoff)).select("schema_name").distinct()
    keep_early = batches.filter(F.col("cutoff") <= ts(cutoff))
    late = batches.filter(F.col("cutoff") > ts(cutoff)).join(later, "schema_name", "left_semi")
    return keep_early.unionByName(late)


def purge_uncommitted(staged: DataFrame, ledger: DataFrame, table: str, initial, schema_name: str = "staging",
                      load_date: str = "load_date") -> DataFrame:
    """Staged rows a successful batch published: rows newer than the table's last
    successful cutoff (the initial one if none) belong to an unfinished attempt."""
    last = successes(ledger, schema_name).filter(F.col("table_name") == table).agg(F.max("cutoff")).first()[0]
    return staged.filter(F.col(load_date) <= ts(last or initial))
