"""Data-quality checks that gate every batch.

Each check returns rows ``(check, table_name, column_name, error_count)``.
Row-level checks over one table are computed in a single aggregate pass and
unpivoted inside Spark; only failing rows need to leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "check string, table_name string, column_name string, error_count bigint"


def _rows(counts: DataFrame, check: str, table: str, names: Sequence[str], aliases: Sequence[str]) -> DataFrame:
    """Unpivots a one-row aggregate of counts into one result row per column."""
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(a).cast("bigint").alias("error_count"))
             for n, a in zip(names, aliases)]
    return counts.select(F.explode(F.array(*pairs)).alias("_r")).select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), "_r.column_name", "_r.error_count"
    )


def not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """NULLs per column; empty strings are not NULL."""
    aliases = [f"_n{i}" for i in range(len(columns))]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(a) for c, a in zip(columns, aliases)])
    return _rows(counts, "not_null", table, columns, aliases)


def max_length(df: DataFrame, limits: dict, table: str) -> DataFrame:
    """Values longer than the declared number of characters."""
    names = list(limits)
    aliases = [f"_l{i}" for i in range(len(names))]
    counts = df.agg(
        *[F.count_if(F.char_length(F.col(c)) > F.lit(limits[c])).alias(a) for c, a in zip(names, aliases)]
    )
    return _rows(counts, "length", table, names, aliases)


def unique(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Distinct values (tuples) held by more than one row; NULL counts as a value."""
    dup = df.groupBy(*columns).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("_u")).select(
        F.lit("unique").alias("check"), F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("column_name"), F.col("_u").cast("bigint").alias("error_count"),
    )


def unique_against(batch: DataFrame, table: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Duplicated values among the keys a batch wrote, counted over the whole table.

    Only rows sharing a key with the batch are grouped (a semi-join with the batch's
    keys), so the check grows with the batch, not with the table; keys written by
    earlier batches were checked when they were written.
    """
    keys = batch.select(*[F.col(c).alias(f"_b_{c}") for c in columns])
    cond = None
    for c in columns:
        part = table[c].eqNullSafe(F.col(f"_b_{c}"))
        cond = part if cond is None else (cond & part)
    mine = table.join(keys, cond, "left_semi")
    return unique(mine, columns, table_name)


def relationship(df: DataFrame, column: str, parent: DataFrame, parent_column: str, table: str) -> DataFrame:
    """Rows whose non-NULL reference has no parent; NULL parents are ignored."""
    parents = parent.select(F.col(parent_column).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    orphans = df.select(column).filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_p"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("_o")).select(
        F.lit("relationship").alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("_o").cast("bigint").alias("error_count"),
    )


def equals_expression(df: DataFrame, checks: dict, table: str) -> DataFrame:
    """Rows where ``column = expression`` is false; a NULL on either side passes."""
    names = list(checks)
    aliases = [f"_e{i}" for i in range(len(names))]
    exprs = []
    for c, a in zip(names, aliases):
        e = checks[c]
        e = F.expr(e) if isinstance(e, str) else e
        exprs.append(F.count_if(F.coalesce(F.col(c) != e, F.lit(False))).alias(a))
    return _rows(df.agg(*exprs), "expression", table, names, aliases)


def unknown_member(dim: DataFrame, key: str, name_column: str, label: str, table: str) -> DataFrame:
    """0 when exactly one row has key 0 and the label, else 1."""
    return dim.agg(F.count_if((F.col(key) == 0) & (F.col(name_column) == F.lit(label))).alias("_k")).select(
        F.lit("unknown_member").alias("check"), F.lit(table).alias("table_name"),
        F.lit(name_column).alias("column_name"),
        F.when(F.col("_k") == 1, 0).otherwise(1).cast("bigint").alias("error_count"),
    )


def column_absent(df: DataFrame, column: str, table: str) -> DataFrame:
    """Confirms a dropped column is gone; if it remains, every row is an error."""
    present = any(c.lower() == column.lower() for c in df.columns)
    count = df.agg(F.count(F.lit(1)).alias("_c")) if present else df.sparkSession.range(1).select(
        F.lit(0).alias("_c")
    )
    return count.select(
        F.lit("column_absent").alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        (F.col("_c") if present else F.lit(0)).cast("bigint").alias("error_count"),
    )


def _differs(a: Column, b: Column, null_safe: bool) -> Column:
    return ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))


def reconcile(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str], columns: Sequence[str], null_safe: bool = True
) -> DataFrame:
    """Labels keys missing on either side or differing in any column (full outer join)."""
    a = actual.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_in_a"))
    e = expected.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in columns], F.lit(True).alias("_in_e"))
    j = a.join(e, list(keys), "full_outer")
    diff = None
    for c in columns:
        d = _differs(F.col(f"_a_{c}"), F.col(f"_e_{c}"), null_safe)
        diff = d if diff is None else (diff | d)
    lab = (
        F.when(F.col("_in_a").isNull(), "Missing in warehouse data")
        .when(F.col("_in_e").isNull(), "Missing in original data")
        .when(diff if diff is not None else F.lit(False), "Mismatch data")
    )
    return j.select(*keys, lab.alias("label")).filter(F.col("label").isNotNull())


def first_rows(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order: a top-k, never a global sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def sample_mismatches(source: DataFrame, target: DataFrame, order: Sequence[str], n: int = 10) -> int:
    """Rows of the two first-``n`` samples that differ, compared both ways."""
    cols = source.columns
    a = first_rows(source, order, n)
    b = first_rows(target.select(*cols), order, n)
    return a.exceptAll(b).unionByName(b.exceptAll(a)).count()


def failing(*results: DataFrame) -> DataFrame:
    """Unions check results and keeps those with errors."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.filter(F.col("error_count") > 0)


def failing_rows(df: DataFrame, conditions: dict, table: str) -> DataFrame:
    """Every row once for each named SQL condition that is false for it; a NULL result passes."""
    failed = [F.when(~F.expr(condition), F.lit(name)) for name, condition in conditions.items()]
    names = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return df.select(F.explode(names).alias("check"), F.lit(table).alias("table_name"), "*")


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts of two tables and of the rows that only one of them holds.

    Repeated rows match one to one, NULL equals NULL, and a column that one side lacks
    counts as NULL there.  One grouping over all columns serves both directions.
    """
    sides = before.withColumn("_before", F.lit(1)).withColumn("_after", F.lit(0)).unionByName(
        after.withColumn("_before", F.lit(0)).withColumn("_after", F.lit(1)), allowMissingColumns=True)
    columns = [c for c in sides.columns if c not in ("_before", "_after")]
    groups = sides.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))

    def total(column, name):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)

    surplus = F.col("_before") - F.col("_after")
    return groups.agg(total(F.col("_before"), "rows_before"), total(F.col("_after"), "rows_after"),
                      total(F.greatest(surplus, F.lit(0)), "missing_rows"),
                      total(F.greatest(-surplus, F.lit(0)), "extra_rows"))


def row_checksum(columns: Sequence[str]) -> Column:
    """An aggregate that changes if any value of any row does, whatever the order of the rows.

    Repeated rows count each time, and NULL differs from every value."""
    nulls = [F.col(c).isNull() for c in columns]
    return F.sum(F.xxhash64(*columns, *nulls).cast("decimal(20,0)"))
