"""One warehouse deployment: staging and warehouse layers, their ledgers and jobs.

``stage(N)`` copies each source's window ``(L, N]`` into staging; ``refresh(N)``
brings dimensions, then facts, up to ``N``; ``process(N)`` does both.  Each
table's result is computed, written to a fresh folder, checked, and only then
published by its ledger row, so a stopped or failed run leaves nothing visible
and a rerun equals one clean run.  A batch row is recorded once every expected
table of its layer succeeded at ``N``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.text import schema_json
from tidewater.operators import quality
from tidewater.operators.history import (
    BATCH_LEDGER,
    DEFINITION_LEDGER,
    MIGRATION_LEDGER,
    REVISION_LEDGER,
    TABLE_LEDGER,
    completed_batch,
)
from tidewater.operators.merge import key_match, upsert
from tidewater.operators.temporal import in_window, latest_per_key
from tidewater.plans.definitions import archived
from tidewater.plans.dimensions import DIMENSIONS
from tidewater.plans.facts import FACTS
from tidewater.plans.model import INITIAL_CUTOFF, TableSpec
from tidewater.session import to_datetime, ts
from tidewater.sources.keyed import KeyedTable
from tidewater.sources.store import NULL_MONTH, Store, manifest
from tidewater.sources.tables import SALES_SOURCES, SOURCES, SourceSet

STAGING = "staging"
WAREHOUSE = "warehouse"
SPECS = {**DIMENSIONS, **FACTS}
WAREHOUSE_ORDER = tuple(DIMENSIONS) + tuple(FACTS)

#: Edit-stamped sources kept as latest states: the row id, and the id by whose ranges they are split.
LATEST_STATES = {
    "order_lines": ("order_line_id", "order_id"),
    "order_headers": ("order_id", "order_id"),
    "invoice_lines": ("invoice_line_id", "invoice_id"),
    "invoice_headers": ("invoice_id", "invoice_id"),
}


class BatchStopped(RuntimeError):
    """Raised when a run is stopped on purpose between writing and recording."""


@dataclass
class Migration:
    """A declared schema change of one table, applied at the table's last cutoff.

    ``backfill(deployment, df, last_cutoff)`` fills an added column.
    """

    name: str
    layer: str
    table: str
    action: str  # "add" or "drop"
    column: str
    data_type: str = "string"
    backfill: Callable | None = None


@dataclass
class TableRun:
    table_name: str
    layer: str
    last_cutoff: _dt.datetime
    cutoff: _dt.datetime
    status: str
    row_count: int = 0
    rows_written: int = 0
    rows_total: int = 0
    failures: list | None = None
    seconds: float = 0.0
    source_rows: int = 0
    missing_rows: int = 0
    extra_rows: int = 0


def schema_from_snapshot(snapshot: str) -> StructType:
    cols = json.loads(snapshot)
    return StructType.fromDDL(", ".join(f"`{c['column_name']}` {c['data_type']}" for c in cols))


class Deployment:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: SourceSet,
        initial_cutoff=INITIAL_CUTOFF,
        read_staging: bool = True,
        staging_tables: Sequence[str] | None = None,
        warehouse_tables: Sequence[str] | None = None,
        staged_columns: dict | None = None,
        migrations: Sequence[Migration] = (),
        spec_version: int = 1,
        row_checks: dict[str, dict[str, str]] | None = None,
        copy_rows: Callable[[str, DataFrame], DataFrame] | None = None,
        specs: dict[str, TableSpec] | None = None,
    ):
        """``row_checks`` adds checks of the user's own: table -> name -> SQL condition that
        every row of a batch must meet.  ``copy_rows(table, rows)`` carries rows over to staging, for
        instance by way of another system; what arrives is compared with the source.  ``specs``
        replaces definitions of warehouse tables; each batch archives those that it used."""
        self.spark = spark
        self.store = Store(spark, root)
        self.sources = sources
        self.initial = to_datetime(initial_cutoff)
        self.read_staging = read_staging
        self.staging_tables = list(staging_tables or SALES_SOURCES)
        self.warehouse_tables = [t for t in WAREHOUSE_ORDER if t in (warehouse_tables or WAREHOUSE_ORDER)]
        self.staged_columns = dict(staged_columns or {})
        self.migrations = list(migrations)
        self.spec_version = spec_version
        self.row_checks = dict(row_checks or {})
        self.copy_rows = copy_rows or (lambda table, rows: rows)
        self.specs = SPECS | (specs or {})
        self.table_ledger = self.store.ledger("tables", TABLE_LEDGER)
        self.definition_ledger = self.store.ledger("definitions", DEFINITION_LEDGER)
        self.batch_ledger = self.store.ledger("batches", BATCH_LEDGER)
        self.migration_ledger = self.store.ledger("migrations", MIGRATION_LEDGER)
        self.revision_ledger = self.store.ledger("revisions", REVISION_LEDGER)
        self._lock = threading.RLock()
        self.parallelism = max(1, min(4, spark.sparkContext.defaultParallelism))

    def _run_all(self, fn, items) -> list:
        """Runs independent tables as concurrent Spark jobs; results keep the input order."""
        items = list(items)
        if len(items) <= 1 or self.parallelism <= 1:
            return [fn(i) for i in items]
        with ThreadPoolExecutor(max_workers=min(self.parallelism, len(items))) as pool:
            return list(pool.map(fn, items))

    # ------------------------------------------------------------------ ledgers
    def ledger_rows(self) -> list:
        """Recorded batches of every table as they read after migrations.

        The table ledger itself keeps what each batch recorded, so a rollback finds the
        columns and rows of that time."""
        revised = {}
        for v in self.revision_ledger.rows():
            change = {"table_schema": v.table_schema} | ({"location": v.location} if v.location else {})
            revised.setdefault((v.schema_name, v.table_name, v.cutoff), {}).update(change)
        rows = self.table_ledger.rows()
        if not revised:
            return rows
        return [
            Row(**(r.asDict() | revised.get((r.schema_name, r.table_name, r.cutoff), {})))
            if r.status == "Success" else r
            for r in rows
        ]

    def fail(self, layer: str, tables: Sequence[str], cutoff) -> None:
        """Marks a recorded batch as failed for the tables; the layer's batch is then open again."""
        N = to_datetime(cutoff)
        self.table_ledger.replace([
            tuple((r.asDict() | {"status": "Failed"}).values())
            if (r.schema_name, r.cutoff) == (layer, N) and r.table_name in tables else r
            for r in self.table_ledger.rows()
        ])
        self.batch_ledger.replace(
            [r for r in self.batch_ledger.rows() if (r.schema_name, r.cutoff) != (layer, N)])

    def _successes(self, layer: str, table: str, rows=None, upto=None) -> list:
        rows = self.ledger_rows() if rows is None else rows
        out = [
            r for r in rows
            if r.schema_name == layer and r.table_name == table and r.status == "Success"
            and (upto is None or r.cutoff <= to_datetime(upto))
        ]
        return sorted(out, key=lambda r: r.cutoff)

    def last_cutoff(self, layer: str, table: str, rows=None) -> _dt.datetime:
        done = self._successes(layer, table, rows)
        return done[-1].cutoff if done else self.initial

    def _record(self, run: TableRun, schema: StructType, location: str | None) -> None:
        with self._lock:
            self._append_run(run, schema, location)

    def _append_run(self, run: TableRun, schema: StructType, location: str | None) -> None:
        version = self.spec_version
        if run.layer == WAREHOUSE:
            spec = self.specs[run.table_name]
            version += spec.version - 1
            self.definition_ledger.append([(run.table_name, run.cutoff, archived(spec))])
        self.table_ledger.append(
            [(
                run.table_name, run.layer, run.cutoff, run.last_cutoff, run.status, _dt.datetime.now(),
                schema_json(schema), run.row_count, run.rows_written, run.rows_total, version, location,
            )]
        )

    def _complete(self, layer: str, tables: Sequence[str], cutoff) -> None:
        new = completed_batch(
            self.batch_ledger.read(), self.table_ledger.read(), layer, tables, cutoff, _dt.datetime.now(),
            f"spec_version={self.spec_version}",
        )
        if new.limit(1).count():
            self.batch_ledger.append(new)

    def completed(self, layer: str) -> list[_dt.datetime]:
        return sorted(r.cutoff for r in self.batch_ledger.rows() if r.schema_name == layer and r.status == "Success")

    # ------------------------------------------------------------------ staging
    def base_staged_schema(self, table: str) -> StructType:
        spec = SOURCES[table]
        cols = self.staged_columns.get(table)
        fields = [f for f in spec.struct_type().fields if cols is None or f.name in cols]
        return StructType.fromDDL(
            ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", load_date timestamp_ntz"
        )

    def staged_schema(self, table: str, rows=None) -> StructType:
        done = self._successes(STAGING, table, rows)
        return schema_from_snapshot(done[-1].table_schema) if done else self.base_staged_schema(table)

    def staged(self, table: str, upto=None, rows=None) -> DataFrame:
        """Rows of a staged table: the batches its successful ledger rows publish."""
        rows = self.ledger_rows() if rows is None else rows
        schema = self.staged_schema(table, rows)
        done = self._successes(STAGING, table, rows, upto)
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.store.read([r.location for r in done], schema)

    @staticmethod
    def conform(df: DataFrame, schema: StructType) -> DataFrame:
        """Declared columns in declared order; a column the data lacks becomes a typed NULL."""
        return df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )

    def stage(
        self,
        cutoff,
        tables: Sequence[str] | None = None,
        stop_after_write: Callable[[str], bool] | None = None,
        fail_checks: Sequence[str] = (),
    ) -> list[TableRun]:
        """Stages every due source for window ``(L, N]`` and records ledgers.

        A checksum of all source rows is taken while they are written and compared with that of the
        staged rows, so a single changed value fails the table and leaves the batch open.

        ``tables`` limits the run; the batch counts as complete only once every table of the
        deployment has been staged."""
        N = to_datetime(cutoff)

        def one(table: str):
            with self._lock:
                rows = self.ledger_rows()
                L = self.last_cutoff(STAGING, table, rows)
                if L >= N:
                    return None
                self.apply_migrations(STAGING, table)
                rows = self.ledger_rows()
                schema = self.staged_schema(table, rows)
            spec = SOURCES[table]
            source = self.sources[table].filter(in_window(spec.time_column, L, N)).withColumn("load_date", ts(N))
            window = self.conform(source, schema)
            totals = [F.count(F.lit(1)).alias("rows"), quality.row_checksum(schema.names).alias("checksum")]
            observed = Observation(f"stage_{table}")
            location = self.store.write(self.copy_rows(table, window.observe(observed, *totals)), STAGING, table, N)
            if stop_after_write is not None and stop_after_write(table):
                raise BatchStopped(f"stopped after writing {table} at {N}")
            staged = self.store.read(location, schema)
            found, expected = staged.agg(*totals).first(), observed.get
            run = TableRun(table, STAGING, L, N, "Success", row_count=found["rows"], source_rows=expected["rows"])
            if (found["rows"], found["checksum"]) != (expected["rows"], expected["checksum"]):
                run.missing_rows, run.extra_rows = quality.row_differences(window, staged).first()[2:]
            if run.missing_rows or run.extra_rows or table in fail_checks:
                run.status = "Failed"
            self._record(run, schema, location)
            return run

        chosen = list(tables or self.staging_tables)
        runs = [r for r in self._run_all(one, chosen) if r is not None]
        self._complete(STAGING, self.staging_tables, N)
        return runs

    def latest_state(self, table: str, cutoff, rows=None) -> tuple[KeyedTable, str] | None:
        """The latest edit of every row staged up to ``cutoff``: a keyed table and its version.

        A version belongs to the folder of the last batch in it.  If there is none yet, the batches
        staged since the newest earlier version are merged into that one, which opens only the parts
        that these batches touch."""
        done = self._successes(STAGING, table, rows, cutoff)
        if table not in LATEST_STATES or not done:
            return None
        key, part_by = LATEST_STATES[table]
        state = KeyedTable(self.spark, f"{self.store.root}/latest/{table}", part_by)
        schema = schema_from_snapshot(done[-1].table_schema)
        if not {key, part_by, "last_edited_when"} <= set(schema.names):
            return None
        names = [hashlib.md5(f"{r.location} {schema.simpleString()}".encode()).hexdigest() for r in done]
        known = [i for i, name in enumerate(names) if state.has(name)]
        since = known[-1] + 1 if known else 0
        if since < len(done):
            changes = self.store.read([r.location for r in done[since:]], schema).drop("load_date")

            def combine(old: DataFrame | None) -> DataFrame:
                return latest_per_key(changes if old is None else old.unionByName(changes), key, ["last_edited_when"])

            state.merge(names[-1], names[since - 1] if known else None, changes, combine)
        return state, names[-1]

    def staging_report(self, runs: Sequence[TableRun]) -> DataFrame:
        """One row per staged table: source and staged rows, and how many of each the other side lacks."""
        return self.spark.createDataFrame(
            [(r.table_name, r.source_rows, r.row_count, r.missing_rows, r.extra_rows, r.status) for r in runs],
            "table_name string, source_rows bigint, staged_rows bigint, missing_rows bigint, extra_rows bigint, status string")

    # ---------------------------------------------------------------- warehouse
    def view_at(self, cutoff) -> Callable[[str], DataFrame]:
        """Source name -> rows visible at ``cutoff`` (staged, or read from the extracts).

        On staged tables, the view's ``edited(name, last_cutoff)`` gives the rows of the batches
        after ``last_cutoff`` alone, and ``latest(name)`` the source's latest state, if one is kept."""
        N = to_datetime(cutoff)
        cache: dict[str, DataFrame] = {}
        rows = self.ledger_rows() if self.read_staging else None
        lock = threading.RLock()

        def view(name: str) -> DataFrame:
            with lock:
                return fetch(name)

        def fetch(name: str) -> DataFrame:
            if name not in cache:
                derive = self.sources.derived(name)
                if derive is not None:
                    cache[name] = derive(view, N)
                elif self.read_staging:
                    cache[name] = self.staged(name, upto=N, rows=rows).drop("load_date")
                else:
                    spec = SOURCES[name]
                    cache[name] = self.sources[name].filter(in_window(spec.time_column, self.initial, N))
            return cache[name]

        def edited(name: str, last_cutoff) -> DataFrame:
            if self.sources.derived(name) is not None:
                return view(name)
            recent = [r for r in self._successes(STAGING, name, rows, N) if r.cutoff > to_datetime(last_cutoff)]
            return self.store.read([r.location for r in recent], self.staged_schema(name, rows)) if recent else view(name).limit(0)

        states: dict[str, tuple | None] = {}
        state_locks = {name: threading.Lock() for name in LATEST_STATES}

        def latest(name: str):
            if name not in state_locks:
                return None
            with state_locks[name]:
                if name not in states:
                    states[name] = None if self.sources.derived(name) is not None else self.latest_state(name, N, rows)
                return states[name]

        if self.read_staging:
            view.edited, view.latest = edited, latest
        return view

    def table(self, name: str, at=None, rows=None) -> DataFrame | None:
        """A warehouse table as published at its latest batch (or at ``at``)."""
        done = self._successes(WAREHOUSE, name, rows, at)
        if not done:
            return None
        return self.store.read(done[-1].location, schema_from_snapshot(done[-1].table_schema))

    def _unknown_row(self, spec, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        types = {f.name: f.dataType for f in changes.schema.fields}
        return self.spark.range(1).select(
            *[F.lit(spec.unknown.get(c)).cast(types.get(c, "bigint")).alias(c) for c in columns]
        )

    def build_table(self, name: str, cutoff, last_cutoff, dims: dict, view=None, target=None,
                    with_replaced: bool = False):
        """Computes a table's next version for window ``(L, N]`` without writing it.

        With ``with_replaced``, also returns the old partition dates of the rows the
        batch replaces (None when the table is not partitioned)."""
        spec = self.specs[name]
        N = to_datetime(cutoff)
        view = view or self.view_at(N)
        columns = list(target.columns) if target is not None else list(spec.columns)
        if spec.kind == "date":
            changes = spec.build(view, last_cutoff, N, dims, spark=self.spark, **spec.options)
            if target is not None:
                changes = changes.join(target.select("date"), "date", "left_anti")
            written = changes.withColumn("load_date", ts(N)).withColumn(
                "last_load_date", F.lit(None).cast("timestamp_ntz")
            ).select(*columns)
            table = written if target is None else target.select(*columns).unionByName(written)
            return (table, written, None) if with_replaced else (table, written)
        changes = spec.build(view, last_cutoff, N, dims, **spec.options)
        attrs = [c for c in columns if c not in (spec.key, *spec.natural_keys, "load_date", "last_load_date")]
        changes = changes.select(*spec.natural_keys, *attrs, *spec.helpers)
        unknown = None
        if spec.unknown is not None:
            unknown = self._unknown_row(spec, changes, [spec.key, *spec.natural_keys, *attrs])
        result = upsert(
            target, changes, spec.key, spec.natural_keys, N, order=list(spec.order or spec.natural_keys),
            null_safe=spec.null_safe, unknown_member=unknown, helpers=spec.helpers,
            carry=[spec.partition_by] if spec.partition_by and target is not None else [],
        )
        if with_replaced:
            return result.table.select(*columns), result.written, result.replaced
        return result.table.select(*columns), result.written

    def publishable(self, name: str, table: DataFrame, written: DataFrame, target, cutoff, rows=None,
                    replaced: DataFrame | None = None, previous: dict | None = None,
                    extra_months=(), adjust_old=None):
        """Writes a table's next version; returns its location and the folders holding
        the rows this batch wrote.  ``previous`` (month -> folder) names the version
        ``target`` was read from when it is not the table's latest published one;
        ``extra_months`` are rewritten as well, their old rows passed through ``adjust_old``.

        A month-partitioned fact rewrites only the months the batch touches (the new
        rows' months and the old months of rows it replaces) and reuses the folders of
        every other month; other tables are written whole.
        """
        spec = self.specs[name]
        if spec.partition_by is None:
            location = self.store.write(table, WAREHOUSE, name, cutoff)
            return location, [location]
        column = spec.partition_by
        if previous is None:
            previous = {}
            if target is not None:
                done = self._successes(WAREHOUSE, name, rows)
                previous = manifest(done[-1].location) if done else {}
        if target is None or not previous:
            parts = self.store.write_partitioned(table, WAREHOUSE, name, cutoff, column)
            if not parts:
                location = self.store.write(table, WAREHOUSE, name, cutoff)
                return location, [location]
            return json.dumps(parts), sorted(parts.values())
        month = F.trunc(F.col(column), "month").cast("string")
        keys = list(spec.natural_keys)
        if replaced is None:
            probe = written.select(*[F.col(k).alias(f"{k}_w") for k in keys])
            replaced = target.join(probe, key_match(target, keys, spec.null_safe, "_w"), "left_semi").select(column)
        old_month = F.trunc(F.col(replaced.columns[0]), "month").cast("string").alias("_m")
        touched = {
            r[0] if r[0] is not None else NULL_MONTH
            for r in written.select(month.alias("_m")).unionByName(replaced.select(old_month)).distinct().collect()
        } | set(extra_months)
        touched_folders = [previous[m] for m in touched if m in previous]
        rewritten = written
        if touched_folders:
            old = self.store.read(touched_folders, target.schema)
            if adjust_old is not None:
                old = adjust_old(old)
            updated = written.filter(F.col("last_load_date").isNotNull()).select(*[F.col(k).alias(f"{k}_w") for k in keys])
            kept = old.join(updated, key_match(old, keys, spec.null_safe, "_w"), "left_anti")
            rewritten = kept.select(*written.columns).unionByName(written)
        parts = {m: f for m, f in previous.items() if m not in touched}
        fresh = self.store.write_partitioned(rewritten, WAREHOUSE, name, cutoff, column)
        parts.update(fresh)
        return json.dumps(parts), sorted(fresh.values())

    def audit(self, name: str, cutoff) -> DataFrame:
        """Recomputes the batch a table recorded at ``cutoff`` (from the version before it,
        the sources visible then and the dimensions as published at the cutoff) and
        reconciles it with the published rows of that batch, by natural key.  Dimension
        rows with key 0 are left out; dimension keys compare as stored, which is stable."""
        N = to_datetime(cutoff)
        row = [r for r in self._successes(WAREHOUSE, name) if r.cutoff == N][0]
        spec = self.specs[name]
        before = self.table(name, at=row.last_cutoff) if row.last_cutoff > self.initial else None
        if before is not None and before.columns != self.table(name, at=N).columns:
            before = before.select(*[c for c in self.table(name, at=N).columns if c in before.columns])
        dims = {d: self.table(d, at=N) for d in spec.depends if self.table(d, at=N) is not None}
        _, expected = self.build_table(name, N, row.last_cutoff, dims, view=self.view_at(N), target=before)
        actual = self.table(name, at=N).filter(F.col("load_date") == ts(N))
        if spec.key is not None:
            actual, expected = actual.filter(F.col(spec.key) != 0), expected.filter(F.col(spec.key) != 0)
        compare = [c for c in actual.columns
                   if c not in (spec.key, *spec.natural_keys, "load_date", "last_load_date") and c in expected.columns]
        return quality.reconcile(actual, expected, list(spec.natural_keys), compare)

    def table_checks(self, name: str, table: DataFrame, cutoff, dims: dict, batch: DataFrame | None = None) -> DataFrame:
        """Not-null, unique keys, unknown member and relationships of one table version;
        ``batch`` (default: the table's rows stamped with the cutoff) holds the rows the
        batch wrote."""
        spec = self.specs[name]
        if batch is None:
            batch = table.filter(F.col("load_date") == ts(cutoff))
        checks = [quality.not_null(batch, [c for c in spec.not_null if c in table.columns], name)]
        key_sets = ([[spec.key]] if spec.key is not None else []) + [list(spec.natural_keys)]
        for cols in key_sets:
            if spec.kind == "fact" and batch is not table:
                checks.append(quality.unique_against(batch, table, cols, name))
            else:
                checks.append(quality.unique(table, cols, name))
        if spec.unknown is not None and spec.name_column in table.columns:
            checks.append(quality.unknown_member(table, spec.key, spec.name_column, spec.unknown_label, name))
        for column, dim_name, dim_key in spec.relationships:
            parent = dims.get(dim_name)
            if parent is not None and column in table.columns:
                checks.append(quality.relationship(batch, column, parent, dim_key, name))
        return quality.failing(*checks)

    def failing_rows(self, name: str, cutoff) -> DataFrame:
        """Rows written by a recorded batch that miss a dimension key or fail a check which the
        user declared, each with the name of the check.  If there are any, the batch is marked failed."""
        N = to_datetime(cutoff)
        batch = self.table(name, at=N).filter(F.col("load_date") == ts(N))
        keys = [column for column, _, _ in self.specs[name].relationships if column in batch.columns]
        conditions = {"not_null": " AND ".join(f"`{k}` IS NOT NULL" for k in keys)} if keys else {}
        rows = quality.failing_rows(batch, conditions | self.row_checks.get(name, {}), name)
        if not rows.isEmpty():
            self.fail(WAREHOUSE, [name], N)
        return rows

    def refresh(self, cutoff, tables: Sequence[str] | None = None) -> list[TableRun]:
        """Refreshes dimensions, then facts, up to ``N``; failing tables get no ledger row.

        A fact is left for the next run if a dimension that it uses failed in this one, so it is
        never published without the keys which that dimension would have supplied."""
        N = to_datetime(cutoff)
        view = self.view_at(N)

        def one(name: str):
            started = time.time()
            with self._lock:
                rows = self.ledger_rows()
                L = self.last_cutoff(WAREHOUSE, name, rows)
                if L >= N:
                    return None
                self.apply_migrations(WAREHOUSE, name)
                rows = self.ledger_rows()
            spec = self.specs[name]
            target = self.table(name, rows=rows)
            dims = {d: self.table(d, rows=rows) for d in spec.depends}
            dims = {d: v for d, v in dims.items() if v is not None}
            missing = [d for d in spec.depends if d not in dims and d != "dim_date"]
            if missing:
                raise RuntimeError(f"{name} needs {missing} refreshed first")
            table, written, replaced = self.build_table(name, N, L, dims, view=view, target=target,
                                                        with_replaced=True)
            location, batch_folders = self.publishable(name, table, written, target, N, rows, replaced)
            published = self.store.read(location, table.schema)
            batch = published if target is None else self.store.read(batch_folders, table.schema).filter(
                F.col("load_date") == ts(N))
            failures = [r.asDict() for r in self.table_checks(name, published, N, dims, batch).collect()]
            stats = {"written": batch.count(), "total": published.count()}
            status = "Failed" if failures else "Success"
            run = TableRun(name, WAREHOUSE, L, N, status, int(stats["written"]), int(stats["written"]),
                           int(stats["total"]), failures, round(time.time() - started, 3))
            if not failures:
                self._record(run, published.schema, location)
            return run

        chosen = [t for t in self.warehouse_tables if tables is None or t in tables]
        runs = []
        for kinds in (("dimension", "date"), ("fact",)):
            failed = {r.table_name for r in runs if r.status != "Success"}
            group = [t for t in chosen if self.specs[t].kind in kinds and failed.isdisjoint(self.specs[t].depends)]
            runs += [r for r in self._run_all(one, group) if r is not None]
        self._complete(WAREHOUSE, self.warehouse_tables, N)
        return runs

    def process(self, cutoff=None) -> dict:
        """Stages all sources, then refreshes the warehouse only once staging completed ``N``."""
        if cutoff is None:
            today = _dt.date.today()
            cutoff = _dt.datetime(today.year, today.month, today.day)
        N = to_datetime(cutoff)
        staged = self.stage(N)
        if N not in self.completed(STAGING):
            return {"staging": staged, "warehouse": []}
        return {"staging": staged, "warehouse": self.refresh(N)}

    # --------------------------------------------------------------- migrations
    def _applied(self, m: Migration, last_cutoff) -> bool:
        for r in self.migration_ledger.rows():
            if (r.schema_name, r.table_name, r.migration, r.status) == (m.layer, m.table, m.name, "Success"):
                if r.applied_at <= last_cutoff:
                    return True
        return False

    def pending(self, layer: str, table: str) -> list[Migration]:
        rows = self.ledger_rows()
        if not self._successes(layer, table, rows):
            return []
        L = self.last_cutoff(layer, table, rows)
        return [m for m in self.migrations if m.layer == layer and m.table == table and not self._applied(m, L)]

    def apply_migrations(self, layer: str, table: str) -> list[str]:
        """Applies pending migrations in declared order at the table's last cutoff."""
        done = []
        for m in self.pending(layer, table):
            self.migrate(m)
            done.append(m.name)
        return done

    def migrate(self, m: Migration) -> None:
        rows = self.ledger_rows()
        L = self.last_cutoff(m.layer, m.table, rows)
        if m.layer == STAGING:
            current = self.staged(m.table, rows=rows)
        else:
            current = self.table(m.table, rows=rows)
        before = current.filter(F.col("load_date") <= ts(L)).count()
        if m.action == "drop":
            changed = current.drop(m.column)
        else:
            changed = current.withColumn(m.column, F.lit(None).cast(m.data_type))
            if m.backfill is not None:
                changed = m.backfill(self, changed, L)
        new_schema = changed.schema
        updates = {}
        if m.layer == WAREHOUSE:
            location = self.store.write(changed, WAREHOUSE, m.table, L)
            check = self.store.read(location)
            updates[L] = location
        elif m.action == "add":
            cutoffs = [r.cutoff for r in self._successes(STAGING, m.table, rows)]
            if cutoffs:
                updates = self.store.write_batches(changed, STAGING, m.table, cutoffs)
            check = self.store.read(list(updates.values()), new_schema) if updates else changed
        else:
            check = changed
        after = check.filter(F.col("load_date") <= ts(L)).count()
        absent = m.action != "drop" or all(c.lower() != m.column.lower() for c in check.columns)
        status = "Success" if (after == before and absent) else "Failed"
        if status == "Success":
            self._revise(m, L, new_schema, updates)
        self.migration_ledger.append(
            [(m.table, m.layer, m.name, L, status, _dt.datetime.now())]
        )
        if status != "Success":
            raise RuntimeError(f"migration {m.name} failed its checks")

    def _revise(self, m: Migration, last_cutoff, schema: StructType, locations: dict) -> None:
        """Records the columns and folders that a migration gives to earlier batches."""
        self.revision_ledger.append([
            (m.table, m.layer, cutoff, schema_json(schema), locations.get(cutoff), last_cutoff)
            for cutoff in sorted({last_cutoff, *locations})
        ])
