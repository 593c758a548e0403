"""Streaming ingestion and keyed upserts of order and invoice lines.

Sources are file streams read under the declared schema; every query keeps a
checkpoint, so a restart resumes where it stopped.  Appends go to the Parquet
file sink (its commit log makes each micro-batch land once).  Keyed targets are
upserted in ``foreachBatch``: the target is split by id ranges, and each micro-batch
rewrites only the parts that hold its ids.  The new version is named by the batch id, and
the work is skipped if it exists, so a micro-batch replayed after a crash is neither lost
nor applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keys import max_key
from tidewater.operators.merge import upsert
from tidewater.operators.temporal import latest_per_key
from tidewater.sources.keyed import KeyedTable
from tidewater.sources.store import child_names
from tidewater.sources.tables import SOURCES, SourceSet
from tidewater.session import new_workspace


def line_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one table under its declared schema: every extract ``<table>*.parquet``
    arriving in the folder, oldest first.

    An extract is a file or a folder of part files.  Unless ``max_files`` is given, a micro-batch
    takes as many files as the largest extract has, so that the parts of one extract arrive
    together and none of them counts as late.
    """
    folder = source_dir.rstrip("/")
    if max_files is None:
        extracts = [n for n in child_names(spark, folder) if n.startswith(table) and n.endswith(".parquet")]
        parts = ([p for p in child_names(spark, f"{folder}/{n}") if p[0] not in "._"] for n in extracts)
        max_files = max(map(len, parts), default=1) or 1
    return (
        spark.readStream.schema(SOURCES[table].schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder}/{table}*.parquet")
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class StreamTarget(KeyedTable):
    """A keyed table with one version per micro-batch."""

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"b{batch_id:012d}"

    def latest(self, before: int | None = None) -> str | None:
        names = [v for v in self.versions() if before is None or v < self._name(before)]
        return names[-1] if names else None

    def apply(self, batch_id: int, changes: DataFrame, combine, notes=None) -> None:
        """Merges a micro-batch into the parts that it touches, unless that has been done before."""
        if not self.has(self._name(batch_id)):
            self.merge(self._name(batch_id), self.latest(before=batch_id), changes, combine, notes)


def stage_order_lines_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Appends order line extracts to staging with the micro-batch time; a rerun adds nothing."""
    root = root or new_workspace(spark, "stream-stage")
    out, checkpoint = f"{root}/staged_order_lines", f"{root}/_checkpoints/stage"
    for _ in range(2):
        stream = line_stream(spark, source_dir, "order_lines").withColumn(
            "ingested_at", F.current_timestamp().cast("timestamp_ntz"))
        q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
        _drain(q)
    return spark.read.parquet(out)


def _latest_lines_merge(batch: DataFrame, key: str):
    def make(current):
        rows = batch if current is None else current.unionByName(batch)
        return latest_per_key(rows, key, ["last_edited_when"])

    return make


def latest_line_state_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keeps each order line's latest edit; copies and older late rows change nothing."""
    root = root or new_workspace(spark, "stream-latest")
    target = StreamTarget(spark, f"{root}/latest_order_lines", "order_line_id")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target.apply(batch_id, batch, _latest_lines_merge(batch, "order_line_id"))

    for _ in range(2):
        q = (line_stream(spark, source_dir, "order_lines").writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{root}/_checkpoints/latest").trigger(availableNow=True).start())
        _drain(q)
    return target.read(target.latest())


def sale_fact_stream(spark: SparkSession, source_dir: str, root: str | None = None, cutoff="2019-01-01") -> DataFrame:
    """Keeps the sales fact current from the invoice line stream against dimensions built
    at ``cutoff``; each micro-batch upserts its lines' latest edits matched on line id."""
    from tidewater.plans.facts import FACTS, build_sale
    from tidewater.plans.model import INITIAL_CUTOFF
    from tidewater.plans.runs import warehouse

    root = root or new_workspace(spark, "stream-sales")
    sources = SourceSet(spark, source_dir)
    d = warehouse(spark, sources, ["dim_city", "dim_customer", "dim_stock_item", "dim_employee"], label="stream-dims")
    dims = {t: d.table(t) for t in ("dim_city", "dim_customer", "dim_stock_item", "dim_employee")}
    spec = FACTS["fact_sale"]
    lines_state = StreamTarget(spark, f"{root}/latest_invoice_lines", "invoice_line_id")
    facts = StreamTarget(spark, f"{root}/fact_sale", "source_invoice_line_id")
    attrs = [c for c in spec.columns if c not in (spec.key, *spec.natural_keys, "load_date", "last_load_date")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines_state.apply(batch_id, batch, _latest_lines_merge(batch, "invoice_line_id"))
        latest = lines_state.read(lines_state.latest(before=batch_id + 1), lines_state.touched(batch))
        changed = latest.join(batch.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")

        def view(name):
            return changed if name == "invoice_lines" else sources[name]

        rows = build_sale(view, INITIAL_CUTOFF, cutoff, dims).select(*spec.natural_keys, *attrs)
        last_key = facts.describe(facts.latest(before=batch_id))["notes"].get("last_key", 0)

        def combine(current):
            result = upsert(current, rows, spec.key, spec.natural_keys, cutoff, order=list(spec.order), last_key=last_key)
            return result.table.select(*spec.columns)

        facts.apply(batch_id, rows, combine, lambda written: {"last_key": max(last_key, max_key(written, spec.key))})

    for _ in range(2):
        q = (line_stream(spark, source_dir, "invoice_lines").writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", f"{root}/_checkpoints/sales").trigger(availableNow=True).start())
        _drain(q)
    return facts.read(facts.latest()).select(
        "sale_key", "source_invoice_line_id", "source_invoice_id", "customer_key", "stock_item_key",
        "invoice_date_key", "quantity", "total_excluding_tax", "total_including_tax", "profit")


def hourly_order_value_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                              lateness: str = "1 hour") -> DataFrame:
    """Order line value per hour of edit time; rows later than the watermark are dropped.

    Copies of an edit (equal line and edit time) count once.  An hour appears when the watermark
    has passed its end, so the last hours wait until later edits arrive.
    """
    root = root or new_workspace(spark, "stream-hourly")
    out = f"{root}/hourly_order_value"
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    # Watermarks need zone-aware timestamps: read the naive edit time as UTC wall clock
    # through epoch microseconds, which does not depend on the session time zone.
    lines = line_stream(spark, source_dir, "order_lines").withColumn(
        "event_time", F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {epoch}, last_edited_when)")))
    value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    hourly = (
        lines.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["order_line_id", "event_time"])
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(value).cast("decimal(28,2)").alias("order_value"))
        .select(F.expr(f"timestampadd(MICROSECOND, unix_micros(window.start), {epoch})").alias("hour_start"),
                "lines", "order_value")
    )
    q = (hourly.writeStream.outputMode("append").format("parquet")
         .option("checkpointLocation", f"{root}/_checkpoints/hourly").trigger(availableNow=True).start(out))
    _drain(q)
    return spark.read.parquet(out)
