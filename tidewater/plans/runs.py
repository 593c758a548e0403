"""Runnable jobs over a folder of extracts, each returning a DataFrame.

Every function takes ``(spark, source_dir)``, runs the warehouse's standard
schedule (initial cutoff 2012-12-01, batches 2014-01-01, 2015-01-01 and
2019-01-01) in a fresh workspace under the shared checkpoint folder, and returns
what a data team would inspect afterwards: a table, a ledger, or a check result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import fiscal_month, fiscal_year
from tidewater.functions.money import tax_amount
from tidewater.functions.text import micros_text, snapshot_columns
from tidewater.operators import quality
from tidewater.operators.temporal import extract_edits, extract_versions
from tidewater.plans.deployment import SPECS, STAGING, WAREHOUSE, Deployment
from tidewater.plans.migrations import DECLARED, apply_declared
from tidewater.plans.model import SCHEDULE
from tidewater.session import new_workspace, ts
from tidewater.sources.tables import MAX_LENGTH, NOT_NULL, SALES_SOURCES, SOURCES, SourceSet

WINDOW = ("2014-01-01", "2015-01-01")


def with_dependencies(tables) -> list[str]:
    """The tables plus every dimension they look up, in refresh order."""
    wanted = set(tables)
    for t in list(tables):
        wanted.update(SPECS[t].depends)
    return [t for t in SPECS if t in wanted]


def warehouse(spark: SparkSession, sources: SourceSet, tables, cutoffs=SCHEDULE, staged: bool = False,
              label: str = "warehouse") -> Deployment:
    """Refreshes the tables (and the dimensions they need) at each cutoff in turn.

    ``staged`` runs the staging layer first and builds from it; otherwise the
    builders read the extracts restricted to each cutoff, which gives the same rows.
    """
    d = Deployment(spark, new_workspace(spark, label), sources, read_staging=staged,
                   warehouse_tables=with_dependencies(tables))
    for n in cutoffs:
        if staged:
            d.stage(n)
        d.refresh(n)
    return d


def warehouse_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    d = warehouse(spark, SourceSet(spark, source_dir), [name], label=name)
    return d.table(name).select(*SPECS[name].columns)


def city_dimension(spark, source_dir):
    """City dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_city")


def country_dimension(spark, source_dir):
    """Country dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_country")


def customer_dimension(spark, source_dir):
    """Customer dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_customer")


def employee_dimension(spark, source_dir):
    """Employee dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_employee")


def payment_method_dimension(spark, source_dir):
    """Payment method dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_payment_method")


def transaction_type_dimension(spark, source_dir):
    """Transaction type dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_transaction_type")


def stock_item_dimension(spark, source_dir):
    """Stock item dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_stock_item")


def supplier_dimension(spark, source_dir):
    """Supplier dimension after the schedule."""
    return warehouse_table(spark, source_dir, "dim_supplier")


def date_dimension(spark, source_dir):
    """Date dimension after the schedule: one row per day with calendar and fiscal labels."""
    return warehouse_table(spark, source_dir, "dim_date")


def order_fact(spark, source_dir):
    """Order line fact after the schedule."""
    return warehouse_table(spark, source_dir, "fact_order")


def order_fact_audit(spark, source_dir, cutoff="2015-01-01"):
    """Recomputes the order fact's 2015-01-01 batch from staging and reconciles it with
    the published batch; no rows means the stored batch is what its inputs produce."""
    d = warehouse(spark, SourceSet(spark, source_dir), ["fact_order"], staged=True, label="audit")
    return d.audit("fact_order", cutoff)


def sale_fact(spark, source_dir):
    """Invoice line fact after the schedule."""
    return warehouse_table(spark, source_dir, "fact_sale")


# ------------------------------------------------------------------ star reports
def fiscal_order_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net, tax and gross order value per fiscal year and customer category (order star)."""
    d = warehouse(spark, SourceSet(spark, source_dir), ["fact_order"], label="orders")
    facts, customers = d.table("fact_order"), d.table("dim_customer")
    cat = customers.select("customer_key", F.col("category").alias("_category"))
    j = facts.join(cat, "customer_key", "left")
    category = F.when(F.col("customer_key") == 0, F.lit("N/A")).otherwise(F.col("_category"))
    return j.groupBy(fiscal_year("order_date_key").alias("fiscal_year"), category.alias("category")).agg(
        F.sum("total_excluding_tax").cast("decimal(28,2)").alias("total_excluding_tax"),
        F.sum("tax_amount").cast("decimal(28,2)").alias("tax_amount"),
        F.sum("total_including_tax").cast("decimal(28,2)").alias("total_including_tax"),
    )


def sales_by_territory_fiscal_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales, profit and quantity per sales territory and fiscal month (sales star)."""
    d = warehouse(spark, SourceSet(spark, source_dir), ["fact_sale"], label="sales")
    facts, cities = d.table("fact_sale"), d.table("dim_city")
    terr = cities.select("city_key", F.col("sales_territory").alias("_territory"))
    j = facts.join(terr, "city_key", "left")
    territory = F.when(F.col("city_key") == 0, F.lit("N/A")).otherwise(F.col("_territory"))
    return j.groupBy(
        territory.alias("sales_territory"),
        fiscal_year("invoice_date_key").alias("fiscal_year"),
        fiscal_month("invoice_date_key").alias("fiscal_month_number"),
    ).agg(
        F.sum("total_excluding_tax").cast("decimal(28,2)").alias("total_excluding_tax"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def unknown_member_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows pointing at an unknown member, per table, key column and batch."""
    d = warehouse(spark, SourceSet(spark, source_dir), ["fact_order", "fact_sale"], label="unknown")
    out = None
    for name in ("fact_order", "fact_sale"):
        t = d.table(name)
        keys = [c for c in t.columns if c.endswith("_key") and not c.endswith("date_key") and c != SPECS[name].key]
        pairs = [F.struct(F.lit(k).alias("column_name"), (F.col(k) == 0).alias("_zero")) for k in keys]
        rows = t.select("load_date", F.explode(F.array(*pairs)).alias("_k")).filter(F.col("_k._zero"))
        agg = rows.groupBy(F.col("_k.column_name").alias("column_name"), "load_date").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "column_name", "load_date", "rows")
        out = agg if out is None else out.unionByName(agg)
    return out


# ------------------------------------------------------------------- warehouse checks
def unknown_member_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly one unknown member per keyed dimension."""
    dims = [t for t, s in SPECS.items() if s.kind == "dimension"]
    d = warehouse(spark, SourceSet(spark, source_dir), dims, label="dims")
    out = None
    for name in dims:
        s = SPECS[name]
        r = quality.unknown_member(d.table(name), s.key, s.name_column, s.unknown_label, name)
        out = r if out is None else out.unionByName(r)
    return out


# ------------------------------------------------------------------- source checks
def _window(spark, source_dir, table, last_cutoff=WINDOW[0], cutoff=WINDOW[1]) -> DataFrame:
    spec = SOURCES[table]
    df = SourceSet(spark, source_dir)[table]
    return extract_versions(df, last_cutoff, cutoff) if spec.kind == "versioned" else extract_edits(
        df, last_cutoff, cutoff)


def order_line_not_null(spark, source_dir):
    """NULLs per column of one batch of order lines."""
    w = _window(spark, source_dir, "order_lines")
    return quality.not_null(w, w.columns, "order_lines")


def order_line_unique(spark, source_dir):
    """Duplicated line ids, and duplicated (line id, edit stamp) pairs, in one batch."""
    w = _window(spark, source_dir, "order_lines")
    return quality.unique(w, ["order_line_id"], "order_lines").unionByName(
        quality.unique(w, ["order_line_id", "last_edited_when"], "order_lines"))


def order_line_item_relationship(spark, source_dir):
    """Batch order lines naming a stock item that no version of the item list has."""
    w = _window(spark, source_dir, "order_lines")
    items = SourceSet(spark, source_dir)["stock_item_versions"]
    return quality.relationship(w, "stock_item_id", items, "stock_item_id", "order_lines")


def invoice_line_expressions(spark, source_dir):
    """Invoice lines whose extended price or tax differs from what quantity, price and rate give."""
    w = _window(spark, source_dir, "invoice_lines")
    extended = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") + F.col("tax_amount")
    return quality.equals_expression(
        w, {"extended_price": extended, "tax_amount": tax_amount("quantity", "unit_price", "tax_rate")},
        "invoice_lines")


def customer_constraints(spark, source_dir):
    """The declared not-null, length and key rules of the customer table over one batch."""
    w = _window(spark, source_dir, "customer_versions")
    t = "customer_versions"
    return (
        quality.not_null(w, list(NOT_NULL[t]), t)
        .unionByName(quality.max_length(w, MAX_LENGTH[t], t))
        .unionByName(quality.unique(w, ["customer_id", "valid_from", "valid_to"], t))
    )


def order_line_sample(spark, source_dir, n: int = 10):
    """First rows of a batch of order lines in key and time order."""
    w = _window(spark, source_dir, "order_lines")
    return quality.first_rows(w, ["order_id", "order_line_id", "last_edited_when"], n)


def invoices_as_text(spark, source_dir, last_cutoff=WINDOW[0], cutoff=WINDOW[1]):
    """Invoices of one batch with timestamps as microsecond text and delivery as a date key."""
    w = _window(spark, source_dir, "invoice_headers", last_cutoff, cutoff)
    return w.select(
        "invoice_id", "customer_id", "invoice_date",
        micros_text("confirmed_delivery_time").alias("confirmed_delivery_time"),
        micros_text("last_edited_when").alias("last_edited_when"),
        F.to_date("confirmed_delivery_time").alias("delivery_date_key"),
        micros_text(ts(cutoff)).alias("load_date"),
    )


# ------------------------------------------------------------------------ staging
def staging(spark: SparkSession, sources: SourceSet, tables, cutoffs=WINDOW, label="staging", **kw) -> Deployment:
    d = Deployment(spark, new_workspace(spark, label), sources, staging_tables=list(tables), **kw)
    for n in cutoffs:
        d.stage(n)
    return d


def staged_batch(spark: SparkSession, source_dir: str, table: str, last_cutoff=WINDOW[0], cutoff=WINDOW[1]):
    """Stages one table at ``L`` then ``N`` and returns the rows the batch ``(L, N]`` appended."""
    d = staging(spark, SourceSet(spark, source_dir), [table], (last_cutoff, cutoff), label=table)
    return d.staged(table).filter(F.col("load_date") == ts(cutoff))


def stage_code_lists(spark, source_dir):
    """Stages code lists for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "code_versions")


def stage_countries(spark, source_dir):
    """Stages countries for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "country_versions")


def stage_provinces(spark, source_dir):
    """Stages states and provinces for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "province_versions")


def stage_cities(spark, source_dir):
    """Stages cities for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "city_versions")


def stage_people(spark, source_dir):
    """Stages people for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "person_versions")


def stage_suppliers(spark, source_dir):
    """Stages suppliers for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "supplier_versions")


def stage_stock_items(spark, source_dir):
    """Stages stock items for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "stock_item_versions")


def stage_customers(spark, source_dir):
    """Stages customers for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "customer_versions")


def stage_orders(spark, source_dir):
    """Stages sales order headers for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "order_headers")


def stage_order_lines(spark, source_dir):
    """Stages sales order lines for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "order_lines")


def stage_invoices(spark, source_dir):
    """Stages invoice headers for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "invoice_headers")


def stage_invoice_lines(spark, source_dir):
    """Stages invoice lines for (2014-01-01, 2015-01-01] after a first batch; the batch's rows."""
    return staged_batch(spark, source_dir, "invoice_lines")


COUNT_PARITY_TABLES = ("order_headers", "order_lines", "invoice_headers", "invoice_lines", "customer_versions")


def count_parity(spark, source_dir):
    """Source and staged row counts of one batch window, per table."""
    src = SourceSet(spark, source_dir)
    d = staging(spark, src, COUNT_PARITY_TABLES, label="parity")
    rows = []
    for t in COUNT_PARITY_TABLES:
        source_count = _window(spark, source_dir, t).count()
        staged_count = d.staged(t).filter(F.col("load_date") == ts(WINDOW[1])).count()
        rows.append((t, source_count, staged_count, source_count == staged_count))
    return spark.createDataFrame(
        rows, "table_name string, source_count bigint, staged_count bigint, is_equal boolean")


def order_lines_schema_snapshot(spark, source_dir):
    """Column snapshot the staging ledger records for order lines after one batch."""
    d = staging(spark, SourceSet(spark, source_dir), ["order_lines"], (WINDOW[0],), label="snapshot")
    rows = d.table_ledger.read().filter((F.col("table_name") == "order_lines") & (F.col("schema_name") == STAGING))
    return snapshot_columns(rows.select("table_name", "table_schema")).select(
        "table_name", "column_name", "data_type", "is_nullable", "ordinal")


def load_staging_batch(spark, source_dir):
    """Stages every source at 2014-01-01 then 2015-01-01; the second run's ledger rows."""
    d = staging(spark, SourceSet(spark, source_dir), SALES_SOURCES, label="load")
    d.stage(WINDOW[1])
    rows = d.table_ledger.read().filter((F.col("schema_name") == STAGING) & (F.col("cutoff") == ts(WINDOW[1])))
    return rows.select("table_name", "last_cutoff", "cutoff", "status", "row_count")


def resume_failed_load(spark, source_dir):
    """Stops the 2015-01-01 order line batch after its rows are written, reruns it, and
    returns everything staged: equal to two clean batches."""
    from tidewater.plans.deployment import BatchStopped

    d = staging(spark, SourceSet(spark, source_dir), ["order_lines"], (WINDOW[0],), label="resume")
    try:
        d.stage(WINDOW[1], stop_after_write=lambda t: True)
    except BatchStopped:
        pass
    d.stage(WINDOW[1])
    return d.staged("order_lines")


def drop_batch_rows(spark, source_dir, batch="2015-01-01"):
    """Stages invoice lines at three cutoffs, then removes exactly one batch from the table."""
    from tidewater.plans.rollback import drop_staged_batch

    d = staging(spark, SourceSet(spark, source_dir), ["invoice_lines"], SCHEDULE, label="dropbatch")
    drop_staged_batch(d, "invoice_lines", batch)
    return d.staged("invoice_lines")


# -------------------------------------------------------------------- migrations
def _migrating(spark, source_dir, label, staged_tables=(), warehouse_tables=(), cutoffs=WINDOW):
    """Runs two batches, then declares the model's migrations (as a team adds them later)."""
    d = Deployment(spark, new_workspace(spark, label), SourceSet(spark, source_dir), read_staging=False,
                   staging_tables=list(staged_tables) or ["country_versions"],
                   warehouse_tables=with_dependencies(warehouse_tables))
    for n in cutoffs:
        if staged_tables:
            d.stage(n)
        d.refresh(n)
    d.migrations = list(DECLARED)
    return d


def migrate_schemas(spark, source_dir):
    """Applies the declared migrations after two batches; returns the migration ledger."""
    d = _migrating(spark, source_dir, "migrate", ["country_versions"], ["dim_city", "dim_customer"])
    apply_declared(d)
    apply_declared(d)
    return d.migration_ledger.read().select("table_name", "migration", "applied_at", "status")


def city_state_code_backfill(spark, source_dir):
    """The city dimension after adding and backfilling the province code at its last cutoff."""
    d = _migrating(spark, source_dir, "statecode", (), ["dim_city"])
    d.apply_migrations(WAREHOUSE, "dim_city")
    return d.table("dim_city").select("city_key", "source_city_id", "state_province_code", "load_date",
                                      "last_load_date")


def customer_credit_flag_absent(spark, source_dir):
    """Confirms the credit-hold flag is gone from the customer dimension after its migration."""
    d = _migrating(spark, source_dir, "absent", (), ["dim_customer"])
    d.apply_migrations(WAREHOUSE, "dim_customer")
    return quality.column_absent(d.table("dim_customer"), "is_on_credit_hold", "dim_customer")


# ---------------------------------------------------------------------- rollback
def customer_replay(spark, source_dir, target="2015-01-01", previous="2014-01-01"):
    """Rolls the customer dimension back to ``R`` by removing later rows and replaying ``(P, R]``."""
    from tidewater.plans import rollback as rb

    d = warehouse(spark, SourceSet(spark, source_dir), ["dim_customer"], label="replay")
    rb.replay_window(d, "dim_customer", target, previous)
    return d.table("dim_customer").select("customer_key", "source_customer_id", "customer", "bill_to_customer",
                                          "category", "load_date", "last_load_date")


def order_fact_rebuild(spark, source_dir, target="2015-01-01"):
    """Rebuilds the order fact from empty by replaying its recorded windows up to ``R``."""
    from tidewater.plans import rollback as rb

    d = warehouse(spark, SourceSet(spark, source_dir), ["fact_order"], label="rebuild")
    rb.rebuild(d, "fact_order", target)
    return d.table("fact_order").select("order_key", "source_order_id", "source_order_line_id", "customer_key",
                                        "stock_item_key", "quantity", "total_including_tax", "load_date",
                                        "last_load_date")


def customer_definition_rollback(spark, source_dir, target="2015-01-01"):
    """The customer dimension rolled back across a change of its definition.

    Two later batches run without the credit-hold flag; the rollback brings back the
    dimension as the definition of the target batch made it."""
    from tidewater.plans import rollback as rb

    d = warehouse(spark, SourceSet(spark, source_dir), ["dim_customer"], WINDOW, label="definition")
    d.spec_version = 2
    d.migrations = [m for m in DECLARED if m.table == "dim_customer"]
    for n in ("2016-01-01", "2019-01-01"):
        d.refresh(n)
    rb.rollback_warehouse(d, target)
    return d.table("dim_customer")


def staging_rollback_parity(spark, source_dir, target="2015-01-01"):
    """Staged tables against their sources after a rollback across a dropped column; any
    difference fails the rollback."""
    from tidewater.plans import rollback as rb

    d = Deployment(spark, new_workspace(spark, "parity"), SourceSet(spark, source_dir))
    for n in WINDOW:
        d.stage(n)
    d.migrations = [m for m in DECLARED if m.layer == STAGING]
    d.stage("2019-01-01")
    rb.rollback_staging(d, target)
    parity = rb.source_parity(d, target)
    if not parity.filter("missing_rows + extra_rows > 0").isEmpty():
        raise RuntimeError(f"staging differs from its sources after the rollback: {parity.collect()}")
    return parity


def key_audit(d: Deployment, name: str, table: DataFrame, cutoff, dims: dict) -> DataFrame:
    """Every check of one table for the rows a batch wrote: not-null on every key column,
    unique surrogate key, the unknown member, and each fact key's dimension."""
    spec = SPECS[name]
    batch = table.filter(F.col("load_date") == ts(cutoff))
    keys = [c for c in table.columns if c.endswith("_key") or c.startswith("source_")]
    checks = [quality.not_null(batch, keys, name)]
    if spec.key is not None:
        checks.append(quality.unique(table, [spec.key], name))
    if spec.unknown is not None:
        checks.append(quality.unknown_member(table, spec.key, spec.name_column, spec.unknown_label, name))
    for column, dim_name, dim_key in spec.relationships:
        if dim_name in dims:
            checks.append(quality.relationship(batch, column, dims[dim_name], dim_key, name))
    return quality.failing(*checks)


def sales_batch_checks(spark, source_dir):
    """Every check of the sales star for the rows the 2015-01-01 batch wrote; failing checks
    only.  The batch is marked failed for the tables they name."""
    tables = ["dim_customer", "dim_city", "dim_stock_item", "dim_employee", "fact_sale"]
    d = Deployment(spark, new_workspace(spark, "checks"), SourceSet(spark, source_dir), read_staging=False,
                   warehouse_tables=with_dependencies(tables))
    for n in WINDOW:
        d.refresh(n)
    cutoff = WINDOW[1]
    dims = {t: d.table(t) for t in d.warehouse_tables if SPECS[t].kind != "fact"}
    out = quality.failing(*[key_audit(d, t, d.table(t), cutoff, dims) for t in tables])
    failures = out.collect()
    if failures:
        d.fail(WAREHOUSE, {r.table_name for r in failures}, cutoff)
    return spark.createDataFrame(failures, out.schema)


#: Checks a finance team would declare for the sales fact.
SALES_CHECKS = {
    "profit_within_net": "profit <= total_excluding_tax",
    "tax_adds_up": "total_excluding_tax + tax_amount = total_including_tax",
}


def sales_check_failures(spark, source_dir):
    """The rows of the 2015-01-01 sales batch that miss a dimension key or fail a declared check."""
    d = Deployment(spark, new_workspace(spark, "failures"), SourceSet(spark, source_dir), read_staging=False,
                   warehouse_tables=with_dependencies(["fact_sale"]), row_checks={"fact_sale": SALES_CHECKS})
    for n in WINDOW:
        d.refresh(n)
    return d.failing_rows("fact_sale", WINDOW[1]).select(
        "check", "table_name", "sale_key", "source_invoice_id", "source_invoice_line_id", "salesperson_key",
        "total_excluding_tax", "tax_amount", "total_including_tax", "profit")


# Reference SQL (DuckDB dialect) stating what some of these jobs return; the tests
# compare each job with its statement over the same extracts.
_BATCH = "{t} > TIMESTAMP '2014-01-01 00:00:00' AND {t} <= TIMESTAMP '2015-01-01 00:00:00'"

#: Rows each staged table receives for the batch (2014-01-01, 2015-01-01].
BATCH_WINDOW_SQL = {
    table: f"SELECT *, TIMESTAMP '2015-01-01 00:00:00' AS load_date FROM {table} "
           f"WHERE {_BATCH.format(t=SOURCES[table].time_column)}"
    for table in SALES_SOURCES
}

ORDER_LINE_NOT_NULL_SQL = """
WITH w AS (SELECT * FROM order_lines WHERE """ + _BATCH.format(t="last_edited_when") + """)
SELECT 'not_null' AS "check", 'order_lines' AS table_name, column_name, error_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE order_line_id IS NULL) AS order_line_id,
                  count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE stock_item_id IS NULL) AS stock_item_id,
                  count(*) FILTER (WHERE description IS NULL) AS description,
                  count(*) FILTER (WHERE package_type_id IS NULL) AS package_type_id,
                  count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
                  count(*) FILTER (WHERE tax_rate IS NULL) AS tax_rate,
                  count(*) FILTER (WHERE picked_quantity IS NULL) AS picked_quantity,
                  count(*) FILTER (WHERE picking_completed_when IS NULL) AS picking_completed_when,
                  count(*) FILTER (WHERE last_edited_by IS NULL) AS last_edited_by,
                  count(*) FILTER (WHERE last_edited_when IS NULL) AS last_edited_when
           FROM w)
  ON COLUMNS(*) INTO NAME column_name VALUE error_count)
"""

ORDER_LINE_UNIQUE_SQL = """
WITH w AS (SELECT * FROM order_lines WHERE """ + _BATCH.format(t="last_edited_when") + """)
SELECT 'unique' AS "check", 'order_lines' AS table_name, 'order_line_id' AS column_name, count(*) AS error_count
FROM (SELECT order_line_id FROM w GROUP BY order_line_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique', 'order_lines', 'order_line_id,last_edited_when', count(*)
FROM (SELECT order_line_id, last_edited_when FROM w GROUP BY 1, 2 HAVING count(*) > 1)
"""

ORDER_LINE_ITEM_RELATIONSHIP_SQL = """
SELECT 'relationship' AS "check", 'order_lines' AS table_name, 'stock_item_id' AS column_name,
       count(*) AS error_count
FROM order_lines
WHERE """ + _BATCH.format(t="last_edited_when") + """ AND stock_item_id IS NOT NULL
  AND stock_item_id NOT IN (SELECT stock_item_id FROM stock_item_versions WHERE stock_item_id IS NOT NULL)
"""

INVOICE_LINE_EXPRESSIONS_SQL = """
WITH w AS (SELECT * FROM invoice_lines WHERE """ + _BATCH.format(t="last_edited_when") + """)
SELECT 'expression' AS "check", 'invoice_lines' AS table_name, 'extended_price' AS column_name,
       count(*) FILTER (WHERE NOT (extended_price = quantity * unit_price + tax_amount)) AS error_count FROM w
UNION ALL
SELECT 'expression', 'invoice_lines', 'tax_amount',
       count(*) FILTER (WHERE NOT (tax_amount * 100 = round(quantity * unit_price * tax_rate, 0))) FROM w
"""

INVOICES_AS_TEXT_SQL = """
SELECT invoice_id, customer_id, invoice_date,
       strftime(confirmed_delivery_time, '%Y-%m-%d %H:%M:%S.%f') AS confirmed_delivery_time,
       strftime(last_edited_when, '%Y-%m-%d %H:%M:%S.%f') AS last_edited_when,
       CAST(confirmed_delivery_time AS DATE) AS delivery_date_key,
       '2015-01-01 00:00:00.000000' AS load_date
FROM invoice_headers WHERE """ + _BATCH.format(t="last_edited_when")
