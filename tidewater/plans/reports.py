"""Reports and point-in-time reads over the operational extracts.

Every function takes a ``SourceSet`` (or a session and a folder of extracts) and
returns a DataFrame.  Edit-stamped rows count once, as their latest edit at or
before the report's cutoff; versioned entities are read as of an instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import fiscal_year, month_start
from tidewater.operators import timeline
from tidewater.operators.chains import resolve_chains
from tidewater.operators.temporal import as_of, as_of_each, changed_in_window, latest_edit
from tidewater.session import ts
from tidewater.sources.tables import SourceSet

REPORT_CUTOFF = "2019-01-01"
AMOUNT = "decimal(28,2)"


def _sources(spark_or_sources, source_dir=None) -> SourceSet:
    if isinstance(spark_or_sources, SourceSet):
        return spark_or_sources
    return SourceSet(spark_or_sources, source_dir)


def latest(src: SourceSet, table: str, key: str, cutoff=REPORT_CUTOFF, columns=None) -> DataFrame:
    df = src[table]
    if columns is not None:
        df = df.select(*columns)
    return latest_edit(df, key, cutoff)


# ----------------------------------------------------------------- point in time
def customers_as_of(spark: SparkSession, source_dir: str, instant="2015-01-01") -> DataFrame:
    """Each customer's version valid at an instant, current and archived versions alike."""
    src = _sources(spark, source_dir)
    return as_of(src["customer_versions"], "customer_id", instant)


def customers_changed_in_window(spark: SparkSession, source_dir: str, last_cutoff="2014-01-01",
                                cutoff="2015-01-01") -> DataFrame:
    """Customers whose version valid at the window end started inside the window."""
    src = _sources(spark, source_dir)
    return changed_in_window(src["customer_versions"], "customer_id", last_cutoff, cutoff)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer over its whole life: one row per longest period in which none of the
    customer dimension's attributes changed.

    A renamed category, buying group, contact or bill-to customer starts a new period.  Customers
    without a buying group have ''; names of missing entities are NULL."""
    src = _sources(spark, source_dir)
    versions = src["customer_versions"].select(
        "customer_id", F.col("customer_name").alias("customer"), "bill_to_customer_id", "customer_category_id",
        "buying_group_id", F.col("primary_contact_person_id").alias("contact_id"), "delivery_city_id",
        F.col("delivery_postal_code").alias("postal_code"), "is_on_credit_hold", "valid_from", "valid_to")
    customers = timeline.periods(versions, "customer_id")

    def names(table, entity, name, key, alias):
        rows = table.select(F.col(entity).alias(key), F.col(name).alias(alias), "valid_from", "valid_to")
        return timeline.periods(rows, key)

    codes = src["code_versions"]
    references = {
        "bill_to_customer_id": customers.select(
            F.col("customer_id").alias("bill_to_customer_id"), F.col("customer").alias("bill_to_customer"),
            "valid_from", "valid_to"),
        "customer_category_id": names(codes.where("list_name = 'CustomerCategories'"), "code_id", "code_name",
                                      "customer_category_id", "category"),
        "buying_group_id": names(codes.where("list_name = 'BuyingGroups'"), "code_id", "code_name",
                                 "buying_group_id", "buying_group"),
        "contact_id": names(src["person_versions"], "person_id", "full_name", "contact_id", "primary_contact"),
    }
    history = customers
    for key, reference in references.items():
        history = timeline.attach(history, reference, key)
    group = F.when(F.col("buying_group_id").isNull(), "").otherwise(F.col("buying_group"))
    return timeline.merge_equal(
        history.withColumn("buying_group", group), "customer_id",
        ["customer", "bill_to_customer", "category", "buying_group", "primary_contact", "delivery_city_id",
         "postal_code", "is_on_credit_hold"])


def order_lines_latest_state(spark: SparkSession, source_dir: str, cutoff="2015-01-01") -> DataFrame:
    """The latest edit of every order line stamped at or before the cutoff."""
    src = _sources(spark, source_dir)
    return latest_edit(src["order_lines"], "order_line_id", cutoff)


def order_line_changes(spark: SparkSession, source_dir: str, last_cutoff="2014-01-01",
                       cutoff="2015-01-01") -> DataFrame:
    """Order lines to refresh in a batch: header or line edited in ``(L, N]``, both by ``N``."""
    src = _sources(spark, source_dir)
    headers = latest(src, "order_headers", "order_id", cutoff,
                     ["order_id", "customer_id", "order_date", "last_edited_when"])
    lines = latest(src, "order_lines", "order_line_id", cutoff,
                   ["order_line_id", "order_id", "stock_item_id", "quantity", "unit_price", "last_edited_when"])
    j = lines.withColumnRenamed("last_edited_when", "line_edited_when").join(
        headers.withColumnRenamed("last_edited_when", "header_edited_when"), "order_id", "inner"
    )
    after = ts(last_cutoff)
    return j.filter((F.col("header_edited_when") > after) | (F.col("line_edited_when") > after)).select(
        "order_id", "order_line_id", "customer_id", "stock_item_id", "quantity", "unit_price", "order_date",
        "header_edited_when", "line_edited_when",
    )


# ------------------------------------------------------------------------ chains
def bill_to_roots(spark_or_sources, source_dir=None, instant=REPORT_CUTOFF) -> DataFrame:
    """Each customer's top paying account: follow bill-to links among customers valid at
    the instant until a customer bills to itself."""
    src = _sources(spark_or_sources, source_dir)
    cust = as_of(src["customer_versions"].select("customer_id", "bill_to_customer_id", "valid_from", "valid_to"),
                 "customer_id", instant)
    chains = resolve_chains(cust, "customer_id", "bill_to_customer_id")
    return chains.select(
        F.col("id").alias("customer_id"), F.col("end_id").alias("root_customer_id"),
        F.col("steps").alias("depth"), F.col("complete").alias("is_complete"),
    )


def head_office_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced value per top paying account; customers without a complete chain go to NULL."""
    src = _sources(spark, source_dir)
    roots = bill_to_roots(src).filter(F.col("is_complete")).select("customer_id", "root_customer_id")
    invoices = latest(src, "invoice_headers", "invoice_id", columns=["invoice_id", "customer_id", "last_edited_when"])
    lines = latest(src, "invoice_lines", "invoice_line_id",
                   columns=["invoice_line_id", "invoice_id", "extended_price", "last_edited_when"])
    j = invoices.drop("last_edited_when").join(lines.drop("last_edited_when"), "invoice_id", "left").join(
        roots, "customer_id", "left"
    )
    return j.groupBy("root_customer_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("invoice_id").alias("invoices"),
        F.sum("extended_price").cast(AMOUNT).alias("extended_price"),
    )


def backorder_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each order with a backorder: the last order of its chain and the links followed."""
    src = _sources(spark, source_dir)
    orders = latest(src, "order_headers", "order_id", columns=["order_id", "backorder_order_id", "last_edited_when"])
    chains = resolve_chains(orders, "order_id", "backorder_order_id", self_ends=False)
    starts = orders.filter(F.col("backorder_order_id").isNotNull()).select(F.col("order_id").alias("id"))
    return chains.join(starts, "id", "left_semi").select(
        F.col("id").alias("order_id"), F.col("end_id").alias("final_order_id"), F.col("steps").alias("links"),
        F.col("complete").alias("is_complete"),
    )


# ------------------------------------------------------------------ approximate
def _order_lines_with_orders(src: SourceSet) -> DataFrame:
    lines = latest(src, "order_lines", "order_line_id",
                   columns=["order_line_id", "order_id", "stock_item_id", "quantity", "unit_price", "last_edited_when"])
    orders = latest(src, "order_headers", "order_id", columns=["order_id", "customer_id", "order_date",
                                                                "last_edited_when"])
    return lines.drop("last_edited_when").join(orders.drop("last_edited_when"), "order_id", "inner")


def distinct_customers_per_item(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ordering customers per stock item."""
    j = _order_lines_with_orders(_sources(spark, source_dir))
    return j.groupBy("stock_item_id").agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def line_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of order line value per order year (a quantile sketch,
    returning values that occur in the data)."""
    j = _order_lines_with_orders(_sources(spark, source_dir)).filter(F.col("unit_price").isNotNull())
    j = j.withColumn("_value", (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(AMOUNT))
    q = F.percentile_approx("_value", [0.5, 0.95], accuracy)
    return j.groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select("year", "lines", F.col("_q")[0].cast(AMOUNT).alias("p50"), F.col("_q")[1].cast(AMOUNT).alias("p95"))


def frequent_items(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Stock items in at least ``share`` of order lines.  Counting per item is a partial
    aggregate (one row per item and task before the shuffle), so the counts are exact."""
    src = _sources(spark, source_dir)
    lines = latest(src, "order_lines", "order_line_id", columns=["order_line_id", "stock_item_id", "last_edited_when"])
    per_item = lines.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("lines")).persist()
    total = per_item.agg(F.sum("lines")).first()[0] or 0
    return per_item.filter(F.col("lines") >= F.lit(total * share)).select("stock_item_id", "lines")


# ---------------------------------------------------------------------- reports
def category_sales_as_of_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced value per customer category and year, the category as it stood on each invoice date."""
    src = _sources(spark, source_dir)
    invoices = latest(src, "invoice_headers", "invoice_id",
                      columns=["invoice_id", "customer_id", "invoice_date", "last_edited_when"]).drop("last_edited_when")
    at = F.col("invoice_date").cast("timestamp_ntz")
    inv = as_of_each(invoices, "invoice_id", "customer_id", at, src["customer_versions"], "customer_id",
                     ["customer_category_id"])
    cats = src["code_versions"].filter(F.col("list_name") == "CustomerCategories")
    inv = as_of_each(inv, "invoice_id", "customer_category_id", at, cats, "code_id", ["code_name"])
    lines = latest(src, "invoice_lines", "invoice_line_id",
                   columns=["invoice_line_id", "invoice_id", "extended_price", "last_edited_when"])
    j = lines.drop("last_edited_when").join(inv, "invoice_id", "inner")
    return j.groupBy(
        F.coalesce(F.col("code_name"), F.lit("N/A")).alias("category"),
        F.year("invoice_date").cast("int").alias("calendar_year"),
    ).agg(F.count(F.lit(1)).alias("invoice_lines"), F.sum("extended_price").cast(AMOUNT).alias("extended_price"))


def order_fulfillment_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: orders, invoiced orders and average days to invoice and to delivery."""
    src = _sources(spark, source_dir)
    orders = latest(src, "order_headers", "order_id", columns=["order_id", "order_date", "last_edited_when"])
    invoices = latest(src, "invoice_headers", "invoice_id",
                      columns=["invoice_id", "order_id", "invoice_date", "is_credit_note", "confirmed_delivery_time",
                               "last_edited_when"])
    first = (
        invoices.filter(~F.col("is_credit_note") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min_by(F.struct("invoice_date", "confirmed_delivery_time"),
                      F.struct("invoice_date", "invoice_id")).alias("_first"))
    )
    j = orders.join(first, "order_id", "left")
    invoiced = F.col("_first").isNotNull()
    days_to_invoice = F.datediff(F.col("_first.invoice_date"), F.col("order_date"))
    micros = F.expr("timestampdiff(MICROSECOND, CAST(order_date AS TIMESTAMP_NTZ), _first.confirmed_delivery_time)")
    return j.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(invoiced).alias("invoiced"),
        F.avg(F.when(invoiced, days_to_invoice)).cast("double").alias("avg_days_to_invoice"),
        F.avg(F.when(invoiced, micros / F.lit(86400000000.0))).cast("double").alias("avg_days_to_delivery"),
    )


def price_deviation_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines priced differently from the item's list price on the order date."""
    src = _sources(spark, source_dir)
    j = _order_lines_with_orders(src)
    j = as_of_each(j, "order_line_id", "stock_item_id", F.col("order_date").cast("timestamp_ntz"),
                   src["stock_item_versions"], "stock_item_id", ["unit_price"], prefix="list_")
    return j.filter(
        F.col("unit_price").isNotNull() & F.col("list_unit_price").isNotNull()
        & (F.col("unit_price") != F.col("list_unit_price"))
    ).select(
        "order_line_id", "order_id", "stock_item_id", "order_date",
        F.col("unit_price").alias("line_price"), F.col("list_unit_price").alias("list_price"),
        (F.col("unit_price") - F.col("list_unit_price")).cast("decimal(19,2)").alias("difference"),
    )


def _invoice_lines_with_invoices(src: SourceSet, header_columns) -> DataFrame:
    invoices = latest(src, "invoice_headers", "invoice_id", columns=["invoice_id", *header_columns, "last_edited_when"])
    lines = latest(src, "invoice_lines", "invoice_line_id",
                   columns=["invoice_line_id", "invoice_id", "stock_item_id", "quantity", "tax_amount",
                            "extended_price", "last_edited_when"])
    return lines.drop("last_edited_when").join(invoices.drop("last_edited_when"), "invoice_id", "inner")


def salesperson_fiscal_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, lines and net sales per salesperson and fiscal year, with the current name."""
    src = _sources(spark, source_dir)
    j = _invoice_lines_with_invoices(src, ["salesperson_person_id", "invoice_date"])
    people = as_of(src["person_versions"].select("person_id", "full_name", "valid_from", "valid_to"), "person_id",
                   REPORT_CUTOFF).select(F.col("person_id").alias("salesperson_person_id"),
                                         F.col("full_name").alias("salesperson"))
    agg = j.groupBy("salesperson_person_id", fiscal_year("invoice_date").alias("fiscal_year")).agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("extended_price") - F.col("tax_amount")).cast(AMOUNT).alias("net"),
    )
    return agg.join(people, "salesperson_person_id", "left").select(
        "salesperson_person_id", "salesperson", "fiscal_year", "invoices", "lines", "net"
    )


def order_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders never invoiced, or whose invoiced quantity differs from the ordered quantity."""
    src = _sources(spark, source_dir)
    orders = latest(src, "order_headers", "order_id",
                    columns=["order_id", "customer_id", "order_date", "last_edited_when"]).drop("last_edited_when")
    ordered = latest(src, "order_lines", "order_line_id",
                     columns=["order_line_id", "order_id", "quantity", "last_edited_when"]).groupBy("order_id").agg(
        F.sum("quantity").cast("bigint").alias("_ordered"))
    invoices = latest(src, "invoice_headers", "invoice_id",
                      columns=["invoice_id", "order_id", "is_credit_note", "last_edited_when"]).filter(
        ~F.col("is_credit_note") & F.col("order_id").isNotNull()).select("invoice_id", "order_id")
    inv_lines = latest(src, "invoice_lines", "invoice_line_id",
                       columns=["invoice_line_id", "invoice_id", "quantity", "last_edited_when"]).select(
        "invoice_id", "quantity")
    invoiced = invoices.join(inv_lines, "invoice_id", "left").groupBy("order_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("invoiced"))
    j = orders.join(ordered, "order_id", "left").join(invoiced, "order_id", "left").withColumn(
        "ordered", F.coalesce(F.col("_ordered"), F.lit(0)).cast("bigint"))
    status = F.when(F.col("invoiced").isNull(), "not invoiced").when(
        F.col("invoiced") != F.col("ordered"), "quantity differs")
    return j.select("order_id", "customer_id", "order_date", "ordered", "invoiced", status.alias("status")).filter(
        F.col("status").isNotNull())


def picking_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stock item: lines picked short and the missing units."""
    src = _sources(spark, source_dir)
    lines = latest(src, "order_lines", "order_line_id",
                   columns=["order_line_id", "stock_item_id", "quantity", "picked_quantity", "last_edited_when"])
    short = F.col("quantity").isNotNull() & F.col("picked_quantity").isNotNull() & (
        F.col("picked_quantity") < F.col("quantity"))
    agg = lines.groupBy("stock_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(short).alias("short_lines"),
        F.sum(F.when(short, F.col("quantity") - F.col("picked_quantity"))).cast("bigint").alias("missing_units"),
    )
    return agg.filter(F.col("short_lines") > 0)


def top_items_by_month(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The items with the most invoiced units per calendar month (credit notes left out)."""
    src = _sources(spark, source_dir)
    j = _invoice_lines_with_invoices(src, ["invoice_date", "is_credit_note"]).filter(~F.col("is_credit_note"))
    units = j.groupBy(month_start("invoice_date").alias("month"), "stock_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("stock_item_id").asc())
    return units.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top).select(
        "month", "rank", "stock_item_id", "units")


def duplicate_extract_rows(spark: SparkSession, source_dir: str,
                           tables=("customer_versions", "order_headers", "order_lines", "invoice_headers",
                                   "invoice_lines")) -> DataFrame:
    """Per table: rows, distinct rows (all columns, NULL equal to NULL), repeated copies, distinct ids."""
    src = _sources(spark, source_dir)
    out = None
    for t in tables:
        df = src[t]
        first = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        row = copies.agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(first).alias("distinct_ids"),
        ).select(
            F.lit(t).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "distinct_ids")
        out = row if out is None else out.unionByName(row)
    return out


# Reference SQL (DuckDB dialect) stating what some reports return; the tests compare
# each report with its statement over the same extracts.
LATEST_ORDER_LINES_SQL = """
SELECT * FROM order_lines WHERE last_edited_when <= TIMESTAMP '2015-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1
"""

CUSTOMERS_AS_OF_SQL = """
SELECT * FROM (
  SELECT DISTINCT * FROM customer_versions WHERE valid_from <= TIMESTAMP '2015-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, valid_to DESC) = 1
) WHERE valid_to >= TIMESTAMP '2015-01-01 00:00:00'
"""

PICKING_SHORTFALL_SQL = """
WITH l AS (
  SELECT * FROM order_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT stock_item_id, count(*) AS lines,
       count(*) FILTER (WHERE picked_quantity < quantity) AS short_lines,
       sum(quantity - picked_quantity) FILTER (WHERE picked_quantity < quantity) AS missing_units
FROM l GROUP BY stock_item_id HAVING count(*) FILTER (WHERE picked_quantity < quantity) > 0
"""

TOP_ITEMS_BY_MONTH_SQL = """
WITH l AS (
  SELECT * FROM invoice_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC) = 1),
h AS (
  SELECT * FROM invoice_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_edited_when DESC) = 1),
u AS (
  SELECT date_trunc('month', h.invoice_date)::DATE AS month, l.stock_item_id, sum(l.quantity) AS units
  FROM l JOIN h USING (invoice_id) WHERE NOT h.is_credit_note GROUP BY 1, 2)
SELECT month, rank, stock_item_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, stock_item_id) AS rank FROM u)
WHERE rank <= 5
"""

SALESPERSON_FISCAL_YEAR_SQL = """
WITH l AS (
  SELECT * FROM invoice_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC) = 1),
h AS (
  SELECT * FROM invoice_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_edited_when DESC) = 1),
p AS (
  SELECT * FROM (
    SELECT DISTINCT person_id, full_name, valid_from, valid_to FROM person_versions
    WHERE valid_from <= TIMESTAMP '2019-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY valid_from DESC, valid_to DESC) = 1)
  WHERE valid_to >= TIMESTAMP '2019-01-01 00:00:00')
SELECT h.salesperson_person_id, p.full_name AS salesperson,
       (year(h.invoice_date) + CASE WHEN month(h.invoice_date) >= 11 THEN 1 ELSE 0 END)::INT AS fiscal_year,
       count(DISTINCT h.invoice_id) AS invoices, count(*) AS lines,
       sum(l.extended_price - l.tax_amount) AS net
FROM l JOIN h USING (invoice_id) LEFT JOIN p ON p.person_id = h.salesperson_person_id
GROUP BY 1, 2, 3
"""

CUSTOMERS_CHANGED_IN_WINDOW_SQL = """
SELECT * FROM (
  SELECT DISTINCT * FROM customer_versions WHERE valid_from <= TIMESTAMP '2015-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, valid_to DESC) = 1
) WHERE valid_to >= TIMESTAMP '2015-01-01 00:00:00' AND valid_from > TIMESTAMP '2014-01-01 00:00:00'
"""

ORDER_LINE_CHANGES_SQL = """
WITH l AS (
  SELECT * FROM order_lines WHERE last_edited_when <= TIMESTAMP '2015-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
h AS (
  SELECT * FROM order_headers WHERE last_edited_when <= TIMESTAMP '2015-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1)
SELECT l.order_id, l.order_line_id, h.customer_id, l.stock_item_id, l.quantity, l.unit_price, h.order_date,
       h.last_edited_when AS header_edited_when, l.last_edited_when AS line_edited_when
FROM l JOIN h ON l.order_id = h.order_id
WHERE h.last_edited_when > TIMESTAMP '2014-01-01 00:00:00' OR l.last_edited_when > TIMESTAMP '2014-01-01 00:00:00'
"""

ORDER_INVOICE_RECONCILIATION_SQL = """
WITH o AS (
  SELECT * FROM order_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
ol AS (
  SELECT * FROM order_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
i AS (
  SELECT * FROM invoice_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_edited_when DESC) = 1),
il AS (
  SELECT * FROM invoice_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC) = 1),
ordered AS (SELECT order_id, sum(quantity) AS q FROM ol GROUP BY order_id),
invoiced AS (
  SELECT i.order_id, coalesce(sum(il.quantity), 0) AS q
  FROM i LEFT JOIN il ON il.invoice_id = i.invoice_id
  WHERE NOT i.is_credit_note AND i.order_id IS NOT NULL GROUP BY i.order_id)
SELECT o.order_id, o.customer_id, o.order_date, coalesce(ordered.q, 0) AS ordered, invoiced.q AS invoiced,
       CASE WHEN invoiced.q IS NULL THEN 'not invoiced' ELSE 'quantity differs' END AS status
FROM o LEFT JOIN ordered ON ordered.order_id = o.order_id LEFT JOIN invoiced ON invoiced.order_id = o.order_id
WHERE invoiced.q IS NULL OR invoiced.q <> coalesce(ordered.q, 0)
"""

PRICE_DEVIATION_LINES_SQL = """
WITH l AS (
  SELECT * FROM order_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
o AS (
  SELECT * FROM order_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_edited_when DESC) = 1),
v AS (
  SELECT l.order_line_id, l.order_id, l.stock_item_id, o.order_date, l.unit_price AS line_price,
         s.unit_price AS list_price, s.valid_to, CAST(o.order_date AS TIMESTAMP) AS at_instant
  FROM l JOIN o ON o.order_id = l.order_id
  JOIN stock_item_versions s ON s.stock_item_id = l.stock_item_id AND s.valid_from <= CAST(o.order_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY l.order_line_id ORDER BY s.valid_from DESC, s.valid_to DESC) = 1)
SELECT order_line_id, order_id, stock_item_id, order_date, line_price, list_price, line_price - list_price AS difference
FROM v WHERE valid_to >= at_instant AND line_price IS NOT NULL AND list_price IS NOT NULL AND line_price <> list_price
"""

DUPLICATE_EXTRACT_ROWS_SQL = """
SELECT 'customer_versions' AS table_name, (SELECT count(*) FROM customer_versions) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_versions)) AS distinct_rows,
       (SELECT count(DISTINCT customer_id) FROM customer_versions) AS distinct_ids
UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)), (SELECT count(DISTINCT order_id) FROM order_headers)
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
       (SELECT count(DISTINCT order_line_id) FROM order_lines)
UNION ALL SELECT 'invoice_headers', (SELECT count(*) FROM invoice_headers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_headers)),
       (SELECT count(DISTINCT invoice_id) FROM invoice_headers)
UNION ALL SELECT 'invoice_lines', (SELECT count(*) FROM invoice_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)),
       (SELECT count(DISTINCT invoice_line_id) FROM invoice_lines)
"""

CATEGORY_SALES_AS_OF_INVOICE_SQL = """
WITH i AS (
  SELECT * FROM invoice_headers WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY last_edited_when DESC) = 1),
il AS (
  SELECT * FROM invoice_lines WHERE last_edited_when <= TIMESTAMP '2019-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY last_edited_when DESC) = 1),
c AS (
  SELECT i.invoice_id, CASE WHEN v.valid_to >= CAST(i.invoice_date AS TIMESTAMP) THEN v.customer_category_id END
         AS category_id
  FROM i LEFT JOIN customer_versions v
    ON v.customer_id = i.customer_id AND v.valid_from <= CAST(i.invoice_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY i.invoice_id ORDER BY v.valid_from DESC NULLS LAST,
                                                                v.valid_to DESC NULLS LAST) = 1),
k AS (
  SELECT c.invoice_id, CASE WHEN v.valid_to >= CAST(i.invoice_date AS TIMESTAMP) THEN v.code_name END AS category
  FROM c JOIN i USING (invoice_id)
  LEFT JOIN (SELECT * FROM code_versions WHERE list_name = 'CustomerCategories') v
    ON v.code_id = c.category_id AND v.valid_from <= CAST(i.invoice_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY c.invoice_id ORDER BY v.valid_from DESC NULLS LAST,
                                                                v.valid_to DESC NULLS LAST) = 1)
SELECT coalesce(k.category, 'N/A') AS category, year(i.invoice_date)::INT AS calendar_year,
       count(*) AS invoice_lines, sum(il.extended_price) AS extended_price
FROM il JOIN i USING (invoice_id) JOIN k USING (invoice_id)
GROUP BY 1, 2
"""

#: Looks every customer up at each moment at which anything it ever referred to changes.
CUSTOMER_HISTORY_SQL = """
WITH names AS (
  SELECT 'customer' AS kind, customer_id AS id, customer_name AS name, valid_from, valid_to FROM customer_versions
  UNION ALL SELECT list_name, code_id, code_name, valid_from, valid_to FROM code_versions
  UNION ALL SELECT 'person', person_id, full_name, valid_from, valid_to FROM person_versions),
n AS (SELECT DISTINCT * FROM names
      QUALIFY rank() OVER (PARTITION BY kind, id, valid_from ORDER BY valid_to DESC) = 1),
c AS (SELECT DISTINCT customer_id, customer_name, bill_to_customer_id, customer_category_id, buying_group_id,
             primary_contact_person_id, delivery_city_id, delivery_postal_code, is_on_credit_hold, valid_from, valid_to
      FROM customer_versions
      QUALIFY rank() OVER (PARTITION BY customer_id, valid_from ORDER BY valid_to DESC) = 1),
referred AS (
  SELECT customer_id, 'customer' AS kind, customer_id AS id FROM c
  UNION SELECT customer_id, 'customer', bill_to_customer_id FROM c
  UNION SELECT customer_id, 'CustomerCategories', customer_category_id FROM c
  UNION SELECT customer_id, 'BuyingGroups', buying_group_id FROM c
  UNION SELECT customer_id, 'person', primary_contact_person_id FROM c),
moments AS (SELECT customer_id, valid_from AS t FROM referred JOIN n USING (kind, id)
            UNION SELECT customer_id, valid_to FROM referred JOIN n USING (kind, id)),
m AS (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS until FROM moments),
seen AS (SELECT m.t, m.until, c.* FROM m ASOF JOIN c ON m.customer_id = c.customer_id AND m.t >= c.valid_from
         WHERE m.t < c.valid_to),
named AS (
  SELECT s.customer_id, s.t, s.until, s.customer_name AS customer,
         CASE WHEN s.t < b.valid_to THEN b.name END AS bill_to_customer,
         CASE WHEN s.t < k.valid_to THEN k.name END AS category,
         CASE WHEN s.buying_group_id IS NULL THEN '' WHEN s.t < g.valid_to THEN g.name END AS buying_group,
         CASE WHEN s.t < p.valid_to THEN p.name END AS primary_contact,
         s.delivery_city_id, s.delivery_postal_code AS postal_code, s.is_on_credit_hold
  FROM seen s
  ASOF LEFT JOIN (SELECT * FROM n WHERE kind = 'customer') b ON s.bill_to_customer_id = b.id AND s.t >= b.valid_from
  ASOF LEFT JOIN (SELECT * FROM n WHERE kind = 'CustomerCategories') k ON s.customer_category_id = k.id AND s.t >= k.valid_from
  ASOF LEFT JOIN (SELECT * FROM n WHERE kind = 'BuyingGroups') g ON s.buying_group_id = g.id AND s.t >= g.valid_from
  ASOF LEFT JOIN (SELECT * FROM n WHERE kind = 'person') p ON s.primary_contact_person_id = p.id AND s.t >= p.valid_from),
valued AS (SELECT *, row(customer, bill_to_customer, category, buying_group, primary_contact, delivery_city_id,
                         postal_code, is_on_credit_hold)::VARCHAR AS v FROM named),
marked AS (SELECT *, CASE WHEN lag(until) OVER w = t AND lag(v) OVER w = v THEN 0 ELSE 1 END AS starts
           FROM valued WINDOW w AS (PARTITION BY customer_id ORDER BY t)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY t) AS period FROM marked)
SELECT customer_id, any_value(customer) AS customer, any_value(bill_to_customer) AS bill_to_customer,
       any_value(category) AS category, any_value(buying_group) AS buying_group,
       any_value(primary_contact) AS primary_contact, any_value(delivery_city_id) AS delivery_city_id,
       any_value(postal_code) AS postal_code, any_value(is_on_credit_hold) AS is_on_credit_hold,
       min(t) AS valid_from, max(until) AS valid_to
FROM numbered GROUP BY customer_id, period
"""
