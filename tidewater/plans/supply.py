"""Purchasing, stock and ledger jobs over the real extracts of those areas.

``process_supply_batch`` stages the extracts and refreshes the purchase, movement,
stock holding and transaction facts.  The reports read the extracts directly; each row
id counts once, as its latest edit at or before the report's cutoff.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.temporal import as_of, latest_edit
from tidewater.plans.deployment import WAREHOUSE, Deployment
from tidewater.plans.model import SCHEDULE
from tidewater.plans.runs import with_dependencies
from tidewater.session import new_workspace, to_datetime
from tidewater.sources.tables import SUPPLY_SOURCES, SourceSet

REPORT_CUTOFF = "2019-01-01"
AMOUNT = "decimal(28,2)"
QUANTITY = "decimal(28,3)"

#: Transaction type of a supplier's invoice.
SUPPLIER_INVOICE = 1

#: Fact table -> (key that is 0 for rows without a known item or type, summed measure).
SUPPLY_FACTS = {
    "fact_purchase": ("stock_item_key", "ordered_quantity"),
    "fact_movement": ("stock_item_key", "quantity"),
    "fact_stock_holding": ("stock_item_key", "quantity_on_hand"),
    "fact_transaction": ("transaction_type_key", "total_including_tax"),
}

#: Extracts the supply facts and their dimensions are built from.
STAGED = (*SUPPLY_SOURCES, "invoice_headers", "stock_item_versions", "supplier_versions", "customer_versions",
          "person_versions", "code_versions")


# ------------------------------------------------------------------------- batch
def receivables(view, cutoff) -> DataFrame:
    """Customer transactions of the account extract."""
    return view("account_transactions").filter(~F.col("is_payable")).drop("is_payable", "supplier_id").withColumnRenamed(
        "account_transaction_id", "customer_transaction_id")


def payables(view, cutoff) -> DataFrame:
    """Supplier transactions of the account extract."""
    return view("account_transactions").filter("is_payable").drop("is_payable", "customer_id").withColumnRenamed(
        "account_transaction_id", "supplier_transaction_id")


def supply_deployment(spark: SparkSession, source_dir: str) -> Deployment:
    """A deployment of the four supply facts and the dimensions they use."""
    sources = SourceSet(spark, source_dir).derive("customer_transactions", receivables).derive(
        "supplier_transactions", payables)
    return Deployment(spark, new_workspace(spark, "supply"), sources, staging_tables=STAGED,
                      warehouse_tables=with_dependencies(SUPPLY_FACTS))


def process_supply_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the schedule and sums up each supply fact after its last batch."""
    d = supply_deployment(spark, source_dir)
    for n in SCHEDULE:
        d.process(n)
    return supply_totals(d, SCHEDULE[-1])


def supply_totals(d: Deployment, cutoff) -> DataFrame:
    """Per supply fact: rows written by the batch, all rows, rows without a known item or
    transaction type, and the total of its measure."""
    written = {r.table_name: r.rows_written for r in d.ledger_rows()
               if r.schema_name == WAREHOUSE and r.cutoff == to_datetime(cutoff)}
    return reduce(DataFrame.unionByName, [
        d.table(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(written[name]).cast("bigint").alias("rows_written"),
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(F.col(key) == 0).alias("unmatched_rows"),
            F.sum(measure).cast("decimal(38,2)").alias("measure_total"),
        )
        for name, (key, measure) in SUPPLY_FACTS.items()
    ])


# ----------------------------------------------------------------------- ledgers
def receivables_aging(spark: SparkSession, source_dir: str, cutoff="2017-01-01") -> DataFrame:
    """What each paying customer owes, split by days overdue at the cutoff.

    Amounts are summed per customer and date before the customer's payment term joins, so
    the join sees at most one row per customer and day.
    """
    src = SourceSet(spark, source_dir)
    open_items = latest_edit(
        src["account_transactions"].select("account_transaction_id", "is_payable", "customer_id", "transaction_date",
                                           "outstanding_balance", "last_edited_when"),
        "account_transaction_id", cutoff,
    ).filter(~F.col("is_payable") & F.col("customer_id").isNotNull() & (F.col("outstanding_balance") != 0))
    daily = open_items.groupBy("customer_id", "transaction_date").agg(F.sum("outstanding_balance").alias("_owed"))
    customers = as_of(
        src["customer_versions"].select("customer_id", "customer_name", "payment_days", "valid_from", "valid_to"),
        "customer_id", cutoff,
    ).select("customer_id", "customer_name", "payment_days")
    due = F.date_add("transaction_date", F.coalesce("payment_days", F.lit(0)))
    aged = daily.join(customers, "customer_id", "left").withColumn(
        "_days", F.datediff(F.lit(to_datetime(cutoff).date()), due))

    def owed(condition, name):
        return F.sum(F.when(condition, F.col("_owed")).otherwise(0)).cast(AMOUNT).alias(name)

    days = F.col("_days")
    return aged.groupBy("customer_id", "customer_name").agg(
        owed(days <= 0, "not_due"), owed(days.between(1, 30), "days_1_30"), owed(days.between(31, 60), "days_31_60"),
        owed(days.between(61, 90), "days_61_90"), owed(days > 90, "days_over_90"),
        F.sum("_owed").cast(AMOUNT).alias("outstanding_total"),
    )


def purchase_invoice_match(spark: SparkSession, source_dir: str, cutoff=REPORT_CUTOFF) -> DataFrame:
    """Purchase orders billed for another value than was received, or billed more than once."""
    src = SourceSet(spark, source_dir)
    lines = latest_edit(
        src["purchase_order_lines"].select("purchase_order_line_id", "purchase_order_id", "supplier_id",
                                           "received_outers", "expected_unit_price_per_outer", "last_edited_when"),
        "purchase_order_line_id", cutoff)
    price = F.coalesce("expected_unit_price_per_outer", F.lit(0))
    received = lines.groupBy("purchase_order_id").agg(
        F.min_by("supplier_id", "purchase_order_line_id").alias("supplier_id"),
        F.sum(F.col("received_outers") * price).alias("_received"))
    bills = latest_edit(
        src["account_transactions"].select("account_transaction_id", "is_payable", "transaction_type_id",
                                           "purchase_order_id", "amount_excluding_tax", "last_edited_when"),
        "account_transaction_id", cutoff,
    ).filter(F.col("is_payable") & (F.col("transaction_type_id") == SUPPLIER_INVOICE)
             & F.col("purchase_order_id").isNotNull())
    billed = bills.groupBy("purchase_order_id").agg(
        F.sum("amount_excluding_tax").alias("_billed"), F.count(F.lit(1)).alias("_bills"))
    return received.join(billed, "purchase_order_id", "full").select(
        "purchase_order_id", "supplier_id",
        F.coalesce("_received", F.lit(0)).cast(AMOUNT).alias("received_value"),
        F.coalesce("_billed", F.lit(0)).cast(AMOUNT).alias("billed_value"),
        F.coalesce("_bills", F.lit(0)).cast("bigint").alias("bills"),
    ).withColumn("difference", (F.col("billed_value") - F.col("received_value")).cast(AMOUNT)).filter(
        (F.col("difference") != 0) | (F.col("bills") > 1))


# ------------------------------------------------------------------------- stock
def _movements(src: SourceSet, cutoff) -> DataFrame:
    return latest_edit(
        src["stock_item_transactions"].select("stock_item_transaction_id", "stock_item_id",
                                              "transaction_occurred_when", "quantity", "last_edited_when"),
        "stock_item_transaction_id", cutoff)


def stock_balance_check(spark: SparkSession, source_dir: str, cutoff=REPORT_CUTOFF) -> DataFrame:
    """Stock items whose recorded quantity on hand differs from the sum of their movements."""
    src = SourceSet(spark, source_dir)
    holdings = latest_edit(src["stock_item_holdings"].select("stock_item_id", "quantity_on_hand", "last_edited_when"),
                           "stock_item_id", cutoff).drop("last_edited_when")
    moved = _movements(src, cutoff).groupBy("stock_item_id").agg(F.sum("quantity").cast(QUANTITY).alias("moved_quantity"))
    difference = F.coalesce("quantity_on_hand", F.lit(0)) - F.coalesce("moved_quantity", F.lit(0))
    return holdings.join(moved, "stock_item_id", "full").withColumn(
        "difference", difference.cast(QUANTITY)).filter("difference <> 0")


def replenishment_list(spark: SparkSession, source_dir: str, cutoff=REPORT_CUTOFF) -> DataFrame:
    """Items at or below their reorder level, with the whole outers that refill them.

    Goods still to come on open purchase lines count as stock; a line received in excess
    counts as complete.
    """
    src = SourceSet(spark, source_dir)
    holdings = latest_edit(
        src["stock_item_holdings"].select("stock_item_id", "quantity_on_hand", "reorder_level", "target_stock_level",
                                          "last_edited_when"), "stock_item_id", cutoff)
    items = as_of(
        src["stock_item_versions"].select("stock_item_id", "supplier_id", "quantity_per_outer", "valid_from", "valid_to"),
        "stock_item_id", cutoff).select("stock_item_id", "supplier_id", "quantity_per_outer")
    lines = latest_edit(
        src["purchase_order_lines"].select("purchase_order_line_id", "stock_item_id", "ordered_outers",
                                           "received_outers", "is_order_line_finalized", "last_edited_when"),
        "purchase_order_line_id", cutoff).filter(~F.col("is_order_line_finalized"))
    coming = lines.groupBy("stock_item_id").agg(
        F.sum(F.greatest(F.col("ordered_outers") - F.col("received_outers"), F.lit(0))).alias("_outers"))
    stock = holdings.join(items, "stock_item_id").join(coming, "stock_item_id", "left").withColumn(
        "quantity_on_order", F.coalesce(F.col("_outers") * F.col("quantity_per_outer"), F.lit(0)).cast("bigint")
    ).withColumn("_available", F.col("quantity_on_hand") + F.col("quantity_on_order"))
    missing = F.greatest(F.col("target_stock_level") - F.col("_available"), F.lit(0))
    return stock.filter("_available <= reorder_level").withColumn("_missing", missing).select(
        "stock_item_id", "supplier_id", "quantity_on_hand", "quantity_on_order",
        F.when(F.col("quantity_per_outer") > 0,
               F.expr("(_missing + quantity_per_outer - 1) div quantity_per_outer")).alias("outers_to_order"))


def stock_out_periods(spark: SparkSession, source_dir: str, cutoff=REPORT_CUTOFF) -> DataFrame:
    """Unbroken periods in which an item's running balance was 0 or less.

    Movements are summed per item and instant first, so an item's window holds one row for
    each hour in which it moved, however many movements there were.
    """
    changes = _movements(SourceSet(spark, source_dir), cutoff).groupBy(
        "stock_item_id", F.col("transaction_occurred_when").alias("_at")).agg(F.sum("quantity").alias("_change"))
    in_time = Window.partitionBy("stock_item_id").orderBy("_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = changes.select(
        "stock_item_id", "_at", F.lead("_at").over(in_time).alias("_next"),
        F.sum("_change").over(so_far).alias("_balance"),
    ).withColumn("_refills", F.count_if(F.col("_balance") > 0).over(so_far))
    return balances.filter("_balance <= 0").groupBy("stock_item_id", "_refills").agg(
        F.min("_at").alias("out_from"), F.max_by("_next", "_at").alias("out_until"),
        F.min("_balance").cast(QUANTITY).alias("lowest_balance"),
    ).drop("_refills")


def supplier_delivery_performance(spark: SparkSession, source_dir: str, cutoff=REPORT_CUTOFF) -> DataFrame:
    """How punctually and completely each supplier delivers, per year of order.

    Counts finalized order lines.  A line without goods, or without either date, is neither on time
    nor late; goods beyond what was ordered do not raise the fill rate."""
    sources = SourceSet(spark, source_dir)
    lines = latest_edit(sources["purchase_order_lines"].select(
        "purchase_order_line_id", "supplier_id", "order_date", "expected_delivery_date", "last_receipt_date", "ordered_outers",
        "received_outers", "is_order_line_finalized", "last_edited_when"), "purchase_order_line_id", cutoff)
    late = F.when(F.col("received_outers") > 0, F.date_diff("last_receipt_date", "expected_delivery_date"))
    received = F.sum(F.least("received_outers", "ordered_outers")).cast("double")
    years = lines.where("is_order_line_finalized").withColumn("days_late", late).groupBy(
        "supplier_id", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("days_late") <= 0).alias("on_time_lines"),
        F.count_if(F.col("days_late") > 0).alias("late_lines"), F.avg("days_late").alias("avg_days_late"),
        F.try_divide(received, F.sum("ordered_outers").cast("double")).alias("fill_rate"))
    names = as_of(sources["supplier_versions"].select("supplier_id", "supplier_name", "valid_from", "valid_to"), "supplier_id", cutoff)
    return years.join(names.select("supplier_id", "supplier_name"), "supplier_id", "left").select(
        "supplier_id", "order_year", "supplier_name", "lines", "on_time_lines", "late_lines", "avg_days_late", "fill_rate")


# ----------------------------------------------------------------- reference SQL
def _latest_sql(table: str, key: str, cutoff: str = REPORT_CUTOFF) -> str:
    return (f"(SELECT * FROM {table} WHERE last_edited_when <= TIMESTAMP '{cutoff}' "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY last_edited_when DESC) = 1)")


def _valid_sql(table: str, key: str, cutoff: str = REPORT_CUTOFF) -> str:
    return (f"(SELECT * FROM (SELECT * FROM {table} WHERE valid_from <= TIMESTAMP '{cutoff}' QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY valid_from DESC, valid_to DESC) = 1) WHERE valid_to >= TIMESTAMP '{cutoff}')")


RECEIVABLES_AGING_SQL = f"""
WITH owed AS (
  SELECT t.customer_id, c.customer_name, t.outstanding_balance AS amount,
         DATE '2017-01-01' - (t.transaction_date + coalesce(c.payment_days, 0)) AS days
  FROM {_latest_sql("account_transactions", "account_transaction_id", "2017-01-01")} t
  LEFT JOIN {_valid_sql("customer_versions", "customer_id", "2017-01-01")} c USING (customer_id)
  WHERE NOT t.is_payable AND t.customer_id IS NOT NULL AND t.outstanding_balance <> 0)
SELECT customer_id, any_value(customer_name) AS customer_name,
       coalesce(sum(amount) FILTER (days <= 0), 0) AS not_due,
       coalesce(sum(amount) FILTER (days BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(amount) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (days > 90), 0) AS days_over_90,
       sum(amount) AS outstanding_total
FROM owed GROUP BY customer_id"""

PURCHASE_INVOICE_MATCH_SQL = f"""
WITH received AS (
  SELECT purchase_order_id, arg_min(supplier_id, purchase_order_line_id) AS supplier_id,
         sum(received_outers * coalesce(expected_unit_price_per_outer, 0)) AS value
  FROM {_latest_sql("purchase_order_lines", "purchase_order_line_id")} GROUP BY 1),
billed AS (
  SELECT purchase_order_id, sum(amount_excluding_tax) AS value, count(*) AS bills
  FROM {_latest_sql("account_transactions", "account_transaction_id")}
  WHERE is_payable AND transaction_type_id = 1 AND purchase_order_id IS NOT NULL GROUP BY 1)
SELECT purchase_order_id, supplier_id, coalesce(r.value, 0) AS received_value, coalesce(b.value, 0) AS billed_value,
       coalesce(bills, 0) AS bills, coalesce(b.value, 0) - coalesce(r.value, 0) AS difference
FROM received r FULL JOIN billed b USING (purchase_order_id)
WHERE coalesce(b.value, 0) <> coalesce(r.value, 0) OR bills > 1"""

STOCK_BALANCE_CHECK_SQL = f"""
WITH moved AS (
  SELECT stock_item_id, sum(quantity) AS moved_quantity
  FROM {_latest_sql("stock_item_transactions", "stock_item_transaction_id")} GROUP BY 1)
SELECT stock_item_id, quantity_on_hand, moved_quantity,
       coalesce(quantity_on_hand, 0) - coalesce(moved_quantity, 0) AS difference
FROM {_latest_sql("stock_item_holdings", "stock_item_id")} h FULL JOIN moved USING (stock_item_id)
WHERE coalesce(quantity_on_hand, 0) <> coalesce(moved_quantity, 0)"""

REPLENISHMENT_LIST_SQL = f"""
WITH coming AS (
  SELECT stock_item_id, sum(greatest(ordered_outers - received_outers, 0)) AS outers
  FROM {_latest_sql("purchase_order_lines", "purchase_order_line_id")}
  WHERE NOT is_order_line_finalized GROUP BY 1),
stock AS (
  SELECT h.*, i.supplier_id, i.quantity_per_outer, coalesce(outers, 0) * i.quantity_per_outer AS quantity_on_order
  FROM {_latest_sql("stock_item_holdings", "stock_item_id")} h
  JOIN {_valid_sql("stock_item_versions", "stock_item_id")} i USING (stock_item_id)
  LEFT JOIN coming USING (stock_item_id))
SELECT stock_item_id, supplier_id, quantity_on_hand, quantity_on_order::BIGINT AS quantity_on_order,
       CASE WHEN quantity_per_outer > 0 THEN greatest(0, ceil(
         (target_stock_level - quantity_on_hand - quantity_on_order) / quantity_per_outer))::BIGINT END AS outers_to_order
FROM stock WHERE quantity_on_hand + quantity_on_order <= reorder_level"""

SUPPLIER_DELIVERY_SQL = f"""
WITH line AS (
  SELECT *, date_diff('day', expected_delivery_date, last_receipt_date) AS days_late, year(order_date)::INT AS order_year
  FROM {_latest_sql("purchase_order_lines", "purchase_order_line_id")} WHERE is_order_line_finalized)
SELECT supplier_id, order_year, any_value(supplier_name) AS supplier_name, count(*) AS lines,
       count(*) FILTER (received_outers > 0 AND days_late <= 0) AS on_time_lines,
       count(*) FILTER (received_outers > 0 AND days_late > 0) AS late_lines,
       avg(days_late) FILTER (received_outers > 0) AS avg_days_late,
       sum(least(received_outers, ordered_outers))::DOUBLE / nullif(sum(ordered_outers), 0)::DOUBLE AS fill_rate
FROM line LEFT JOIN {_valid_sql("supplier_versions", "supplier_id")} USING (supplier_id)
GROUP BY supplier_id, order_year"""
