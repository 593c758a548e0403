"""Reports compared with their reference SQL run by DuckDB over the same extracts."""

from decimal import Decimal

import duckdb
import pytest

from tidewater.plans import reports, runs

TABLES = ("customer_versions", "person_versions", "order_lines", "invoice_lines", "invoice_headers", "order_headers",
          "stock_item_versions", "city_versions", "code_versions")


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _order(row):
    return [(v is not None, v if v is not None else 0) for v in row]


def same(spark_df, duck, sql, columns):
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()), key=_order)
    rel = duck.execute(sql)
    names = [d[0] for d in rel.description]
    b = sorted((tuple(_norm(row[names.index(c)]) for c in columns) for row in rel.fetchall()), key=_order)
    assert a == b


def test_latest_order_lines(spark, duck, sf):
    df = reports.order_lines_latest_state(spark, sf)
    same(df, duck, reports.LATEST_ORDER_LINES_SQL, ["order_line_id", "quantity", "last_edited_when"])


def test_customers_as_of(spark, duck, sf):
    df = reports.customers_as_of(spark, sf)
    same(df, duck, reports.CUSTOMERS_AS_OF_SQL, ["customer_id", "customer_name", "valid_from", "valid_to"])


def test_picking_shortfall(spark, duck, sf):
    same(reports.picking_shortfall(spark, sf), duck, reports.PICKING_SHORTFALL_SQL,
         ["stock_item_id", "lines", "short_lines", "missing_units"])


def test_top_items_by_month(spark, duck, sf):
    same(reports.top_items_by_month(spark, sf), duck, reports.TOP_ITEMS_BY_MONTH_SQL,
         ["month", "rank", "stock_item_id", "units"])


def test_salesperson_fiscal_year(spark, duck, sf):
    same(reports.salesperson_fiscal_year(spark, sf), duck, reports.SALESPERSON_FISCAL_YEAR_SQL,
         ["salesperson_person_id", "salesperson", "fiscal_year", "invoices", "lines", "net"])


CHECK = ["check", "table_name", "column_name", "error_count"]


def test_source_checks(spark, duck, sf):
    same(runs.order_line_not_null(spark, sf), duck, runs.ORDER_LINE_NOT_NULL_SQL, CHECK)
    same(runs.order_line_unique(spark, sf), duck, runs.ORDER_LINE_UNIQUE_SQL, CHECK)
    same(runs.order_line_item_relationship(spark, sf), duck, runs.ORDER_LINE_ITEM_RELATIONSHIP_SQL, CHECK)
    same(runs.invoice_line_expressions(spark, sf), duck, runs.INVOICE_LINE_EXPRESSIONS_SQL, CHECK)


def test_invoices_as_text(spark, duck, sf):
    cols = ["invoice_id", "customer_id", "invoice_date", "confirmed_delivery_time", "last_edited_when",
            "delivery_date_key", "load_date"]
    same(runs.invoices_as_text(spark, sf), duck, runs.INVOICES_AS_TEXT_SQL, cols)


def test_staged_batch_equals_window(spark, duck, sf):
    df = runs.stage_cities(spark, sf)
    same(df, duck, runs.BATCH_WINDOW_SQL["city_versions"], df.columns)


def test_point_in_time_and_changes(spark, duck, sf):
    same(reports.customers_changed_in_window(spark, sf), duck, reports.CUSTOMERS_CHANGED_IN_WINDOW_SQL,
         ["customer_id", "customer_name", "valid_from", "valid_to"])
    same(reports.order_line_changes(spark, sf), duck, reports.ORDER_LINE_CHANGES_SQL,
         ["order_id", "order_line_id", "customer_id", "quantity", "header_edited_when", "line_edited_when"])


def test_reconciliation_reports(spark, duck, sf):
    same(reports.order_invoice_reconciliation(spark, sf), duck, reports.ORDER_INVOICE_RECONCILIATION_SQL,
         ["order_id", "customer_id", "order_date", "ordered", "invoiced", "status"])
    same(reports.price_deviation_lines(spark, sf), duck, reports.PRICE_DEVIATION_LINES_SQL,
         ["order_line_id", "order_id", "stock_item_id", "order_date", "line_price", "list_price", "difference"])
    same(reports.duplicate_extract_rows(spark, sf), duck, reports.DUPLICATE_EXTRACT_ROWS_SQL,
         ["table_name", "rows", "distinct_rows", "distinct_ids"])


def test_category_sales_as_of_invoice(spark, duck, sf):
    same(reports.category_sales_as_of_invoice(spark, sf), duck, reports.CATEGORY_SALES_AS_OF_INVOICE_SQL,
         ["category", "calendar_year", "invoice_lines", "extended_price"])


def test_customer_history(spark, duck, sf):
    df = reports.customer_history(spark, sf)
    same(df, duck, reports.CUSTOMER_HISTORY_SQL, df.columns)
