"""Purchasing, stock and ledger jobs against reference SQL and a row-by-row model."""

from collections import defaultdict
from datetime import datetime

import duckdb
import pytest

from tidewater.plans import supply
from tidewater.sources.tables import SUPPLY_SOURCES

REPORTS = {
    supply.receivables_aging: supply.RECEIVABLES_AGING_SQL,
    supply.purchase_invoice_match: supply.PURCHASE_INVOICE_MATCH_SQL,
    supply.stock_balance_check: supply.STOCK_BALANCE_CHECK_SQL,
    supply.replenishment_list: supply.REPLENISHMENT_LIST_SQL,
    supply.supplier_delivery_performance: supply.SUPPLIER_DELIVERY_SQL,
}


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for t in (*SUPPLY_SOURCES, "customer_versions", "stock_item_versions", "supplier_versions", "invoice_headers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report_equals_sql(spark, duck, sf, report):
    df = report(spark, sf)
    rows = duck.execute(f"SELECT {', '.join(df.columns)} FROM ({REPORTS[report]})").fetchall()
    assert rows
    assert sorted(map(tuple, df.collect()), key=lambda r: r[:2]) == sorted(rows, key=lambda r: r[:2])


def latest(duck, table, key, cutoff):
    """Latest row of each id, taken one by one."""
    rel = duck.execute(f"SELECT * FROM {table}")
    names = [d[0] for d in rel.description]
    rows = {}
    for values in rel.fetchall():
        row = dict(zip(names, values))
        if row["last_edited_when"] <= cutoff and (
                row[key] not in rows or row["last_edited_when"] > rows[row[key]]["last_edited_when"]):
            rows[row[key]] = row
    return rows.values()


def test_stock_out_periods_follow_the_running_balance(spark, duck, sf):
    changes = defaultdict(lambda: defaultdict(int))
    for r in latest(duck, "stock_item_transactions", "stock_item_transaction_id", datetime(2019, 1, 1)):
        changes[r["stock_item_id"]][r["transaction_occurred_when"]] += r["quantity"]
    expected = []
    for item, by_time in changes.items():
        balance, period = 0, None
        for at in sorted(by_time):
            balance += by_time[at]
            if balance > 0 and period:
                expected.append((item, period[0], at, period[1]))
                period = None
            elif balance <= 0:
                period = (period[0], min(period[1], balance)) if period else (at, balance)
        if period:
            expected.append((item, period[0], None, period[1]))
    df = supply.stock_out_periods(spark, sf)
    assert sorted(map(tuple, df.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_supply_batch_holds_every_real_record(spark, duck, sf):
    rows = {r.table_name: r for r in supply.process_supply_batch(spark, sf).collect()}
    start, before, end = datetime(2012, 12, 1), datetime(2015, 1, 1), datetime(2019, 1, 1)

    def kept(table, key):
        return [r for r in latest(duck, table, key, end) if r["last_edited_when"] > start]

    accounts = kept("account_transactions", "account_transaction_id")
    moves = kept("stock_item_transactions", "stock_item_transaction_id")
    assert rows["fact_purchase"].rows_total == len(kept("purchase_order_lines", "purchase_order_line_id"))
    assert rows["fact_transaction"].rows_total == len(accounts)
    assert rows["fact_transaction"].rows_written == sum(r["last_edited_when"] > before for r in accounts)
    assert rows["fact_transaction"].measure_total == sum(r["transaction_amount"] for r in accounts)
    assert rows["fact_movement"].rows_total == len(moves)
    assert rows["fact_movement"].rows_written == sum(r["last_edited_when"] > before for r in moves)
    assert rows["fact_movement"].measure_total == sum(int(r["quantity"]) for r in moves)
