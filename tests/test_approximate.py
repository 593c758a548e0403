"""Approximate reports against exact answers computed from the same extracts."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidewater.plans import reports

CUT = dt.datetime(2019, 1, 1)


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def latest(sf, table, key):
    best = {}
    for r in pq.read_table(f"{sf}/{table}.parquet").to_pylist():
        if r["last_edited_when"] <= CUT:
            cur = best.get(r[key])
            if cur is None or r["last_edited_when"] > cur["last_edited_when"]:
                best[r[key]] = r
    return best


def test_distinct_customers_per_item(spark, sf):
    orders, lines = latest(sf, "order_headers", "order_id"), latest(sf, "order_lines", "order_line_id")
    exact = defaultdict(set)
    for ln in lines.values():
        if ln["order_id"] in orders:
            exact[ln["stock_item_id"]].add(orders[ln["order_id"]]["customer_id"])
    got = {r.stock_item_id: r.customers for r in reports.distinct_customers_per_item(spark, sf).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    assert close >= 0.95 * len(exact) and min(got.values()) >= 0


def test_line_value_quantiles(spark, sf):
    orders, lines = latest(sf, "order_headers", "order_id"), latest(sf, "order_lines", "order_line_id")
    values = defaultdict(list)
    for ln in lines.values():
        if ln["order_id"] in orders and ln["unit_price"] is not None:
            values[orders[ln["order_id"]]["order_date"].year].append(ln["quantity"] * ln["unit_price"])
    for r in reports.line_value_quantiles(spark, sf).collect():
        vals = sorted(values[r.year])
        assert r.lines == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * len(vals)) for i in ranks) <= 0.01 * len(vals) + 1


def test_frequent_items(spark, sf):
    lines = latest(sf, "order_lines", "order_line_id")
    counts = defaultdict(int)
    for ln in lines.values():
        counts[ln["stock_item_id"]] += 1
    n = len(lines)
    got = {r.stock_item_id: r.lines for r in reports.frequent_items(spark, sf).collect()}
    assert {k for k, c in counts.items() if c >= 0.011 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    assert 1 in got


def test_bill_to_roots(spark, sf):
    best = {}
    for r in pq.read_table(f"{sf}/customer_versions.parquet").to_pylist():
        if r["valid_from"] <= CUT:
            cur = best.get(r["customer_id"])
            if cur is None or (r["valid_from"], r["valid_to"]) > (cur["valid_from"], cur["valid_to"]):
                best[r["customer_id"]] = r
    live = {k: r["bill_to_customer_id"] for k, r in best.items() if r["valid_to"] >= CUT}
    expected = {}
    for c in live:
        seen, node, depth, complete = {c}, c, 0, True
        while live[node] != node:
            nxt = live[node]
            if nxt not in live:
                complete = False
                break
            if nxt in seen:
                node, depth, complete = None, None, False
                break
            seen.add(nxt)
            node, depth = nxt, depth + 1
        expected[c] = (node, depth, complete)
    got = {r.customer_id: (r.root_customer_id, r.depth, r.is_complete)
           for r in reports.bill_to_roots(spark, sf).collect()}
    assert got == expected
