"""The order fact after three batches, checked against a row-by-row model of its rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from tidewater.plans.runs import warehouse
from tidewater.sources.tables import SourceSet

CUTS = [dt.datetime(2012, 12, 1), dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1), dt.datetime(2019, 1, 1)]
CENT = Decimal("0.01")


def latest(rows, key, cutoff):
    best = {}
    for r in rows:
        if r["last_edited_when"] <= cutoff:
            cur = best.get(r[key])
            if cur is None or r["last_edited_when"] > cur["last_edited_when"]:
                best[r[key]] = r
    return best


def packages_as_of(codes, t):
    best = {}
    for r in codes:
        if r["list_name"] == "PackageTypes" and r["valid_from"] <= t:
            cur = best.get(r["code_id"])
            if cur is None or (r["valid_from"], r["valid_to"]) > (cur["valid_from"], cur["valid_to"]):
                best[r["code_id"]] = r
    return {k: r for k, r in best.items() if r["valid_to"] >= t}


def amounts(q, p, r):
    if q is None or p is None or r is None:
        return None, None, None
    net = (Decimal(q) * p).quantize(CENT, ROUND_HALF_UP)
    tax = (Decimal(q) * p * r / 100).quantize(CENT, ROUND_HALF_UP)
    return net, tax, net + tax


def test_order_fact_matches_model(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    d = warehouse(spark, SourceSet(spark, sf), ["fact_order"], label="fact-model")
    heads, lines, codes = (pq.read_table(f"{sf}/{t}.parquet").to_pylist()
                           for t in ("order_headers", "order_lines", "code_versions"))
    table = {}
    for L, N in zip(CUTS, CUTS[1:]):
        dims = {t: d.table(t, at=N).collect() for t in ("dim_customer", "dim_city", "dim_stock_item", "dim_employee")}
        cust = {r.source_customer_id: r for r in dims["dim_customer"] if r.customer_key != 0}
        city = {r.source_city_id: r.city_key for r in dims["dim_city"] if r.city_key != 0}
        item = {r.source_stock_item_id: r.stock_item_key for r in dims["dim_stock_item"] if r.stock_item_key != 0}
        emp = {r.source_employee_id: r.employee_key for r in dims["dim_employee"] if r.employee_key != 0}
        hs, ls, pk = latest(heads, "order_id", N), latest(lines, "order_line_id", N), packages_as_of(codes, N)
        changes = {}
        for lid, ln in ls.items():
            h = hs.get(ln["order_id"])
            if h is None:
                continue
            p = pk.get(ln["package_type_id"])
            if not (h["last_edited_when"] > L or ln["last_edited_when"] > L or (p and p["valid_from"] > L)):
                continue
            c = cust.get(h["customer_id"])
            net, tax, gross = amounts(ln["quantity"], ln["unit_price"], ln["tax_rate"])
            picked = h["picking_completed_when"]
            changes[lid] = {
                "city_key": city.get(c.source_delivery_city_id, 0) if c else 0,
                "customer_key": c.customer_key if c else 0,
                "stock_item_key": item.get(ln["stock_item_id"], 0),
                "order_date_key": h["order_date"], "picked_date_key": picked.date() if picked else None,
                "salesperson_key": emp.get(h["salesperson_person_id"], 0),
                "picker_key": emp.get(h["picked_by_person_id"], 0),
                "source_order_id": ln["order_id"], "source_backorder_id": h["backorder_order_id"],
                "description": ln["description"], "package": p["code_name"] if p else None,
                "quantity": ln["quantity"], "unit_price": ln["unit_price"], "tax_rate": ln["tax_rate"],
                "total_excluding_tax": net, "tax_amount": tax, "total_including_tax": gross,
            }
        top = max((r["order_key"] for r in table.values()), default=0)
        new = sorted((v["source_order_id"], k) for k, v in changes.items() if k not in table)
        for lid, attrs in changes.items():
            if lid in table:
                table[lid] = dict(attrs, order_key=table[lid]["order_key"], load_date=N,
                                  last_load_date=table[lid]["load_date"])
        for i, (_, lid) in enumerate(new):
            table[lid] = dict(changes[lid], order_key=top + i + 1, load_date=N, last_load_date=None)

    got = {r.source_order_line_id: r.asDict() for r in d.table("fact_order").collect()}
    assert set(got) == set(table)
    for lid, m in table.items():
        for c, v in m.items():
            assert got[lid][c] == v, (lid, c, got[lid][c], v)


def items_as_of(items, t):
    best = {}
    for r in items:
        if r["valid_from"] <= t:
            cur = best.get(r["stock_item_id"])
            if cur is None or (r["valid_from"], r["valid_to"]) > (cur["valid_from"], cur["valid_to"]):
                best[r["stock_item_id"]] = r
    return {k: r for k, r in best.items() if r["valid_to"] >= t}


def test_sale_fact_matches_model(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    d = warehouse(spark, SourceSet(spark, sf), ["fact_sale"], label="sale-model")
    heads, lines, codes, items = (pq.read_table(f"{sf}/{t}.parquet").to_pylist()
                                  for t in ("invoice_headers", "invoice_lines", "code_versions", "stock_item_versions"))
    table = {}
    for L, N in zip(CUTS, CUTS[1:]):
        dims = {t: d.table(t, at=N).collect() for t in ("dim_customer", "dim_city", "dim_stock_item", "dim_employee")}
        cust = {r.source_customer_id: r for r in dims["dim_customer"] if r.customer_key != 0}
        city = {r.source_city_id: r.city_key for r in dims["dim_city"] if r.city_key != 0}
        item = {r.source_stock_item_id: r for r in dims["dim_stock_item"] if r.stock_item_key != 0}
        emp = {r.source_employee_id: r.employee_key for r in dims["dim_employee"] if r.employee_key != 0}
        hs, ls = latest(heads, "invoice_id", N), latest(lines, "invoice_line_id", N)
        pk, its = packages_as_of(codes, N), items_as_of(items, N)
        changes = {}
        for lid, ln in ls.items():
            h = hs.get(ln["invoice_id"])
            if h is None:
                continue
            p, it = pk.get(ln["package_type_id"]), its.get(ln["stock_item_id"])
            if not (h["last_edited_when"] > L or ln["last_edited_when"] > L or (p and p["valid_from"] > L)
                    or (it and it["valid_from"] > L)):
                continue
            c, bill, si = cust.get(h["customer_id"]), cust.get(h["bill_to_customer_id"]), item.get(ln["stock_item_id"])
            q = ln["quantity"]
            delivered = h["confirmed_delivery_time"]
            changes[lid] = {
                "city_key": city.get(c.source_delivery_city_id, 0) if c else 0,
                "customer_key": c.customer_key if c else 0, "bill_to_customer_key": bill.customer_key if bill else 0,
                "stock_item_key": si.stock_item_key if si else 0,
                "invoice_date_key": h["invoice_date"], "delivery_date_key": delivered.date() if delivered else None,
                "salesperson_key": emp.get(h["salesperson_person_id"]),
                "source_invoice_id": ln["invoice_id"], "package": p["code_name"] if p else None, "quantity": q,
                "total_excluding_tax": ln["extended_price"] - ln["tax_amount"], "tax_amount": ln["tax_amount"],
                "profit": ln["line_profit"], "total_including_tax": ln["extended_price"],
                "total_dry_items": q if si and si.is_chiller_stock == 0 else 0,
                "total_chiller_items": q if si and si.is_chiller_stock == 1 else 0,
            }
        top = max((r["sale_key"] for r in table.values()), default=0)
        new = sorted((v["source_invoice_id"], k) for k, v in changes.items() if k not in table)
        for lid, attrs in changes.items():
            if lid in table:
                table[lid] = dict(attrs, sale_key=table[lid]["sale_key"], load_date=N,
                                  last_load_date=table[lid]["load_date"])
        for i, (_, lid) in enumerate(new):
            table[lid] = dict(changes[lid], sale_key=top + i + 1, load_date=N, last_load_date=None)

    got = {r.source_invoice_line_id: r.asDict() for r in d.table("fact_sale").collect()}
    assert set(got) == set(table)
    for lid, m in table.items():
        for c, v in m.items():
            assert got[lid][c] == v, (lid, c, got[lid][c], v)
