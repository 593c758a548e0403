"""Dimensions after three batches, checked against a row-by-row model of the same rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tidewater.plans import runs

CUTS = [dt.datetime(2012, 12, 1), dt.datetime(2014, 1, 1), dt.datetime(2015, 1, 1), dt.datetime(2019, 1, 1)]


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def load(sf, name):
    return pq.read_table(f"{sf}/{name}.parquet").to_pylist()


def as_of(rows, key, t):
    best = {}
    for r in rows:
        if r["valid_from"] <= t:
            k = tuple(r[c] for c in key) if isinstance(key, tuple) else r[key]
            cur = best.get(k)
            if cur is None or (r["valid_from"], r["valid_to"]) > (cur["valid_from"], cur["valid_to"]):
                best[k] = r
    return {k: r for k, r in best.items() if r["valid_to"] >= t}


def codes(rows, list_name, t):
    return {k[1]: r for k, r in as_of([r for r in rows if r["list_name"] == list_name], ("list_name", "code_id"),
                                      t).items()}


def run_model(build, unknown):
    table = {0: dict(unknown, key=0, load_date=CUTS[1], last_load_date=None)}
    for L, N in zip(CUTS, CUTS[1:]):
        changes = build(L, N)
        top = max(r["key"] for r in table.values())
        for i, sid in enumerate(sorted(s for s in changes if s not in table)):
            table[sid] = dict(changes[sid], key=top + i + 1, load_date=N, last_load_date=None)
        for sid, attrs in changes.items():
            if table[sid]["load_date"] != N:
                table[sid] = dict(attrs, key=table[sid]["key"], load_date=N, last_load_date=table[sid]["load_date"])
    return table


def after(vf, L):
    return vf is not None and vf > L


def compare(spark_df, model, id_col, key_col, columns):
    got = {r[id_col]: r for r in spark_df.collect()}
    assert set(got) == set(model)
    for sid, m in model.items():
        g = got[sid]
        assert g[key_col] == m["key"], sid
        assert (g["load_date"], g["last_load_date"]) == (m["load_date"], m["last_load_date"]), sid
        for c in columns:
            assert g[c] == m[c], (sid, c, g[c], m[c])


def test_country_dimension(spark, sf):
    countries = load(sf, "country_versions")

    def build(L, N):
        return {k: {"country": r["country_name"]} for k, r in as_of(countries, "country_id", N).items()
                if after(r["valid_from"], L)}

    model = run_model(build, {"country": "Unknown"})
    compare(runs.country_dimension(spark, sf), model, "source_country_id", "country_key", ["country"])


def test_customer_dimension(spark, sf):
    cust, code, people = load(sf, "customer_versions"), load(sf, "code_versions"), load(sf, "person_versions")

    def build(L, N):
        cs = as_of(cust, "customer_id", N)
        cats, groups = codes(code, "CustomerCategories", N), codes(code, "BuyingGroups", N)
        ppl = as_of(people, "person_id", N)
        out = {}
        for k, c in cs.items():
            cat, grp, con = cats.get(c["customer_category_id"]), groups.get(c["buying_group_id"]), ppl.get(
                c["primary_contact_person_id"])
            vfs = [c["valid_from"]] + [x["valid_from"] for x in (cat, grp, con) if x is not None]
            if any(after(v, L) for v in vfs):
                bill = cs.get(c["bill_to_customer_id"])
                out[k] = {
                    "customer": c["customer_name"], "bill_to_customer": bill["customer_name"] if bill else None,
                    "category": cat["code_name"] if cat else None, "buying_group": grp["code_name"] if grp else "",
                    "primary_contact": con["full_name"] if con else None,
                    "source_delivery_city_id": c["delivery_city_id"] or 0,
                    "postal_code": c["delivery_postal_code"], "is_on_credit_hold": c["is_on_credit_hold"],
                }
        return out

    unknown = {"customer": "N/A", "bill_to_customer": "N/A", "category": "N/A", "buying_group": "N/A",
               "primary_contact": "N/A", "source_delivery_city_id": 0, "postal_code": "N/A",
               "is_on_credit_hold": False}
    model = run_model(build, unknown)
    compare(runs.customer_dimension(spark, sf), model, "source_customer_id", "customer_key", list(unknown))


def test_city_dimension(spark, sf):
    cities, provs, ctrys = (load(sf, t) for t in ("city_versions", "province_versions", "country_versions"))

    def build(L, N):
        cs, ps, ks = as_of(cities, "city_id", N), as_of(provs, "state_province_id", N), as_of(ctrys, "country_id", N)
        out = {}
        for k, c in cs.items():
            p = ps.get(c["state_province_id"])
            if p is None:
                continue
            co = ks.get(p["country_id"])
            vfs = [c["valid_from"], p["valid_from"]] + ([co["valid_from"]] if co else [])
            if any(after(v, L) for v in vfs):
                out[k] = {"city": c["city_name"], "state_province": p["state_province_name"],
                          "sales_territory": p["sales_territory"], "country": co["country_name"] if co else None,
                          "latest_recorded_population": c["latest_recorded_population"]}
        return out

    unknown = {"city": "Unknown", "state_province": "N/A", "sales_territory": "N/A", "country": "N/A",
               "latest_recorded_population": 0}
    model = run_model(build, unknown)
    compare(runs.city_dimension(spark, sf), model, "source_city_id", "city_key", list(unknown))


def test_stock_item_dimension(spark, sf):
    items, code = load(sf, "stock_item_versions"), load(sf, "code_versions")

    def build(L, N):
        its, colors, packs = as_of(items, "stock_item_id", N), codes(code, "Colors", N), codes(code, "PackageTypes", N)
        out = {}
        for k, it in its.items():
            col, unit, outer = colors.get(it["color_id"]), packs.get(it["unit_package_id"]), packs.get(
                it["outer_package_id"])
            vfs = [it["valid_from"]] + [x["valid_from"] for x in (col, unit, outer) if x is not None]
            if any(after(v, L) for v in vfs):
                out[k] = {
                    "stock_item": it["stock_item_name"], "color": col["code_name"] if col else "N/A",
                    "selling_package": unit["code_name"] if unit else None,
                    "buying_package": outer["code_name"] if outer else None,
                    "brand": it["brand"] if it["brand"] is not None else "",
                    "size": it["size"] if it["size"] is not None else "",
                    "is_chiller_stock": 1 if it["is_chiller_stock"] else 0,
                    "unit_price": it["unit_price"], "quantity_per_outer": it["quantity_per_outer"],
                }
        return out

    unknown = {"stock_item": "Unknown", "color": "N/A", "selling_package": "N/A", "buying_package": "N/A",
               "brand": "N/A", "size": "N/A", "is_chiller_stock": 0, "unit_price": 0, "quantity_per_outer": 0}
    model = run_model(build, unknown)
    compare(runs.stock_item_dimension(spark, sf), model, "source_stock_item_id", "stock_item_key", list(unknown))


def test_supplier_dimension(spark, sf):
    sups, code, people = load(sf, "supplier_versions"), load(sf, "code_versions"), load(sf, "person_versions")

    def build(L, N):
        ss, cats, ppl = as_of(sups, "supplier_id", N), codes(code, "SupplierCategories", N), as_of(
            people, "person_id", N)
        out = {}
        for k, s in ss.items():
            cat, con = cats.get(s["supplier_category_id"]), ppl.get(s["primary_contact_person_id"])
            vfs = [s["valid_from"]] + [x["valid_from"] for x in (cat, con) if x is not None]
            if any(after(v, L) for v in vfs):
                out[k] = {"supplier": s["supplier_name"], "category": cat["code_name"] if cat else None,
                          "primary_contact": con["full_name"] if con else None,
                          "supplier_reference": s["supplier_reference"], "payment_days": s["payment_days"],
                          "postal_code": s["delivery_postal_code"]}
        return out

    unknown = {"supplier": "Unknown", "category": "N/A", "primary_contact": "N/A", "supplier_reference": None,
               "payment_days": 0, "postal_code": "N/A"}
    model = run_model(build, unknown)
    compare(runs.supplier_dimension(spark, sf), model, "source_supplier_id", "supplier_key", list(unknown))


def test_employee_dimension(spark, sf):
    people = load(sf, "person_versions")

    def build(L, N):
        return {k: {"employee": p["full_name"], "preferred_name": p["preferred_name"],
                    "is_salesperson": p["is_salesperson"], "photo": p["photo"]}
                for k, p in as_of(people, "person_id", N).items() if after(p["valid_from"], L) and p["is_employee"]}

    unknown = {"employee": "Unknown", "preferred_name": "N/A", "is_salesperson": False, "photo": None}
    model = run_model(build, unknown)
    compare(runs.employee_dimension(spark, sf), model, "source_employee_id", "employee_key", list(unknown))
