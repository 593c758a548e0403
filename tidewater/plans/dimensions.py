"""Dimension builders.  Each returns the rows to write in batch ``(L, N]``.

An entity is written when its own version valid at ``N``, or the version of an
entity it takes attributes from, started inside the window; attribute lookups
read every entity as of ``N``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import calendar_columns, fiscal_columns, iso_week
from tidewater.operators.temporal import as_of, changed_in_window
from tidewater.plans.model import TableSpec
from tidewater.session import to_datetime, ts


def codes_as_of(view, list_name: str, cutoff, id_name: str, name_name: str, vf_name: str) -> DataFrame:
    """One code list as of a cutoff: id, name and the start of the valid version."""
    c = view("code_versions").filter(F.col("list_name") == list_name)
    c = as_of(c.select("list_name", "code_id", "code_name", "valid_from", "valid_to"), ["list_name", "code_id"], cutoff)
    return c.select(
        F.col("code_id").alias(id_name), F.col("code_name").alias(name_name), F.col("valid_from").alias(vf_name)
    )


def _changed_after(last_cutoff, *columns) -> F.Column:
    cond = None
    for c in columns:
        part = F.coalesce(F.col(c) > ts(last_cutoff), F.lit(False))
        cond = part if cond is None else (cond | part)
    return cond


def build_country(view, L, N, dims=None) -> DataFrame:
    c = view("country_versions").select("country_id", "country_name", "valid_from", "valid_to")
    return changed_in_window(c, "country_id", L, N).select(
        F.col("country_id").alias("source_country_id"), F.col("country_name").alias("country")
    )


def build_code_list(view, L, N, dims=None, *, list_name: str, id_column: str, name_column: str) -> DataFrame:
    """A dimension made of one code list: id and name."""
    c = view("code_versions").filter(F.col("list_name") == list_name)
    c = c.select("list_name", "code_id", "code_name", "valid_from", "valid_to")
    return changed_in_window(c, ["list_name", "code_id"], L, N).select(
        F.col("code_id").alias(id_column), F.col("code_name").alias(name_column)
    )


def build_employee(view, L, N, dims=None) -> DataFrame:
    p = view("person_versions").select(
        "person_id", "full_name", "preferred_name", "is_employee", "is_salesperson", "photo", "valid_from", "valid_to"
    )
    return (
        changed_in_window(p, "person_id", L, N)
        .filter(F.col("is_employee"))
        .select(
            F.col("person_id").alias("source_employee_id"),
            F.col("full_name").alias("employee"),
            "preferred_name",
            "is_salesperson",
            "photo",
        )
    )


def build_city(view, L, N, dims=None) -> DataFrame:
    cities = as_of(
        view("city_versions").select(
            "city_id", "city_name", "state_province_id", "location", "latest_recorded_population",
            "valid_from", "valid_to",
        ),
        "city_id",
        N,
    ).withColumnRenamed("valid_from", "_city_vf")
    provinces = as_of(
        view("province_versions").select(
            "state_province_id", "state_province_code", "state_province_name", "country_id", "sales_territory",
            "valid_from", "valid_to",
        ),
        "state_province_id",
        N,
    ).select(
        "state_province_id", "state_province_code", "state_province_name", "country_id", "sales_territory",
        F.col("valid_from").alias("_prov_vf"),
    )
    countries = as_of(
        view("country_versions").select(
            "country_id", "country_name", "continent", "region", "subregion", "valid_from", "valid_to"
        ),
        "country_id",
        N,
    ).select("country_id", "country_name", "continent", "region", "subregion", F.col("valid_from").alias("_ctry_vf"))
    j = cities.drop("valid_to").join(provinces, "state_province_id", "inner").join(countries, "country_id", "left")
    return j.filter(_changed_after(L, "_city_vf", "_prov_vf", "_ctry_vf")).select(
        F.col("city_id").alias("source_city_id"),
        F.col("city_name").alias("city"),
        F.col("state_province_name").alias("state_province"),
        "location",
        F.col("country_name").alias("country"),
        "continent",
        "sales_territory",
        "region",
        "subregion",
        "latest_recorded_population",
        "state_province_code",
    )


def people_as_of(view, cutoff, id_name: str, name_name: str, vf_name: str) -> DataFrame:
    p = as_of(view("person_versions").select("person_id", "full_name", "valid_from", "valid_to"), "person_id", cutoff)
    return p.select(F.col("person_id").alias(id_name), F.col("full_name").alias(name_name), F.col("valid_from").alias(vf_name))


def build_customer(view, L, N, dims=None, *, no_group: str = "") -> DataFrame:
    """``no_group`` is the buying group of customers without one."""
    cust = as_of(
        view("customer_versions").select(
            "customer_id", "customer_name", "bill_to_customer_id", "customer_category_id", "buying_group_id",
            "primary_contact_person_id", "delivery_city_id", "delivery_postal_code", "is_on_credit_hold",
            "valid_from", "valid_to",
        ),
        "customer_id",
        N,
    )
    bill_to = cust.select(
        F.col("customer_id").alias("bill_to_customer_id"), F.col("customer_name").alias("bill_to_customer")
    )
    cats = codes_as_of(view, "CustomerCategories", N, "customer_category_id", "category", "_cat_vf")
    groups = codes_as_of(view, "BuyingGroups", N, "buying_group_id", "_group_name", "_group_vf")
    contacts = people_as_of(view, N, "primary_contact_person_id", "primary_contact", "_contact_vf")
    j = (
        cust.join(bill_to, "bill_to_customer_id", "left")
        .join(cats, "customer_category_id", "left")
        .join(groups, "buying_group_id", "left")
        .join(contacts, "primary_contact_person_id", "left")
    )
    return j.filter(_changed_after(L, "valid_from", "_group_vf", "_cat_vf", "_contact_vf")).select(
        F.col("customer_id").alias("source_customer_id"),
        F.coalesce(F.col("delivery_city_id"), F.lit(0).cast("bigint")).alias("source_delivery_city_id"),
        F.col("customer_name").alias("customer"),
        "bill_to_customer",
        "category",
        F.coalesce(F.col("_group_name"), F.lit(no_group)).alias("buying_group"),
        "primary_contact",
        F.col("delivery_postal_code").alias("postal_code"),
        "is_on_credit_hold",
    )


def build_stock_item(view, L, N, dims=None) -> DataFrame:
    items = as_of(
        view("stock_item_versions").select(
            "stock_item_id", "stock_item_name", "color_id", "unit_package_id", "outer_package_id", "brand", "size",
            "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate", "unit_price",
            "recommended_retail_price", "typical_weight_per_unit", "photo", "valid_from", "valid_to",
        ),
        "stock_item_id",
        N,
    )
    colors = codes_as_of(view, "Colors", N, "color_id", "_color", "_color_vf")
    unit = codes_as_of(view, "PackageTypes", N, "unit_package_id", "selling_package", "_unit_vf")
    outer = codes_as_of(view, "PackageTypes", N, "outer_package_id", "buying_package", "_outer_vf")
    j = items.join(colors, "color_id", "left").join(unit, "unit_package_id", "left").join(
        outer, "outer_package_id", "left"
    )
    return j.filter(_changed_after(L, "valid_from", "_color_vf", "_unit_vf", "_outer_vf")).select(
        F.col("stock_item_id").alias("source_stock_item_id"),
        F.col("stock_item_name").alias("stock_item"),
        F.coalesce(F.col("_color"), F.lit("N/A")).alias("color"),
        "selling_package",
        "buying_package",
        F.coalesce(F.col("brand"), F.lit("")).alias("brand"),
        F.coalesce(F.col("size"), F.lit("")).alias("size"),
        "lead_time_days",
        "quantity_per_outer",
        F.when(F.col("is_chiller_stock"), 1).otherwise(0).cast("int").alias("is_chiller_stock"),
        "barcode",
        "tax_rate",
        "unit_price",
        "recommended_retail_price",
        "typical_weight_per_unit",
        "photo",
    )


def build_supplier(view, L, N, dims=None) -> DataFrame:
    s = as_of(
        view("supplier_versions").select(
            "supplier_id", "supplier_name", "supplier_category_id", "primary_contact_person_id",
            "supplier_reference", "payment_days", "delivery_postal_code", "valid_from", "valid_to",
        ),
        "supplier_id",
        N,
    )
    cats = codes_as_of(view, "SupplierCategories", N, "supplier_category_id", "category", "_cat_vf")
    contacts = people_as_of(view, N, "primary_contact_person_id", "primary_contact", "_contact_vf")
    j = s.join(cats, "supplier_category_id", "left").join(contacts, "primary_contact_person_id", "left")
    return j.filter(_changed_after(L, "valid_from", "_cat_vf", "_contact_vf")).select(
        F.col("supplier_id").alias("source_supplier_id"),
        F.col("supplier_name").alias("supplier"),
        "category",
        "primary_contact",
        "supplier_reference",
        "payment_days",
        F.col("delivery_postal_code").alias("postal_code"),
    )


DATE_COLUMNS = (
    "date", "day_number", "day", "month", "short_month", "calendar_month_number", "calendar_month_label",
    "calendar_year", "calendar_year_label", "fiscal_month_number", "fiscal_month_label", "fiscal_year",
    "fiscal_year_label", "iso_week_number",
)


def build_date(view, L, N, dims=None, spark=None) -> DataFrame:
    """Every day from ``date(L) + 1`` through ``date(N) + 30`` (empty if the bounds are reversed)."""
    start = to_datetime(L).date() + _dt.timedelta(days=1)
    end = to_datetime(N).date() + _dt.timedelta(days=30)
    days = spark.range(1).select(
        F.explode(
            F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date")
    )
    return days.select("date", *calendar_columns("date"), *fiscal_columns("date"), iso_week("date"))


def _unknown(**values) -> dict:
    return values


DIMENSIONS: dict[str, TableSpec] = {
    "dim_city": TableSpec(
        "dim_city", "dimension", "city_key", ("source_city_id",),
        ("city_key", "source_city_id", "city", "state_province", "location", "country", "continent",
         "sales_territory", "region", "subregion", "latest_recorded_population", "load_date", "last_load_date"),
        build_city,
        unknown=_unknown(city_key=0, source_city_id=0, city="Unknown", state_province="N/A", location=None,
                         country="N/A", continent="N/A", sales_territory="N/A", region="N/A", subregion="N/A",
                         latest_recorded_population=0, state_province_code="N/A"),
        name_column="city", not_null=("city_key", "source_city_id", "load_date"),
    ),
    "dim_country": TableSpec(
        "dim_country", "dimension", "country_key", ("source_country_id",),
        ("country_key", "source_country_id", "country", "load_date", "last_load_date"),
        build_country,
        unknown=_unknown(country_key=0, source_country_id=0, country="Unknown"),
        name_column="country", not_null=("country_key", "source_country_id", "country", "load_date"),
    ),
    "dim_customer": TableSpec(
        "dim_customer", "dimension", "customer_key", ("source_customer_id",),
        ("customer_key", "source_customer_id", "source_delivery_city_id", "customer", "bill_to_customer",
         "category", "buying_group", "primary_contact", "postal_code", "is_on_credit_hold", "load_date",
         "last_load_date"),
        build_customer,
        unknown=_unknown(customer_key=0, source_customer_id=0, source_delivery_city_id=0, customer="N/A",
                         bill_to_customer="N/A", category="N/A", buying_group="N/A", primary_contact="N/A",
                         postal_code="N/A", is_on_credit_hold=False),
        name_column="customer", unknown_label="N/A",
        not_null=("customer_key", "source_customer_id", "source_delivery_city_id", "load_date"),
    ),
    "dim_employee": TableSpec(
        "dim_employee", "dimension", "employee_key", ("source_employee_id",),
        ("employee_key", "source_employee_id", "employee", "preferred_name", "is_salesperson", "photo",
         "load_date", "last_load_date"),
        build_employee,
        unknown=_unknown(employee_key=0, source_employee_id=0, employee="Unknown", preferred_name="N/A",
                         is_salesperson=False, photo=None),
        name_column="employee",
        not_null=("employee_key", "source_employee_id", "employee", "preferred_name", "is_salesperson", "load_date"),
    ),
    "dim_payment_method": TableSpec(
        "dim_payment_method", "dimension", "payment_method_key", ("source_payment_method_id",),
        ("payment_method_key", "source_payment_method_id", "payment_method", "load_date", "last_load_date"),
        build_code_list,
        options={"list_name": "PaymentMethods", "id_column": "source_payment_method_id", "name_column": "payment_method"},
        unknown=_unknown(payment_method_key=0, source_payment_method_id=0, payment_method="Unknown"),
        name_column="payment_method",
        not_null=("payment_method_key", "source_payment_method_id", "payment_method", "load_date"),
    ),
    "dim_stock_item": TableSpec(
        "dim_stock_item", "dimension", "stock_item_key", ("source_stock_item_id",),
        ("stock_item_key", "source_stock_item_id", "stock_item", "color", "selling_package", "buying_package",
         "brand", "size", "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate",
         "unit_price", "recommended_retail_price", "typical_weight_per_unit", "photo", "load_date",
         "last_load_date"),
        build_stock_item,
        unknown=_unknown(stock_item_key=0, source_stock_item_id=0, stock_item="Unknown", color="N/A",
                         selling_package="N/A", buying_package="N/A", brand="N/A", size="N/A", lead_time_days=0,
                         quantity_per_outer=0, is_chiller_stock=0, barcode=None, tax_rate=0, unit_price=0,
                         recommended_retail_price=0, typical_weight_per_unit=0, photo=None),
        name_column="stock_item",
        not_null=("stock_item_key", "source_stock_item_id", "stock_item", "load_date"),
    ),
    "dim_supplier": TableSpec(
        "dim_supplier", "dimension", "supplier_key", ("source_supplier_id",),
        ("supplier_key", "source_supplier_id", "supplier", "category", "primary_contact", "supplier_reference",
         "payment_days", "postal_code", "load_date", "last_load_date"),
        build_supplier,
        unknown=_unknown(supplier_key=0, source_supplier_id=0, supplier="Unknown", category="N/A",
                         primary_contact="N/A", supplier_reference=None, payment_days=0, postal_code="N/A"),
        name_column="supplier", not_null=("supplier_key", "source_supplier_id", "supplier", "load_date"),
    ),
    "dim_transaction_type": TableSpec(
        "dim_transaction_type", "dimension", "transaction_type_key", ("source_transaction_type_id",),
        ("transaction_type_key", "source_transaction_type_id", "transaction_type", "load_date", "last_load_date"),
        build_code_list,
        options={"list_name": "TransactionTypes", "id_column": "source_transaction_type_id", "name_column": "transaction_type"},
        unknown=_unknown(transaction_type_key=0, source_transaction_type_id=0, transaction_type="Unknown"),
        name_column="transaction_type",
        not_null=("transaction_type_key", "source_transaction_type_id", "transaction_type", "load_date"),
    ),
    "dim_date": TableSpec(
        "dim_date", "date", None, ("date",), (*DATE_COLUMNS, "load_date", "last_load_date"), build_date,
        not_null=("date", "load_date"),
    ),
}
