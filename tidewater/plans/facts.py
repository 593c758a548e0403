"""Fact builders.  Each returns the rows to write in batch ``(L, N]``.

Sources count as their latest edit at or before ``N``.  Header/line facts keep a
line when either side was edited after ``L`` (or an attribute they name changed
in the window) and both by ``N``.  Dimension lookups map source ids to the
non-zero keys of dimensions refreshed in the same batch; a miss gives 0 unless
noted.  Dimensions are small next to facts, so adaptive execution broadcasts them
when their measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import MONEY, line_amounts
from tidewater.operators.temporal import as_of, in_window, latest_edit
from tidewater.plans.dimensions import codes_as_of
from tidewater.plans.model import INITIAL_CUTOFF, TableSpec
from tidewater.session import to_datetime, ts


def lookup_key(
    df: DataFrame, dim: DataFrame, source_col: str, dim_id: str, dim_key: str, out: str, default=0, extra=()
) -> DataFrame:
    """Natural key to surrogate key by a left join; a miss gives ``default`` (None keeps NULL)."""
    d = dim.filter(F.col(dim_key) != 0).select(
        F.col(dim_id).alias(f"_{out}_id"), F.col(dim_key).alias(out), *[F.col(c).alias(a) for c, a in extra]
    )
    j = df.join(d, df[source_col] == d[f"_{out}_id"], "left").drop(f"_{out}_id")
    if default is not None:
        j = j.withColumn(out, F.coalesce(F.col(out), F.lit(default).cast("bigint")))
    return j


def _after(last_cutoff, *columns):
    cond = None
    for c in columns:
        part = F.coalesce(F.col(c) > ts(last_cutoff), F.lit(False))
        cond = part if cond is None else (cond | part)
    return cond


def touched_lines(
    lines: DataFrame, headers: DataFrame, line_id: str, header_id: str, last_cutoff, cutoff,
    triggers=(),
) -> DataFrame:
    """Ids of lines a batch can rewrite: lines edited in ``(L, N]``, lines of headers edited
    in it, and lines naming an entity whose valid version changed in it.

    ``triggers``: (line column, DataFrame of changed ids in a column of the same name).
    Only these ids take part in the latest-version aggregation that follows, so a batch
    shuffles the history of the lines it touches rather than the whole edit history.
    """
    window = in_window("last_edited_when", last_cutoff, cutoff)
    ids = lines.filter(window).select(line_id)
    edited_headers = headers.filter(window).select(header_id).distinct()
    ids = ids.unionByName(lines.join(edited_headers, header_id, "left_semi").select(line_id))
    for column, changed in triggers:
        ids = ids.unionByName(lines.join(changed, column, "left_semi").select(line_id))
    return ids.distinct()


def edited_rows(view, name: str, last_cutoff, cutoff) -> DataFrame:
    """Rows of a source edited in ``(L, N]``, from the batches staged since ``L`` where there are any.

    The latest edit of a row at or before ``N`` lies in the window if any edit of it does, so
    whatever depends on a row's own latest edit needs no older rows."""
    read = getattr(view, "edited", None)
    rows = read(name, last_cutoff) if read else view(name)
    return rows.filter(in_window("last_edited_when", last_cutoff, cutoff))


def latest_rows(view, name: str, key: str, columns: list[str], cutoff, parts=None) -> DataFrame:
    """The latest edit of every row of a source at the view's ``cutoff``.

    Read from the latest state where the view keeps one (``parts`` names the parts to open, all
    if None), so that a batch does not aggregate the whole edit history again."""
    kept = getattr(view, "latest", lambda name: None)(name)
    rows = kept[0].read(kept[1], parts) if kept else None
    return latest_edit(view(name).select(*columns), key, cutoff) if rows is None else rows.select(*columns)


def _latest_touched(view, lines: tuple[str, list[str]], headers: tuple[str, list[str]], line_id: str, header_id: str, L, N, triggers=()):
    """Latest versions (at or before ``N``) of at least the touched lines and of their headers.

    ``lines`` and ``headers`` are a source's name and the columns to read.  Where the view keeps
    latest states split by ``header_id``, only the parts of the headers touched are opened, or
    all parts if a trigger has ids; otherwise the edit history is aggregated.  Whoever joins
    the two keeps the rows with an edit after ``L``, which leaves out the other lines of a part."""
    kept = getattr(view, "latest", lambda name: None)
    states = [kept(name) for name, _ in (lines, headers)]
    if None in states:
        return _latest_from_history(
            view(lines[0]).select(*lines[1]), view(headers[0]).select(*headers[1]), line_id, header_id, L, N, triggers)
    parts = None
    if to_datetime(L) > to_datetime(INITIAL_CUTOFF) and all(changed.isEmpty() for _, changed in triggers):
        parts = states[0][0].touched(edited_rows(view, lines[0], L, N).select(header_id).unionByName(
            edited_rows(view, headers[0], L, N).select(header_id)))
    return (latest_rows(view, lines[0], line_id, lines[1], N, parts).where(F.col(line_id).isNotNull()),
            latest_rows(view, headers[0], header_id, headers[1], N, parts))


def _latest_from_history(lines: DataFrame, headers: DataFrame, line_id: str, header_id: str, L, N, triggers=()):
    """Latest versions of the touched lines and their headers, from all edits of them."""
    visible_lines = lines.filter(F.col("last_edited_when") <= ts(N))
    visible_headers = headers.filter(F.col("last_edited_when") <= ts(N))
    if to_datetime(L) > to_datetime(INITIAL_CUTOFF):  # a first batch touches every line
        ids = touched_lines(visible_lines, visible_headers, line_id, header_id, L, N, triggers)
        visible_lines = visible_lines.join(ids, line_id, "left_semi")
    latest_lines = latest_edit(visible_lines, line_id, N)
    parents = latest_lines.select(header_id).distinct()
    latest_headers = latest_edit(visible_headers.join(parents, header_id, "left_semi"), header_id, N)
    return latest_lines, latest_headers


def _items_as_of(view, cutoff) -> DataFrame:
    return as_of(
        view("stock_item_versions").select("stock_item_id", "supplier_id", "valid_from", "valid_to"),
        "stock_item_id",
        cutoff,
    ).select("stock_item_id", F.col("valid_from").alias("_item_vf"))


def _city_via_customer(df: DataFrame, dims, customer_col: str) -> DataFrame:
    """City key of the customer's delivery city, chaining two dimension lookups."""
    cust = dims["dim_customer"].filter(F.col("customer_key") != 0).select(
        F.col("source_customer_id").alias("_cc_id"), F.col("source_delivery_city_id").alias("_cc_city")
    )
    j = df.join(cust, df[customer_col] == cust["_cc_id"], "left").drop("_cc_id")
    j = lookup_key(j, dims["dim_city"], "_cc_city", "source_city_id", "city_key", "city_key")
    return j.drop("_cc_city")


def build_order(view, L, N, dims) -> DataFrame:
    packages = codes_as_of(view, "PackageTypes", N, "package_type_id", "package", "_pkg_vf")
    changed_packages = packages.filter(F.col("_pkg_vf") > ts(L)).select("package_type_id")
    lines, headers = _latest_touched(
        view, ("order_lines", [
            "order_line_id", "order_id", "stock_item_id", "description", "package_type_id", "quantity",
            "unit_price", "tax_rate", "last_edited_when",
        ]),
        ("order_headers", [
            "order_id", "customer_id", "salesperson_person_id", "picked_by_person_id", "backorder_order_id",
            "order_date", "picking_completed_when", "last_edited_when",
        ]),
        "order_line_id", "order_id", L, N, [("package_type_id", changed_packages)],
    )
    headers = headers.withColumnRenamed("last_edited_when", "_h_edit").withColumnRenamed(
        "picking_completed_when", "_h_picked")
    lines = lines.withColumnRenamed("last_edited_when", "_l_edit")
    j = lines.join(headers, "order_id", "inner").join(packages, "package_type_id", "left")
    j = j.filter(_after(L, "_h_edit", "_l_edit", "_pkg_vf"))
    j = _city_via_customer(j, dims, "customer_id")
    j = lookup_key(j, dims["dim_customer"], "customer_id", "source_customer_id", "customer_key", "customer_key")
    j = lookup_key(j, dims["dim_stock_item"], "stock_item_id", "source_stock_item_id", "stock_item_key", "stock_item_key")
    j = lookup_key(j, dims["dim_employee"], "salesperson_person_id", "source_employee_id", "employee_key", "salesperson_key")
    j = lookup_key(j, dims["dim_employee"], "picked_by_person_id", "source_employee_id", "employee_key", "picker_key")
    return j.select(
        "city_key", "customer_key", "stock_item_key",
        F.col("order_date").alias("order_date_key"),
        F.to_date("_h_picked").alias("picked_date_key"),
        "salesperson_key", "picker_key",
        F.col("order_id").alias("source_order_id"),
        F.col("order_line_id").alias("source_order_line_id"),
        F.col("backorder_order_id").alias("source_backorder_id"),
        "description", "package", "quantity", "unit_price", "tax_rate",
        *line_amounts("quantity", "unit_price", "tax_rate"),
    )


def build_sale(view, L, N, dims) -> DataFrame:
    packages = codes_as_of(view, "PackageTypes", N, "package_type_id", "package", "_pkg_vf")
    items = _items_as_of(view, N)
    lines, headers = _latest_touched(
        view, ("invoice_lines", [
            "invoice_line_id", "invoice_id", "stock_item_id", "description", "package_type_id", "quantity",
            "unit_price", "tax_rate", "tax_amount", "line_profit", "extended_price", "last_edited_when",
        ]),
        ("invoice_headers", [
            "invoice_id", "customer_id", "bill_to_customer_id", "salesperson_person_id", "invoice_date",
            "confirmed_delivery_time", "last_edited_when",
        ]),
        "invoice_line_id", "invoice_id", L, N,
        [("package_type_id", packages.filter(F.col("_pkg_vf") > ts(L)).select("package_type_id")),
         ("stock_item_id", items.filter(F.col("_item_vf") > ts(L)).select("stock_item_id"))],
    )
    headers = headers.withColumnRenamed("last_edited_when", "_h_edit")
    lines = lines.withColumnRenamed("last_edited_when", "_l_edit")
    j = (
        lines.join(headers, "invoice_id", "inner")
        .join(packages, "package_type_id", "left")
        .join(items, "stock_item_id", "left")
    )
    j = j.filter(_after(L, "_h_edit", "_l_edit", "_pkg_vf", "_item_vf"))
    j = _city_via_customer(j, dims, "customer_id")
    j = lookup_key(j, dims["dim_customer"], "customer_id", "source_customer_id", "customer_key", "customer_key")
    j = lookup_key(
        j, dims["dim_customer"], "bill_to_customer_id", "source_customer_id", "customer_key", "bill_to_customer_key"
    )
    j = lookup_key(
        j, dims["dim_stock_item"], "stock_item_id", "source_stock_item_id", "stock_item_key", "stock_item_key",
        extra=[("is_chiller_stock", "_chiller")],
    )
    j = lookup_key(
        j, dims["dim_employee"], "salesperson_person_id", "source_employee_id", "employee_key", "salesperson_key",
        default=None,
    )
    matched = F.col("_chiller").isNotNull()
    return j.select(
        "city_key", "customer_key", "bill_to_customer_key", "stock_item_key",
        F.col("invoice_date").alias("invoice_date_key"),
        F.to_date("confirmed_delivery_time").alias("delivery_date_key"),
        "salesperson_key",
        F.col("invoice_id").alias("source_invoice_id"),
        F.col("invoice_line_id").alias("source_invoice_line_id"),
        "description", "package", "quantity", "unit_price", "tax_rate",
        (F.col("extended_price") - F.col("tax_amount")).cast(MONEY).alias("total_excluding_tax"),
        "tax_amount",
        F.col("line_profit").alias("profit"),
        F.col("extended_price").alias("total_including_tax"),
        F.when(matched & (F.col("_chiller") == 0), F.col("quantity")).otherwise(0).cast("int").alias("total_dry_items"),
        F.when(matched & (F.col("_chiller") == 1), F.col("quantity")).otherwise(0).cast("int").alias(
            "total_chiller_items"
        ),
    )


def build_purchase(view, L, N, dims) -> DataFrame:
    """Purchase lines, which carry the supplier and date of their order."""
    packages = codes_as_of(view, "PackageTypes", N, "package_type_id", "package", "_pkg_vf")
    lines = latest_edit(
        view("purchase_order_lines").select(
            "purchase_order_line_id", "purchase_order_id", "supplier_id", "order_date", "stock_item_id",
            "ordered_outers", "received_outers", "package_type_id", "is_order_line_finalized", "last_edited_when",
        ),
        "purchase_order_line_id", N,
    )
    j = lines.join(packages, "package_type_id", "left").join(_items_as_of(view, N), "stock_item_id", "left")
    j = j.filter(_after(L, "last_edited_when", "_pkg_vf", "_item_vf"))
    j = lookup_key(j, dims["dim_supplier"], "supplier_id", "source_supplier_id", "supplier_key", "supplier_key")
    j = lookup_key(
        j, dims["dim_stock_item"], "stock_item_id", "source_stock_item_id", "stock_item_key", "stock_item_key",
        extra=[("quantity_per_outer", "_per_outer")],
    )
    return j.select(
        F.col("order_date").alias("date_key"),
        "supplier_key", "stock_item_key",
        F.col("purchase_order_id").alias("source_purchase_order_id"),
        F.col("purchase_order_line_id").alias("source_purchase_order_line_id"),
        "ordered_outers",
        (F.col("ordered_outers") * F.col("_per_outer")).cast("int").alias("ordered_quantity"),
        "received_outers", "package",
        F.col("is_order_line_finalized").alias("is_order_finalized"),
    )


def build_movement(view, L, N, dims) -> DataFrame:
    tx = latest_edit(edited_rows(view, "stock_item_transactions", L, N), "stock_item_transaction_id", N)
    j = lookup_key(tx, dims["dim_stock_item"], "stock_item_id", "source_stock_item_id", "stock_item_key", "stock_item_key")
    j = lookup_key(j, dims["dim_customer"], "customer_id", "source_customer_id", "customer_key", "customer_key")
    j = lookup_key(j, dims["dim_supplier"], "supplier_id", "source_supplier_id", "supplier_key", "supplier_key")
    j = lookup_key(
        j, dims["dim_transaction_type"], "transaction_type_id", "source_transaction_type_id", "transaction_type_key",
        "transaction_type_key", default=None,
    )
    return j.select(
        F.to_date("transaction_occurred_when").alias("date_key"),
        "stock_item_key", "customer_key", "supplier_key", "transaction_type_key",
        F.col("stock_item_transaction_id").alias("source_stock_item_transaction_id"),
        F.col("invoice_id").alias("source_invoice_id"),
        F.col("purchase_order_id").alias("source_purchase_order_id"),
        F.col("quantity").cast("int").alias("quantity"),
    )


def build_stock_holding(view, L, N, dims) -> DataFrame:
    h = latest_edit(edited_rows(view, "stock_item_holdings", L, N), "stock_item_id", N)
    items = dims["dim_stock_item"].filter(F.col("stock_item_key") != 0).select(
        F.col("source_stock_item_id").alias("stock_item_id"), "stock_item_key"
    )
    j = h.join(items, "stock_item_id", "inner")
    return j.select(
        "stock_item_key", "quantity_on_hand", "bin_location", "last_stocktake_quantity", "last_cost_price",
        "reorder_level", "target_stock_level", F.col("stock_item_id").alias("_item_id"),
    )


TRANSACTION_COLUMNS = (
    "customer_transaction_id", "supplier_transaction_id", "customer_id", "supplier_id", "transaction_type_id",
    "invoice_id", "purchase_order_id", "payment_method_id", "supplier_invoice_number", "transaction_date",
    "amount_excluding_tax", "tax_amount", "transaction_amount", "outstanding_balance", "is_finalized",
    "last_edited_when",
)


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Unions differently shaped sources by name, padding missing columns with typed NULLs."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def build_transaction(view, L, N, dims, bill_to_lookup: str = "customer_id") -> DataFrame:
    ct = latest_edit(edited_rows(view, "customer_transactions", L, N), "customer_transaction_id", N)
    st = latest_edit(edited_rows(view, "supplier_transactions", L, N), "supplier_transaction_id", N)
    tx = union_aligned(ct, st).select(*TRANSACTION_COLUMNS)
    invoices = latest_rows(
        view, "invoice_headers", "invoice_id", ["invoice_id", "customer_id", "last_edited_when"], N
    ).select(F.col("invoice_id").alias("_inv_id"), F.col("customer_id").alias("_inv_customer"))
    tx = tx.join(invoices, tx["invoice_id"] == invoices["_inv_id"], "left").drop("_inv_id")
    tx = tx.withColumn("customer_id", F.coalesce("_inv_customer", "customer_id"))
    j = lookup_key(tx, dims["dim_customer"], "customer_id", "source_customer_id", "customer_key", "customer_key", None)
    j = lookup_key(
        j, dims["dim_customer"], bill_to_lookup, "source_customer_id", "customer_key", "bill_to_customer_key", None
    )
    j = lookup_key(j, dims["dim_supplier"], "supplier_id", "source_supplier_id", "supplier_key", "supplier_key", None)
    j = lookup_key(
        j, dims["dim_transaction_type"], "transaction_type_id", "source_transaction_type_id", "transaction_type_key",
        "transaction_type_key",
    )
    j = lookup_key(
        j, dims["dim_payment_method"], "payment_method_id", "source_payment_method_id", "payment_method_key",
        "payment_method_key", None,
    )
    return j.select(
        F.col("transaction_date").alias("date_key"),
        "customer_key", "bill_to_customer_key", "supplier_key", "transaction_type_key", "payment_method_key",
        F.col("customer_transaction_id").alias("source_customer_transaction_id"),
        F.col("supplier_transaction_id").alias("source_supplier_transaction_id"),
        F.col("invoice_id").alias("source_invoice_id"),
        F.col("purchase_order_id").alias("source_purchase_order_id"),
        "supplier_invoice_number",
        F.col("amount_excluding_tax").cast(MONEY).alias("total_excluding_tax"),
        F.col("tax_amount").cast(MONEY).alias("tax_amount"),
        F.col("transaction_amount").cast(MONEY).alias("total_including_tax"),
        F.col("outstanding_balance").cast(MONEY).alias("outstanding_balance"),
        "is_finalized",
    )


FACTS: dict[str, TableSpec] = {
    "fact_order": TableSpec(
        "fact_order", "fact", "order_key", ("source_order_line_id",),
        ("order_key", "city_key", "customer_key", "stock_item_key", "order_date_key", "picked_date_key",
         "salesperson_key", "picker_key", "source_order_id", "source_order_line_id", "source_backorder_id",
         "description", "package", "quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount",
         "total_including_tax", "load_date", "last_load_date"),
        build_order, order=("source_order_id", "source_order_line_id"),
        not_null=("order_key", "city_key", "customer_key", "stock_item_key", "order_date_key", "salesperson_key",
                  "source_order_id", "source_order_line_id", "load_date"),
        relationships=(("city_key", "dim_city", "city_key"), ("customer_key", "dim_customer", "customer_key"),
                       ("stock_item_key", "dim_stock_item", "stock_item_key"),
                       ("salesperson_key", "dim_employee", "employee_key"),
                       ("picker_key", "dim_employee", "employee_key"), ("order_date_key", "dim_date", "date")),
        depends=("dim_city", "dim_customer", "dim_stock_item", "dim_employee", "dim_date"),
        partition_by="order_date_key",
    ),
    "fact_sale": TableSpec(
        "fact_sale", "fact", "sale_key", ("source_invoice_line_id",),
        ("sale_key", "city_key", "customer_key", "bill_to_customer_key", "stock_item_key", "invoice_date_key",
         "delivery_date_key", "salesperson_key", "source_invoice_id", "source_invoice_line_id", "description",
         "package", "quantity", "unit_price", "tax_rate", "total_excluding_tax", "tax_amount", "profit",
         "total_including_tax", "total_dry_items", "total_chiller_items", "load_date", "last_load_date"),
        build_sale, order=("source_invoice_id", "source_invoice_line_id"),
        not_null=("sale_key", "city_key", "customer_key", "bill_to_customer_key", "stock_item_key",
                  "invoice_date_key", "source_invoice_id", "source_invoice_line_id", "load_date"),
        relationships=(("city_key", "dim_city", "city_key"), ("customer_key", "dim_customer", "customer_key"),
                       ("bill_to_customer_key", "dim_customer", "customer_key"),
                       ("stock_item_key", "dim_stock_item", "stock_item_key"),
                       ("salesperson_key", "dim_employee", "employee_key"),
                       ("invoice_date_key", "dim_date", "date")),
        depends=("dim_city", "dim_customer", "dim_stock_item", "dim_employee", "dim_date"),
        partition_by="invoice_date_key",
    ),
    "fact_purchase": TableSpec(
        "fact_purchase", "fact", "purchase_key", ("source_purchase_order_line_id",),
        ("purchase_key", "date_key", "supplier_key", "stock_item_key", "source_purchase_order_id",
         "source_purchase_order_line_id", "ordered_outers", "ordered_quantity", "received_outers", "package",
         "is_order_finalized", "load_date", "last_load_date"),
        build_purchase, order=("source_purchase_order_id", "source_purchase_order_line_id"),
        not_null=("purchase_key", "date_key", "supplier_key", "stock_item_key", "load_date"),
        relationships=(("supplier_key", "dim_supplier", "supplier_key"),
                       ("stock_item_key", "dim_stock_item", "stock_item_key"), ("date_key", "dim_date", "date")),
        depends=("dim_supplier", "dim_stock_item", "dim_date"),
        partition_by="date_key",
    ),
    "fact_movement": TableSpec(
        "fact_movement", "fact", "movement_key", ("source_stock_item_transaction_id",),
        ("movement_key", "date_key", "stock_item_key", "customer_key", "supplier_key", "transaction_type_key",
         "source_stock_item_transaction_id", "source_invoice_id", "source_purchase_order_id", "quantity",
         "load_date", "last_load_date"),
        build_movement, order=("source_stock_item_transaction_id",),
        not_null=("movement_key", "date_key", "stock_item_key", "transaction_type_key",
                  "source_stock_item_transaction_id", "quantity", "load_date"),
        relationships=(("stock_item_key", "dim_stock_item", "stock_item_key"),
                       ("customer_key", "dim_customer", "customer_key"),
                       ("supplier_key", "dim_supplier", "supplier_key"),
                       ("transaction_type_key", "dim_transaction_type", "transaction_type_key"),
                       ("date_key", "dim_date", "date")),
        depends=("dim_stock_item", "dim_customer", "dim_supplier", "dim_transaction_type", "dim_date"),
        partition_by="date_key",
    ),
    "fact_stock_holding": TableSpec(
        "fact_stock_holding", "fact", "stock_holding_key", ("stock_item_key",),
        ("stock_holding_key", "stock_item_key", "quantity_on_hand", "bin_location", "last_stocktake_quantity",
         "last_cost_price", "reorder_level", "target_stock_level", "load_date", "last_load_date"),
        build_stock_holding, order=("_item_id",), helpers=("_item_id",),
        not_null=("stock_holding_key", "stock_item_key", "load_date"),
        relationships=(("stock_item_key", "dim_stock_item", "stock_item_key"),),
        depends=("dim_stock_item",),
    ),
    "fact_transaction": TableSpec(
        "fact_transaction", "fact", "transaction_key",
        ("source_customer_transaction_id", "source_supplier_transaction_id"),
        ("transaction_key", "date_key", "customer_key", "bill_to_customer_key", "supplier_key",
         "transaction_type_key", "payment_method_key", "source_customer_transaction_id",
         "source_supplier_transaction_id", "source_invoice_id", "source_purchase_order_id",
         "supplier_invoice_number", "total_excluding_tax", "tax_amount", "total_including_tax",
         "outstanding_balance", "is_finalized", "load_date", "last_load_date"),
        build_transaction,
        order=("date_key", "source_customer_transaction_id", "source_supplier_transaction_id"),
        null_safe=True,
        not_null=("transaction_key", "date_key", "transaction_type_key", "load_date"),
        relationships=(("customer_key", "dim_customer", "customer_key"),
                       ("transaction_type_key", "dim_transaction_type", "transaction_type_key"),
                       ("date_key", "dim_date", "date")),
        depends=("dim_customer", "dim_supplier", "dim_transaction_type", "dim_payment_method", "dim_date"),
        partition_by="date_key",
    ),
}
