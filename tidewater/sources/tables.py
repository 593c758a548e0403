"""Declared schemas and extraction rules of the operational source tables.

Versioned tables carry ``valid_from``/``valid_to`` and are extracted by the start of
each version; edit-stamped tables carry ``last_edited_when`` and are extracted by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONED = "versioned"
EDITED = "edited"

_SCHEMAS = {
    "code_versions": "list_name string, code_id bigint, code_name string, last_edited_by bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
    "country_versions": "country_id bigint, country_name string, formal_name string, iso_alpha3_code string, "
    "iso_numeric_code int, country_type string, latest_recorded_population bigint, continent string, "
    "region string, subregion string, border string, last_edited_by bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz",
    "province_versions": "state_province_id bigint, state_province_code string, state_province_name string, "
    "country_id bigint, sales_territory string, border string, latest_recorded_population bigint, "
    "last_edited_by bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "city_versions": "city_id bigint, city_name string, state_province_id bigint, location string, "
    "latest_recorded_population bigint, last_edited_by bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "person_versions": "person_id bigint, full_name string, preferred_name string, is_permitted_to_logon boolean, "
    "logon_name string, is_employee boolean, is_salesperson boolean, phone_number string, email_address string, "
    "photo binary, custom_fields string, last_edited_by bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "supplier_versions": "supplier_id bigint, supplier_name string, supplier_category_id bigint, "
    "primary_contact_person_id bigint, alternate_contact_person_id bigint, delivery_method_id bigint, "
    "delivery_city_id bigint, postal_city_id bigint, supplier_reference string, payment_days int, "
    "phone_number string, website_url string, delivery_postal_code string, delivery_location string, "
    "last_edited_by bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "stock_item_versions": "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint, "
    "unit_package_id bigint, outer_package_id bigint, brand string, size string, lead_time_days int, "
    "quantity_per_outer int, is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), "
    "unit_price decimal(18,2), recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), "
    "marketing_comments string, photo binary, custom_fields string, tags string, last_edited_by bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
    "customer_versions": "customer_id bigint, customer_name string, bill_to_customer_id bigint, "
    "customer_category_id bigint, buying_group_id bigint, primary_contact_person_id bigint, "
    "alternate_contact_person_id bigint, delivery_method_id bigint, delivery_city_id bigint, "
    "postal_city_id bigint, credit_limit decimal(18,2), account_opened_date date, "
    "standard_discount_percentage decimal(18,3), is_statement_sent boolean, is_on_credit_hold boolean, "
    "payment_days int, phone_number string, website_url string, delivery_postal_code string, "
    "delivery_location string, last_edited_by bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "order_headers": "order_id bigint, customer_id bigint, salesperson_person_id bigint, "
    "picked_by_person_id bigint, contact_person_id bigint, backorder_order_id bigint, order_date date, "
    "expected_delivery_date date, customer_purchase_order_number string, is_undersupply_backordered boolean, "
    "comments string, picking_completed_when timestamp_ntz, last_edited_by bigint, last_edited_when timestamp_ntz",
    "order_lines": "order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
    "package_type_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "picked_quantity int, picking_completed_when timestamp_ntz, last_edited_by bigint, "
    "last_edited_when timestamp_ntz",
    "invoice_headers": "invoice_id bigint, customer_id bigint, bill_to_customer_id bigint, order_id bigint, "
    "delivery_method_id bigint, contact_person_id bigint, accounts_person_id bigint, "
    "salesperson_person_id bigint, packed_by_person_id bigint, invoice_date date, "
    "customer_purchase_order_number string, is_credit_note boolean, credit_note_reason string, "
    "total_dry_items int, total_chiller_items int, returned_delivery_data string, "
    "confirmed_delivery_time timestamp_ntz, confirmed_received_by string, last_edited_by bigint, "
    "last_edited_when timestamp_ntz",
    "invoice_lines": "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, description string, "
    "package_type_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
    "tax_amount decimal(18,2), line_profit decimal(18,2), extended_price decimal(18,2), "
    "last_edited_by bigint, last_edited_when timestamp_ntz",
    "purchase_order_lines": "purchase_order_line_id bigint, purchase_order_id bigint, supplier_id bigint, "
    "order_date date, delivery_method_id bigint, contact_person_id bigint, expected_delivery_date date, "
    "supplier_reference string, is_order_finalized boolean, comments string, stock_item_id bigint, "
    "ordered_outers int, description string, received_outers int, package_type_id bigint, "
    "expected_unit_price_per_outer decimal(18,2), last_receipt_date date, is_order_line_finalized boolean, "
    "last_edited_by bigint, last_edited_when timestamp_ntz",
    "account_transactions": "account_transaction_id bigint, is_payable boolean, customer_id bigint, "
    "supplier_id bigint, transaction_type_id bigint, invoice_id bigint, purchase_order_id bigint, "
    "payment_method_id bigint, supplier_invoice_number string, transaction_date date, "
    "amount_excluding_tax decimal(18,2), tax_amount decimal(18,2), transaction_amount decimal(18,2), "
    "outstanding_balance decimal(18,2), finalization_date date, is_finalized boolean, last_edited_by bigint, "
    "last_edited_when timestamp_ntz",
    "stock_item_transactions": "stock_item_transaction_id bigint, stock_item_id bigint, transaction_type_id bigint, "
    "customer_id bigint, invoice_id bigint, supplier_id bigint, purchase_order_id bigint, "
    "transaction_occurred_when timestamp_ntz, quantity decimal(18,3), last_edited_by bigint, "
    "last_edited_when timestamp_ntz",
    "stock_item_holdings": "stock_item_id bigint, quantity_on_hand int, bin_location string, "
    "last_stocktake_quantity int, last_cost_price decimal(18,2), reorder_level int, target_stock_level int, "
    "last_edited_by bigint, last_edited_when timestamp_ntz",
}

#: Declared NOT NULL columns, as the sources' own definitions state them.
NOT_NULL = {
    "customer_versions": (
        "customer_id", "customer_name", "bill_to_customer_id", "customer_category_id",
        "primary_contact_person_id", "delivery_method_id", "delivery_city_id", "postal_city_id",
        "account_opened_date", "phone_number", "website_url", "delivery_postal_code", "valid_from", "valid_to",
    ),
}

#: Declared maximum text lengths in characters.
MAX_LENGTH = {
    "customer_versions": {"customer_name": 100, "phone_number": 20, "website_url": 256, "delivery_postal_code": 10},
}


@dataclass(frozen=True)
class SourceSpec:
    """How one source table is extracted, ordered and keyed."""

    name: str
    kind: str
    ids: tuple[str, ...]

    @property
    def schema(self) -> str:
        return _SCHEMAS[self.name]

    @property
    def time_column(self) -> str:
        return "valid_from" if self.kind == VERSIONED else "last_edited_when"

    @property
    def sort_key(self) -> tuple[str, ...]:
        """Id columns then time columns: the order of the first-rows parity sample."""
        if self.kind == VERSIONED:
            return (*self.ids, "valid_from", "valid_to")
        return (*self.ids, "last_edited_when")

    def struct_type(self) -> StructType:
        return StructType.fromDDL(self.schema)


SOURCES: dict[str, SourceSpec] = {
    s.name: s
    for s in [
        SourceSpec("code_versions", VERSIONED, ("list_name", "code_id")),
        SourceSpec("country_versions", VERSIONED, ("country_id",)),
        SourceSpec("province_versions", VERSIONED, ("state_province_id",)),
        SourceSpec("city_versions", VERSIONED, ("city_id",)),
        SourceSpec("person_versions", VERSIONED, ("person_id",)),
        SourceSpec("supplier_versions", VERSIONED, ("supplier_id",)),
        SourceSpec("stock_item_versions", VERSIONED, ("stock_item_id",)),
        SourceSpec("customer_versions", VERSIONED, ("customer_id",)),
        SourceSpec("order_headers", EDITED, ("order_id",)),
        SourceSpec("order_lines", EDITED, ("order_id", "order_line_id")),
        SourceSpec("invoice_headers", EDITED, ("invoice_id",)),
        SourceSpec("invoice_lines", EDITED, ("invoice_id", "invoice_line_id")),
        SourceSpec("purchase_order_lines", EDITED, ("purchase_order_id", "purchase_order_line_id")),
        SourceSpec("account_transactions", EDITED, ("account_transaction_id",)),
        SourceSpec("stock_item_transactions", EDITED, ("stock_item_transaction_id",)),
        SourceSpec("stock_item_holdings", EDITED, ("stock_item_id",)),
    ]
}

#: Purchasing, stock and ledger extracts; deployments that need them name them.
SUPPLY_SOURCES = ("purchase_order_lines", "account_transactions", "stock_item_transactions", "stock_item_holdings")

#: Master data and sales extracts, which every deployment stages unless it names its own.
SALES_SOURCES = tuple(name for name in SOURCES if name not in SUPPLY_SOURCES)

#: The unique id of each source row version besides its time columns.
ENTITY_ID = {
    "code_versions": ("list_name", "code_id"),
    "country_versions": ("country_id",),
    "province_versions": ("state_province_id",),
    "city_versions": ("city_id",),
    "person_versions": ("person_id",),
    "supplier_versions": ("supplier_id",),
    "stock_item_versions": ("stock_item_id",),
    "customer_versions": ("customer_id",),
    "order_headers": ("order_id",),
    "order_lines": ("order_line_id",),
    "invoice_headers": ("invoice_id",),
    "invoice_lines": ("invoice_line_id",),
}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Reads one extract under its declared schema (no inference)."""
    spec = SOURCES[name]
    return spark.read.schema(spec.schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class SourceSet:
    """Named source DataFrames, read lazily from a folder of extracts.

    ``derive`` adds a table computed from the others, for sources a deployment
    obtains by transformation rather than by extract.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir is None:
                raise KeyError(name)
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def with_frame(self, name: str, df: DataFrame) -> "SourceSet":
        self._frames[name] = df
        return self

    def derive(self, name: str, fn) -> "SourceSet":
        """``fn(visible, cutoff)`` returns the derived table as it stands at a cutoff."""
        self._derived[name] = fn
        return self

    def with_frames(self, frames: dict[str, DataFrame]) -> "SourceSet":
        """Another set with the same derivations that reads these tables instead of its own."""
        other = SourceSet(self.spark, self.source_dir, self._frames | frames)
        other._derived = dict(self._derived)
        return other

    def derived(self, name: str):
        return self._derived.get(name)

    def names(self) -> list[str]:
        return list(SOURCES)
