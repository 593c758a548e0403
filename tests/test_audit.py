"""The batch audit finds nothing on a real batch and flags a tampered one."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans.deployment import WAREHOUSE
from tidewater.plans.runs import warehouse
from tidewater.sources.tables import SourceSet

A = dt.datetime(2014, 1, 1)


def test_audit_flags_changed_rows(spark, data_dir):
    d = warehouse(spark, SourceSet(spark, f"{data_dir}/sf0.001"), ["dim_country"], cutoffs=(A,), label="audit-test")
    assert d.audit("dim_country", A).count() == 0
    # an altered copy of the published batch, made up for the test
    table = d.table("dim_country")
    altered = table.withColumn("country", F.when(F.col("source_country_id") == 1, F.lit("Elsewhere"))
                               .otherwise(F.col("country"))).filter(F.col("source_country_id") != 2)
    location = d.store.write(altered, WAREHOUSE, "dim_country", A)
    rows = [r.asDict() for r in d.table_ledger.rows()]
    for r in rows:
        if r["table_name"] == "dim_country":
            r["location"] = location
    d.table_ledger.replace([tuple(r.values()) for r in rows])
    labels = {r.source_country_id: r.label for r in d.audit("dim_country", A).collect()}
    assert labels == {1: "Mismatch data", 2: "Missing in warehouse data"}
