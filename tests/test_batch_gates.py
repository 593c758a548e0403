"""A batch completes only with all of its tables, and facts wait for their dimensions."""

import datetime as dt

from tidewater.operators import quality
from tidewater.plans.deployment import STAGING, SPECS, Deployment
from tidewater.session import new_workspace
from tidewater.sources.tables import SourceSet

CUTS = [dt.datetime(y, 1, 1) for y in (2014, 2015, 2016, 2019)]


def test_partial_staging_leaves_the_batch_open(spark, data_dir):
    d = Deployment(spark, new_workspace(spark, "gate"), SourceSet(spark, f"{data_dir}/sf0.001"),
                   staging_tables=["country_versions", "code_versions"])
    d.stage(CUTS[0], tables=["country_versions"])
    assert d.completed(STAGING) == []
    d.stage(CUTS[0])
    assert d.completed(STAGING) == [CUTS[0]]


def test_fact_waits_for_a_failed_dimension(spark, data_dir, monkeypatch):
    tables = [t for t in SPECS if t in SPECS["fact_order"].depends] + ["fact_order"]
    d = Deployment(spark, new_workspace(spark, "gate"), SourceSet(spark, f"{data_dir}/sf0.001"), warehouse_tables=tables)
    d.stage(CUTS[0])
    checks = d.table_checks

    def failing(name, table, *args):
        if name == "dim_customer":
            return quality.column_absent(table, "customer_key", name)
        return checks(name, table, *args)

    monkeypatch.setattr(d, "table_checks", failing)
    d.refresh(CUTS[0])
    assert d.table("dim_customer") is None and d.table("fact_order") is None
    monkeypatch.setattr(d, "table_checks", checks)
    d.refresh(CUTS[0])
    assert d.table("fact_order").count() > 0
