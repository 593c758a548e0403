"""Backfilled columns hold what the sources say, whatever batch a row came with."""
from tidewater.plans.runs import city_state_code_backfill
from tidewater.sources.tables import SourceSet


def test_city_state_codes_come_from_their_province(spark, data_dir):
    rows = city_state_code_backfill(spark, f"{data_dir}/sf0.001")
    codes = {r[0] for r in SourceSet(spark, f"{data_dir}/sf0.001")["province_versions"].select("state_province_code").distinct().collect()}
    found = {r["state_province_code"] for r in rows.collect()}
    assert "N/A" in found and found - {"N/A"} <= codes and len(found) > 2
