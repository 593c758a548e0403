import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.calendar import calendar_columns, fiscal_columns, iso_week
from tidewater.functions.money import line_amounts


def test_calendar_and_fiscal(spark):
    df = spark.createDataFrame([(dt.date(2013, 10, 31),), (dt.date(2013, 11, 1),), (dt.date(2016, 1, 1),)], "d date")
    rows = df.select("d", *calendar_columns("d"), *fiscal_columns("d"), iso_week("d")).orderBy("d").collect()
    assert (rows[0].fiscal_month_number, rows[0].fiscal_year) == (12, 2013)
    assert (rows[1].fiscal_month_number, rows[1].fiscal_month_label, rows[1].fiscal_year_label) == (
        1, "FY2014-Nov", "FY2014")
    assert (rows[1].calendar_month_label, rows[1].day, rows[1].month) == ("CY2013-Nov", "1", "November")
    assert rows[2].iso_week_number == 53


def test_line_amounts_round_once(spark):
    df = spark.createDataFrame(
        [(3, Decimal("0.35"), Decimal("10.000")), (1, Decimal("0.01"), Decimal("49.999")), (2, None, Decimal("15"))],
        "q int, p decimal(18,2), r decimal(18,3)")
    rows = df.select(*line_amounts("q", "p", "r")).collect()
    assert [tuple(r) for r in rows[:2]] == [
        (Decimal("1.05"), Decimal("0.11"), Decimal("1.16")), (Decimal("0.01"), Decimal("0.00"), Decimal("0.01"))]
    assert tuple(rows[2]) == (None, None, None)
    assert df.select(F.lit(1)).count() == 3
