"""Periods of an entity's life, split where what it refers to changes."""

import datetime as dt

from tidewater.operators import timeline

D = {n: dt.datetime(2020, 1, n) for n in range(1, 20)}
VERSIONS = "id bigint, ref bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
NAMES = "ref bigint, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_gaps_empty_versions_and_renames(spark):
    versions = spark.createDataFrame([
        (1, 7, D[1], D[10]), (1, 7, D[1], D[10]),  # repeated row
        (1, 7, D[5], D[5]),  # replaces the first version without any time of its own
        (1, 7, D[8], D[12]), (1, None, D[12], D[14]), (2, 9, D[3], D[4])], VERSIONS)
    names = spark.createDataFrame([
        (7, "a", D[2], D[9]), (7, "a", D[9], D[10]), (7, "b", D[11], D[13])], NAMES)
    history = timeline.attach(timeline.periods(versions, "id"), timeline.periods(names, "ref"), "ref")
    found = [tuple(r) for r in timeline.merge_equal(history, "id", ["name"]).orderBy("id", "valid_from").collect()]
    assert found == [
        (1, None, D[1], D[2]), (1, "a", D[2], D[5]), (1, "a", D[8], D[10]), (1, None, D[10], D[11]),
        (1, "b", D[11], D[12]), (1, None, D[12], D[14]), (2, None, D[3], D[4])]


def test_no_versions(spark):
    nothing = timeline.periods(spark.createDataFrame([], VERSIONS), "id")
    assert timeline.attach(nothing, timeline.periods(spark.createDataFrame([], NAMES), "ref"), "ref").count() == 0
