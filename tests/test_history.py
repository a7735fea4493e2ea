"""The history of nightly extracts, over small tables with every kind of change."""

from __future__ import annotations

import pytest

from freightbook.plans.history import as_of, load_night, read_history

SCHEMA = "id int, status string, note string"
NIGHTS = {
    1: [(1, "a", None), (2, "a", "x"), (3, "a", "x"), (4, "a", "x")],
    2: [(1, "a", None), (2, "b", "x"), (4, "a", None), (5, "a", "")],
    4: [(1, "a", None), (2, "b", "x"), (3, "a", "x"), (4, "a", None), (5, "a", None)],
}
VERSIONS = [
    (1, "a", None, 1, None), (2, "a", "x", 1, 1), (2, "b", "x", 2, None), (3, "a", "x", 1, 1), (3, "a", "x", 4, None),
    (4, "a", "x", 1, 1), (4, "a", None, 2, None), (5, "a", "", 2, 2), (5, "a", None, 4, None),
]


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_and_nights(spark, tmp_path):
    root = str(tmp_path)
    for night, extract in NIGHTS.items():
        for _ in range(2):  # loading a night again changes nothing
            load_night(spark, root, night, spark.createDataFrame(extract, SCHEMA))
    history = read_history(spark, root)
    assert rows(history.select("id", "status", "note", "first_night", "last_night")) == sorted(VERSIONS, key=str)
    for night, extract in NIGHTS.items():
        assert rows(as_of(history, night)) == sorted(extract, key=str)
    with pytest.raises(ValueError):
        load_night(spark, root, 3, spark.createDataFrame(NIGHTS[1], SCHEMA))


def test_a_load_that_stopped_midway_ends_no_version(spark, tmp_path):
    root = str(tmp_path)
    for night in (1, 2):
        load_night(spark, root, night, spark.createDataFrame(NIGHTS[night], SCHEMA))
    before = rows(read_history(spark, root))
    # versions that ended were written, but the night itself was not
    spark.createDataFrame([(1, "a", None, 1)], f"{SCHEMA}, first_night int").write.parquet(f"{root}/closed/last_night=2")
    assert rows(read_history(spark, root)) == before
    load_night(spark, root, 4, spark.createDataFrame(NIGHTS[4], SCHEMA))
    assert len(rows(read_history(spark, root))) == len(VERSIONS)
