from datetime import datetime

from foldwise.operators.profiling import distribution_shift
from foldwise.plans.manifest import latest_records, passengers
from foldwise.plans.records import as_of, manifest_history, record_history, with_group_totals

NAN = float("nan")


def _day(n):
    return datetime(2024, 1, n)


def test_history_of_made_up_records(spark):
    rows = [(1, _day(1), 5.0, "S"), (1, _day(1), 5.0, "S"), (1, _day(3), NAN, "S"), (1, _day(3), 7.0, "Q"), (1, _day(5), NAN, None),
            (1, _day(9), NAN, None), (2, _day(2), None, "s")]
    table = spark.createDataFrame(rows, "passenger_id long, recorded_at timestamp, fare double, embarked string")
    history = record_history(table)
    found = [(r.passenger_id, r.recorded_at.day, r.embarked, r.valid_to and r.valid_to.day, r.changed) for r in history.orderBy("passenger_id", "recorded_at").collect()]
    assert found == [(1, 1, "S", 3, []), (1, 3, "S", 5, ["fare"]), (1, 5, None, 9, ["embarked"]), (1, 9, None, None, []), (2, 2, "s", None, [])]
    assert sorted((r.passenger_id, r.recorded_at.day) for r in as_of(history, _day(4)).collect()) == [(1, 3), (2, 2)]
    assert as_of(history, _day(1)).count() == 1


def test_current_versions_are_the_latest_records(spark, sf0001):
    history = manifest_history(spark, sf0001)
    now = history.where("valid_to IS NULL").drop("valid_to", "changed")
    latest = latest_records(passengers(spark, sf0001))
    assert now.count() == latest.count() and now.exceptAll(latest).count() == 0


def test_group_totals_with_one_large_group(spark):
    rows = spark.createDataFrame([(i, 0 if i % 10 else i) for i in range(20_000)], "id int, k int")
    found = with_group_totals(rows, ["k"], []).groupBy("size").count().collect()
    assert {r["size"]: r["count"] for r in found} == {18_001: 18_001, 1: 1_999}


def test_distance_between_two_samples(spark):
    old, new = (spark.createDataFrame([(v, None) for v in values], "x double, y double") for values in ([1.0, 2.0, 3.0, NAN], [2.0, 3.0, 4.0, 4.0]))
    for a, b in ((old, new), (new, old)):
        found = {r.feature: r for r in distribution_shift(a, b, ["x", "y"]).collect()}
        assert abs(found["x"].distance - 0.5) < 1e-12 and found["y"].distance is None and found["y"].mean_train is None
    assert found["x"].missing_new == 0.25 and found["x"].mean_new == 2.0 and found["y"].missing_new == 1.0
