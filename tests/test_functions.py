"""Column expressions and report operators on edge rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from martlake.functions import columns as C
from martlake.operators.reporting import keep_members, slice_range, slice_values, top_members, with_total


def test_elapsed_days_round_down_and_null(spark):
    base = dt.datetime(2024, 2, 28, 12, 0, 0)
    rows = [
        (base, base + dt.timedelta(hours=23)),  # under a day: 0
        (base, base - dt.timedelta(hours=1)),  # an hour before: -1
        (base, base + dt.timedelta(days=2, microseconds=1)),  # just over two days: 2
        (base, None),
        (None, base),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(C.elapsed_days("a", "b")).collect()]
    assert got == [0, -1, 2, None, None]


def test_late_flag_is_never_null(spark):
    df = spark.createDataFrame([(5, 3), (3, 3), (None, 3), (4, None)], "a int, e int")
    assert [r[0] for r in df.select(C.late_flag("a", "e")).collect()] == [True, False, False, False]


def test_shift_years_keeps_time_and_handles_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 2, 29, 13, 5, 1, 123456),), (dt.datetime(2017, 2, 28, 0, 0),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(C.shift_years("t")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 13, 5, 1, 123456), dt.datetime(2025, 2, 28, 0, 0)]
    one = spark.createDataFrame([(dt.datetime(2016, 2, 29, 8, 0),)], "t timestamp_ntz").select(C.shift_years("t", 1)).first()[0]
    assert one == dt.datetime(2017, 2, 28, 8, 0)


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(C.date_key("d")).collect()] == [20240309, -1]


def test_age_bands_at_their_edges(spark):
    ages = [17, 18, 25, 26, 35, 36, 45, 46, 55, 56, 75, 76, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    age = C.clamp_age("age")
    got = [(r[0], r[1]) for r in df.select(age, C.age_group(age)).collect()]
    assert got == [
        (18, "18-25"), (18, "18-25"), (25, "18-25"), (26, "26-35"), (35, "26-35"), (36, "36-45"), (45, "36-45"),
        (46, "46-55"), (55, "46-55"), (56, "55+"), (75, "55+"), (75, "55+"), (None, None),
    ]


def test_stock_status_rules(spark):
    df = spark.createDataFrame([(0, 5), (9, 5), (10, 5), (49, 5), (50, 5), (None, 5), (5, 5)], "c int, r int")
    below_50 = [r[0] for r in df.select(C.stock_status("c", 50, False, "Low Stock")).collect()]
    assert below_50 == ["Out of Stock", "Low Stock", "Low Stock", "Low Stock", "Healthy", "Healthy", "Low Stock"]
    below_10 = [r[0] for r in df.select(C.stock_status("c", 10, False, "Low Stock")).collect()]
    assert below_10 == ["Out of Stock", "Low Stock", "Healthy", "Healthy", "Healthy", "Healthy", "Low Stock"]
    reorder = [r[0] for r in df.select(C.stock_status("c", F.col("r"), True, "Reorder")).collect()]
    assert reorder == ["Out of Stock", "Healthy", "Healthy", "Healthy", "Healthy", "Healthy", "Reorder"]


def test_distinct_with_null_counts_null_once(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert df.agg(C.distinct_with_null("k")).first()[0] == 3


def test_top_members_keep_ties_and_null_member(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 9), ("c", 9), (None, 8), ("e", 1)], "m string, v int")
    got = sorted((r["m"] or "") for r in top_members(totals, "m", "v", 2).collect())
    assert got == ["a", "b", "c"]
    got3 = {r["m"] for r in top_members(totals, "m", "v", 4).collect()}
    assert None in got3
    lines = spark.createDataFrame([("a", 1), (None, 2), ("e", 3)], "m string, x int")
    kept = keep_members(lines, top_members(totals, "m", "v", 4).select("m"), "m")
    assert sorted(r["x"] for r in kept.collect()) == [1, 2]


def test_total_row_is_recomputed(spark):
    lines = spark.createDataFrame([("x", "o1"), ("y", "o1"), ("y", "o2"), (None, "o3")], "g string, order_id string")
    rows = {(r["g"], r["is_total"]): r["orders"] for r in with_total(lines, ["g"], [F.count_distinct("order_id").alias("orders")]).collect()}
    # o1 spans two groups but counts once in the total; the null group stays a group of its own.
    assert rows == {("x", False): 1, ("y", False): 2, (None, False): 1, (None, True): 3}


def test_slicers(spark):
    df = spark.createDataFrame([("Delhi", 2024), ("delhi", 2025), (None, 2026), ("Delhi ", 2022)], "city string, year int")
    assert [r["year"] for r in slice_values(df, "city", ["Delhi"]).collect()] == [2024]  # exact text, null never matches
    assert sorted(r["year"] for r in slice_range(df, "year", hi=2025, hi_inclusive=True).collect()) == [2022, 2024, 2025]
    assert sorted(r["year"] for r in slice_range(df, "year", 2024, 2026).collect()) == [2024, 2025]
    assert df.count() == slice_range(df, "year").count()


def test_ratios_keep_double_precision(spark):
    df = spark.sql("SELECT CAST(20117.98 AS DECIMAL(38,2)) n, CAST(100000.00 AS DECIMAL(38,2)) d")
    assert df.select(C.safe_divide(F.col("n"), F.col("d"))).first()[0] == 20117.98 / 100000


def test_total_row_without_any_line(spark):
    lines = spark.createDataFrame([("a", 1)], "g string, n int")
    measures = [F.count("*").alias("lines"), F.sum("n").alias("total")]
    assert [tuple(r) for r in with_total(lines.where("n > 5"), ["g"], measures).collect()] == [(None, True, 0, None)]
    assert sorted(map(tuple, with_total(lines, ["g"], measures).collect()), key=str) == [("a", False, 1, 1), (None, True, 1, 1)]


def test_no_opening_stock_without_closing_stock(spark):
    from martlake.plans.erp import rollforward_columns

    df = spark.createDataFrame([(None, 1, 1, 1), (5, 1, 0, 9), (5, 1, 0, 2)], "c int, s int, d int, r int")
    got = df.select(*rollforward_columns(*(F.col(c) for c in "csdr"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (0, 6), (4, 2)]
