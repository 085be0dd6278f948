"""Operators on rows the tests build: dense keys, first-row selection, medians, prior-year dates."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from martlake.operators.keys import dense_keys, keep_first, rows_with_keys
from martlake.operators.timeintel import prior_year_dates
from martlake.plans.dimensions import dim_date
from martlake.plans.erp import exact_median, order_main_payment

from .compare import same_rows


def test_dense_keys_are_dense_ordered_and_partition_independent(spark):
    rng = random.Random(7)
    ids = [f"{rng.getrandbits(64):016x}" for _ in range(3000)] + ["", "A", "a", "Z", "é", "0"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    expected = {k: n for n, k in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")), start=1)}
    for parts in (1, 7, 31):
        got = {r["id"]: r["sk"] for r in dense_keys(df.repartition(parts), "sk", ["id"]).collect()}
        assert got == expected


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert dense_keys(df, "sk", ["id"]).count() == 0


def test_keep_first_takes_the_earliest_row_per_key(spark):
    rows = [("z1", 3, "late"), ("z1", 1, "first"), ("z1", 2, "mid"), ("z2", 5, "only"), ("z3", 9, None)]
    df = spark.createDataFrame(rows, "zip string, pos int, city string")
    got = {r["zip"]: r["city"] for r in keep_first(df, ["zip"], ["pos"], ["city"]).collect()}
    assert got == {"z1": "first", "z2": "only", "z3": None}


def test_exact_median_matches_python(spark):
    rng = random.Random(3)
    rows = []
    for p in range(40):
        n = rng.randint(1, 30)
        rows += [(f"p{p}", Decimal(rng.randint(0, 500)) / 4) for _ in range(n)]
    rows += [("hot", Decimal("1.00"))] * 500 + [("hot", Decimal("2.00"))] * 501
    df = spark.createDataFrame(rows, "product_id string, price decimal(15,2)")
    got = {r["product_id"]: (r["median"], r["n"]) for r in exact_median(df, "product_id", "price").collect()}
    by = {}
    for k, v in rows:
        by.setdefault(k, []).append(v)
    for k, vals in by.items():
        assert got[k][1] == len(vals)
        assert got[k][0] == Decimal(median(vals)).quantize(Decimal("0.001"))


def test_main_payment_picks_largest_then_lowest_sequence(spark):
    rows = [
        ("o1", 1, "voucher", 1, Decimal("10.00")),
        ("o1", 2, "credit_card", 3, Decimal("50.00")),
        ("o1", 3, "boleto", 1, Decimal("50.00")),
        ("o1", 3, "boleto", 1, Decimal("50.00")),  # delivered twice
        ("o2", 1, "not_defined", 0, Decimal("0.00")),
    ]
    df = spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(15,2)")
    got = {r["order_id"]: r for r in order_main_payment(df).collect()}
    assert (got["o1"]["payment_type"], got["o1"]["payment_sequential"], got["o1"]["payment_count"]) == ("credit_card", 2, 3)
    assert got["o2"]["payment_type"] == "not_defined"


def test_prior_year_dates_add_leap_day(spark):
    cal = dim_date(spark)
    feb_2025 = cal.where((F.col("year") == 2025) & (F.col("month") == 2)).select("full_date", F.lit(1).alias("g"))
    got = {r["prior_date"] for r in prior_year_dates(feb_2025, cal, ["g"]).collect()}
    assert got == {dt.date(2024, 2, d) for d in range(1, 30)}
    # A leap February maps 28 and 29 onto one day; nothing before the calendar survives.
    feb_2022 = cal.where((F.col("year") == 2022) & (F.col("month") == 2)).select("full_date", F.lit(1).alias("g"))
    assert prior_year_dates(feb_2022, cal, ["g"]).count() == 0
    feb_2028 = cal.where((F.col("year") == 2028) & (F.col("month") == 2)).select("full_date", F.lit(1).alias("g"))
    got = sorted(r["prior_date"] for r in prior_year_dates(feb_2028, cal, ["g"]).collect())
    assert got == [dt.date(2027, 2, d) for d in range(1, 29)]


def test_calendar_shape(spark):
    cal = dim_date(spark)
    assert cal.count() == 3287
    first = cal.orderBy("full_date").first()
    assert (first["date_sk"], first["day_of_week"], first["is_weekend"]) == (20220101, 5, True)


def test_dense_keys_of_few_rows_lie_in_few_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "60")
    try:
        keyed = dense_keys(spark.range(1000).withColumn("text", F.col("id").cast("string")), "sk", ["text"])
        assert keyed.rdd.getNumPartitions() <= 16
        assert sorted(r["sk"] for r in keyed.select("sk").collect()) == list(range(1, 1001))
    finally:
        spark.conf.set(key, before)


def test_main_payments_are_shuffled_once(spark):
    schema = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)"
    paid = [("a", 1, "card", 1, Decimal(5)), ("a", 1, "card", 1, Decimal(5)), ("a", 2, "voucher", 1, Decimal(7)), (None, 1, "card", 1, Decimal(1))]
    main = order_main_payment(spark.createDataFrame(paid, schema))
    assert main._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r["order_id"], r["payment_type"], r["payment_count"]) for r in main.collect()} == {("a", "voucher", 2), (None, "card", 1)}


def test_rows_with_keys_are_exactly_those_of_a_semi_join(spark):
    rows = spark.range(20_000).selectExpr("if(id % 100 = 0, null, md5(string(id div 2))) AS k", "id % 7 AS v")
    keys = spark.range(0, 30_000, 9).selectExpr("if(id = 9, null, md5(string(id))) AS k")
    found = rows_with_keys(rows, keys.union(keys), "k")
    same_rows(found, rows.join(keys, "k", "left_semi").select("k", "v"))
    assert found.columns == ["k", "v"] and found.count() > 2000
    assert rows_with_keys(rows, keys.limit(0), "k").isEmpty()
