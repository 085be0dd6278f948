"""Reports on persons rather than accounts.

Accounts mostly hold a single order, so who comes back only shows once all
accounts of a person count together.  Lines are reduced to one row per order
before they meet the account mapping, and then to one row per person whose
list of purchase days is bounded by the calendar, so neither a person with very
many lines nor a busy month gathers rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import session
from martlake.functions import columns as C
from martlake.operators.keys import dense_keys
from martlake.plans.lines import dated_lines
from martlake.plans.scorecards import payment_reconciliation
from martlake.plans.star import Star
from martlake.sources import sinks

D38_2 = T.DecimalType(38, 2)
PERSON = "customer_unique_id"


def person_orders(star: Star) -> DataFrame:
    """Dated orders with the person behind them: person, order_id, full_date, revenue."""
    orders = dated_lines(star).groupBy("customer_sk", "order_id", "full_date").agg(
        F.sum("net_sales").cast(D38_2).alias("revenue")
    )
    accounts = star["dim_customer"].select("customer_sk", "customer_id")
    persons = accounts.join(star.raw["customers"].select("customer_id", PERSON), "customer_id")
    return orders.join(persons.select("customer_sk", PERSON), "customer_sk").drop("customer_sk")


def _purchase_days(star: Star) -> DataFrame:
    """One row per person: ``days``, their purchase days in order, each with its number of orders."""
    daily = person_orders(star).groupBy(PERSON, "full_date").agg(F.count(F.lit(1)).alias("orders"))
    return daily.groupBy(PERSON).agg(F.array_sort(F.collect_list(F.struct("full_date", "orders"))).alias("days"))


def _month(day: Column) -> Column:
    """Months since year 0, so that differences are whole months."""
    return F.year(day) * 12 + F.month(day) - 1


def _year_and_month(month: str, year_name: str, month_name: str) -> list[Column]:
    return [
        F.floor(F.col(month) / 12).cast("int").alias(year_name),
        (F.col(month) % 12 + 1).cast("int").alias(month_name),
    ]


def person_retention(star: Star) -> DataFrame:
    """Per month: persons buying on their very first day (new) and on a later day (returning)."""
    days = _purchase_days(star)
    later = F.slice("days", F.lit(2), F.size("days"))
    later_months = F.array_distinct(F.transform(later, lambda d: _month(d["full_date"])))
    new = days.select(_month(F.col("days")[0]["full_date"]).alias("m"), F.lit(1).alias("new"), F.lit(0).alias("returning"))
    returning = days.select(F.explode(later_months).alias("m"), F.lit(0).alias("new"), F.lit(1).alias("returning"))
    return (
        new.unionByName(returning)
        .groupBy("m")
        .agg(F.sum("new").alias("new_persons"), F.sum("returning").alias("returning_persons"))
        .select(*_year_and_month("m", "year", "month"), "new_persons", "returning_persons")
    )


def person_cohorts(star: Star) -> DataFrame:
    """Persons of each first-purchase month who buy again a given number of months later."""
    months = _purchase_days(star).select(
        F.array_distinct(F.transform("days", lambda d: _month(d["full_date"]))).alias("months")
    )
    active = months.select(F.col("months")[0].alias("cohort"), F.explode("months").alias("m"))
    return (
        active.groupBy("cohort", (F.col("m") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("retained_persons"))
        .select(*_year_and_month("cohort", "cohort_year", "cohort_month"), "months_since", "retained_persons")
    )


def repeat_rate_by_cohort(star: Star, within_days: int = 90) -> DataFrame:
    """Share of each first-purchase month's persons with a second order within ``within_days`` days."""
    first = F.col("days")[0]["full_date"]
    early = F.filter("days", lambda d: d["full_date"] <= F.date_add(first, within_days))
    orders = F.aggregate(early, F.lit(0).cast("long"), lambda total, d: total + d["orders"])
    persons = _purchase_days(star).select(_month(first).alias("cohort"), (orders > 1).alias("repeats"))
    counted = persons.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("repeats").alias("repeat_persons")
    )
    return counted.select(
        *_year_and_month("cohort", "cohort_year", "cohort_month"),
        "persons",
        "repeat_persons",
        C.safe_divide(F.col("repeat_persons"), F.col("persons")).alias("repeat_rate"),
    )


def acquisition_cost(star: Star) -> DataFrame:
    """Marketing money spent in each month for each person who bought for the first time in it.

    A campaign spends its daily amount from its start up to the day before its
    end; its days are shared out over the months they fall in.
    """
    campaigns = star.raw["marketing_campaigns"].distinct().where(F.col("end_date") > F.col("start_date"))
    first_day = F.trunc("start_date", "month")
    months = campaigns.select(
        "start_date",
        "end_date",
        "daily_spend",
        F.explode(F.sequence(first_day, F.date_sub("end_date", 1), F.expr("interval 1 month"))).alias("month_start"),
    )
    next_month = F.add_months("month_start", 1)
    days = F.datediff(F.least("end_date", next_month), F.greatest("start_date", "month_start"))
    spend = months.groupBy(F.year("month_start").alias("year"), F.month("month_start").alias("month")).agg(
        F.sum(F.col("daily_spend") * days).cast(D38_2).alias("spend")
    )
    persons = person_retention(star).select("year", "month", "new_persons").where(F.col("new_persons") > 0)
    both = spend.join(persons, ["year", "month"], "full_outer").select(
        "year",
        "month",
        F.coalesce("spend", F.lit(0)).cast(D38_2).alias("spend"),
        F.coalesce("new_persons", F.lit(0)).cast("long").alias("new_persons"),
    )
    return both.withColumn("acquisition_cost", C.safe_divide(F.col("spend"), F.col("new_persons")))


def _fifth(persons: DataFrame, value: str, total: int) -> Column:
    """Score 1 to 5: one more than the whole fifths of all persons that have a strictly lower value.

    At least t persons lie below a value just when the t-th smallest value does,
    so four values of the sorted column, found by position, decide every score.
    """
    if total == 0:
        return F.lit(1)
    ranked = dense_keys(persons.select(value, PERSON), "position", [value, PERSON])
    positions = [-(-total * k // 5) for k in (1, 2, 3, 4)]
    found = {r["position"]: r[value] for r in ranked.where(F.col("position").isin(positions)).collect()}
    score = F.lit(1)
    for position in positions:
        score = score + (F.col(value) > F.lit(found[position])).cast("int")
    return score


def customer_rfm(star: Star) -> DataFrame:
    """Every person's last purchase, orders and revenue, each scored from 1 (worst) to 5 (best)."""
    session.checkpoint_dir(star.spark)
    persons = (
        person_orders(star)
        .groupBy(PERSON)
        .agg(
            F.max("full_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").cast(D38_2).alias("revenue"),
        )
        .checkpoint()
    )
    total = persons.count()
    return persons.select(
        "*",
        _fifth(persons, "last_purchase", total).alias("recency_score"),
        _fifth(persons, "orders", total).alias("frequency_score"),
        _fifth(persons, "revenue", total).alias("revenue_score"),
    )


def active_buyers(star: Star, windows: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """Exact number of persons who bought within so many days up to each day.

    A purchase makes a person active from its day until the window ends or the
    next purchase takes over, so each person adds one and takes one away at
    known days, and nobody is counted twice however often they buy.
    """
    bought = person_orders(star).select(PERSON, "full_date").distinct()
    following = F.lead("full_date").over(Window.partitionBy(PERSON).orderBy("full_date"))
    spans = bought.withColumn("next", following)
    steps = F.array(
        *[
            F.struct(day.alias("day"), *[F.lit(delta if w == other else 0).alias(f"buyers_{other}") for other in windows])
            for w in windows
            for day, delta in ((F.col("full_date"), 1), (F.least(F.date_add("full_date", w), F.col("next")), -1))
        ]
    )
    names = [f"buyers_{w}" for w in windows]
    changes = spans.select(F.inline(steps)).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    ends = bought.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    days = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("full_date"))
    # One row per day: bounded by the calendar.
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, F.col("full_date") == F.col("day"), "left").select(
        "full_date", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    )


def person_records(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per person: their accounts, and all their orders by time with cost, payment and lowest review score."""
    accounts = raw["customers"].select("customer_id", PERSON)
    money = payment_reconciliation(raw["shop_orders"], raw["order_items"], raw["order_payments"])
    scores = raw["order_reviews"].groupBy("order_id").agg(F.min("review_score").alias("lowest_score"))
    order = ["order_id", "order_status", "purchased_at", "line_count", "charged", "paid", "lowest_score"]
    orders = (
        raw["shop_orders"]
        .select("order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("purchased_at"))
        .join(money.select("order_id", "line_count", "charged", "paid"), "order_id")
        .join(scores, "order_id", "left")
        .join(accounts, "customer_id")
        .groupBy(PERSON)
        .agg(F.collect_list(F.struct(F.col("purchased_at").isNull().alias("undated"), F.col("purchased_at").alias("at"), *order)).alias("orders"))
        .select(F.col(PERSON).alias("buyer"), F.transform(F.array_sort("orders"), lambda o: F.struct(*[o[c].alias(c) for c in order])).alias("orders"))
    )
    people = accounts.groupBy(PERSON).agg(F.array_sort(F.collect_list("customer_id")).alias("accounts"))
    none = F.array().cast(orders.schema["orders"].dataType)
    return people.join(orders, F.col(PERSON).eqNullSafe(F.col("buyer")), "left").select(
        PERSON, "accounts", F.coalesce("orders", none).alias("orders")
    )


def write_person_records(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Publish the records in the order of their ids, so that looking up one person opens one file and one part of it."""
    records = person_records(raw)
    path = sinks.publish(records.repartitionByRange(PERSON).sortWithinPartitions(PERSON), target, row_group_bytes=8 << 20)
    return records.sparkSession.read.parquet(path)
