"""All sixteen measures of the model per month and value of any attributes that a user names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.plans.filters import REACH, TABLES, find_field, model_table
from martlake.plans.lines import dated_lines
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)
ATTRIBUTES = ("collection", "supplier", "category", "customer_segment", "loyalty_tier", "city", "state", "payment_type")


def by_attribute(star: Star, rows: DataFrame, attributes: list[str], dealt_by: list[str] | None = None) -> DataFrame:
    """``rows`` once per attribute, as ``attribute`` and its ``value`` in text; rows without one have a null value.

    With ``dealt_by``, rows are shuffled by these columns before they multiply,
    so groups that include these columns are then found where they lie.
    """
    wanted: dict[str, dict[str, str]] = {}
    for name in attributes:
        table, column = find_field(star, name)
        wanted.setdefault(table, {})[name] = column
    for table, columns in wanted.items():
        values = [F.col(column).cast("string").alias(f"value of {name}") for name, column in columns.items()]
        rows = rows.join(model_table(star, table).select(TABLES[table], *values), TABLES[table], "left")
    if dealt_by:
        # A given number, as adaptive execution would merge partitions by their size before the copies.
        rows = rows.repartition(int(star.spark.conf.get("spark.sql.shuffle.partitions")), *dealt_by)
    each = [F.struct(F.lit(name).alias("attribute"), F.col(f"`value of {name}`").alias("value")) for name in attributes]
    kept = [F.col(c) for c in rows.columns if not c.startswith("value of ")]
    return rows.select(*kept, F.inline(F.array(*each)))


def measures_by_attribute(star: Star, attributes: list[str] = ATTRIBUTES) -> DataFrame:
    """The model's measures per attribute, value, year and month, each attribute taken alone.

    Attributes are fields of the model's dimensions but the calendar's.  Lines
    are summed per person first: an order and an account belong to one person,
    so distinct counts add up.  Only the lines themselves are shuffled for that,
    not their copies for each attribute.  Returns know the customer but no other
    attribute; beside other values, all returns of the month count.
    """
    if not attributes or any(find_field(star, name)[0] == "dim_date" for name in attributes):
        raise ValueError("name at least one attribute, none of them of the calendar")
    groups = ["attribute", "value", "year", "month"]
    persons = model_table(star, "persons")
    person = ["year", "month", "customer_unique_id"]
    lines = by_attribute(star, dated_lines(star).join(persons, "customer_sk", "left"), attributes, dealt_by=person)
    # A second distinct count in the aggregation would shuffle every copy, so each account's first line is marked.
    account = Window.partitionBy(*groups, "customer_unique_id", "customer_sk").orderBy("order_id")
    per_person = (
        lines.withColumn("first_of_account", F.row_number().over(account) == 1)
        .groupBy(*groups, "customer_unique_id")
        .agg(
            *[F.sum(c).alias(c) for c in ("gross_sales", "net_sales", "quantity", "profit")],
            F.count_distinct("order_id").alias("orders"),
            F.count_if("first_of_account").alias("accounts"),
        )
    )
    monthly = per_person.groupBy(*groups).agg(
        F.sum("gross_sales").cast(D38_2).alias("gross_revenue"),
        F.sum("net_sales").cast(D38_2).alias("net_revenue"),
        F.sum("orders").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum("profit").cast(D38_2).alias("gross_profit"),
        F.sum("accounts").cast("long").alias("customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"),
    )
    returned = dated_lines(star, "fact_returns")
    reached = [name for name in attributes if TABLES[find_field(star, name)[0]] in REACH["fact_returns"]]
    all_returns = returned.groupBy("year", "month").agg(F.count("*").alias("all_returns"))
    monthly = monthly.join(F.broadcast(all_returns), ["year", "month"], "left")
    if reached:
        own = by_attribute(star, returned, reached).groupBy(*groups).agg(F.count("*").alias("own_returns"))
        own = own.select(*[F.col(g).alias(f"own_{g}") for g in groups], "own_returns")
        monthly = monthly.join(own, [F.col(g).eqNullSafe(F.col(f"own_{g}")) for g in groups], "left")
    else:
        monthly = monthly.withColumn("own_returns", F.lit(0))
    returns = F.when(F.col("attribute").isin(reached), F.col("own_returns")).otherwise(F.col("all_returns"))
    # At most twelve rows a year and one row a month and year meet in these windows.
    so_far = Window.partitionBy("attribute", "value", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    year_before = Window.partitionBy("attribute", "value", "month").orderBy("year").rangeBetween(-1, -1)
    measured = monthly.withColumn("ytd_revenue", F.sum("net_revenue").over(so_far).cast(D38_2)).withColumn(
        "revenue_ly", F.sum("net_revenue").over(year_before).cast(D38_2)
    )
    net, orders, before = F.col("net_revenue"), F.col("total_orders"), F.col("revenue_ly")
    ratio = lambda part, whole, *empty: C.safe_divide(part, whole, *empty).cast("double")
    return measured.select(
        *groups,
        "gross_revenue",
        "net_revenue",
        "total_orders",
        "total_units",
        "gross_profit",
        ratio(net, orders, F.lit(0)).alias("average_order_value"),
        ratio(F.col("gross_profit"), net, F.lit(0)).alias("profit_margin"),
        ratio(net, F.col("total_units")).alias("average_selling_price"),
        "customers",
        ratio(F.coalesce(returns, F.lit(0)), orders).alias("return_rate"),
        "repeat_customers",
        ratio(orders, F.col("customers"), F.lit(0)).alias("purchase_frequency"),
        net.alias("mtd_revenue"),
        "ytd_revenue",
        "revenue_ly",
        ratio(net - before, before).alias("revenue_yoy"),
    )
