"""How many notifications are still to arrive, judged by how late earlier ones came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.parse import parse_date_strict


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def estimate_unreported(notices: DataFrame) -> DataFrame:
    """(month, reported, expected, completeness) for every month of notification.

    The chain-ladder method: growth(d) is how much the months old enough to tell grew, all in all, from
    a delay of d - 1 months to one of d. A month is expected to grow likewise at every delay that it
    hasn't reached. Rows are counted by month and delay first; all that follows works on months.
    """
    rows = notices.select(parse_date_strict(F.col("dt_notific")).alias("day"), "loaded_at").where("day is not null")
    counts = rows.groupBy(_month_number("day").alias("number"), _month_number("loaded_at").alias("loaded")).agg(F.count("*").alias("n"))
    newest = F.max(F.max("loaded")).over(Window.partitionBy())  # over one row for each month
    late = F.greatest(F.col("loaded") - F.col("number"), F.lit(0))
    months = counts.groupBy("number").agg(F.sum("n").alias("reported"), F.collect_list(F.struct(late.alias("delay"), "n")).alias("arrivals"), newest.alias("newest"))
    months = months.withColumn("age", F.greatest(F.col("newest") - F.col("number"), F.lit(0)))

    arrived = months.select("number", F.inline("arrivals")).groupBy("number", "delay").agg(F.sum("n").alias("n"))
    every = months.select("number", F.explode(F.sequence(F.lit(0), "age")).alias("delay")).join(arrived, ["number", "delay"], "left")
    by_delay = Window.partitionBy("number").orderBy("delay")
    every = every.withColumn("so_far", F.coalesce(F.sum("n").over(by_delay), F.lit(0)))
    every = every.withColumn("before", F.lag("so_far").over(by_delay))
    growth = every.groupBy("delay").agg(F.coalesce(F.try_divide(F.sum("so_far"), F.sum("before")), F.lit(1.0)).alias("growth"))
    later = Window.orderBy(F.desc("delay")).rowsBetween(Window.unboundedPreceding, -1)  # over one row for each delay
    ahead = growth.select(F.col("delay").alias("age"), F.coalesce(F.product("growth").over(later), F.lit(1.0)).alias("ahead"))

    expected = F.col("reported") * F.col("ahead")
    month = F.make_date(F.expr("(number - 1) div 12").cast("int"), (F.col("number") - 1) % 12 + 1, F.lit(1))
    return months.join(ahead, "age").select(month.alias("month"), "reported", expected.alias("expected"), (F.col("reported") / expected).alias("completeness"))
