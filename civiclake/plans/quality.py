"""Data-quality reports over the bronze notification rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclake import vocabulary as V
from civiclake.functions.parse import parse_date_strict, parse_int_lenient
from civiclake.operators.repeats import possible_repeats


def parse_notification_dates(notices: DataFrame) -> DataFrame:
    """Every distinct notification date text with its strict dd/MM/yyyy parse (NULL if unreadable)."""
    d = notices.select("dt_notific").where(F.col("dt_notific").isNotNull()).distinct()
    return d.withColumn("data_notificacao", parse_date_strict(F.col("dt_notific")))


def parse_ages(notices: DataFrame) -> DataFrame:
    """Every distinct age text with its lenient integer parse (NULL for junk)."""
    d = notices.select("nu_idade_n").where(F.col("nu_idade_n").isNotNull()).distinct()
    return d.withColumn("idade", parse_int_lenient(F.col("nu_idade_n")))


def duplicate_notification_rows(notices: DataFrame) -> DataFrame:
    """Records (all 16 data fields equal, NULL equal to NULL) that occur two or more times.

    Only rows that may be repeats are moved to be compared.
    """
    g = possible_repeats(notices, V.NOTICE_FIELDS).groupBy(*V.NOTICE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("src_file").alias("files"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return g.where(F.col("copies") >= 2)


def file_overlap_report(notices: DataFrame) -> DataFrame:
    """Pairs of source files sharing records, with the number of distinct shared records.

    Records are first grouped into their (sorted) set of files and counted per set; only
    then are the file pairs of each distinct set expanded. So a record repeated across many
    files costs one set, and pair expansion grows with the number of distinct file sets,
    never with the number of rows. Rows whose record surely occurs once aren't moved at all.
    """
    record = F.struct(*V.NOTICE_FIELDS)
    per_record = (
        possible_repeats(notices, V.NOTICE_FIELDS).select(record.alias("r"), "src_file")
        .groupBy("r")
        .agg(F.array_sort(F.collect_set("src_file")).alias("files"))
        .where(F.size("files") >= 2)
    )
    per_set = per_record.groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("files") - 1),
                    lambda i: F.transform(
                        F.sequence(i + 1, F.size("files")),
                        lambda j: F.struct(
                            F.element_at("files", i).alias("file_a"), F.element_at("files", j).alias("file_b")
                        ),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.file_a").alias("file_a"), F.col("p.file_b").alias("file_b")).agg(
        F.sum("n").cast("long").alias("shared_records")
    )


def lower_median_by_group(values: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact lower median of an integer column per group, computed from a value histogram.

    The histogram (group, value, count) is aggregated map-side, and the running count over
    each group's distinct values locates the median; no group's raw rows are ever sorted
    or gathered in one task.
    """
    hist = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(total))
    target = F.floor((F.col("_tot") + 1) / 2)
    return hist.where(F.col("_cum") >= target).groupBy(*keys).agg(F.min(value).cast("int").alias(out))


def late_notification_report(notices: DataFrame) -> DataFrame:
    """Reporting delay per notification year and delay bucket: rows and lower-median lag in days."""
    d = parse_date_strict(F.col("dt_notific"))
    rows = notices.select(d.alias("d"), F.to_date("loaded_at").alias("l")).where(F.col("d").isNotNull())
    rows = rows.select(F.year("d").alias("notification_year"), F.datediff("l", "d").alias("lag_days"))
    bucket = (
        F.when(F.col("lag_days") < 0, "<0")
        .when(F.col("lag_days") <= 30, "0-30")
        .when(F.col("lag_days") <= 365, "31-365")
        .when(F.col("lag_days") <= 1095, "366-1095")
        .otherwise("1096+")
    )
    rows = rows.withColumn("lag_bucket", bucket)
    keys = ["notification_year", "lag_bucket"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    med = lower_median_by_group(rows, keys, "lag_days", "median_lag_days")
    return counts.join(med, keys)


def record_key() -> F.Column:
    """Canonical text of the 16 data fields; NULL and the text 'null' stay distinct."""
    return F.to_json(F.array(*[F.col(c) for c in V.NOTICE_FIELDS]))


def approx_distinct_records(notices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per notification year: exact rows and a HyperLogLog++ estimate of distinct records."""
    d = parse_date_strict(F.col("dt_notific"))
    rows = notices.select(F.year(d).alias("year"), record_key().alias("rec")).where(F.col("year").isNotNull())
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("rec", rsd).alias("approx_distinct")
    )


def approx_age_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year of silver: rows and approximate age quartiles and 90th percentile."""
    rows = silver.select(F.year("data_notificacao").alias("year"), "idade")
    q = F.percentile_approx("idade", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = rows.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select(
        "year", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])]
    )
