"""Laws that tie the silver, quarantine and report queries together on the given tables."""

import os

from pyspark.sql import functions as F

from civiclake.plans import catalog


def test_silver_and_rejects_account_for_every_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    notices = spark.read.parquet(os.path.join(base, "notices.parquet")).count()
    silver = catalog.build_silver_notifications(spark, base).count()
    rejected = catalog.quarantine_rejected_notifications(spark, base).count()
    assert silver + rejected == notices
    report = catalog.notification_validation_report(spark, base)
    reasons = ["no_city", "unknown_flag", "bad_date", "bad_age", "no_match", "no_population"]
    bad = report.where(F.col("total_rows") != F.col("kept_rows") + sum(F.col(r) for r in reasons))
    assert bad.count() == 0
    totals = report.agg(F.sum("total_rows"), F.sum("kept_rows")).first()
    assert (totals[0], totals[1]) == (notices, silver)
    attached = catalog.attach_city_population(spark, base).count()
    assert attached == notices
    gold = catalog.build_gold_notifications(spark, base).count()
    assert gold == silver


def test_rollup_levels_and_pivot_totals_agree(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    gold = catalog.build_gold_notifications(spark, base).count()
    rollup = catalog.notifications_rollup(spark, base)
    per_level = {r.level: r.n for r in rollup.groupBy("level").agg(F.sum("notifications").alias("n")).collect()}
    assert per_level == {0: gold, 1: gold, 2: gold, 3: gold}
    pivot = catalog.age_band_pivot_by_city(spark, base).agg(F.sum("total")).first()[0]
    assert pivot == gold
