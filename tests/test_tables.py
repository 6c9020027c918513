"""Catalog tables are replaced as a whole or not at all."""

import pytest
from pyspark.sql import functions as F

from civiclake.sources.tables import replace_table, table_or_empty


def test_a_failed_write_leaves_the_old_table(spark):
    assert table_or_empty(spark, "first_run", "id bigint").count() == 0
    replace_table(spark.range(5), "first_run")
    before = spark.table("first_run")
    broken = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stopped halfway"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        replace_table(broken, "first_run")
    assert table_or_empty(spark, "first_run", "id bigint").count() == 5
    assert replace_table(spark.range(7), "first_run").count() == spark.table("first_run").count() == 7
    assert before.count() == 5  # a reader of the old table can finish


def test_other_columns_and_no_rows(spark):
    replace_table(spark.range(3), "changing")
    replace_table(spark.range(0).selectExpr("cast(id as string) name", "current_date() day"), "changing")
    assert spark.table("changing").dtypes == [("name", "string"), ("day", "date")] and spark.table("changing").count() == 0


def test_managed_tables_are_not_touched(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS others LOCATION '{scratch}/others'")
    spark.range(2).write.saveAsTable("others.made_elsewhere")
    with pytest.raises(ValueError):
        replace_table(spark.range(1), "others.made_elsewhere")
    assert spark.table("others.made_elsewhere").count() == 2
