"""Salary reports over ``payroll`` lines (name, id, salary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.sources.tables import read_table


def mean_of(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Global mean of the non-null values: one row always, NaN (not null)
    when there is nothing to average.  Sum and count are combined per
    partition before the single final merge."""
    return df.agg(F.coalesce(F.avg(F.col(column).cast("double")), F.lit(float("nan"))).alias(alias))


def totals_by_employee(payroll: DataFrame) -> DataFrame:
    """Sum of salary per (id, name) exactly as written; null when a pair has
    only null salaries."""
    return payroll.groupBy("id", "name").agg(F.sum("salary").alias("total_salary"))


def salary_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary over all payroll lines, NaN when there is none."""
    return mean_of(read_table(spark, base_dir, "payroll"), "salary", "mean_salary")


def salary_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total salary per (id, name) as written."""
    return totals_by_employee(read_table(spark, base_dir, "payroll"))


SALARY_MEAN_SQL = """
SELECT coalesce(avg(salary::DOUBLE), 'NaN'::DOUBLE) AS mean_salary FROM payroll
"""

SALARY_TOTALS_SQL = """
SELECT id, name, sum(salary)::BIGINT AS total_salary FROM payroll GROUP BY id, name
"""
