"""Attendance reports.

Input ``attendance``: one line per employee and day present
(``emp_id, name, dept_id, dept, day``), as exported: department names may
differ in case or carry spaces and CRs, names may be blank or padded, days
are day-month-year text and some do not parse.  Reports that match a
department compare it exactly as written, so dirty spellings fall out, which
is what the quality reports (rejects, duplicates, daily counts) surface.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.functions.dates import parse_dmy
from paneflow.functions.text import rstrip_ws, strip_ws
from paneflow.operators.grouping import cogroup, duplicate_rows, exclude_listed
from paneflow.plans.sqlparts import WS, dmy, strip
from paneflow.sources.tables import read_table

ATTENDANCE_FIELDS = ["emp_id", "name", "dept_id", "dept", "day"]
REGULAR_LABEL = "Regular employee"


# ---------------------------------------------------------------- transforms

def lines_per_group(att: DataFrame, depts: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Attendance lines per group among lines whose dept is one of ``depts``
    exactly as written; repeated lines count each time."""
    return (
        att.where(F.col("dept").isin(list(depts)))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("days"))
    )


def regular(att: DataFrame, depts: Sequence[str] = ("Accounts", "HR"), threshold: int = 30) -> DataFrame:
    """(dept, name) groups with strictly more than ``threshold`` lines."""
    return (
        lines_per_group(att, depts, ["dept", "name"])
        .where(F.col("days") > threshold)
        .withColumn("label", F.lit(REGULAR_LABEL))
    )


def locations_by_employee(att: DataFrame, contacts: DataFrame) -> DataFrame:
    return cogroup(
        att, contacts, "emp_id",
        "dep_data", ["name", "dept_id", "dept", "day"],
        "loc_data", ["phone", "city"],
    )


def excluding(att: DataFrame, excluded: DataFrame, dept: str = "Accounts", min_len: int = 3, max_len: int = 10) -> DataFrame:
    listed = excluded.select(rstrip_ws("emp_id").alias("emp_id"))
    kept = att.where(
        (F.col("dept") == dept) & F.length("name").between(min_len, max_len)
    )
    return (
        exclude_listed(kept, listed, "emp_id")
        .groupBy("emp_id", "name")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def routes(att: DataFrame, marker: str = "A", cutoff: int = 4) -> DataFrame:
    """Each line's name with its route: ``start_a`` when it begins with
    ``marker``, else ``short`` when at most ``cutoff`` characters, else
    ``long``.  First match wins; every line lands in exactly one route."""
    route = (
        F.when(F.col("name").startswith(marker), "start_a")
        .when(F.length("name") <= cutoff, "short")
        .otherwise("long")
    )
    return att.select(route.alias("route"), "name")


def with_reject_reason(att: DataFrame) -> DataFrame:
    """Each line with the first failing check, or null when it passes."""
    reason = (
        F.when(strip_ws("name") == "", "blank_name")
        .when(F.col("dept_id").isNull(), "bad_dept_id")
        .when(parse_dmy("day").isNull(), "bad_day")
    )
    return att.select(*ATTENDANCE_FIELDS, reason.alias("reason"))


def daily_by_dept(att: DataFrame) -> DataFrame:
    return (
        att.select(
            parse_dmy("day").alias("day"),
            F.upper(strip_ws("dept")).alias("dept"),
            "emp_id",
        )
        .where(F.col("day").isNotNull())
        .groupBy("day", "dept")
        .agg(F.count_distinct("emp_id").alias("present"), F.count(F.lit(1)).alias("lines"))
    )


def summary_by_employee(att: DataFrame) -> DataFrame:
    """Per employee: lines, distinct parsed days, first and last day and the
    number of repeated lines.  Lines are first collapsed to distinct lines
    with their multiplicity (null equal to null), so both totals come from
    one pass."""
    distinct_lines = att.groupBy(*ATTENDANCE_FIELDS).agg(F.count(F.lit(1)).alias("_k"))
    parsed = parse_dmy("day")
    return distinct_lines.groupBy("emp_id").agg(
        F.sum("_k").alias("lines"),
        F.count_distinct(parsed).alias("days_present"),
        F.min(parsed).alias("first_day"),
        F.max(parsed).alias("last_day"),
        (F.sum("_k") - F.count(F.lit(1))).alias("repeated_lines"),
    )


def unmatched(att: DataFrame, contacts: DataFrame) -> DataFrame:
    a = att.select("emp_id").distinct().withColumn("_a", F.lit(True))
    c = contacts.select("emp_id").distinct().withColumn("_c", F.lit(True))
    both = a.join(c, on="emp_id", how="full")
    return both.where(F.col("_a").isNull() | F.col("_c").isNull()).select(
        "emp_id",
        F.when(F.col("_c").isNull(), "attendance_only").otherwise("contacts_only").alias("side"),
    )


# ---------------------------------------------------------------- jobs

def attendance_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts attendance lines per name (people sharing a name merge)."""
    return lines_per_group(read_table(spark, base_dir, "attendance"), ["Accounts"], ["name"])


def attendance_count_by_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts attendance lines per (dept, name)."""
    return lines_per_group(read_table(spark, base_dir, "attendance"), ["Accounts"], ["dept", "name"])


def attendance_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (dept, name) for Accounts and HR in one report.

    One filter and one aggregation rather than a union of two scans."""
    return lines_per_group(read_table(spark, base_dir, "attendance"), ["Accounts", "HR"], ["dept", "name"])


def regular_employees(spark: SparkSession, base_dir: str, threshold: int = 30) -> DataFrame:
    """Accounts and HR names with more than ``threshold`` attendance lines, labelled as regular employees."""
    return regular(read_table(spark, base_dir, "attendance"), threshold=threshold)


def employee_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee id with its attendance lines and its contact lines as sorted lists."""
    return locations_by_employee(
        read_table(spark, base_dir, "attendance"), read_table(spark, base_dir, "staff_contacts")
    )


def attendance_excluding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts lines per (id, name) for names of 3-10 characters, leaving out listed ids."""
    return excluding(read_table(spark, base_dir, "attendance"), read_table(spark, base_dir, "excluded_staff"))


def route_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attendance name with its route: starts with A, short (at most 4 characters) or long."""
    return routes(read_table(spark, base_dir, "attendance"))


def validated_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    """All attendance lines with the reason why they fail validation, null if they pass."""
    return with_reject_reason(read_table(spark, base_dir, "attendance"))


def attendance_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance lines failing validation (blank name, missing department number, bad day), with the reason."""
    return validated_attendance(spark, base_dir).where(F.col("reason").isNotNull())


def daily_attendance_by_dept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees present and lines per day and normalised department."""
    return daily_by_dept(read_table(spark, base_dir, "attendance"))


def employee_attendance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee id: lines, distinct days present, first and last day, repeated lines."""
    return summary_by_employee(read_table(spark, base_dir, "attendance"))


def unmatched_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee ids found only in attendance or only in the contact list."""
    return unmatched(read_table(spark, base_dir, "attendance"), read_table(spark, base_dir, "staff_contacts"))


def duplicate_attendance_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance lines occurring more than once, with their number of copies."""
    return duplicate_rows(read_table(spark, base_dir, "attendance"), ATTENDANCE_FIELDS)


# ---------------------------------------------------------------- checking SQL

ATTENDANCE_COUNT_SQL = """
SELECT name, count(*) AS days FROM attendance WHERE dept = 'Accounts' GROUP BY name
"""

ATTENDANCE_COUNT_BY_DEPT_SQL = """
SELECT dept, name, count(*) AS days FROM attendance WHERE dept = 'Accounts' GROUP BY dept, name
"""

ATTENDANCE_DEPARTMENTS_SQL = """
SELECT dept, name, count(*) AS days FROM attendance WHERE dept IN ('Accounts', 'HR') GROUP BY dept, name
"""

REGULAR_EMPLOYEES_SQL = """
SELECT dept, name, count(*) AS days, 'Regular employee' AS label
FROM attendance WHERE dept IN ('Accounts', 'HR') GROUP BY dept, name HAVING count(*) > 30
"""

EMPLOYEE_LOCATIONS_SQL = """
WITH d AS (
  SELECT emp_id, list({'name': name, 'dept_id': dept_id, 'dept': dept, 'day': day}
         ORDER BY name ASC NULLS FIRST, dept_id ASC NULLS FIRST, dept ASC NULLS FIRST, day ASC NULLS FIRST) AS dep_data
  FROM attendance GROUP BY emp_id),
l AS (
  SELECT emp_id, list({'phone': phone, 'city': city}
         ORDER BY phone ASC NULLS FIRST, city ASC NULLS FIRST) AS loc_data
  FROM staff_contacts GROUP BY emp_id)
SELECT coalesce(d.emp_id, l.emp_id) AS emp_id,
       coalesce(d.dep_data, []) AS dep_data, coalesce(l.loc_data, []) AS loc_data
FROM d FULL OUTER JOIN l ON d.emp_id = l.emp_id
"""

ATTENDANCE_EXCLUDING_SQL = f"""
SELECT emp_id, name, count(*) AS days FROM attendance
WHERE dept = 'Accounts' AND length(name) BETWEEN 3 AND 10
  AND emp_id NOT IN (SELECT rtrim(emp_id, {WS}) FROM excluded_staff WHERE emp_id IS NOT NULL)
GROUP BY emp_id, name
"""

ROUTE_NAMES_SQL = """
SELECT CASE WHEN starts_with(name, 'A') THEN 'start_a' WHEN length(name) <= 4 THEN 'short' ELSE 'long' END AS route,
       name
FROM attendance
"""

ATTENDANCE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT emp_id, name, dept_id, dept, day,
    CASE WHEN {strip('name')} = '' THEN 'blank_name'
         WHEN dept_id IS NULL THEN 'bad_dept_id'
         WHEN {dmy('day')} IS NULL THEN 'bad_day' END AS reason
  FROM attendance) WHERE reason IS NOT NULL
"""

DAILY_ATTENDANCE_BY_DEPT_SQL = f"""
SELECT {dmy('day')} AS day, upper({strip('dept')}) AS dept,
       count(DISTINCT emp_id) AS present, count(*) AS lines
FROM attendance WHERE {dmy('day')} IS NOT NULL GROUP BY 1, 2
"""

EMPLOYEE_ATTENDANCE_SUMMARY_SQL = f"""
SELECT emp_id, count(*) AS lines, count(DISTINCT {dmy('day')}) AS days_present,
       min({dmy('day')}) AS first_day, max({dmy('day')}) AS last_day,
       count(*) - count(DISTINCT (emp_id, name, dept_id, dept, day)) AS repeated_lines
FROM attendance GROUP BY emp_id
"""

UNMATCHED_CONTACTS_SQL = """
SELECT emp_id, 'attendance_only' AS side FROM (SELECT emp_id FROM attendance EXCEPT SELECT emp_id FROM staff_contacts)
UNION ALL
SELECT emp_id, 'contacts_only' AS side FROM (SELECT emp_id FROM staff_contacts EXCEPT SELECT emp_id FROM attendance)
"""

DUPLICATE_ATTENDANCE_LINES_SQL = """
SELECT emp_id, name, dept_id, dept, day, count(*) AS copies
FROM attendance GROUP BY ALL HAVING count(*) > 1
"""
