"""Card and loan defaulter reports.

Inputs: ``card_statements`` (one line per customer and month) and
``loan_payments`` (loan instalment lines).  All rules key customers by
``(customer_id, name)`` where name is ``first_name + ' ' + last_name`` as
written, so a customer whose name changed mid-year is reported under both
names; the combined report re-keys by id alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paneflow.functions.dates import parse_dmy
from paneflow.functions.scoring import card_points
from paneflow.functions.text import strip_ws
from paneflow.operators.grouping import cogroup
from paneflow.plans.sqlparts import dmy, strip
from paneflow.sources.tables import read_table

MEDICAL = "Medical Loan"
PERSONAL = "Personal Loan"
MONTHS_PER_YEAR = 12


def full_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def short_paid() -> Column:
    """payment_cleared below 70 % of spent, compared exactly; null when
    payment_cleared is null."""
    return F.col("payment_cleared").cast("decimal(20,0)") < F.col("spent").cast("decimal(20,0)") * F.lit(0.7).cast("decimal(2,1)")


# ---------------------------------------------------------------- card rules

def card_penalties(cards: DataFrame, limit_rule: str = "at_or_over", points: str = "points") -> DataFrame:
    """Penalty points per (customer_id, name), customers with points only."""
    return (
        cards.groupBy("customer_id", full_name().alias("name"))
        .agg(F.sum(card_points(limit_rule)).cast("bigint").alias(points))
        .where(F.col(points) > 0)
    )


def monthly_points(cards: DataFrame) -> DataFrame:
    """Penalty points per customer id, name and statement month (payment
    date's year and month); lines whose date does not parse are left out."""
    day = parse_dmy("payment_date")
    return (
        cards.where(day.isNotNull())
        .groupBy("customer_id", full_name().alias("name"), F.date_trunc("month", day).cast("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("statements"), F.sum(card_points()).cast("bigint").alias("points"))
    )


def unpaid_balances(cards: DataFrame) -> DataFrame:
    """Spent and cleared amounts per customer and month, and the balance carried out of it.

    Repeated lines count once; lines without a readable date or a cleared amount are left
    out.  Months are summed up first, so a customer's running balance orders months only.
    """
    day = parse_dmy("payment_date")
    months = (
        cards.distinct().where(day.isNotNull() & F.col("payment_cleared").isNotNull())
        .groupBy("customer_id", F.trunc(day, "month").alias("month"))
        .agg(F.sum("spent").alias("spent"), F.sum("payment_cleared").alias("cleared"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month")
    return months.withColumn("balance", F.sum(F.col("spent") - F.col("cleared")).over(so_far))


def utilisation_by_type(cards: DataFrame) -> DataFrame:
    return cards.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("spent").alias("total_spent"),
        F.count_if(F.col("spent") >= F.col("max_limit")).alias("at_limit"),
        F.count_if(F.coalesce(short_paid(), F.lit(False))).alias("short_paid"),
    )


# ---------------------------------------------------------------- loan rules

def _loan_lines(loans: DataFrame) -> DataFrame:
    return loans.select(
        "customer_id",
        full_name().alias("name"),
        "loan_id",
        strip_ws("loan_type").alias("loan_type"),
        parse_dmy("due_date").alias("due"),
        parse_dmy("payment_date").alias("paid"),
        "amount",
    )


def longest_gap(months: Column) -> Column:
    """Longest run of absent months in a sorted month list, counting the runs
    before the first and after the last month (0 and 13 act as fences)."""
    lo = F.concat(F.array(F.lit(0)), months)
    hi = F.concat(months, F.array(F.lit(MONTHS_PER_YEAR + 1)))
    return F.array_max(F.zip_with(lo, hi, lambda a, b: b - a - 1))


def personal_result(count: Column, months: Column, total_over: int, run_over: int) -> Column:
    """Missed instalments when more than ``total_over`` are missing, else the
    longest unpaid run when it exceeds ``run_over``, else 0."""
    missed = F.lit(MONTHS_PER_YEAR) - count
    gap = longest_gap(months)
    return (
        F.when(missed > total_over, missed)
        .when(gap > run_over, gap)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def loan_findings(loans: DataFrame, late_at_least: int = 3, total_over: int = 4, run_over: int = 2) -> DataFrame:
    """Medical and personal loan defaulters from one scan and one shuffle.

    Medical: lines paid strictly after the due date, at least
    ``late_at_least`` of them.  Personal: months of the payment dates (year
    ignored, repeats kept); more than ``total_over`` missing months, or else a
    run of more than ``run_over`` missing months.
    """
    lines = _loan_lines(loans).where(F.col("loan_type").isin(MEDICAL, PERSONAL))
    medical = F.col("loan_type") == MEDICAL
    lines = lines.where(medical | F.col("paid").isNotNull())
    month = F.when(~medical, F.month("paid"))
    # Repeated months add zero-length gaps only, so the longest gap depends
    # on the distinct months alone: a set of at most twelve values per
    # customer, merged inside each task, however many lines a customer has.
    agg = lines.groupBy("customer_id", "name", "loan_type").agg(
        F.count_if(medical & F.col("due").isNotNull() & (F.col("paid") > F.col("due"))).alias("_late"),
        F.count(month).alias("_paid"),
        F.array_sort(F.collect_set(month)).alias("_months"),
    )
    missed = (
        F.when(F.col("loan_type") == MEDICAL, F.when(F.col("_late") >= late_at_least, F.col("_late")))
        .otherwise(personal_result(F.col("_paid"), F.col("_months"), total_over, run_over))
        .cast("bigint")
    )
    return (
        agg.select("customer_id", "name", "loan_type", missed.alias("missed"))
        .where(F.col("missed") > 0)
    )


def personal_gaps(loans: DataFrame) -> DataFrame:
    lines = _loan_lines(loans).where((F.col("loan_type") == PERSONAL) & F.col("paid").isNotNull())
    agg = lines.groupBy("customer_id", "loan_id").agg(
        F.array_sort(F.collect_list(F.month("paid"))).alias("months"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "customer_id",
        "loan_id",
        "months",
        (F.lit(MONTHS_PER_YEAR) - F.col("_n")).cast("bigint").alias("missed"),
        longest_gap(F.col("months")).cast("int").alias("longest_gap"),
    )


def payment_delays(loans: DataFrame) -> DataFrame:
    lines = _loan_lines(loans).where(
        F.col("loan_type").isin(MEDICAL, PERSONAL) & F.col("due").isNotNull() & F.col("paid").isNotNull()
    )
    delay = F.datediff("paid", "due")
    return lines.groupBy("loan_type", F.month("due").alias("due_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 0).alias("late_lines"),
        F.avg(F.when(delay > 0, delay)).alias("mean_late_days"),
    )


def name_conflicts(cards: DataFrame, loans: DataFrame) -> DataFrame:
    names = cards.select("customer_id", full_name().alias("name")).unionByName(
        loans.select("customer_id", full_name().alias("name"))
    )
    return (
        names.groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .select("customer_id", "names", F.size("names").cast("bigint").alias("n_names"))
        .where(F.col("n_names") > 1)
    )


def input_rejects(cards: DataFrame, loans: DataFrame) -> DataFrame:
    card_reason = (
        F.when(parse_dmy("payment_date").isNull(), "bad_date")
        .when(F.col("payment_cleared").isNull(), "missing_amount")
    )
    loan_reason = (
        F.when(~F.coalesce(strip_ws("loan_type").isin(MEDICAL, PERSONAL), F.lit(False)), "bad_type")
        .when(parse_dmy("due_date").isNull() | parse_dmy("payment_date").isNull(), "bad_date")
        .when(F.col("amount").isNull(), "missing_amount")
    )
    c = cards.select(F.lit("card_statements").alias("source"), "customer_id", card_reason.alias("reason"))
    lo = loans.select(F.lit("loan_payments").alias("source"), "customer_id", loan_reason.alias("reason"))
    return c.unionByName(lo).where(F.col("reason").isNotNull())


def report(cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Card and loan findings side by side per customer id, for anyone with
    either; a side without findings is an empty list."""
    return cogroup(
        card_penalties(cards), loan_findings(loans), "customer_id",
        "card_findings", ["name", "points"],
        "loan_findings", ["name", "loan_type", "missed"],
    )


# ---------------------------------------------------------------- jobs

def _cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_statements")


def _loans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loan_payments")


def card_defaulters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card customers with penalty points (limit reached, or less than 70 % repaid)."""
    return card_penalties(_cards(spark, base_dir))


def card_fraud_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card penalty points where the limit rules apply only to spend exactly at the limit."""
    return card_penalties(_cards(spark, base_dir), limit_rule="exact", points="fraud_points")


def medical_loan_defaulters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with three or more late medical-loan payments."""
    return (
        loan_findings(_loans(spark, base_dir).where(strip_ws("loan_type") == MEDICAL))
        .drop("loan_type")
    )


def personal_loan_defaulters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with more than four missed personal-loan months, or a run of more than two."""
    return (
        loan_findings(_loans(spark, base_dir).where(strip_ws("loan_type") == PERSONAL))
        .drop("loan_type")
    )


def personal_loan_defaulters_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal-loan defaulters under the written requirement: four or more
    missed months, or two or more in a row.

    These are limits of 3 and 1 under the strictly-greater rule."""
    return (
        loan_findings(_loans(spark, base_dir).where(strip_ws("loan_type") == PERSONAL), total_over=3, run_over=1)
        .drop("loan_type")
    )


def loan_defaulters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medical and personal loan defaulters in one list, one row per customer, name and loan type."""
    return loan_findings(_loans(spark, base_dir))


def defaulter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card and loan findings side by side per customer id, for anyone with either."""
    return report(_cards(spark, base_dir), _loans(spark, base_dir))


def personal_loan_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per personal loan: sorted months paid, months missed and the longest unpaid run."""
    return personal_gaps(_loans(spark, base_dir))


def customer_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids carrying more than one name across card and loan lines."""
    return name_conflicts(_cards(spark, base_dir), _loans(spark, base_dir))


def loan_payment_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, late lines and mean lateness per loan type and due month."""
    return payment_delays(_loans(spark, base_dir))


def card_monthly_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements and penalty points per card customer and month."""
    return monthly_points(_cards(spark, base_dir))


def card_unpaid_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpaid card balance each customer carries from month to month."""
    return unpaid_balances(read_table(spark, base_dir, "card_statements"))


def card_utilisation_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements, customers, spend, at-limit and short-paid lines per card type."""
    return utilisation_by_type(_cards(spark, base_dir))


def bank_input_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card and loan lines the defaulter rules cannot use, with the reason."""
    return input_rejects(_cards(spark, base_dir), _loans(spark, base_dir))


# ---------------------------------------------------------------- checking SQL

_CARD_POINTS = """
  (CASE WHEN payment_cleared::DECIMAL(20,1) < spent::DECIMAL(20,1) * 0.7 THEN 1 ELSE 0 END
 + CASE WHEN spent {op} max_limit AND payment_cleared < spent THEN 1 ELSE 0 END
 + CASE WHEN spent {op} max_limit AND payment_cleared::DECIMAL(20,1) < spent::DECIMAL(20,1) * 0.7 THEN 1 ELSE 0 END)
"""

CARD_DEFAULTERS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name, sum({_CARD_POINTS.format(op='>=')})::BIGINT AS points
FROM card_statements GROUP BY 1, 2 HAVING points > 0
"""

CARD_FRAUD_POINTS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name, sum({_CARD_POINTS.format(op='=')})::BIGINT AS fraud_points
FROM card_statements GROUP BY 1, 2 HAVING fraud_points > 0
"""

_LOAN_LINES = f"""
SELECT customer_id, first_name || ' ' || last_name AS name, loan_id, {strip('loan_type')} AS loan_type,
       {dmy('due_date')} AS due, {dmy('payment_date')} AS paid, amount
FROM loan_payments
"""

MEDICAL_LOAN_DEFAULTERS_SQL = f"""
SELECT customer_id, name, count(*)::BIGINT AS missed FROM ({_LOAN_LINES})
WHERE loan_type = 'Medical Loan' AND due IS NOT NULL AND paid IS NOT NULL AND paid > due
GROUP BY 1, 2 HAVING count(*) >= 3
"""

_PERSONAL = """
SELECT customer_id, name, 'Personal Loan' AS loan_type,
  CASE WHEN 12 - count(*) > {total} THEN 12 - count(*)
       WHEN list_max(list_transform(list_zip([0] || list_sort(list(month(paid))), list_sort(list(month(paid))) || [13]),
                                    lambda x: x[2] - x[1] - 1)) > {run}
       THEN list_max(list_transform(list_zip([0] || list_sort(list(month(paid))), list_sort(list(month(paid))) || [13]),
                                    lambda x: x[2] - x[1] - 1))
       ELSE 0 END::BIGINT AS missed
FROM ({lines}) WHERE loan_type = 'Personal Loan' AND paid IS NOT NULL GROUP BY 1, 2
"""

PERSONAL_LOAN_DEFAULTERS_SQL = f"""
SELECT customer_id, name, missed FROM ({_PERSONAL.format(total=4, run=2, lines=_LOAN_LINES)}) WHERE missed > 0
"""

PERSONAL_LOAN_DEFAULTERS_STRICT_SQL = f"""
SELECT customer_id, name, missed FROM ({_PERSONAL.format(total=3, run=1, lines=_LOAN_LINES)}) WHERE missed > 0
"""

LOAN_DEFAULTERS_SQL = f"""
SELECT customer_id, name, 'Medical Loan' AS loan_type, missed FROM ({MEDICAL_LOAN_DEFAULTERS_SQL})
UNION ALL
SELECT * FROM ({_PERSONAL.format(total=4, run=2, lines=_LOAN_LINES)}) WHERE missed > 0
"""

DEFAULTER_REPORT_SQL = f"""
WITH c AS (SELECT customer_id, list({{'name': name, 'points': points}} ORDER BY name, points) AS card_findings
           FROM ({CARD_DEFAULTERS_SQL}) GROUP BY 1),
     l AS (SELECT customer_id, list({{'name': name, 'loan_type': loan_type, 'missed': missed}} ORDER BY name, loan_type, missed) AS loan_findings
           FROM ({LOAN_DEFAULTERS_SQL}) GROUP BY 1)
SELECT coalesce(c.customer_id, l.customer_id) AS customer_id,
       coalesce(c.card_findings, []) AS card_findings, coalesce(l.loan_findings, []) AS loan_findings
FROM c FULL OUTER JOIN l ON c.customer_id = l.customer_id
"""

PERSONAL_LOAN_GAPS_SQL = f"""
SELECT customer_id, loan_id, list_sort(list(month(paid)::INT)) AS months, (12 - count(*))::BIGINT AS missed,
       list_max(list_transform(list_zip([0] || list_sort(list(month(paid))), list_sort(list(month(paid))) || [13]),
                               lambda x: x[2] - x[1] - 1))::INT AS longest_gap
FROM ({_LOAN_LINES}) WHERE loan_type = 'Personal Loan' AND paid IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_NAME_CONFLICTS_SQL = """
SELECT customer_id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name)::BIGINT AS n_names
FROM (SELECT customer_id, first_name || ' ' || last_name AS name FROM card_statements
      UNION ALL SELECT customer_id, first_name || ' ' || last_name FROM loan_payments)
GROUP BY 1 HAVING count(DISTINCT name) > 1
"""

LOAN_PAYMENT_DELAYS_SQL = f"""
SELECT loan_type, month(due)::INT AS due_month, count(*) AS lines, count(*) FILTER (WHERE paid - due > 0) AS late_lines,
       avg(paid - due) FILTER (WHERE paid - due > 0) AS mean_late_days
FROM ({_LOAN_LINES}) WHERE loan_type IN ('Medical Loan', 'Personal Loan') AND due IS NOT NULL AND paid IS NOT NULL
GROUP BY 1, 2
"""

CARD_MONTHLY_POINTS_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS name, date_trunc('month', {dmy('payment_date')})::DATE AS month,
       count(*) AS statements, sum({_CARD_POINTS.format(op='>=')})::BIGINT AS points
FROM card_statements WHERE {dmy('payment_date')} IS NOT NULL GROUP BY 1, 2, 3
"""

CARD_UNPAID_BALANCE_SQL = f"""
SELECT customer_id, month, spent, cleared, (sum(spent - cleared) OVER (PARTITION BY customer_id ORDER BY month))::BIGINT AS balance
FROM (SELECT customer_id, date_trunc('month', {dmy('payment_date')})::DATE AS month, sum(spent)::BIGINT AS spent,
             sum(payment_cleared)::BIGINT AS cleared
      FROM (SELECT DISTINCT * FROM card_statements) WHERE payment_cleared IS NOT NULL AND {dmy('payment_date')} IS NOT NULL
      GROUP BY 1, 2)
"""

CARD_UTILISATION_BY_TYPE_SQL = """
SELECT card_type, count(*) AS statements, count(DISTINCT customer_id) AS customers, sum(spent)::BIGINT AS total_spent,
       count(*) FILTER (WHERE spent >= max_limit) AS at_limit,
       count(*) FILTER (WHERE payment_cleared::DECIMAL(20,1) < spent::DECIMAL(20,1) * 0.7) AS short_paid
FROM card_statements GROUP BY 1
"""

BANK_INPUT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT 'card_statements' AS source, customer_id,
    CASE WHEN {dmy('payment_date')} IS NULL THEN 'bad_date' WHEN payment_cleared IS NULL THEN 'missing_amount' END AS reason
  FROM card_statements
  UNION ALL
  SELECT 'loan_payments', customer_id,
    CASE WHEN coalesce({strip('loan_type')} NOT IN ('Medical Loan', 'Personal Loan'), true) THEN 'bad_type'
         WHEN {dmy('due_date')} IS NULL OR {dmy('payment_date')} IS NULL THEN 'bad_date'
         WHEN amount IS NULL THEN 'missing_amount' END
  FROM loan_payments) WHERE reason IS NOT NULL
"""
