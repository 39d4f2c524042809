"""Food-order export cleansing and reports.

Input ``food_orders``: every field is text (customer_id, date, timestamp,
order_id, items, amount, mode, restaurant, status, ratings, feedback), in
mixed case with stray ``?``, ``%`` and ``&``; about one order in a hundred is
exported twice as an identical row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.functions.dates import parse_iso_or_dmy_slash
from paneflow.functions.text import FOOD_ORDER_REMOVED_CHARS, remove_chars, strip_ws
from paneflow.plans.sqlparts import strip
from paneflow.sources.tables import read_table

ORDER_FIELDS = [
    "customer_id", "date", "timestamp", "order_id", "items", "amount",
    "mode", "restaurant", "status", "ratings", "feedback",
]


def clean_text(c: Column | str) -> Column:
    """Lower-case, then delete every ``?``, ``%`` and ``&``; nothing else
    changes and null stays null."""
    return remove_chars(F.lower(F.col(c) if isinstance(c, str) else c), FOOD_ORDER_REMOVED_CHARS)


def cleansed(orders: DataFrame, ingest_date: Column | None = None) -> DataFrame:
    """Every row cleansed field by field, with ``new_col = '1'`` and the
    ingestion date (the run's UTC date unless given)."""
    day = ingest_date if ingest_date is not None else F.current_date()
    return orders.select(
        *[clean_text(f).alias(f) for f in ORDER_FIELDS],
        F.lit("1").alias("new_col"),
        day.alias("ingest_date"),
    )


def amount_value(c: Column | str) -> Column:
    t = strip_ws(c)
    return F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("decimal(18,2)")
    )


def rating_value(c: Column | str) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int")).alias("_r")


def daily_by_restaurant(orders: DataFrame) -> DataFrame:
    """Orders, deliveries, delivered revenue and mean rating per restaurant
    and day; identical export rows count once."""
    rows = orders.select(*ORDER_FIELDS).distinct()
    rating = rating_value("ratings")
    delivered = F.lower(strip_ws("status")) == "delivered"
    prepared = rows.select(
        strip_ws(clean_text("restaurant")).alias("restaurant"),
        parse_iso_or_dmy_slash("date").alias("date"),
        F.coalesce(delivered, F.lit(False)).alias("_delivered"),
        amount_value("amount").alias("_amount"),
        F.when(rating.between(1, 5), rating).alias("_rating"),
    ).where(F.col("date").isNotNull())
    return prepared.groupBy("restaurant", "date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("_delivered").alias("delivered"),
        F.coalesce(
            F.sum(F.when(F.col("_delivered"), F.coalesce("_amount", F.lit(0)))), F.lit(0)
        ).cast("decimal(18,2)").alias("revenue"),
        F.avg("_rating").alias("mean_rating"),
    )


def duplicated_orders(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row, with the number of rows and of
    distinct rows among them (null equal to null)."""
    per_row = orders.groupBy(*ORDER_FIELDS).agg(F.count(F.lit(1)).alias("_k"))
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("_k").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
    )


def dish_pairs(orders: DataFrame) -> DataFrame:
    """Pairs of dishes in one order, with the orders that hold both, each, and the lift.

    An order's dishes are those of all its rows; rows without an order id are left out.
    Orders with the same dishes are counted together before any pair is formed.
    """
    dish = F.explode(F.transform(F.split("items", ";"), lambda x: strip_ws(clean_text(x)))).alias("dish")
    lines = orders.where(F.col("order_id").isNotNull()).select("order_id", dish).where("dish <> ''")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("dish")).alias("dishes"))
    baskets = baskets.groupBy("dishes").agg(F.count("*").alias("orders"))

    def with_later(a: Column, i: Column) -> Column:
        later = F.slice("dishes", i + 2, F.size("dishes"))
        return F.transform(later, lambda b: F.struct(a.alias("dish_a"), b.alias("dish_b")))

    pairs = baskets.select("orders", F.inline(F.flatten(F.transform("dishes", with_later))))
    pairs = pairs.groupBy("dish_a", "dish_b").agg(F.sum("orders").alias("orders_together"))
    single = baskets.select("orders", F.explode("dishes").alias("dish")).groupBy("dish").agg(F.sum("orders").alias("n"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"dish_{side}", f"orders_{side}"), f"dish_{side}")
    everything = baskets.select(F.sum("orders")).scalar()
    lift = F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("dish_a", "dish_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def append_to_table(df: DataFrame, table: str, database: str | None = None) -> None:
    """Append cleansed orders to a catalog table partitioned by
    ``ingest_date``, creating the database and table when missing.  Appends
    add files to the day's partition and never touch other partitions, so a
    rerun appends again."""
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        table = f"`{database}`.`{table}`"
    df.write.mode("append").partitionBy("ingest_date").format("parquet").saveAsTable(table)


def append_to_path(df: DataFrame, path: str) -> None:
    """Same as :func:`append_to_table` for a Parquet folder instead of a
    catalog table."""
    df.write.mode("append").partitionBy("ingest_date").parquet(path)


def clean_food_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Food-order export lower-cased and stripped of ``?``, ``%`` and ``&``, with the ingestion date."""
    return cleansed(read_table(spark, base_dir, "food_orders"))


def restaurant_daily_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, deliveries, revenue and mean rating per restaurant and day."""
    return daily_by_restaurant(read_table(spark, base_dir, "food_orders"))


def dishes_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dishes ordered together, and how much more often than by chance."""
    return dish_pairs(read_table(spark, base_dir, "food_orders"))


def food_order_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids on more than one export row, with copies and distinct rows."""
    return duplicated_orders(read_table(spark, base_dir, "food_orders"))


def _clean_sql(c: str) -> str:
    return f"replace(replace(replace(lower({c}), '?', ''), '%', ''), '&', '')"


CLEAN_FOOD_ORDERS_SQL = (
    "SELECT "
    + ", ".join(f"{_clean_sql(f)} AS {f}" for f in ORDER_FIELDS)
    + ", '1' AS new_col, (now() AT TIME ZONE 'UTC')::DATE AS ingest_date FROM food_orders"
)

_DATE_SQL = f"""coalesce(
  CASE WHEN regexp_full_match({strip('date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({strip('date')}, '%Y-%m-%d')::DATE END,
  CASE WHEN regexp_full_match({strip('date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({strip('date')}, '%d/%m/%Y')::DATE END)"""

RESTAURANT_DAILY_ORDERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM food_orders),
p AS (
  SELECT {strip(_clean_sql('restaurant'))} AS restaurant, {_DATE_SQL} AS date,
         coalesce(lower({strip('status')}) = 'delivered', false) AS delivered,
         CASE WHEN regexp_full_match({strip('amount')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST({strip('amount')} AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match({strip('ratings')}, '[+-]?[0-9]+') THEN TRY_CAST({strip('ratings')} AS INT) END AS rating
  FROM r)
SELECT restaurant, date, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered,
       coalesce(sum(CASE WHEN delivered THEN coalesce(amount, 0) END), 0)::DECIMAL(18,2) AS revenue,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM p WHERE date IS NOT NULL GROUP BY 1, 2
"""

DISHES_ORDERED_TOGETHER_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, {strip(_clean_sql('item'))} AS dish
           FROM (SELECT order_id, unnest(string_split(items, ';')) AS item FROM food_orders WHERE order_id IS NOT NULL)),
u AS (SELECT * FROM d WHERE dish <> ''),
s AS (SELECT dish, count(*) AS n FROM u GROUP BY 1)
SELECT dish_a, dish_b, together AS orders_together, a.n AS orders_a, b.n AS orders_b,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM u) / (a.n::DOUBLE * b.n) AS lift
FROM (SELECT x.dish AS dish_a, y.dish AS dish_b, count(*) AS together
      FROM u x JOIN u y ON x.order_id = y.order_id AND x.dish < y.dish GROUP BY 1, 2)
JOIN s a ON a.dish = dish_a JOIN s b ON b.dish = dish_b
"""

FOOD_ORDER_DUPLICATES_SQL = """
SELECT order_id, count(*) AS copies, count(DISTINCT (customer_id, date, timestamp, order_id, items, amount, mode,
       restaurant, status, ratings, feedback)) AS distinct_rows
FROM food_orders GROUP BY order_id HAVING count(*) > 1
"""
