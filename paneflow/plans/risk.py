"""Card default risk model.

From each customer's statements of the first half-year (January to June) the
model predicts whether the customer becomes a card defaulter -- earns any
card penalty point -- in the second half-year.  Features are per-customer
aggregates (one shuffle); the model is a standardised logistic regression
trained with Spark ML, whose optimiser aggregates gradients across tasks, so
neither features nor training data pass through the driver.

Customers are split into a training part and a held-out part by a stable
hash of their id (reproducible on any cluster layout).  Every customer with
first-half statements is scored; the held-out part serves to measure the
model's accuracy on customers it has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paneflow.functions.dates import parse_dmy
from paneflow.functions.scoring import card_points
from paneflow.plans.bank import short_paid
from paneflow.session import saved
from paneflow.sources.tables import read_table

FEATURES = [
    "h1_statements",
    "h1_utilisation",
    "h1_short_paid_share",
    "h1_at_limit_share",
    "h1_cash_share",
    "h1_repaid_share",
    "h1_points",
    "h1_missing_payments",
]
HOLDOUT_PERCENT = 20
#: Statements paid before this day are history, later ones the outcome.
OUTCOME_FROM = "2026-07-01"
FOLDS = 5


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def statement_lines(cards: DataFrame) -> DataFrame:
    return cards.select(
        "customer_id",
        (parse_dmy("payment_date") < F.lit(OUTCOME_FROM).cast("date")).alias("history"),
        card_points().alias("points"),
        _ratio(F.col("spent"), F.col("max_limit")).alias("utilisation"),
        F.when(F.coalesce(short_paid(), F.lit(False)), 1.0).otherwise(0.0).alias("short"),
        F.when(F.col("spent") >= F.col("max_limit"), 1.0).otherwise(0.0).alias("at_limit"),
        _ratio(F.coalesce("cash_withdrawn", F.lit(0)), F.col("max_limit")).alias("cash"),
        _ratio(F.col("payment_cleared"), F.col("spent")).alias("repaid"),
        F.col("payment_cleared").isNull().alias("missing"),
    ).where(F.col("history").isNotNull())


def customer_features(cards: DataFrame) -> DataFrame:
    """First-half features and the second-half label per customer (null
    label when the customer has no second-half statement)."""
    lines = statement_lines(cards)
    h1 = F.col("history")
    agg = lines.groupBy("customer_id").agg(
        F.count_if(h1).alias("h1_statements"),
        F.avg(F.when(h1, F.col("utilisation"))).alias("h1_utilisation"),
        F.avg(F.when(h1, F.col("short"))).alias("h1_short_paid_share"),
        F.avg(F.when(h1, F.col("at_limit"))).alias("h1_at_limit_share"),
        F.avg(F.when(h1, F.col("cash"))).alias("h1_cash_share"),
        F.avg(F.when(h1, F.col("repaid"))).alias("h1_repaid_share"),
        F.sum(F.when(h1, F.col("points"))).alias("h1_points"),
        F.count_if(h1 & F.col("missing")).alias("h1_missing_payments"),
        F.count_if(~h1).alias("_h2_statements"),
        F.sum(F.when(~h1, F.col("points"))).alias("_h2_points"),
    ).where(F.col("h1_statements") > 0)
    filled = agg.select(
        "customer_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        F.when(F.col("_h2_statements") > 0, (F.col("_h2_points") > 0).cast("double")).alias("defaulted_h2"),
    )
    holdout = F.pmod(F.xxhash64("customer_id"), F.lit(100)) < HOLDOUT_PERCENT
    split = (
        F.when(F.col("defaulted_h2").isNull(), "unlabelled")
        .when(holdout, "holdout")
        .otherwise("train")
    )
    return filled.withColumn("split", split)


def fit(features: DataFrame, reg_param: float = 0.01, max_iter: int = 30) -> PipelineModel:
    # Logistic regression standardises the features itself (and reports
    # coefficients on the original scale), so no separate scaling pass.
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="defaulted_h2", regParam=reg_param, maxIter=max_iter,
                           standardization=True, probabilityCol="_prob", rawPredictionCol="_rawpred",
                           predictionCol="_pred"),
    ])
    return pipeline.fit(features.where(F.col("split") == "train"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "customer_id",
        *FEATURES,
        vector_to_array("_prob")[1].alias("risk_score"),
        (F.col("_pred") == 1.0).alias("predicted_defaulter"),
        (F.col("defaulted_h2") == 1.0).alias("defaulted_h2"),
        "split",
    )


def cross_validated(features: DataFrame, folds: int = FOLDS) -> DataFrame | None:
    """Every customer with a known outcome, scored by a model that never saw them.

    None if all customers fall into one fold, as nothing is left to learn from.
    """
    known = saved(features.where("defaulted_h2 is not null").withColumn("fold", F.pmod(F.hash("customer_id"), F.lit(folds))))
    present = [r["fold"] for r in known.select("fold").distinct().collect()]  # at most ``folds``
    scored = None
    for fold in present if len(present) > 1 else []:
        rows = known.withColumn("split", F.when(F.col("fold") == fold, "holdout").otherwise("train"))
        part = score(fit(rows), rows.where("split = 'holdout'")).select("customer_id", "risk_score", "predicted_defaulter", "defaulted_h2")
        scored = part if scored is None else scored.union(part)
    return scored


def evaluation(features: DataFrame) -> DataFrame:
    """Cross-validated accuracy and area under the ROC curve, as one row with the run's time.

    Accuracy is null without customers to learn from, the area also if all or none defaulted.
    """
    known = features.agg(F.count("defaulted_h2"), F.coalesce(F.sum("defaulted_h2"), F.lit(0))).first()
    customers, defaulters, accuracy, auc = int(known[0]), int(known[1]), None, None
    scored = cross_validated(features)
    if scored is not None:
        scored = saved(scored.withColumn("label", F.col("defaulted_h2").cast("double")))
        accuracy = scored.agg(F.avg((F.col("predicted_defaulter") == F.col("defaulted_h2")).cast("double"))).first()[0]
        if 0 < defaulters < customers:
            auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label", numBins=0).evaluate(scored)
    row = features.sparkSession.createDataFrame(
        [(customers, defaulters, accuracy, auc)], "customers bigint, defaulters bigint, accuracy double, auc double"
    )
    return row.select(F.current_timestamp().alias("run_ts"), "*")


def card_default_risk_model_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy and AUC of the card risk model, to follow its quality from run to run."""
    return evaluation(customer_features(read_table(spark, base_dir, "card_statements")))


def card_default_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk score per card customer for becoming a card defaulter in the
    second half-year, from first half-year statements."""
    features = customer_features(read_table(spark, base_dir, "card_statements"))
    return score(fit(features), features)
