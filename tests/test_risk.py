"""Card default risk model: held-out accuracy on statements built here."""

import random

from pyspark.sql import functions as F

from paneflow.plans import risk

CARD_COLS = "customer_id string, first_name string, last_name string, relationship_id string, card_type string, " \
    "max_limit long, spent long, cash_withdrawn long, payment_cleared long, payment_date string"


def statements(n_customers: int, seed: int = 7):
    """Made-up customers: habitual short payers keep paying short in the
    second half-year, reliable payers keep paying in full."""
    rnd = random.Random(seed)
    rows = []
    for c in range(n_customers):
        risky = rnd.random() < 0.4
        for month in range(1, 13):
            spent = rnd.randint(100, 900)
            paid = int(spent * rnd.uniform(0.2, 0.6)) if (risky and rnd.random() < 0.7) else spent
            rows.append((f"CU{c:09d}", "Ann", "Lee", "R1", "Gold", 1000, spent, 0, paid, f"{rnd.randint(1, 28)}-{month:02d}-2026"))
    return rows


def test_model_beats_majority_on_held_out_customers(spark):
    cards = spark.createDataFrame(statements(400), CARD_COLS)
    feats = risk.customer_features(cards)
    scored = risk.score(risk.fit(feats), feats)
    held = scored.where(F.col("split") == "holdout")
    n = held.count()
    assert n > 40
    accuracy = held.where(F.col("predicted_defaulter") == F.col("defaulted_h2")).count() / n
    positives = held.where(F.col("defaulted_h2")).count() / n
    assert accuracy > max(positives, 1 - positives) + 0.1
    assert scored.count() == 400
