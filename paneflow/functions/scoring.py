"""Business scoring rules as Column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of the spend a card customer must repay to avoid a penalty point.
MIN_REPAID_SHARE = Decimal("0.7")


def _exact_share(c: Column) -> Column:
    """``c * 0.7`` as an exact decimal, so paying exactly 70 % is not short."""
    return c.cast("decimal(20,0)") * F.lit(MIN_REPAID_SHARE)


def card_points(limit_rule: str = "at_or_over") -> Column:
    """Penalty points of one card statement line (0, 1, 2 or 3).

    One point when less than 70 % of the spend was repaid; one when the limit
    was reached and the spend not repaid in full; one more when the limit was
    reached and less than 70 % repaid.  ``limit_rule`` says what reaching the
    limit means: ``at_or_over`` (spent >= max_limit) or ``exact``
    (spent = max_limit).  A rule with a null input gives no point.
    """
    spent, limit, paid = F.col("spent"), F.col("max_limit"), F.col("payment_cleared")
    if limit_rule == "at_or_over":
        at_limit = spent >= limit
    elif limit_rule == "exact":
        at_limit = spent == limit
    else:
        raise ValueError(f"unknown limit rule {limit_rule!r}")
    short = paid.cast("decimal(20,0)") < _exact_share(spent)
    rules = [short, at_limit & (paid < spent), at_limit & short]
    return sum((F.when(r, 1).otherwise(0) for r in rules), F.lit(0))


def battle_points() -> Column:
    """Points of one battle, 1 to 10.

    Duration: under 10 s gives 0, 10-20 gives 4, 21-30 gives 3, 31-40 gives
    2, longer gives 1.  Rank advantage (own minus opponent's weapon rank): 6
    or more gives 3, 3-5 gives 2, anything else 1.  Fighting from a different
    map location than the opponent gives 3 more.
    """
    t = F.col("battle_time")
    by_time = (
        F.when(t < 10, 0).when(t <= 20, 4).when(t <= 30, 3).when(t <= 40, 2).otherwise(1)
    )
    diff = F.col("weapon_rank") - F.col("opp_weapon_rank")
    by_rank = F.when(diff >= 6, 3).when(diff >= 3, 2).otherwise(1)
    by_place = F.when(F.col("map_location") != F.col("opp_map_location"), 3).otherwise(0)
    return (by_time + by_rank + by_place).cast("int")
