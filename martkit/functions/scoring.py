"""Scores and labels of the marts.

Branches are tried in order and a NULL comparison never matches, so missing data lands in
the last label.  Scores are computed in exact decimal arithmetic on the already rounded
inputs, then rounded half away from zero, so a tier never depends on float noise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer health score weights and ceilings: 10 points per rating star up to 50,
# 0.3 points per percent of positive feedback up to 30, 2 points per session up to 20.
RATING_WEIGHT, RATING_CAP = Decimal("10"), Decimal("50")
POSITIVE_WEIGHT, POSITIVE_CAP = Decimal("0.3"), Decimal("30")
SESSION_WEIGHT, SESSION_CAP = Decimal("2"), Decimal("20")

# Health tiers: Healthy from 75, At Risk from 50, else Critical.
HEALTHY_FROM, AT_RISK_FROM = 75, 50


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def health_score(avg_rating: Column | str, positive_pct: Column | str,
                 sessions: Column | str) -> Column:
    """min(10 x rating, 50) + min(0.3 x pct, 30) + min(2 x sessions, 20), 1 decimal, as double.

    Inputs are the rounded summary values with NULL counted as 0.
    """
    rating = F.coalesce(_c(avg_rating).cast("decimal(12,2)"), F.lit(Decimal("0.00")))
    pct = F.coalesce(_c(positive_pct).cast("decimal(12,1)"), F.lit(Decimal("0.0")))
    count = F.coalesce(_c(sessions), F.lit(0)).cast("decimal(20,0)")
    score = (F.least(rating * F.lit(RATING_WEIGHT), F.lit(RATING_CAP))
             + F.least(pct * F.lit(POSITIVE_WEIGHT), F.lit(POSITIVE_CAP))
             + F.least(count * F.lit(SESSION_WEIGHT), F.lit(SESSION_CAP)))
    return F.round(score, 1).cast("double")


def health_tier(score: Column | str) -> Column:
    s = _c(score)
    return (F.when(s >= HEALTHY_FROM, "Healthy").when(s >= AT_RISK_FROM, "At Risk")
            .otherwise("Critical"))


def product_sentiment(avg_rating: Column | str) -> Column:
    """On the rounded mean rating: Loved (>= 4), Mixed (>= 3), else Struggling (NULL too)."""
    r = _c(avg_rating)
    return F.when(r >= 4, "Loved").when(r >= 3, "Mixed").otherwise("Struggling")


def month_signal(profit: Column | str, avg_rating: Column | str) -> Column:
    p, r = _c(profit), _c(avg_rating)
    return (F.when((p > 0) & (r >= 4), "Growing & Loved")
            .when((p > 0) & (r < 3), "Growing but Struggling")
            .when((p <= 0) & (r >= 4), "Loved but Unprofitable")
            .otherwise("Needs Focus"))


def speed_vs_team(diff_sign: Column) -> Column:
    """Label from the sign of (own mean - team mean): below is faster, above is slower.

    ``diff_sign`` is an exact comparison value; NULL (no resolved issues) is 'On par'.
    """
    return (F.when(diff_sign < 0, "Faster than average")
            .when(diff_sign > 0, "Slower than average")
            .otherwise("On par"))


def performance_tier(rate: Column | str, diff_sign: Column) -> Column:
    """High Performer: rate >= 80 and mean days at or below the team's; On Track: rate >= 60."""
    r = _c(rate)
    return (F.when((r >= 80) & (diff_sign <= 0), "High Performer")
            .when(r >= 60, "On Track")
            .otherwise("Needs Attention"))
