"""Hand-worked values of the scalar functions, scores and exact rounding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions import scalars as S
from martkit.functions import scoring as L
from martkit.functions.exact import round_ratio, round_ratio_double


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("rating,label", [(7, "Positive"), (4, "Positive"), (3, "Neutral"), (2, "Negative"),
                                          (0, "Negative"), (-1, "Negative"), (None, "Unknown0")])
def test_rating_category(spark, rating, label):
    assert one(spark, S.rating_category, rating, "int") == label


@pytest.mark.parametrize("comment,clean", [(" ok ", "ok"), ("  ", None), (None, None), ("", None),
                                           ("\t", "\t"), (" \n ", "\n"), (" Ünï 🙂 ", "Ünï 🙂")])
def test_blank_to_null_strips_spaces_only(spark, comment, clean):
    assert one(spark, S.blank_to_null, comment, "string") == clean


@pytest.mark.parametrize("code,label", [(1, "Highest"), (2, "High"), (3, "Medium"), (4, "Low"),
                                        (5, "Lowest"), (9, "Unknown"), (0, "Unknown"), (None, "Unknown")])
def test_priority_label(spark, code, label):
    assert one(spark, S.priority_label, code, "bigint") == label


@pytest.mark.parametrize("seconds,hours", [(None, "0.00"), (18, "0.01"), (5400, "1.50"), (54, "0.02"),
                                           (90, "0.03"), (17, "0.00")])
def test_seconds_to_hours_rounds_half_away_from_zero(spark, seconds, hours):
    assert one(spark, S.seconds_to_hours, seconds, "bigint") == Decimal(hours)


@pytest.mark.parametrize("text,date", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-30", None), ("01/31/2024", None),
    ("2023-5-7", dt.date(2023, 5, 7)), ("n/a", None), ("Report Date", None), (None, None),
    ("2024", None), (" 2023-05-07", None),
])
def test_try_parse_date(spark, text, date):
    assert one(spark, S.try_parse_date, text, "string") == date


def test_datediff_counts_calendar_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)),
         (dt.datetime(2024, 1, 22, 10, 0), None)], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(S.age_days("s", "e", as_of="2024-02-01 00:00:00")).collect()]
    assert got == [1, 10]


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", None)], "f string, l bigint")
    assert [r[0] for r in df.select(S.composite_key("f", "l")).collect()] == ["a::1", None, None]


@pytest.mark.parametrize("num,den,scale,expected", [
    (41, 40, 2, "1.03"), (-41, 40, 2, "-1.03"), (1, 3, 2, "0.33"), (2, 3, 2, "0.67"),
    (5, 0, 1, None), (0, 7, 1, "0.0"), (25, 1000, 2, "0.03"), (-25, 1000, 2, "-0.03"),
    (123456789012345, 1000000000000, 2, "123.46"),
])
def test_round_ratio_is_exact(spark, num, den, scale, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(round_ratio("n", "d", scale)).first()[0]
    assert got == (Decimal(expected) if expected is not None else None)


def test_round_ratio_near_a_boundary(spark):
    # 2049999 / 2000000 = 1.0249995: just below the half, so 1.02; a 6-digit quotient
    # would first round to 1.025000 and then to 1.03.
    df = spark.createDataFrame([(2049999, 2000000)], "n bigint, d bigint")
    assert df.select(round_ratio_double("n", "d", 2)).first()[0] == 1.02


def test_safe_pct_uses_a_double_quotient(spark):
    # 23/80 = 0.2875 in double is just below, so x100 is 28.749999999999996 and rounds to 28.7.
    df = spark.createDataFrame([(23, 80), (1, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(S.safe_pct("n", "d", 1)).collect()] == [28.7, None]


@pytest.mark.parametrize("rating,pct,sessions,score,tier", [
    (3.33, 50.0, 3, 54.3, "At Risk"),
    (4.5, 100.0, 0, 75.0, "Healthy"),
    (3.0, 0.0, 10, 50.0, "At Risk"),
    (None, 0.0, 15, 20.0, "Critical"),
    (None, None, None, 0.0, "Critical"),
    (7.0, 100.0, 100, 100.0, "Healthy"),
])
def test_health_score_and_tier(spark, rating, pct, sessions, score, tier):
    df = spark.createDataFrame([(rating, pct, sessions)], "r double, p double, s bigint")
    row = df.select(L.health_score("r", "p", "s").alias("x")).select("x", L.health_tier("x")).first()
    assert (row[0], row[1]) == (score, tier)


@pytest.mark.parametrize("profit,rating,label", [
    (10, 3.5, "Needs Focus"), (10, None, "Needs Focus"), (0, 4.0, "Loved but Unprofitable"),
    (5, 4.0, "Growing & Loved"), (5, 2.99, "Growing but Struggling"), (None, 4.5, "Needs Focus"),
])
def test_month_signal(spark, profit, rating, label):
    df = spark.createDataFrame([(profit, rating)], "p int, r double")
    assert df.select(L.month_signal("p", "r")).first()[0] == label


def test_object_id_time(spark):
    df = spark.createDataFrame([("65b1a480aaaaaaaaaaaaaaaa",), ("zz",), (None,)], "i string")
    got = [r[0] for r in df.select(S.object_id_time("i")).collect()]
    assert got[0] == dt.datetime(2024, 1, 25, 0, 0)
    assert got[1:] == [None, None]
