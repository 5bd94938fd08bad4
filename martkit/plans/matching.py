"""Record linkage: accounts that were entered several times for one company.

Pairs are only looked at if they could be one company: names equal apart from case, white space and at most
one missing character, and the same city or head count.  How much each further field says for or against a pair
is learned from the pairs themselves, without labels (the Fellegi-Sunter model, fitted by expectation
maximisation).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.config import ensure_checkpoint_dir

FIELDS = ["account_type", "industry", "number_of_employees", "billing_city", "billing_state", "billing_country",
          "billing_postal_code", "phone", "website", "account_source"]
BLOCKS = ["billing_city", "number_of_employees"]


def _folded(name: str) -> Column:
    return F.nullif(F.lower(F.regexp_replace(F.col(name).cast("string"), r"\s+", "")), F.lit(""))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of ids, the smaller first, whose ``_name`` is equal or lacks one character of the other's, and who agree in
    one of ``BLOCKS``, where two missing values agree."""
    shorter = F.transform(F.sequence(F.lit(1), F.length("_name")),
                          lambda i: F.concat(F.col("_name").substr(F.lit(1), i - 1), F.col("_name").substr(i + 1, F.length("_name"))))
    spellings = F.array_distinct(F.concat(F.array("_name"), shorter))
    found = []
    for field in BLOCKS:
        block = F.coalesce(F.col(field), F.lit(""))
        whole = records.select(F.col("account_id").alias("a"), F.col("_name").alias("spelling"), block.alias("block"))
        partly = records.select(F.col("account_id").alias("b"), F.explode(spellings).alias("spelling"), block.alias("block"))
        found.append(whole.join(partly, ["spelling", "block"]).where("a != b")
                     .select(F.least("a", "b").alias("account_id"), F.greatest("a", "b").alias("duplicate_id")))
    return reduce(DataFrame.unionAll, found).distinct()


def agreement_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that pairs of each pattern are matches.  A pattern has, for each field, 1 where it agrees, 0
    where it differs and -1 where a value is missing, which says nothing.  ``chance`` is how often two records agree
    in a field by accident."""
    agrees, differs = patterns == 1, patterns == 0
    same, share = np.full(len(chance), 0.9), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + agrees @ np.log(same / chance) + differs @ np.log((1 - same) / (1 - chance))
        match = 1 / (1 + np.exp(-odds))
        weight = match * counts
        # One agreeing and one differing pair more keep every estimate away from 0 and 1.
        same = (weight @ agrees + 1) / (weight @ (agrees | differs) + 2)
        share = (weight.sum() + 1) / (counts.sum() + 2)
    return match


def account_duplicates(accounts: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Pairs of accounts that are probably one company: ``account_id``, ``duplicate_id`` (the greater id) and
    ``match_score``, the probability that they are.

    ``accounts`` has one row per id, with the staged columns.  Only the number of pairs per pattern of agreement goes
    to the driver, at most 3 to the power of the number of fields.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    records = accounts.select("account_id", _folded("account_name").alias("_name"), *[_folded(c).alias(c) for c in FIELDS]).checkpoint()
    pairs = candidate_pairs(records.where("_name is not null"))
    left, right = (records.select(F.col("account_id").alias(key), F.struct(*FIELDS).alias(side))
                   for key, side in (("account_id", "left"), ("duplicate_id", "right")))
    agreement = F.array(*[F.coalesce((F.col(f"left.{c}") == F.col(f"right.{c}")).cast("int"), F.lit(-1)) for c in FIELDS])
    compared = (pairs.join(left, "account_id").join(right, "duplicate_id")
                .select("account_id", "duplicate_id", agreement.alias("pattern")).checkpoint())
    seen = compared.groupBy("pattern").count().collect()
    if not seen:
        return compared.select("account_id", "duplicate_id", F.lit(0.0).alias("match_score"))
    chance = []
    for field in FIELDS:
        values = records.where(F.col(field).isNotNull()).groupBy(field).count()
        n, squares = values.agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
        chance.append(min(max(squares / n**2, 1e-6), 0.99) if n else 0.5)
    match = agreement_weights(np.array([s.pattern for s in seen]), np.array([s["count"] for s in seen], float), np.array(chance))
    scores = accounts.sparkSession.createDataFrame(
        [(s.pattern, float(m)) for s, m in zip(seen, match) if m >= least_score], "pattern array<int>, match_score double")
    return compared.join(F.broadcast(scores), "pattern").select("account_id", "duplicate_id", "match_score")
