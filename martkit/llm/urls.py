"""URL filter: rules for hosts and paths first, a classifier for the addresses that none covers.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted on a
small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096
LABELLED_ROWS = 10_000
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def split_url(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case) and
    ``path`` (from there up to ``?``, ``#`` or the end).  Without ``://``, or for null, both are empty."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    return (
        pages.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .withColumn("path", F.regexp_extract(F.regexp_replace(rest, r"(?s)^[^/?#]*", ""), r"(?s)^[^?#]*", 0))
    )


def match_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds ``rule``, the longest rule that fits, and ``ruling``, what it says; null if none fits.  A
    rule fits its host and all subdomains if the path starts with the rule's path."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        rule = F.when(fits & F.col("path").startswith(slash + path), text).otherwise(rule)
    says = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    return pages.withColumn("rule", rule).withColumn(
        "ruling", F.when(F.col("rule").isNotNull(), says[F.col("rule")]) if rules else F.lit(None).cast("string"))


def _with_grams(pages: DataFrame) -> DataFrame:
    address = "concat('^', host, path, '$')"
    grams = [f"transform(sequence(1, greatest(length({address}) - {n - 1}, 1)), i -> substr({address}, i, {n}))"
             for n in (3, 4)]
    return pages.withColumn("_grams", F.expr(f"concat({', '.join(grams)})"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to ``pages``, which has a
    ``url`` that may be null.

    ``labelled`` has ``url`` and ``verdict``; at most ``LABELLED_ROWS`` addresses (those with the lowest
    hash) are learned from.  With only one verdict among them, or none at all, an address that no
    rule covers gets that verdict, or ``allow``.
    """
    known = (labelled.where("verdict in ('allow', 'block') and url is not null").select("url", "verdict").distinct()
             .orderBy(F.xxhash64("url"), "url", "verdict").limit(LABELLED_ROWS))
    known = _with_grams(split_url(known)).withColumn("label", (F.col("verdict") == "block").cast("double")).persist()
    verdicts = [r.verdict for r in known.select("verdict").distinct().collect()]
    judged = match_rule(split_url(pages), RULES if rules is None else rules)
    if len(verdicts) == 2:
        steps = [HashingTF(inputCol="_grams", outputCol="_bins", numFeatures=BINS, binary=True),
                 LogisticRegression(featuresCol="_bins", regParam=0.001, maxIter=50, predictionCol="_block",
                                    probabilityCol="_p", rawPredictionCol="_raw")]
        judged = Pipeline(stages=steps).fit(known).transform(_with_grams(judged))
        learned = F.when(F.col("_block") == 1, "block").otherwise("allow")
    else:
        learned = F.lit(verdicts[0] if verdicts else "allow")
    known.unpersist()
    return (judged.withColumn("verdict", F.coalesce("ruling", learned))
            .drop("ruling", "_grams", "_bins", "_block", "_p", "_raw"))
