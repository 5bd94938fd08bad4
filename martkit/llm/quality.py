"""Quality rules: does a text read more like trusted documents than like the raw corpus?

Words and word pairs are hashed into a fixed number of bins.  The bin shares of trusted
documents and of the whole corpus give one log-likelihood ratio per bin; a text's mean over its
n-grams is its score, and every text is held against the same threshold.  Only built-in
functions are used.  N-grams are exploded to rows and summed inside each task first, so that at
most ``BINS`` rows (when counting) or one row a document (when scoring) leave it.

The shares of trusted documents are smoothed towards the corpus by ``4 * BINS`` n-grams: the less
trusted text there is, the closer all scores are to zero, and with none every text passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 65536
PRIOR = 4 * BINS
THRESHOLD = -0.1
TRUSTED_ROWS = 20_000

_SPACE = r"\\x20\\x09-\\x0D"
WORDS = f"regexp_extract_all(coalesce(text, ''), '[^{_SPACE}]+', 0)"
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _positions() -> Column:
    """One row for each word of the array ``_words``, or one row if it is empty."""
    return F.explode(F.expr("sequence(0, greatest(size(_words) - 1, 0))")).alias("i")


def _bin(gram: str) -> Column:
    return F.expr(f"cast(xxhash64({gram}) & {BINS - 1} as int)")


_SINGLE, _PAIR = "get(_words, i)", "get(_words, i), get(_words, i + 1)"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds to ``docs``: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside three-word windows found twice or more); and the text's
    ``_words``.  A null or empty text has zeros.

    Windows are compared by a hash that leaves room for their position in the same 64 bits, so
    that one sort of plain numbers brings equal windows together.
    """
    # Each step reads the one before it more than once, which keeps Spark from pasting the step
    # into the lambda functions that use it and computing it again for every element.
    return (
        docs.withColumn("_words", F.expr(WORDS))
        .withColumn("_lines", F.expr(
            f"filter(split(coalesce(text, ''), '\\n', -1), x -> x rlike '[^{_SPACE}]')"))
        .withColumn("_h", F.expr("transform(_words, x -> xxhash64(x))"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.expr("cast(regexp_count(text, '[#*$%&|<>]') as long)"))
        .withColumn("n_dup_lines", F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)"))
        .withColumn("_bits", F.expr("length(bin(size(_h)))"))
        .withColumn("_triples", F.expr(
            "transform(slice(_h, 1, greatest(size(_h) - 2, 0)), (x, i) ->"
            " x ^ shiftleft(get(_h, i + 1), 7) ^ shiftleft(get(_h, i + 2), 13))"))
        .withColumn("_windows", F.expr(
            "if(size(array_distinct(_triples)) = size(_triples), array(),"
            " sort_array(transform(_triples, (x, i) -> shiftleft(x, _bits) | i)))"))
        .withColumn("_repeats", F.expr(
            "sort_array(transform(filter(_windows, (x, i) ->"
            " shiftright(x ^ get(_windows, i - 1), _bits) <=> 0L"
            " or shiftright(x ^ get(_windows, i + 1), _bits) <=> 0L),"
            " x -> x & (shiftleft(1L, _bits) - 1)))"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(_repeats, (x, i) -> least(3L, coalesce(get(_repeats, i + 1) - x, 3L))),"
            " 0L, (a, x) -> a + x)"))
        .na.fill(0, ["n_symbols"])
        .drop("_h", "_lines", "_bits", "_triples", "_windows", "_repeats")
    )


def bin_ratios(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with ``ratios``: the log-likelihood ratio of every bin, 0 where the bin is empty.

    ``trusted_ids`` names the trusted documents by ``doc_id``; at most ``TRUSTED_ROWS`` of them
    (those with the lowest hash) are used, so they can be sent to every task.  The raw counts
    cover all documents.
    """
    chosen = (trusted_ids.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS).withColumn("_trusted", F.lit(1)))
    words = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
        .select("_trusted", F.expr(WORDS).alias("_words"))
        .where("size(_words) > 0")
    )
    counts = (
        words.select("_trusted", "_words", _positions())
        .select("_trusted", F.explode(F.array(
            _bin(_SINGLE), F.when(F.expr("i + 1 < size(_words)"), _bin(_PAIR)))).alias("bin"))
        .where("bin is not null")
        .groupBy("bin").agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted"))
    )
    every = docs.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin"))
    return (
        every.join(counts, "bin", "left").na.fill(0)
        .agg(F.sum("raw").alias("n"), F.sum("trusted").alias("t"),
             F.sort_array(F.collect_list(F.struct("bin", "raw", "trusted"))).alias("bins"))
        .select(F.expr(
            f"transform(bins, b -> if(b.raw = 0, 0D, ln((b.trusted + {PRIOR} * (b.raw / n)) / (t + {PRIOR})"
            " / (b.raw / n))))").alias("ratios"))
    )


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the figures of ``text_statistics``, ``score``
    (the mean log-likelihood ratio of the text's n-grams) and ``passed`` (score at or above
    ``threshold``; a text without words scores 0 and passes).  Repeated rows and rows without a
    ``doc_id`` are judged like any other; an empty table gives an empty result."""
    ratios = bin_ratios(docs, trusted_ids).scalar()
    return (
        text_statistics(docs.select("doc_id", "text").withColumn("_row", F.monotonically_increasing_id()))
        .select("doc_id", "_row", *FIGURES, "_words", _positions())
        .withColumn("_ratios", ratios)
        .withColumn("_ratio", F.when(F.col("n_words") > F.col("i"), F.get("_ratios", _bin(_SINGLE))).otherwise(0.0)
                    + F.when(F.col("n_words") > F.col("i") + 1, F.get("_ratios", _bin(_PAIR))).otherwise(0.0))
        .groupBy("doc_id", "_row", *FIGURES)
        .agg((F.sum("_ratio") / F.greatest(2 * F.col("n_words") - 1, F.lit(1))).alias("score"))
        .drop("_row")
        .withColumn("passed", F.col("score") >= threshold)
    )
