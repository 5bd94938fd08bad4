"""Language identification in two steps: first the family, then the language within it.

Texts are described by the shares of their letter trigrams, hashed into ``BINS`` bins.  Linear
support vector machines, one for each pair of families and one for each pair of languages of the
same family, vote; closely related languages are thus told apart by machines that saw nothing
else.  They are fitted on at most ``SAMPLE_ROWS`` labelled texts of each language (those with the
lowest hash); prediction reads every whole text once, as bytes, with numpy.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.llm.words import mix, text_slices

BINS = 4096
SAMPLE_ROWS = 500
UNKNOWN = "und"

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi bn mr ne ur pa gu",
    "semitic": "ar he am mt",
}
# Brings the short vectors of trigram shares to about unit length.
_SCALE = np.float32(20)
_MACHINE = pa.schema({"machine": pa.string(), "weights": pa.list_(pa.float64())})
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each trigram of bytes, and the text that it belongs to.

    ASCII and Latin-1 letters are lower-cased and all other ASCII counts as a space; trigrams
    without a letter, or across texts, are left out.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = 32
    fold[65:91] = fold[97:123] = np.arange(97, 123)
    letters = fold[data]
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    letters[capital] |= 0x20
    wide = letters.astype(np.uint64)
    code = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    use = (code != 0x202020) & (text[:-2] == text[2:])
    return (mix(code[use]) & np.uint64(BINS - 1)).astype(np.int32), text[:-2][use]


def _shares(batches):
    for rows, data, offsets in text_slices(batches):
        bins, text = _trigrams(data, offsets)
        counts = np.bincount(text * BINS + bins, minlength=rows.num_rows * BINS).reshape(-1, BINS)
        shares = (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)
        sizes = np.arange(0, shares.size + 1, BINS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("lang"), pa.ListArray.from_arrays(sizes, pa.array(shares.ravel()))], ["lang", "shares"])


def _fit_machine(key: tuple, table: pa.Table) -> pa.Table:
    """The linear machine between two classes: dual coordinate descent on the squared hinge loss,
    with both classes given the same weight in all."""
    machine = key[0].as_py()
    data = table.column("shares").combine_chunks().values.to_numpy(zero_copy_only=False).reshape(-1, BINS)
    side = np.where(table.column("second").to_numpy(), 1.0, -1.0)
    data = np.hstack([data * _SCALE, np.ones((len(data), 1), np.float32)])
    slack = np.where(side > 0, (side > 0).mean(), (side < 0).mean()) / 20
    norms, dual, weights = (data * data).sum(1) + slack, np.zeros(len(data)), np.zeros(BINS + 1)
    order = np.random.default_rng(0)
    for _ in range(20):
        for i in order.permutation(len(data)):
            step = (side[i] * (data[i] @ weights) - 1 + slack[i] * dual[i]) / norms[i]
            new = max(dual[i] - step, 0.0)
            weights += (new - dual[i]) * side[i] * data[i]
            dual[i] = new
    return pa.table({"machine": [machine], "weights": [weights * np.append(np.full(BINS, _SCALE), 1)]}, schema=_MACHINE)


def fit_languages(labelled: DataFrame) -> dict:
    """A model from rows of ``doc_id``, ``text`` and ``lang``; rows without text or language teach
    nothing.  The model is a small dictionary that is sent along with the tasks."""
    spark, place = labelled.sparkSession, F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    known = (labelled.where("lang is not null and doc_id is not null")
             .select("doc_id", "lang", place.alias("_place")))
    counts = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("texts")).collect()
    languages = sorted(r.lang for r in counts)
    # About twice the texts needed go on to be ranked, however many a language has.
    below = spark.createDataFrame([(r.lang, (2 * SAMPLE_ROWS << 30) // r.texts + 1) for r in counts],
                                  "lang string, _below long")
    order = Window.partitionBy("lang").orderBy("_place", "doc_id")
    chosen = (known.join(F.broadcast(below), "lang").where("_place < _below").select("doc_id", "lang", "_place").distinct()
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE_ROWS).select("doc_id", "lang"))
    sample = labelled.where("text is not null").select("doc_id", "lang", "text").join(
        F.broadcast(chosen), ["doc_id", "lang"])
    members: dict[str, list[str]] = {}
    for lang in languages:
        members.setdefault(_FAMILY.get(lang, lang), []).append(lang)
    # What each language's texts teach: (machine, whether they are its second class).
    lessons = {lang: [] for lang in languages}
    for group, owners in [("", members),
                          *((f, {lang: [lang] for lang in own}) for f, own in members.items())]:
        for first, second in combinations(owners, 2):
            for name in (first, second):
                for lang in owners[name]:
                    lessons[lang].append(("\0".join((group, first, second)), name == second))
    taught = [(lang, machine, second) for lang, own in lessons.items() for machine, second in own]
    if not taught:
        return {"members": members, "machines": {}}
    taught = spark.createDataFrame(taught, "lang string, machine string, second boolean")
    fitted = (
        sample.select("lang", "text").mapInArrow(_shares, "lang string, shares array<float>")
        .join(F.broadcast(taught), "lang")
        .groupBy("machine").applyInArrow(_fit_machine, "machine string, weights array<double>")
    )
    machines: dict[str, list] = {}
    for row in fitted.collect():
        group, first, second = row.machine.split("\0")
        machines.setdefault(group, []).append((first, second, np.array(row.weights[:-1]), row.weights[-1]))
    return {"members": members, "machines": machines}


def _vote(names: list[str], machines: list, means) -> tuple[np.ndarray, np.ndarray]:
    """The winner's index for each text, and how sure its closest win was (0.5 to 1)."""
    n = means(None)
    votes, margin = np.zeros((n, len(names))), np.full((n, len(names)), 40.0)
    for first, second, weights, intercept in machines:
        side = means(weights) + intercept
        for name, value in ((first, -side), (second, side)):
            k = names.index(name)
            votes[:, k] += value > 0 if name == second else value >= 0
            margin[:, k] = np.minimum(margin[:, k], np.abs(value))
    best = votes.argmax(1)
    return best, 1 / (1 + np.exp(-2 * margin[np.arange(n), best]))


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs``.  A text that is null or has no letter
    gets ``und`` and 0, as does every text if the model knows no language."""
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score")]
    schema = StructType(list(kept)).add("lang_pred", "string").add("score", "double")
    members, machines = model["members"], model["machines"]
    families = list(members)

    def predict(batches):
        for rows, data, offsets in text_slices(batches):
            bins, text = _trigrams(data, offsets)
            total = np.maximum(np.bincount(text, minlength=rows.num_rows), 1)

            def means(weights):
                return rows.num_rows if weights is None else np.bincount(text, weights[bins], rows.num_rows) / total

            names, scores = np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows)
            if families:
                best, sure = _vote(families, machines.get("", []), means)
                for k in np.unique(best):
                    own = members[families[k]]
                    lang, within = _vote(own, machines.get(families[k], []), means)
                    here = best == k
                    names[here] = np.array(own, object)[lang[here]]
                    scores[here] = np.minimum(sure, within)[here]
            ascii_letters = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
            for i in np.flatnonzero(ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]]):
                if not any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))):
                    names[i], scores[i] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [rows.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return docs.select([f.name for f in kept]).mapInArrow(predict, schema)
