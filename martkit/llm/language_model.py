"""Scoring texts with an interpolated modified Kneser-Ney bigram model.

Words and word pairs are counted in Spark: tasks send on distinct values with their counts, dealt out
by ranges of their hashes, and each range is merged into a sorted array in a file of the shared folder.
The tasks that score texts map these files into memory, so that the model is neither sent through the
driver nor copied for each worker, and may be larger than memory.

A word's number is its place among the sorted hashes of all words, and a pair is known by both numbers.
A-Z count as a-z, and every text ends with an end token, which counts as a word.  The counts cover all
training texts; no pair is pruned.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.llm.storage import mapped, new_folder, write_new
from martkit.llm.words import hash_words, mix, text_slices

END = np.uint64(0x454E44)
#: Characters of training text for each file of words, and of pairs.
WORD_FILE, PAIR_FILE = 1 << 24, 1 << 23
#: Distinct values that a counting task holds before it sends them on.
HELD = 1 << 19

_WORDS = (("key", "u8"), ("n", "i8"))
_PAIRS = (("key", "u8"), ("n", "i4"))
# Held for every word, so that an entry's place is the word's number.
_STATS = (("total", "i8"), ("ones", "i4"), ("twos", "i4"), ("more", "i4"), ("before", "i4"))


def _merged(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rows with the same ``key`` summed up, in the order of the keys."""
    order = np.argsort(columns["key"])
    keys = columns["key"][order]
    if not len(keys):
        return columns
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return {name: keys[first] if name == "key" else np.add.reduceat(values[order], first)
            for name, values in columns.items()}


def _counted(slices, files: int):
    """Record batches of distinct keys with their counts, merged over slices up to ``HELD`` keys."""
    held = {"key": np.empty(0, np.uint64), "n": np.empty(0, np.int64)}
    for keys in slices:
        keys, counts = np.unique(keys, return_counts=True)
        held = {"key": np.concatenate([held["key"], keys]), "n": np.concatenate([held["n"], counts])}
        if len(held["key"]) > 2 * HELD:
            held = _merged(held)
            if len(held["key"]) > HELD:
                yield _dealt(held, files)
                held = {name: values[:0] for name, values in held.items()}
    yield _dealt(_merged(held), files)


def _dealt(columns: dict[str, np.ndarray], files: int, top: int = 2**32) -> pa.RecordBatch:
    """With ``file``, the range that each key lies in: of hashes, or of numbers below ``top``."""
    keys = columns["key"] >> np.uint64(32) if top == 2**32 else columns["key"]
    file = keys * np.uint64(files) // np.uint64(top)
    return pa.RecordBatch.from_arrays(
        [pa.array(file.astype(np.int64)), *(pa.array(v.view(np.int64)) for v in columns.values())],
        ["file", *columns])


def _write(rows: DataFrame, folder: str, kinds: tuple) -> list:
    """Merge the rows of each ``file`` into a sorted array and write it; returns the files in order."""

    def save(key: tuple, group: pa.Table) -> pa.Table:
        merged = _merged({name: group.column(name).to_numpy().view("u8" if name == "key" else "i8")
                          for name in group.column_names if name != "file"})
        data = np.empty(len(merged["key"]), np.dtype(list(kinds)))
        for name, _ in kinds:
            data[name] = merged[name]
        number = key[0].as_py()
        counts = np.bincount(np.minimum(merged["n" if "n" in merged else "before"], 5), minlength=6)[1:]
        return pa.table({
            "file": [number], "entries": [len(data)], "name": [write_new(folder, str(number), [data.tobytes()])],
            "total": [int(merged["n"].sum()) if "n" in merged else 0], "counts": [counts.tolist()]})

    written = rows.groupBy("file").applyInArrow(
        save, "file long, entries long, name string, total long, counts array<long>")
    return sorted(written.collect(), key=lambda f: f.file)


class _Arrays:
    """A sorted array over several mapped files."""

    def __init__(self, folder: str, files: tuple, kinds: tuple):
        self.parts = [mapped(folder, name, np.dtype(list(kinds))) for name, _ in files]
        self.bases = np.cumsum([0, *(n for _, n in files)])
        self.lows = [part["key"][0] for part in self.parts] if "key" in dict(kinds) else None

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of sorted ``keys``; -1 where absent."""
        out = np.full(len(keys), -1, np.int64)
        cuts = np.append(np.searchsorted(keys, np.array(self.lows, np.uint64)), len(keys))
        for part, base, a, b in zip(self.parts, self.bases, cuts, cuts[1:]):
            if a == b:
                continue
            at = np.minimum(np.searchsorted(part["key"], keys[a:b]), len(part) - 1)
            out[a:b] = np.where(part["key"][at] == keys[a:b], at + base, -1)
        return out

    def values(self, places: np.ndarray) -> np.ndarray:
        """The entries at ``places``, which ascend but for -1; zeros for -1."""
        out = np.zeros(len(places), self.parts[0].dtype)
        known = np.flatnonzero(places >= 0)
        cuts = np.searchsorted(places[known], self.bases)
        for part, base, a, b in zip(self.parts, self.bases, cuts, cuts[1:]):
            if a < b:
                out[known[a:b]] = part[places[known[a:b]] - base]
        return out


@functools.lru_cache(6)
def _arrays(folder: str, files: tuple, kinds: tuple) -> _Arrays:
    return _Arrays(folder, files, kinds)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = hash_words(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _numbered(batches, words: _Arrays | None):
    """For slices of texts: rows, bounds, the numbers of their distinct words (-1: unknown), and each token's
    index among these."""
    for rows, data, offsets in text_slices(batches):
        tokens, bounds = _tokens(data, offsets)
        known, place = np.unique(tokens, return_inverse=True)
        yield rows, bounds, words.find(known) if words else np.full(len(known), -1), place


def _before(values: np.ndarray, bounds: np.ndarray, start) -> np.ndarray:
    """The value of the token before each; ``start`` for a text's first."""
    before = np.roll(values, 1)
    before[bounds[:-1]] = start
    return before


def _pair_keys(before: np.ndarray, number: np.ndarray) -> np.ndarray:
    return mix((before.astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64))


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undoes ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _discounts(n) -> list[float]:
    """What n-grams found once, twice, and more often lose, from how many are found 1 to 4 times."""
    if min(n[:3]) == 0:
        return [0.5, 0.5, 0.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def train(docs: DataFrame) -> dict:
    """Count the texts of ``docs`` and write the model; returns what ``score`` needs to find it."""
    spark = docs.sparkSession
    folder, texts = new_folder(spark, "bigrams"), docs.select("text")
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    word_files, pair_files = size // WORD_FILE + 1, size // PAIR_FILE + 1

    def count_words(batches):
        yield from _counted((_tokens(data, offsets)[0] for _, data, offsets in text_slices(batches)), word_files)

    written = _write(texts.mapInArrow(count_words, "file long, key long, n long"), folder, _WORDS)
    written = [f for f in written if f.entries]
    words = tuple((f.name, f.entries) for f in written)
    start = sum(n for _, n in words)
    model = {"folder": folder, "words": words, "vocabulary": start, "tokens": sum(f.total for f in written)}
    if not words:
        return model

    def count_pairs(batches):
        slices = _numbered(batches, _arrays(folder, words, _WORDS))
        yield from _counted((_pair_keys(_before(number[place], bounds, start), number[place])
                             for _, bounds, number, place in slices), pair_files)

    written = [f for f in _write(texts.mapInArrow(count_pairs, "file long, key long, n long"), folder, _PAIRS) if f.entries]
    pairs = tuple((f.name, f.entries) for f in written)
    model |= {"pairs": pairs, "kinds": sum(n for _, n in pairs),
              "discounts": _discounts([sum(f.counts[k] for f in written) for k in range(4)])}

    def pair_statistics(batches):
        for batch in batches:
            for name in batch.column("name").to_pylist():
                data = mapped(folder, name, np.dtype(list(_PAIRS)))
                pair, n = _unmix(data["key"]), data["n"].astype(np.int64)
                none = np.zeros(len(n), np.int64)
                both = {"key": np.concatenate([pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)]),
                        "total": np.concatenate([n, none]), "ones": np.concatenate([n == 1, none]),
                        "twos": np.concatenate([n == 2, none]), "more": np.concatenate([n > 2, none]),
                        "before": np.concatenate([none, none + 1])}
                yield _dealt(_merged(both), word_files, start + 1)

    names = spark.createDataFrame([(name,) for name, _ in pairs], "name string").repartition(len(pairs))
    fields = ", ".join(f"{name} long" for name in ("key", *dict(_STATS)))
    written = _write(names.mapInArrow(pair_statistics, f"file long, {fields}"), folder, _STATS)
    found = [sum(f.counts[k] for f in written) for k in range(5)]
    lower = _discounts(found)
    taken = found[0] * lower[0] + found[1] * lower[1] + sum(found[2:]) * lower[2]
    return model | {"stats": tuple((f.name, f.entries) for f in written), "lower": lower,
                    "spread": taken / model["kinds"]}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """Adds to ``docs``: ``n_tokens`` (words and the end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and ``score`` (log10
    probability by the model).  A null text counts as empty: its only token is the end."""
    added = (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"))
    kept = [f for f in docs.schema if f.name not in dict(added)]
    schema = StructType(list(kept))
    for name, kind in added:
        schema = schema.add(name, kind)
    total, vocabulary = model["tokens"], model["vocabulary"]

    def probabilities(number, place, bounds):
        pairs = _arrays(model["folder"], model["pairs"], _PAIRS)
        stats = _arrays(model["folder"], model["stats"], _STATS).values(np.append(number, vocabulary))
        cut, lower = np.array([0.0, *model["discounts"]]), np.array([0.0, *model["lower"]])
        after = stats["before"]
        base = (after - lower[np.minimum(after, 3)]) / model["kinds"] + model["spread"] / (vocabulary + 1)
        seen = np.maximum(stats["total"], 1)
        rest = np.where(stats["total"] > 0, (
            cut[1] * stats["ones"] + cut[2] * stats["twos"] + cut[3] * stats["more"]) / seen, 1.0)
        context = _before(place, bounds, len(number))
        numbers = np.append(number, vocabulary)
        known = np.flatnonzero((numbers[place] >= 0) & (numbers[context] >= 0))
        keys = _pair_keys(numbers[context[known]], numbers[place[known]])
        order = np.argsort(keys)
        n = np.zeros(len(place), np.int64)
        n[known[order]] = pairs.values(pairs.find(keys[order]))["n"]
        return (n - cut[np.minimum(n, 3)]) / seen[context] + rest[context] * base[place]

    def measure(batches):
        words = _arrays(model["folder"], model["words"], _WORDS) if total else None
        for rows, bounds, number, place in _numbered(batches, words):
            counts = words.values(number)["n"] if total else np.zeros(len(number), np.int64)
            plain = np.log10((counts + 1) / (total + vocabulary + 1))
            full = np.log10(probabilities(number, place, bounds)) if total else np.zeros(len(place))
            sums = [np.add.reduceat(values, bounds[:-1]) for values in ((counts > 0).astype(np.int64)[place], plain[place], full)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(f.name) for f in kept), pa.array(np.diff(bounds)), pa.array(sums[0]),
                 pa.array(np.full(rows.num_rows, total)), pa.array(sums[1]), pa.array(sums[2])], schema.names)

    return docs.select([f.name for f in kept]).mapInArrow(measure, schema)
