"""Substring de-duplication: stretches of ``MIN_WORDS`` words or more that an earlier text already has.

Texts are compared by their windows of ``MIN_WORDS`` consecutive words, so that a copied passage is found
wherever it starts and ends; spacing and ASCII case don't matter.  The earliest occurrence of a window, by
``doc_id`` and position, stays.  Later ones overlap where a longer passage was copied and are joined.

Sending every window through a shuffle would take more room than the texts.  Each window therefore has an
anchor, the least hash among the shorter runs of words in it.  Neighbouring windows mostly share theirs, and
equal windows always do: only windows whose anchor occurs more than once are compared, in one row for each
stretch with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.llm.storage import mapped, new_folder, stored, write_new
from martkit.llm.words import hash_spans, mix, text_slices, utf8, word_bounds

MIN_WORDS = 25
# An anchor or window with more than one in HOT of all repeated anchors is not left to a single task.
HOT = 1000
# The repeated anchors are marked in a table of at most 2^MOST_BITS bits, in files of 2^FILE_BITS.
MOST_BITS, FILE_BITS = 31, 23

_WINDOW = np.dtype([("digest", "u8"), ("start", "i4"), ("end", "i4")])


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + words[k:k + len(out)]
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def _reach(min_words: int) -> int:
    """How many neighbouring windows one occurrence of an anchor can serve."""
    return min_words - min_words // 3 if min_words > 2 else min_words


def _anchored(batches, min_words: int):
    """Slices of rows with their windows: (rows, text number, first word in the text, anchor, whether another
    anchor begins, function that gives chosen windows as ``_WINDOW``)."""
    reach = _reach(min_words)
    for rows, data, offsets in text_slices(batches):
        starts, ends = word_bounds(data, offsets)
        if len(starts) < min_words:
            continue
        words, first = hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(rows.num_rows), np.diff(first))
        at = np.flatnonzero(np.arange(len(words)) + min_words <= first[1:][text])
        # Hashed again, as minima are not spread evenly.
        anchor = mix(_least(_rolled(words, min_words - reach + 1), reach)[at])
        text = text[at]
        begins = np.ones(len(at), bool)
        begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])

        def windows(chosen, data=data, offsets=offsets, starts=starts, ends=ends, words=words, at=at, text=text):
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            out, base = np.empty(len(chosen), _WINDOW), points[offsets[text[chosen]]]
            out["digest"] = _rolled(words, min_words)[at[chosen]]
            out["start"] = points[starts[at[chosen]]] - base
            out["end"] = points[ends[at[chosen] + min_words - 1]] - base
            return out

        yield rows, text, at - first[text], anchor, begins, windows


def _mark(anchors: DataFrame, count: int, folder: str) -> tuple[int, dict[int, str]]:
    """Writes a table of bits in which those of ``anchors`` are set: its size as a power of two, and its files."""
    bits = min(max(int(16 * count).bit_length(), 10), MOST_BITS)
    each = min(bits, FILE_BITS)

    def save(key, group):
        table = np.zeros(1 << each, bool)
        table[(group.column("place").to_numpy() & ((1 << each) - 1))] = True
        return pa.table({"file": [key[0].as_py()], "name": [write_new(folder, "anchors", [np.packbits(table).tobytes()])]})

    place = F.shiftrightunsigned("anchor", 64 - bits)
    files = (anchors.select(place.alias("place")).withColumn("file", F.shiftright("place", each))
             .groupBy("file").applyInArrow(save, "file long, name string").collect())
    return bits, {f.file: f.name for f in files}


def _marked(anchor: np.ndarray, bits: int, tables: dict[int, np.ndarray]) -> np.ndarray:
    each, out = min(bits, FILE_BITS), np.zeros(len(anchor), bool)
    place = (anchor >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(place >> each, kind="stable")
    files, cuts = np.unique((place >> each)[order], return_index=True)
    for file, chosen in zip(files.tolist(), np.split(order, cuts[1:])):
        if file in tables:
            low = place[chosen] & ((1 << each) - 1)
            out[chosen] = (tables[file][low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1
    return out


def _compare(ids: list, min_words: int):
    """Spans of repeated windows from rows sorted by ``key`` and place.  ``ids`` are the documents that keep
    the very frequent windows."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        doc_id, packed = (table.column(c).chunk(0) for c in ("doc_id", "windows"))
        key, copy, word, known = (table.column(c).to_numpy() for c in ("key", "copy", "word", "known"))
        data, offsets = utf8(packed)
        windows, bounds = data.view(_WINDOW), offsets // _WINDOW.itemsize
        row = np.repeat(np.arange(len(key)), np.diff(bounds))
        place = word[row] + np.arange(len(row)) - bounds[row]
        code = doc_id.dictionary_encode(null_encoding="encode").indices.to_numpy()
        # The first of equal windows is the earliest, as the rows are in order.
        order = np.argsort(windows["digest"], kind="stable")
        begins = np.ones(len(order), bool)
        begins[1:] = np.diff(windows["digest"][order]) != 0
        kept = np.empty(len(order), np.int64)
        kept[order] = order[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        same = (code[row] == code[row[kept]]) & (copy[row] == copy[row[kept]])
        repeated = np.flatnonzero((known[row] >= 0) | ~same | (place >= place[kept] + min_words))
        # The windows of a row are so close that those between two repeated ones are covered.
        _, low = np.unique(row[repeated], return_index=True)
        high = repeated[np.append(low[1:], len(repeated))[:len(low)] - 1]
        low = repeated[low]
        source = np.where(known[row[low]] >= 0, len(key) + known[row[low]], row[kept[low]])
        take = pa.array(row[low])
        return pa.RecordBatch.from_arrays([
            doc_id.take(take), pa.array(copy[row[low]]), pa.array(place[low]), pa.array(place[high] + min_words),
            pa.array(windows["start"][low].astype(np.int64)), pa.array(windows["end"][high].astype(np.int64)),
            pa.concat_arrays([doc_id, pa.array(ids, doc_id.type)]).take(pa.array(source))],
            ["doc_id", "copy", "low", "high", "start", "end", "first_doc_id"])

    def run(batches):
        # Rows with the last key of a batch wait for the next one.
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (held and held[-1].column("key")[-1].as_py() != key[0]):
                yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of ``docs`` (``doc_id``, ``text``) that an earlier text, or an earlier part of the same
    one, already has: ``doc_id``, ``copy`` (a hash of the text), ``start`` and ``end`` (code points from 0, end
    excluded), ``words`` and ``first_doc_id`` (where the passage's first ``min_words`` words occur first).

    Null and empty texts have no passages.  Rows that repeat both ``doc_id`` and text are one
    document; a null ``doc_id`` ranks first.
    """
    folder, reach = new_folder(docs.sparkSession, "passages"), _reach(min_words)
    texts, ids = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text"), docs.schema["doc_id"]

    def count(batches):
        for _, _, _, anchor, begins, _ in _anchored(batches, min_words):
            first = np.flatnonzero(begins)
            # One occurrence serves up to ``reach`` windows.
            n = -(-np.diff(np.append(first, len(anchor))) // reach)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(n)], ["anchor", "n"])

    anchors = stored(texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
                     .where("n > 1"), f"{folder}/anchors")
    distinct, total = anchors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits, files = _mark(anchors, distinct, f"{folder}/marks")
    # Fewer than HOT anchors can have that many occurrences.
    hot = np.sort(np.array([a.anchor for a in anchors.where(F.col("n") * HOT > total).collect()], np.int64).view(np.uint64))

    def frequent(batches):
        for rows, text, word, anchor, _, windows in _anchored(batches, min_words):
            use = np.flatnonzero(np.isin(anchor, hot))
            # Equal windows are counted here first, and the earliest is named.
            rank = np.empty(rows.num_rows, np.int64)
            rank[pc.sort_indices(rows.select(["doc_id", "copy"]), [("doc_id", "ascending"), ("copy", "ascending")],
                                 null_placement="at_start").to_numpy()] = np.arange(rows.num_rows)
            digest = windows(use)["digest"]
            order = np.lexsort((word[use], rank[text[use]], digest))
            digest, first, n = np.unique(digest[order], return_index=True, return_counts=True)
            use = use[order[first]]
            take = pa.array(text[use])
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest.view(np.int64)), rows.column("doc_id").take(take), rows.column("copy").take(take),
                 pa.array(word[use]), pa.array(n)], ["digest", "doc_id", "copy", "word", "n"])

    found = [] if not len(hot) else (
        texts.mapInArrow(frequent, StructType().add("digest", "long").add(ids).add("copy", "long").add("word", "long").add("n", "long"))
        .groupBy("digest").agg(F.min(F.struct("doc_id", "copy", "word")).alias("kept"), F.sum("n").alias("n"))
        .where((F.col("n") > 1) & (F.col("n") * HOT > total)).collect())
    found.sort(key=lambda f: f.digest % 2**64)
    digests = np.array([f.digest for f in found], np.int64).view(np.uint64)
    kept_copy, kept_word = (np.array([f.kept[c] for f in found], np.int64) for c in ("copy", "word"))
    names = list(dict.fromkeys(f.kept.doc_id for f in found))
    number = {name: k for k, name in enumerate(names)}
    kept_name = np.array([number[f.kept.doc_id] for f in found], np.int64)

    def deal(batches):
        tables = {file: mapped(f"{folder}/marks", name, np.uint8) for file, name in files.items()}
        for rows, text, word, anchor, begins, windows in _anchored(batches, min_words):
            first = np.flatnonzero(begins)
            run = np.cumsum(begins) - 1
            use = np.flatnonzero(_marked(anchor[first], bits, tables)[run])
            chosen, copy = windows(use), rows.column("copy").to_numpy()
            known = np.full(len(use), -1, np.int64)
            if len(digests):
                at = np.minimum(np.searchsorted(digests, chosen["digest"]), len(digests) - 1)
                is_known = digests[at] == chosen["digest"]
                own = pc.index_in(rows.column("doc_id"), pa.array(names, rows.column("doc_id").type)).fill_null(-1).to_numpy()
                same = (own[text[use]] == kept_name[at]) & (copy[text[use]] == kept_copy[at])
                stays = is_known & same & (word[use] < kept_word[at] + min_words)
                known = np.where(is_known, kept_name[at], -1)[~stays]
                use, chosen = use[~stays], chosen[~stays]
            alone = np.isin(anchor[use], hot) & (known < 0)
            cut = np.ones(len(use), bool)
            cut[1:] = ((np.diff(use) != 1) | (np.diff(run[use]) != 0) | (np.diff(known) != 0) | alone[1:]
                       | ((use - first[run[use]]) % reach == 0)[1:])
            cut = np.flatnonzero(cut)
            lead = use[cut]
            key = np.where(known[cut] >= 0, mix(copy[text[lead]].view(np.uint64) + word[lead].astype(np.uint64)),
                           np.where(alone[cut], chosen["digest"][cut], anchor[lead]))
            ends = (np.append(cut, len(use)) * _WINDOW.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(ends), pa.py_buffer(chosen.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), rows.column("doc_id").take(pa.array(text[lead])), pa.array(copy[text[lead]]),
                 pa.array(word[lead]), pa.array(known[cut]), packed], ["key", "doc_id", "copy", "word", "known", "windows"])

    dealt = StructType().add("key", "long").add(ids).add("copy", "long").add("word", "long").add("known", "long").add("windows", "binary")
    spans = (StructType([ids]).add("copy", "long").add("low", "long").add("high", "long").add("start", "long")
             .add("end", "long").add("first_doc_id", ids.dataType))
    before = Window.partitionBy("doc_id", "copy").orderBy("low", "high")
    return (
        texts.mapInArrow(deal, dealt).repartition("key").sortWithinPartitions("key", "doc_id", "copy", "word")
        .mapInArrow(_compare(names, min_words), spans)
        .withColumn("_gap", F.coalesce(
            F.col("low") > F.max("high").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)))
        .withColumn("_run", F.sum(F.col("_gap").cast("int")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "copy", "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("high") - F.min("low")).alias("words"),
             F.min_by("first_doc_id", "low").alias("first_doc_id"))
        .drop("_run")
    )


def remove_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the repeated passages, with the columns that they came with.  A text of which
    nothing but white space is left goes, unless it had none to begin with."""
    spans = (repeated_passages(docs, min_words).groupBy("doc_id", "copy")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
             .select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "_spans"))
    # What stays lies between the end of one span and the start of the next.
    rest = F.expr(
        "concat(array_join(transform(_spans, (s, i) -> substr(doc.text,"
        " int(if(i = 0, 0, get(_spans, i - 1).end)) + 1,"
        " int(s.start - if(i = 0, 0, get(_spans, i - 1).end)))), ''),"
        " substr(doc.text, int(element_at(_spans, -1).end) + 1))")
    return (
        docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
        .join(spans, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_copy")), "left")
        .withColumn("rest", F.when(F.col("_spans").isNull(), F.col("doc.text")).otherwise(rest))
        .where("_spans is null or rest rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
        .select(*[F.col("rest").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
    )
