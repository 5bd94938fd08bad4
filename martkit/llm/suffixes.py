"""Exact substring de-duplication: bytes that belong to a string of ``MIN_BYTES`` bytes which a text with a
smaller ``doc_id`` also has.

Equal strings are found with the Burrows-Wheeler transform of the texts that may share some.  Starting from all
suffixes, strings are extended backwards by one byte at a time, breadth first.  The end of each new interval of
suffixes marks two neighbours whose common prefix is as long as the strings extended, so common prefixes come by
increasing length.  The search stops at ``MIN_BYTES``: neighbours without a mark then share at least that much.

Spark brings together what may be equal.  Each string of ``MIN_BYTES`` bytes has an anchor, the least hash of the
shorter runs of bytes in it, and equal strings have equal anchors.  Neighbouring strings mostly share theirs and
travel as one stretch.  Stretches whose anchor only one text has stay at home: a table of the places of shared
anchors, counted over all texts, tells which these are.  With more than some 100 GB of text its places run out, and
more stretches travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from martkit.llm.storage import mapped, new_folder, write_new
from martkit.llm.words import mix, utf8

MIN_BYTES = 50
# An anchor or string with more than one in HOT of all anchors is not left to a single task.
HOT = 1000
# The table has at most 2^MOST_BITS places, in files of 2^FILE_BITS.
MOST_BITS, FILE_BITS = 33, 23
# Bytes looked at together.
_PIECE, _BLOCK = 1 << 20, 1 << 18

_BYTE = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
# Bytes before the content of a stretch, and the content of a span that is known to go: its end.
_HEAD, _KNOWN = 8, 4


def _rolled(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    out, done = _BYTE[data], 1
    while done < size:
        step = min(done, size - done)
        out, done = out[:len(out) - step] * np.uint64(pow(_BASE, step, 2**64)) + out[step:], done + step
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _run_size(min_bytes: int) -> int:
    return 1 << max(0, (min_bytes // 3).bit_length() - 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them."""
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


def _pieces(batches, min_bytes: int):
    """Strings of ``min_bytes`` bytes, as (rows, bytes, row of each, its place in the bytes, offset in its text, anchor,
    whether another anchor begins).  Long texts come in several pieces, which overlap so that no string is lost."""
    size = _run_size(min_bytes)
    for rows in batches:
        data, offsets = utf8(rows.column("text"))
        for low in range(0, len(data), _PIECE):
            piece = data[low:low + _PIECE + min_bytes - 1]
            if len(piece) < min_bytes:
                continue
            first, last = np.searchsorted(offsets, [low, low + len(piece)], "right") - 1
            texts = np.arange(first, min(last + 1, rows.num_rows))
            begin = np.maximum(offsets[texts], low) - low
            sizes = np.maximum(np.minimum(offsets[texts + 1] - low, len(piece)) - begin - min_bytes + 1, 0)
            at, text = _ranges(begin, sizes), np.repeat(texts, sizes)
            if not len(at):
                continue
            # Hashed again, as minima are not spread evenly.
            anchor = mix(_least(_rolled(piece, size), min_bytes - size + 1)[at])
            begins = np.ones(len(at), bool)
            begins[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield rows, piece, text, at, at + low - offsets[text], anchor, begins


def _mark(texts: DataFrame, min_bytes: int, folder: str) -> tuple[int, dict[int, str], np.ndarray, float]:
    """Writes a table of the places, by hash, of anchors that two texts have: how many places there are as a power of
    two, its files, the places of very frequent anchors, and about how many anchors there are.  A file that would
    name too many places is left out; all of its places count."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    anchors = size * 2 / (min_bytes - _run_size(min_bytes) + 2)
    bits = min(max(int(64 * anchors).bit_length(), 10), MOST_BITS)
    each = min(bits, FILE_BITS)

    def count(batches):
        for _, _, text, _, _, anchor, begins in _pieces(batches, min_bytes):
            # An anchor counts once for each text.
            place = (anchor[begins] >> np.uint64(64 - bits)) << np.uint64(64 - MOST_BITS)
            place = np.unique(place | (text[begins] - text[0]).astype(np.uint64)) >> np.uint64(64 - MOST_BITS)
            files, cuts = np.unique(place >> np.uint64(each), return_index=True)
            # Three bytes hold FILE_BITS.
            low = (place & np.uint64((1 << each) - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(files.astype(np.int64)), pa.array([part.tobytes() for part in np.split(low, cuts[1:])], pa.binary())],
                ["file", "places"])

    def save(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << each, np.int64)
        for batch in batches:
            low = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64)
            np.add.at(counts, low @ [1, 1 << 8, 1 << 16], 1)
        shared = np.flatnonzero(counts > 1).astype(np.int32)
        name = write_new(folder, "anchors", [shared.tobytes()]) if len(shared) << 3 <= 1 << each else None
        hot = np.flatnonzero((counts > 1) & (counts * HOT > anchors)) + (key[0].as_py() << each)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int64()), pa.array([name], pa.string()), pa.array([hot.tolist()], pa.list_(pa.int64()))],
            ["file", "name", "hot"])

    found = (texts.select("text").mapInArrow(count, "file long, places binary").groupBy("file")
             .applyInArrow(save, "file long, name string, hot array<long>").collect())
    return bits, {f.file: f.name for f in found}, np.array(sorted(p for f in found for p in f.hot), np.int64), anchors


def _is_marked(place: np.ndarray, each: int, tables: dict[int, np.ndarray]) -> np.ndarray:
    out, order = np.zeros(len(place), bool), np.argsort(place >> each, kind="stable")
    files, cuts = np.unique((place >> each)[order], return_index=True)
    for file, chosen in zip(files.tolist(), np.split(order, cuts[1:])):
        shared = tables.get(file)
        if shared is None:
            out[chosen] = file in tables
        elif len(shared):
            low = (place[chosen] & ((1 << each) - 1)).astype(np.int32)
            out[chosen] = shared[np.minimum(np.searchsorted(shared, low), len(shared) - 1)] == low
    return out


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes of ``text`` (values below 512, the last one the only 0), and each one's rank."""
    n, done = len(text), 7
    padded, key = np.append(text, np.zeros(done, text.dtype)).astype(np.int64), np.zeros(n, np.int64)
    for k in range(done):
        key = (key << 9) | padded[k:k + n]
    order = np.argsort(key)
    begins = np.ones(n + 1, bool)
    begins[1:-1] = np.diff(key[order]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(begins[:-1])[np.cumsum(begins[:-1]) - 1]
    # Suffixes that are still equal are sorted by what follows, twice as far each time.
    open_ = np.flatnonzero(~(begins[:-1] & begins[1:]))
    while len(open_):
        at = order[open_]
        key = (rank[at] << 32) | rank[np.minimum(at + done, n - 1)]
        turn = np.argsort(key)
        key, at = key[turn], at[turn]
        order[open_] = at
        fresh = np.ones(len(at) + 1, bool)
        fresh[1:-1] = np.diff(key) != 0
        rank[at] = open_[np.flatnonzero(fresh[:-1])[np.cumsum(fresh[:-1]) - 1]]
        open_ = open_[~(fresh[:-1] & fresh[1:])]
        done *= 2
    return order, rank


def shared_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, least: int) -> np.ndarray:
    """Where, in the order of suffixes, one shares fewer than ``least`` values with the one before it."""
    n = len(text)
    before = rank[order - 1]
    marked = np.zeros(n + 1, bool)
    marked[[0, n]] = True
    low, high = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(least):
        owner = np.repeat(np.arange(len(low)), high - low)
        ahead = before[_ranges(low, high - low)]
        # The suffixes of an interval that the same value precedes are neighbours again, in the same order.
        if len(ahead) > n >> 4:
            owners = np.full(n, -1)
            owners[ahead] = owner
            ahead = np.flatnonzero(owners >= 0)
            owner = owners[ahead]
        else:
            turn = np.argsort(ahead)
            ahead, owner = ahead[turn], owner[turn]
        first = text[order[ahead]]
        begins = np.ones(len(ahead), bool)
        begins[1:] = (np.diff(ahead) != 1) | (np.diff(owner) != 0) | (first[1:] != first[:-1])
        low = ahead[begins]
        high = ahead[np.append(np.flatnonzero(begins)[1:], len(ahead)) - 1] + 1
        new = ~marked[high]
        low, high = low[new], high[new]
        marked[high] = True
        if not len(low):
            break
    return marked[:-1]


def _packed(copy: np.ndarray, start: np.ndarray, sizes: np.ndarray, content: np.ndarray) -> pa.Array:
    """One value for each stretch, as shuffled rows take less room with few columns: its text's hash, its start, and
    then ``sizes`` bytes of ``content``."""
    head = np.stack([copy, start], axis=1).astype("<i4").view(np.uint8).reshape(-1, _HEAD)
    ends = np.append(0, np.cumsum(sizes + _HEAD))
    out = np.empty(ends[-1], np.uint8)
    out[ends[:-1, None] + np.arange(_HEAD)] = head
    out[_ranges(ends[:-1] + _HEAD, sizes)] = content
    return pa.Array.from_buffers(pa.binary(), len(copy), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``_packed`` was given, with the offsets of the contents in place of their sizes."""
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64)
    data, sizes = np.frombuffer(data, np.uint8), np.diff(offsets) - _HEAD
    copy, start = data[offsets[:-1, None] + np.arange(_HEAD)].view("<i4").T
    return copy, start.astype(np.int64), np.append(0, np.cumsum(sizes)), data[_ranges(offsets[:-1] + _HEAD, sizes)]


def _compare(min_bytes: int):
    """Spans to remove, from stretches of bytes sorted by ``key``."""

    def distinct(data, offsets, key):
        """For each row, the first one with the same bytes and key."""
        sizes = np.diff(offsets)
        power = np.cumprod(np.full(sizes.max() + 1, _BASE, np.uint64))
        digest = mix(np.add.reduceat(_BYTE[data] * power[_ranges(np.zeros(len(sizes), np.int64), sizes)], offsets[:-1])) ^ mix(key.astype(np.uint64))
        _, first, group = np.unique(digest, return_index=True, return_inverse=True)
        first = first[group]
        same = sizes == sizes[first]
        # Equal hashes are not trusted: rows with other bytes stand for themselves.
        rows = np.flatnonzero(same)
        unequal = data[_ranges(offsets[:-1][rows], sizes[rows])] != data[_ranges(offsets[first[rows]], sizes[rows])]
        same[rows[np.add.reduceat(unequal, np.append(0, np.cumsum(sizes[rows])[:-1])) > 0]] = False
        return np.where(same, first, np.arange(len(sizes)))

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        doc_id, key = table.column("doc_id").chunk(0), table.column("key").to_numpy()
        copy, start, offsets, data = _unpacked(table.column("stretch").chunk(0))
        sizes = np.diff(offsets)
        age = pc.rank(doc_id, null_placement="at_start", tiebreaker="min").to_numpy().astype(np.int64)
        rep = distinct(data, offsets, key)
        eldest = np.full(len(key), len(key) + 1)
        np.minimum.at(eldest, rep, age)

        # One text of all different stretches, each ended by 1; values are bytes plus 2.
        rows = np.flatnonzero(rep == np.arange(len(rep)))
        place = np.cumsum(sizes[rows] + 1) - sizes[rows] - 1
        text = np.ones(place[-1] + sizes[rows[-1]] + 2, np.int16)
        text[_ranges(place, sizes[rows])] = data[_ranges(offsets[rows], sizes[rows])].astype(np.int16) + 2
        text[-1] = 0
        order, rank = suffix_array(text)
        first = np.flatnonzero(shared_prefixes(text, order, rank, min_bytes))
        owner = np.full(len(text), len(key) + 1)
        strings = sizes[rows] - min_bytes + 1
        owner[_ranges(place, strings)] = np.repeat(eldest[rows], strings)
        eldest_at = np.empty(len(text), np.int64)
        eldest_at[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(text))))

        # Strings that an earlier text has; those of one stretch overlap, so the first and the last tell the span.
        moved = np.zeros(len(key), np.int64)
        moved[rows] = place
        strings = sizes - min_bytes + 1
        row = np.repeat(np.arange(len(key)), strings)
        old = np.flatnonzero(eldest_at[_ranges(moved[rep], strings)] < age[row])
        found, low = np.unique(row[old], return_index=True)
        high = old[np.append(low[1:], len(old))[:len(low)] - 1]
        before = np.append(0, np.cumsum(strings)[:-1])[found]
        return pa.RecordBatch.from_arrays(
            [doc_id.take(pa.array(found)), pa.array(copy[found]), pa.array(start[found] + old[low] - before),
             pa.array(start[found] + high - before + min_bytes)], ["doc_id", "copy", "start", "end"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            known = pc.equal(pc.binary_length(batch.column("stretch")), _HEAD + _KNOWN)
            done = batch.filter(known)
            if done.num_rows:
                copy, start, _, end = _unpacked(done.column("stretch"))
                yield pa.RecordBatch.from_arrays(
                    [done.column("doc_id"), pa.array(copy), pa.array(start), pa.array(end.view("<i4").astype(np.int64))],
                    ["doc_id", "copy", "start", "end"])
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            # Blocks end where the key changes.
            key = batch.column("key").to_numpy()
            if held and size > _BLOCK:
                cut = int(np.searchsorted(key, held[-1].column("key")[-1].as_py(), "right"))
                held.append(batch.slice(0, cut))
                if cut == len(key):
                    size += batch.column("stretch").nbytes
                    continue
                yield spans(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.column("stretch").nbytes
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The parts of ``docs`` (``doc_id``, ``text``) that a text with a smaller ``doc_id`` also has: ``doc_id``,
    ``copy`` (a hash of the text) and ``spans``, a list of ``start`` and ``end`` in bytes of UTF-8, end excluded.

    Spans are in order and don't touch.  Texts without one have no row.  Texts with the same ``doc_id`` leave each
    other alone; a null ``doc_id`` is the smallest.  ``min_bytes`` is 8 at least.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    folder = new_folder(docs.sparkSession, "suffixes")
    texts, ids = docs.select("doc_id", F.hash("text").alias("copy"), "text"), docs.schema["doc_id"]
    bits, files, hot, anchors = _mark(texts, min_bytes, folder)
    each = min(bits, FILE_BITS)

    def frequent(batches):
        """Strings with a very frequent anchor, counted and with the smallest doc_id, over each piece."""
        for rows, data, text, at, _, anchor, _ in _pieces(batches, min_bytes):
            use = np.flatnonzero(np.isin((anchor >> np.uint64(64 - bits)).astype(np.int64), hot))
            if not len(use):
                continue
            age = pc.rank(rows.column("doc_id"), null_placement="at_start", tiebreaker="first").to_numpy().astype(np.int64)
            digest = _rolled(data, min_bytes)[at[use]]
            turn = np.lexsort((age[text[use]], digest))
            _, first, n = np.unique(digest[turn], return_index=True, return_counts=True)
            use = use[turn[first]]
            strings = data[at[use][:, None] + np.arange(min_bytes)]
            yield pa.RecordBatch.from_arrays(
                [pa.FixedSizeBinaryArray.from_buffers(pa.binary(min_bytes), len(use), [None, pa.py_buffer(strings.tobytes())]).cast(pa.binary()),
                 rows.column("doc_id").take(pa.array(text[use])), pa.array(n)], ["bytes", "doc_id", "n"])

    # Fewer than HOT times the strings of an anchor can be that frequent.
    known = [] if not len(hot) else (
        texts.mapInArrow(frequent, StructType().add("bytes", "binary").add(ids).add("n", "long")).groupBy("bytes")
        .agg(F.min(F.struct("doc_id")).alias("first"), F.sum("n").alias("n")).where(F.col("n") * HOT > anchors).collect())
    strings = np.frombuffer(b"".join(bytes(k.bytes) for k in known), np.uint8)
    digests = _rolled(strings, min_bytes)[::min_bytes] if known else np.empty(0, np.uint64)
    turn = np.argsort(digests)
    digests, strings = digests[turn], strings.reshape(-1, min_bytes)[turn]
    eldest = [known[k].first.doc_id for k in turn]

    def deal(batches):
        tables = {file: name and mapped(folder, name, np.int32) for file, name in files.items()}
        for rows, data, text, at, start, anchor, begins in _pieces(batches, min_bytes):
            lead = np.flatnonzero(begins)
            place = (anchor[lead] >> np.uint64(64 - bits)).astype(np.int64)
            marked, alone = _is_marked(place, each, tables), np.isin(place, hot)
            last = np.append(lead[1:], len(at)) - 1
            key, doc_id, copy = anchor[lead], rows.column("doc_id"), rows.column("copy").to_numpy()
            found = [(lead[marked & ~alone], last[marked & ~alone], key[marked & ~alone])]
            sure = np.empty(0, np.int64)
            if alone.any():
                # Strings with a very frequent anchor travel one by one, unless it is known who has them first.
                use = _ranges(lead[alone], (last - lead + 1)[alone])
                digest = _rolled(data, min_bytes)[at[use]]
                if len(digests):
                    k = np.minimum(np.searchsorted(digests, digest), len(digests) - 1)
                    same = np.flatnonzero(digests[k] == digest)
                    same = same[(data[at[use[same]][:, None] + np.arange(min_bytes)] == strings[k[same]]).all(axis=1)]
                    mine, first = doc_id.take(pa.array(text[use[same]])), pa.array(eldest, doc_id.type).take(pa.array(k[same]))
                    later = pc.if_else(pc.is_null(first), pc.is_valid(mine), pc.fill_null(pc.greater(mine, first), False))
                    sure = use[same[later.to_numpy(zero_copy_only=False)]]
                    rest = np.ones(len(use), bool)
                    rest[same] = False
                    use, digest = use[rest], digest[rest]
                found.append((use, use, digest))
            first, end, key = (np.concatenate(part) for part in zip(*found))
            sizes = at[end] - at[first] + min_bytes
            cut = np.ones(len(sure), bool)
            cut[1:] = (np.diff(sure) != 1) | (np.diff(text[sure]) != 0)
            low, high = sure[cut], sure[np.append(cut[1:], True)] if len(sure) else sure
            both = np.concatenate([first, low])
            content = np.concatenate([data[_ranges(at[first], sizes)], (start[high] + min_bytes).astype("<i4").view(np.uint8)])
            key = np.concatenate([key, mix(copy[text[low]].astype(np.uint64) + anchor[low])])
            yield pa.RecordBatch.from_arrays(
                [pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)), doc_id.take(pa.array(text[both])),
                 _packed(copy[text[both]], start[both], np.append(sizes, np.full(len(low), _KNOWN)), content)],
                ["key", "doc_id", "stretch"])

    dealt = StructType().add("key", "integer").add(ids).add("stretch", "binary")
    spans = StructType([ids]).add("copy", "integer").add("start", "long").add("end", "long")

    def join(batches):
        """Joins the spans of each text that overlap or touch."""
        for batch in batches:
            lists = batch.column("spans")
            start, end = (lists.flatten().field(c).to_numpy() for c in ("start", "end"))
            sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            # Far apart, so that spans of two texts never meet.
            shift = row * (int(end.max(initial=0)) + 2)
            reach = np.maximum.accumulate(end + shift)
            begins = np.ones(len(row), bool)
            begins[1:] = (start + shift)[1:] > reach[:-1]
            first = np.flatnonzero(begins)
            values = pa.StructArray.from_arrays(
                [pa.array(start[first]), pa.array((reach - shift)[np.append(first[1:], len(row)) - 1])], ["start", "end"])
            joined = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(sizes) + 1)).astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), joined], ["doc_id", "copy", "spans"])

    return (
        texts.mapInArrow(deal, dealt).repartition("key").sortWithinPartitions("key").mapInArrow(_compare(min_bytes), spans)
        .groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .mapInArrow(join, StructType([ids]).add("copy", "integer").add("spans", ArrayType(StructType().add("start", "long").add("end", "long"))))
    )


def cut_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every row of ``docs``: the UTF-8 bytes that stay when
    the spans of ``repeated_bytes`` go.  They may begin or end inside a character.  A null text counts as empty."""
    found = repeated_bytes(docs, min_bytes).select(F.col("doc_id").alias("other"), F.col("copy").alias("other_copy"), "spans")
    joined = (docs.select("doc_id", "text", F.hash("text").alias("copy"))
              .join(found, F.col("doc_id").eqNullSafe(F.col("other")) & (F.col("copy") == F.col("other_copy")), "left"))

    def cut(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            kept, removed, count = [], [], []
            for spans, low, high in zip(batch.column("spans").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                parts, at = [], low
                for span in spans or ():
                    parts.append(data[at:low + span["start"]].tobytes())
                    at = low + span["end"]
                parts.append(data[at:high].tobytes())
                kept.append(b"".join(parts))
                removed.append(high - low - len(kept[-1]))
                count.append(len(spans or ()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return joined.select("doc_id", "text", "spans").mapInArrow(cut, schema)
