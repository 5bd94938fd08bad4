"""Token numbers in binary record files, with an offset index for reads in any order.

A file holds one record for each text, in ascending order of ``doc_id`` over all files::

    length      8 bytes, little-endian: bytes of the payload
    checksum    4 bytes: masked CRC-32 of the 8 bytes before
    payload     the token numbers, little-endian unsigned 16-bit or 32-bit, as ``width`` in the index says
    checksum    4 bytes: masked CRC-32 of the payload

A masked checksum is rotated right by 15 bits and moved by a constant, so that checksums of data that
hold checksums stay sound.  The index is a Parquet table beside the files: ``doc_id``, ``file``,
``offset`` and ``length`` of each record, its number of tokens, and the place of its file in order.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from martkit.llm.storage import mapped, new_folder, stored, write_new
from martkit.llm.words import text_slices

END = 0
_BLANK, _SPACE = re.compile(r" (?:\s|\Z)"), re.compile(r" (?=\S)")
#: Words that a worker remembers; beyond, it forgets those that it saw once.
REMEMBERED = 400_000


def masked(checksum: int) -> int:
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


class _Words(dict):
    """Numbers the words that it is asked for, in order, and lists the new ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class WordRuns:
    """Token numbers of texts given as words, with every distinct word encoded once.

    ``encode`` takes a list of new words and returns their numbers, one word after another, and how many each has."""

    def __init__(self, kind: np.dtype, encode):
        self.kind, self.encode = kind, encode
        self.words, self.ids, self.bounds = _Words(), np.empty(0, self.kind), np.zeros(1, np.int64)
        self.again = np.zeros(REMEMBERED, bool)

    def _forget(self):
        """Keeps the words that came up again, unless these are most of them."""
        kept = np.flatnonzero(self.again[:len(self.bounds) - 1])
        kept = kept[:0] if 2 * len(kept) > REMEMBERED else kept
        words, self.words = list(self.words), _Words()
        self.words.update((words[k], number) for number, k in enumerate(kept.tolist()))
        sizes = np.diff(self.bounds)[kept]
        self.ids, self.bounds = _gather(self.ids, self.bounds[kept], sizes), np.append(0, np.cumsum(sizes))
        self.again[:] = False

    def look_up(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All token numbers, and how many each text has."""
        if len(self.words) > REMEMBERED:
            self._forget()
        codes, known = [], len(self.words)
        for words in texts:
            codes += map(self.words.__getitem__, words)
        if self.words.new:
            (ids, sizes), self.words.new = self.encode(self.words.new), []
            self.ids = np.concatenate([self.ids, np.asarray(ids, self.kind)])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])
        codes = np.array(codes, np.int64)
        self.again[codes[codes < min(known, REMEMBERED)]] = True
        sizes = self.bounds[codes + 1] - self.bounds[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum([0, *map(len, texts)])
        return _gather(self.ids, self.bounds[codes], sizes), np.diff(total[ends])


class Encoder:
    """Encodes texts with a byte-level tokenizer.

    Such a tokenizer begins a new piece at every space before a visible character, so a text's tokens
    are those of the words cut there.  New words are encoded as one long text and told apart by the
    number of bytes that each token stands for.  Markers such as the one for the end of a text have a token of their
    own, and the text on either side is encoded on its own.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.markers = {t.content: number for number, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.marker = re.compile("(" + "|".join(map(re.escape, sorted(self.markers, key=len, reverse=True))) + ")")
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.sizes[number] = len(token)  # such a vocabulary writes every byte as one character
        self.runs = WordRuns(self.type, self._encode_words)

    def _encode_words(self, new: list) -> tuple[np.ndarray, np.ndarray]:
        # The few that have no space before them are encoded one by one and put in their places.
        apart = [k for k, w in enumerate(new) if w.__class__ is tuple]
        runs = [[self.markers[new[k][0]]] if len(new[k]) == 2 else self._ids(new[k][0]) for k in apart]
        later = [w for w in new if w.__class__ is str]
        joined = " " + " ".join(later) if later else ""
        ids = np.array(self._ids(joined), self.type)
        sizes = np.fromiter(map(len, later if joined.isascii() else map(str.encode, later)), np.int64, len(later)) + 1
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes), "left") + 1
        places = np.array(apart, np.int64) - np.arange(len(apart))  # among the words that have a space
        counts = np.insert(np.diff(cuts, prepend=0), places, [len(run) for run in runs])
        starts = np.repeat(np.append(0, cuts)[places], [len(run) for run in runs])
        return np.insert(ids, starts, [number for run in runs for number in run]), counts

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _cut(self, text: str) -> list:
        words = _SPACE.split(text) if _BLANK.search(text) else text.split(" ")
        words[0] = (words[0],)  # has no space before it
        return words

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token numbers, and how many each text has."""
        cut = []
        for text in texts:
            if any(marker in text for marker in self.markers):
                parts = self.marker.split(text)
                cut.append([word for k, part in enumerate(parts) for word in ([(part, "marker")] if k % 2 else self._cut(part))])
            else:
                cut.append(self._cut(text))
        return self.runs.look_up(cut)


@functools.lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``; null: empty) with the tokenizer file at ``tokenizer``,
    add ``end`` to each, and write the record files and their index to the new folder ``folder``.  Returns the
    index.  Rows with the same ``doc_id`` follow each other; a null ``doc_id`` comes first."""
    schema = (StructType([docs.schema["doc_id"]]).add("part", "integer").add("file", "string").add("offset", "long")
              .add("length", "long").add("width", "integer").add("first", "long").add("n_tokens", "long"))

    def write(batches):
        encode, part = encoder(tokenizer), TaskContext.get().partitionId()
        ids, lengths = [], []

        def records():
            for rows, _, _ in text_slices(batches):
                tokens, counts = encode.encode([t or "" for t in rows.column("text").to_pylist()])
                ids.append(rows.column("doc_id"))
                lengths.append(counts + 1)
                for run in np.split(tokens, np.cumsum(counts)[:-1]):
                    payload = np.append(run, encode.type.type(end)).tobytes()
                    size = struct.pack("<Q", len(payload))
                    yield b"".join((size, struct.pack("<I", masked(zlib.crc32(size))), payload,
                                    struct.pack("<I", masked(zlib.crc32(payload)))))

        name = write_new(folder, f"tokens-{part:05d}", records())
        width, before, offset = encode.type.itemsize, 0, 0
        for column, counts in zip(ids, lengths):
            n, own = len(counts), counts * width
            starts = np.concatenate([[0], np.cumsum(own + 16)])
            firsts = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays([
                column, pa.array(np.full(n, part, np.int32)), pa.array([name] * n), pa.array(offset + starts[:-1]), pa.array(own),
                pa.array(np.full(n, width, np.int32)), pa.array(before + firsts[:-1]), pa.array(counts)], schema.names)
            before, offset = before + int(firsts[-1]), offset + int(starts[-1])

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return stored(ordered.mapInArrow(write, schema), f"{folder}/index")


def read_record(data: np.ndarray, offset: int, width: int) -> np.ndarray:
    """The token numbers of the record at ``offset``; raises ValueError if a checksum is wrong."""
    head = data[offset:offset + 12].tobytes()
    size, check = struct.unpack("<QI", head)
    payload = data[offset + 12:offset + 12 + size]
    if masked(zlib.crc32(head[:8])) != check or \
            struct.pack("<I", masked(zlib.crc32(payload))) != data[offset + 12 + size:offset + 16 + size].tobytes():
        raise ValueError(f"damaged record at byte {offset}")
    return np.frombuffer(payload.tobytes(), f"<u{width}")


def read_tokens(index: DataFrame, folder: str, digest: bool = False) -> DataFrame:
    """Reads the records that ``index`` names, in any selection: its ``doc_id``, ``part`` and ``first`` (tokens
    before it in its file) with ``n_tokens`` as read and the ``tokens``, or with ``digest`` the unsigned CRC-32 of
    the tokens as little-endian 32-bit numbers, ``ids_crc32``."""
    value = ("ids_crc32", "long") if digest else ("tokens", "array<int>")

    def read(batches):
        name, data = None, None
        for batch in batches:
            out = []
            for file, offset, width in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "width"))):
                if file != name:
                    name, data = file, mapped(folder, file, np.uint8)
                out.append(read_record(data, offset, width))
            values = [zlib.crc32(t.astype("<u4")) for t in out] if digest else [t.astype(np.int32) for t in out]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "first")), pa.array([len(t) for t in out], pa.int64()),
                 pa.array(values, pa.int64() if digest else pa.list_(pa.int32()))],
                ["doc_id", "part", "first", "n_tokens", value[0]])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(
        read, f"doc_id {kind}, part int, first long, n_tokens long, {value[0]} {value[1]}")


def token_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the tokens of ``docs`` to a new folder and reads them back: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` (with the end token) and ``ids_crc32``."""
    folder = new_folder(docs.sparkSession, "tokens")
    read = read_tokens(write_tokens(docs, tokenizer, folder), folder, digest=True)
    read = stored(read, f"{folder}/read")
    # One row for each file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (read.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    return read.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
