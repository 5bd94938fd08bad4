"""SentencePiece encoding and decoding of whole texts, giant ones in parallel chunks.

The tokenizer merges pieces by rank, and its vocabulary has no piece that goes on past the end of a
word into the space after it, so every distinct word is encoded once within a task.  The file is
checked for such pieces when it is opened.  Texts of more than ``GIANT`` characters are cut into chunks
of equal length, wherever that falls.  A max-plus scan over the chunks finds the piece at each border
(see ``piece_paths``), and any task can then encode any chunk, also those of a text without spaces.
"""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from martkit.llm.piece_paths import SPACE, PiecePaths, borders
from martkit.llm.tokens import WordRuns
from martkit.llm.words import text_slices

GIANT = 1 << 16
#: Put before a chunk, so that its first piece isn't merged with the space that the model puts before every text.
#: No longer piece holds this character.
MARK = "\x01"

_WORD = re.compile(r" [ ]*[^ ]*")


class PieceEncoder:
    """Token numbers of texts, with every distinct word encoded once."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece of this vocabulary crosses from a word into a space")
        if any(MARK in piece and piece != MARK for piece in pieces):
            raise ValueError("a piece of this vocabulary holds the character that marks a chunk")
        self.paths = PiecePaths(self.model)
        self.runs = WordRuns(np.dtype(np.int32), self._encode_words)
        self.space = self.model.piece_to_id(SPACE)

    def _encode_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        # The model puts a space before every text; alone, that space would be dropped.
        runs = [ids or [self.space] for ids in self.model.encode(words, num_threads=1)]
        return list(itertools.chain.from_iterable(runs)), list(map(len, runs))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token numbers, and how many each text has."""
        return self.runs.look_up([
            [] if not text else [text] if SPACE in text else text.split(" ") if "  " not in text and text[0] != " " and text[-1] != " "
            else [word[1:] for word in _WORD.findall(" " + text)] for text in texts])


@functools.lru_cache(1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _encoded(texts: DataFrame, model: str) -> DataFrame:
    kept = [f for f in texts.schema if f.name != "ids"]
    schema = StructType(list(kept)).add("ids", ArrayType(IntegerType()))

    def encode(batches):
        encoder = _encoder(model)
        for rows, _, _ in text_slices(batches):
            ids, counts = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(f.name) for f in kept), pa.ListArray.from_arrays(bounds, pa.array(ids))], schema.names)

    return texts.select([f.name for f in kept]).mapInArrow(encode, schema)


def _chunks(giant: DataFrame, model: str) -> DataFrame:
    """Chunks of at least ``GIANT`` characters, with the characters on either side that a piece may reach."""
    size = GIANT

    def cut(batches):
        near = _encoder(model).paths.longest
        for rows, _, _ in text_slices(batches):
            for name, text in zip(rows.column("_text").to_pylist(), rows.column("text").to_pylist()):
                text = " " + text  # as the model does
                starts = range(0, len(text) - size + 1, size)
                for number, start in enumerate(starts):
                    end = start + size if number + 1 < len(starts) else len(text)
                    yield pa.RecordBatch.from_pylist([{
                        "_text": name, "_chunk": number, "before": text[max(start - near, 0):start], "text": text[start:end],
                        "after": text[end:end + near]}])

    return (giant.dropDuplicates(["_text"])
            .mapInArrow(cut, "_text long, _chunk long, before string, text string, after string").repartition("_text", "_chunk"))


def _borders(chunks: DataFrame, model: str) -> DataFrame:
    """For each chunk, how far the pieces at its start and end reach over these borders."""

    def measure(batches):
        paths = _encoder(model).paths
        for batch in batches:
            sides = zip(*(batch.column(c).to_pylist() for c in ("before", "text", "after")))
            enter, leave = zip(*(paths.matrix(*texts) for texts in sides)) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_text"), batch.column("_chunk"), *(pa.array(list(x), pa.list_(pa.int32())) for x in (enter, leave))],
                ["_text", "_chunk", "enter", "leave"])

    def combine(group: pa.Table) -> pa.Table:
        # A text is at most 2 GB, so these are at most some 30,000 small matrices.
        group = group.sort_by("_chunk")
        reach = borders(list(zip(group.column("enter").to_pylist(), group.column("leave").to_pylist())))
        return pa.table({"_text": group.column("_text"), "_chunk": group.column("_chunk"),
                         "first": pa.array(reach[:-1], pa.int32()), "past": pa.array(reach[1:], pa.int32())})

    matrices = chunks.mapInArrow(measure, "_text long, _chunk long, enter array<int>, leave array<int>")
    return matrices.groupBy("_text").applyInArrow(combine, "_text long, _chunk long, first int, past int")


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (``text`` and any other columns) with ``ids``, the token numbers of the whole text by the model
    file at ``model``.  A null or empty text has none."""
    long = F.coalesce(F.length("text") > GIANT, F.lit(False))
    short = _encoded(docs.where(~long), model)
    giant = docs.drop("ids").where(long).select(F.struct("*").alias("doc"), F.xxhash64("text").alias("_text"))
    chunks = _chunks(giant.select("_text", "doc.text"), model)
    own = F.concat(F.lit(MARK), F.expr("substr(text, first + 1)"), F.expr("left(after, past)"))
    pieces = _encoded(chunks.join(_borders(chunks, model), ["_text", "_chunk"]).select("_text", "_chunk", own.alias("text")), model)
    # The first two numbers of a chunk are those of the space before it and of the mark.
    whole = (pieces.select("_text", "_chunk", F.expr("slice(ids, 3, size(ids))").alias("ids")).groupBy(F.col("_text").alias("_whole"))
             .agg(F.expr("flatten(transform(sort_array(collect_list(struct(_chunk, ids))), x -> x.ids))").alias("ids")))
    return short.unionByName(giant.join(whole, F.col("_text") == F.col("_whole")).select("doc.*", "ids"))


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``ids`` and any other columns) with ``decoded``, the text that the numbers stand for; null
    where ``ids`` is null.  Texts come back as they were, but for ``▁``, which the tokenizer takes for a space."""
    kept = [f for f in encoded.schema if f.name != "decoded"]
    schema = StructType(list(kept)).add("decoded", "string")

    def decode(batches):
        processor = _encoder(model).model
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [None if ids is None else processor.decode(ids) for ids in rows.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in kept), pa.array(texts, pa.string())], schema.names)

    return encoded.select([f.name for f in kept]).mapInArrow(decode, schema)
