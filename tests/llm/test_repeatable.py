"""Draws that don't depend on how rows are spread, and token numbers of texts that hold markers."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import mixing, tokens


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97])
def test_slots_are_permuted(spark, size):
    places = spark.range(size).withColumn("size", F.lit(size).cast("long"))
    key = [F.lit(3), F.lit("a")]
    found = places.withColumn("place", mixing._permuted(F.col("id"), F.col("size"), key))
    found = found.withColumn("back", mixing._permuted(F.col("place"), F.col("size"), key, back=True)).collect()
    assert sorted(r.place for r in found) == list(range(size)) and all(r.back == r.id for r in found)


def test_the_mix_doesn_t_depend_on_partitions(spark):
    rows = [(i // 2, "word " * (i * 7 % 90), ["a", "a", "b", None][i % 4]) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:10], "doc_id long, text string, source string")
    mixes = [sorted(map(str, mixing.mix_report(part, 16).collect())) for part in (docs.coalesce(1), docs.repartition(7), docs.orderBy(F.desc("text")))]
    assert mixes[0] == mixes[1] == mixes[2]
    totals = {}
    for r in mixing.mix_report(docs, 16).collect():
        assert r.taken <= 2 * r.size
        totals[r.source_size, r.target] = totals.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in totals.items())


def test_a_mixed_document_keeps_columns_of_any_name(spark, tmp_path):
    spark.createDataFrame([(1, "a b c " * 30, "s", 5, 6, 7)], "doc_id long, text string, source string, _row int, _copy int, content int") \
        .write.parquet(str(tmp_path / "docs"))
    found = mixing.mixed_documents(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert found and {(r._row, r._copy, r.content) for r in found} == {(5, 6, 7)}


def test_markers_in_a_text_are_single_tokens(monkeypatch):
    """Also when the words remembered are dropped in between."""
    monkeypatch.setattr(tokens, "REMEMBERED", 8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), tokens.Encoder(path)
    marker = next(iter(encoder.markers))
    texts = [f"one {marker} two", marker, f"{marker}{marker} a", f"end  {marker}  \n b{marker}", "one two one two three", "", f"x{marker[:-1]} y",
             "a b c d e f g h i j k", "one two new words each time here", "one two  three\n four"]
    for text in texts * 3:
        found, sizes = encoder.encode([text, "one two"])
        expected = plain.encode(text, add_special_tokens=False).ids
        assert found.tolist()[:sizes[0]] == expected and sizes[0] == len(expected)


def test_tokens_are_made_without_their_places_in_the_text():
    """Those places cost about as much as the tokens.  The texts are made up for the test."""
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = encoder.tokenizer

    class Fast:
        encode_batch_fast = plain.encode_batch_fast

    encoder.tokenizer = Fast()
    texts = ["one zwei trois", "", "né à 東京 one", "one  two\n three", " ", "x"]
    found, sizes = encoder.encode(texts)
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert sizes.tolist() == list(map(len, expected)) and found.tolist() == sum(expected, [])
