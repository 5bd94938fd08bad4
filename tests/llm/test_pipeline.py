"""The stages of the corpus pipeline in a row, on small made-up documents."""

import random

import corpus_pipeline

WORDS = {"en": "the and of to in that is was for with his they this have from".split(),
         "de": "der die und das nicht mit sich auf für ist im dem den ein eine".split()}
EXTRA = {"score": 5, "lang_pred": 6, "_hash": 7, "_id": 8, "_copy": 9, "_spans": 10, "_row": 11, "hash": 12, "doc": 13, "rest": 14}


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    dice = random.Random(12)

    def prose(lang, n):
        return " ".join(dice.choice(WORDS[lang]) + dice.choice("abcdefgh") * dice.randrange(3) for _ in range(n))

    rows = [(i, prose(lang, 80), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 30)]
    passage = prose("en", 60)
    rows += [(100, rows[0][1], "en", "s0"), (101, f"{prose('en', 40)} {passage}", "en", "s1"), (102, f"{prose('en', 50)} {passage} {prose('en', 30)}", "en", "s2"),
             (103, "12345 678", "en", "s0"), (104, None, None, None), (105, "", "de", "s1")]
    names = ["doc_id", "text", "lang", "source", *EXTRA]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in EXTRA)
    spark.createDataFrame([(*r, *EXTRA.values()) for r in rows], schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs, after = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns[:len(names)] == names
        after[name] = docs.collect()
        assert all(r[c] == value for r in after[name] for c, value in EXTRA.items())
    ids = {name: {r.doc_id for r in found} for name, found in after.items()}
    assert ids["languages"] == {*range(60), 100, 101, 102}
    assert ids["similar documents"] == ids["languages"] - {100}
    texts = {r.doc_id: r.text for r in after["repeated passages"]}
    assert passage in texts[101] and passage not in texts[102] and len(texts[102].split()) >= 75
    assert len(after["source mix"]) > len(texts) and all(r.ids for r in after["tokens"])
