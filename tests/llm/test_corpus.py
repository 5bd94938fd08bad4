"""The corpus operators against brute-force versions on small rows, odd ones included."""

import collections
import os
import random
import re
import resource
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm import (blocks, filters, language_model, languages, mixing, passages, pieces, quality, similarity, storage, tokens,
                         urls, vectors)
from martkit.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns with names that the operators also use inside or add themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size int, score string, key string"


def invented(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up prose for the tests."""
    dice = random.Random(seed)
    return " ".join(f"w{int(dice.paretovariate(0.7)) % vocabulary}" + "." * (dice.random() < 0.1) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n\t ", "one", "one", "One  two\nthree", "one two three four five", "a b \x1f c",
             "x" * 5000, "same same same same same same same", "line a b\nline a b\n\nother $ <b> | line"]
    texts += [invented(i, 60 + 17 * i) for i in range(25)]
    base = invented(99, 300).split()
    for k in range(12):  # near copies of one text, with more and more words changed
        copy = list(base)
        for i in range(k * 2):
            copy[(i * 37) % 300] = f"new{k}x{i}"
        texts.append(" ".join(copy))
    texts.append(invented(7, 40000))
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "x", "k") for i, t in enumerate(texts)]
    return out + [out[12], out[13], (None, invented(3, 80), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similarity_classes_match_all_pairs(docs, rows, empty):
    rows = [r for r in rows if r[0] is not None]
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    smallest = collections.defaultdict(lambda: 10**9)
    for i, r in enumerate(rows):
        smallest[find(i)] = min(smallest[find(i)], r[0])
    want = sorted((r[0], len(sets[i]), smallest[find(i)]) for i, r in enumerate(rows))
    found = similarity.similarity_classes(docs).where("doc_id is not null").drop("copy").collect()
    assert sorted(map(tuple, found)) == want
    kept = similarity.one_of_each(docs)
    assert kept.columns == docs.columns
    stay = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(stay) == sorted({i for i, n, c in want if i == c or n == 0})
    assert similarity.similarity_classes(empty).count() == 0


def test_one_row_stays_of_each_class(spark):
    a, b, c, d = (invented(i, 80) for i in range(200, 204))
    table = [(1, a, "x"), (1, a, "y"), (2, a, "x"), (3, b, "x"), (3, b + " end", "x"), (3, c, "x"), (None, c, "x"),
             (None, d, "x"), (None, d, "x"), (None, d + " end", "x"), (4, "", "x"), (4, "", "x")]
    table = spark.createDataFrame(table, "doc_id long, text string, source string")
    for loaded in table, table.unionAll(table):
        kept = [(r.doc_id, r.text.removesuffix(" end")) for r in similarity.one_of_each(loaded).collect() if r.text]
        assert sorted(kept, key=str) == sorted([(1, a), (3, b), (3, c), (None, d)], key=str)


def test_groups_larger_than_a_block_stay_one_class(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 7)
    monkeypatch.setattr(similarity, "BLOCK", 7)
    base = invented(55, 400).split()
    near = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(0, 400, 4)]
    table = [(i, text) for i, text in enumerate(near + [invented(i, 90) for i in range(300, 310)])]
    found = similarity.similarity_classes(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 100 else i for i, _ in table}


def test_rows_that_a_join_needs_pass_the_bitmaps(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("hash"), F.lit("x").alias("_bits"))
    rows = rows.unionAll(spark.createDataFrame([(-1, None, "x"), (-2, 0, "x"), (-3, -1, "x")], "id long, hash long, _bits string"))
    wanted = rows.where("id % 100 = 7 or id < 0").select("hash")
    passed = filters.maybe_among(rows, "hash", wanted)
    ids = {r.id for r in passed.collect()}
    assert passed.columns == rows.columns
    assert ids >= {i for i in range(7, 20000, 100)} | {-2, -3} and -1 not in ids and len(ids) < 230
    assert filters.maybe_among(rows, "hash", wanted.limit(0)).count() == 0


def test_more_arrays_are_mapped_than_files_may_be_open(tmp_path):
    names = [storage.write_new(str(tmp_path), str(i), [np.array([i], "i8").tobytes()]) for i in range(300)]
    soft, hard = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (max(map(int, os.listdir("/proc/self/fd"))) + 50, hard))
    try:
        arrays = [storage.mapped(str(tmp_path), name, np.int64) for name in names]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, (soft, hard))
    assert [int(a[0]) for a in arrays] == list(range(300))


def test_components_of_a_long_chain(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_text_statistics(docs, rows, empty):
    def expected(text):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(repeats))

    found = quality.judge_quality(docs, docs.where("doc_id = -1")).collect()
    assert sorted((tuple(r[c] for c in quality.FIGURES) for r in found)) == sorted(expected(r[1]) for r in rows)
    assert all(r.passed for r in found)  # nothing is trusted, so nothing is ruled out
    assert quality.judge_quality(empty, empty).count() == 0


def test_quality_tells_odd_texts_from_trusted_ones(spark):
    good = [(i, invented(i, 300, 2000)) for i in range(120)]
    bad = [(1000 + i, re.sub(r"(\w+)", r"\1%%%", invented(i, 300, 2000))) for i in range(40)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    found = {r.doc_id: r.score for r in quality.judge_quality(table, table.where("doc_id < 60")).collect()}
    assert min(found[i] for i in range(60, 120)) > max(found[i] for i in range(1000, 1040))


def test_mix_meets_targets(docs, rows, empty):
    found = mixing.mix_report(docs, block_words=32).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    per_source = collections.defaultdict(int)
    for r in found:
        per_source[(r.source_size, r.target)] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in per_source.items())
    total = sum(r.size for r in found)
    assert abs(sum(t for _, t in per_source) - 1.5 * total) < 1
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix_report(docs, 32).collect()), key=str)
    assert mixing.mix_report(empty).count() == 0


def test_targets_share_out_what_limited_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 100000), ("c", 1000), (None, 50000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    weights, size = {"a": 3, "b": 1, "c": 2, None: 3}, {"a": 1000, "b": 100000, "c": 1000, None: 50000}
    want, free = {}, dict(weights)
    while True:
        left = 1.5 * sum(size.values()) - sum(want.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = [s for s in share if share[s] > 2 * size[s]]
        if not above:
            break
        for s in above:
            want[s] = 2 * size[s]
            free.pop(s)
    assert found == pytest.approx(want | share)


def test_languages_on_held_out_texts(spark, docs, empty):
    # Made-up languages: the same letters, other endings.
    endings = {"en": "ing", "de": "ung", "fr": "eau", "es": "ado", "xx": "qua"}
    table = [(i, " ".join(w + endings[lang] for w in invented(i, 40).replace(".", "").split()), lang)
             for i, lang in enumerate(list(endings) * 30)]
    table = spark.createDataFrame(table, "doc_id long, text string, lang string")
    model = languages.fit_languages(table.where("doc_id % 4 != 0"))
    assert languages.identify(table.where("doc_id % 4 = 0"), model).where("lang = lang_pred").count() == 38
    odd = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[2].lang_pred == "und" and odd[0]["size"] == 1
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in languages.identify(docs, languages.fit_languages(empty)).collect()} == {"und"}


def test_url_rules_and_learned_verdicts(spark):
    table = [(1, "https://A.example.org/es/1?x#y"), (2, "http://example.org/en/17"), (3, "x.org/"), (4, None),
             (5, "ftp://my.com/fr/2"), (6, "http://com/de/"), (7, "http://notorg/"), (8, "http://example.org?q=/es/"), (9, "")]
    table = spark.createDataFrame(table, "page_id long, url string")
    known = [(f"http://h{i}.net/{'spam' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(80)]
    known = spark.createDataFrame(known, "url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, known).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2][2:] == ("example.org/en/1", "block") and found[5][2:] == ("com/fr/", "allow")
    assert found[3][:3] == found[4][:3] == found[9][:3] == ("", "", None)
    assert found[6][2] == "com/de/" and found[7][2] is None and found[8][:3] == ("example.org", "", None)
    new = spark.createDataFrame([(1, "http://other.net/spam/a"), (2, "http://other.net/news/b")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(new, known).collect()} == {1: "block", 2: "allow"}
    assert {r.verdict for r in urls.judge_urls(new, known.limit(0)).collect()} == {"allow"}


def test_repeated_passages_go_and_the_first_stays(spark, docs, empty):
    passage = " ".join(f"Sentence number {i} of a shared passage stands here." for i in range(8))
    table = [(1, f"Début un. {passage} End."), (2, f"Other words come first {passage} And last."), (3, "Alone. Short."),
             (4, "Alone. Other."), (5, None), (6, ""), (5, passage)]
    table = spark.createDataFrame(table, "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    assert {r.doc_id for r in found} == {2, 5} and {r.first_doc_id for r in found} == {1}
    texts = dict(table.where("doc_id = 2").collect())
    assert texts[2][found[0].start if found[0].doc_id == 2 else found[1].start:].startswith("Sentence number 0")
    kept = {(r.doc_id, r.text) for r in passages.remove_passages(table).collect()}
    assert (1, f"Début un. {passage} End.") in kept and (5, None) in kept and (5, passage) not in kept
    assert any(i == 2 and t.endswith(" And last.") and "number 5" not in t for i, t in kept)
    assert passages.remove_passages(docs).columns == docs.columns
    assert passages.repeated_passages(empty).count() == 0


@pytest.mark.parametrize("hot", [0, passages.HOT])
def test_passages_match_all_windows(spark, rows, hot, monkeypatch):
    monkeypatch.setattr(passages, "HOT", hot)
    size, inside = 25, " ".join(f"Part{i}" for i in range(26))
    table = [(r[0], r[1]) for r in rows if r[0] is not None]
    table += [(900, f"A sentence begins {inside} and goes on."), (901, f"Another \u00e9 one has {inside} in it."), (902, "x y z " * 40)]
    first, want = {}, []
    for i, text in sorted(set(table), key=lambda r: r[0]):
        words, end = WORD.findall((text or "").translate(LOWER)), None
        for p in range(len(words) - size + 1):
            doc, place = first.setdefault(tuple(words[p:p + size]), (i, p))
            if doc != i or p >= place + size:
                if end is None or p > end:
                    want.append([i, p, doc])
                end = p + size
                want[-1][3:] = [words[want[-1][1]:end]]
    texts = dict(table)
    found = passages.repeated_passages(spark.createDataFrame(table, "doc_id long, text string").repartition(3)).collect()
    got = [[r.doc_id, len(WORD.findall(texts[r.doc_id][:r.start])), r.first_doc_id,
            WORD.findall(texts[r.doc_id][r.start:r.end].translate(LOWER))] for r in found]
    assert sorted(got) == sorted(want) and {901, 902} <= {r.doc_id for r in found}
    assert all(r.words == len(g[3]) for r, g in zip(found, got))


def test_a_passage_of_short_lines_goes_whole(spark):
    lines = "\n".join(f"Line {i} ends here.\n" for i in range(12))
    table = spark.createDataFrame([(1, f"First words.\n{lines}"), (2, f"Other words.\n{lines}Own end.")], "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    assert [(r.doc_id, r.first_doc_id, r.words) for r in found] == [(2, 1, 49)]
    rest = {r.doc_id: r.text.split() for r in passages.remove_passages(table).collect()}
    assert rest[2] == ["Other", "Own", "end."]


def test_a_very_frequent_unit_is_found_everywhere(spark):
    line = " ".join(f"word{i}" for i in range(30)) + "."
    table = spark.createDataFrame([(i, f"{line}\nOnly {i}.") for i in range(400)], "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 400))
    assert {(r.first_doc_id, r.start, r.words) for r in found} == {(0, 0, 31)}


def kneser_ney(texts, scored):
    """The log10 probability of a text, by the textbook formula over dictionaries."""
    pairs, after = collections.Counter(), collections.Counter()
    for text in texts:
        words = ["<start>", *WORD.findall(text), "<end>"]
        pairs.update(zip(words, words[1:]))
    after.update(v for _, v in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]

    high, low = discounts(pairs.values()), discounts(after.values())
    total = 0.0
    words = ["<start>", *WORD.findall(scored), "<end>"]
    for u, v in zip(words, words[1:]):
        left = sum(low[min(c, 3)] for c in after.values()) / len(pairs)
        p = (after[v] - low[min(after[v], 3)]) / len(pairs) + left / (len(after) + 1)
        own = [c for (a, _), c in pairs.items() if a == u]
        if own:
            p = (pairs[u, v] - high[min(pairs[u, v], 3)] + sum(high[min(c, 3)] for c in own) * p) / sum(own)
        total += np.log10(p)
    return total


def test_language_model_matches_the_formula(spark, docs, empty):
    texts = [invented(i, 120, 90) for i in range(12)]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = collections.Counter(w for t in texts for w in [*WORD.findall(t), None])
    n, v = sum(counts.values()), len(counts)
    table = [(i, t) for i, t in enumerate([invented(500, 60, 120), "unknown words here", texts[0], "", None])]
    for r in language_model.score(spark.createDataFrame(table, "doc_id long, text string"), model).collect():
        words = [*WORD.findall(r.text or ""), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score == pytest.approx(kneser_ney(texts, r.text or ""))
    odd = language_model.score(docs, model).collect()
    assert len(odd) == docs.count() and all(np.isfinite(r.score) for r in odd) and {r["size"] for r in odd} == {1, None}
    assert language_model.score(docs, language_model.train(empty)).where("score != 0").count() == 0


def test_token_records_hold_what_the_tokenizer_gives(spark, docs, rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = sorted(tokens.token_report(docs, path).collect(), key=lambda r: r.start)
    ids = [plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows]
    want = sorted((-1 if r[0] is None else r[0], len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, i in zip(rows, ids))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in found[1:])
    assert tokens.token_report(empty, path).count() == 0
    damaged = np.zeros(40, np.uint8)
    with pytest.raises(ValueError):
        tokens.read_record(damaged, 0, 2)


def test_pieces_match_the_library_and_decode(docs, rows, empty, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(pieces, "GIANT", 1000)  # most texts become several chunks
    found = pieces.decode_texts(pieces.encode_texts(docs, path), path).collect()
    assert len(found) == len(rows)
    for r in found:
        assert list(r.ids) == plain.encode(r.text or "") and r.decoded == (r.text or "")
    assert pieces.encode_texts(empty, path).count() == 0


def test_giant_texts_without_spaces_are_encoded_in_chunks(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(pieces, "GIANT", 50)
    draw = random.Random(5)
    texts = ["".join(draw.choices(kind, k=draw.randint(45, 900))) for kind in (
        "ab", "e▁ ", " ", "the", "=-", "étü漢字\x01🙂a", "\n\t {}();", ["represent", "ations", "Illegal", "s", "x"]) for _ in range(6)]
    texts += ["x" * 50, "x" * 51, "x" * 99, "ing" * 400, texts[0]]
    rows = spark.createDataFrame([(t, len(t)) for t in texts], "text string, _text long")
    found = pieces.encode_texts(rows, path).collect()
    assert sorted((r.text, r._text, list(r.ids)) for r in found) == sorted((t, len(t), plain.encode(t)) for t in texts)


def test_near_vectors_match_all_pairs(spark):
    dice = np.random.default_rng(5)
    centres = dice.standard_normal((40, 24))
    table = [(i, (centres[i % 40] + dice.standard_normal(24) * (0.25 if i % 3 else 0.02)).tolist()) for i in range(400)]
    table += [(900, table[0][1]), (901, None), (902, [0.0] * 24), (903, [1.0, None]), (904, [float("nan")] * 24), (905, []),
              (906, [1.0, 2.0]), (907, [2.0, 4.0])]
    found = {r.vec_id: (r.n_links, r.component_id)
             for r in vectors.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    usable = np.array([v for i, v in table if i <= 900])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    links = (usable @ usable.T >= 0.9).sum(1) - 1
    got = np.array([found[i][0] for i, _ in table if i <= 900])
    assert (got <= links).all() and got.sum() >= 0.99 * links.sum()
    assert found[901] == (0, 901) and found[902] == (0, 902) and found[903] == (0, 903) and found[904] == (0, 904)
    assert found[905] == (0, 905) and found[906] == (1, 906) and found[907] == (1, 906) and found[900][1] == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
