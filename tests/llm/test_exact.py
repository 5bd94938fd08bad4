"""Whitening, exact substrings and the manifest against brute-force versions on small rows, odd ones included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import manifest, suffixes, whitening

# Columns with names that the operators also use inside or add themselves.
DOCS = "doc_id long, text string, source string, copy int, spans string, leaf string, root string, key int"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", "y", "z", 2) for i, t, s in rows], DOCS).repartition(3)


def test_leading_components_match_a_dense_solver():
    dice = np.random.default_rng(1)
    for n in (1, 2, 3, 9, 40):
        plain = dice.normal(size=(n, n))
        turned = np.linalg.qr(plain)[0]
        # A cluster of equal eigenvalues, some zeros, and a matrix without any structure.
        for matrix in (plain @ plain.T, turned * np.maximum(5 - np.arange(n) // 3, 0) @ turned.T, np.diag(np.arange(n) % 4.0)):
            count = min(n, 8)
            values, axes = whitening.leading_components(matrix, count)
            assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-10)
            assert np.allclose(axes.T @ axes, np.eye(count), atol=1e-10)
            assert np.allclose(matrix @ axes, axes * values, atol=1e-9)


def test_whitened_vectors(spark):
    dice = np.random.default_rng(2)
    vectors = [v.tolist() for v in dice.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, v, 0.5, 1) for i, v in enumerate(vectors + odd)] + [(0, vectors[0], 0.5, 1), (None, vectors[1], 0.5, 1)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double, n int").repartition(4)).collect()
    used = np.array(vectors + vectors[:2], np.float32).astype(float)
    steps = np.floor(used * 1024).astype(np.int64) + 100000
    n, total = len(steps), steps.sum(axis=0)
    # One dimension has no variance, so it gives no component.
    assert len(found) == n * 4 and {r.n for r in found} == {n} and {r.component for r in found} == {1, 2, 3, 4}
    deviation = ((steps * n - total) ** 2).sum(axis=1).tolist()
    assert {(r.vec_id, r.deviation) for r in found} == set(zip([*range(60), 0, None], deviation))
    assert all(r.identity_error < 1e-9 for r in found)
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    for r in found:
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
    white = np.array([[r.whitened for r in sorted(found, key=lambda r: r.component) if r.vec_id == i] for i in range(1, 60)])
    centred = (steps * n - total)[1:60] / n
    expected = centred @ np.linalg.pinv(np.cov(steps.T, bias=True)) @ centred.T
    assert np.allclose(white @ white.T, expected, atol=1e-8)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert found.collect() == [] and found.columns[0] == "vec_id"


def brute_cut(rows, size):
    """What stays of each text without the strings of ``size`` bytes that start in a text with a smaller id."""
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t, _ in rows]
    out = []
    for i, own in texts:
        older = {t[k:k + size] for j, t in texts if j < i for k in range(len(t) - size + 1)}
        gone = np.zeros(len(own) + 2, bool)
        for k in range(len(own) - size + 1):
            if own[k:k + size] in older:
                gone[k + 1:k + size + 1] = True
        kept = bytes(b for b, g in zip(own, gone[1:]) if not g)
        out.append((None if i < 0 else i, len(own), len(own) - len(kept), int((np.diff(gone.astype(int)) == 1).sum()), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("hot", [10, 100000])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, hot):
    """Also where almost every anchor counts as very frequent, and where a text is longer than a piece."""
    monkeypatch.setattr(suffixes, "HOT", hot)
    dice = random.Random(9)
    words = ["ab", "abc", "é", "ça", "x\x00y", "日本", "\n", " ", "a", "zz\x01", "q"]
    base = ["".join(dice.choice(words) for _ in range(dice.randrange(90))) for _ in range(25)]
    texts = [None, "", "a" * 9, "a" * 10, "a" * 11, "a" * 300, *base]
    for _ in range(40):
        a, b = dice.choice(base), dice.choice(base)
        texts.append(a[dice.randrange(len(a) + 1):] + b[:dice.randrange(len(b) + 1)])
    rows = [(i, t, None) for i, t in enumerate(texts)]
    dice.shuffle(rows)
    rows += [rows[3], (7, "another text with the same number " + base[0], None), (None, base[1], None)]
    found = suffixes.cut_repeated_bytes(documents(spark, rows), 10).collect()
    assert sorted([(*r[:4], bytes(r.kept)) for r in found], key=str) == brute_cut(rows, 10)


def test_repeated_bytes_across_pieces_of_a_long_text(spark):
    dice = random.Random(10)
    long = "".join(dice.choice("abcdefghij") for _ in range((1 << 20) + 5000))
    rows = [(1, long, None), (2, long[(1 << 20) - 60:(1 << 20) + 40] + "#", None), (3, long, None)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in suffixes.cut_repeated_bytes(documents(spark, rows)).collect()}
    assert found == {1: (0, 0), 2: (100, 1), 3: (len(long), 1)}
    assert suffixes.cut_repeated_bytes(documents(spark, [])).collect() == []


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def path(tree, at):
    out = []
    for level in tree[:-1]:
        run = level[at - at % 3:at - at % 3 + 3]
        out += run[:at % 3] + run[at % 3 + 1:]
        at //= 3
    return out


def test_manifest_matches_one_built_in_memory(spark, monkeypatch):
    """With small blocks and few look-ups for each copy of a node, so that every step happens."""
    for name, value in {"LEVELS": 2, "SPAN": 9, "LOOKUPS": 4}.items():
        monkeypatch.setattr(manifest, name, value)
    dice = random.Random(11)
    sources = [None, "", "-", "=", "big", "big", "big", "é", "z\n"]
    rows = [(i, dice.choice([None, "", "a\nb", "ünï"]) if i % 5 else f"text {i}", dice.choice(sources)) for i in range(150)]
    rows += [rows[0], rows[1], (None, "no id", "big"), (200, "alone", "lone")]
    docs = documents(spark, rows)
    claimed = F.when(F.col("doc_id") % 2 == 0, manifest.row_digest(F.col("doc_id"), F.replace("text", F.lit("\n"), F.lit(""))))
    found = manifest.check_proofs(manifest.prove(docs, manifest.row_digest(F.col("doc_id"), F.col("text")), claimed)).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for i, text, source in rows:
        changed = i is not None and i % 2 == 0 and text is not None and "\n" in text
        groups.setdefault(source, []).append((-1 if i is None else i, digest(value(i), value(text)), not changed))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, leaf, _ in sorted(groups[s])]) for s in names}
    top, expected = levels([trees[s][-1][0] for s in names]), []
    for k, s in enumerate(names):
        for at, (i, leaf, same) in enumerate(sorted(groups[s])):
            expected.append((i, leaf, trees[s][-1][0], top[-1][0], digest(*path(trees[s], at), *path(top, k)), same))
    assert sorted((-1 if r.doc_id is None else r.doc_id, *[bytes(v).hex() for v in (r.leaf, r.subroot, r.root, r.proof_digest)],
                   r.folded == r.root) for r in found) == sorted(expected)


def test_manifests_of_one_row_and_of_none(spark):
    leaf = manifest.row_digest(F.col("text"))
    one = manifest.check_proofs(manifest.prove(documents(spark, [(1, "a", None)]), leaf)).first()
    assert one.leaf == one.subroot == one.root == one.folded and bytes(one.root).hex() == digest("1:a")
    assert manifest.prove(documents(spark, []), leaf).collect() == []
