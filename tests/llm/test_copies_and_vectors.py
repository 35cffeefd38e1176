"""Exact copies, clusters and whitening against brute-force versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nocturne.llm import exact_copies, pivot_clusters, whitening
from nocturne.session import WorkTables

DOCS = "doc_id long, text string, n long, hash string, digest string, keep_id long"
VECTORS = "vec_id long, embedding array<float>, v string, n int, cluster int"


@pytest.fixture
def work(spark):
    with WorkTables(spark, "test") as tables:
        yield tables


def _documents():
    rng = random.Random(4)
    texts = ["same"] * 40 + ["Same", "same ", None, "", "", "long " * 200_000, "long " * 200_000]
    texts += [f"text {rng.randrange(60)}" for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "same"), (None, "no id"), (None, "no id"), (7, "same"), (7, "other")]
    rng.shuffle(rows)
    return rows


def _first_byte(digest):
    return F.substring(digest, 1, 1)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("content_hash", [exact_copies.leading_half, _first_byte])
def test_text_copies(spark, work, keep, content_hash):
    """Copies have equal bytes, also where a short hash makes different texts collide."""
    rows = _documents()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = []
    for i, text in rows:
        ids = [x for x in groups[text or ""] if x is not None]
        best = (min if keep == "smallest" else max)(ids) if ids else None
        want.append((i, best, len(groups[text or ""]), i == best, hashlib.sha256((text or "").encode()).digest()))
    docs = spark.createDataFrame([(i, t, 1, "h", "d", 0) for i, t in rows], DOCS).repartition(5)
    got = [(*r[:4], bytes(r[4])) for r in exact_copies.text_copies(docs, work, keep, content_hash).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_without_copies(spark, work):
    docs = spark.createDataFrame([(i, t, 1, "h", "d", 0) for i, t in _documents()], DOCS)
    left = exact_copies.without_copies(docs, work)
    assert left.columns == docs.columns
    texts = [r["text"] or "" for r in left.collect()]
    # Rows that repeat id and text share a decision; all other texts are left once.
    assert {t for t in texts if texts.count(t) > 1} <= {"same", "no id"}
    assert set(texts) == {t or "" for _, t in _documents()}
    assert exact_copies.text_copies(docs.limit(0), work).isEmpty()


def _embeddings(count=700, width=8, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    v = (centres[rng.integers(0, 6, count)] + rng.normal(size=(count, width)) * 0.3).astype(np.float32)
    v[::7] = v[0]
    v[:, -1] = v[:, 0]
    return v


def _vector_rows(spark, v):
    rows = [(i, [float(c) for c in x], "v", 1, 2) for i, x in enumerate(v)]
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    return spark.createDataFrame(rows + [(10_000 + i, x, "v", 1, 2) for i, x in enumerate(odd)], VECTORS).repartition(4)


@pytest.mark.parametrize("count", [5, 700])
def test_cluster_vectors(spark, count):
    v = _embeddings(count)
    whole = np.floor(64 * v.astype(float)).astype(int)
    order = sorted(range(count), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i].tolist() for i in order[:16]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids)) for x in whole.tolist()]

    for _ in range(3):
        found = assign()
        for k in range(len(centroids)):
            own = [x for x, (_, at) in zip(whole.tolist(), found) if at == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own)]
    found = assign()
    inertia = [sum(d for d, at in found if at == k) for k in range(16)]
    want = {i: (at, d, inertia[at], sum(inertia), centroids[at]) for i, (d, at) in enumerate(found)}
    got = pivot_clusters.cluster_vectors(_vector_rows(spark, v), width=8).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == count


def test_pivots_spare_distances():
    v = np.floor(64 * _embeddings()).astype(np.int64)
    centroids, pivots = v[[1, 2, 3, 4, 5, 6, 8, 9]], pivot_clusters.far_apart(v, 6)
    computed = pivot_clusters.nearest(v, pivot_clusters.pivot_distances(v, pivots), centroids, pivots)[2]
    assert len(v) <= computed < len(v) * len(centroids) / 2


def test_cluster_vectors_refuses_overflow(spark):
    rows = spark.createDataFrame([(1, [1e9] * 8, "v", 1, 2)], VECTORS)
    with pytest.raises(Exception, match="must stay below"):
        pivot_clusters.cluster_vectors(rows, width=8)


def test_whiten(spark):
    v = _embeddings()
    whole = np.floor(256 * v.astype(float)).astype(int)
    fit = np.array(sorted(set(map(tuple, whole.tolist()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    got = whitening.whiten(_vector_rows(spark, v), width=8).collect()
    assert len(got) == 4 * len(v)
    table = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(1, 5):
        want = (whole - sums / n) @ vectors[:, -k] / math.sqrt(values[-k])
        own = np.array([table[i, k]["whitened"] for i in range(len(v))])
        assert np.abs(own * np.sign(own @ want) - want).max() < 1e-9
        assert math.isclose(table[0, k]["explained"], values[-k] / values.sum(), rel_tol=1e-9)
    for i, x in enumerate(whole.tolist()):
        r = table[i, 1]
        assert (r["n"], r["deviation"]) == (n, sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)))
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("count,varied", [(1, 0), (3, 2)])
def test_whiten_few_vectors(spark, count, varied):
    """Components without variance have no whitened value."""
    got = whitening.whiten(_vector_rows(spark, _embeddings(count)), width=8).where("vec_id = 0").orderBy("component").collect()
    assert [r["whitened"] is not None for r in got] == [k < varied for k in range(4)]


def test_spectra_combine_in_any_split():
    """Spectra of parts combine to that of all vectors, also of equal and constant ones."""
    v = np.floor(256 * _embeddings(300)).astype(np.int64)
    whole = whitening.Spectrum.empty(8)
    for part in np.split(v, [0, 1, 2, 150]):
        own = whitening.Spectrum.empty(8)
        for x in part:
            own.add(x)
        if own.n:
            whole.combine(own)
    centred = v - v.mean(axis=0)
    scatter = centred.T @ centred
    rebuilt = whole.vectors @ np.diag(whole.values) @ whole.vectors.T
    assert whole.n == 300 and np.abs(rebuilt - scatter).max() < 1e-10 * np.trace(scatter)
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(8)).max() < 1e-12


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert pivot_clusters.cluster_vectors(none).isEmpty() and whitening.whiten(none).isEmpty()
