"""Whitening, clustering and packing against plain versions, with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import clusters, packing, polynomial, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, n int"


def embedding_rows(count: int, dimensions: int) -> list[tuple]:
    """Made-up vectors: repeated, tied and unusable ones among them, and columns that clash."""
    vectors = np.random.default_rng(5).normal(0, 0.2, (count, dimensions))
    vectors[:, 1] = vectors[:, 0] / 2 + vectors[:, 1] / 8
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, rows[1][1]), (None, rows[2][1]), (900, None), (901, [0.5]), (902, []),
             (903, [None] * dimensions), (904, [float("nan")] * dimensions),
             (905, [float("inf")] + [0.0] * (dimensions - 1))]
    return [(*row, "x", 7) for row in rows]


def usable(rows: list[tuple]) -> list[tuple]:
    """(id, vector) of the rows that count, as 32-bit entries hold them."""
    size = max(len(r[1] or ()) for r in rows)
    return [(r[0], np.array(r[1], np.float32).astype(float)) for r in rows
            if len(r[1] or ()) == size and None not in r[1] and np.isfinite(r[1]).all()]


def test_whitening_equals_a_plain_one(spark):
    rows = embedding_rows(200, 6)
    kept = sorted(usable(rows), key=lambda r: repr(r[0]))  # rows of a repeated id are equal
    whole = np.floor(64 * np.array([v for _, v in kept]))
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    plain = (whole - whole.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    found = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA), components=4).collect()
    assert len(found) == 4 * len(kept)
    got = np.zeros((4, len(kept)))
    for component in range(4):
        part = sorted((r for r in found if r.component == component + 1), key=lambda r: repr(r.id))
        assert [r.id for r in part] == [i for i, _ in kept]
        got[component] = [r.whitened for r in part]
        assert part[0].explained == pytest.approx(values[::-1][component] / values.sum(), rel=1e-12)
    signs = np.sign((got * plain.T[:4]).sum(axis=1))
    assert np.allclose(got * signs[:, None], plain.T[:4], atol=1e-10)
    squares = ((len(kept) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in part] == squares.tolist()
    assert {r.n for r in found} == {len(kept)} and found[0].identity_error < 1e-10


def test_equal_variances_and_flat_components(spark):
    # Variance 1 along three axes, none along the fourth.
    axes = [[sign if i == j else 0.0 for i in range(3)] + [0.25] for j in range(3) for sign in (1.0, -1.0)]
    frame = spark.createDataFrame([(i, v, "x", 7) for i, v in enumerate(axes)], SCHEMA)
    found = whitening.whiten(spark, frame).collect()
    assert {r.component for r in found} == {1, 2, 3} and found[0].identity_error < 1e-12
    assert all(r.explained == pytest.approx(1 / 3) for r in found)
    assert whitening.whiten(spark, frame.limit(0)).count() == 0
    assert whitening.whiten(spark, frame.limit(1)).count() == 0


def test_polynomials_and_close_roots():
    matrix = np.array([[2, 0, 0, 0], [0, 10 ** 20, 1, 0], [0, 1, 10 ** 20, 0], [0, 0, 0, 0]], object)
    found = polynomial.combined({p: polynomial.polynomial_modulo(matrix, p)
                                 for p in polynomial.primes(matrix)})
    pair = 10 ** 40 - 1  # the product of the two great roots, 10^20 + 1 and 10^20 - 1
    assert found == [0, -2 * pair, pair + 4 * 10 ** 20, -2 * 10 ** 20 - 2, 1]
    roots = [polynomial.root(found, n) for n in (1, 2, 3)]
    assert [round(r) for r in roots] == [10 ** 20 + 1, 10 ** 20 - 1, 2]
    close = polynomial.null_vectors(matrix, roots[1], 1)[0]  # doubles can't tell them apart
    assert np.allclose(close * np.sign(close[1]), [0, 0.5 ** 0.5, -0.5 ** 0.5, 0], atol=1e-15)


def plain_clusters(kept: list[tuple], count: int, rounds: int) -> tuple[list, list, np.ndarray]:
    vectors = np.floor(256 * np.array([v for _, v in kept])).astype(int)
    names = [hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    first = sorted(range(len(kept)), key=lambda i: (names[i], vectors[i].tolist()))[:count]
    centroids = vectors[first]
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
                                  if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return nearest.tolist(), distances.min(axis=1).tolist(), centroids


@pytest.mark.parametrize("count", [7, 500])
def test_clusters_equal_plain_ones(spark, count):
    rows = embedding_rows(150, 5)
    kept = usable(rows)
    nearest, distances, centroids = plain_clusters(kept, count, 3)
    found, middle = clusters.cluster(spark, spark.createDataFrame(rows, SCHEMA), count, rounds=3,
                                     dimensions=5)
    key = repr
    assert sorted(map(tuple, found.collect()), key=key) == sorted(
        zip([i for i, _ in kept], nearest, distances), key=key)
    assert middle.tolist() == centroids.tolist()


def test_ties_go_to_the_smaller_centroid():
    planes = clusters.Bisectors(np.array([[4, 0], [0, 0], [0, 4], [0, 0]]))
    assert planes.nearest(np.array([[2, 0], [0, 2], [2, 2], [0, 0], [0, 3]])).tolist() == [0, 1, 0, 1, 2]


def test_registered_embedding_queries(spark, tmp_path):
    rows = embedding_rows(100, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = usable(rows)
    found = clusters.embedding_clusters(spark, str(tmp_path)).collect()
    _, distances, centroids = plain_clusters(kept, 40, 5)
    assert len(found) == len(kept) and {r.inertia for r in found} == {sum(distances)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)
        text = ",".join(map(str, centroids[r.cluster].tolist()))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
    white = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(white) == 32 * len(kept) and white[0].identity_error < 1e-10
    assert all(r.deviation == r.exact_deviation for r in white)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/empty/embeddings.parquet")
    assert clusters.embedding_clusters(spark, f"{tmp_path}/empty").count() == 0
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/empty").count() == 0


# Made-up texts: signs, other scripts, special tokens, odd white space, none at all.
TEXTS = [(1, "It's a TEST-run, isn't it?\x0b\x0cYes\x1cno maybe"), (2, None), (3, ""), (4, " \n "),
         (5, "a<|endoftext|>b <|startoftext|> c"), (6, "漢字かな é ́x 🙂🙂 ΣΑΣ İ \x00"), (7, "word " * 5000),
         (None, "no id"), (7, "a repeated id"), (8, "x" * 3000), (9, "word " * 4095)]


def test_packing(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    spark.createDataFrame([(*r, 1) for r in TEXTS], "doc_id long, text string, start int").repartition(
        3).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    pieces = packing.pack(spark, docs, path).collect()
    found: dict = {}
    for p in sorted(pieces, key=lambda p: (repr(p.doc_id), p.doc_tokens, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        joined = found.setdefault((p.doc_id, p.doc_tokens), [])
        assert len(joined) == p.start and len(ids) == p.length and p.offset == 0
        assert p.length & (p.length - 1) == 0 and p.length <= 4096
        joined.extend(ids)
    plain = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in TEXTS]
    # Documents without an id and without text would share a key if there were several.
    assert found == {(i, len(ids)): ids for i, ids in plain}
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    buckets = [p.length for p in sorted(pieces, key=lambda p: p.sequence_id)]
    assert buckets == sorted(buckets)
    rows = packing.document_sequences(spark, str(tmp_path)).collect()
    assert {(r.sequence_id, r.ids_crc32) for r in rows} == {(p.sequence_id, zlib.crc32(p.ids)) for p in pieces}
    assert packing.pack(spark, docs.limit(0), path).count() == 0
