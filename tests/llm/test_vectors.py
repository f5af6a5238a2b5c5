"""Vector codes and clusters on small vectors made up for these tests, against plain
Python; token ids against the tokenizer library."""

import hashlib
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from mosaico.llm import byte_pairs, clusters, vector_codes
from mosaico.llm.token_counts import load_encoding

VECTORS = "vec_id long, embedding array<float>, label int, error int, cluster string"
DIMS = 8


def made_up_vectors(n, dims, seed):
    r = random.Random(seed)
    near = [[r.uniform(-0.2, 0.2) for _ in range(dims)] for _ in range(5)]
    rows = [(i * 7 - 20, [x + r.choice([0, 0, 0.01, -0.03]) for x in r.choice(near)], r.choice([1, 2, None]))
            for i in range(n)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(30)]  # copies
    rows += [(2000, None, 1), (2001, [None] + [0.0] * (dims - 1), 1), (2002, [math.nan] * dims, 2),
             (2003, [math.inf] + [0.0] * (dims - 1), 2), (2004, [0.5], 3), (2005, [-0.001] * dims, 3)]
    return [(*row, 0, "x") for row in rows]


def usable(rows, dims):
    return [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, centres):
    return min((squared(v, c), i) for i, c in enumerate(centres))


def after_rounds(vectors, centres, rounds):
    for _ in range(rounds):
        groups = {}
        for v in vectors:
            groups.setdefault(nearest(v, centres)[1], []).append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c
                   for i, c in enumerate(centres)]
    return centres


def as_stored(spark, rows):
    """The rows as a table, and as Python sees them once components are 32-bit floats."""
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    return df, [tuple(r) for r in df.collect()]


def test_codes_match_plain_python(spark):
    df, rows = as_stored(spark, made_up_vectors(90, DIMS, 1))
    kept = sorted(usable(rows, DIMS))
    books = []
    for p in range(0, DIMS, 2):
        parts = [v[p:p + 2] for _, v, _ in kept]
        books.append(after_rounds(parts, parts[:10], 2))
    packed = vector_codes.compress(df, dims=DIMS, parts=4, entries=10)
    assert packed.codebooks.tolist() == books
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert packed.digest() == hashlib.sha256(text.encode()).hexdigest()
    want, by_label = {}, {}
    for i, v, label in kept:
        found = [nearest(v[2 * p:2 * p + 2], books[p]) for p in range(4)]
        want[i] = ([c for _, c in found], sum(d for d, _ in found), label)
        by_label[label] = by_label.get(label, 0) + want[i][1]
    for bound in (100, 0):
        got = vector_codes.with_label_error(packed.vectors, max_broadcast=bound).collect()
        assert len(got) == len(kept)
        assert {r.id: (r.codes, r.error, r.label) for r in got} == want
        assert all(r.label_error == by_label[r.label] for r in got)


def test_clusters_match_plain_python(spark):
    df, rows = as_stored(spark, made_up_vectors(90, DIMS, 2))
    kept = usable(rows, DIMS)
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    vectors = [v for _, v, _ in kept]
    centroids = after_rounds(vectors, vectors[:7], 5)
    want = {i: nearest(v, centroids) for i, v, _ in kept}
    got = clusters.cluster(df, dims=DIMS, clusters=7).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == want and len(got) == len(kept)
    for r in got:
        assert r.centroid == centroids[r.cluster] and r.inertia == sum(d for d, _ in want.values())
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)


def test_few_or_no_vectors(spark):
    df, _ = as_stored(spark, [(5, [0.1, 1e30], 1, 0, "x"), (5, [0.1, 0.2], 1, 0, "x"), (None, [0.3, 0.2], 1, 0, "x")])
    assert clusters.cluster(df, dims=2).count() == 3
    assert {r.error for r in vector_codes.compress(df, dims=2, parts=1).vectors.collect()} == {0}
    none = df.limit(0)
    assert clusters.cluster(none, dims=2).count() == 0
    assert vector_codes.with_label_error(vector_codes.compress(none, dims=2, parts=1).vectors).count() == 0


def test_every_key_has_a_slot_of_its_own():
    for n in (1, 2, 9, 3000):
        keys = [str(i * i).encode() for i in range(n)]
        assert sorted(byte_pairs.PerfectHash(keys).slots(keys).tolist()) == list(range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_token_ids_match_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library, own = load_encoding(path), byte_pairs.read_vocabulary(path)
    r = random.Random(6)
    marks = ["a", "B", " ", "  ", "\n", "'s", "'LL", "é", "the", "12", "!?", "　", "\x1c", "\x85", "😀", "<|endoftext|>",
             "ünder", "́", "²", "_"]
    texts = ["".join(r.choices(marks, k=r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "x" * 30_000, "qzj " * 10_000, " " * 5000, "word word"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids int, text string")
    got = (df.select("ids", "text", byte_pairs.encode(F.col("text"), own).alias("found"))
           .withColumn("back", byte_pairs.decode(F.col("found"), own)).collect())
    assert len(got) == len(texts)
    for row in got:
        assert row.found == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert df.limit(0).select(byte_pairs.encode(F.col("text"), own)).count() == 0
    whole = texts[-3] + texts[0] + texts[-1] * 50
    assert "".join(byte_pairs.slices(whole, 7)) == whole
    assert [t for s in byte_pairs.slices(whole, 7) for t in byte_pairs.SPLIT.findall(s)] == byte_pairs.SPLIT.findall(whole)
