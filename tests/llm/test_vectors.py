"""Near copies and hard negatives among embeddings, against exhaustive comparisons."""

import numpy as np
import pytest

from wearline.llm.hard_negatives import hard_negative_report, hard_negatives
from wearline.llm.vector_dedup import BLOCK, near_vector_report, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, item string, n string, copies string"


def table(spark, vectors, labels, first=0):
    rows = [(first + k, None if v is None else [None if x is None else float(x) for x in v], label, "i", "n", "c")
            for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def clusters(seed, sizes, width=64, noise=0.02):
    """Random directions, each repeated with a little noise."""
    pick = np.random.default_rng(seed)
    out = []
    for size in sizes:
        centre = pick.normal(size=width)
        out += list(centre + noise * np.sqrt(width) * pick.normal(size=(size, width)) * np.linalg.norm(centre) / width)
    return np.array(out, np.float32)


def usable(v, label):
    return v is not None and label is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def linked_groups(vectors, labels, least):
    """Links of every vector, and the smallest index that they lead to, by comparing all pairs."""
    n, root = [0] * len(vectors), list(range(len(vectors)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    rows = [k for k, (v, label) in enumerate(zip(vectors, labels, strict=True)) if usable(v, label) and any(v)]
    for i in rows:
        for j in rows:
            if i < j and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], float), np.array(vectors[j], float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    n[i] += 1
                    n[j] += 1
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    return [(k, n[k], find(k), find(k) == k) for k in range(len(vectors))]


def test_near_vectors_equal_an_exhaustive_search(spark):
    vectors = [list(v) for v in clusters(1, [1] * 60 + [2] * 20 + [30])]
    labels = [k % 2 for k in range(len(vectors))]
    vectors += [vectors[0]] * 3 + [[2 * x for x in vectors[0]], [-x for x in vectors[0]]]
    labels += [0] * 5
    vectors += [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63, [float("inf")] * 64, vectors[0], vectors[0][:10], vectors[0][:10], [3.0], [4.0]]
    labels += [0, 0, 0, 0, 0, 0, None, 0, 0, 1, 1]
    got = near_vectors(table(spark, vectors, labels)).collect()
    assert sorted(tuple(r) for r in got) == linked_groups(vectors, labels, 0.93)


def test_a_crowded_bucket_is_compared_in_blocks(spark):
    """More near copies than one block holds, and as many exact copies of one of them."""
    near = clusters(2, [BLOCK + 500], width=16, noise=0.005)
    vectors = np.concatenate([near, np.repeat(near[:1], 2000, axis=0)])
    got = near_vectors(table(spark, vectors.tolist(), [1] * len(vectors))).agg({"n_links": "min", "component_id": "max", "vec_id": "count"}).first()
    assert sorted(got) == sorted([len(vectors) - 1, 0, len(vectors)])


def test_links_do_not_depend_on_how_many_other_rows_there_are(spark):
    """With a single bucket for each vector, so that many links are missed: always the same ones."""
    few = table(spark, clusters(5, [2] * 300, width=8, noise=0.05).tolist(), [1] * 600)
    others = spark.range(1_000_000, 2_200_000).selectExpr(
        "id vec_id", "cast(null as array<float>) embedding", "cast(null as int) label", "'i' item", "'n' n", "'c' copies")
    alone, among = (sorted(tuple(r) for r in near_vectors(rows, probes=1).where("vec_id < 600").collect()) for rows in (few, few.union(others)))
    assert alone == among


def test_no_vectors(spark):
    none = table(spark, [], [])
    assert near_vectors(none).count() == 0
    assert hard_negatives(none, "vec_id % 100 = 0").count() == 0


def test_more_rotations_keep_most_links():
    from wearline.llm.vector_dedup import _unit, bucket_names

    unit = _unit(clusters(3, [2] * 2000, noise=0.03))
    names = bucket_names(unit, 2, 4)
    cosine = (unit[::2] * unit[1::2]).sum(axis=1)
    met = [bool(set(a) & set(b)) for a, b in zip(names[::2], names[1::2], strict=True)]
    assert names.shape == (4000, 16)
    assert np.mean(np.array(met)[cosine >= 0.93]) > 0.97


def negatives(vectors, labels, is_anchor, first=0):
    """All hard negatives, by sorting all rows for every anchor."""
    rows = [k for k in range(len(vectors)) if usable(vectors[k], labels[k])]
    x = {k: [int(np.floor(256 * float(c))) for c in vectors[k]] for k in rows}
    out = []
    for a in rows:
        if not is_anchor(a + first):
            continue
        score = {k: sum(p * q for p, q in zip(x[a], x[k])) for k in rows}  # a shorter vector ends the sum
        order = sorted(rows, key=lambda k: (-score[k], k))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fitting = [k for k in order if labels[k] != labels[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out += [(a + first, p + first, rank, k + first, score[p], score[k]) for rank, k in enumerate(fitting[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_hard_negatives_equal_an_exhaustive_search(spark, scale):
    """Also with scores beyond what doubles hold exactly."""
    vectors = [[float(np.float32(scale * x)) for x in v] for v in clusters(4, [1] * 100 + [8] * 20, width=12, noise=0.2)]
    labels = [k % 3 for k in range(len(vectors))]
    vectors += [vectors[0]] * 4 + [None, [None] * 12, [float("nan")] * 12, [0.0] * 12, vectors[1][:5]]
    labels += [0, 1, 1, 2, 0, 0, 0, 0, 1]
    got = hard_negatives(table(spark, vectors, labels), "vec_id % 10 = 0").collect()
    assert got and sorted(tuple(r) for r in got) == negatives(vectors, labels, lambda k: k % 10 == 0)


def test_reports_over_the_given_table(spark, odd):
    rows = sorted(spark.read.parquet(f"{odd}/embeddings.parquet").collect(), key=lambda r: r.vec_id)
    assert [r.vec_id for r in rows] == list(range(rows[0].vec_id, rows[0].vec_id + len(rows)))
    first, vectors, labels = rows[0].vec_id, [r.embedding for r in rows], [r.label for r in rows]
    got = sorted(tuple(r) for r in near_vector_report(spark, odd).collect())
    assert got == [(k + first, n, root + first, kept) for k, n, root, kept in linked_groups(vectors, labels, 0.93)]
    moved = [label if label is None or (k + first) % 7 else (label + 1) % 10 for k, label in enumerate(labels)]
    got = sorted(tuple(r) for r in hard_negative_report(spark, odd).collect())
    assert got == negatives(vectors, moved, lambda k: k % 100 == 0, first)
