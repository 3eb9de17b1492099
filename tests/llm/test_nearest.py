"""Nearest neighbours against brute force on clustered vectors, and odd vectors."""

import numpy as np

from bizlens.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 0, "clash") for k, v in vectors], SCHEMA)


def brute_force(vectors, query, k=10):
    own = np.float32(dict(vectors)[query]).astype(float)
    near = sorted((float(np.sqrt(((np.float32(v).astype(float) - own) ** 2).sum())), i)
                  for i, v in vectors if i != query)
    return near[:k]


def test_recall_and_scores(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 16))
    x = centres[random.integers(0, 30, 3000)] + 0.3 * random.normal(size=(3000, 16))
    vectors = [(k, v.tolist()) for k, v in enumerate(x)]
    vectors += [(3000 + k, x[5].tolist()) for k in range(300)]  # a large group of copies
    found = {}
    for r in nearest_neighbours(table(spark, vectors)).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    hits = 0
    for q in range(0, 3300, 100):
        want, own = brute_force(vectors, q), [found[q][k] for k in range(1, 11)]
        assert own == sorted(own)
        hits += len({i for _, i in own} & {i for _, i in want})
    assert hits / 330 >= 0.9
    assert [i for _, i in (found[3100][k] for k in range(1, 11))] == [5, *range(3000, 3009)]


def test_repeated_rows_take_one_rank(spark):
    vectors = [(k, [float(k), 1.0]) for k in range(40)]
    found = nearest_neighbours(table(spark, vectors + vectors[:5] + [(0, [9.0, 1.0])])).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(k, k) for k in range(1, 11)]


def test_slices_of_queries_change_nothing(spark):
    random = np.random.default_rng(2)
    vectors = table(spark, [(k, v.tolist()) for k, v in enumerate(random.normal(size=(600, 4)))])
    whole, sliced = (sorted(map(tuple, nearest_neighbours(vectors, every=10, queries_per_task=n).collect()))
                     for n in (1000, 7))
    assert whole == sliced and len(whole) == 600


def test_odd_vectors(spark):
    good = [(0, [1.0, 0.0]), (7, [0.0, 2.0]), (8, [1.0, 0.0]), (9, [1.0, 0.0])]
    odd = [(100, None), (200, []), (1, [0.0, 0.0]), (2, [None, 1.0]), (3, [float("nan"), 1.0]),
           (4, [float("inf"), 1.0]), (None, [1.0, 1.0]), (5, [1.0])]
    found = nearest_neighbours(table(spark, good + odd)).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 8, 0.0), (0, 9, 0.0), (0, 7, 5 ** 0.5)]
    assert nearest_neighbours(table(spark, [])).count() == 0
    assert nearest_neighbours(table(spark, odd)).count() == 0
