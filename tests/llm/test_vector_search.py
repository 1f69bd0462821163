import numpy as np
from pyspark.sql import functions as F

from citylens.llm.vector_search import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(ids, x, query, k):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    score = np.round(x @ x[ids == query][0], 12)
    return [int(i) for i in ids[np.lexsort((ids, -score))] if i != query][:k]


def test_recall_against_comparing_all(spark):
    x = np.random.default_rng(3).normal(size=(2000, 32)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], SCHEMA)
    got = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0, part_rows=100).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    ids = np.arange(len(x))
    hits = sum(len(set(exact(ids, x.astype(float), q, 5)) & set(found.values())) for q, found in got.items())
    assert len(got) == 40 and all(sorted(f) == [1, 2, 3, 4, 5] for f in got.values())
    assert hits / 200 >= 0.9


def test_ties_go_to_the_smaller_id_and_unusable_vectors_take_no_part(spark):
    rows = [(i, [1.0, 2.0], "") for i in range(9)] + [(0, [1.0, 2.0], ""), (20, None, ""), (21, [0.0, 0.0], ""), (22, [float("nan"), 1.0], ""),
                                                     (23, [None, 1.0], ""), (24, [float("inf"), 1.0], ""), (None, [1.0, 2.0], ""), (25, [], ""), (26, [1.0], "")]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 20, 21, 22, 26)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(1, 6)]


def test_no_rows(spark):
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
