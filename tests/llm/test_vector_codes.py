import hashlib
import math
import random

from roadflow.llm import vector_codes
from roadflow.llm.vector_codes import compress_vectors


def expected(rows, parts, entries, rounds):
    """The same k-means in plain Python, on the vectors themselves."""
    rows = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort()
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda v, p: min((far(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        near = [[[] for _ in books[p]] for p in range(parts)]
        for _, v in rows:
            for p in range(parts):
                near[p][best(v, p)[1]].append(cut(v, p))
        books = [
            [[sum(x) // len(own) for x in zip(*own)] if own else old for own, old in zip(near[p], books[p])] for p in range(parts)
        ]
    coded = [(i, [best(v, p)[1] for p in range(parts)], sum(best(v, p)[0] for p in range(parts))) for i, v in rows]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return coded, hashlib.sha256(text.encode()).hexdigest()


def result(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    coded, books = compress_vectors(vectors, **options)
    return sorted((r.vec_id, r.code, r.error) for r in coded.collect()), books.sha256()


def test_codes_equal_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 50)
    rng = random.Random(1)
    steps = lambda: rng.randrange(-64, 64) / 64  # exact in any precision, with many ties
    rows = [(i, [steps() for _ in range(8)]) for i in range(300)]
    rows += [(400 + i, rows[3][1]) for i in range(50)]
    odd = [(500, None), (501, [None] + [0.0] * 7), (502, [math.nan] * 8), (503, [math.inf] + [0.0] * 7)]
    options = dict(parts=4, entries=16, rounds=6)
    assert result(spark, rows + odd, **options) == expected(rows, **options)


def test_few_rows_and_none(spark):
    rows = [(2, [0.5, 0.25]), (1, [0.5, 0.25])]
    assert result(spark, rows, parts=2)[0] == [(1, [0, 0], 0), (2, [0, 0], 0)]
    assert result(spark, [])[0] == []


def test_other_columns_stay(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 5, None)], "vec_id long, embedding array<double>, error long, `a b` string")
    rows = compress_vectors(vectors, parts=2)[0].collect()
    assert [r.asDict() for r in rows] == [{"vec_id": 1, "a b": None, "code": [0, 0], "error": 0}]


def test_very_large_values_count_as_the_largest(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 0.0])]
    assert [r[2] for r in result(spark, rows, parts=1)[0]] == [0, 0]
