"""Hard negatives equal a brute-force search; intervals hold every true score."""

import numpy as np
from pyspark.sql import functions as F

from dailybars.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, size int, place int"


def test_intervals_hold_true_scores():
    random = np.random.default_rng(1)
    for size in (1, 3, 64, 70):
        rows, queries = random.standard_normal((200, size)) * 50, random.standard_normal((20, size)) * 50
        rows[0] = 0
        low, high = hard_negatives.intervals(queries, *hard_negatives.encode(rows))
        true = queries @ rows.T
        assert ((low <= true) & (true <= high)).all()


def test_against_brute_force(spark):
    # invented vectors with many ties: few distinct ones, repeated keys, and rows that take no part
    random = np.random.default_rng(2)
    vectors = random.standard_normal((40, 5)).round(1)
    rows = [(i, vectors[random.integers(40)].tolist(), int(random.integers(3)), 1, 2) for i in range(300)]
    odd = [(300, None, 1, 1, 2), (310, [1.0, None, 0.0, 0.0, 0.0], 1, 1, 2), (320, [float("nan")] * 5, 1, 1, 2), (330, [1.0] * 5, None, 1, 2),
           (None, [1.0] * 5, 1, 1, 2), (340, [1e30] * 5, 1, 1, 2), (350, [], 1, 1, 2), (360, [9.0], 1, 1, 2), rows[7]]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v, *_ in rows}
    labels, expected = {r[0]: r[2] for r in rows}, []
    for a in range(0, 300, 10):
        score = {i: int(v @ whole[a]) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit, 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
