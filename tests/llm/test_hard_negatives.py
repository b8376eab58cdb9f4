"""Hard negatives, compared with exact scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stageline.llm import hard_negatives


def brute(rows: list) -> set:
    whole = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[1])]
    usable = [(i, lab, np.floor(256 * np.array(v, float))) for i, v, lab in whole]
    out = set()
    for i, lab, v in usable:
        if i % 10:
            continue
        ranked = sorted((-int(v @ w), j, other) for j, other, w in usable)
        for p, j, _ in [r for r in ranked if r[2] == lab and r[1] != i][:5]:
            hard = [r for r in ranked if r[2] != lab and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out |= {(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(hard)}
    return out


def mined(spark, rows: list):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    return [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]


@pytest.mark.parametrize("block", [2048, 16])
def test_equals_exact_scores(spark, monkeypatch, block):
    """Vectors around few centres, many of them equal; made up for the test."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20)) * 0.3
    rows = [(i, (centres[i % 6] + (i % 4 > 1) * rng.normal(size=20) * 0.1).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows += [(1000, None, 1), (1010, [float("nan")] * 20, 1), (1020, [None] + [1.0] * 19, 1), (1030, [1.0] * 20, None), (None, [1.0] * 20, 2)]
    rows += [(1040, [0.0] * 20, 9), (1050, [0.1] * 20, 8)]  # labels with a single row: no positive
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == brute(rows) and got


def test_bounds_hold():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(50, 30)) * 100)
    summaries, start = hard_negatives.summarise(vectors), 0
    for count in hard_negatives.LEVELS:
        low, high = hard_negatives.bounds(*[summaries[:, start : start + 2 * count]] * 2)
        assert (low <= vectors @ vectors.T).all() and (high >= vectors @ vectors.T).all()
        start += 2 * count


def test_repeated_rows_and_empty_tables(spark):
    rows = [(i, [float(i % 3), 1.0], i % 2) for i in range(30)]
    assert sorted(mined(spark, rows * 3)) == sorted(mined(spark, rows))
    assert mined(spark, []) == []
