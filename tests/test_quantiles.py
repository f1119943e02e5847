"""Exact quantiles computed range by range agree with a brute-force sort."""

import numpy as np
import pytest

from careledger.operators.reports import exact_quantiles

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


def brute(values):
    return [float(np.percentile(np.array(values, dtype=float), p * 100, method="linear"))
            for p in PROBS]


@pytest.mark.parametrize("values", [
    [5.0],
    [2.0, 1.0],
    [3.0, 3.0, 3.0, 3.0],
    [float(i % 37) - 10.0 for i in range(500)],
    [7.5] * 300 + [float(i) * 0.01 for i in range(200)],   # one value holds most rows
    [1e-9, -1e9, 3.25, 3.25, 42.0, 0.0, -0.5],
])
@pytest.mark.parametrize("buckets", [2, 4, 64])
def test_exact_quantiles_match_sorting(spark, values, buckets):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = exact_quantiles(df, "x", PROBS, buckets=buckets)
    assert got == pytest.approx(brute(values), rel=1e-12, abs=1e-12)


def test_no_values_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", (0.5,)) == [None]
