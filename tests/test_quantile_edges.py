"""Values that lie exactly on a decile edge belong to the bin the edge closes."""

from math import ceil

import pytest

from anchorwise.operators.ordering import quantile_bins


@pytest.mark.parametrize("n", [91, 171, 181])
def test_edge_values_close_their_bin(spark, n):
    df = spark.range(n).selectExpr("id", "id * 0.1D + 0.3D as score")
    got = {r.id: r.bin for r in quantile_bins(df, "score").collect()}
    step = (n - 1) // 10
    assert got == {i: max(1, ceil(i / step)) for i in range(n)}
