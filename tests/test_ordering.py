"""Tests for ranks, running totals and percentiles, with coalescing disabled so rows span multiple range partitions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.support import column, make_df, rows, session_settings
from wardline import execution
from wardline.operators.ordering import (
    exact_percentiles,
    number_rows,
    add_running_totals,
)


@pytest.fixture(scope="module", autouse=True)
def separate_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("n", [0, 1, 3, 5000])
def test_rows_are_numbered_in_order_without_gaps(spark, n):
    numbered = number_rows(spark.range(n).repartition(5), [desc("id")])
    assert numbered.n_rows == n
    assert column(numbered.rows, "place", by="id") == list(reversed(range(n)))


def test_running_totals_accumulate_across_partitions_and_reset_per_group(spark):
    kind_expr = "IF(id < 2000, 'hot', IF(id < 2999, NULL, 'one')) AS kind"
    amounts_df = spark.range(3000).selectExpr(kind_expr, "id", "id % 7 AS n")
    totals_pdf = (
        add_running_totals(amounts_df, "id", ["n"], by=["kind"])
        .toPandas()
        .sort_values("id")
    )
    groups = totals_pdf.groupby("kind", dropna=False).n
    assert len(totals_pdf) == 3000
    assert (totals_pdf.n_so_far == groups.cumsum()).all() and (
        totals_pdf.n_total == groups.transform("sum")
    ).all()


NUMBERS = st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(NUMBERS, min_size=1, max_size=120), min_size=5, max_size=8))
def test_percentiles_match_numpy(spark, groups):
    percents = [0, 2.5, 25, 50, 98, 100]
    values_df = make_df(
        spark,
        "code int, value double",
        *((code, x) for code, group in enumerate(groups) for x in group),
    )
    actual = column(exact_percentiles(values_df, percents), "percentiles", by="code")
    np.testing.assert_allclose(
        actual,
        [np.percentile(group, percents) for group in groups],
        rtol=1e-9,
        atol=1e-6,
    )


def test_percentile_at_integer_rank_returns_exact_value(spark):
    values_df = spark.range(351).selectExpr("1 AS code", "id * 0.1D AS value")
    assert rows(exact_percentiles(values_df, [98])) == [(1, [343 * 0.1])]


@pytest.mark.parametrize("limit", [200_000, 100], ids=["by code", "by range"])
def test_percentiles_remain_exact_with_sketch_based_bounds(spark, monkeypatch, limit):
    monkeypatch.setattr(execution, "SMALL_ROWS", limit)
    rng = np.random.default_rng(0)
    percents = [0, 0.1, 25, 25.3, 98, 100]
    groups = [
        rng.lognormal(size=30_000),
        rng.normal(size=2000),
        rng.zipf(1.5, 9000) * 1.0,
        rng.random(50),
    ]
    values_df = make_df(
        spark,
        "code int, value double",
        *((code, x) for code, group in enumerate(groups) for x in group),
    )
    actual = column(
        exact_percentiles(values_df.repartition(7), percents), "percentiles", by="code"
    )
    np.testing.assert_allclose(
        actual, [np.percentile(group, percents) for group in groups], rtol=1e-12
    )
