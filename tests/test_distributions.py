"""Tests for exact quantiles, moments and median imputation, using NumPy as the reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainsieve.operators import distributions
from chainsieve.operators.cleaning import impute_median
from chainsieve.operators.distributions import (
    describe_columns,
    exact_quantile,
    exact_quantiles,
    values_at_ranks,
)
from chainsieve.session import create_small_df
from tests.support import INF, NAN, values

SIZE = 3_001


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=SIZE),
        "all.magnitudes": rng.choice([-1, 1], SIZE)
        * 10 ** rng.uniform(-320, 100, SIZE),
        "narrow": 1.7e9 + rng.random(SIZE),
        "adjacent": 1 + np.finfo(float).eps * rng.integers(0, 500, SIZE),
        "one_value_dominates": np.where(rng.random(SIZE) < 0.4, 0.25, rng.random(SIZE)),
        "zeros": rng.choice([-0.0, 0.0, 1.0], SIZE),
        "counts": rng.integers(0, 5, SIZE),
    }


@pytest.mark.parametrize("passes", ["few", "many"])
def test_values_at_ranks_match_full_sort(spark, columns, monkeypatch, passes):
    if passes == "many":
        monkeypatch.setattr(distributions, "SORTABLE_VALUES", 3)
        monkeypatch.setattr(distributions, "FINER_BANDS", 16)
    df = spark.createDataFrame(pa.table(columns))
    ranks = [1, 2, 750, 1501, 1502, SIZE]
    actual = values_at_ranks(
        df, describe_columns(df, list(columns)), dict.fromkeys(columns, ranks)
    )
    assert actual == {
        name: {rank: np.sort(column)[rank - 1] for rank in ranks}
        for name, column in columns.items()
    }


def test_quantiles_and_moments_match_numpy(spark, columns):
    df = spark.createDataFrame(pa.table(columns))
    probabilities = [0, 0.1234, 0.5, 0.9, 1]
    stats = describe_columns(df, list(columns))
    quantiles = exact_quantiles(df, stats, probabilities)
    for name, column in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(column, probabilities), rel=1e-9
        )
        assert stats[name].moments.mean == pytest.approx(column.mean(), rel=1e-9)
        assert stats[name].moments.sample_std == pytest.approx(
            column.std(ddof=1), rel=1e-6
        )


def test_non_finite_values_are_counted_separately(spark):
    df = create_small_df(
        spark, [(value,) for value in (None, NAN, INF, INF, -INF, 3.0, 1.0)], "x double"
    )
    stats = describe_columns(df, ["x"])["x"]
    assert (
        stats.count,
        stats.missing,
        stats.negative_infinities,
        stats.positive_infinities,
    ) == (2, 2, 1, 2)
    assert exact_quantile(df, "x", 0.5) == 2.0
    assert exact_quantile(df.filter("x > 3"), "x", 0.5) is None


def test_raises_if_input_changes_between_passes(spark):
    df = spark.range(1_000, 2_000)
    with pytest.raises(RuntimeError, match="changed"):
        values_at_ranks(
            df.filter("id < 1100"), describe_columns(df, ["id"]), {"id": [500]}
        )


def impute_with_numpy(cells: list) -> list:
    column = np.array(cells, dtype=float)
    if not np.isfinite(column).any():
        return [None] * len(cells)
    column[np.isnan(column)] = np.median(column[~np.isnan(column)])
    column[~np.isfinite(column)] = np.median(column[np.isfinite(column)])
    return column.tolist()


CELLS = st.one_of(
    st.sampled_from([None, NAN, INF, -INF]), st.integers(-9, 9).map(float)
)
TABLES = st.integers(1, 9).flatmap(
    lambda size: st.tuples(*[st.lists(CELLS, min_size=size, max_size=size)] * 25)
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(TABLES)
def test_impute_median_matches_two_pass_reference(spark, table):
    arrays = {
        f"c{index}": pa.array(cells, pa.float64()) for index, cells in enumerate(table)
    }
    actual = impute_median(spark.createDataFrame(pa.table(arrays))).toArrow()
    assert [column.to_pylist() for column in actual.columns] == [
        impute_with_numpy(cells) for cells in table
    ]


def test_first_median_includes_infinities_and_second_includes_imputed_values(spark):
    df = create_small_df(
        spark, [(value,) for value in (1.0, 2.0, NAN, 4.0, INF)], "x double"
    )
    assert values(impute_median(df), "x") == [1.0, 2.0, 3.0, 4.0, 2.5]
