import math

import numpy as np
import pyarrow as pa
import pytest

from barsmith.operators.quantiles import approx_quantiles, exact_quantiles
from barsmith.operators.scaling import robust_scale, robust_stats
from barsmith.plans.scaling import scale_with_train_stats
from barsmith.queries import stages, stages_sql
from barsmith.sources.tables import create_local_dataframe, read_stage
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_data import INF, NAN, to_arrow_table, make_bar_series

QUANTILE_LEVELS = (0, 0.1, 0.25, 0.5, 0.999, 1)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_exact_quantiles_match_numpy_across_distributions(spark, dtype):
    rng = np.random.default_rng(0)
    size = 5001
    limits = np.finfo(dtype)
    columns = {
        "spread": rng.normal(0, 1, size) * 10.0 ** rng.integers(-30, 30, size),
        "clustered": 1 + rng.integers(0, 50, size) * limits.eps,
        "mostly one value": np.where(
            rng.random(size) < 0.9, -7.25, rng.normal(size=size)
        ),
        "extremes": rng.choice(
            [-limits.max / 4, -0.0, 0.0, limits.smallest_subnormal, limits.max / 4],
            size,
        ),
        "holes": np.where(
            rng.random(size) < 0.5,
            rng.choice([NAN, INF, -INF], size),
            rng.normal(size=size),
        ),
        "nothing": np.full(size, NAN),
    }
    columns = {name: values.astype(dtype) for name, values in columns.items()}
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILE_LEVELS
    )
    assert list(actual) == list(columns)[:-1]
    for name, quantiles in actual.items():
        finite_values = columns[name][np.isfinite(columns[name])].astype(np.float64)
        np.testing.assert_allclose(
            quantiles,
            np.quantile(finite_values, QUANTILE_LEVELS),
            rtol=1e-12,
            atol=0,
            err_msg=name,
        )


def test_merged_quantile_sketches_stay_within_rank_error(spark):
    size = 2_000_000
    df = spark.range(size, numPartitions=16).selectExpr(
        "id", "double('NaN') AS nothing"
    )
    (estimate,) = approx_quantiles(df, df.columns, QUANTILE_LEVELS).collect()
    assert (estimate.name, estimate.value_count) == ("id", size)
    np.testing.assert_allclose(
        np.array(estimate.quantiles) / size, QUANTILE_LEVELS, atol=0.001
    )


def test_quartiles_are_interpolated_and_constant_column_scales_to_zero(spark):
    df = create_local_dataframe(
        spark,
        [(1, 5.0), (2, 5.0), (4, 5.0), (8, 5.0), (None, 5.0)],
        "rising INT, constant FLOAT",
    )
    stats = robust_stats(df, df.columns)
    assert list(map(tuple, stats.collect())) == [
        ("rising", 1.75, 3, 5, 3.25),
        ("constant", 5, 5, 5, 1e-6),
    ]
    assert tuple(robust_scale(df, stats).first()) == (pytest.approx(-2 / 3.25), 0)


def test_held_out_rows_do_not_leak_into_the_stored_scaler(spark, tmp_path):
    results = []
    for name, overrides in {
        "plain": {},
        "changed": {index: {"close": 1e6} for index in range(80, 100)},
    }.items():
        bars = spark.createDataFrame(
            to_arrow_table("bars", make_bar_series("A", 100, faults=overrides))
        )
        results.append(scale_with_train_stats(bars, str(tmp_path / name)))
    assert_same_rows(*(result.filter("split = 'train'") for result in results))
    rescaled_df = robust_scale(bars, read_stage(spark, str(tmp_path / "plain")))
    assert_same_rows(
        rescaled_df.select("date", "close"), results[1].select("date", "close")
    )


def test_approx_quartiles_stay_within_rank_error(spark, odd_dir):
    labeled = run_sql(stages_sql.LABELED, odd_dir)
    estimates = stages.approx_robust_stats(spark, odd_dir).collect()
    assert len(estimates) == 30
    for row in estimates:
        sorted_values = np.sort(labeled[row.feature].to_numpy())
        n = labeled.num_rows
        assert row.value_count == n
        assert row.iqr == ((row.q75 - row.q25) or 1e-6)
        for level, estimate in zip((0.25, 0.5, 0.75), (row.q25, row.median, row.q75)):
            assert (
                sorted_values[math.floor((level - 0.001) * n) - 1]
                <= estimate
                <= sorted_values[math.ceil((level + 0.001) * n)]
            )
