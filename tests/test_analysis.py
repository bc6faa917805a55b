"""Tests for rank correlations and walk-forward validation against pandas and NumPy on the full table."""

import numpy as np
import pyarrow as pa
import pytest

from barsmith.plans.correlations import rank_correlations
from barsmith.queries import stages, stages_sql
from barsmith.sources.tables import create_local_dataframe
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def labeled(trending_dir):
    return run_sql(f"{stages_sql.LABELED} ORDER BY date", trending_dir).to_pandas()


def test_rank_correlations_match_pandas_on_labeled_table(spark, trending_dir, labeled):
    expected = labeled.select_dtypes("number").rank().corr()
    pairs = stages.feature_correlations(spark, trending_dir).collect()
    assert len(pairs) == 465 and {row.row_count for row in pairs} == {len(labeled)}
    for column_a, column_b, _, correlation in pairs:
        assert expected.columns.get_loc(column_a) < expected.columns.get_loc(column_b)
        assert correlation == pytest.approx(expected.loc[column_a, column_b], abs=1e-3)


def test_ties_get_average_rank_and_constant_column_has_null_correlation(spark):
    df = create_local_dataframe(
        spark, [(1, 1, 5), (2, 3, 5), (2, 2, 5), (9, 4, 5)], "a INT, b INT, c INT"
    )
    actual = [row.rank_corr for row in rank_correlations(df, df.columns).collect()]
    assert actual == [pytest.approx(0.9487, abs=1e-4), None, None]
    assert rank_correlations(df.limit(0), df.columns).isEmpty()
