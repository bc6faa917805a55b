"""Tests for labeling features without materializing them first. All bars are synthetic."""

import pytest

from barsmith.plans.features import FeatureRules, FeatureStage, build_features
from barsmith.plans.labels import LabelRules, build_labels, label_new_rows
from barsmith.queries import stages
from barsmith.settings import MIN_SEGMENT_ROWS, preferring
from tests.comparison import assert_same_rows
from tests.made_up_data import DAY, START, to_arrow_table, make_bar_series
from tests.test_footprint import recorded


def test_only_the_labeled_table_is_materialized(spark, trending_dir):
    with recorded(spark) as stage_metrics:
        labeled = stages.labeled_rows(spark, trending_dir)
    assert sum(stage.outputRecords() for stage in stage_metrics) == labeled.count()


@pytest.mark.parametrize(
    ("features", "labels", "tickers"),
    [
        (FeatureRules(), LabelRules(), {"ENOUGH", "LONG", "LONGER"}),
        (
            FeatureRules(min_rows=700),
            LabelRules(str(START + 300 * DAY), 50, 0.01),
            {"LONGER"},
        ),
    ],
)
def test_label_new_rows_matches_labels_from_materialized_features(
    spark, tmp_path, features, labels, tickers
):
    rows = [
        *make_bar_series("SHORT", 169),
        *make_bar_series("ENOUGH", 170),
        *make_bar_series("LONG", 600),
        *make_bar_series("LONGER", 900),
    ]
    rows += make_bar_series("NEGATIVE", 200, price=-50.0)
    bars = spark.createDataFrame(to_arrow_table("bars", rows))
    with preferring(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "37", MIN_SEGMENT_ROWS: "200"},
    ):
        actual = label_new_rows(FeatureStage(bars, features), str(tmp_path), labels)
    assert {ticker for (ticker,) in actual.select("ticker").collect()} == tickers
    assert_same_rows(actual, build_labels(build_features(bars, features), labels))
