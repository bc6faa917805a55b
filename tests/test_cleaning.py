"""Tests for row-level cleaning, series-level screening and table-level data quality checks."""

from datetime import date, datetime

import pytest

from barsmith.errors import DataError
from barsmith.operators import cleaning, quality, screening
from barsmith.sources.tables import load_table, create_local_dataframe
from tests.made_up_data import INF, NAN, to_arrow_table, make_bar_series


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_normalizes_headers_and_rejects_missing_required_columns(spark):
    df = cleaning.normalize_headers(
        create_local_dataframe(spark, [(1, 2)], "` CLOSE ` INT, Date INT")
    )
    assert df.columns == ["close", "date"]
    with pytest.raises(DataError, match="open, volume"):
        cleaning.require_columns(df, ["open", "close", "volume"])


def test_date_and_numeric_strings_are_parsed_strictly(spark):
    rows = [
        ("2024-03-10 02:30:00", " 1e3 "),
        ("31/01/2024", "-inf"),
        ("2023-02-29", "1d"),
        (None, "NaN"),
    ]
    df = create_local_dataframe(spark, rows, "date STRING, close STRING")
    assert values(cleaning.coerce_dates(df), "date") == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
    ]
    assert values(cleaning.coerce_dates(df, ["dd/MM/yyyy"]), "date") == [
        None,
        datetime(2024, 1, 31),
        None,
        None,
    ]
    assert values(cleaning.coerce_numeric(df, ["close"]), "close") == [
        1000,
        -INF,
        None,
        None,
    ]


def test_min_date_filter_is_inclusive_and_drops_null_dates(spark):
    df = create_local_dataframe(
        spark, [(date(1989, 12, 31),), (date(1990, 1, 1),), (None,)], "date DATE"
    )
    assert values(cleaning.filter_min_date(cleaning.coerce_dates(df)), "date") == [
        datetime(1990, 1, 1)
    ]


def test_infinity_passes_completeness_filter_but_fails_finite_filter(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1.0), ("b", INF), ("c", NAN), ("d", None), (None, 2.0)],
        "id STRING, x DOUBLE",
    )
    assert values(cleaning.drop_incomplete(df, ["id", "x"]), "id") == ["a", "b"]
    assert values(cleaning.drop_non_finite_rows(df), "id") == ["a"]
    assert cleaning.downcast_floats(df).dtypes == [("id", "string"), ("x", "float")]


def test_selects_numeric_non_target_columns_as_features(spark):
    schema = "b INT, date DATE, ticker STRING, y FLOAT, a DOUBLE, flag BOOLEAN, __index_level_0__ BIGINT"
    assert cleaning.select_features(
        create_local_dataframe(spark, [], schema), "y"
    ).columns == ["ticker", "date", "b", "a", "y"]


def test_unions_sources_by_name_and_keeps_last_row_per_key(spark):
    first_df = create_local_dataframe(
        spark, [("k", 1, "old")], "key STRING, line INT, note STRING"
    )
    second_df = create_local_dataframe(
        spark, [(2, "k"), (0, "j")], "line INT, key STRING"
    )
    latest_df = cleaning.dedup_keep_last(
        cleaning.union_sources(first_df, second_df), ["key"], ["line"]
    )
    assert sorted(map(tuple, latest_df.collect())) == [("j", 0, None), ("k", 2, None)]


@pytest.mark.parametrize(
    "screen, kept",
    [
        (
            lambda df: screening.drop_short_series(df, 4),
            {"SOUND", "ZERO", "NANLAST", "INFOPEN"},
        ),
        (
            screening.drop_nonpositive_series,
            {"SOUND", "SHORT", "NANLAST", "INFOPEN", "LONE"},
        ),
        (screening.drop_invalid_label_series, {"SOUND", "SHORT", "INFOPEN", "LONE"}),
        (
            lambda df: screening.drop_non_finite_series(df, ["open", "close"]),
            {"SOUND", "SHORT", "ZERO"},
        ),
    ],
)
def test_single_violation_drops_entire_series(spark, screen, kept):
    rows = [
        *make_bar_series("SOUND", 4),
        *make_bar_series("SHORT", 3),
        *make_bar_series("ZERO", 4, faults={1: {"close": 0.0}}),
        *make_bar_series("NANLAST", 4, faults={3: {"close": NAN}}),
        *make_bar_series("INFOPEN", 4, faults={0: {"open": INF}}),
        *make_bar_series("LONE", 1, faults={0: {"close": NAN}}),
    ]
    assert (
        set(
            values(
                screen(spark.createDataFrame(to_arrow_table("bars", rows))), "ticker"
            )
        )
        == kept
    )


def test_strict_check_reports_violated_rules(spark, odd_dir):
    with pytest.raises(
        DataError, match="positive_close .* finite_measures .* finite_label"
    ):
        quality.check_bars(load_table(spark, odd_dir, "bars"))
    with pytest.raises(DataError, match="has_rows"):
        quality.check_bars(spark.createDataFrame(to_arrow_table("bars", [])))
    assert (
        values(
            quality.check_bars(
                spark.createDataFrame(to_arrow_table("bars", make_bar_series("A", 3)))
            ),
            "passed",
        )
        == [True] * 4
    )


def test_profile_lists_columns_with_missing_values(spark):
    rows = [
        *make_bar_series("B", 2, faults={0: {"volume": None, "high": INF}}),
        *make_bar_series("A", 5, faults={4: {"open": NAN}}),
    ]
    bars_df = spark.createDataFrame(to_arrow_table("bars", rows))
    profile = quality.profile_table(bars_df).first()
    assert profile.missing_columns == ["open", "volume"]
    assert profile.first_tickers == ["A", "B"]
    assert (profile.min_rows, profile.median_rows, profile.max_rows) == (2, 3, 5)
    assert values(quality.preview_rows(bars_df, 6), "ticker") == ["A"] * 5 + ["B"]
