from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import indicators
from barsmith.operators.indicators import add_indicators
from barsmith.operators.labels import clip_label, forward_log_return
from barsmith.operators.peaks import PEAKS_SCHEMA, running_peaks, track_peak
from barsmith.operators.per_series import apply_per_series
from barsmith.schemas import LABEL, MEASURES
from barsmith.settings import preferring
from barsmith.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.made_up_data import NAN, to_arrow_table, make_bar_series

# Computed by hand for closes 10, 11, 11, 9, 12 and volumes 100 to 500, with every window size set to 3.
EXPECTED_INDICATOR_VALUES = {
    "sma_3": [NAN, NAN, 10.666667, 10.333333, 10.666667],
    "ema_3": [NAN, NAN, 10.75, 9.875, 10.9375],
    "rsi_3": [NAN, NAN, 100, 18.181818, 71.2],
    "stoch_k": [NAN, NAN, 66.666667, 25, 80],
    "roc": [NAN, NAN, NAN, -10, 9.090909],
    "atr_3": [0, 0, 2, 2.333333, 2.888889],
    "bollinger_h": [NAN, NAN, 11.609476, 12.218951, 13.161105],
    "obv": [100, 300, 600, 200, 700],
    "mfi": [NAN, NAN, 100, 37.931034, 62.5],
    "vpt": [NAN, 20, 20, -52.727273, 113.939394],
    "raw_log_return": [0.095310, 0, -0.200671, 0.287682, NAN],
    LABEL: [0.095310, 0, -0.2, 0.2, NAN],
}


def compute_indicators_as_pandas(spark, rows, *specs) -> pd.DataFrame:
    bars = add_indicators(spark.createDataFrame(to_arrow_table("bars", rows)), *specs)
    return bars.toArrow().to_pandas().sort_values("date", ignore_index=True)


def test_indicators_and_labels_match_hand_computed_values(spark):
    closes = [10, 11, 11, 9, 12]
    values = [
        {"close": c, "high": c + 1, "low": c - 1, "volume": 100 * n}
        for n, c in enumerate(closes, 1)
    ]
    bars = spark.createDataFrame(
        to_arrow_table("bars", make_bar_series("A", 5, faults=dict(enumerate(values))))
    )
    factories = (
        indicators.sma,
        indicators.ema,
        indicators.rsi,
        indicators.stochastic,
        indicators.roc,
        indicators.atr,
    )
    specs = [
        factory(3) for factory in (*factories, indicators.bollinger, indicators.mfi)
    ]
    specs += [indicators.obv(), indicators.vpt()]
    result = (
        clip_label(forward_log_return(add_indicators(bars, *specs)))
        .orderBy("date")
        .toArrow()
        .to_pandas()
    )
    for name, expected in EXPECTED_INDICATOR_VALUES.items():
        np.testing.assert_allclose(
            result[name], expected, rtol=1e-6, atol=1e-6, err_msg=name
        )


@pytest.mark.usefixtures("short_segments")
def test_custom_parameters_match_pandas_across_segments_and_arrow_batches(spark):
    specs = (
        indicators.macd(5, 35, 5),
        indicators.ema(200),
        indicators.sma(123),
        indicators.bollinger(23, 1.5),
    )
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        result = compute_indicators_as_pandas(
            spark,
            make_bar_series("A", 1500),
            *specs,
            indicators.volatility(7),
            indicators.sma(1)
        )
    close = result["close"].astype(float)

    def compute_ema(values, span):
        return values.ewm(span=span, min_periods=span, adjust=False).mean()

    macd = compute_ema(close, 5) - compute_ema(close, 35)
    expected = {
        "macd": macd,
        "macd_signal": compute_ema(macd, 5),
        "ema_200": compute_ema(close, 200),
        "sma_123": close.rolling(123).mean(),
        "sma_1": close,
        "bollinger_l": close.rolling(23).mean() - 1.5 * close.rolling(23).std(ddof=0),
        "volatility_7": np.log(close).diff().rolling(7).std(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            result[name], values, rtol=1e-6, atol=1e-9, err_msg=name
        )


def test_constant_series_produces_exact_values(spark):
    constant_rows = make_bar_series(
        "A", 80, faults=dict.fromkeys(range(80), dict.fromkeys(MEASURES, 61642.18))
    )
    specs = (
        indicators.macd(),
        indicators.bollinger(),
        indicators.volatility(20),
        indicators.volume_zscore(),
    )
    last_row = compute_indicators_as_pandas(
        spark, constant_rows, *specs, indicators.rsi(), indicators.stochastic()
    ).iloc[-1]
    assert (
        last_row[
            ["macd", "macd_signal", "bollinger_w", "volatility_20", "volume_z"]
        ].tolist()
        == [0] * 5
    )
    assert last_row["rsi_14"] == 100
    assert np.isnan(last_row["stoch_k"])


def test_outlier_has_no_effect_outside_the_window_frame(spark):
    specs = indicators.sma(20), indicators.bollinger()
    baseline = compute_indicators_as_pandas(spark, make_bar_series("A", 80), *specs)
    with_outlier = compute_indicators_as_pandas(
        spark, make_bar_series("A", 80, faults={30: {"close": 1e37}}), *specs
    )
    unaffected_indices = [*range(30), *range(50, 80)]
    pd.testing.assert_frame_equal(
        baseline.iloc[unaffected_indices],
        with_outlier.iloc[unaffected_indices],
        check_exact=True,
    )


def test_rejects_indicators_with_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="differently"):
        compute_indicators_as_pandas(
            spark, make_bar_series("A", 5), indicators.roc(2), indicators.roc(3)
        )


def test_apply_per_series_passes_full_sorted_series_by_default(spark, odd_dir):
    bars = load_table(spark, odd_dir, "bars").select("ticker", "date", "close")
    assert_same_rows(
        apply_per_series(bars, track_peak, PEAKS_SCHEMA, min_history=150),
        running_peaks(bars, min_history=150),
    )


@pytest.mark.usefixtures("short_segments")
def test_apply_per_series_segments_long_series_when_history_is_set(spark):
    rows = [
        *make_bar_series("BUSY", 900, step=timedelta(minutes=1)),
        *make_bar_series("QUIET", 25),
        *make_bar_series("BRIEF", 9),
    ]
    bars = spark.createDataFrame(to_arrow_table("bars", rows)).select(
        "ticker", "date", "close"
    )

    def apply_rolling_median(pdf):
        return pdf.assign(
            close=pdf["close"].rolling(8).median(), seen=len(pdf)
        ).dropna()

    schema = "ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, seen INT"
    segmented_df, unsegmented_df = (
        apply_per_series(bars, apply_rolling_median, schema, 10, history=history)
        for history in (7, None)
    )
    assert segmented_df.where("seen > 100").isEmpty()
    assert_same_rows(segmented_df.drop("seen"), unsegmented_df.drop("seen"))
