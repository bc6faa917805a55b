"""Queries that return one row per bar with selected indicators or its label."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import indicators
from barsmith.operators.cleaning import filter_min_date
from barsmith.operators.indicators import (
    Indicator,
    add_indicators,
    required_lookback,
    output_columns,
    with_indicators,
)
from barsmith.operators.labels import (
    NEXT_ROW,
    clipped_label,
    drop_unlabeled_tail,
    label_bars,
)
from barsmith.operators.peaks import running_peaks
from barsmith.operators.screening import has_valid_closes, has_min_rows
from barsmith.operators.series import Series
from barsmith.schemas import BAR_KEY, LABEL
from barsmith.sources.tables import load_table


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close over 20 and 50 bars."""
    return _compute_indicators(spark, data_dir, indicators.sma(20), indicators.sma(50))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans 12 and 26."""
    return _compute_indicators(spark, data_dir, indicators.ema(12), indicators.ema(26))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD (fast EMA minus slow EMA) and its signal line."""
    return _compute_indicators(spark, data_dir, indicators.macd())


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index."""
    return _compute_indicators(spark, data_dir, indicators.rsi())


def stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic oscillator (%K) and its 3-bar moving average (%D)."""
    return _compute_indicators(
        spark, data_dir, indicators.stochastic(), also=("high", "low")
    )


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar rate of change of the close, as a percentage."""
    return _compute_indicators(spark, data_dir, indicators.roc())


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns from the previous close."""
    return _compute_indicators(
        spark, data_dir, indicators.simple_return(), indicators.log_return()
    )


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average true range."""
    return _compute_indicators(spark, data_dir, indicators.atr(), also=("high", "low"))


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, and their relative width."""
    return _compute_indicators(spark, data_dir, indicators.bollinger())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of log returns over 5 and 20 bars."""
    return _compute_indicators(
        spark, data_dir, indicators.volatility(5), indicators.volatility(20)
    )


def obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume: the cumulative sum of volume, signed by the direction of the close."""
    return _compute_indicators(spark, data_dir, indicators.obv(), also=("volume",))


def mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar money flow index."""
    return _compute_indicators(
        spark, data_dir, indicators.mfi(), also=("high", "low", "volume")
    )


def vpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-price trend: the cumulative sum of volume times return."""
    return _compute_indicators(spark, data_dir, indicators.vpt(), also=("volume",))


def range_and_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative price range, volume change and 20-bar volume z-score."""
    specs = (
        indicators.price_range_pct(),
        indicators.volume_delta(),
        indicators.volume_zscore(),
    )
    return _compute_indicators(spark, data_dir, *specs, also=("high", "low", "volume"))


def apply_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum close with pandas for each series with at least 60 bars since 1990."""
    return running_peaks(filter_min_date(load_table(spark, data_dir, "bars")))


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and clipped next-bar log returns for each ticker."""
    labeled = label_bars(load_table(spark, data_dir, "bars"))
    return labeled.selectExpr(
        *BAR_KEY, "next_date", "float(raw_log_return) AS raw_log_return", LABEL
    )


def trend_risk_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar SMA, 20-bar volatility and clipped next-bar return for each valid series in one shuffle."""
    specs = indicators.sma(20), indicators.volatility(20)
    bars = filter_min_date(load_table(spark, data_dir, "bars"))
    series = Series.of(
        bars,
        before=required_lookback(specs),
        after=1,
        keep=f"{has_min_rows(60)} AND {has_valid_closes()}",
    )
    df = drop_unlabeled_tail(with_indicators(series.with_columns(NEXT_ROW), specs))
    return df.selectExpr(
        *BAR_KEY, *output_columns(specs), f"float({clipped_label()}) AS {LABEL}"
    )


def _compute_indicators(
    spark: SparkSession, data_dir: str, *specs: Indicator, also: tuple[str, ...] = ()
) -> DataFrame:
    bars = load_table(spark, data_dir, "bars").selectExpr(*BAR_KEY, "close", *also)
    return add_indicators(bars, *specs).selectExpr(*BAR_KEY, *output_columns(specs))
