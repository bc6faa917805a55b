"""Second stage: build the feature table from bars, with 24 indicators per bar and no missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import quote
from barsmith.operators import indicators
from barsmith.operators.cleaning import (
    MIN_DATE,
    coerce_dates,
    coerce_numeric,
    downcast_floats,
    feature_columns,
    filter_min_date,
    normalize_headers,
    on_or_after,
    require_columns,
    union_sources,
)
from barsmith.operators.indicators import (
    Indicator,
    add_indicators,
    required_lookback,
    output_columns,
    with_indicators,
)
from barsmith.operators.quality import rows_per_series
from barsmith.operators.screening import (
    drop_short_contiguous_series,
    drop_short_series,
    has_min_rows,
)
from barsmith.operators.series import Series, join_per_series
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BARS, MEASURES
from barsmith.settings import NARROW_ROWS_CONF, preferring
from barsmith.sources.scratch import FLOAT_CODEC, materialize, summarize
from barsmith.sources.tables import read_stage, write_stage

# The indicators of the feature table, in column order.
STANDARD_INDICATORS = (
    indicators.sma(20),
    indicators.sma(50),
    indicators.ema(12),
    indicators.ema(26),
    indicators.macd(),
    indicators.rsi(),
    indicators.stochastic(),
    indicators.roc(),
    indicators.atr(),
    indicators.bollinger(),
    indicators.obv(),
    indicators.mfi(),
    indicators.vpt(),
    indicators.simple_return(),
    indicators.log_return(),
    indicators.volatility(5),
    indicators.volatility(20),
    indicators.price_range_pct(),
    indicators.volume_delta(),
    indicators.volume_zscore(),
)
FEATURES = BARS + "".join(
    f", {name} FLOAT" for name in output_columns(STANDARD_INDICATORS)
)


@dataclass(frozen=True)
class FeatureRules:
    """Feature options. A ticker needs ``min_history`` bars since ``min_date`` and ``min_rows`` rows after cleaning."""

    min_date: str = MIN_DATE
    min_history: int = 60
    min_rows: int = 100
    indicators: Sequence[Indicator] = STANDARD_INDICATORS


class FeatureStage:
    """Compute the feature table from ``bars``.

    Rows with any null, NaN or infinite value are dropped, which removes each series' warm-up period. Indicators
    are not recomputed afterwards. Non-numeric extra columns are removed first, so a text column found in only one
    file does not cause every other ticker's rows to be dropped. Numeric extra columns follow the indicators.

    ``runs`` holds the unsegmented series, each contiguous within a partition and sorted by date. ``cut_series`` holds
    the materialized segmented series, if any, and ``cut_rows`` holds their rows after the ``min_rows`` filter.
    """

    def __init__(self, bars: DataFrame, rules: FeatureRules = FeatureRules()) -> None:
        self._rules = rules
        bars = require_columns(normalize_headers(bars), [*BAR_KEY, *MEASURES])
        standard_columns = [name for name in bars.columns if name in BAR_COLUMNS]
        added_columns = list(
            dict.fromkeys(
                [
                    *output_columns(rules.indicators),
                    *feature_columns(bars.drop(*standard_columns)),
                ]
            )
        )
        self._bars = coerce_dates(
            bars.drop(*set(bars.columns) - {*standard_columns, *added_columns})
        )
        self._recent = downcast_floats(
            coerce_numeric(filter_min_date(self._bars, rules.min_date)), MEASURES
        )
        series = Series.of(
            self._recent,
            before=required_lookback(rules.indicators),
            keep=has_min_rows(rules.min_history),
        )
        unsegmented, segmented = series.whole_and_cut()
        unsegmented_df = drop_short_contiguous_series(
            with_indicators(
                unsegmented.gathered(), rules.indicators, complete_only=True
            ),
            rules.min_rows,
        )
        columns = list(map(quote, [*standard_columns, *added_columns]))
        self.rows = self.runs = unsegmented_df.selectExpr(*columns)
        self.cut_series = self.cut_rows = None
        if series.is_cut:
            # Segmented series span multiple tasks, so only they need to be materialized to count their rows.
            segmented_df = with_indicators(
                segmented.gathered(), rules.indicators, complete_only=True
            )
            self.cut_series = materialize(
                segmented_df.selectExpr(*columns), "cut-series", FLOAT_CODEC
            )
            self.cut_rows = drop_short_series(self.cut_series, rules.min_rows)
            self.rows = self.runs.unionByName(self.cut_rows)

    def report(self) -> DataFrame:
        """Report the rows and tickers dropped at each step, and the output's size and date range."""
        rules = self._rules
        initial_counts = self._bars.groupBy("ticker").agg(
            F.expr("count(*) AS all_rows"),
            F.expr(f"count_if({on_or_after(rules.min_date)}) AS recent_rows"),
        )
        retained_summary = summarize(rows_per_series(self.rows))
        # Recompute the few rows of dropped tickers so that the stage does not have to materialize them.
        dropped_bars = join_per_series(self._recent, retained_summary, "left_anti")
        dropped_features = add_indicators(
            dropped_bars, *rules.indicators, complete_only=True
        )
        return (
            initial_counts.join(
                union_sources(
                    retained_summary.table, rows_per_series(dropped_features)
                ),
                "ticker",
                "left",
            )
            .selectExpr(
                "*",
                f"if(recent_rows >= {rules.min_history}, bar_rows, NULL) AS valid_rows",
            )
            .selectExpr("*", f"valid_rows >= {rules.min_rows} AS kept")
            .selectExpr(
                "coalesce(sum(all_rows), 0) AS initial_rows",
                "coalesce(sum(all_rows - recent_rows), 0) AS rows_dropped_by_date",
                "coalesce(sum(valid_rows), 0) AS rows_after_cleaning",
                "coalesce(sum(valid_rows) FILTER (WHERE kept), 0) AS final_rows",
                "count(ticker) AS initial_tickers",
                "count_if(NOT kept) AS tickers_dropped_after_cleaning",
                "count_if(kept) AS final_tickers",
                "min(first_date) FILTER (WHERE kept) AS first_date",
                "max(last_date) FILTER (WHERE kept) AS last_date",
            )
        )


def build_features(bars: DataFrame, rules: FeatureRules = FeatureRules()) -> DataFrame:
    """Compute the feature table from ``bars`` and materialize it in scratch storage."""
    with preferring(bars.sparkSession, NARROW_ROWS_CONF):
        return materialize(FeatureStage(bars, rules).rows, "features", FLOAT_CODEC)


def store_features(
    spark: SparkSession, bars: str, output: str, rules: FeatureRules = FeatureRules()
) -> FeatureStage:
    """Read the table at ``bars`` and overwrite the feature table at ``output``."""
    stage = FeatureStage(read_stage(spark, bars), rules)
    with preferring(spark, NARROW_ROWS_CONF):
        stage.rows = write_stage(stage.rows, output)
    return stage
