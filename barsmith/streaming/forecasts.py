"""Streaming inference: compute features for incoming bars, build scaled windows and store the forecasts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.numeric import all_finite
from barsmith.models.base import Forecaster
from barsmith.models.scoring import score_windows
from barsmith.operators.cleaning import filter_min_date, latest_rows, union_sources
from barsmith.operators.feed import advancing_bars, clean_feed
from barsmith.operators.indicators import (
    continue_indicators,
    required_lookback,
    output_columns,
    start_indicators,
    state_columns,
)
from barsmith.operators.scaling import robust_scale
from barsmith.operators.scan import find_run_boundaries
from barsmith.operators.series import Series
from barsmith.operators.windows import LOOKBACK, lookback_windows
from barsmith.plans.features import STANDARD_INDICATORS
from barsmith.schemas import BAR_KEY, MEASURES
from barsmith.settings import NARROW_ROWS_CONF, preferring
from barsmith.sources.scratch import broadcast_if_small, materialize, scratch_scope
from barsmith.streaming.job import StreamJob, merge_batch_once

_KEPT_BARS = required_lookback(STANDARD_INDICATORS)
_INDICATOR_STATE_COLUMNS = state_columns(STANDARD_INDICATORS)
_FEATURE_COLUMNS = [*MEASURES, *output_columns(STANDARD_INDICATORS)]
_KEY_SCHEMA = "ticker STRING, date TIMESTAMP_NTZ"


class LiveForecastJob(StreamJob):
    """Appends a forecast for each bar that is newer than its ticker's latest and completes a window of finite features.

    The per-ticker state holds the lookback bars for the rolling indicators, the running sums as of the latest bar,
    and the feature rows (time steps) needed for the next window. Batches must arrive in ``feed_id`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        forecaster: Forecaster,
        scaler_df: DataFrame,
        history: DataFrame | None = None,
        lookback: int = LOOKBACK,
    ) -> None:
        """Initialize the state from ``history`` if none exists. Fails if the model expects a different window shape."""
        super().__init__(spark, folder)
        forecaster.predict(np.zeros((1, lookback, len(_FEATURE_COLUMNS))))
        self._forecaster = forecaster
        self._scaler = scaler_df
        self._lookback = lookback
        value_fields = [
            *(f"{name} FLOAT" for name in _FEATURE_COLUMNS),
            *(f"{name} DOUBLE" for name in _INDICATOR_STATE_COLUMNS),
        ]
        self._forecasts = self.table(
            "forecasts",
            f"{_KEY_SCHEMA}, feed_id BIGINT, window_start TIMESTAMP_NTZ, y_hat FLOAT",
        )
        self._state = self.table(
            "state",
            ", ".join([_KEY_SCHEMA, "is_step BOOLEAN", *value_fields]),
            ["ticker"],
        )
        if history is not None and self._state.last_tag is None:
            with scratch_scope(spark), preferring(spark, NARROW_ROWS_CONF):
                self._state.replace_all(self._first_state(history))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_min_date(clean_feed(stream_df)).select(
            *BAR_KEY, "feed_id", *MEASURES
        )

    def result(self) -> DataFrame:
        return self._forecasts.read()

    def process(self, batch_df: DataFrame, tag: str) -> None:
        if self._state.last_tag == tag:
            return
        tickers_df = broadcast_if_small(batch_df.select("ticker").distinct())
        state_df = materialize(
            self._state.read().join(tickers_df, "ticker", "left_semi"), "state"
        )
        lookback_df = state_df.filter("NOT is_step").select(
            *BAR_KEY, *MEASURES, *_INDICATOR_STATE_COLUMNS
        )
        latest_df = latest_rows(lookback_df, 1)
        new_bars_df = materialize(
            advancing_bars(
                batch_df, latest_df.selectExpr("ticker", "date AS last_date")
            ),
            "accepted",
        )
        bars_df = materialize(
            continue_indicators(new_bars_df, STANDARD_INDICATORS, lookback_df),
            "features",
        )
        steps_df = union_sources(
            bars_df.filter(f"feed_id IS NOT NULL AND {all_finite(_FEATURE_COLUMNS)}"),
            state_df.filter("is_step"),
        )
        merge_batch_once(self._forecasts, tag, lambda: self._forecast(steps_df))
        self._state.merge(self._state_after(bars_df, steps_df), tag=tag)

    def _forecast(self, steps_df: DataFrame) -> DataFrame:
        scaled_df = robust_scale(
            steps_df.select(*BAR_KEY, "feed_id", *_FEATURE_COLUMNS),
            self._scaler,
            _FEATURE_COLUMNS,
        )
        windows_df = lookback_windows(
            scaled_df,
            _FEATURE_COLUMNS,
            self._lookback,
            gap=0,
            packed=True,
            finite_only=True,
        )
        return score_windows(
            windows_df.filter("feed_id IS NOT NULL").drop(*_FEATURE_COLUMNS),
            self._forecaster,
        )

    def _first_state(self, history: DataFrame) -> DataFrame:
        bars_df = filter_min_date(history).select(*BAR_KEY, *MEASURES)
        unsegmented, segmented = Series.of(
            bars_df, before=_KEPT_BARS, after=1
        ).whole_and_cut()
        state_df = _compute_segment_end_states(
            start_indicators(unsegmented, STANDARD_INDICATORS), self._lookback - 1
        )
        if not segmented.is_cut:
            return state_df
        end_states_df = materialize(
            _compute_segment_end_states(
                start_indicators(segmented, STANDARD_INDICATORS), self._lookback - 1
            ),
            "ends",
        )
        return state_df.unionByName(
            self._state_after(
                end_states_df.filter("NOT is_step"), end_states_df.filter("is_step")
            )
        )

    def _state_after(self, bars_df: DataFrame, steps_df: DataFrame) -> DataFrame:
        return union_sources(
            latest_rows(bars_df, _KEPT_BARS).selectExpr(
                *BAR_KEY, *MEASURES, *_INDICATOR_STATE_COLUMNS, "false AS is_step"
            ),
            latest_rows(steps_df, self._lookback - 1).selectExpr(
                *BAR_KEY, *_FEATURE_COLUMNS, "true AS is_step"
            ),
        )


def _compute_segment_end_states(bars_df: DataFrame, num_steps: int) -> DataFrame:
    """Return the end state of each segment: its trailing bars and its last ``num_steps`` finite feature rows.

    A segment is a contiguous run of one ticker's bars in date order.
    """

    def keep_trailing_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            segment_ends = (
                np.append(find_run_boundaries(rows, ["ticker"]), len(rows)) - 1
            )
            end_by_row = np.repeat(segment_ends, np.diff(segment_ends, prepend=-1))
            is_finite = rows["_is_step"].to_numpy(zero_copy_only=False)
            cumulative_steps = np.cumsum(is_finite)
            is_step = is_finite & (
                cumulative_steps[end_by_row] - cumulative_steps < num_steps
            )
            is_bar = end_by_row - np.arange(len(rows)) < _KEPT_BARS
            state_rows = pa.record_batch(
                [*rows.columns[:-2], is_step, is_bar], schema=rows.schema
            ).filter(is_step | is_bar)
            num_finalized = np.count_nonzero(
                end_by_row[is_step | is_bar] < segment_ends[-1]
            )
            carryover = [state_rows.slice(num_finalized)]
            yield state_rows.slice(0, num_finalized)
        yield from carryover

    flagged_df = bars_df.selectExpr(
        "*", f"{all_finite(_FEATURE_COLUMNS)} AS _is_step", "true AS _is_bar"
    )
    is_step_expr = "explode(array_compact(array(if(_is_step, true, NULL), if(_is_bar, false, NULL)))) AS is_step"
    step_exprs = (
        f"if(is_step, {name}, NULL) AS {name}"
        for name in output_columns(STANDARD_INDICATORS)
    )
    bar_exprs = (
        f"if(is_step, NULL, {name}) AS {name}" for name in _INDICATOR_STATE_COLUMNS
    )
    end_states_df = flagged_df.mapInArrow(
        keep_trailing_rows, flagged_df.schema
    ).selectExpr("*", is_step_expr)
    return end_states_df.selectExpr(
        *BAR_KEY, "is_step", *MEASURES, *step_exprs, *bar_exprs
    )
