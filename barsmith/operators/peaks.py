"""Running maximum of the close. Also serves as an example of a per-series function with a ``ScanAccumulator``."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barsmith.operators.per_series import apply_per_series
from barsmith.operators.scan import ScanAccumulator

PEAKS_SCHEMA = "ticker STRING, date TIMESTAMP_NTZ, position BIGINT, peak_close FLOAT, bars_since_peak BIGINT"


class Peak(NamedTuple):
    """State for a chunk of bars: its row count, highest finite close, and the index of the last bar with that close."""

    bars: int = 0
    close: float = -np.inf
    position: int = -1


def running_peaks(bars: DataFrame, min_history: int = 60) -> DataFrame:
    """Return each bar's index in its series, the highest finite close so far and the bars since that close."""
    accumulator = ScanAccumulator(_summarize, _combine, columns=["close"])
    return apply_per_series(
        bars.select("ticker", "date", "close"),
        track_peak,
        PEAKS_SCHEMA,
        min_history,
        accumulator,
    )


def track_peak(bars: pd.DataFrame, earlier: Peak | None = None) -> pd.DataFrame:
    """Compute ``running_peaks`` for one chunk of a series, resuming from the ``earlier`` state."""
    position, peak, peak_position = _track_peaks(bars, earlier or Peak())
    null_mask = np.isneginf(peak)
    return pd.DataFrame(
        {
            "ticker": bars["ticker"],
            "date": bars["date"],
            "position": position,
            "peak_close": np.where(null_mask, np.nan, peak),
            "bars_since_peak": pd.arrays.IntegerArray(
                position - peak_position, null_mask
            ),
        }
    )


def _track_peaks(
    bars: pd.DataFrame, earlier: Peak
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    close = bars["close"].to_numpy(np.float64)
    close = np.where(np.isfinite(close), close, -np.inf)
    position = earlier.bars + np.arange(len(close))
    peak = np.maximum(np.maximum.accumulate(close), earlier.close)
    return (
        position,
        peak,
        np.maximum.accumulate(np.where(close == peak, position, earlier.position)),
    )


def _summarize(bars: pd.DataFrame) -> Peak:
    _, peak, peak_position = _track_peaks(bars, Peak())
    return Peak(len(bars), peak[-1], peak_position[-1])


def _combine(earlier: Peak, later: Peak) -> Peak:
    num_bars = earlier.bars + later.bars
    if later.close >= earlier.close:
        return Peak(num_bars, later.close, earlier.bars + later.position)
    return Peak(num_bars, earlier.close, earlier.position)
