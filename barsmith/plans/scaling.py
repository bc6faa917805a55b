"""Robust scaling of the raw bar measures, without indicators, labels or windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import float_or_null
from barsmith.operators.ordering import Shares, assign_splits
from barsmith.operators.scaling import (
    find_overflow_prone_features,
    robust_scale,
    robust_stats,
)
from barsmith.operators.screening import drop_non_finite_series
from barsmith.schemas import BAR_KEY, MEASURES
from barsmith.sources.scratch import materialize
from barsmith.sources.tables import write_stage


def scale_measures(bars: DataFrame) -> DataFrame:
    """Apply robust scaling to the measures, dropping tickers with non-finite values before or after scaling."""
    valid_bars = drop_non_finite_series(bars.select(*BAR_KEY, *MEASURES), MEASURES)
    scaler = robust_stats(valid_bars, MEASURES)
    scaled = robust_scale(valid_bars, scaler, MEASURES)
    overflow_columns = find_overflow_prone_features(valid_bars, scaler)
    return (
        drop_non_finite_series(scaled, overflow_columns) if overflow_columns else scaled
    )


def scale_with_train_stats(
    bars: DataFrame, scaler_path: str, split_ratios: Shares = Shares()
) -> DataFrame:
    """Split bars chronologically and scale them using only training statistics to prevent data leakage.

    The scaler is written to ``scaler_path``. Non-finite scaled values become null.
    """
    valid_bars = drop_non_finite_series(bars.select(*BAR_KEY, *MEASURES), MEASURES)
    indexed_bars = assign_splits(valid_bars, split_ratios, order=("date", "ticker"))
    split_bars = materialize(
        indexed_bars.select(*BAR_KEY, "split", *MEASURES), "splits"
    )
    scaler = robust_stats(split_bars.filter("split = 'train'"), MEASURES)
    write_stage(scaler.coalesce(1), scaler_path)
    scaled = robust_scale(split_bars, scaler, MEASURES)
    return scaled.withColumns({name: F.expr(float_or_null(name)) for name in MEASURES})
