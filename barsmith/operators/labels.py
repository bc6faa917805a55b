"""The forecasting target: the log return from a row's close to the next row's."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.frames import lead
from barsmith.functions.numeric import clip, double, log_change, quote, is_valid_price
from barsmith.operators.neighbours import with_next_values
from barsmith.operators.scan import align_batches_to_runs
from barsmith.operators.series import Series, join_per_series
from barsmith.schemas import LABEL
from barsmith.sources.scratch import Summary

# Larger moves are mostly stock splits or erroneous prices.
LABEL_BOUND = 0.2

# Lead columns for a ``Series`` built with ``after=1``. "Next" means the next row, regardless of date gaps.
NEXT_ROW = {"next_date": lead("date"), "next_close": lead("close")}
RAW_LABEL = log_change("close", "next_close")


def clipped_label(bound: float = LABEL_BOUND) -> str:
    """Return the SQL expression for the label, in double precision. Requires the ``NEXT_ROW`` columns."""
    return clip(RAW_LABEL, bound)


def forward_log_return(
    df: DataFrame, profile: Summary | None = None, in_place: bool = False
) -> DataFrame:
    """Add ``next_date``, ``next_close`` and the unclipped ``raw_log_return``.

    The return is null unless both closes are finite and positive. Pass a ``profile_series`` result to filter tickers.
    ``in_place`` avoids shuffling a stored table, subject to the requirements of ``neighbours.with_next_values``.
    """
    with_next_df = with_next_values(df, ["close"]) if in_place else None
    if with_next_df is None:
        with_next_df = (
            Series.of(df, after=1, profile=profile).with_columns(NEXT_ROW).result()
        )
    elif profile:
        with_next_df = join_per_series(
            with_next_df, profile.narrowed("NOT _kept", "ticker"), "left_anti"
        )
    return with_next_df.selectExpr("*", f"{RAW_LABEL} AS raw_log_return")


def drop_unlabeled_tail(df: DataFrame) -> DataFrame:
    """Drop each ticker's last row. Rows whose next row exists but has a null close are kept."""
    return df.filter("next_date IS NOT NULL")


def clip_label(
    df: DataFrame, bound: float = LABEL_BOUND, source_col: str = "raw_log_return"
) -> DataFrame:
    """Add the label: the return clipped to ``[-bound, bound]``, as FLOAT. Nulls are preserved."""
    return df.withColumn(LABEL, F.expr(f"float({clip(quote(source_col), bound)})"))


def label_bars(
    df: DataFrame,
    bound: float = LABEL_BOUND,
    profile: Summary | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Add the ``forward_log_return`` columns and the label, and drop each ticker's last row."""
    return clip_label(
        drop_unlabeled_tail(forward_log_return(df, profile, in_place)), bound
    )


def label_sorted_bars(
    df: DataFrame, min_rows: int, bound: float = LABEL_BOUND
) -> DataFrame:
    """Like ``label_bars``, but in a single pass. Each ticker's rows must be contiguous and sorted by date.

    A ticker is kept if it has at least ``min_rows`` rows and all its closes are finite and positive.
    """

    def add_next_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, run_bounds in align_batches_to_runs(batches):
            all_prices_valid = np.logical_and.reduceat(
                batch["_priced"].to_numpy(zero_copy_only=False), run_bounds[:-1]
            )
            keep_mask = np.repeat(
                all_prices_valid & (np.diff(run_bounds) >= min_rows),
                np.diff(run_bounds),
            )
            keep_mask[run_bounds[1:] - 1] = False
            output_batch = batch.drop_columns("_priced").filter(keep_mask)
            next_indices = np.flatnonzero(keep_mask) + 1
            for name in ("date", "close"):
                output_batch = output_batch.append_column(
                    f"next_{name}", batch[name].take(next_indices)
                )
            yield output_batch

    df = df.drop(*NEXT_ROW, "raw_log_return")
    schema = df.selectExpr("*", "date AS next_date", "close AS next_close").schema
    with_next_df = df.selectExpr(
        "*", f"{is_valid_price('close')} AS _priced"
    ).mapInArrow(add_next_columns, schema)
    return clip_label(
        with_next_df.selectExpr("*", f"{RAW_LABEL} AS raw_log_return"), bound
    )


def label_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows of ``new_df`` whose label is 'added' or whose inputs are 'revised', with their ``old_label``."""
    label_inputs = "struct(close, next_date, next_close)"
    old_labels_df = old_df.selectExpr(
        "ticker", "date", f"{label_inputs} AS _old_inputs", f"{LABEL} AS old_label"
    )
    return (
        new_df.join(old_labels_df, ["ticker", "date"], "left")
        .filter(f"NOT (_old_inputs <=> {label_inputs})")
        .selectExpr("*", "if(_old_inputs IS NULL, 'added', 'revised') AS outcome")
        .drop("_old_inputs")
    )


def label_stats(labeled_df: DataFrame) -> DataFrame:
    """Return one row with the label count, mean, sample standard deviation and latest labeled date."""
    return labeled_df.filter(f"{LABEL} IS NOT NULL").selectExpr(
        "count(*) AS labels",
        f"avg({LABEL}) AS label_mean",
        f"stddev({LABEL}) AS label_std",
        "max(date) AS last_labeled_date",
    )


def label_stats_by_year(bars: DataFrame, bound: float = LABEL_BOUND) -> DataFrame:
    """Aggregate labels by exchange and year: mean, standard deviation, and total, positive and clipped counts."""
    return (
        forward_log_return(bars.select("ticker", "date", "exchange", "close"))
        .filter("raw_log_return IS NOT NULL")
        .selectExpr(
            "exchange",
            "year(date) AS year",
            "raw_log_return",
            f"{clip('raw_log_return', bound)} AS label",
        )
        .groupBy("exchange", "year")
        .agg(
            F.expr("count(*) AS labels"),
            F.expr("avg(label) AS label_mean"),
            F.expr("stddev(label) AS label_std"),
            F.expr("count_if(label > 0) AS up_labels"),
            F.expr(f"count_if(raw_log_return < {double(-bound)}) AS clipped_low"),
            F.expr(f"count_if(raw_log_return > {double(bound)}) AS clipped_high"),
        )
    )
