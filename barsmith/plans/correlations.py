"""Rank correlations across many columns in three scans, without sorting or shuffling rows.

Quantile sketches give each column a grid of observed values. Each value is binned either on a grid point or between
two, and the bin counts give each bin's exact mean rank. Every frequent value is on the grid, so ties are exact, and
other values are ranked to within about ``1 / grid_size``. The correlation error is at most of that order.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.functions.numeric import all_finite, quote
from barsmith.models.reduce import sum_over_tasks
from barsmith.operators.quantiles import approx_quantiles
from barsmith.sources.tables import create_local_dataframe

_CORRELATION_SCHEMA = (
    "column_a STRING, column_b STRING, row_count BIGINT, rank_corr DOUBLE"
)


def rank_correlations(
    df: DataFrame, columns: Sequence[str], grid_size: int = 1024
) -> DataFrame:
    """Compute pairwise Spearman correlations over rows where all columns are finite; null for constant columns."""
    finite_df = df.selectExpr(*map(quote, columns)).filter(all_finite(columns))
    probabilities = np.linspace(0, 1, grid_size + 1)
    grid_by_column = {
        row.name: np.unique(row.quantiles)
        for row in approx_quantiles(finite_df, columns, probabilities).collect()
    }
    if not grid_by_column:
        return create_local_dataframe(df.sparkSession, [], _CORRELATION_SCHEMA)
    grids = [grid_by_column[name] for name in columns]
    num_columns = len(columns)
    num_bins = 2 * len(probabilities) + 1

    def assign_bins(batch: pa.RecordBatch) -> np.ndarray:
        bin_indices = []
        for column_index, (column, grid) in enumerate(zip(batch.columns, grids)):
            values = column.to_numpy()
            grid_indices = np.searchsorted(grid, values)
            bin_indices.append(
                column_index * num_bins
                + 2 * grid_indices
                + (grid.take(grid_indices, mode="clip") == values)
            )
        return np.array(bin_indices)

    def compute_bin_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        batch_counts = (
            np.bincount(assign_bins(batch).ravel(), minlength=num_columns * num_bins)
            for batch in batches
        )
        return sum(batch_counts, np.zeros(num_columns * num_bins))

    bin_counts = sum_over_tasks(
        finite_df, compute_bin_counts, num_columns * num_bins
    ).reshape(num_columns, num_bins)
    row_count = int(bin_counts[0].sum())
    centred_ranks = (
        (bin_counts.cumsum(axis=1) - bin_counts / 2) / row_count - 0.5
    ).ravel()

    def sum_rank_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        batch_ranks = (centred_ranks[assign_bins(batch)] for batch in batches)
        return sum(
            (ranks @ ranks.T for ranks in batch_ranks),
            np.zeros((num_columns, num_columns)),
        ).ravel()

    gram_matrix = sum_over_tasks(
        finite_df, sum_rank_products, num_columns * num_columns
    ).reshape(num_columns, num_columns)
    correlations = []
    for i, j in combinations(range(num_columns), 2):
        denominator = np.sqrt(gram_matrix[i, i] * gram_matrix[j, j])
        correlations.append(
            (
                columns[i],
                columns[j],
                row_count,
                (
                    np.clip(gram_matrix[i, j] / denominator, -1, 1)
                    if denominator
                    else None
                ),
            )
        )
    return create_local_dataframe(df.sparkSession, correlations, _CORRELATION_SCHEMA)
