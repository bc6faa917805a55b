"""Per-ticker ridge regression.

Samples for a ticker with a long history stay distributed across tasks. Each task aggregates its training samples into
cross products, and only those are shuffled to the solver. The weights are then joined to the distributed validation
samples.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barsmith.functions.tensors import DOUBLE, as_matrix, as_windows, pack_rows
from barsmith.models.base import OUTPUT_BOUND
from barsmith.models.ridge import PENALTY, cross_products, solve_ridge
from barsmith.operators.scan import split_runs
from barsmith.operators.series import join_per_series
from barsmith.sources.samples import sample_arrays
from barsmith.sources.scratch import materialize, summarize

# Each row is either a validation sample or a task's partial aggregate for a ticker (sample count and training cross
# products).
_SUMMARY_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "date": pa.timestamp("us"),
        "inputs": pa.binary(),
        "y": pa.float64(),
    }
    | {"samples": pa.int64(), "products": pa.binary()}
)
_MODEL_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "train_samples": pa.int64(),
        "weights": pa.list_(pa.float64()),
    }
)


def fit_per_ticker(
    samples: DataFrame, penalty: float = PENALTY, min_samples: int = 90
) -> DataFrame:
    """Fit each ticker on its 'train' split and return the weights, 'val' MAE and zero-prediction baseline MAE."""

    def fit_ticker(partial_aggregates: pa.Table) -> pa.Table:
        return _solve(partial_aggregates, penalty, min_samples)

    input_df = samples.select("ticker", "date", "split", "x", "y")
    summary_df = materialize(
        input_df.mapInArrow(
            _summarize_batches,
            from_arrow_schema(_SUMMARY_SCHEMA, prefer_timestamp_ntz=True),
        ),
        "digest",
    )
    models = summarize(
        summary_df.where("samples IS NOT NULL")
        .select("ticker", "samples", "products")
        .groupBy("ticker")
        .applyInArrow(fit_ticker, from_arrow_schema(_MODEL_SCHEMA))
    )
    validation_df = summary_df.where("samples IS NULL").select(
        "ticker", "date", "inputs", "y"
    )
    metrics_df = (
        join_per_series(validation_df, models)
        .select(
            "ticker",
            "y",
            F.arrow_udf(_predict, "double")("inputs", "weights").alias("y_hat"),
        )
        .groupBy("ticker")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS val_samples",
                    "avg(abs(y_hat - y)) AS val_mae",
                    "avg(abs(y)) AS zero_mae",
                ],
            )
        )
    )
    joined_df = models.table.join(metrics_df, "ticker")
    return joined_df.select(
        "ticker", "train_samples", "val_samples", "weights", "val_mae", "zero_mae"
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = (run for batch in batches for run in split_runs(batch, ["ticker", "split"]))
    for ticker, ticker_runs in groupby(runs, key=lambda run: run[0][0]):
        num_samples, products = 0, None
        for (_, split), run in ticker_runs:
            num_samples += run.num_rows
            windows, labels = sample_arrays(run)
            inputs = windows.reshape(len(labels), -1).astype(DOUBLE, copy=False)
            if split == "train":
                products = cross_products(inputs, labels) + (
                    0 if products is None else products
                )
            elif split == "val":
                yield _build_summary_batch(
                    ticker=run["ticker"],
                    date=run["date"],
                    inputs=pack_rows(inputs),
                    y=labels,
                )
        serialized_products = None if products is None else products.tobytes()
        yield _build_summary_batch(
            ticker=[ticker], samples=[num_samples], products=[serialized_products]
        )


def _build_summary_batch(**columns: object) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["ticker"]), field.type)
        for field in _SUMMARY_SCHEMA
    }
    return pa.record_batch(null_columns | columns, schema=_SUMMARY_SCHEMA)


def _solve(partial_aggregates: pa.Table, penalty: float, min_samples: int) -> pa.Table:
    serialized_products = partial_aggregates["products"].drop_null().combine_chunks()
    if (
        not len(serialized_products)
        or pc.sum(partial_aggregates["samples"]).as_py() < min_samples
    ):
        return _MODEL_SCHEMA.empty_table()
    products = as_matrix(serialized_products, DOUBLE).sum(axis=0)
    weights = solve_ridge(products.reshape(math.isqrt(len(products)), -1), penalty)
    return pa.table(
        [partial_aggregates["ticker"][:1], [int(products[0])], [weights]],
        schema=_MODEL_SCHEMA,
    )


def _predict(inputs: pa.Array, weights: pa.Array) -> pa.Array:
    coefficients = as_windows(weights)[:, :, 0]
    predictions = coefficients[:, 0] + np.sum(
        as_matrix(inputs, DOUBLE) * coefficients[:, 1:], axis=1
    )
    return pa.array(np.clip(predictions, -OUTPUT_BOUND, OUTPUT_BOUND))
