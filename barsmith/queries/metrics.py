"""Queries that evaluate logged predictions and issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import metrics
from barsmith.sources.metrics_log import log_metrics, read_metrics_log
from barsmith.sources.scratch import create_scratch_folder
from barsmith.sources.tables import load_table


def train_huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training loss per epoch, skipping and counting batches with a non-finite loss."""
    return metrics.training_metrics(_load_predictions(spark, data_dir))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation MAE and directional accuracy per epoch."""
    return metrics.validation_metrics(_load_predictions(spark, data_dir))


def metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-epoch metrics to a CSV log and read them back."""
    log_dir = create_scratch_folder(spark, "log")
    log_metrics(metrics.epoch_metrics(_load_predictions(spark, data_dir)), log_dir)
    return read_metrics_log(spark, log_dir)


def top_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the epochs to retain for each run: the three with the lowest validation MAE, plus the last."""
    return metrics.top_models(
        validation_metrics(spark, data_dir).select(
            "run_id", "epoch", "val_mae", "non_finite"
        )
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training runs and their hyperparameters, ranked by best validation MAE."""
    runs = load_table(spark, data_dir, "training_runs").select(
        "run_id", "hidden_dim", "num_layers", "dropout", "lr"
    )
    return metrics.run_leaderboard(runs, _load_predictions(spark, data_dir))


def ticker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final-epoch validation and test metrics per run and ticker."""
    return metrics.ticker_metrics(_load_predictions(spark, data_dir))


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare issued forecasts with realized returns per model and month."""
    return metrics.forecast_outcomes(
        load_table(spark, data_dir, "forecasts"), load_table(spark, data_dir, "bars")
    )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's forecasts as long/short positions: daily return, cumulative return and drawdown."""
    return metrics.backtest_forecasts(
        load_table(spark, data_dir, "forecasts"), load_table(spark, data_dir, "bars")
    )


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "predictions")
