"""DuckDB SQL equivalents of the evaluation queries."""

from barsmith.queries.indicators_sql import with_next_bar

_ERROR = "abs(y_hat::DOUBLE - y::DOUBLE)"
_FINITE = f"coalesce(isfinite({_ERROR}), false)"
_ERROR_OR_ZERO = f"CASE WHEN {_FINITE} THEN {_ERROR} ELSE 0 END"
_DIRECTION_MATCH = "(coalesce(y > 0 AND NOT isnan(y), false) = coalesce(y_hat > 0 AND NOT isnan(y_hat), false))::INT"

TRAINING_LOSS = f"""
    SELECT run_id, epoch, count(DISTINCT batch_no) AS batches,
           count(DISTINCT batch_no) FILTER (NOT usable) AS skipped_batches, count(*) FILTER (usable) AS samples,
           avg(CASE WHEN error <= 1 THEN error * error / 2 ELSE error - 0.5 END) FILTER (usable) AS train_loss
    FROM (
        SELECT *, {_ERROR} AS error, bool_and({_FINITE}) OVER (PARTITION BY run_id, epoch, batch_no) AS usable
        FROM predictions WHERE split = 'train')
    GROUP BY run_id, epoch"""

VALIDATION_METRICS = f"""
    SELECT run_id, epoch, count(*) AS samples, count(*) FILTER (NOT {_FINITE}) AS non_finite,
           avg({_ERROR_OR_ZERO}) AS val_mae, avg({_DIRECTION_MATCH}) AS val_dir_acc
    FROM predictions WHERE split = 'val' GROUP BY run_id, epoch"""

EPOCH_METRICS = f"""
    SELECT run_id, epoch, train_loss, val_mae, val_dir_acc
    FROM ({TRAINING_LOSS}) FULL JOIN ({VALIDATION_METRICS}) USING (run_id, epoch)"""

TOP_CHECKPOINTS = f"""
    SELECT run_id, epoch, val_mae, non_finite,
           (row_number() OVER (PARTITION BY run_id ORDER BY val_mae, epoch))::INT AS mae_rank,
           epoch = max(epoch) OVER (PARTITION BY run_id) AS is_last
    FROM ({VALIDATION_METRICS}) QUALIFY mae_rank <= 3 OR is_last"""

RUN_LEADERBOARD = f"""
    WITH epochs AS (
        SELECT run_id, epoch, avg({_ERROR}) AS error FROM predictions WHERE split = 'val' AND {_FINITE} GROUP BY ALL)
    SELECT *, CASE WHEN scored_epochs > 0 THEN row_number() OVER (ORDER BY best_mae, run_id) END::INT AS place
    FROM (
        SELECT run_id, hidden_dim, num_layers, dropout, lr, count(epoch) AS scored_epochs,
               first(epoch ORDER BY error, epoch) AS best_epoch, min(error) AS best_mae
        FROM training_runs LEFT JOIN epochs USING (run_id) GROUP BY ALL)"""

TICKER_METRICS = f"""
    SELECT run_id, split, ticker, epoch, count(*) AS samples, count(*) FILTER (NOT {_FINITE}) AS non_finite,
           avg({_ERROR_OR_ZERO}) AS mae, avg({_DIRECTION_MATCH}) AS dir_acc
    FROM (
        SELECT * FROM predictions WHERE split IN ('val', 'test')
        QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, split))
    WHERE ticker IS NOT NULL GROUP BY ALL"""

FORECAST_OUTCOMES = f"""
    WITH standing AS (
        SELECT * FROM forecasts WHERE ticker IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_id, ticker, date ORDER BY issued_at DESC, forecast_id DESC) = 1)
    SELECT run_id, date_trunc('month', date)::DATE AS month, count(*) AS issued, count(y) AS matched,
           avg({_ERROR_OR_ZERO}) FILTER (y IS NOT NULL) AS mae, avg({_DIRECTION_MATCH}) FILTER (y IS NOT NULL) AS dir_acc
    FROM standing LEFT JOIN (SELECT ticker, date, label AS y FROM {with_next_bar("bars")}) USING (ticker, date)
    GROUP BY ALL"""

BACKTEST = f"""
    WITH moves AS (
        SELECT ticker, date, next_date, raw,
               lead(close) OVER (PARTITION BY ticker ORDER BY date)::DOUBLE / close - 1 AS move
        FROM {with_next_bar("bars")}),
    positions AS (
        SELECT * FROM forecasts JOIN moves USING (ticker, date)
        WHERE isfinite(y_hat) AND raw IS NOT NULL AND issued_at < next_date
        QUALIFY row_number() OVER (PARTITION BY run_id, ticker, date ORDER BY issued_at DESC, forecast_id DESC) = 1),
    days AS (
        SELECT run_id, date::DATE AS day, count(DISTINCT ticker) AS tickers,
               sum(move * sign(y_hat)) / tickers AS day_return, sum(move) / tickers AS long_return
        FROM positions GROUP BY run_id, day),
    totals AS (SELECT *, sum(day_return) OVER (PARTITION BY run_id ORDER BY day) AS total_return FROM days)
    SELECT *, greatest(max(total_return) OVER (PARTITION BY run_id ORDER BY day), 0) - total_return AS drawdown
    FROM totals"""
