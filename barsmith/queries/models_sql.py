"""DuckDB SQL for lagged-return samples and their naive baseline forecasts."""

from barsmith.queries.datasets_sql import split_of, filter_series_sql
from barsmith.queries.indicators_sql import clipped

RETURN_SAMPLES = f"""
    WITH returns AS (
        SELECT ticker, date, ln(close::DOUBLE / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS raw,
               {clipped("raw")} AS r
        FROM {filter_series_sql("bars", "isfinite(close) AND close > 0")}),
    windows AS (
        SELECT ticker, date, list(r) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x, lead(r) OVER w AS y
        FROM returns WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY lag(r, 30) OVER w IS NOT NULL AND y IS NOT NULL)
    SELECT *, {split_of("row_number() OVER (ORDER BY ticker, date) - 1", "count(*) OVER ()")} AS split FROM windows"""

BASELINE_METRICS = f"""
    WITH samples AS ({RETURN_SAMPLES}),
    forecasts AS (
        SELECT 'zero' AS baseline, split, y, 0::DOUBLE AS y_hat FROM samples
        UNION ALL
        SELECT 'last_return', split, y, x[30] FROM samples
        UNION ALL
        SELECT 'train_mean', split, y, (SELECT coalesce(avg(y), 0) FROM samples WHERE split = 'train') FROM samples)
    SELECT baseline, split, count(*) AS samples, avg((y_hat - y) ** 2 / 2) AS huber_loss, avg(abs(y_hat - y)) AS mae,
           avg(((y_hat > 0) = (y > 0))::INT) AS dir_acc
    FROM forecasts GROUP BY ALL"""
