"""DuckDB batch SQL equivalents of the streaming jobs' output after the entire feed has been processed."""

from barsmith.queries.datasets_sql import STEP, all_finite
from barsmith.queries.indicators_sql import (
    rolling_indicators,
    running_indicators,
    with_next_bar,
)
from barsmith.queries.updates_sql import (
    COMPLETE_MESSAGES,
    LATEST_FEED_BARS,
    MERGED_BARS,
)
from barsmith.schemas import MEASURES


def _drop_late_messages(messages: str) -> str:
    preceding_window = "PARTITION BY ticker ORDER BY feed_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(SELECT * FROM {messages} QUALIFY coalesce(date > max(date) OVER ({preceding_window}), true))"


LIVE_BARS = f"SELECT * EXCLUDE (outcome) FROM {MERGED_BARS}"

LIVE_INDICATORS = f"""
    WITH accepted AS (
        SELECT * FROM {_drop_late_messages(COMPLETE_MESSAGES)} message
        WHERE coalesce(date > (SELECT max(date) FROM bars WHERE ticker = message.ticker), true)),
    continued AS (SELECT * FROM bars UNION ALL BY NAME SELECT * FROM accepted)
    SELECT ticker, date, feed_id, ema_12, ema_26, macd, macd_signal, rsi_14, atr_14, obv, vpt
    FROM accepted JOIN {running_indicators("continued")} USING (ticker, date)"""

ROLLING_SNAPSHOT = f"""
    WITH winners AS ({LATEST_FEED_BARS})
    SELECT ticker, date, close, sma_20, sma_50, volatility_20, volume_z
    FROM winners JOIN {rolling_indicators("winners")} USING (ticker, date)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

LIVE_LABELS = f"""
    SELECT ticker, date, next_date, label::FLOAT AS target_log_return_1d
    FROM {with_next_bar(f"({LATEST_FEED_BARS})")} WHERE next_date IS NOT NULL"""

LIVE_WINDOWS = f"""
    SELECT ticker, date, feed_id, lag(date, 30) OVER w AS window_start,
           list({STEP}) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
    FROM {_drop_late_messages(f"{COMPLETE_MESSAGES} WHERE {all_finite()} AND date >= '1990-01-01'")}
    WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY window_start IS NOT NULL"""

FEED_QUALITY = f"""
    SELECT received_at::DATE AS day, count(*) AS messages, count(DISTINCT upper(ticker)) AS tickers,
           count(*) FILTER (feed_id NOT IN (SELECT feed_id FROM {COMPLETE_MESSAGES})) AS incomplete,
           count(*) FILTER ({" OR ".join(f"isinf({name})" for name in MEASURES)}) AS infinite,
           count(*) FILTER (close <= 0) AS nonpositive_close,
           count(*) FILTER (date < '1990-01-01') AS before_1990,
           count(*) FILTER (received_at > date + INTERVAL 24 HOURS) AS late
    FROM (SELECT DISTINCT * FROM bar_feed) GROUP BY day"""
