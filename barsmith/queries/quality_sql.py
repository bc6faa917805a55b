"""DuckDB SQL equivalents of the profiling and data quality queries."""

from barsmith.queries.datasets_sql import all_finite
from barsmith.queries.indicators_sql import RECENT_BARS, with_next_bar
from barsmith.schemas import MEASURES

SCREENING_RESULTS = f"""
    SELECT ticker, count(date) AS bar_rows, min(date) AS first_date, max(date) AS last_date,
           CASE WHEN bar_rows < 120 THEN 'short'
                WHEN bool_or(close <= 0) THEN 'nonpositive_close'
                WHEN NOT bool_and(isfinite(close)) THEN 'bad_label'
                WHEN NOT bool_and({all_finite()}) THEN 'non_finite'
                ELSE 'ok' END AS verdict
    FROM (SELECT DISTINCT ticker FROM bars) LEFT JOIN {RECENT_BARS} USING (ticker) GROUP BY ticker"""

VALID_SERIES_BARS = f"""
    SELECT * FROM {RECENT_BARS} WHERE ticker IN (SELECT ticker FROM ({SCREENING_RESULTS}) WHERE verdict = 'ok')"""

ROWS_PER_SERIES = """
    SELECT ticker, count(*) AS bar_rows, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker"""

DATASET_SUMMARY = """
    SELECT count(*) AS total_rows, count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date,
           (SELECT count(*) FROM (DESCRIBE bars)) AS column_count
    FROM bars"""

SERIES_LENGTH_STATS = """
    SELECT min(n) AS min_rows, floor(median(n))::BIGINT AS median_rows, max(n) AS max_rows
    FROM (SELECT count(*) AS n FROM bars GROUP BY ticker)"""

EXCHANGE_SUMMARY = """
    SELECT exchange, sum(n)::BIGINT AS bar_rows, count(*) AS tickers, min(since) AS first_date, max(until) AS last_date,
           min(n) AS min_rows, floor(median(n))::BIGINT AS median_rows, max(n) AS max_rows
    FROM (SELECT exchange, count(*) AS n, min(date) AS since, max(date) AS until FROM bars GROUP BY exchange, ticker)
    GROUP BY exchange"""

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
               count(*) FILTER ({f"isnan({name})" if name in MEASURES else "false"}) AS nan_rows,
               null_rows > 0 OR nan_rows > 0 AS has_missing
        FROM bar_feed"""
    for name in ("feed_id", "received_at", "ticker", "exchange", "date", *MEASURES)
)

_VIOLATIONS = {
    "positive_close": "isnan(close) OR close <= 0",
    "finite_measures": f"NOT {all_finite()}",
    "finite_label": "next_date IS NOT NULL AND raw IS NULL",
}

RULE_VIOLATIONS = " UNION ALL ".join(
    [
        "SELECT 'has_rows' AS rule, (count(*) = 0)::BIGINT AS violations, 0::BIGINT AS tickers, "
        "count(*) > 0 AS passed FROM bars",
        *(
            f"SELECT '{rule}', count(*), count(DISTINCT ticker), count(*) = 0 FROM {with_next_bar('bars')} WHERE {predicate}"
            for rule, predicate in _VIOLATIONS.items()
        ),
    ]
)

LABEL_STATS_BY_YEAR = f"""
    SELECT exchange, year(date)::INT AS year, count(*) AS labels, avg(label) AS label_mean,
           stddev_samp(label) AS label_std, count(*) FILTER (label > 0) AS up_labels,
           count(*) FILTER (raw < -0.2) AS clipped_low, count(*) FILTER (raw > 0.2) AS clipped_high
    FROM {with_next_bar("bars")} WHERE raw IS NOT NULL GROUP BY ALL"""
