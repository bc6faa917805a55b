"""DuckDB SQL equivalents of the update queries, using full rebuilds instead of incremental refreshes."""

from barsmith.queries.indicators_sql import with_next_bar
from barsmith.queries.ingest_sql import ROUNDED_MEASURES
from barsmith.queries.stages_sql import build_stage_ctes
from barsmith.schemas import BAR_COLUMNS, MEASURES

_BAR_COLUMNS_SQL = ", ".join(BAR_COLUMNS)

COMPLETE_MESSAGES = f"""(
    SELECT DISTINCT date, {ROUNDED_MEASURES}, upper(ticker) AS ticker, exchange, feed_id
    FROM bar_feed
    WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND date IS NOT NULL
      AND {" AND ".join(f"NOT isnan({name})" for name in MEASURES)})"""

LATEST_FEED_BARS = f"""
    SELECT *, count(*) OVER bar AS versions FROM {COMPLETE_MESSAGES}
    WINDOW bar AS (PARTITION BY ticker, date) QUALIFY feed_id = max(feed_id) OVER bar"""

MERGED_BARS = f"""(
    WITH updates AS ({LATEST_FEED_BARS})
    SELECT {_BAR_COLUMNS_SQL}, feed_id,
           CASE WHEN EXISTS (FROM bars WHERE ticker = updates.ticker AND date = updates.date)
                THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM updates
    UNION ALL
    SELECT {_BAR_COLUMNS_SQL}, NULL, 'kept' FROM bars ANTI JOIN updates USING (ticker, date))"""

UPSERTED_BARS = f"SELECT {_BAR_COLUMNS_SQL}, outcome FROM {MERGED_BARS}"

REFRESHED_FEATURES = f"{build_stage_ctes(f'SELECT {_BAR_COLUMNS_SQL} FROM {MERGED_BARS}')} SELECT * FROM features"

LABEL_CHANGES = f"""
    SELECT ticker, date, CASE WHEN earlier.next_date IS NULL THEN 'added' ELSE 'revised' END AS outcome,
           earlier.label::FLOAT AS old_label, later.label::FLOAT AS new_label
    FROM {with_next_bar(MERGED_BARS)} later LEFT JOIN {with_next_bar("bars")} earlier USING (ticker, date)
    WHERE later.next_date IS NOT NULL
      AND (earlier.close, earlier.next_date, earlier.next_close)
          IS DISTINCT FROM (later.close, later.next_date, later.next_close)"""
