"""DuckDB SQL equivalents of the preparation stages and their reports, with one CTE per step in pipeline order."""

from barsmith.queries.datasets_sql import (
    all_finite,
    scaled,
    scaler,
    split_of,
    filter_series_sql,
)
from barsmith.queries.indicators_sql import (
    rolling_indicators,
    running_indicators,
    with_next_bar,
)
from barsmith.queries.ingest_sql import LOADED_BARS
from barsmith.schemas import BAR_COLUMNS, MEASURES

_INDICATORS = (
    "sma_20 sma_50 ema_12 ema_26 macd macd_signal rsi_14 stoch_k stoch_d roc atr_14 bollinger_h bollinger_l "
    "bollinger_w obv mfi vpt return_1d log_return volatility_5 volatility_20 price_range_pct volume_delta volume_z"
).split()
_NUMERIC_COLUMNS = [*MEASURES, *_INDICATORS]
_COLUMNS = [*BAR_COLUMNS, *_INDICATORS]


def _drop_short_series(relation: str, min_rows: int) -> str:
    return f"(SELECT * FROM {relation} QUALIFY count(*) OVER (PARTITION BY ticker) >= {min_rows})"


def _rows(table: str) -> str:
    return f"(SELECT count(*) FROM {table})"


def _tickers(table: str) -> str:
    return f"(SELECT count(DISTINCT ticker) FROM {table})"


def build_stage_ctes(bars_query: str) -> str:
    """Build a WITH clause covering every step from ``bars_query`` to ``features``, ``labeled`` and ``samples``."""
    return f"""
    WITH source AS ({bars_query}),
    history AS {_drop_short_series("source WHERE date >= '1990-01-01'", 60)},
    cleaned AS (
        SELECT {", ".join(_COLUMNS)}
        FROM history
        JOIN {rolling_indicators("history")} USING (ticker, date)
        JOIN {running_indicators("history")} USING (ticker, date)
        WHERE {all_finite(_NUMERIC_COLUMNS)}),
    features AS {_drop_short_series("cleaned", 100)},
    retained AS {_drop_short_series("features WHERE date >= '1990-01-01'", 120)},
    positive AS {filter_series_sql("retained", "NOT close <= 0")},
    labelable AS {filter_series_sql(with_next_bar("positive"), "next_date IS NULL OR raw IS NOT NULL")},
    labeled AS (
        SELECT {", ".join(_COLUMNS)}, label::FLOAT AS target_log_return_1d
        FROM {_drop_short_series("labelable WHERE next_date IS NOT NULL", 120)}),
    windowable AS {_drop_short_series("labeled", 60)},
    unscaled AS {filter_series_sql("windowable", all_finite([*_NUMERIC_COLUMNS, "target_log_return_1d"]))},
    stats AS {scaler("unscaled", _NUMERIC_COLUMNS)},
    all_scaled AS (SELECT ticker, date, target_log_return_1d AS y, {scaled(_NUMERIC_COLUMNS)} FROM unscaled),
    steps AS (
        SELECT ticker, date, y, [{", ".join(_NUMERIC_COLUMNS)}] AS step
        FROM {filter_series_sql("all_scaled", all_finite(_NUMERIC_COLUMNS))}),
    windows AS (
        SELECT ticker, date, y, lag(step, 30) OVER w AS x_oldest, lag(step) OVER w AS x_newest,
               avg(list_avg(list_transform(step, lambda cell: abs(cell::DOUBLE))))
                   OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x_abs_mean
        FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY x_oldest IS NOT NULL),
    samples AS (
        SELECT *, row_number() OVER (ORDER BY ticker, date) - 1 AS sample_idx,
               {split_of("sample_idx", "count(*) OVER ()")} AS split
        FROM windows)"""


_STAGE_CTES = build_stage_ctes("SELECT * FROM bars")
_SAMPLE_EDGES = (
    "SELECT ticker, date, sample_idx, split, y, x_oldest, x_newest FROM samples"
)

FEATURES = f"{_STAGE_CTES} SELECT * FROM features"
LABELED = f"{_STAGE_CTES} SELECT * FROM labeled"
SAMPLES = f"{_STAGE_CTES} {_SAMPLE_EDGES}"
SAMPLES_FROM_FILES = f"{build_stage_ctes(LOADED_BARS)} {_SAMPLE_EDGES}"
ROBUST_STATS = f"{_STAGE_CTES} SELECT * FROM {scaler('labeled', _NUMERIC_COLUMNS)}"

_CANDIDATES = "(SELECT * FROM labeled QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) > 30)"

SAMPLES_SPLIT_IN_TIME = f"""
    WITH labeled AS ({LABELED}),
    cuts AS (
        SELECT list(date ORDER BY date)[count(*) * 8 // 10 + 1] AS val_start,
               list(date ORDER BY date)[count(*) * 9 // 10 + 1] AS test_start
        FROM {_CANDIDATES}),
    dated AS (
        SELECT *, CASE WHEN date < val_start THEN 'train' WHEN date < test_start THEN 'val' ELSE 'test' END AS split
        FROM labeled, cuts),
    stats AS {scaler("(SELECT * FROM dated WHERE split = 'train')", _NUMERIC_COLUMNS)},
    steps AS (
        SELECT *, [{", ".join(_NUMERIC_COLUMNS)}] AS step, {all_finite(_NUMERIC_COLUMNS)} AS finite
        FROM (SELECT ticker, date, split, target_log_return_1d AS y, {scaled(_NUMERIC_COLUMNS)} FROM dated))
    SELECT ticker, date, split, y, lag(step, 30) OVER w AS x_oldest, lag(step) OVER w AS x_newest
    FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY x_oldest IS NOT NULL AND bool_and(finite) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
        AND (split = 'test' OR date < max(date) OVER (PARTITION BY ticker, split))"""

FEATURE_REPORT = f"""{_STAGE_CTES}
    SELECT {_rows("source")} AS initial_rows,
           {_rows("source WHERE date < '1990-01-01'")} AS rows_dropped_by_date,
           {_rows("cleaned")} AS rows_after_cleaning,
           count(*) AS final_rows,
           {_tickers("source")} AS initial_tickers,
           {_tickers("cleaned")} - count(DISTINCT ticker) AS tickers_dropped_after_cleaning,
           count(DISTINCT ticker) AS final_tickers, min(date) AS first_date, max(date) AS last_date
    FROM features"""

LABEL_REPORT = f"""{_STAGE_CTES}
    SELECT {_rows("features")} AS initial_rows,
           {_rows("features WHERE date < '1990-01-01'")} AS rows_dropped_by_date,
           count(*) AS final_rows,
           {_tickers("features")} AS initial_tickers,
           {_tickers("retained")} AS retained_tickers,
           {_tickers("retained")} - {_tickers("positive")} AS nonpositive_tickers,
           {_tickers("positive")} - {_tickers("labelable")} AS bad_label_tickers,
           {_tickers("labelable")} - count(DISTINCT ticker) AS short_tickers,
           count(DISTINCT ticker) AS final_tickers, min(date) AS first_date, max(date) AS last_date,
           avg(target_log_return_1d) AS label_mean, stddev_samp(target_log_return_1d) AS label_std
    FROM labeled"""

SAMPLE_REPORT = f"""{_STAGE_CTES}
    SELECT {_rows("labeled")} AS initial_rows,
           {_tickers("labeled")} AS initial_tickers,
           {_tickers("windowable")} AS retained_tickers,
           {len(_NUMERIC_COLUMNS)}::BIGINT AS feature_count,
           {_tickers("windowable")} - {_tickers("unscaled")} AS dropped_before_scaling,
           {_tickers("unscaled")} - {_tickers("steps")} AS dropped_after_scaling,
           {_rows("steps")} AS final_rows,
           {_tickers("steps")} AS final_tickers,
           count(*) AS samples,
           count(*) FILTER (split = 'train') AS train_samples,
           count(*) FILTER (split = 'val') AS val_samples,
           count(*) FILTER (split = 'test') AS test_samples
    FROM samples"""

_MISSING = ", ".join(
    f"CASE WHEN bool_or({name} IS NULL{f' OR isnan({name})' if name in _NUMERIC_COLUMNS else ''}) THEN '{name}' END"
    for name in _COLUMNS
)

FEATURE_PROFILE = f"""{_STAGE_CTES},
    lengths AS (SELECT count(*) AS n FROM features GROUP BY ticker)
    SELECT count(*) AS total_rows, count(DISTINCT ticker) AS tickers, {len(_COLUMNS)}::BIGINT AS column_count,
           min(date) AS first_date, max(date) AS last_date,
           list_filter([{_MISSING}], lambda name: name IS NOT NULL) AS missing_columns,
           coalesce(list(DISTINCT ticker ORDER BY ticker)[:20], []) AS first_tickers,
           (SELECT min(n) FROM lengths) AS min_rows,
           (SELECT floor(median(n))::BIGINT FROM lengths) AS median_rows,
           (SELECT max(n) FROM lengths) AS max_rows
    FROM features"""

SPLIT_SUMMARY = f"""{_STAGE_CTES}
    SELECT split, count(*) AS samples, count(DISTINCT ticker) AS tickers,
           min(date) AS first_date, max(date) AS last_date,
           30 AS steps, max(len(x_oldest))::INT AS features, avg(x_abs_mean) AS x_abs_mean, avg(y) AS y_mean
    FROM samples GROUP BY split"""

STAGE_ATTRITION = f"""{_STAGE_CTES},
    counts AS (
        SELECT ticker, count(*) AS bar_rows,
               {_rows("features WHERE ticker = source.ticker")} AS feature_rows,
               {_rows("labeled WHERE ticker = source.ticker")} AS labeled_rows,
               {_rows("samples WHERE ticker = source.ticker")} AS samples
        FROM source GROUP BY ticker)
    SELECT *, CASE WHEN feature_rows = 0 THEN 'features' WHEN labeled_rows = 0 THEN 'labels'
                   WHEN samples = 0 THEN 'samples' END AS lost_at
    FROM counts"""
