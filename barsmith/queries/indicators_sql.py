"""DuckDB reference SQL for the indicator and label queries, using full-series windows and row-by-row recursion."""

_CHANGE = "(b.c - s.c)"
_TRUE_RANGE = "greatest(b.h - b.l, abs(b.h - s.c), abs(b.l - s.c))"
_FAST = "(s.fast + 2 / 13 * (b.c - s.fast))"
_SLOW = "(s.slow + 2 / 27 * (b.c - s.slow))"


def as_float(expr: str) -> str:
    """Return SQL that casts ``expr`` to FLOAT, replacing non-finite results with null."""
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS FLOAT)) THEN TRY_CAST({expr} AS FLOAT) END"


def clipped(expr: str) -> str:
    """Return SQL that clips ``expr`` to the label range, preserving nulls."""
    return (
        f"CASE WHEN {expr} > 0.2 THEN 0.2 WHEN {expr} < -0.2 THEN -0.2 ELSE {expr} END"
    )


def with_next_bar(bars: str) -> str:
    """Return a subquery that adds ``next_date``, ``next_close``, the ``raw`` log return and the clipped ``label``."""
    return f"""(
        SELECT *,
               lead(date) OVER w AS next_date,
               lead(close) OVER w AS next_close,
               CASE WHEN isfinite(close) AND close > 0 AND isfinite(next_close) AND next_close > 0
                    THEN ln(next_close::DOUBLE) - ln(close::DOUBLE) END AS raw,
               {clipped("raw")} AS label
        FROM {bars} WINDOW w AS (PARTITION BY ticker ORDER BY date))"""


def _with_row_number(bars: str) -> str:
    columns = ("high", "low", "close", "volume")
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS {name[0]}"
        for name in columns
    )
    return f"SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n, {finite_exprs} FROM {bars}"


def _full_window_agg(aggregate: str, column: str, window_size: int) -> str:
    frame = f"OVER (PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"
    return f"(CASE WHEN count({column}) {frame} = {window_size} THEN {aggregate}({column}) {frame} END)"


def _as_floats(columns: dict[str, str]) -> str:
    return ", ".join(f"{as_float(sql)} AS {name}" for name, sql in columns.items())


def rolling_indicators(bars: str) -> str:
    """Return a subquery for the indicators computed over fixed-size rolling windows."""
    outputs = {
        "sma_20": "mean",
        "sma_50": _full_window_agg("avg", "c", 50),
        "stoch_k": "k",
        "stoch_d": _full_window_agg("avg", "k", 3),
        "roc": "100 * (c - c10) / c10",
        "bollinger_h": "mean + 2 * spread",
        "bollinger_l": "mean - 2 * spread",
        "bollinger_w": "400 * spread / mean",
        "mfi": f"100 * {_full_window_agg('sum', '(flow + abs(flow)) / 2', 14)} / {_full_window_agg('sum', 'abs(flow)', 14)}",
        "return_1d": "c / p - 1",
        "log_return": "r",
        "volatility_5": _full_window_agg("stddev_samp", "r", 5),
        "volatility_20": _full_window_agg("stddev_samp", "r", 20),
        "price_range_pct": "(h - l) / (c + 1e-8)",
        "volume_delta": "v - v1",
        "volume_z": f"(v - {_full_window_agg('avg', 'v', 20)}) / ({_full_window_agg('stddev_samp', 'v', 20)} + 1e-8)",
    }
    return f"""(
        SELECT ticker, date, {_as_floats(outputs)}
        FROM (
            SELECT *,
                   lag(c) OVER w AS p, lag(c, 10) OVER w AS c10, lag(v) OVER w AS v1,
                   (c + 1e-8) / (p + 1e-8) AS ratio,
                   CASE WHEN ratio > 0 AND isfinite(ratio) THEN ln(ratio) END AS r,
                   {_full_window_agg("avg", "c", 20)} AS mean, {_full_window_agg("stddev_pop", "c", 20)} AS spread,
                   {_full_window_agg("min", "l", 14)} AS lowest,
                   100 * (c - lowest) / ({_full_window_agg("max", "h", 14)} - lowest) AS any_k,
                   CASE WHEN {as_float("any_k")} IS NOT NULL THEN any_k END AS k,
                   (h + l + c) / 3 AS typical,
                   typical * v * CASE WHEN n = 1 THEN 0 ELSE sign(typical - lag(typical) OVER w) END AS flow
            FROM ({_with_row_number(bars)}) WINDOW w AS (PARTITION BY ticker ORDER BY date)))"""


def running_indicators(bars: str) -> str:
    """Return a recursive subquery for the indicators that depend on the full history of a series."""
    outputs = {
        "ema_12": "CASE WHEN n >= 12 THEN fast END",
        "ema_26": "CASE WHEN n >= 26 THEN slow END",
        "macd": "CASE WHEN n >= 26 THEN fast - slow END",
        "macd_signal": "CASE WHEN n >= 34 THEN signal END",
        "rsi_14": "CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END",
        "atr_14": "CASE WHEN n < 14 AND atr IS NOT NULL THEN 0 ELSE atr END",
        "obv": "obv",
        "vpt": "CASE WHEN vpt_shown THEN vpt END",
    }
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED ({_with_row_number(bars)}),
        state AS (
            SELECT ticker, date, n, c, c AS fast, c AS slow, NULL::DOUBLE AS signal, 0 * c AS gain, 0 * c AS loss,
                   (h - l) / 14 + 0 * c AS atr, v + 0 * c AS obv, 0 * c * v AS vpt, false AS vpt_shown
            FROM numbered WHERE n = 1
            UNION ALL
            SELECT b.ticker, b.date, b.n, b.c, {_FAST}, {_SLOW},
                   CASE WHEN b.n = 26 THEN {_FAST} - {_SLOW} ELSE 0.8 * s.signal + 0.2 * ({_FAST} - {_SLOW}) END,
                   (13 * s.gain + (abs({_CHANGE}) + {_CHANGE}) / 2) / 14,
                   (13 * s.loss + (abs({_CHANGE}) - {_CHANGE}) / 2) / 14,
                   CASE WHEN b.h + b.l + b.c IS NULL THEN NULL
                        WHEN b.n <= 14 THEN s.atr + {_TRUE_RANGE} / 14
                        ELSE (13 * s.atr + {_TRUE_RANGE}) / 14 END,
                   s.obv + CASE WHEN b.c < s.c THEN -b.v WHEN b.c >= s.c THEN b.v END,
                   s.vpt + CASE WHEN s.c != 0 THEN b.v * (b.c / s.c - 1) WHEN b.c * b.v = 0 THEN 0 END,
                   s.c != 0
            FROM state s JOIN numbered b ON b.ticker = s.ticker AND b.n = s.n + 1)
        SELECT ticker, date, {_as_floats(outputs)} FROM state)"""


_FRAMED = rolling_indicators("bars")
_RUNNING = running_indicators("bars")
RECENT_BARS = "(SELECT * FROM bars WHERE date >= '1990-01-01')"

SMA = f"SELECT ticker, date, sma_20, sma_50 FROM {_FRAMED}"
EMA = f"SELECT ticker, date, ema_12, ema_26 FROM {_RUNNING}"
MACD = f"SELECT ticker, date, macd, macd_signal FROM {_RUNNING}"
RSI = f"SELECT ticker, date, rsi_14 FROM {_RUNNING}"
STOCHASTIC = f"SELECT ticker, date, stoch_k, stoch_d FROM {_FRAMED}"
ROC = f"SELECT ticker, date, roc FROM {_FRAMED}"
BAR_RETURNS = f"SELECT ticker, date, return_1d, log_return FROM {_FRAMED}"
ATR = f"SELECT ticker, date, atr_14 FROM {_RUNNING}"
BOLLINGER = f"SELECT ticker, date, bollinger_h, bollinger_l, bollinger_w FROM {_FRAMED}"
ROLLING_VOLATILITY = f"SELECT ticker, date, volatility_5, volatility_20 FROM {_FRAMED}"
OBV = f"SELECT ticker, date, obv FROM {_RUNNING}"
MFI = f"SELECT ticker, date, mfi FROM {_FRAMED}"
VPT = f"SELECT ticker, date, vpt FROM {_RUNNING}"
RANGE_AND_VOLUME = (
    f"SELECT ticker, date, price_range_pct, volume_delta, volume_z FROM {_FRAMED}"
)

RUNNING_PEAKS = f"""
    SELECT ticker, date, position, peak_close,
           position - max(position) FILTER (close = peak_close) OVER (PARTITION BY ticker ORDER BY date)
               AS bars_since_peak
    FROM (
        SELECT *, row_number() OVER w - 1 AS position, max(close) FILTER (isfinite(close)) OVER w AS peak_close
        FROM {RECENT_BARS}
        WINDOW w AS (PARTITION BY ticker ORDER BY date)
        QUALIFY count(*) OVER (PARTITION BY ticker) >= 60)"""

NEXT_BAR_LABELS = f"""
    SELECT ticker, date, next_date, raw::FLOAT AS raw_log_return, label::FLOAT AS target_log_return_1d
    FROM {with_next_bar("bars")} WHERE next_date IS NOT NULL"""

TREND_RISK_AND_LABEL = f"""
    WITH sound AS (
        SELECT * FROM {RECENT_BARS}
        WINDOW t AS (PARTITION BY ticker)
        QUALIFY count(*) OVER t >= 60 AND bool_and(isfinite(close) AND close > 0) OVER t)
    SELECT ticker, date, sma_20, volatility_20, label::FLOAT AS target_log_return_1d
    FROM {rolling_indicators("sound")} JOIN {with_next_bar("sound")} USING (ticker, date)
    WHERE next_date IS NOT NULL"""
