"""Technical indicators of price and volume.

Each function below defines one indicator. ``add_indicators`` computes any number of them in a single shuffle::

    add_indicators(bars, sma(20), rsi(), bollinger(k=3))

Values are computed in double precision and stored as FLOAT. A value is null during the warm-up period, while its
window contains a NaN or infinite input, and where it is not finite as FLOAT. Indicators computed over the full
history stay null from their first NaN or infinite input onwards. No value depends on a later bar.

The formulas follow Wilder, "New Concepts in Technical Trading Systems" (RSI, ATR), Bollinger, "Bollinger on
Bollinger Bands", and Achelis, "Technical Analysis from A to Z". Each docstring says how its average is seeded.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.frames import ROW_NUMBER, lag, lead, running_aggregate
from barsmith.functions.numeric import (
    NAN,
    double,
    finite,
    finite_or_nan,
    float_or_null,
    quote,
)
from barsmith.functions.rolling import (
    rolling_stddev,
    rolling_max,
    rolling_mean,
    rolling_squared_diffs,
    rolling_sum,
)
from barsmith.operators.cleaning import drop_non_finite_rows
from barsmith.operators.recurrence import RunningSum, running_sums
from barsmith.operators.series import Series

# Avoids division by zero when a price or a standard deviation is zero.
EPSILON = 1e-8

_INPUTS = {
    "_high": "high",
    "_low": "low",
    "_depth": "-low",
    "_close": "close",
    "_volume": "volume",
}
# Close-to-close change. On the first bar it is 0, or NaN if the close is NaN.
_CHANGE = "(_close - coalesce(_previous, _close))"


@dataclass(frozen=True)
class Indicator:
    """The SQL expressions that define an indicator.

    Expressions may reference ``_high``, ``_low``, ``_depth`` (the negated low), ``_close`` and ``_volume``, which are
    DOUBLE and NaN unless finite. After the first step they may also reference ``_previous``, the previous ``_close``,
    and ``_bar``, the 1-based row number, which is exact up to ``history`` and greater than that afterwards.

    ``history`` is the lookback, in bars, needed for window frames and warm-up. ``steps`` are layers of intermediate
    columns, each of which may reference earlier layers. If there are ``sums``, the ``outputs`` can reference only
    those, ``_close``, ``_previous`` and ``_bar``.
    """

    history: int
    outputs: Mapping[str, str]
    steps: Sequence[Mapping[str, str]] = ()
    sums: Mapping[str, RunningSum] = field(default_factory=dict)


def sma(n: int) -> Indicator:
    """``sma_<n>``: the simple moving average of the last ``n`` closes."""
    mean = rolling_mean("_close", n)
    return Indicator(
        n - 1,
        {f"sma_{n}": f"_close_mean_{n}"},
        steps=[mean.blocks, {f"_close_mean_{n}": mean.sql}],
    )


def ema(n: int) -> Indicator:
    """``ema_<n>``: the exponential moving average of the close with span ``n``, seeded with the first close."""
    return Indicator(
        n - 1,
        {f"ema_{n}": _null_before_bar(n, f"_close - _above_ema_{n}")},
        sums=_ema_gap(n),
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """``macd``: the fast EMA minus the slow EMA. ``macd_signal``: the EMA of ``macd``, seeded with its first value."""
    if fast >= slow:
        raise ValueError(
            f"the fast span must be shorter than the slow one, not {fast} and {slow}"
        )
    alpha = 2 / (signal + 1)
    weight = f"CASE WHEN _bar > {slow} THEN {double(alpha)} WHEN _bar = {slow} THEN 1 ELSE 0 END"
    signal_ema = RunningSum(
        "0",
        1 - alpha,
        {f"_above_ema_{slow}": weight, f"_above_ema_{fast}": f"-({weight})"},
    )
    return Indicator(
        slow + signal - 1,
        {
            "macd": _null_before_bar(slow, f"_above_ema_{slow} - _above_ema_{fast}"),
            "macd_signal": _null_before_bar(slow + signal - 1, "_macd_signal"),
        },
        sums=_ema_gap(fast) | _ema_gap(slow) | {"_macd_signal": signal_ema},
    )


def rsi(n: int = 14) -> Indicator:
    """``rsi_<n>``: smoothed gains as a percentage of smoothed gains plus losses, both seeded at 0; 100 if no losses."""
    gain, loss = f"_gain_{n}", f"_loss_{n}"
    return Indicator(
        max(n - 1, 1),
        {
            f"rsi_{n}": _null_before_bar(
                n, f"if({loss} = 0, 100, try_divide(100 * {gain}, {gain} + {loss}))"
            )
        },
        sums={
            gain: RunningSum(f"greatest({_CHANGE}, 0) / {n}", 1 - 1 / n),
            loss: RunningSum(f"greatest(-{_CHANGE}, 0) / {n}", 1 - 1 / n),
        },
    )


def stochastic(n: int = 14, smooth: int = 3) -> Indicator:
    """``stoch_k``: the close's position in its ``n``-bar range, in percent. ``stoch_d``: its ``smooth``-bar mean."""
    # Spark sorts NaN highest, so min would skip it. Take the max of the negated low to propagate NaN instead.
    max_high = rolling_max("_high", n)
    max_neg_low = rolling_max("_depth", n)
    finite_k = f"if({finite('float(_stoch_k)')}, _stoch_k, NULL)"
    k_sum = " + ".join(
        [finite_k, *(lag(finite_k, offset) for offset in range(1, smooth))]
    )
    return Indicator(
        n + smooth - 2,
        {"stoch_k": "_stoch_k", "stoch_d": "_stoch_d"},
        steps=[
            max_high.blocks | max_neg_low.blocks,
            {
                "_stoch_k": f"try_divide(100 * (_close + {max_neg_low.sql}), {max_high.sql} + {max_neg_low.sql})"
            },
            {"_stoch_d": f"({k_sum}) / {smooth}"},
        ],
    )


def roc(n: int = 10) -> Indicator:
    """``roc``: the percent change of the close over ``n`` bars."""
    return Indicator(
        n,
        {"roc": "try_divide(100 * (_close - _roc_base), _roc_base)"},
        steps=[{"_roc_base": lag("_close", n)}],
    )


def atr(n: int = 14) -> Indicator:
    """``atr_<n>``: Wilder's average of the true range, seeded at bar ``n`` with the mean so far; 0 before that."""
    atr_col, decay = f"_atr_{n}", 1 - 1 / n
    true_range = f"if(isnan(_close), {NAN}, greatest(_high - _low, abs(_high - _previous), abs(_low - _previous)))"
    # Scale up the initial true ranges to offset their decay, so that they are equally weighted at bar n.
    weight = f"if(_bar < {n}, pow({double(decay)}, _bar - {n}), 1)"
    return Indicator(
        max(n - 1, 1),
        {f"atr_{n}": f"if(_bar >= {n} OR isnan({atr_col}), {atr_col}, 0)"},
        sums={atr_col: RunningSum(f"{true_range} * {weight} / {n}", decay)},
    )


def bollinger(n: int = 20, k: float = 2) -> Indicator:
    """Bands ``k`` population standard deviations around the ``n``-bar SMA, and their width as a percentage of it."""
    steps, mean, stddev = _rolling_moments("_close", n, sample=False)
    half_width = f"{double(k)} * {stddev}"
    bands = {
        "bollinger_h": f"{mean} + {half_width}",
        "bollinger_l": f"{mean} - {half_width}",
        "bollinger_w": f"try_divide(200 * {half_width}, {mean})",
    }
    return Indicator(n - 1, bands, steps)


def obv() -> Indicator:
    """``obv``: cumulative volume, subtracted when the close falls and added otherwise, including on the first bar."""
    term = f"CASE WHEN isnan(_close) THEN {NAN} WHEN _close < _previous THEN -_volume ELSE _volume END"
    return Indicator(1, {"obv": "_obv"}, sums={"_obv": RunningSum(term)})


def mfi(n: int = 14) -> Indicator:
    """``mfi``: the percentage of the last ``n`` bars' money flow that was positive."""
    typical_price = "((_high + _low + _close) / 3)"
    money_flow = f"{typical_price} * _volume * coalesce(signum({typical_price} - {lag(typical_price)}), 0)"
    inflow = rolling_sum("_inflow", n)
    gross_flow = rolling_sum("_gross_flow", n)
    return Indicator(
        n,
        {"mfi": "_mfi"},
        steps=[
            {
                "_inflow": f"greatest({money_flow}, 0)",
                "_gross_flow": f"abs({money_flow})",
            },
            inflow.blocks | gross_flow.blocks,
            {"_mfi": f"try_divide(100 * {inflow.sql}, {gross_flow.sql})"},
        ],
    )


def vpt() -> Indicator:
    """``vpt``: the running total of volume times return.

    After a close of 0 the term is undefined if the close or the volume is 0, and only that bar is null. Otherwise
    the term is infinite, and the rest of the series is null.
    """
    term = (
        f"CASE WHEN isnan(_close) OR isnan(_volume) THEN {NAN} "
        f"WHEN _previous = 0 AND _close != 0 AND _volume != 0 THEN {NAN} "
        "ELSE coalesce(_volume * (try_divide(_close, _previous) - 1), 0) END"
    )
    return Indicator(
        1, {"vpt": "if(_previous != 0, _vpt, NULL)"}, sums={"_vpt": RunningSum(term)}
    )


def simple_return() -> Indicator:
    """``return_1d``: the close's relative change from the previous bar."""
    return Indicator(1, {"return_1d": "try_divide(_close, _previous) - 1"})


def log_return(eps: float = EPSILON) -> Indicator:
    """``log_return``: the logarithm of the close's ratio to the previous close."""
    return Indicator(1, {"log_return": "_log_return"}, steps=[_log_return(eps)])


def volatility(n: int, eps: float = EPSILON) -> Indicator:
    """``volatility_<n>``: the sample standard deviation of the last ``n`` log returns, not annualised."""
    steps, _, stddev = _rolling_moments("_log_return", n, sample=True)
    return Indicator(n, {f"volatility_{n}": stddev}, [_log_return(eps), *steps])


def price_range_pct(eps: float = EPSILON) -> Indicator:
    """``price_range_pct``: the bar's high-low range as a fraction of its close."""
    return Indicator(
        0, {"price_range_pct": f"try_divide(_high - _low, _close + {double(eps)})"}
    )


def volume_delta() -> Indicator:
    """``volume_delta``: the change in volume from the previous bar."""
    return Indicator(
        1,
        {"volume_delta": "_volume - _previous_volume"},
        steps=[{"_previous_volume": lag("_volume")}],
    )


def volume_zscore(n: int = 20, eps: float = EPSILON) -> Indicator:
    """``volume_z``: the rolling ``n``-bar z-score of volume, using the sample standard deviation."""
    steps, mean, stddev = _rolling_moments("_volume", n, sample=True)
    return Indicator(
        n - 1,
        {"volume_z": f"try_divide(_volume - {mean}, {stddev} + {double(eps)})"},
        steps,
    )


def add_indicators(
    bars: DataFrame, *indicators: Indicator, complete_only: bool = False
) -> DataFrame:
    """Add the indicator columns to every bar. A series is one ticker's bars in date order.

    With ``complete_only``, rows in which any column is null, NaN or infinite are dropped afterwards.
    """
    return with_indicators(
        Series.of(bars, before=required_lookback(indicators)), indicators, complete_only
    )


def with_indicators(
    series: Series, indicators: Sequence[Indicator], complete_only: bool = False
) -> DataFrame:
    """Like ``add_indicators``, for a shared ``Series``. It must look back ``required_lookback(indicators)`` rows."""
    output_cols = output_columns(indicators)
    columns = dict.fromkeys([*series.columns, *output_cols])
    result_df = _evaluate(series, indicators, resume=False).selectExpr(
        *map(quote, columns)
    )
    return (
        drop_non_finite_rows(result_df)
        if complete_only
        else _null_unless_finite(result_df, output_cols)
    )


def resume_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], state: DataFrame | None = None
) -> DataFrame:
    """Like ``add_indicators``, but keep the ``state_columns``. Only supports indicators based on running sums.

    The last row of each series holds all the state needed to resume. Pass those rows as ``state`` to process later
    bars incrementally. The state rows are included in the result, but their indicator values are not meaningful.
    """
    if not all(indicator.sums for indicator in indicators):
        raise ValueError(
            "only indicators made of running sums can be resumed from one row"
        )
    input_df = bars.selectExpr(
        "*", *(f"double(NULL) AS {name}" for name in state_columns(indicators))
    )
    if state is not None:
        input_df = input_df.unionByName(state, allowMissingColumns=True)
    output_cols = output_columns(indicators)
    evaluated_df = _evaluate(
        Series.of(input_df, before=required_lookback(indicators)),
        indicators,
        resume=True,
    )
    return _null_unless_finite(
        evaluated_df.selectExpr(*map(quote, [*input_df.columns, *output_cols])),
        output_cols,
    )


def start_indicators(
    bars: DataFrame | Series, indicators: Sequence[Indicator]
) -> DataFrame:
    """Like ``add_indicators``, but populate the ``state_columns`` on each series' last row for incremental updates.

    A shared ``Series`` must look back ``required_lookback(indicators)`` rows and look ahead one row.
    """
    series = (
        bars
        if isinstance(bars, Series)
        else Series.of(bars, before=required_lookback(indicators), after=1)
    )
    return _with_last_state(series.gathered(), indicators, resume=False)


def continue_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], lookback_df: DataFrame
) -> DataFrame:
    """Like ``start_indicators``, but resume from each series' last ``required_lookback(indicators)`` result rows.

    Window frames and running sums share one shuffle. The ``lookback_df`` rows are returned too, with null indicators.
    """
    count_col, *sum_cols = state_columns(indicators)
    input_df = bars.unionByName(
        lookback_df.selectExpr("*", "true AS _earlier"), allowMissingColumns=True
    )
    # The lookback rows are enough to renumber the bars. The sums stay 0 until the last lookback row seeds them.
    seeds = {
        count_col: "double(NULL)",
        **{name: f"if({lead('_earlier')}, 0, {name})" for name in sum_cols},
    }
    series = (
        Series.of(input_df, before=required_lookback(indicators), after=1)
        .gathered()
        .with_columns(seeds)
    )
    output_exprs = {
        name: F.expr(f"if(_earlier, NULL, {quote(name)})")
        for name in output_columns(indicators)
    }
    return (
        _with_last_state(series, indicators, resume=True)
        .withColumns(output_exprs)
        .drop("_earlier")
    )


def required_lookback(indicators: Iterable[Indicator]) -> int:
    """Return the number of preceding bars that the indicators need."""
    return max([1, *(indicator.history for indicator in indicators)])


def output_columns(indicators: Iterable[Indicator]) -> list[str]:
    """Return the names of the columns that the indicators add."""
    return [name for indicator in indicators for name in indicator.outputs]


def state_columns(indicators: Iterable[Indicator]) -> list[str]:
    """Return the names of the columns in which ``resume_indicators`` stores per-series state."""
    return ["_bar", *_merge_dicts(indicator.sums for indicator in indicators)]


def _evaluate(
    series: Series, indicators: Sequence[Indicator], resume: bool
) -> DataFrame:
    """Compute the intermediate and output columns. Undefined outputs may be null, NaN or infinite."""
    inputs = {
        name: finite_or_nan(sql)
        for name, sql in _INPUTS.items()
        if sql.lstrip("-") in series.columns
    }
    common = {
        "_bar": running_aggregate("sum", "coalesce(_bar, 1)") if resume else ROW_NUMBER,
        "_previous": lag("_close"),
    }
    series = series.with_columns(inputs)
    temp_cols = [name for name in inputs if name != "_close"]
    # Layers of equal depth are added together, so that all indicators share a few window operators.
    for layers in zip_longest(
        [common], *(indicator.steps for indicator in indicators), fillvalue={}
    ):
        layer = _merge_dicts(layers)
        series = series.with_columns(layer)
        temp_cols += [name for name in layer if name not in common]
    series = series.with_columns(
        _float_outputs(indicator for indicator in indicators if not indicator.sums)
    )
    sums = _merge_dicts(indicator.sums for indicator in indicators)
    if not sums:
        return series.result()
    if resume:
        sums = {
            name: _seed_running_sum(name, running_sum)
            for name, running_sum in sums.items()
        }
    outputs = _float_outputs(indicator for indicator in indicators if indicator.sums)
    return running_sums(series, sums, drop=temp_cols).withColumns(
        {name: F.expr(sql) for name, sql in outputs.items()}
    )


def _with_last_state(
    series: Series, indicators: Sequence[Indicator], resume: bool
) -> DataFrame:
    state_cols = state_columns(indicators)
    output_cols = output_columns(indicators)
    evaluated_df = _evaluate(
        series.with_columns({"_goes_on": f"{lead('date')} IS NOT NULL"}),
        indicators,
        resume,
    )
    input_cols = (quote(name) for name in series.columns if name not in state_cols)
    state_exprs = (f"if(_goes_on, NULL, {name}) AS {name}" for name in state_cols)
    return _null_unless_finite(
        evaluated_df.selectExpr(*input_cols, *state_exprs, *map(quote, output_cols)),
        output_cols,
    )


def _float_outputs(indicators: Iterable[Indicator]) -> dict[str, str]:
    return {
        name: f"float({sql})"
        for name, sql in _merge_dicts(
            indicator.outputs for indicator in indicators
        ).items()
    }


def _null_unless_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: F.expr(float_or_null(name)) for name in columns})


def _seed_running_sum(name: str, running_sum: RunningSum) -> RunningSum:
    """Return the running sum seeded from column ``name`` if the first row already has a value there."""
    feeds = {
        source: f"if({name} IS NULL, {sql}, 0)"
        for source, sql in running_sum.feeds.items()
    }
    return RunningSum(f"coalesce({name}, {running_sum.term})", running_sum.keep, feeds)


def _merge_dicts(mappings: Iterable[Mapping]) -> dict:
    merged = {}
    for mapping in mappings:
        for name, definition in mapping.items():
            if merged.setdefault(name, definition) != definition:
                raise ValueError(
                    f"two indicators define {name} differently; add them in separate calls"
                )
    return merged


def _null_before_bar(first_bar: int, expr: str) -> str:
    return f"if(_bar >= {first_bar}, {expr}, NULL)"


def _rolling_moments(
    column: str, n: int, sample: bool
) -> tuple[list[dict[str, str]], str, str]:
    """Return the steps for a column's rolling mean and standard deviation, and the SQL expression for each."""
    mean = rolling_mean(column, n)
    squared_diffs = rolling_squared_diffs(column, n)
    mean_col = f"{column}_mean_{n}"
    squared_diffs_col = f"{column}_squares_{n}"
    steps = [
        mean.blocks | squared_diffs.blocks,
        {mean_col: mean.sql, squared_diffs_col: squared_diffs.sql},
    ]
    return (
        steps,
        mean_col,
        rolling_stddev(column, mean_col, squared_diffs_col, n, sample),
    )


def _ema_gap(n: int) -> dict[str, RunningSum]:
    """Build the running sum for close minus EMA. Tracking the difference keeps a flat series' MACD at exactly 0."""
    decay = 1 - 2 / (n + 1)
    return {f"_above_ema_{n}": RunningSum(f"{double(decay)} * {_CHANGE}", decay)}


def _log_return(eps: float) -> dict[str, str]:
    ratio = f"try_divide(_close + {double(eps)}, {lag('_close')} + {double(eps)})"
    return {"_log_return": f"coalesce(ln({ratio}), {NAN})"}
