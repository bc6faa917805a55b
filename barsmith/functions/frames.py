"""Window expressions over a single series. Offsets and frames are measured in rows, not calendar days.

The expressions contain a window specification placeholder that ``Series.with_columns`` substitutes.
"""

SERIES_WINDOW = "<series>"
ROW_NUMBER = f"row_number() OVER ({SERIES_WINDOW})"


def lag(value: str, offset: int = 1, default: str = "NULL") -> str:
    """Return the value ``offset`` rows before the current row, or ``default`` if there is no such row."""
    return f"lag({value}, {offset}, {default}) OVER ({SERIES_WINDOW})"


def lead(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` rows after the current row."""
    return f"lead({value}, {offset}) OVER ({SERIES_WINDOW})"


def rolling(agg_func: str, value: str, window_size: int, gap: int = 0) -> str:
    """Aggregate over a sliding frame of ``window_size`` rows ending ``gap`` rows before the current row."""
    return f"{agg_func}({value}) OVER ({SERIES_WINDOW} ROWS BETWEEN {window_size + gap - 1} PRECEDING AND {gap} PRECEDING)"


def running_aggregate(agg_func: str, value: str, gap: int = 0) -> str:
    """Aggregate from the start of the segment to ``gap`` rows before the current row."""
    return f"{agg_func}({value}) OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {gap} PRECEDING)"
