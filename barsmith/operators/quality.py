"""Data profiling and quality checks for stored tables. Each first aggregates the table to one row per ticker."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.errors import DataError
from barsmith.functions.numeric import is_positive, all_finite, quote
from barsmith.functions.text import names_where, text
from barsmith.operators.cleaning import float_columns, is_missing
from barsmith.operators.labels import forward_log_return
from barsmith.schemas import MEASURES
from barsmith.sources.scratch import materialize_summary

# Applied to one row per ticker. The exact median is cheap: n rows have fewer than sqrt(2n) distinct series lengths.
_COVERAGE_AGGREGATES = (
    "coalesce(sum(bar_rows), 0) AS total_rows",
    "count(ticker) AS tickers",
    "min(first_date) AS first_date",
    "max(last_date) AS last_date",
)
_LENGTH_AGGREGATES = (
    "min(bar_rows) AS min_rows",
    "floor(median(bar_rows)) AS median_rows",
    "max(bar_rows) AS max_rows",
)


def rows_per_series(
    df: DataFrame, by: Sequence[str] = (), also: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, date range and any extra aggregates in ``also``, grouped by ``by`` and ticker."""
    aggregates = [
        "count(*) AS bar_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        *also,
    ]
    return df.groupBy(*by, "ticker").agg(*map(F.expr, aggregates))


def dataset_summary(df: DataFrame) -> DataFrame:
    """Return a single row with the row, ticker and column counts and the date range."""
    return rows_per_series(df).selectExpr(
        *_COVERAGE_AGGREGATES, f"{len(df.columns)}L AS column_count"
    )


def series_length_stats(df: DataFrame) -> DataFrame:
    """Return a single row with the minimum, median and maximum row count per ticker. The median is rounded down."""
    return rows_per_series(df).selectExpr(*_LENGTH_AGGREGATES)


def exchange_summary(bars: DataFrame) -> DataFrame:
    """Return the row count, ticker count, date range and series length statistics for each exchange."""
    summary = (
        rows_per_series(bars, by=["exchange"])
        .groupBy("exchange")
        .agg(*map(F.expr, [*_COVERAGE_AGGREGATES, *_LENGTH_AGGREGATES]))
    )
    return summary.withColumnRenamed("total_rows", "bar_rows")


def approx_ticker_counts(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact bar count and a HyperLogLog estimate of distinct tickers per exchange and month.

    The relative standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    return bars.groupBy("exchange", F.expr("trunc(date(date), 'month') AS month")).agg(
        F.expr("count(*) AS bar_rows"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(ticker), {precision})) AS tickers"
        ),
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ticker and date."""
    return df.orderBy("ticker", "date").limit(n)


def preview_series(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` distinct tickers in code-point order."""
    return (
        df.filter("ticker IS NOT NULL")
        .select("ticker")
        .distinct()
        .orderBy("ticker")
        .limit(n)
    )


def profile_table(df: DataFrame, preview_size: int = 20) -> DataFrame:
    """Return a single-row profile: size, date range, columns with missing values, first tickers and series lengths."""
    flag_columns = {name: f"_missing_{index}" for index, name in enumerate(df.columns)}
    missing_exprs = [
        f"bool_or({is_missing(df, name)}) AS {flag}"
        for name, flag in flag_columns.items()
    ]
    per_ticker = rows_per_series(df, also=missing_exprs)
    first_tickers = preview_series(df, preview_size).selectExpr(
        "sort_array(collect_list(ticker))"
    )
    missing_columns = names_where(
        {name: f"bool_or({flag})" for name, flag in flag_columns.items()}
    )
    return per_ticker.selectExpr(
        *_COVERAGE_AGGREGATES,
        *_LENGTH_AGGREGATES,
        f"{missing_columns} AS missing_columns",
    ).select(
        "total_rows",
        "tickers",
        F.expr(f"{len(df.columns)}L AS column_count"),
        "first_date",
        "last_date",
        "missing_columns",
        first_tickers.scalar().alias("first_tickers"),
        "min_rows",
        "median_rows",
        "max_rows",
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column of any table. Infinity does not count as missing."""
    float_names = float_columns(df)
    count_exprs = [
        f"struct({text(name)} AS column_name, count_if({quote(name)} IS NULL) AS null_rows, "
        f"{f'count_if(isnan({quote(name)}))' if name in float_names else '0L'} AS nan_rows)"
        for name in df.columns
    ]
    counts = df.selectExpr(f"array({', '.join(count_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )
    return counts.selectExpr("*", "null_rows + nan_rows > 0 AS has_missing")


def check_invariants(
    df: DataFrame,
    rules: Mapping[str, str],
    strict: bool = True,
    require_rows: bool = True,
) -> DataFrame:
    """Count the rows and tickers that violate each rule, a SQL predicate that must be true for every row.

    ``require_rows`` adds the 'has_rows' rule. In strict mode the check runs eagerly and raises a ``DataError``
    listing every violated rule.
    """
    violation_exprs = [
        f"count_if(({rule}) IS NOT TRUE) AS _broken_{index}"
        for index, rule in enumerate(rules.values())
    ]
    result_exprs = [
        f"struct({text(name)} AS rule, coalesce(sum(_broken_{index}), 0) AS violations, "
        f"count_if(_broken_{index} > 0) AS tickers)"
        for index, name in enumerate(rules)
    ]
    if require_rows:
        result_exprs.insert(
            0,
            "struct('has_rows' AS rule, if(count(*) = 0, 1L, 0L) AS violations, 0L AS tickers)",
        )
    report = (
        rows_per_series(df, also=violation_exprs)
        .selectExpr(f"array({', '.join(result_exprs)}) AS results")
        .selectExpr("inline(results)")
        .selectExpr("*", "violations = 0 AS passed")
    )
    if not strict:
        return report
    report = materialize_summary(report)
    failures = [
        f"{row.rule} ({row.violations} violations)"
        for row in report.collect()
        if not row.passed
    ]
    if failures:
        raise DataError(f"broken rules: {', '.join(failures)}")
    return report


def validate_series_profile(profile: DataFrame, rules: Sequence[str]) -> None:
    """Raise ``DataError`` unless the columns named in ``rules`` are true in every row of a per-ticker profile."""
    failing_rows = {
        rule: profile.filter(f"{rule} IS NOT TRUE").select("ticker").take(1)
        for rule in rules
    }
    failures = [
        f"{rule} (for example by {rows[0].ticker})"
        for rule, rows in failing_rows.items()
        if rows
    ]
    if failures:
        raise DataError(f"broken rules: {', '.join(failures)}")


def check_bars(bars: DataFrame, strict: bool = True) -> DataFrame:
    """Check that a bars table is non-empty and has positive closes, finite measures and finite labels."""
    rules = {
        "positive_close": is_positive("close"),
        "finite_measures": "_finite",
        "finite_label": "next_date IS NULL OR raw_log_return IS NOT NULL",
    }
    projected_df = bars.selectExpr(
        "ticker", "date", "close", f"{all_finite(MEASURES)} AS _finite"
    )
    return check_invariants(forward_log_return(projected_df), rules, strict)
