"""Operators for reading per-ticker CSV files with inconsistent headers.

Spark's CSV reader applies one file's column order to all files, which would silently swap columns here. These
operators take a DataFrame of whole files (``path``, ``content``), resolve columns from each file's own header, and
parse the lines with built-in functions. Lines are repartitioned in chunks, so large files are parsed in parallel.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import float_or_null, quote
from barsmith.functions.text import (
    ISO_FORMATS,
    unquote_field,
    has_bad_line,
    is_blank,
    names_where,
    parse_date,
    parse_number,
    split_fields,
    text,
    text_array,
    strip_quoted_sections,
)
from barsmith.schemas import MEASURES
from barsmith.settings import task_count

# Exchange directories, in priority order.
EXCHANGES = ("forbes2000", "nasdaq", "nyse", "sp500")
# Columns required in every file's header.
REQUIRED_COLUMNS = ("date", "open", "high", "low", "close", "volume")
# Header names for the adjusted close, in priority order. Files without one fall back to the close.
ADJ_CLOSE_NAMES = ("adj close", "adjusted close", "adj_close")
# Candidates for date format detection, in priority order.
DATE_FORMATS = (*ISO_FORMATS, "MM/dd/yyyy", "dd/MM/yyyy", "MM-dd-yyyy", "dd-MM-yyyy")
# DATE_FORMATS followed by the more lenient formats seen in real downloads.
DOWNLOAD_DATE_FORMATS = (
    *DATE_FORMATS,
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy/MM/dd",
    "yyyy-MM-ddTHH:mm:ss[.S][X]",
)

VALUES = ("date", *MEASURES)
IS_COMPLETE = "(" + " AND ".join(f"{name} IS NOT NULL" for name in VALUES) + ")"

_CHUNK_LINES = 1024


def with_exchange_and_ticker(
    files: DataFrame, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Keep files matching ``EXCHANGE/csv/STEM.csv`` and add ``exchange`` and ``ticker`` (the uppercased stem)."""
    path_pattern = text(
        rf"\A({'|'.join(map(re.escape, exchanges))})/csv/([^/]+)\.csv\z"
    )
    return files.filter(f"path RLIKE {path_pattern}").selectExpr(
        "*",
        f"upper(regexp_extract(path, {path_pattern}, 2)) AS ticker",
        f"regexp_extract(path, {path_pattern}, 1) AS exchange",
    )


def inspect_files(files: DataFrame, exchanges: Sequence[str] = EXCHANGES) -> DataFrame:
    """Validate each file and add its normalized ``header``, ``adj_source`` and ``problem`` (null if valid).

    ``problem`` is the first failed check, in order: 'empty', 'bad_line' (an unclosed quote or more fields than the
    header), 'missing_column', 'repeated_column'.
    """
    df = with_exchange_and_ticker(files, exchanges)
    df = _with_columns_evaluated_once(
        df,
        {
            "_text": r"coalesce(if(startswith(content, '\ufeff'), substr(content, 2), content), '')"
        },
    )
    df = _with_columns_evaluated_once(
        df.drop("content"), {"_first_line": r"regexp_extract(_text, r'\S[^\n]*+', 0)"}
    )
    header_names = f"transform({split_fields('_first_line')}, name -> lower({unquote_field('name')}))"
    df = _with_columns_evaluated_once(
        df,
        {
            "header": f"if(_first_line = '', {text_array([])}, {header_names})",
            "_bare": strip_quoted_sections("_text"),
        },
    )
    required_columns = text_array(REQUIRED_COLUMNS)
    used_columns = f"filter(header, name -> array_contains({required_columns}, name) OR name = adj_source)"
    problem_expr = f"""CASE
        WHEN size(header) = 0 THEN 'empty'
        WHEN {has_bad_line("_bare", "size(header)")} THEN 'bad_line'
        WHEN size(array_except({required_columns}, header)) > 0 THEN 'missing_column'
        WHEN size({used_columns}) > size(array_distinct({used_columns}))
            OR (adj_source != 'adj_close' AND array_contains(header, 'adj_close')) THEN 'repeated_column'
    END"""
    return _with_columns_evaluated_once(
        resolve_adj_close(df), {"problem": problem_expr}
    ).drop("_first_line", "_bare")


def skip_bad_files(inspected_files: DataFrame) -> DataFrame:
    """Keep only valid files. A single malformed line invalidates the whole file."""
    return inspected_files.filter("problem IS NULL")


def resolve_adj_close(
    files: DataFrame, names: Sequence[str] = ADJ_CLOSE_NAMES
) -> DataFrame:
    """Add ``adj_source``, the name of the source column for the adjusted close. It is resolved once per file."""
    when_clauses = " ".join(
        f"WHEN array_contains(header, {text(name)}) THEN {text(name)}" for name in names
    )
    return files.selectExpr("*", f"CASE {when_clauses} ELSE 'close' END AS adj_source")


def explode_data_lines(inspected_files: DataFrame) -> DataFrame:
    """Explode each valid file into one row per non-blank line after the header, with ``line_no`` and ``line``.

    Every file, valid or not, also emits a placeholder row with a null ``line`` so that it appears in file summaries.
    """
    header_line_no = r"regexp_count(regexp_extract(_text, r'\A\s*+', 0), r'\n') + 1"
    column_index_exprs = [
        f"int(array_position(header, {'adj_source' if name == 'adj_close' else text(name)})) - 1 AS _{name}_at"
        for name in VALUES
    ]
    lines_expr = (
        r"if(problem IS NULL, split(replace(_text, '\r\n', '\n'), '\n'), array(''))"
    )
    files_with_lines = _with_columns_evaluated_once(
        inspected_files, {"_lines": lines_expr, "_header_no": header_line_no}
    )
    chunks = (
        files_with_lines.drop("_text")
        .selectExpr(
            "*",
            *column_index_exprs,
            f"explode(sequence(0, size(_lines) - 1, {_CHUNK_LINES})) AS _skipped",
        )
        .withColumn("_lines", F.expr(f"slice(_lines, _skipped + 1, {_CHUNK_LINES})"))
        .repartition(task_count(inspected_files.sparkSession), "path", "_skipped")
    )
    lines = (
        chunks.selectExpr("*", "posexplode_outer(_lines) AS (_index, line)")
        .withColumn("line_no", F.expr("bigint(_skipped + _index + 1)"))
        .filter(f"line_no = 1 OR (line_no > _header_no AND NOT {is_blank('line')})")
        .withColumn("line", F.expr("if(line_no = 1, NULL, line)"))
        .drop("_lines", "_skipped", "_index", "_header_no")
    )
    return _with_columns_evaluated_once(lines, {"_fields": split_fields("line")})


def parse_lines(
    inspected_files: DataFrame, date_formats: Sequence[str] = ISO_FORMATS
) -> DataFrame:
    """Run ``explode_data_lines`` and parse the date and six measures. Missing or unparseable values become null.

    If the input has a ``date_format`` column, each file's dates are parsed with that format only.
    """
    raw_df = _with_columns_evaluated_once(
        explode_data_lines(inspected_files),
        {f"_{name}": _cell(name) for name in VALUES},
    )
    date_expr = parse_date("_date", date_formats)
    if "date_format" in inspected_files.columns:
        when_clauses = " ".join(
            f"WHEN {text(pattern)} THEN {parse_date('_date', [pattern])}"
            for pattern in date_formats
        )
        date_expr = f"CASE date_format {when_clauses} END"
    parsed_df = _with_columns_evaluated_once(
        raw_df,
        {"date": date_expr} | {name: parse_number(f"_{name}") for name in MEASURES},
    )
    return parsed_df.drop(
        *(f"_{name}" for name in VALUES), *(f"_{name}_at" for name in VALUES)
    )


def parse_rows(
    files: DataFrame, date_formats: Sequence[str] = ISO_FORMATS
) -> DataFrame:
    """Parse the data lines of all valid files into typed rows, including incomplete ones."""
    lines = parse_lines(skip_bad_files(inspect_files(files)), date_formats).filter(
        "line IS NOT NULL"
    )
    return lines.select("path", "line_no", "ticker", "exchange", *VALUES)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the ``parse_lines`` rows that are dropped on load, with their raw text and invalid columns."""
    bad_columns = names_where({name: f"{name} IS NULL" for name in VALUES})
    rejected_df = lines.filter(f"line IS NOT NULL AND NOT {IS_COMPLETE}")
    return rejected_df.selectExpr(
        "path", "line_no", "line", f"{bad_columns} AS bad_columns"
    )


def with_extra_cells(lines: DataFrame) -> DataFrame:
    """Add ``extras``, a map from a file's non-standard column names to the line's values. Blanks become null."""
    standard_names = text_array([*REQUIRED_COLUMNS, "ticker", "exchange", ""])
    extra_names = f"array_except(header, array_append({standard_names}, adj_source))"
    fields = f"transform({extra_names}, name -> get(_fields, int(array_position(header, name)) - 1))"
    values = f"transform({fields}, field -> nullif({unquote_field('field')}, ''))"
    return lines.selectExpr("*", f"map_from_arrays({extra_names}, {values}) AS extras")


def with_numeric_extras(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the given extra columns as FLOAT. Missing, unparseable or infinite values become 0; no rows are dropped."""
    if not columns:
        return lines
    fields = {
        name: f"get(_fields, int(array_position(header, {text(name)})) - 1)"
        for name in columns
    }
    raw_df = _with_columns_evaluated_once(
        lines,
        {
            quote(f"_cell {name}"): unquote_field(field)
            for name, field in fields.items()
        },
    )
    parsed_df = _with_columns_evaluated_once(
        raw_df, {quote(name): parse_number(quote(f"_cell {name}")) for name in columns}
    )
    return parsed_df.withColumns(
        {
            name: F.expr(f"coalesce({float_or_null(quote(name))}, 0F)")
            for name in columns
        }
    )


def expand_extras(bars: DataFrame) -> DataFrame:
    """Flatten ``extras`` into string columns, skipping existing names. Values are null where a file lacks the column."""
    extra_keys = {
        row.name
        for row in bars.selectExpr("explode(map_keys(extras)) AS name")
        .distinct()
        .collect()
    }
    existing_columns = bars.drop("extras").columns
    new_columns = sorted(extra_keys.difference(existing_columns))
    return bars.selectExpr(
        *map(quote, existing_columns),
        *(f"extras[{text(name)}]" for name in new_columns),
    ).toDF(*existing_columns, *new_columns)


def file_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate ``parse_lines`` output to one row per file with its ``complete_rows`` count (null if invalid)."""
    return lines.groupBy("path", "ticker", "exchange", "problem").agg(
        F.expr(f"if(problem IS NULL, count_if({IS_COMPLETE}), NULL) AS complete_rows")
    )


def assign_file_status(
    summaries: DataFrame, exchanges: Sequence[str] = EXCHANGES, min_rows: int = 100
) -> DataFrame:
    """Add each file's ``status``.

    Each ticker's files are ranked by exchange priority, then path. The first with at least ``min_rows`` complete rows
    is 'kept' and all later files are 'duplicate'. Any other file is 'invalid' or 'short' and does not prevent a later
    file from being kept.
    """
    rank_expr = (
        f"struct(array_position({text_array(exchanges)}, exchange) AS priority, path)"
    )
    status_expr = """CASE
        WHEN _rank = _winner THEN 'kept'
        WHEN _rank > _winner THEN 'duplicate'
        WHEN problem IS NOT NULL THEN 'invalid'
        ELSE 'short'
    END"""
    return (
        summaries.selectExpr("*", f"{rank_expr} AS _rank")
        .selectExpr(
            "*",
            f"min(if(complete_rows >= {min_rows}, _rank, NULL)) OVER (PARTITION BY ticker) AS _winner",
        )
        .selectExpr(*summaries.columns, f"{status_expr} AS status")
    )


def detect_date_formats(
    inspected_files: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each valid file's most frequently matched date format and its date range. Ties use the earlier format."""
    raw_df = _with_columns_evaluated_once(
        explode_data_lines(skip_bad_files(inspected_files)), {"_date": _cell("date")}
    )
    parse_exprs = {
        f"_as_{index}": parse_date("_date", [pattern])
        for index, pattern in enumerate(formats)
    }
    candidates = ", ".join(
        f"struct(count({name}) AS parsed_lines, {-index} AS preference, {text(pattern)} AS date_format, "
        f"min({name}) AS first_date, max({name}) AS last_date)"
        for index, (name, pattern) in enumerate(zip(parse_exprs, formats))
    )
    return (
        _with_columns_evaluated_once(raw_df, parse_exprs)
        .groupBy("path")
        .agg(
            F.expr("count(line) AS data_lines"),
            F.expr(f"array_max(array({candidates})) AS best"),
        )
        .selectExpr(
            "path",
            "data_lines",
            "if(best.parsed_lines > 0, best.date_format, NULL) AS date_format",
            "best.parsed_lines",
            "best.first_date",
            "best.last_date",
        )
    )


def _cell(name: str) -> str:
    return unquote_field(f"get(_fields, _{name}_at)")


def _with_columns_evaluated_once(
    df: DataFrame, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns through a single-row generator so that each expression is evaluated once.

    Catalyst inlines a regular column's expression into every filter that references it, which would parse the same
    text repeatedly. A generator acts as an optimization barrier.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return df.selectExpr("*", f"inline(array(struct({fields})))")
