"""DuckDB SQL equivalents of the CSV ingestion queries. Each file is parsed line by line."""

from barsmith.schemas import MEASURES

_EXCHANGES = "['forbes2000', 'nasdaq', 'nyse', 'sp500']"
_REQUIRED = "['date', 'open', 'high', 'low', 'close', 'volume']"
_VALUES = ("date", *MEASURES)
_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in _VALUES)
_DATE_FORMATS = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "MM/dd/yyyy": "%m/%d/%Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "MM-dd-yyyy": "%m-%d-%Y",
    "dd-MM-yyyy": "%d-%m-%Y",
}


def _trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def _cell(name: str) -> str:
    return "cells[list_position(header, {})]".format(
        "adj_source" if name == "adj_close" else f"'{name}'"
    )


def _parse_date(pattern: str) -> str:
    parsed = f"try_strptime({_cell('date')}, '{pattern}')"
    is_valid = f"strftime({parsed}, '{pattern}') = {_cell('date')} AND year({parsed}) BETWEEN 1 AND 9999"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def _parse_number(name: str) -> str:
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    cell = _cell(name)
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST({cell} AS DOUBLE) END AS {name}"


# Values outside the FLOAT range overflow to infinity.
ROUNDED_MEASURES = ", ".join(
    f"coalesce(TRY_CAST({name} AS FLOAT), (sign({name}) * 'inf'::FLOAT)::FLOAT) AS {name}"
    for name in MEASURES
)

_UNQUOTED = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""

_LOAD_CTES = rf"""
    WITH files AS (
        SELECT path, split_part(path, '/', 1) AS exchange, upper(split_part(path, '/', 3)[:-5]) AS ticker,
               regexp_split_to_array(regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', ''), '\r?\n') AS all_lines
        FROM csv_files
        WHERE regexp_full_match(path, '[^/]+/csv/[^/]+\.csv') AND list_contains({_EXCHANGES}, exchange)),
    lines AS (
        SELECT *,
               list_transform(
                   list_transform(regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1), lambda f: {_trim("f")}),
                   lambda f: {_trim(_UNQUOTED)}) AS cells,
               (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote
        FROM (SELECT path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no FROM files)
        WHERE {_trim("line")} != ''),
    shapes AS (
        SELECT path, min(line_no) AS header_no, list_transform(arg_min(cells, line_no), lambda f: lower(f)) AS names,
               max(len(cells)) AS widest, bool_or(open_quote) AS open_quote
        FROM lines GROUP BY path),
    headers AS (
        SELECT path, ticker, exchange, header_no, coalesce(names, []) AS header,
               coalesce(
                   list_filter(['adj close', 'adjusted close', 'adj_close'], lambda n: list_contains(names, n))[1],
                   'close') AS adj_source,
               CASE WHEN names IS NULL THEN 'empty'
                    WHEN open_quote OR widest > len(names) THEN 'bad_line'
                    WHEN NOT list_has_all(names, {_REQUIRED}) THEN 'missing_column'
                    WHEN len(list_filter(names, lambda n: list_contains({_REQUIRED} || [adj_source, 'adj_close'], n)))
                         > CASE WHEN adj_source = 'close' THEN 6 ELSE 7 END THEN 'repeated_column' END AS problem
        FROM files LEFT JOIN shapes USING (path)),
    typed AS (
        SELECT *, coalesce({_parse_date("%Y-%m-%d")}, {_parse_date("%Y-%m-%d %H:%M:%S")}) AS date,
               {", ".join(map(_parse_number, MEASURES))}
        FROM lines JOIN headers USING (path) WHERE problem IS NULL AND line_no > header_no),
    counted AS (
        SELECT *, CASE WHEN problem IS NULL THEN coalesce(complete, 0) END AS complete_rows
        FROM headers
        LEFT JOIN (SELECT path, count(*) AS complete FROM typed WHERE {_COMPLETE} GROUP BY path) USING (path)),
    statuses AS (
        SELECT *,
               CASE WHEN bool_or(complete_rows >= 100) OVER (
                        PARTITION BY ticker ORDER BY list_position({_EXCHANGES}, exchange), path
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'duplicate'
                    WHEN complete_rows >= 100 THEN 'kept'
                    WHEN problem IS NULL THEN 'short'
                    ELSE 'invalid' END AS status
        FROM counted),
    loaded AS (
        SELECT * FROM typed
        WHERE {_COMPLETE} AND path IN (SELECT path FROM statuses WHERE status = 'kept')
        QUALIFY line_no = max(line_no) OVER (PARTITION BY ticker, date))"""

FILE_HEADERS = f"{_LOAD_CTES} SELECT path, header, adj_source, problem FROM headers"

TYPED_ROWS = f"{_LOAD_CTES} SELECT path, line_no, ticker, exchange, {', '.join(_VALUES)} FROM typed"

FILE_STATUS = (
    f"{_LOAD_CTES} SELECT path, ticker, exchange, complete_rows, status FROM statuses"
)

LOADED_BARS = (
    f"{_LOAD_CTES} SELECT date, {ROUNDED_MEASURES}, ticker, exchange FROM loaded"
)

REJECTED_ROWS = f"""{_LOAD_CTES}
    SELECT path, line_no, line,
           list_filter([{", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _VALUES)}],
                       lambda n: n IS NOT NULL) AS bad_columns
    FROM typed WHERE NOT ({_COMPLETE})"""

INGEST_REPORT = f"""{_LOAD_CTES}
    SELECT (SELECT count(*) FROM statuses) AS files_scanned,
           (SELECT count(*) FROM statuses WHERE status IN ('duplicate', 'invalid')) AS files_skipped,
           (SELECT count(*) FROM statuses WHERE status = 'short') AS files_short,
           count(DISTINCT ticker) AS tickers, count(*) AS bar_rows, min(date) AS first_date, max(date) AS last_date
    FROM loaded"""

_DATE_PARSE_CANDIDATES = " UNION ALL ".join(
    f"SELECT path, {rank} AS rank, '{name}' AS date_format, {_parse_date(pattern)} AS day FROM typed"
    for rank, (name, pattern) in enumerate(_DATE_FORMATS.items())
)

DATE_FORMATS = f"""{_LOAD_CTES},
    best AS (
        SELECT path, date_format, count(*) AS fitting, min(day) AS first_date, max(day) AS last_date
        FROM ({_DATE_PARSE_CANDIDATES}) WHERE day IS NOT NULL GROUP BY path, rank, date_format
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY fitting DESC, rank) = 1)
    SELECT path, (SELECT count(*) FROM typed WHERE typed.path = headers.path) AS data_lines,
           date_format, coalesce(fitting, 0) AS parsed_lines, first_date, last_date
    FROM headers LEFT JOIN best USING (path) WHERE problem IS NULL"""

EXTRA_CELLS = f"""{_LOAD_CTES}
    SELECT ticker, date, column_name, cells[list_position(header, column_name)] AS value
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM loaded)
    WHERE NOT list_contains({_REQUIRED} || ['', 'ticker', 'exchange', adj_source], column_name) AND value != ''"""
