"""Expressions for strict CSV parsing. Values that do not exactly match the expected format become null."""

import re
from collections.abc import Iterable, Sequence

ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Regex for each supported date format field. Order matters: a field must precede its substrings, e.g. MM before M.
_DATE_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "[0-2][0-9]",
    "mm": "[0-5][0-9]",
    "ss[.S]": r"[0-5][0-9](?:\.[0-9]{1,6})?",
    "ss": "[0-5][0-9]",
    "M": "[01]?[0-9]",
    "d": "[0-3]?[0-9]",
    "T": "[T ]",
    "[X]": "(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?",
}
# Format fields for each timestamp component: year, month, day, hour, minute and second.
_DATE_PARTS = (("yyyy",), ("MM", "M"), ("dd", "d"), ("HH",), ("mm",), ("ss", "ss[.S]"))
_VARYING_WIDTH = {"M", "d", "ss[.S]", "[X]"}
_NUMBER = r"(?i)\A[+-]?(?:(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?)\z"
_WHITE_SPACE = r"' \t\r\n\u000B\u000C'"


def text(value: str) -> str:
    """Return a STRING literal. Dollar signs are escaped too, since Spark substitutes ``${...}`` even inside quotes."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def text_array(values: Iterable[str]) -> str:
    """Return an ARRAY<STRING> literal."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def names_where(conditions: dict[str, str]) -> str:
    """Return an array of the names whose condition is true, preserving input order."""
    return f"array_compact(array({', '.join(f'if({sql}, {text(name)}, NULL)' for name, sql in conditions.items())}))"


def is_blank(value: str) -> str:
    """Check whether the string is empty or contains only whitespace."""
    return rf"(NOT {value} RLIKE r'\S')"


def split_fields(line: str) -> str:
    """Split a CSV line into raw fields. Commas inside double quotes are not treated as delimiters."""
    quote_aware_split = (
        f"""regexp_extract_all({line} || ',', '((?:[^,"]++|"[^"]*+")*+),', 1)"""
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Trim a raw field, strip its enclosing quotes and unescape doubled quotes."""
    trimmed = f"btrim({field}, {_WHITE_SPACE})"
    unquoted = f"""replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"')"""
    return (
        rf"""CASE WHEN NOT {field} RLIKE r'[\s"]' THEN {field} """
        rf"""WHEN {trimmed} RLIKE r'(?s)\A".*"\z' THEN btrim({unquoted}, {_WHITE_SPACE}) ELSE {trimmed} END"""
    )


def strip_quoted_sections(content: str) -> str:
    """Remove quoted sections from a file's content. Quotes that are not closed on the same line are preserved."""
    return rf"""if(contains({content}, '"'), regexp_replace({content}, r'"[^"\n]*+"', ''), {content})"""


def has_bad_line(unquoted: str, max_fields: str) -> str:
    """Check ``strip_quoted_sections`` output for an unclosed quote or a line with more than ``max_fields`` fields."""
    return rf"""(contains({unquoted}, '"') OR ('\n' || {unquoted}) RLIKE r'\n(?:[^,\n]*+,){{' || {max_fields} || '}}+')"""


def parse_number(value: str) -> str:
    """Parse a decimal or signed infinity as DOUBLE, or return null. A plain cast would also accept 'NaN' and '1d'."""
    return f"if({value} RLIKE {text(_NUMBER)}, try_cast({value} AS DOUBLE), NULL)"


def parse_date(value: str, formats: Sequence[str] = ISO_FORMATS) -> str:
    """Parse a date as TIMESTAMP_NTZ, returning null unless it is valid and exactly matches one of ``formats``.

    Formats consist of yyyy, MM, dd and optionally HH, mm and ss. M and d need no leading zero, ``ss[.S]`` allows
    fractional seconds, T also matches a space, and ``[X]`` is an optional UTC offset. Wall-clock time is preserved:
    both the offset and the session time zone are ignored.
    """
    return f"coalesce({', '.join(_parse_format(value, date_format) for date_format in formats)})"


def _parse_format(value: str, date_format: str) -> str:
    tokens = re.split(f"({'|'.join(map(re.escape, _DATE_FIELDS))})", date_format)
    fields = tokens[1::2]
    components = [
        next((name for name in fields if name in names), None) for names in _DATE_PARTS
    ]
    if None in components[:3]:
        raise ValueError(
            f"a date format needs a year, a month and a day: {date_format}"
        )
    regex = "".join(
        f"({_DATE_FIELDS[token]})" if token in _DATE_FIELDS else re.escape(token)
        for token in tokens
    )
    regex_literal = text(rf"\A{regex}\z")

    def extract_component(name: str) -> str:
        digits = f"substr({value}, {date_format.index(name) + 1}, {len(name)})"
        if _VARYING_WIDTH.intersection(fields):
            digits = (
                f"regexp_extract({value}, {regex_literal}, {fields.index(name) + 1})"
            )
        return f"try_cast({digits} AS {'DECIMAL(8, 6)' if name == 'ss[.S]' else 'INT'})"

    timestamp_args = ", ".join(
        extract_component(name) if name else "0" for name in components
    )
    return f"if({value} RLIKE {regex_literal}, try_make_timestamp_ntz({timestamp_args}), NULL)"
