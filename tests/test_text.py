"""Test the CSV parsing expressions against Python's standard library parsers, using randomly generated text."""

import csv
import io
import random
from datetime import datetime

from barsmith.functions.text import (
    unquote_field,
    has_bad_line,
    parse_date,
    split_fields,
    text,
    strip_quoted_sections,
)
from barsmith.operators.csv_files import DOWNLOAD_DATE_FORMATS
from barsmith.sources.tables import create_local_dataframe


def evaluate_sql_expression(spark, sql: str, values: list[str]) -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), "value STRING")
        .selectExpr(sql)
        .collect()
    ]


def to_csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_csv_fields_round_trip(spark):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('a1," \t\\é休', k=rng.randrange(6))) for _ in range(4)]
        for _ in range(2000)
    ]
    lines = [
        to_csv_line(fields, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for fields in rows
    ]
    parsed_rows = evaluate_sql_expression(
        spark,
        f"transform({split_fields('value')}, field -> {unquote_field('field')})",
        lines,
    )
    assert parsed_rows == [[field.strip() for field in row] for row in rows]
    assert not any(
        evaluate_sql_expression(
            spark, has_bad_line(strip_quoted_sections("value"), "4"), lines
        )
    )
    assert all(
        evaluate_sql_expression(
            spark, has_bad_line(strip_quoted_sections("value"), "3"), lines
        )
    )


def test_long_fields_and_wide_rows_are_not_truncated(spark):
    long_field = 'say "hi", ' * 100_000 + "end"
    line = to_csv_line(["1"] * 20_000 + [long_field], csv.QUOTE_MINIMAL)
    assert evaluate_sql_expression(
        spark, unquote_field(f"element_at({split_fields('value')}, -1)"), [line]
    ) == [long_field]
    assert evaluate_sql_expression(
        spark, has_bad_line(strip_quoted_sections("value"), "20001"), [line, line + ","]
    ) == [False, True]


def test_quoted_fields_cannot_span_lines(spark):
    csv_texts = ['a,"b\nc",d', 'a,"b"\r\n"c",d']
    assert evaluate_sql_expression(
        spark, has_bad_line(strip_quoted_sections("value"), "2"), csv_texts
    ) == [True, False]


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    rng = random.Random(0)
    component_choices = (
        range(26, 33),
        range(14),
        (1900, 2000, 2023, 2024),
        ("00", "7", "23", "24"),
        (58, 59, 60),
    )
    values = [
        "{}.{:02}.{} {}:{}".format(*map(rng.choice, component_choices))
        for _ in range(2000)
    ]

    def parse_with_strptime(value):
        try:
            return (
                datetime.strptime(value, "%d.%m.%Y %H:%M") if len(value) == 16 else None
            )
        except ValueError:
            return None

    assert evaluate_sql_expression(
        spark, parse_date("value", ["dd.MM.yyyy HH:mm"]), values
    ) == list(map(parse_with_strptime, values))


def test_lenient_date_formats_preserve_wall_clock_time(spark):
    day = datetime(2001, 1, 2)
    expected_by_input = {
        "1/2/2001": day,
        "01/02/2001": day,
        "2001/01/02": day,
        "2001-01-02T09:30:00": day.replace(hour=9, minute=30),
        "2001-01-02 00:00:59.25Z": day.replace(second=59, microsecond=250_000),
        "2001-01-02 00:00:00-05:00": day,
    } | dict.fromkeys(
        [
            "0/2/2001",
            "2001/1/2",
            "2001-01-02T00:00:00.1234567",
            "2001-01-02T00:00:00+5",
            "2/30/2001",
        ]
    )
    assert evaluate_sql_expression(
        spark, parse_date("value", DOWNLOAD_DATE_FORMATS), list(expected_by_input)
    ) == list(expected_by_input.values())


def test_sql_string_literals_round_trip(spark):
    values = [
        "O'Q\\",
        "a`b",
        '"',
        "${system:user.name}",
        "<series>",
        "100%_",
        "line\nbreak",
        "",
    ]
    assert evaluate_sql_expression(
        spark, f"array({', '.join(map(text, values))})", ["-"]
    ) == [values]
