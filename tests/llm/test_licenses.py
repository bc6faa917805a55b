"""Test license scanning. The notices and tags in this file are synthetic test data and grant no rights."""

import random
import re

import pytest

from barsmith.llm import queries
from barsmith.llm.license_expressions import LicenseCategory, parse_expression
from barsmith.llm.licenses import scan_licenses
from barsmith.sources.tables import table_path
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_multi_slice_text,
    read_input_texts,
)

BASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def by_brute_force(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_LABELS.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    match_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *match_bounds,
        ",".join(sorted({label for _, label in matches})),
    )


@pytest.mark.parametrize(
    "source, terms",
    [
        ("MIT", LicenseCategory.PERMISSIVE),
        ("GPL-2.0+ OR MIT", LicenseCategory.PERMISSIVE),
        ("GPL-3.0-or-later and MIT", LicenseCategory.COPYLEFT),
        ("CC0-1.0 OR MIT AND GPL-2.0-only", LicenseCategory.PUBLIC_DOMAIN),
        ("(CC0-1.0 OR MIT) AND GPL-2.0-only", LicenseCategory.COPYLEFT),
        (
            "MIT AND GPL-2.0-only WITH Classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("Apache-2.0 WITH LLVM-exception", LicenseCategory.PERMISSIVE),
        ("CC-BY-NC-SA-4.0 AND CC-BY-4.0", LicenseCategory.RESTRICTED),
        ("LicenseRef-own OR LGPL-2.1", LicenseCategory.WEAK_COPYLEFT),
        ("Mitten-1.0", LicenseCategory.UNKNOWN),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000,
            LicenseCategory.PERMISSIVE,
            id="deeply nested",
        ),
    ],
)
def test_parse_expression_respects_operator_precedence(source, terms):
    expression = parse_expression(f"{source} */ and more\nOR CC0-1.0")
    assert (expression.source, expression.terms) == (source, terms)


@pytest.mark.parametrize(
    "source",
    ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT OR ISC) WITH x", "A WITH b WITH c"],
)
def test_parse_expression_returns_none_for_malformed_input(source):
    assert parse_expression(source) is None


def test_tags_and_notices_determine_license_category(spark):
    texts = [
        "é // SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT\ncode",
        "All rights reserved. Released under the MIT\nLicense, but parts under CC BY-SA.",
        "All rights reserved.",
        "SPDX-License-Identifier: (MIT",
        "permit license, mit licensed, MIT licenseé",
    ]
    scanned_docs = scan_licenses(make_documents_df(spark, texts))
    assert collect_by_doc_id(scanned_docs, "labels", "terms", "tags") == {
        0: (
            ["cc-by", "cc-by-nc", "mit"],
            "permissive",
            [(1, "CC-BY-NC-4.0 OR MIT", "permissive")],
        ),
        1: (["cc-by", "cc-by-sa", "mit", "proprietary"], "copyleft", []),
        2: (["proprietary"], "restricted", []),
        3: ([], "unknown", [(0, None, "unknown")]),
        4: ([], None, []),
    }
    scores = collect_by_doc_id(scanned_docs, "score")
    assert 1.0 == scores[0] > scores[1] > scores[2] > scores[4] == 0.0


def test_license_report_finds_all_base_phrases(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "Public",
        "license",
        "LICENSE",
        "apache",
        "cc",
        "By",
        "mit",
        "é",
        "7",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice("  \n_-\x00\xa0") for _ in range(60))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        make_multi_slice_text(rng) + " cc by",
        *read_input_texts(data_dir).values(),
    ]
    make_documents_df(spark, texts).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    report = queries.license_report(spark, str(tmp_path))
    actual = collect_by_doc_id(
        report, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == dict(
        enumerate(map(by_brute_force, texts))
    )
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels in actual.values()
    )
