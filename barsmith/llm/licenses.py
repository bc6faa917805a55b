"""Detect licence notices and SPDX identifier tags in documents and determine the licence category.

A single Aho-Corasick pass over a document's words finds both. The scan requires no shuffle.
"""

import math
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from barsmith.llm.batches import map_rows
from barsmith.llm.documents import text_bytes, with_struct_fields
from barsmith.llm.license_expressions import (
    CATEGORY_BY_FAMILY,
    LicenseCategory,
    parse_expression,
)
from barsmith.llm.phrases import PhraseFinder


class Notice(NamedTuple):
    """The licence family a phrase indicates, and the confidence of a match on that phrase alone."""

    label: str
    confidence: float


# Common licence names and grant phrases, lowercased and without punctuation.
NOTICES = {
    "gnu general public license": Notice("gpl", 0.9),
    "gnu gpl": Notice("gpl", 0.7),
    "gnu lesser general public license": Notice("lgpl", 0.9),
    "gnu library general public license": Notice("lgpl", 0.9),
    "gnu affero general public license": Notice("agpl", 0.9),
    "gnu free documentation license": Notice("gfdl", 0.9),
    "apache license": Notice("apache", 0.8),
    "apache org licenses": Notice("apache", 0.8),
    "mit license": Notice("mit", 0.8),
    "permission is hereby granted free of charge": Notice("mit", 0.7),
    "bsd license": Notice("bsd", 0.8),
    "redistribution and use in source and binary forms": Notice("bsd", 0.8),
    "isc license": Notice("isc", 0.8),
    "boost software license": Notice("bsl", 0.9),
    "mozilla public license": Notice("mpl", 0.9),
    "eclipse public license": Notice("epl", 0.9),
    "open database license": Notice("odbl", 0.9),
    "business source license": Notice("busl", 0.9),
    "server side public license": Notice("sspl", 0.9),
    "cc by": Notice("cc-by", 0.6),
    "creative commons attribution": Notice("cc-by", 0.9),
    "cc by sa": Notice("cc-by-sa", 0.8),
    "attribution sharealike": Notice("cc-by-sa", 0.8),
    "cc by nc": Notice("cc-by-nc", 0.8),
    "attribution noncommercial": Notice("cc-by-nc", 0.8),
    "cc by nd": Notice("cc-by-nd", 0.8),
    "attribution noderivatives": Notice("cc-by-nd", 0.8),
    "cc0 1 0": Notice("cc0", 0.8),
    "free and unencumbered software released into the public domain": Notice(
        "unlicense", 0.9
    ),
    "all rights reserved": Notice("proprietary", 0.4),
}

_SPDX_TAG = "spdx license identifier"
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")
_FINDINGS_SCHEMA = """
    n_words BIGINT,
    notices ARRAY<STRUCT<word: BIGINT, phrase: STRING, label: STRING>>,
    tags ARRAY<STRUCT<word: BIGINT, expression: STRING, terms: STRING>>,
    labels ARRAY<STRING>,
    terms STRING,
    score DOUBLE
"""


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, Notice] = NOTICES
) -> DataFrame:
    """Scan each row's full text for licence information and add the findings as columns.

    Words are runs of letters, digits and non-ASCII characters, indexed from 0. Matching is ASCII case-insensitive.

    * ``n_words``: the word count.
    * ``notices`` and ``tags``: the matches, each with its starting word index. A malformed tag has a null expression.
    * ``labels``: the distinct licence families found, sorted.
    * ``terms``: the most restrictive category of any tag or notice, from ``public_domain`` to ``unknown``. A name
      inside a tag's expression counts only as part of that expression, and "all rights reserved" applies only if no
      other licence or tag is found.
    * ``score``: the confidence that the text declares a licence, from 0 to 1.

    Null or empty text yields no findings, null ``terms`` and score 0. Every row is scanned, including duplicates.
    """
    finder = PhraseFinder([*notices, _SPDX_TAG])
    return with_struct_fields(
        docs,
        map_rows(
            lambda data: _scan_document(data, finder, notices),
            _FINDINGS_SCHEMA,
            text_bytes(),
        ),
    )


def _scan_document(
    data: bytes, finder: PhraseFinder, notices: Mapping[str, Notice]
) -> tuple:
    words = data.translate(_NORMALIZATION_TABLE).split()
    matches = sorted(
        finder.find(b" ".join(words).decode(errors="replace")),
        key=lambda match: match[1:],
    )
    notice_matches = [
        (start, phrase, notices[phrase].label)
        for phrase, start, _ in matches
        if phrase != _SPDX_TAG
    ]
    labels = {label for _, _, label in notice_matches}
    no_license_prob = math.prod(
        1 - notices[phrase].confidence
        for phrase in sorted({phrase for _, phrase, _ in notice_matches})
    )
    tags, categories, tag_word_indices = [], [], set()
    if tag_matches := [match for match in matches if match.phrase == _SPDX_TAG]:
        # Decode as Latin-1 to preserve byte offsets; SPDX expressions are ASCII.
        text = data.decode("latin-1")
        word_ends = [word.end() for word in _WORD_PATTERN.finditer(data)]
        for _, start, stop in tag_matches:
            expression = parse_expression(
                text, _TAG_SEPARATOR_PATTERN.match(text, word_ends[stop - 1]).end()
            )
            categories.append(
                expression.terms if expression else LicenseCategory.UNKNOWN
            )
            tags.append(
                (start, expression and expression.source, categories[-1].name.lower())
            )
            no_license_prob *= 0.5 if categories[-1] == LicenseCategory.UNKNOWN else 0.0
            if expression:
                labels |= expression.labels
                tag_word_indices.update(
                    range(
                        stop,
                        stop + len(_WORD_PATTERN.findall(expression.source.encode())),
                    )
                )
    notice_labels = {
        label for start, _, label in notice_matches if start not in tag_word_indices
    }
    if categories or len(notice_labels) > 1:
        notice_labels.discard("proprietary")
    categories += [
        CATEGORY_BY_FAMILY.get(label, LicenseCategory.UNKNOWN)
        for label in notice_labels
    ]
    return (
        len(words),
        notice_matches,
        tags,
        sorted(labels),
        max(categories).name.lower() if categories else None,
        1.0 - no_license_prob,
    )
