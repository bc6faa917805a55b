"""Test line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from barsmith.llm import queries
from barsmith.llm.edit_distance import (
    may_be_within_edits,
    bigram_parity,
    projection_hashes,
    within_edits,
)
from barsmith.llm.lines import LineRules, dedup_lines
from barsmith.sources.tables import create_local_dataframe
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    read_input_texts,
    add_typos,
    make_random_text,
)


def is_within_edit_distance(max_edits: int, left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return first_mismatch is None or any(
        is_within_edit_distance(
            max_edits - 1, left[first_mismatch + a :], right[first_mismatch + b :]
        )
        for a, b in edit_offsets
    )


def deduplicate_lines_by_brute_force(
    texts: dict[int, str | None], rules: LineRules
) -> dict[int, tuple]:
    seen_by_length, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        for line in lines:
            max_edits = rules.max_edits if len(line) >= rules.min_length else 0
            lengths = range(
                max(len(line) - max_edits, min(len(line), rules.min_length)),
                len(line) + max_edits + 1,
            )
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            if not line.strip(" \t\r\x0b\x0c") or not any(
                is_within_edit_distance(max_edits, line, other) for other in candidates
            ):
                retained_lines.append(line)
            seen_by_length.setdefault(len(line), set()).add(line)
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 30])
def test_bit_parallel_check_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("ab😀", k=rng.randint(0, 12 + 4 * edits)))
        for _ in range(1500)
    ]
    pairs = [
        (text, add_typos(rng, text, rng.randint(0, 4 + 3 * edits)))
        for text in originals
    ]
    results = create_local_dataframe(spark, pairs, "a STRING, b STRING").selectExpr(
        f"levenshtein(a, b) <= {edits}",
        within_edits("a", "b", edits),
        f"levenshtein(a, b) > {edits} OR arrays_overlap({projection_hashes('a', edits)}, {projection_hashes('b', edits)})",
        f"levenshtein(a, b) > {edits} OR {may_be_within_edits(bigram_parity('a'), bigram_parity('b'), edits)}",
    )
    assert set(results.collect()) == {
        (True, True, True, True),
        (False, False, True, True),
    }


@pytest.mark.parametrize(
    "rules", [LineRules(), LineRules(3, 4, tile_lines=4), LineRules(1, 9, tile_lines=2)]
)
def test_removes_only_near_duplicates_of_earlier_lines(spark, rules):
    rng = random.Random(rules.max_edits)
    originals = [
        make_random_text(rng, n_words, "abc")
        for n_words in (1, 1, 2, 2, 3, 4, 4, 5, 5, 6, 7, 8, 9, 12, 20, 40)
    ]
    shared_prefix = make_random_text(rng, 6)
    long_line = make_random_text(rng, 20_000)
    lines = [
        add_typos(rng, rng.choice(originals), rng.randint(0, 6)) for _ in range(700)
    ]
    lines += [shared_prefix + make_random_text(rng, 9)[:25] for _ in range(60)] + [
        "",
        " \r",
    ] * 20
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start::60]) for start in range(60)),
        long_line,
        f"x{long_line[1:-1]}x",
    ]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), texts))
    actual = collect_by_doc_id(
        dedup_lines(make_documents_df(spark, texts), rules),
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert actual == deduplicate_lines_by_brute_force(texts, rules)


def test_deduplicated_lines_query_matches_brute_force(spark, data_dir):
    actual = collect_by_doc_id(
        queries.deduplicated_lines(spark, data_dir),
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert actual == deduplicate_lines_by_brute_force(
        read_input_texts(data_dir), LineRules()
    )
