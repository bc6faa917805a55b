"""Line deduplication using a partition-based edit distance join, implemented entirely in Spark SQL.

Each line is split into ``max_edits + 1`` segments. Any line within ``max_edits`` edits contains one of them unchanged
at nearly the same offset, so a few substrings per line are enough to probe an inverted index of segments (Li, Deng,
Wang and Feng, "Pass-Join", 2011). Here, lines of similar length share a segment layout, with the leading segments
anchored at the start and the rest at the end, so one probe covers all possible lengths of a matching line.

Deduplication only needs to know whether an earlier match exists. Candidates are therefore verified in a semi-join,
which stops at the first match and never materializes pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.documents import (
    deduplicate_by_doc_id,
    text_string,
    unique_column_name,
    with_struct_fields,
)
from barsmith.llm.edit_distance import (
    may_be_within_edits,
    bigram_parity,
    projection_hashes,
    within_edits,
)
from barsmith.llm.expressions import index_range, is_blank, let
from barsmith.llm.skew import join_splittable
from barsmith.sources.scratch import materialize, materialize_steps

_LINE_KEY = ["doc_id", "line_no"]
# Minimum number of lines per segment at which the parity prefilter saves more verification work than it costs.
_PREFILTER_THRESHOLD = 8
_HAS_EARLIER = "(first_doc < doc_id OR (first_doc = doc_id AND first_line < line_no))"


@dataclass(frozen=True)
class LineRules:
    """Matching rules for line deduplication.

    Lines of at least ``min_length`` characters match within ``max_edits`` edits; shorter lines must match exactly.
    ``tile_lines`` is the number of lines per segment that a task holds at once. It does not affect the result.
    """

    max_edits: int = 2
    min_length: int = 24
    tile_lines: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length:
            raise ValueError(f"a line must be longer than the number of edits: {self}")


def dedup_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove from ``text`` every line that matches an earlier line, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Each is compared against all earlier
    input lines, including removed ones. Blank lines are always kept, and null text becomes an empty string. Rows with
    a null id are dropped, the rest are deduplicated by id, and other columns pass through unchanged.
    """
    docs = deduplicate_by_doc_id(docs).withColumn("text", text_string())
    retained_col = unique_column_name(docs, "_kept")
    retained_lines = materialize_steps(
        docs.sparkSession, "kept-lines", lambda: _find_retained_lines(docs, rules)
    )
    result_expr = let(
        r"""named_struct(
            'text', array_join(transform(_staying, _n -> _lines[_n]), '\n'),
            'n_lines', bigint(size(_lines)),
            'n_removed_lines', bigint(size(_lines) - size(_staying)))""",
        _lines=r"split(text, '\n')",
        _blank=f"filter({index_range('size(_lines)')}, _n -> {is_blank('_lines[_n]')})",
        _staying=f"sort_array(concat(coalesce({retained_col}, array()), _blank))",
    )
    return with_struct_fields(
        docs.join(retained_lines.toDF("doc_id", retained_col), "doc_id", "left"),
        F.expr(result_expr),
    ).drop(retained_col)


def _find_retained_lines(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Return, per document, the line numbers of non-blank lines that match no earlier line."""
    distinct_lines = materialize(
        docs.selectExpr(
            "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
        ).filter(f"NOT {is_blank('line')}")
        # The aggregation is sort-based, so a leading hash key avoids comparing full lines.
        .groupBy(F.xxhash64("line"), "line")
        .agg(F.min(F.struct(*_LINE_KEY)).alias("place"))
        .selectExpr("place.*", "line", "length(line) AS length"),
        "distinct-lines",
    )
    candidates = _find_candidates(
        distinct_lines.filter(f"length >= {rules.min_length}"), rules
    )
    retained_lines = distinct_lines.join(
        _find_near_duplicates(candidates, rules), _LINE_KEY, "left_anti"
    )
    return retained_lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("kept"))


def _find_candidates(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Return the probe and indexed lines that share a ``segment`` key. Text is joined back only for these lines."""
    with_length_class = lines.selectExpr(
        "*", f"{_length_class('length', rules)} AS length_class"
    )
    index = _index(
        with_length_class.selectExpr(
            *_LINE_KEY,
            f"explode(array({', '.join(_segment_keys(rules, shifted=False))})) AS segment",
        )
    )
    # Each line also probes its own segments, so this join recovers every line indexed under a shared segment.
    hits = materialize(
        join_splittable(_build_probes(lines, rules), index, "segment")
        .selectExpr("*", f"{_HAS_EARLIER} AS has_earlier")
        .filter("has_earlier OR (is_own AND size > 1)"),
        "segment-hits",
    )
    probes = hits.filter("has_earlier").selectExpr(
        *_LINE_KEY, "segment", "size", "true AS is_probe"
    )
    shared_postings = hits.filter("is_own AND size > 1").selectExpr(
        *_LINE_KEY, "segment", "size", "false"
    )
    singleton_postings = (
        hits.filter("size = 1")
        .selectExpr("first_doc", "first_line", "segment", "size", "false")
        .distinct()
    )
    with_text = (
        probes.union(shared_postings).union(singleton_postings).join(lines, _LINE_KEY)
    )
    parity_expr = (
        f"if(size >= {_PREFILTER_THRESHOLD}, {bigram_parity('line')}, 0L) AS parity"
    )
    return materialize(
        with_text.selectExpr(
            "*", parity_expr, f"ceil(size / {rules.tile_lines}) AS parts"
        ),
        "candidates",
    )


def _index(postings: DataFrame) -> DataFrame:
    """Aggregate postings by ``segment`` into a line count and a lower bound on ``(doc_id, line_no)``."""
    return postings.groupBy("segment").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("first_doc"),
        F.min("line_no").alias("first_line"),
    )


def _find_near_duplicates(candidates: DataFrame, rules: LineRules) -> DataFrame:
    """Return the keys of probe lines that are near duplicates of an earlier indexed line.

    Each segment's lines are hashed into parts. All probes are compared against the first part, which resolves most
    of a large near-duplicate cluster at once. Unmatched probes are then compared only against remaining lines that
    also share a projection hash, which avoids comparing the many lines that have only a template in common.
    """
    probes = candidates.filter("is_probe")
    indexed = candidates.filter("NOT is_probe")
    part_expr = "pmod(xxhash64(doc_id, line_no), parts)"
    all_parts_expr = "explode(sequence(0, parts - 1))"
    initial_matches = materialize(
        _verify_candidates(
            probes, part_expr, indexed.filter(f"{part_expr} = 0"), all_parts_expr, rules
        ),
        "near-copies",
    )
    unmatched_probes = probes.filter("parts > 1").join(
        initial_matches, _LINE_KEY, "left_anti"
    )
    remaining_indexed = indexed.filter(f"parts > 1 AND {part_expr} > 0")
    if unmatched_probes.isEmpty():
        return initial_matches
    unmatched_probes, remaining_indexed = (
        _rekey_by_projection(lines, rules)
        for lines in (unmatched_probes, remaining_indexed)
    )
    index = _index(remaining_indexed).selectExpr(
        "* EXCEPT (size)", f"ceil(size / {rules.tile_lines}) AS parts"
    )
    unmatched_probes, remaining_indexed = (
        join_splittable(lines, index, "segment")
        for lines in (unmatched_probes, remaining_indexed)
    )
    return initial_matches.union(
        _verify_candidates(
            unmatched_probes.filter(_HAS_EARLIER),
            all_parts_expr,
            remaining_indexed,
            part_expr,
            rules,
        )
    )


def _rekey_by_projection(lines: DataFrame, rules: LineRules) -> DataFrame:
    projected = lines.drop("parts").selectExpr(
        "*", f"explode({projection_hashes('line', rules.max_edits)}) AS projection"
    )
    return projected.withColumn("segment", F.xxhash64("segment", "projection"))


def _verify_candidates(
    probes: DataFrame,
    probe_tile: str,
    indexed: DataFrame,
    indexed_tile: str,
    rules: LineRules,
) -> DataFrame:
    join_condition = f"""
        probe.segment = other.segment AND probe.tile = other.tile AND CASE
            WHEN other.doc_id > probe.doc_id OR (other.doc_id = probe.doc_id AND other.line_no >= probe.line_no)
                OR abs(other.length - probe.length) > {rules.max_edits}
                OR NOT {may_be_within_edits("other.parity", "probe.parity", rules.max_edits)} THEN false
            ELSE {within_edits("other.line", "probe.line", rules.max_edits)}
        END"""
    tiled_indexed = indexed.selectExpr("*", f"{indexed_tile} AS tile").alias("other")
    tiled_probes = probes.selectExpr("*", f"{probe_tile} AS tile").alias("probe")
    return tiled_probes.join(tiled_indexed, F.expr(join_condition), "left_semi").select(
        *_LINE_KEY
    )


def _length_class(length: str, rules: LineRules) -> str:
    """Round ``length`` down to its length class, which sets the segment layout.

    A line's possible matches span at most two classes.
    """
    width = max(4 * rules.max_edits, 1)
    return f"({length} - pmod({length} - {rules.min_length}, {width}))"


def _build_probes(lines: DataFrame, rules: LineRules) -> DataFrame:
    """Emit each ``segment`` key that a line's matches may be indexed under. ``is_own`` flags the line's own keys."""
    min_class = _length_class(
        f"greatest(length - {rules.max_edits}, {rules.min_length})", rules
    )
    max_class = _length_class(f"length + {rules.max_edits}", rules)
    keys = ", ".join(
        [*_segment_keys(rules, shifted=False), *_segment_keys(rules, shifted=True)]
    )
    return (
        lines.selectExpr(
            "*",
            f"explode(if({min_class} = {max_class}, array({min_class}), array({min_class}, {max_class}))) length_class",
        )
        .selectExpr(
            "*", f"length_class = {_length_class('length', rules)} AS in_own_class"
        )
        .selectExpr(
            *_LINE_KEY, "in_own_class", f"posexplode(array({keys})) AS (probe, segment)"
        )
        .selectExpr(
            *_LINE_KEY,
            "segment",
            f"in_own_class AND probe <= {rules.max_edits} AS is_own",
        )
    )


def _segment_keys(rules: LineRules, shifted: bool) -> list[str]:
    """Build hash expressions for the segments of ``length_class``, at exact offsets or, if ``shifted``, nearby ones.

    The shift is bounded because at least one unchanged segment has no more edits than segments on each side of it.
    """
    last_segment = rules.max_edits
    segment_length = f"int(length_class DIV {last_segment + 1})"
    keys = []
    for segment in range(last_segment + 1):
        max_shift = min(segment, last_segment - segment)
        start = (
            f"{segment} * {segment_length}"
            if segment == max_shift
            else f"length - {max_shift + 1} * {segment_length}"
        )
        for shift in range(-max_shift, max_shift + 1):
            if bool(shift) == shifted:
                keys.append(
                    f"xxhash64(length_class, {segment}, substring(line, {start} + {shift + 1}, {segment_length}))"
                )
    return keys
