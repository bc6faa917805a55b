"""Ordered computations over many series, with skew handling for series that hold a large share of all rows.

A window partitioned by ticker puts a whole series in one task. ``Series`` instead splits every long series into
segments of consecutive rows and partitions by ticker and segment:

* Bounded frames stay exact because each segment also gets copies of the rows just before and after it.
* Running totals stay exact because each segment starts from the totals of the preceding segments.

Segment boundaries are based on row counts rather than calendar intervals, so the distribution of rows over time
does not matter. Boundaries only affect partitioning and never change a result. Short series are not segmented, and
all rows are shuffled once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.frames import SERIES_WINDOW, running_aggregate
from barsmith.functions.numeric import quote
from barsmith.settings import MIN_SEGMENT_ROWS, TASK_ROWS, get_setting, task_count
from barsmith.sources.scratch import (
    Summary,
    broadcast_if_small,
    materialize_summary,
    summarize,
)

# Segment ID: 0 for an unsegmented series, otherwise numbered from 1.
SEGMENT = "_segment"
# False for overlap rows, which are copied into an adjacent segment only as window input.
IS_PRIMARY_ROW = "_own"
_SINGLE_KEY = "_single"

# Caps the number of boundaries and segmented series, which bounds their broadcast tables at any data volume.
MAX_SEGMENT_BOUNDARIES = 131_072
_SEGMENTS_PER_TASK = 4
# A series is segmented once its row count reaches this multiple of the segment size.
_SEGMENTATION_THRESHOLD = 1.5
_MIN_SAMPLES_PER_SEGMENT = 256
# Sampled rows per segment for each row of overlap; keeps the copied rows to about an eighth of a segment.
_SAMPLES_PER_OVERLAP_ROW = 8

# SQL templates that merge a segment's running aggregate with the aggregate of the preceding segments.
_MERGE_TEMPLATES = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


@dataclass(frozen=True)
class Series:
    """A table of series split into segments. Create with ``Series.of`` and convert back with ``result``."""

    source_columns: tuple[str, ...]
    key: str
    order: tuple[str, ...]
    cuts: DataFrame | None
    rows: DataFrame
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *,
        before: int = 0,
        after: int = 0,
        keep: str | None = None,
        profile: Summary | None = None,
        key: str = "ticker",
        order: Sequence[str] = ("date",),
        narrow: bool = False,
    ) -> "Series":
        """Segment ``df`` for window frames of up to ``before`` preceding and ``after`` following rows.

        ``keep`` is an aggregate predicate; only series that satisfy it are retained. Series are counted and checked
        eagerly, so ``df`` should be cheap to scan. If a ``profile_series`` result is already available, pass it as
        ``profile`` instead of ``keep``. The key and order columns must not contain nulls. With ``narrow``, large
        inputs are repartitioned based on row count, so the per-task sort size does not grow with the table.
        """
        should_filter = keep or profile
        profile = profile or profile_series(df, keep, key=key)

        def get_long_series_keys(segment_size: int) -> DataFrame:
            return profile.table.filter(
                f"_kept AND _rows >= {_SEGMENTATION_THRESHOLD * segment_size}"
            ).select(key)

        boundaries = None
        if get_long_series_keys(
            _target_segment_size(df.sparkSession, 0, before + after)
        ).take(1):
            segment_size = _target_segment_size(
                df.sparkSession,
                profile.table.selectExpr("sum(_rows)").first()[0],
                before + after,
            )
            if (long_keys := get_long_series_keys(segment_size)).take(1):
                boundaries = _plan_segment_boundaries(
                    df.join(F.broadcast(long_keys), key, "left_semi"),
                    key,
                    order,
                    segment_size,
                    before,
                    after,
                )
        series = cls(
            tuple(df.columns),
            key,
            tuple(order),
            boundaries,
            _assign_segments(df, key, order, boundaries, before, after),
        )
        if narrow:
            series = series._dealt(
                profile.table.selectExpr("coalesce(sum(_rows), 0)").first()[0]
            )
        return (
            series.join(profile.narrowed("NOT _kept", quote(key)), "left_anti")
            if should_filter
            else series
        )

    @classmethod
    def single(cls, df: DataFrame, order: Sequence[str], total_rows: int) -> "Series":
        """Segment a table of ``total_rows`` rows as a single series."""
        # The key is always 0. Catalyst would constant-fold a literal, and joins on it would no longer be equi-joins.
        keyed_df = df.selectExpr("*", f"hash({quote(order[0])}) & 0 AS {_SINGLE_KEY}")
        segment_size = _target_segment_size(df.sparkSession, total_rows, 0)
        boundaries = (
            _plan_segment_boundaries(keyed_df, _SINGLE_KEY, order, segment_size, 0, 0)
            if total_rows >= _SEGMENTATION_THRESHOLD * segment_size
            else None
        )
        segmented_df = _assign_segments(keyed_df, _SINGLE_KEY, order, boundaries, 0, 0)
        return cls(
            tuple(df.columns), _SINGLE_KEY, tuple(order), boundaries, segmented_df
        )

    @property
    def is_cut(self) -> bool:
        """Whether any series has more than one segment."""
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The source columns, followed by any added columns."""
        visible_columns = [
            name
            for name in self.rows.columns
            if name not in (SEGMENT, IS_PRIMARY_ROW, _SINGLE_KEY)
        ]
        return list(
            dict.fromkeys(
                [
                    *(name for name in self.source_columns if name in visible_columns),
                    *visible_columns,
                ]
            )
        )

    @property
    def groups(self) -> tuple[str, ...]:
        """The partition columns for windows and scans."""
        return (self.key, SEGMENT) if self.is_cut else (self.key,)

    def with_columns(self, columns: Mapping[str, str]) -> "Series":
        """Add or replace columns. The SQL may use expressions from ``functions.frames``."""
        if not columns:
            return self
        window_spec = f"PARTITION BY {_column_list_sql(self.groups)} ORDER BY {_column_list_sql(self.order)}"
        replaced_columns = [name for name in self.rows.columns if name in columns]
        passthrough_expr = (
            f"* EXCEPT ({_column_list_sql(replaced_columns)})"
            if replaced_columns
            else "*"
        )
        new_exprs = (
            f"{sql.replace(SERIES_WINDOW, window_spec)} AS {quote(name)}"
            for name, sql in columns.items()
        )
        return replace(self, rows=self.rows.selectExpr(passthrough_expr, *new_exprs))

    def drop(self, *columns: str) -> "Series":
        """Drop the given columns."""
        return replace(self, rows=self.rows.drop(*columns))

    def with_running(
        self, aggregate: str, exprs: Mapping[str, str], inclusive: bool = True
    ) -> "Series":
        """Add each expression's running ``sum`` or ``max`` per series, including the current row if ``inclusive``."""
        inputs = self.with_columns(
            {
                name: f"if({IS_PRIMARY_ROW}, {expr}, NULL)"
                for name, expr in exprs.items()
            }
        )
        per_segment = inputs.with_columns(
            {
                name: running_aggregate(aggregate, name, gap=0 if inclusive else 1)
                for name in exprs
            }
        )
        if not self.is_cut:
            return per_segment
        preceding_window = f"PARTITION BY {quote(self.key)} ORDER BY {SEGMENT} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        prefix_aggregates = (
            inputs.rows.filter(f"{SEGMENT} > 0")
            .groupBy(self.key, SEGMENT)
            .agg(
                *(
                    F.expr(
                        f"{aggregate}({aggregate}({name})) OVER ({preceding_window}) AS _carried_{name}"
                    )
                    for name in exprs
                )
            )
        )
        joined = replace(
            self,
            rows=per_segment.rows.join(
                broadcast_if_small(prefix_aggregates), [self.key, SEGMENT], "left"
            ),
        )
        merged = joined.with_columns(
            {
                name: _MERGE_TEMPLATES[aggregate].format(name, f"_carried_{name}")
                for name in exprs
            }
        )
        return merged.drop(*(f"_carried_{name}" for name in exprs))

    def with_position(self, name: str) -> "Series":
        """Add each row's zero-based index within its series."""
        return self.with_running("sum", {name: "1L"}).with_columns(
            {name: f"{name} - 1"}
        )

    def join(self, per_series: DataFrame | Summary, how: str = "inner") -> "Series":
        """Join a table with one row per series.

        The table is broadcast if it passes the size check. Otherwise its rows are replicated once per segment, and
        subsequent windows reuse the join's shuffle.
        """
        per_series, is_small = summarize(per_series).rechecked()
        if is_small:
            return replace(
                self, rows=self.rows.join(F.broadcast(per_series), self.key, how)
            )
        return self._join_by_segment(per_series, how)

    def whole_and_cut(self) -> tuple["Series", "Series"]:
        """Return the unsegmented and segmented series separately."""
        unsegmented = replace(self, cuts=None, rows=self.rows.filter(f"{SEGMENT} = 0"))
        # Unlike a segment filter, a key filter is pushed down to the scan, so other rows skip the boundary search.
        segmented_keys = (
            [key for (key,) in self.cuts.selectExpr(quote(self.key)).collect()]
            if self.is_cut
            else []
        )
        return unsegmented, replace(
            self, rows=self.rows.filter(F.col(quote(self.key)).isin(segmented_keys))
        )

    def gathered(self) -> "Series":
        """Co-locate and sort each segment's rows, so subsequent windows need no further shuffle or sort.

        Range partitioning gives each task consecutive series, so its output rows can later be numbered sequentially.
        """
        partitioned_df = self.rows.repartitionByRange(*self.groups)
        return replace(
            self,
            rows=partitioned_df.sortWithinPartitions(*self.groups, *self.order),
            is_gathered=True,
        )

    def result(self) -> DataFrame:
        """Return a plain DataFrame without overlap rows or segmentation columns."""
        return self.rows.filter(IS_PRIMARY_ROW).selectExpr(*map(quote, self.columns))

    def _dealt(self, total_rows: int) -> "Series":
        spark = self.rows.sparkSession
        num_partitions = math.ceil(total_rows / get_setting(spark, TASK_ROWS))
        if num_partitions <= min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ):
            return self
        # With fewer partitions than Spark would choose, a subsequent join would shuffle the rows again.
        return replace(
            self,
            rows=self.rows.repartition(
                max(num_partitions, task_count(spark)), *self.groups
            ),
        )

    def _join_by_segment(self, per_series: DataFrame, how: str) -> "Series":
        if self.is_cut:
            segment_counts = self.cuts.selectExpr(
                quote(self.key), "size(_starts) + 1 AS _segments"
            )
            replicated_df = (
                per_series.join(F.broadcast(segment_counts), self.key, "left")
                .selectExpr(
                    "*",
                    f"explode(coalesce(sequence(1, _segments), array(0))) AS {SEGMENT}",
                )
                .drop("_segments")
            )
            return replace(
                self,
                rows=self.rows.join(replicated_df, [self.key, SEGMENT], how),
                is_gathered=False,
            )
        return replace(
            self, rows=self.rows.join(per_series, self.key, how), is_gathered=False
        )


def profile_series(
    df: DataFrame,
    keep: str | None = None,
    also: Sequence[str] = (),
    key: str = "ticker",
) -> Summary:
    """Compute each series' row count (``_rows``), ``keep`` predicate result (``_kept``) and ``also`` aggregates."""
    aggregates = ["count(*) AS _rows", f"({keep or 'true'}) IS TRUE AS _kept", *also]
    return summarize(df.groupBy(key).agg(*map(F.expr, aggregates)))


def join_per_series(
    df: DataFrame,
    per_series: DataFrame | Summary,
    how: str = "inner",
    key: str = "ticker",
    order: Sequence[str] = ("date",),
) -> DataFrame:
    """Join ``df`` to a table with one row per series, avoiding skew from long series."""
    per_series, is_small = summarize(per_series).rechecked()
    if not is_small:
        return (
            Series.of(df, key=key, order=order)
            ._join_by_segment(per_series, how)
            .result()
        )
    joined_df = df.join(F.broadcast(per_series), key, how)
    return joined_df.selectExpr(
        *map(quote, dict.fromkeys([*df.columns, *joined_df.columns]))
    )


def filter_series(df: DataFrame, predicate: str, key: str = "ticker") -> DataFrame:
    """Keep the series for which ``predicate``, an aggregate over their rows, is true."""
    rejected_keys = (
        df.groupBy(key)
        .agg(F.expr(f"({predicate}) AS _kept"))
        .filter("_kept IS NOT TRUE")
        .select(key)
    )
    return join_per_series(df, rejected_keys, "left_anti", key)


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quote, columns))


def _sort_key_sql(order: Sequence[str]) -> str:
    """Return SQL that combines the order columns into a single sort key."""
    return quote(order[0]) if len(order) == 1 else f"struct({_column_list_sql(order)})"


def _target_segment_size(spark: SparkSession, total_rows: int, overlap: int) -> int:
    """Return the target rows per segment: a fraction of the rows per task, and always more than ``overlap``."""
    num_tasks = max(
        task_count(spark), math.ceil(total_rows / get_setting(spark, TASK_ROWS))
    )
    num_segments = min(_SEGMENTS_PER_TASK * num_tasks, MAX_SEGMENT_BOUNDARIES)
    return max(
        math.ceil(total_rows / num_segments),
        get_setting(spark, MIN_SEGMENT_ROWS),
        overlap + 1,
    )


def _plan_segment_boundaries(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    segment_size: int,
    before: int,
    after: int,
) -> DataFrame:
    """Compute the segment boundaries of each long series and the overlap range around each boundary.

    A small random sample of rows is sorted, and every ``stride``-th sampled row starts a segment. Samples are actual
    rows, so going back ``before`` samples always covers at least ``before`` rows. There are a few hundred samples
    per boundary, so ``MAX_SEGMENT_BOUNDARIES`` also limits how much a single task sorts here.
    """
    stride = min(
        segment_size,
        max(_MIN_SAMPLES_PER_SEGMENT, _SAMPLES_PER_OVERLAP_ROW * (before + after)),
    )
    window_spec = f"PARTITION BY {quote(key)} ORDER BY _place"
    boundaries = (
        df.selectExpr(quote(key), f"{_sort_key_sql(order)} AS _place")
        .sample(fraction=stride / segment_size, seed=0)
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) - 1 AS _probe",
            f"lag(_place, {before}) OVER ({window_spec}) AS _lead_in",
            f"lead(_place, {max(after - 1, 0)}) OVER ({window_spec}) AS _lead_out",
            f"lead(_place, {max(after, stride // 2)}) OVER ({window_spec}) IS NOT NULL AS _enough_left",
        )
        .filter(f"_probe > 0 AND _probe % {stride} = 0 AND _enough_left")
        .groupBy(key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_place, _lead_in, _lead_out))) AS _cuts"
            )
        )
        .selectExpr(
            quote(key),
            "_cuts._place AS _starts",
            "_cuts._lead_in AS _lead_ins",
            "_cuts._lead_out AS _lead_outs",
        )
    )
    return materialize_summary(boundaries)


def _assign_segments(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    boundaries: DataFrame | None,
    before: int,
    after: int,
) -> DataFrame:
    """Assign each row a segment by binary search over its series' boundaries, and replicate overlap rows."""
    if boundaries is None:
        return df.selectExpr("*", f"0 AS {SEGMENT}", f"true AS {IS_PRIMARY_ROW}")
    max_boundaries = max(
        (count for (count,) in boundaries.selectExpr("size(_starts)").collect()),
        default=0,
    )
    search_df = df.join(F.broadcast(boundaries), key, "left").selectExpr(
        "*", f"{_sort_key_sql(order)} AS _place", "0 AS _passed"
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_passed + {1 << bit}"
        search_df = search_df.withColumn(
            "_passed",
            F.expr(
                f"if(get(_starts, {candidate} - 1) <= _place, {candidate}, _passed)"
            ),
        )
    columns = list(map(quote, df.columns))
    primary_segment = "if(_starts IS NULL, 0, _passed + 1)"
    overlaps_previous = (
        "if(_place <= get(_lead_outs, _passed - 1), 1, 0)" if after else "0"
    )
    overlaps_next = "if(_place >= get(_lead_ins, _passed), 1, 0)" if before else "0"
    # explode() also blocks pushdown of segment filters into the search expression, which triples in size per step.
    return (
        search_df.selectExpr(
            *columns,
            f"{primary_segment} AS _home",
            f"{overlaps_previous} AS _backward",
            f"{overlaps_next} AS _forward",
        )
        .selectExpr(
            *columns,
            "_home",
            f"explode(sequence(_home - _backward, _home + _forward)) AS {SEGMENT}",
        )
        .selectExpr(*columns, SEGMENT, f"{SEGMENT} = _home AS {IS_PRIMARY_ROW}")
    )
