"""Stage 4: build robust-scaled lookback windows from the labeled table and split them into train/val/test."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import finite, quote
from barsmith.operators.cleaning import (
    coerce_dates,
    earlier_than,
    feature_columns,
    require_columns,
    resolve_date_column,
    select_features,
    union_sources,
)
from barsmith.operators.neighbours import repeatable_scans
from barsmith.operators.ordering import Offsets, Shares, date_quantiles
from barsmith.operators.quality import check_invariants, validate_series_profile
from barsmith.operators.scaling import robust_scale, robust_stats, scaled_value
from barsmith.operators.screening import (
    has_finite_values,
    first_failed_rule,
    has_min_rows,
)
from barsmith.operators.series import join_per_series, profile_series
from barsmith.operators.windows import (
    LOOKBACK,
    build_indexed_samples,
    build_time_split_samples,
    get_full_window_keys,
    compute_sample_offsets,
)
from barsmith.schemas import LABEL, SPLITS
from barsmith.settings import NARROW_ROWS_CONF, preferring
from barsmith.sources.samples import read_samples, write_samples
from barsmith.sources.tables import create_local_dataframe, read_stage

_RANGE_AGGREGATES = ("min", "max")


@dataclass(frozen=True)
class SampleRules:
    """Sample settings. Each window has ``lookback`` steps and ends ``gap`` rows before the labeled row.

    ``leak_free`` selects ``LeakFreeStage`` instead of ``SampleStage``; ``min_rows`` applies only to the latter.
    """

    lookback: int = LOOKBACK
    gap: int = 1
    min_rows: int = 60
    shares: Shares = Shares()
    leak_free: bool = False


class SampleStage:
    """Builds samples from ``labeled``, split in (ticker, date) order. All numeric columns but the label are features.

    The scaler is fitted on all valid rows, before splitting. Tickers with non-finite values are dropped both before
    and after scaling, without refitting. Scaling is monotonic, so a single aggregation with each ticker's min and max
    covers both checks. The same aggregation is reused for the offsets, validation and report.

    ``in_place`` avoids shuffling a stored table, subject to the requirements of ``neighbours.detect_scan_layout``.
    """

    split_dates = None

    def __init__(
        self,
        labeled: DataFrame,
        rules: SampleRules = SampleRules(),
        in_place: bool = False,
    ) -> None:
        self._rules = rules
        self._in_place = in_place
        labeled = _normalize_schema(labeled)
        self.features = feature_columns(labeled)
        checks = {
            "short": has_min_rows(rules.min_rows),
            "non_finite": has_finite_values([*self.features, LABEL]),
        }
        quality_exprs = {
            "verdict": first_failed_rule(checks),
            "finite_y": f"bool_and({finite(f'float({LABEL})')})",
            "dated": "count(date) = count(*)",
        }
        min_max_exprs = [
            f"{agg}({quote(name)}) AS {quote(f'{agg} {name}')}"
            for name in self.features
            for agg in _RANGE_AGGREGATES
        ]
        aggregates = [
            *min_max_exprs,
            *(f"{sql} AS {name}" for name, sql in quality_exprs.items()),
        ]
        unscaled_profile = profile_series(
            labeled, " AND ".join(checks.values()), aggregates
        )
        valid_rows = join_per_series(
            labeled, unscaled_profile.narrowed("NOT _kept", "ticker"), "left_anti"
        )
        self.scaler = robust_stats(valid_rows, self.features)
        self._scaled = robust_scale(labeled, self.scaler, self.features)
        scaled_bounds = (
            scaled_value(quote(f"{agg} {row.feature}"), row)
            for row in self.scaler.collect()
            for agg in _RANGE_AGGREGATES
        )
        is_valid = " AND ".join(["_kept", *map(finite, scaled_bounds)])
        self._profile = unscaled_profile.narrowed(
            "true", "ticker", "_rows", f"{is_valid} AS _kept", *quality_exprs
        )

    @cached_property
    def offsets(self) -> Offsets:
        """Sample counts and offsets for the tickers that produce samples."""
        return compute_sample_offsets(
            self._profile, self._rules.lookback, self._rules.gap
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Samples for all splits."""
        return self._cut(self._scaled, self.offsets, self._in_place)

    def held_out_rows(self) -> DataFrame:
        """Return only the 'val' and 'test' samples. Tickers entirely in 'train' are filtered out before the shuffle."""
        val_start = self._rules.shares.ranges(self.offsets.total)["val"].start
        held_out_offsets = self.offsets.reaching_into(
            range(val_start, self.offsets.total)
        )
        # Held-out tickers sort last, so a pushed-down range filter selects them even if there are too many to broadcast.
        first_ticker = held_out_offsets.tickers.table.selectExpr("min(ticker)").first()[
            0
        ]
        return self._cut(
            self._scaled.filter(F.col("ticker") >= F.lit(first_ticker)),
            held_out_offsets,
        ).filter("split != 'train'")

    def validate(self) -> None:
        """Raise an error if any y is non-finite or any date is null. Tickers with non-finite x are already dropped."""
        validate_series_profile(
            self._profile.table.filter("_kept"), ["finite_y", "dated"]
        )

    def report(self) -> DataFrame:
        """Return retained row and ticker counts and the size of each split, without rescanning the input."""
        split_ranges = self._rules.shares.ranges(self.offsets.total)
        return self._profile.table.selectExpr(
            "coalesce(sum(_rows), 0) AS initial_rows",
            "count(ticker) AS initial_tickers",
            "count_if(verdict != 'short') AS retained_tickers",
            f"{len(self.features)}L AS feature_count",
            "count_if(verdict = 'non_finite') AS dropped_before_scaling",
            "count_if(verdict = 'ok' AND NOT _kept) AS dropped_after_scaling",
            "coalesce(sum(_rows) FILTER (WHERE _kept), 0) AS final_rows",
            "count_if(_kept) AS final_tickers",
            f"{self.offsets.total}L AS samples",
            *(
                f"{len(indices)}L AS {split}_samples"
                for split, indices in split_ranges.items()
            ),
        )

    def _cut(
        self, df: DataFrame, offsets: Offsets, in_place: bool = False
    ) -> DataFrame:
        rules, profile = self._rules, self._profile
        return build_indexed_samples(
            df,
            self.features,
            profile,
            offsets,
            rules.lookback,
            rules.gap,
            rules.shares,
            in_place,
        )


class LeakFreeStage:
    """Builds samples from ``labeled`` with chronological splits, so future data cannot leak into training.

    Split boundaries are the date quantiles, given by ``shares``, of all rows with a full window. The scaler is fitted
    on the rows before the first boundary. Windows with non-finite values are dropped individually, since dropping a
    whole ticker would introduce look-ahead bias. Samples are not indexed. See ``SampleStage`` for ``in_place``.
    """

    def __init__(
        self,
        labeled: DataFrame,
        rules: SampleRules = SampleRules(),
        in_place: bool = False,
    ) -> None:
        self._labeled = _normalize_schema(labeled)
        self.features = feature_columns(self._labeled)
        start_dates = date_quantiles(
            get_full_window_keys(self._labeled, rules.lookback, rules.gap),
            rules.shares.ends,
        )
        schema = "val_start TIMESTAMP_NTZ, test_start TIMESTAMP_NTZ"
        self.split_dates = create_local_dataframe(
            labeled.sparkSession, [start_dates], schema
        )
        self.scaler = robust_stats(
            self._labeled.filter(earlier_than(start_dates[0])), self.features
        )
        scaled = robust_scale(self._labeled, self.scaler, self.features)
        self.rows = build_time_split_samples(
            scaled, self.features, *start_dates, rules.lookback, rules.gap, in_place
        )

    def validate(self) -> None:
        """Raise an error if any y is non-finite or any date is null. Samples with non-finite x are already dropped."""
        invariants = {
            "finite_y": finite(f"float({LABEL})"),
            "dated": "date IS NOT NULL",
        }
        check_invariants(self._labeled, invariants, require_rows=False)

    def report(self) -> DataFrame:
        """Return the validation and test start dates and the size of each split."""
        return union_sources(self.split_dates, self.rows.select("split")).selectExpr(
            "max(val_start) AS val_start",
            "max(test_start) AS test_start",
            f"{len(self.features)}L AS feature_count",
            "count(split) AS samples",
            *(f"count_if(split = '{split}') AS {split}_samples" for split in SPLITS),
        )


def build_samples(labeled: DataFrame, rules: SampleRules = SampleRules()) -> DataFrame:
    """Build samples from ``labeled``."""
    return _create_stage(labeled, rules).rows


def store_samples(
    spark: SparkSession, labeled: str, output: str, rules: SampleRules = SampleRules()
) -> SampleStage | LeakFreeStage:
    """Read the table at ``labeled`` and overwrite the sample set at ``output`` if validation passes."""
    with repeatable_scans(spark), preferring(spark, NARROW_ROWS_CONF):
        stage = _create_stage(read_stage(spark, labeled), rules, in_place=True)
        stage.validate()
        write_samples(
            stage.rows, stage.scaler, stage.features, output, stage.split_dates
        )
    stage.rows = read_samples(spark, output)
    return stage


def _create_stage(
    labeled: DataFrame, rules: SampleRules, in_place: bool = False
) -> SampleStage | LeakFreeStage:
    return (LeakFreeStage if rules.leak_free else SampleStage)(labeled, rules, in_place)


def _normalize_schema(labeled: DataFrame) -> DataFrame:
    return select_features(
        coerce_dates(require_columns(resolve_date_column(labeled), ["ticker", LABEL]))
    )
