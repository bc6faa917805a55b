"""Stage 3: build the labeled table from the feature table. The target is the clipped next-row log return."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import is_positive, quote
from barsmith.operators.cleaning import (
    MIN_DATE,
    coerce_dates,
    feature_columns,
    filter_min_date,
    require_columns,
    union_sources,
)
from barsmith.operators.labels import (
    LABEL_BOUND,
    label_bars,
    label_sorted_bars,
    label_stats,
)
from barsmith.operators.neighbours import repeatable_scans
from barsmith.operators.quality import validate_series_profile, rows_per_series
from barsmith.operators.screening import (
    first_failed_rule,
    has_finite_labels,
    has_min_rows,
    has_no_nonpositive_values,
)
from barsmith.operators.series import join_per_series, profile_series
from barsmith.plans.features import FeatureStage
from barsmith.schemas import BAR_KEY, LABEL
from barsmith.settings import NARROW_ROWS_CONF, preferring
from barsmith.sources.scratch import FLOAT_CODEC, materialize
from barsmith.sources.tables import read_stage, write_stage

# Conditions a ticker's feature rows must satisfy for all of its labeled rows to be valid.
_INVARIANTS = {
    "finite_label": has_finite_labels(),
    "positive_close": f"count(*) < 2 OR bool_and({is_positive('close')})",
}


@dataclass(frozen=True)
class LabelRules:
    """Labeling settings.

    A ticker needs ``min_rows`` rows since ``min_date``, both before and after its last row is dropped.
    """

    min_date: str = MIN_DATE
    min_rows: int = 120
    bound: float = LABEL_BOUND

    @property
    def min_feature_rows(self) -> int:
        """Minimum row count per ticker before its last row is dropped."""
        return max(self.min_rows, 1) + 1

    @property
    def screens(self) -> dict[str, str]:
        """Mapping of rejection reason to the SQL predicate a ticker must satisfy, in evaluation order."""
        return {
            "short_before": has_min_rows(self.min_rows),
            "nonpositive": has_no_nonpositive_values(),
            "bad_label": has_finite_labels(),
            "short_after": has_min_rows(self.min_feature_rows),
        }

    @property
    def keep(self) -> str:
        """SQL predicate that is true when a ticker passes every screening rule."""
        return " AND ".join(self.screens.values())


class LabelStage:
    """Builds the labeled table from ``features``, screening and validating in one aggregation before labeling."""

    def __init__(
        self,
        features: DataFrame,
        rules: LabelRules = LabelRules(),
        in_place: bool = False,
    ) -> None:
        self._rules = rules
        self._features = coerce_dates(require_columns(features, [*BAR_KEY, "close"]))
        self._recent = filter_min_date(self._features, rules.min_date)
        checks = [f"{predicate} AS {name}" for name, predicate in _INVARIANTS.items()]
        self._profile = profile_series(self._recent, rules.keep, also=checks)
        labeled = label_bars(self._recent, rules.bound, self._profile, in_place)
        self.rows = labeled.selectExpr(
            *map(quote, dict.fromkeys([*features.columns, LABEL]))
        )

    def validate(self) -> None:
        """Raise an error unless every label is finite and every close is positive."""
        validate_series_profile(self._profile.table.filter("_kept"), list(_INVARIANTS))

    def report(self) -> DataFrame:
        """Return dropped row and ticker counts by reason, output size and date range, and label mean and stddev."""
        initial_counts = rows_per_series(self._features).selectExpr(
            "ticker", "bar_rows AS all_rows"
        )
        screened_counts = rows_per_series(
            self._recent, also=[f"{first_failed_rule(self._rules.screens)} AS verdict"]
        )
        return union_sources(
            initial_counts, screened_counts.drop("ticker"), label_stats(self.rows)
        ).selectExpr(
            "coalesce(sum(all_rows), 0) AS initial_rows",
            "coalesce(sum(all_rows), 0) - coalesce(sum(bar_rows), 0) AS rows_dropped_by_date",
            "max(labels) AS final_rows",
            "count(ticker) AS initial_tickers",
            "count_if(verdict != 'short_before') AS retained_tickers",
            "count_if(verdict = 'nonpositive') AS nonpositive_tickers",
            "count_if(verdict = 'bad_label') AS bad_label_tickers",
            "count_if(verdict = 'short_after') AS short_tickers",
            "count_if(verdict = 'ok') AS final_tickers",
            "min(first_date) FILTER (WHERE verdict = 'ok') AS first_date",
            "max(last_labeled_date) AS last_date",
            "max(label_mean) AS label_mean",
            "max(label_std) AS label_std",
        )


def build_labels(features: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Build the labeled table from ``features``."""
    return LabelStage(features, rules).rows


def filter_labelable_rows(
    features: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Return the rows of the labeled table without computing the label.

    This avoids shuffling the rows and is sufficient for fitting a scaler.
    """
    recent = filter_min_date(coerce_dates(features), rules.min_date)
    end_dates = recent.groupBy("ticker").agg(
        F.expr(f"if({rules.keep}, max(date), NULL) AS _end")
    )
    return join_per_series(recent, end_dates).filter("date < _end").drop("_end")


def store_labels(
    spark: SparkSession, features: str, output: str, rules: LabelRules = LabelRules()
) -> LabelStage:
    """Read the table at ``features`` and overwrite the labeled table at ``output`` if validation passes."""
    return label_stored_rows(read_stage(spark, features), output, rules)


def label_stored_rows(
    features: DataFrame,
    output: str,
    rules: LabelRules = LabelRules(),
    codec: str = "snappy",
) -> LabelStage:
    """Like ``store_labels``, but takes a scan of a stored feature table. Presorted rows are not shuffled."""
    with repeatable_scans(features.sparkSession):
        stage = LabelStage(features, rules, in_place=True)
        stage.validate()
        stage.rows = write_stage(stage.rows, output, codec=codec)
    return stage


def label_new_rows(
    features: FeatureStage,
    output: str,
    rules: LabelRules = LabelRules(),
    codec: str = "snappy",
) -> DataFrame:
    """Overwrite the labeled table at ``output`` without writing the feature table first, and return its rows.

    A series that is not split into chunks is screened and labeled in the same task that computes its features.
    """
    spark = features.runs.sparkSession
    columns = dict.fromkeys([*features.runs.columns, LABEL])
    with repeatable_scans(spark), preferring(spark, NARROW_ROWS_CONF):
        recent = filter_min_date(features.runs, rules.min_date)
        labeled = label_sorted_bars(
            recent, rules.min_feature_rows, rules.bound
        ).selectExpr(*map(quote, columns))
        if features.cut_series is not None:
            chunked_stage = LabelStage(features.cut_series, rules, in_place=True)
            chunked_stage.validate()
            chunked_tickers = features.cut_rows.select("ticker").distinct()
            labeled = labeled.unionByName(
                join_per_series(chunked_stage.rows, chunked_tickers, "left_semi")
            )
        return write_stage(labeled, output, codec=codec)


def materialize_labelable_values(
    features: FeatureStage, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Materialize the numeric columns of ``filter_labelable_rows`` once. Only chunked series need a screening join."""
    columns = list(map(quote, feature_columns(features.rows)))
    labeled = label_sorted_bars(
        filter_min_date(features.runs, rules.min_date),
        rules.min_feature_rows,
        rules.bound,
    )
    with preferring(labeled.sparkSession, NARROW_ROWS_CONF):
        feature_values = materialize(
            labeled.selectExpr(*columns), "features", FLOAT_CODEC
        )
    if features.cut_rows is None:
        return feature_values
    return feature_values.unionByName(
        filter_labelable_rows(features.cut_rows, rules).selectExpr(*columns)
    )
