"""Run all four stages in order, from raw CSV files to stored samples, with support for resuming.

Each completed stage writes a manifest containing its report and the ID of its input. On restart, a stage is skipped
only if its table is complete and its manifest matches the current input, so rerunning one stage also reruns all
downstream stages.
"""

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.cleaning import union_sources
from barsmith.operators.neighbours import repeatable_scans
from barsmith.plans.bars import IngestRules, store_bars
from barsmith.plans.features import FeatureRules, build_features, store_features
from barsmith.plans.labels import LabelRules, LabelStage, store_labels
from barsmith.plans.samples import SampleRules, SampleStage, store_samples
from barsmith.sources import files
from barsmith.sources.csv_tree import fingerprint_tree
from barsmith.sources.samples import windows_path
from barsmith.sources.scratch import scratch_scope, materialize_summary
from barsmith.sources.tables import is_complete

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationRules:
    """Settings for each pipeline stage."""

    bars: IngestRules = IngestRules()
    features: FeatureRules = FeatureRules()
    labeled: LabelRules = LabelRules()
    samples: SampleRules = SampleRules()


def prepare_samples(
    spark: SparkSession,
    root: str,
    output: str,
    config: PreparationRules = PreparationRules(),
    resume: bool = True,
) -> dict[str, dict]:
    """Write ``bars``, ``features``, ``labeled`` and ``samples`` under ``output``, and return each stage's report.

    Completed stages are skipped unless their config or the files at ``root`` changed, or ``resume`` is false.
    """
    jobs = {
        "bars": store_bars,
        "features": store_features,
        "labeled": store_labels,
        "samples": store_samples,
    }
    source_path = root
    source_id = fingerprint_tree(spark, root, config.bars.exchanges)
    reports = {}
    for name, job in jobs.items():
        target_path = files.join(output, name)
        manifest_path = files.join(output, "reports", f"{name}.json")
        lineage = {"input": source_id, "rules": repr(getattr(config, name))}
        manifest = _read_manifest(spark, manifest_path) if resume else {}
        table_path = windows_path(target_path) if name == "samples" else target_path
        if manifest.get("made_from") == lineage and is_complete(spark, table_path):
            log.info("%s: finished earlier", name)
        else:
            _write_manifest(spark, manifest_path, {})
            with scratch_scope(spark):
                report = (
                    job(spark, source_path, target_path, getattr(config, name))
                    .report()
                    .collect()[0]
                    .asDict()
                )
            _write_manifest(
                spark,
                manifest_path,
                {"id": uuid.uuid4().hex, "made_from": lineage, "report": report},
            )
            manifest = _read_manifest(spark, manifest_path)
        log.info("%s: %s", name, manifest["report"])
        reports[name] = manifest["report"]
        source_path = target_path
        source_id = manifest["id"]
    return reports


def stage_attrition(
    bars: DataFrame, config: PreparationRules = PreparationRules()
) -> DataFrame:
    """Return each ticker's row count per stage and the first stage in which it has no rows."""
    features = build_features(bars, config.features)
    # Recompute labels on each read to avoid materializing a second copy of the features.
    with repeatable_scans(bars.sparkSession):
        label_stage = LabelStage(features, config.labeled, in_place=True)
        label_stage.validate()
        label_counts = materialize_summary(
            label_stage.rows.groupBy("ticker").agg(F.expr("count(*) AS labeled_rows"))
        )
        offsets = SampleStage(label_stage.rows, config.samples).offsets
    stage_counts = {
        "bar_rows": bars.selectExpr("ticker", "1L"),
        "feature_rows": features.selectExpr("ticker", "1L"),
        "labeled_rows": label_counts,
        "samples": offsets.tickers.table.select("ticker", "_items"),
    }
    first_empty_stage = """CASE
        WHEN feature_rows = 0 THEN 'features'
        WHEN labeled_rows = 0 THEN 'labels'
        WHEN samples = 0 THEN 'samples'
    END"""
    return (
        union_sources(*(df.toDF("ticker", name) for name, df in stage_counts.items()))
        .groupBy("ticker")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in stage_counts))
        .selectExpr("*", f"{first_empty_stage} AS lost_at")
    )


def _read_manifest(spark: SparkSession, path: str) -> dict:
    """Read a stage's manifest, returning an empty dict if it is missing or partially written."""
    try:
        return (
            json.loads(files.read_bytes(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except json.JSONDecodeError:
        return {}


def _write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    files.write_bytes(spark, path, json.dumps(manifest, indent=2, default=str).encode())
