"""The command line: one command per job. Every path may be any URI that the cluster can reach."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.errors import DataError
from barsmith.functions.text import text
from barsmith.models import scoring
from barsmith.models.base import Forecaster
from barsmith.models.ridge import PENALTY
from barsmith.models.training import TrainingFolder
from barsmith.operators.cleaning import feature_columns
from barsmith.operators.csv_files import DOWNLOAD_DATE_FORMATS
from barsmith.operators.metrics import backtest_forecasts, forecast_metrics
from barsmith.operators.ordering import Shares
from barsmith.operators.quality import check_bars, preview_rows, profile_table
from barsmith.plans import training
from barsmith.plans.bars import IngestRules, quarantine_lines, read_csv_tree, store_bars
from barsmith.plans.checkpoints import checkpoint_rows, retrain_checkpoint
from barsmith.plans.correlations import rank_correlations
from barsmith.plans.features import FeatureRules, store_features
from barsmith.plans.labels import LabelRules, store_labels
from barsmith.plans.prepare import PreparationRules, prepare_samples
from barsmith.plans.refresh import refresh_store
from barsmith.plans.samples import SampleRules, store_samples
from barsmith.plans.training import NetworkOptions, TrainingOptions
from barsmith.plans.walk_forward import walk_forward
from barsmith.schemas import BAR_FEED, LABEL, PREDICTIONS, SPLITS
from barsmith.session import build_session
from barsmith.sources import files
from barsmith.sources.samples import (
    read_feature_names,
    read_samples,
    read_scaler,
    window_shape,
)
from barsmith.sources.scratch import materialize_summary
from barsmith.sources.tables import read_stage, stream_table, write_stage
from barsmith.streaming.bars import FileIngestionJob, UpsertBars
from barsmith.streaming.forecasts import LiveForecastJob
from barsmith.streaming.indicators import RollingSnapshot, RunningIndicators
from barsmith.streaming.job import StreamJob
from barsmith.streaming.monitoring import FeedQuality, ValidationMetrics
from barsmith.streaming.samples import LiveLabels, LiveWindows

log = logging.getLogger("barsmith")

_STREAM_JOBS_WITH_HISTORY = {"bars": UpsertBars, "indicators": RunningIndicators}
_STREAM_JOBS = {
    "snapshot": RollingSnapshot,
    "labels": LiveLabels,
    "windows": LiveWindows,
    "quality": FeedQuality,
    "validation": ValidationMetrics,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"barsmith {args.command}"),
            args,
        )
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _bars(spark: SparkSession, args: Namespace) -> None:
    """Load a folder tree of per-ticker CSV files into a bars table."""
    rules = _build_ingest_rules(args, args.min_rows)
    if args.quarantine:
        quarantine_lines(
            read_csv_tree(spark, args.root, args.exchanges), args.quarantine, rules
        )
    stage = store_bars(spark, args.root, args.output, rules)
    _show_report(stage.report())
    preview_rows(stage.rows).show()


def _features(spark: SparkSession, args: Namespace) -> None:
    """Add the technical indicators to a bars table."""
    stage = store_features(
        spark,
        args.bars,
        args.output,
        FeatureRules(args.min_date, args.min_history, args.min_rows),
    )
    _show_report(stage.report())
    preview_rows(stage.rows).show()


def _labels(spark: SparkSession, args: Namespace) -> None:
    """Add the clipped next-row log return to a feature table."""
    rules = LabelRules(args.min_date, args.min_rows, args.bound)
    _show_report(store_labels(spark, args.features, args.output, rules).report())


def _samples(spark: SparkSession, args: Namespace) -> None:
    """Cut a labeled table into scaled windows, split for training."""
    _show_report(
        store_samples(
            spark, args.labeled, args.output, _build_sample_rules(args, args.min_rows)
        ).report()
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages, from CSV files to samples, resuming after a stop."""
    rules = PreparationRules(
        _build_ingest_rules(args, args.min_file_rows),
        FeatureRules(args.min_date, args.min_history, args.min_feature_rows),
        LabelRules(args.min_date, args.min_label_rows, args.bound),
        _build_sample_rules(args, args.min_sample_rows),
    )
    prepare_samples(spark, args.root, args.output, rules, resume=not args.fresh)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Profile a stored table: size, dates, missing values and series lengths."""
    _show_report(profile_table(read_stage(spark, args.table)))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Count a bars table's violations of the safety rules."""
    check_bars(read_stage(spark, args.bars), args.strict).show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a forecaster on a sample set, going on from the last checkpoint if there is one."""
    options = TrainingOptions(
        args.epochs,
        args.batch_size,
        args.val_batch_size,
        args.lr,
        args.keep_best,
        args.seed,
    )
    if args.model == "lstm":
        network = NetworkOptions(
            args.hidden_dim,
            args.num_layers,
            args.dropout,
            args.workers,
            args.steps_per_phase,
        )
        trained = training.train_network(
            spark, args.samples, args.output, options, network
        )
        write_stage(
            checkpoint_rows(spark, trained), files.join(args.output, "networks")
        )
    else:
        training.train_forecaster(spark, args.samples, args.output, options)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train the newest network of a checkpoint table further, and store the table with the best results added."""
    options = TrainingOptions(
        args.epochs,
        args.batch_size,
        args.val_batch_size,
        args.lr,
        args.keep_best,
        args.seed,
    )
    network = NetworkOptions(
        dropout=args.dropout, workers=args.workers, steps_per_phase=args.steps_per_phase
    )
    epochs = retrain_checkpoint(
        spark, args.samples, args.checkpoints, args.output, options, network
    )
    epochs.select("epoch", "checkpoint_id", "val_mae", "kept").orderBy("epoch").show(
        args.epochs
    )


def _correlate(spark: SparkSession, args: Namespace) -> None:
    """Store the rank correlation of every two numeric columns of a labeled table."""
    labeled = read_stage(spark, args.labeled)
    write_stage(
        rank_correlations(labeled, [*feature_columns(labeled), LABEL]), args.output
    )


def _walk(spark: SparkSession, args: Namespace) -> None:
    """Fit ridge models on a growing past of a labeled table, and show their errors on the periods that follow."""
    walk_forward(read_stage(spark, args.labeled), penalty=args.penalty).show()


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Store the daily returns and drawdowns of trading on each model's issued forecasts."""
    write_stage(
        backtest_forecasts(
            read_stage(spark, args.forecasts), read_stage(spark, args.bars)
        ),
        args.output,
    )


def _ridge(spark: SparkSession, args: Namespace) -> None:
    """Fit a ridge model to every cell of the training windows."""
    training.store_window_ridge(spark, args.samples, args.output, args.penalty)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Store a model's prediction for every sample, and show its metrics per split."""
    scores = scoring.score_windows(
        read_samples(spark, args.samples, *args.splits), _forecaster(spark, args)
    )
    forecast_metrics(write_stage(scores, args.output), ["split"]).show()


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Store each ticker's forecast from its newest feature rows, scaled as the sample set was."""
    steps = window_shape(read_samples(spark, args.samples)).steps
    names = read_feature_names(spark, args.samples)
    scaler = read_scaler(spark, args.samples)
    features = read_stage(spark, args.features)
    write_stage(
        scoring.forecast_latest(
            features, names, scaler, _forecaster(spark, args), steps
        ),
        args.output,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Take a feed of new and corrected bars into a store of bars, features and labels."""
    tables = refresh_store(
        spark,
        args.store,
        read_stage(spark, args.feed, BAR_FEED),
        _read_history(spark, args),
    )
    if args.compact:
        for table in tables:
            log.info("plain Parquet snapshot at %s", table.compact())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a folder of landing files, until it has caught up or at an interval."""
    if args.job == "files":
        job = FileIngestionJob(spark, args.source, args.output)
        source = job.source(args.files_per_batch)
    else:
        schema = PREDICTIONS if args.job == "validation" else BAR_FEED
        source = stream_table(spark, args.source, schema, args.files_per_batch)
        if args.job in _STREAM_JOBS_WITH_HISTORY:
            job = _STREAM_JOBS_WITH_HISTORY[args.job](
                spark, args.output, _read_history(spark, args)
            )
        else:
            job = _STREAM_JOBS[args.job](spark, args.output)
    _run_stream(job, source, args)


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Store a forecast for every bar of a live feed, scaled as the sample set was."""
    steps = window_shape(read_samples(spark, args.samples)).steps
    scaler = materialize_summary(read_scaler(spark, args.samples))
    job = LiveForecastJob(
        spark,
        args.output,
        _forecaster(spark, args),
        scaler,
        _read_history(spark, args),
        steps,
    )
    _run_stream(
        job, stream_table(spark, args.source, BAR_FEED, args.files_per_batch), args
    )


def _run_stream(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    if args.interval:
        job.keep_up(
            source, job.spark.sql(f"SELECT INTERVAL {text(args.interval)}").first()[0]
        )
    else:
        result = job.catch_up(source)
        if args.export:
            write_stage(result, args.export)


def _build_ingest_rules(args: Namespace, min_rows: int) -> IngestRules:
    formats = args.date_formats or (
        DOWNLOAD_DATE_FORMATS if args.detect_dates else IngestRules.date_formats
    )
    extras = tuple(name.strip().lower() for name in args.numeric_extras)
    return IngestRules(
        tuple(args.exchanges),
        min_rows,
        tuple(formats),
        args.detect_dates,
        args.keep_extras,
        extras,
    )


def _build_sample_rules(args: Namespace, min_rows: int) -> SampleRules:
    return SampleRules(
        args.lookback, args.gap, min_rows, Shares(args.train, args.val), args.leak_free
    )


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_stage(spark, args.history) if args.history else None


def _forecaster(spark: SparkSession, args: Namespace) -> Forecaster:
    if args.training:
        return TrainingFolder(spark, args.training).best()
    if args.ridge:
        return training.load_window_ridge(spark, args.ridge)
    return scoring.newest_network(read_stage(spark, args.checkpoints))


def _show_report(report: DataFrame) -> None:
    report.show(vertical=True, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "barsmith",
        description="Turn raw market bars into training samples and forecasts.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        formatter = argparse.ArgumentDefaultsHelpFormatter
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=formatter
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    _add_stage_commands(command)
    _add_model_commands(command)
    _add_update_commands(command)
    return parser


def _add_stage_commands(command: Callable[..., ArgumentParser]) -> None:
    bars = command(_bars, "root", "output")
    features = command(_features, "bars", "output")
    labels = command(_labels, "features", "output")
    samples = command(_samples, "labeled", "output")
    prepare = command(_prepare, "root", "output")
    prepare.add_argument("--fresh", action="store_true", help="redo finished stages")
    bars.add_argument("--quarantine", help="table to store the dropped lines in")
    for sub, rules, name, meaning in (
        (bars, IngestRules, "file", "complete lines that a file needs"),
        (features, FeatureRules, "feature", "valid feature rows that a ticker needs"),
        (labels, LabelRules, "label", "labeled rows that a ticker needs"),
        (samples, SampleRules, "sample", "rows that a ticker needs to give samples"),
    ):
        _add_dataclass_options(sub, rules, min_rows=meaning)
        prepare.add_argument(
            f"--min-{name}-rows", type=int, default=rules.min_rows, help=meaning
        )
    for sub in (bars, prepare):
        sub.add_argument(
            "--exchanges",
            nargs="+",
            default=IngestRules.exchanges,
            help="folders, most preferred first",
        )
        sub.add_argument(
            "--date-formats",
            nargs="+",
            help="accepted formats, such as d/M/yyyy; ISO if not given",
        )
        sub.add_argument(
            "--detect-dates",
            action="store_true",
            help="read each file in the format that fits it best",
        )
        sub.add_argument(
            "--keep-extras",
            action="store_true",
            help="keep columns beyond the standard ones as text",
        )
        sub.add_argument(
            "--numeric-extras",
            nargs="+",
            default=(),
            help="extra columns to keep as features",
        )
    for sub in (features, labels, prepare):
        _add_dataclass_options(sub, FeatureRules, min_date="first date used")
    for sub in (features, prepare):
        _add_dataclass_options(
            sub, FeatureRules, min_history="bars that a ticker needs"
        )
    for sub in (labels, prepare):
        _add_dataclass_options(sub, LabelRules, bound="size at which labels clip")
    for sub in (samples, prepare):
        _add_dataclass_options(
            sub,
            SampleRules,
            lookback="steps per window",
            gap="rows from window to label",
        )
        _add_dataclass_options(
            sub,
            Shares,
            train="share of training samples",
            val="share of validation samples",
        )
        sub.add_argument(
            "--leak-free",
            action="store_true",
            help="split in time and scale by the training rows",
        )

    command(_verify, "table")
    command(_check, "bars").add_argument(
        "--strict", action="store_true", help="fail on any violation"
    )
    command(_correlate, "labeled", "output")


def _add_model_commands(command: Callable[..., ArgumentParser]) -> None:
    train = command(_train, "samples", "output")
    retrain = command(_retrain, "samples", "checkpoints", "output")
    train.add_argument(
        "--model", choices=["lstm", "linear"], default="lstm", help="kind of forecaster"
    )
    _add_dataclass_options(
        train, NetworkOptions, hidden_dim="units per layer", num_layers="layers"
    )
    for sub in (train, retrain):
        sub.add_argument(
            "--lr",
            type=float,
            help="learning rate; if not given, 1e-4 for lstm and 0.5 for linear",
        )
        _add_dataclass_options(
            sub,
            TrainingOptions,
            epochs="passes over the samples",
            keep_best="best checkpoints kept",
            seed="seed",
        )
        _add_dataclass_options(
            sub,
            TrainingOptions,
            batch_size="samples per training batch",
            val_batch_size="per validation batch",
        )
        _add_dataclass_options(
            sub,
            NetworkOptions,
            dropout="between layers",
            workers="tasks that train the network at once",
        )
        _add_dataclass_options(
            sub,
            NetworkOptions,
            steps_per_phase="updates by each task between averagings",
        )

    for sub in (command(_ridge, "samples", "output"), command(_walk, "labeled")):
        sub.add_argument("--penalty", type=float, default=PENALTY, help="L2 penalty")
    command(_backtest, "forecasts", "bars", "output")

    score = command(_score, "samples", "output")
    score.add_argument(
        "--splits", nargs="+", choices=SPLITS, default=SPLITS, help="splits to score"
    )
    _add_model_options(score)
    _add_model_options(command(_forecast, "features", "samples", "output"))


def _add_update_commands(command: Callable[..., ArgumentParser]) -> None:
    refresh = command(_refresh, "feed", "store")
    refresh.add_argument(
        "--compact",
        action="store_true",
        help="end with a plain Parquet snapshot of each table",
    )

    stream = command(_stream)
    serve = command(_serve, "source", "samples", "output")
    stream.add_argument(
        "job", choices=["files", *_STREAM_JOBS_WITH_HISTORY, *_STREAM_JOBS]
    )
    stream.add_argument("source")
    stream.add_argument("output")
    _add_model_options(serve)
    for sub in (stream, serve):
        ending = sub.add_mutually_exclusive_group()
        ending.add_argument(
            "--interval",
            help="keep running, and catch up this often, such as '1 minute'",
        )
        ending.add_argument(
            "--export",
            help="plain Parquet table to copy the result to, once the job has caught up",
        )
        sub.add_argument(
            "--files-per-batch", type=int, help="most files to take at once"
        )
    for sub in (refresh, stream, serve):
        sub.add_argument("--history", help="bars table to start from on the first run")


def _add_model_options(parser: ArgumentParser) -> None:
    model = parser.add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--training", help="output folder of 'train'; its best epoch is used"
    )
    model.add_argument("--ridge", help="output of 'ridge'")
    model.add_argument(
        "--checkpoints", help="table of network weights; its newest row is used"
    )


def _add_dataclass_options(
    parser: ArgumentParser, defaults: type, **meanings: str
) -> None:
    """Add an option for each named field of a dataclass, with that field's default and type."""
    for name, meaning in meanings.items():
        default = getattr(defaults, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=meaning,
        )
