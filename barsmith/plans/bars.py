"""First stage: ingest per-ticker CSV files into one clean bars table, using one source file per ticker."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsmith.errors import DataError
from barsmith.functions.numeric import quote
from barsmith.functions.text import ISO_FORMATS
from barsmith.operators import csv_files
from barsmith.operators.cleaning import dedup_keep_last, downcast_floats, union_sources
from barsmith.operators.quality import rows_per_series
from barsmith.operators.series import join_per_series
from barsmith.schemas import BAR_COLUMNS, MEASURES
from barsmith.settings import SMALL_FILES_CONF, preferring
from barsmith.sources import files
from barsmith.sources.csv_tree import list_csv_tree, read_hidden_files, scan_csv_tree
from barsmith.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_summary,
)
from barsmith.sources.tables import write_stage

log = logging.getLogger(__name__)

# Subdirectory of the bars table. Table readers ignore names that start with an underscore.
FILE_STATUS_FOLDER = "_files"
# Appended to the table path to store the file status of a failed load, leaving the table itself unchanged.
FAILED_LOAD_SUFFIX = "-failed-files"
_LOGGED_FILES = 1000


@dataclass(frozen=True)
class IngestRules:
    """CSV ingestion options.

    ``detect_dates`` picks the best match from ``date_formats`` per file, instead of accepting any of them per value.
    ``keep_extras`` keeps all non-standard columns as strings. Columns listed in ``numeric_extras`` (in lower case)
    are always kept as numbers, and therefore become features.
    """

    exchanges: Sequence[str] = csv_files.EXCHANGES
    min_rows: int = 100
    date_formats: Sequence[str] = ISO_FORMATS
    detect_dates: bool = False
    keep_extras: bool = False
    numeric_extras: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in self.numeric_extras:
            if (
                name in (*BAR_COLUMNS, *csv_files.ADJ_CLOSE_NAMES)
                or name != name.strip().lower()
            ):
                raise ValueError(
                    f"{name!r} is not the trimmed, lower-case name of a non-standard column"
                )


class ParsedFiles:
    """The result of parsing files once: per-file summaries and the complete lines of valid files."""

    def __init__(self, contents: DataFrame, rules: IngestRules = IngestRules()) -> None:
        lines = _typed_lines(contents, rules).filter(
            f"line IS NULL OR {csv_files.IS_COMPLETE}"
        )
        lines = csv_files.with_numeric_extras(lines, rules.numeric_extras)
        self._columns = [*BAR_COLUMNS, *map(quote, rules.numeric_extras)]
        if rules.keep_extras:
            lines = csv_files.with_extra_cells(lines)
            self._columns.append("extras")
        typed_df = downcast_floats(lines, MEASURES).select(
            "path", "problem", "line_no", *self._columns
        )
        self._lines = materialize(typed_df, "lines")
        self.summaries = csv_files.file_summaries(self._lines)

    def bars(self, file_status: DataFrame) -> DataFrame:
        """Return bars from files marked 'kept', deduplicated by file and date, keeping the last line."""
        accepted_paths = file_status.filter("status = 'kept'").select("path")
        lines = join_per_series(
            self._lines.filter("date IS NOT NULL"),
            accepted_paths,
            "left_semi",
            "path",
            ["line_no"],
        )
        return dedup_keep_last(lines, ["path", "date"], ["line_no"]).select(
            *self._columns
        )


class BarsStage:
    """Ingest the files in ``contents``. ``listing`` may include additional files that are empty or unreadable."""

    def __init__(
        self,
        contents: DataFrame,
        rules: IngestRules = IngestRules(),
        listing: DataFrame | None = None,
    ) -> None:
        parsed = ParsedFiles(contents, rules)
        summaries = parsed.summaries
        if listing is not None:
            summaries = union_sources(
                summaries, summarize_unread_files(listing, summaries, rules)
            )
        self.files = materialize_summary(
            csv_files.assign_file_status(summaries, rules.exchanges, rules.min_rows)
        )
        self.rows = parsed.bars(self.files)

    @classmethod
    def from_tree(
        cls, spark: SparkSession, root: str, rules: IngestRules = IngestRules()
    ) -> "BarsStage":
        """Create the stage from the directory tree at ``root``."""
        listing = materialize_summary(list_csv_tree(spark, root, rules.exchanges))
        contents = scan_csv_tree(spark, root, rules.exchanges).unionByName(
            read_hidden_files(listing, root)
        )
        with preferring(spark, SMALL_FILES_CONF):
            return cls(contents, rules, listing)

    def report(self) -> DataFrame:
        """Report scanned, skipped and short file counts, and the output's ticker count, row count and date range."""
        return union_sources(
            self.files.select("status"), rows_per_series(self.rows)
        ).selectExpr(
            "count(status) AS files_scanned",
            "count_if(status IN ('duplicate', 'invalid')) AS files_skipped",
            "count_if(status = 'short') AS files_short",
            "count(ticker) AS tickers",
            "coalesce(sum(bar_rows), 0) AS bar_rows",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
        )


def build_bars(
    spark: SparkSession, root: str, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Load bars from the directory tree at ``root``."""
    return BarsStage.from_tree(spark, root, rules).rows


def store_bars(
    spark: SparkSession, root: str, output: str, rules: IngestRules = IngestRules()
) -> BarsStage:
    """Load the directory tree at ``root`` and overwrite the table at ``output``.

    Raises ``DataError`` if no file qualifies. Each file's status and any rejection reason are written to the table's
    ``_files`` subdirectory, or to a sibling directory if the load fails.
    """
    stage = BarsStage.from_tree(spark, root, rules)
    log_unreadable(stage.files)
    if stage.files.filter("status = 'kept'").isEmpty():
        status_path = str(output).rstrip("/") + FAILED_LOAD_SUFFIX
        write_stage(stage.files.hint("rebalance"), status_path)
        raise DataError(
            f"no file under {root} is valid and has {rules.min_rows} complete lines; see {status_path}"
        )
    stage.rows = write_stage(
        csv_files.expand_extras(stage.rows) if rules.keep_extras else stage.rows, output
    )
    write_stage(stage.files.hint("rebalance"), files.join(output, FILE_STATUS_FOLDER))
    return stage


def quarantine_lines(
    contents: DataFrame, output: str, rules: IngestRules = IngestRules()
) -> DataFrame:
    """Overwrite the table at ``output`` with the rejected lines of valid files, and return it."""
    return write_stage(csv_files.rejected_lines(_typed_lines(contents, rules)), output)


def read_csv_tree(
    spark: SparkSession, root: str, exchanges: Sequence[str] = csv_files.EXCHANGES
) -> DataFrame:
    """Read the ``path`` and ``content`` of every non-empty file in the directory tree."""
    hidden_files = read_hidden_files(list_csv_tree(spark, root, exchanges), root)
    return scan_csv_tree(spark, root, exchanges).unionByName(hidden_files)


def summarize_unread_files(
    listing: DataFrame, summaries: DataFrame, rules: IngestRules
) -> DataFrame:
    """Summarize listed files that are missing from ``summaries``, marking them 'empty' or 'unreadable'."""
    unread_files = csv_files.with_exchange_and_ticker(listing, rules.exchanges).join(
        summaries, "path", "left_anti"
    )
    return unread_files.selectExpr(
        "path",
        "ticker",
        "exchange",
        "if(size = 0, 'empty', 'unreadable') AS problem",
        "bigint(NULL) AS complete_rows",
    )


def log_unreadable(summaries: DataFrame) -> None:
    """Warn about files that cannot be loaded. Warnings are capped; the file status table lists every file."""
    invalid_files = (
        summaries.filter("problem IS NOT NULL")
        .select("path", "problem")
        .take(_LOGGED_FILES + 1)
    )
    for path, problem in sorted(invalid_files[:_LOGGED_FILES]):
        log.warning("skipping %s: %s", path, problem)
    if len(invalid_files) > _LOGGED_FILES:
        log.warning("more files were skipped; see the stored file status")


def _typed_lines(contents: DataFrame, rules: IngestRules) -> DataFrame:
    inspected_files = csv_files.inspect_files(contents, rules.exchanges)
    if rules.detect_dates:
        detected_formats = csv_files.detect_date_formats(
            inspected_files, rules.date_formats
        ).select("path", "date_format")
        inspected_files = inspected_files.join(
            broadcast_if_small(detected_formats), "path", "left"
        )
    return csv_files.parse_lines(inspected_files, rules.date_formats)
