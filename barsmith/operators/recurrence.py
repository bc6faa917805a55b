"""Running sums whose past fades, the building block of exponential and Wilder averages.

A window function cannot read its own previous result, so fading sums are evaluated with NumPy on Arrow batches.
The recurrence is linear, which makes a stretch of rows an affine map from the sums before it to the sums after it.
Those maps are the summaries that carry a long series across its segments.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.operators.scan import ScanAccumulator, scan_series
from barsmith.operators.series import IS_PRIMARY_ROW, SEGMENT, Series

# What a stretch of rows does to the sums, as (matrix, offset): after = matrix @ before + offset.
Affine = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RunningSum:
    """``sum = keep * previous sum + term``, starting from 0. A NaN term makes the sum NaN for good.

    ``term`` is SQL. ``feeds`` adds multiples of other sums' current values: it maps the name of a sum that is
    listed earlier, and has no feeds itself, to the SQL of its multiplier.
    """

    term: str
    keep: float = 1.0
    feeds: Mapping[str, str] = field(default_factory=dict)


def running_sums(
    series: Series, sums: Mapping[str, RunningSum], drop: Sequence[str] = ()
) -> DataFrame:
    """The series' rows with a DOUBLE column for each sum. Sums that never fade need no Python.

    ``drop`` names columns that only the terms need, to spare them the trip through Arrow.
    """
    terms = {name: f"double({total.term})" for name, total in sums.items()}
    if all(total.keep == 1 and not total.feeds for total in sums.values()):
        return series.with_running("sum", terms).drop(*drop).result()
    multipliers = {
        _multiplier_column(name, source): f"double({sql})"
        for name, total in sums.items()
        for source, sql in total.feeds.items()
    }
    staged = series.with_columns(terms | multipliers).drop(*drop)
    system = _RecurrenceSystem(sums)
    carry = ScanAccumulator(
        system.summarize, system.combine, columns=[*terms, *multipliers]
    )
    return scan_series(
        staged, system.step, staged.rows.drop(SEGMENT, IS_PRIMARY_ROW).schema, carry
    ).drop(*multipliers)


def _multiplier_column(name: str, source: str) -> str:
    return f"{name}_per{source}"


def _decayed_cumsum(terms: np.ndarray, keep: float, start: float) -> np.ndarray:
    """All values of one recurrence, by doubling the reach of the partial sums."""
    sums = terms.copy()
    sums[0] += keep * start
    if keep == 1:
        return np.cumsum(sums)
    reach = 1
    while reach < len(sums):
        sums[reach:] += keep**reach * sums[:-reach]
        reach *= 2
    return sums


class _RecurrenceSystem:
    """Several running sums, evaluated together on pieces whose sum columns hold the terms."""

    def __init__(self, sums: Mapping[str, RunningSum]) -> None:
        self._sums = dict(sums)
        self._index = {name: index for index, name in enumerate(sums)}
        self._depends = np.array(
            [
                [other == name or other in sums[name].feeds for other in sums]
                for name in sums
            ]
        )

    def step(self, piece: pa.RecordBatch, earlier: Affine | None) -> pa.RecordBatch:
        start = np.zeros(len(self._sums)) if earlier is None else earlier[1]
        for name, values in self._evaluate(piece, start).items():
            piece = piece.set_column(
                piece.schema.get_field_index(name), name, pa.array(values)
            )
        return piece

    def summarize(self, piece: pa.RecordBatch) -> Affine:
        steps = np.arange(1, piece.num_rows + 1)
        matrix = np.diag([total.keep**piece.num_rows for total in self._sums.values()])
        for name, total in self._sums.items():
            for source in total.feeds:
                fed = (
                    _column_to_numpy(piece, _multiplier_column(name, source))
                    * self._sums[source].keep ** steps
                )
                matrix[self._index[name], self._index[source]] = _decayed_cumsum(
                    fed, total.keep, 0.0
                )[-1]
        from_zero = self._evaluate(piece, np.zeros(len(self._sums)))
        return matrix, np.array([values[-1] for values in from_zero.values()])

    def combine(self, earlier: Affine, later: Affine) -> Affine:
        (earlier_matrix, earlier_offset), (matrix, offset) = earlier, later
        # A plain matrix product would let one NaN sum spoil the sums that do not depend on it.
        carried = np.where(self._depends, matrix * earlier_offset, 0.0).sum(axis=1)
        return matrix @ earlier_matrix, carried + offset

    def _evaluate(
        self, piece: pa.RecordBatch, start: np.ndarray
    ) -> dict[str, np.ndarray]:
        values = {}
        for (name, total), initial in zip(self._sums.items(), start):
            terms = _column_to_numpy(piece, name)
            for source in total.feeds:
                terms = (
                    terms
                    + _column_to_numpy(piece, _multiplier_column(name, source))
                    * values[source]
                )
            values[name] = _decayed_cumsum(terms, total.keep, initial)
        return values


def _column_to_numpy(piece: pa.RecordBatch, name: str) -> np.ndarray:
    return piece.column(name).to_numpy(zero_copy_only=False)
