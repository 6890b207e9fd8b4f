"""Mean imputation and scaling, fitted together in one pass.

MLlib's built-in stages would take one pass each, fail on an all-null column, map a constant column to 0.5 and use the
sample standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from seriesml.functions.columns import count_true, finite_or_null, quoted
from seriesml.functions.rolling import is_constant
from seriesml.ml.persistence import StoredModel
from seriesml.operators.reshape import MIN_RELATIVE_SPREAD
from seriesml.operators.wide import WideRows, as_list_array, as_matrix
from seriesml.schema import NON_PREDICTOR_COLUMNS, numeric_columns

METHODS = ("minmax", "standard", "none")
MOMENTS = StructField("_moments", ArrayType(ArrayType(DoubleType())))
_MOMENT_NAMES = ("n_rows", "n", "low", "high", "origin", "mean", "squares")


class ColumnStatistics(NamedTuple):
    """Training statistics for one column. ``std`` is the population standard deviation after imputation."""

    mean: float
    min: float
    max: float
    std: float


class ImputingScaler(Estimator):
    """Imputes missing and non-finite values in ``columns`` with their training mean, then scales without clipping.

    ``minmax`` maps the training range to [0, 1], ``standard`` scales to zero mean and unit variance, and ``none`` only
    imputes. Constant columns use a divisor of 1. Results replace the input columns, or are assembled into the array
    column ``output_col`` if set. Columns that are all null in training become null and are excluded from the array.
    ``columns`` defaults to all numeric columns except ids and the label, so this stage can follow one whose output
    schema depends on the data.
    """

    def __init__(
        self,
        columns: Sequence[str] | None = None,
        method: str = "minmax",
        output_col: str | None = None,
    ):
        super().__init__()
        if method not in METHODS:
            raise ValueError(
                f"Unknown scaler '{method}'; choose from {', '.join(METHODS)}"
            )
        self.columns = columns
        self.method = method
        self.output_col = output_col

    def _fit(self, dataset: DataFrame | WideRows) -> ImputingScalerModel:
        columns = list(
            self.columns
            or (
                name
                for name in numeric_columns(dataset)
                if name not in NON_PREDICTOR_COLUMNS
            )
        )

        def compute_moments(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {MOMENTS.name: batch_moments(as_matrix(batch, columns))}
            )

        return self.fit_moments(
            WideRows.of(dataset, columns)
            .map(compute_moments, StructType([MOMENTS]))
            .to_frame(),
            columns,
        )

    def fit_moments(
        self, moments_df: DataFrame, columns: Sequence[str]
    ) -> ImputingScalerModel:
        """Fit from a DataFrame whose ``MOMENTS`` column holds the :func:`batch_moments` of ``columns`` per batch."""
        partials_df = moments_df.select(
            F.posexplode(MOMENTS.name).alias("position", "part")
        )
        partials_df = partials_df.select(
            "position",
            *(F.col("part")[i].alias(name) for i, name in enumerate(_MOMENT_NAMES)),
        )
        n = F.col("n")
        window = Window.partitionBy("position")
        origin = F.min_by("origin", F.when(n > 0, F.abs("origin"))).over(window)
        partials_df = partials_df.withColumns(
            {
                "common": origin,
                "mean": F.when(n > 0, F.col("origin") - origin + F.col("mean")),
            }
        )
        partials_df = partials_df.withColumn(
            "overall",
            F.try_divide(F.sum(n * F.col("mean")).over(window), F.sum(n).over(window)),
        )
        statistics_df = partials_df.groupBy("position").agg(
            F.first(F.col("common") + F.col("overall")),
            F.min(F.when(n > 0, F.col("low"))),
            F.max(F.when(n > 0, F.col("high"))),
            F.sqrt(
                F.sum(F.col("squares") + n * (F.col("mean") - F.col("overall")) ** 2)
                / F.sum("n_rows")
            ),
        )
        # Clamp the mean to [min, max]: floating-point error could otherwise make a constant column vary once imputed.
        statistics = {
            columns[position]: ColumnStatistics(
                min(max(mean, low), high), low, high, std
            )
            for position, mean, low, high, std in sorted(statistics_df.collect())
            if low is not None
        }
        return ImputingScalerModel(
            list(columns), self.method, self.output_col, statistics
        )


def batch_moments(values: np.ndarray) -> pa.Array:
    """Compute one ``MOMENTS`` entry from the finite values of a batch with shape ``(n_columns, n_rows)``.

    Each mean is relative to an origin: 0, or the column minimum if summing unshifted values would lose precision.
    """
    moments = np.zeros((len(values), len(_MOMENT_NAMES)))
    moments[:, 0] = values.shape[1]
    with np.errstate(all="ignore"):
        for column_moments, column in zip(moments, values):
            if len(x := column[np.isfinite(column)]):
                low, high = x.min(), x.max()
                origin = low if high - low < MIN_RELATIVE_SPREAD * abs(high) else 0.0
                x -= origin
                mean = x.mean()
                column_moments[1:] = (
                    len(x),
                    low,
                    high,
                    origin,
                    mean,
                    np.square(x - mean).sum(),
                )
    return pa.array([moments.tolist()], pa.list_(pa.list_(pa.float64())))


def _double_literal_sql(value: float) -> str:
    return f"double('{value!r}')"


class ImputingScalerModel(StoredModel):
    """Fitted imputer and scaler. Statistics are applied as literals, without a join, so it also supports streaming."""

    def __init__(
        self,
        columns: list[str],
        method: str,
        output_col: str | None,
        statistics: dict[str, Sequence[float]],
    ):
        super().__init__()
        self.columns = columns
        self.method = method
        self.output_col = output_col
        self.statistics = {
            name: ColumnStatistics(*values) for name, values in statistics.items()
        }

    @property
    def kept_columns(self) -> list[str]:
        """The columns that had training values, in the order of the output array."""
        return [name for name in self.columns if name in self.statistics]

    def only(self, columns: Sequence[str]) -> ImputingScalerModel:
        """Return a model restricted to ``columns``, equivalent to fitting on that subset."""
        statistics = {
            name: self.statistics[name] for name in columns if name in self.statistics
        }
        return ImputingScalerModel(
            list(columns), self.method, self.output_col, statistics
        )

    def was_filled(self) -> Column:
        """Return an array flagging which ``kept_columns`` will be imputed. Evaluate before ``transform``."""
        flags = ", ".join(
            f"{_is_finite_sql(name)} IS NOT TRUE" for name in self.kept_columns
        )
        return F.expr(f"array({flags})").cast("array<boolean>")

    def n_outside(self) -> Column:
        """Count the finite values in each row that are outside their training range. Evaluate before ``transform``."""
        return count_true(
            ~finite_or_null(name).between(stats.min, stats.max)
            for name, stats in self.statistics.items()
        )

    def on_matrix(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that imputes and scales a matrix of ``kept_columns`` with shape ``(n_columns, n_rows)``."""
        scaling_params = np.array(
            [self._terms(name) for name in self.kept_columns]
        ).reshape(-1, 3)
        mean, offset, divisor = np.hsplit(scaling_params, 3)

        def scale(values: np.ndarray) -> np.ndarray:
            imputed = np.where(np.isfinite(values), values, mean)
            with np.errstate(all="ignore"):
                imputed -= offset
                imputed /= divisor
            return imputed

        return scale

    def transform_wide(
        self, rows: WideRows, passthrough_cols: Sequence[str] = ()
    ) -> WideRows:
        """Transform ``WideRows``, returning only the unchanged ``passthrough_cols`` and the scaled ``kept_columns``."""
        columns = self.kept_columns
        scale = self.on_matrix()
        as_array = self.output_col is not None
        output_types = (
            {self.output_col: ArrayType(DoubleType())}
            if as_array
            else dict.fromkeys(columns, DoubleType())
        )
        schema = StructType(
            [
                *(rows.schema[name] for name in passthrough_cols),
                *map(StructField, output_types, output_types.values()),
            ]
        )

        def scale_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = scale(as_matrix(batch, columns))
            output_arrays = [as_list_array(values)] if as_array else values
            return pa.record_batch(
                [*batch.select(passthrough_cols).columns, *output_arrays], schema.names
            )

        return rows.map(scale_batch, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.output_col is None:
            return dataset.withColumns(
                {name: F.expr(self._scaled(name)) for name in self.columns}
            )
        return dataset.withColumn(
            self.output_col,
            F.expr(f"array({', '.join(map(self._scaled, self.kept_columns))})"),
        )

    def _scaled(self, name: str) -> str:
        """Return the SQL for one column. For hundreds of columns, strings build much faster than ``Column`` objects."""
        if name not in self.statistics:
            return "double(NULL)"
        mean, offset, divisor = self._terms(name)
        imputed_sql = (
            f"if({_is_finite_sql(name)}, {quoted(name)}, {_double_literal_sql(mean)})"
        )
        return f"({imputed_sql} - {_double_literal_sql(offset)}) / {_double_literal_sql(divisor)}"

    def _terms(self, name: str) -> tuple[float, float, float]:
        """Return the imputation value, offset and divisor for a column."""
        mean, low, high, std = self.statistics[name]
        offset, divisor = {
            "minmax": (low, high - low),
            "standard": (mean, std),
            "none": (0.0, 1.0),
        }[self.method]
        return (
            mean,
            offset,
            1.0 if is_constant(name, low, high) or not divisor else divisor,
        )

    def _state(self):
        return {
            name: getattr(self, name)
            for name in ("columns", "method", "output_col", "statistics")
        }, {}

    @classmethod
    def _restore(cls, settings, parts):
        return cls(**settings)


def _is_finite_sql(name: str) -> str:
    return f"(abs(double({quoted(name)})) < {_double_literal_sql(math.inf)})"
