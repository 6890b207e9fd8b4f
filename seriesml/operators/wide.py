"""Wide rows that are derived, then aggregated or projected to fewer columns, within a single task.

Computing a hundred features costs far less than serializing them to the JVM, storing them and exploding every cell.
Transforms on such rows are therefore fused into one ``mapInArrow``, between Spark's shuffle and Spark's aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesml.functions.columns import quoted

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WideRows:
    """Lazy rows of ``schema``, produced by applying ``steps`` to each ``source`` partition. Recomputed on every use."""

    source: DataFrame
    schema: StructType
    steps: Callable[[Batches], Batches] = iter

    @classmethod
    def of(cls, rows: DataFrame | WideRows, numeric_columns: Sequence[str]) -> WideRows:
        """Wrap a DataFrame's ``numeric_columns``, cast to double. A ``WideRows`` input is returned unchanged."""
        if isinstance(rows, WideRows):
            return rows
        numeric_df = rows.select(
            *(
                F.col(quoted(name)).cast("double").alias(name)
                for name in dict.fromkeys(numeric_columns)
            )
        )
        return cls(numeric_df, numeric_df.schema)

    def then(
        self, step: Callable[[Batches], Batches], schema: StructType | str
    ) -> WideRows:
        previous_steps = self.steps
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return WideRows(
            self.source,
            schema,
            lambda batches: step(filter(len, previous_steps(batches))),
        )

    def map(
        self,
        function: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: StructType | str,
    ) -> WideRows:
        """Apply ``function`` to every non-empty batch."""
        return self.then(lambda batches: map(function, batches), schema)

    def to_frame(self) -> DataFrame:
        return (
            self.source
            if self.steps is iter
            else self.source.mapInArrow(self.steps, self.schema)
        )


def as_dataframe(rows: DataFrame | WideRows) -> DataFrame:
    return rows.to_frame() if isinstance(rows, WideRows) else rows


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a float64 matrix of shape ``(n_columns, n_rows)``, with NaN for null."""
    matrix = np.empty((len(columns), len(batch)))
    for column_values, name in zip(matrix, columns):
        column_values[:] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix of shape ``(n_columns, n_rows)`` to an Arrow array of ``n_rows`` lists."""
    n_columns, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.T.ravel()
    )
