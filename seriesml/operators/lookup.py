"""Join a lookup table, such as per-series settings, to a DataFrame whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import quoted
from seriesml.operators.blocks import BlockedTable
from seriesml.settings import get_broadcast_bytes


class Lookup:
    """A table with one or a few rows per key. Size estimation evaluates it once, so materialize it if expensive."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @cached_property
    def fits_broadcast(self) -> bool:
        estimated_bytes = self.table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        return (estimated_bytes or 0) <= get_broadcast_bytes(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A small table is broadcast. For a large table, only the entries for a bounded number of hot keys are broadcast,
        and the remaining rows use a shuffle join in which no key dominates.
        """
        joined_df = self._joined(df, how)
        return joined_df.select(
            *map(quoted, dict.fromkeys([*df.columns, *joined_df.columns]))
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        is_hot_key = BlockedTable.cut(df, self.keys, order=()).is_long
        if is_hot_key is None:
            return df.join(self.table, self.keys, how)
        hot_joined_df = df.where(is_hot_key).join(
            F.broadcast(self.table.where(is_hot_key)), self.keys, how
        )
        return (
            df.where(~is_hot_key)
            .join(self.table, self.keys, how)
            .unionByName(hot_joined_df)
        )
