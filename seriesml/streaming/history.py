"""Maintain a bounded history per series as checkpointed streaming state.

The state function processes each series in a single task, so its input is kept small. Each input partition is first
pre-filtered to the arrivals that could be retained in history. The state function only emits the tail of the pre-batch
history, as one packed binary value, and merges those arrivals into the state. The micro-batch itself is processed by
the batch operators, which distribute even a skewed series across the cluster and produce the same features as training.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriesml.functions.columns import from_epoch_micros, to_epoch_micros
from seriesml.operators.cleaning import nullify_non_finite_signals
from seriesml.operators.history import ARCHIVE, LIVE, get_history_columns
from seriesml.operators.lookup import Lookup
from seriesml.schema import HISTORY_LIMIT, SERIES, SIGNALS
from seriesml.streaming import batches
from seriesml.streaming.feeds import append_to_inbox, read_inbox_stream, stream_table

# Binary layout of a reading in state. Timestamps are epoch microseconds because pandas cannot cover Spark's full range.
_RECORD_DTYPE = np.dtype(
    [
        ("micros", "<i8"),
        ("is_live", "?"),
        ("source_id", "<i8"),
        *((name, "<f8") for name in SIGNALS),
    ]
)
_RECORD_SCHEMA = ", ".join(
    [
        "micros long, is_live boolean, source_id long",
        *(f"{name} double" for name in SIGNALS),
    ]
)
_STATE_SCHEMA = "last_id long, packed binary"
_NO_ARRIVAL_ID = -(2**63)
# Number of Arrow batches buffered at once while pre-filtering a partition.
_FRAMES_PER_MERGE = 100
# Default to on-disk state with changelog checkpointing, unless the session overrides these settings.
_STATE_STORE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class HistoryPolicy:
    """Retention policy that keeps at most ``limit`` readings per ``series`` key. Idle series do not expire.

    Each micro-batch receives the latest ``context`` readings, or all of them if unset. ``seed`` is the path of a
    history table used as initial state; with ``seeded_only``, no history is kept for series missing from it. Restarting
    with a newer seed adds its new series and leaves existing ones unchanged. :func:`extend_seed` does the same without
    a restart.
    """

    limit: int = HISTORY_LIMIT
    series: str = SERIES
    context: int | None = None
    seed: str | None = None
    seeded_only: bool = False

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(
                f"A history must hold at least one reading, not {self.limit}"
            )


@dataclass(frozen=True)
class PriorHistory:
    """State snapshot taken before a micro-batch. ``held`` has one row per series with both history and new arrivals."""

    held: DataFrame
    series: str

    def rows(self, lookback: Column | None = None) -> DataFrame:
        """Return the history table, optionally limited to the latest ``lookback`` rows per series."""
        if lookback is None:
            return _decode_history(self.held, self.series)
        n_bytes = F.least(lookback * _RECORD_DTYPE.itemsize, F.length("packed")).cast(
            "int"
        )
        return _decode_history(
            self.held.withColumn("packed", F.substring("packed", -n_bytes, n_bytes)),
            self.series,
        )

    def annotate(self, arrivals: DataFrame, arrival_col: str) -> DataFrame:
        """Add the series' history length as ``n_held``, and flag ids at or below the last processed id as ``is_stale``.

        Stale arrivals never enter the history and must be quarantined, as they can no longer be processed in order.
        """
        is_stale = (F.col(arrival_col) <= F.col("last_id")).eqNullSafe(True)
        return (
            self._extents.join(arrivals, "left")
            .withColumn("is_stale", is_stale)
            .drop("last_id")
        )

    @cached_property
    def _extents(self) -> Lookup:
        return Lookup(self.held.select(self.series, "n_held", "last_id"), [self.series])


BatchHandler = Callable[[DataFrame, PriorHistory, int], None]


def start_with_history(
    stream: DataFrame,
    accepted: DataFrame,
    handler: BatchHandler,
    output: str,
    policy: HistoryPolicy,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler(rows, prior_history, batch_id)`` for each micro-batch of ``stream``.

    ``accepted`` is the subset of the stream to add to history, and must have the history columns.
    """
    conf = stream.sparkSession.conf
    for name, value in _STATE_STORE.items():
        if conf.get(key := f"spark.sql.streaming.stateStore.{name}", None) is None:
            conf.set(key, value)
    state_df = _get_pre_batch_state(accepted, policy, output).select(
        F.struct("*").alias("_held")
    )
    is_state_row = F.col("_held").isNotNull()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        prior_history = PriorHistory(
            batch.where(is_state_row).select("_held.*"), policy.series
        )
        handler(batch.where(~is_state_row).drop("_held"), prior_history, batch_id)

    return batches.start(
        stream.unionByName(state_df, allowMissingColumns=True),
        process_batch,
        output,
        every,
    )


def extend_seed(history: DataFrame, output: str) -> None:
    """Add seed history to the seeded job at ``output``, running or stopped. Only series without state are affected."""
    append_to_inbox(history, f"{output}/seeds")


def read_history_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the history table from a job's state store, as of its last completed micro-batch."""
    state_store = spark.read.format("statestore").load(
        batches.checkpoint_folder(output)
    )
    state_df = state_store.select("key.*", "value.groupState.*")
    return _decode_history(state_df, state_df.columns[0])


def _encode_history(history: DataFrame, series: str) -> DataFrame:
    encoded = history.withColumns(
        {"micros": to_epoch_micros("datetime"), "is_live": F.col("source") == LIVE}
    )
    return encoded.select(
        series,
        *(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(_RECORD_SCHEMA)),
    )


def _keyed_schema(df: DataFrame, series: str, columns_ddl: str) -> StructType:
    return StructType([df.schema[series], *StructType.fromDDL(columns_ddl)])


def _decode_history(state_df: DataFrame, series: str) -> DataFrame:
    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = (
                frame[series]
                .repeat(frame["packed"].map(len) // _RECORD_DTYPE.itemsize)
                .to_numpy()
            )
            yield pd.DataFrame(
                np.frombuffer(b"".join(frame["packed"]), _RECORD_DTYPE)
            ).assign(**{series: keys})

    records = state_df.select(series, "packed").mapInPandas(
        unpack, _keyed_schema(state_df, series, _RECORD_SCHEMA)
    )
    source = F.when(F.col("is_live"), LIVE).otherwise(ARCHIVE)
    decoded = records.withColumns(
        {"datetime": from_epoch_micros("micros"), "source": source}
    )
    return nullify_non_finite_signals(decoded).select(*get_history_columns(series))


def _get_latest_records(records: np.ndarray, n: int) -> np.ndarray:
    """Return the latest ``n`` records, sorted by event time."""
    order = np.lexsort((records["source_id"], records["is_live"], records["micros"]))
    return records[order[max(0, len(order) - n) :]]


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Deduplicate records on ``(is_live, source_id)``, since seeds may overlap."""
    return records[
        np.unique(
            np.column_stack([records["is_live"], records["source_id"]]),
            axis=0,
            return_index=True,
        )[1]
    ]


def _merge_history(history: np.ndarray, arrivals: np.ndarray, limit: int) -> np.ndarray:
    """Merge arrivals into history, keeping the latest ``limit`` records in event-time order.

    The last arrival is always among them, however old its timestamp.
    """
    if not len(arrivals):
        return history
    last_index = [arrivals["source_id"].argmax()]
    other_records = _get_latest_records(
        np.concatenate([history, np.delete(arrivals, last_index)]), limit - 1
    )
    return _get_latest_records(
        np.concatenate([other_records, arrivals[last_index]]), limit
    )


def _get_pre_batch_state(
    arrivals: DataFrame, policy: HistoryPolicy, output: str
) -> DataFrame:
    series = policy.series
    limit = policy.limit
    empty = np.empty(0, _RECORD_DTYPE)

    def prefilter_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Drop rows superseded by ``limit`` others in both event time and arrival order. Safe even with stale rows."""
        for chunk in itertools.batched(frames, _FRAMES_PER_MERGE):
            rows = pd.concat(chunk, ignore_index=True).sort_values("source_id")
            is_recent = rows.groupby(series).cumcount(ascending=False) < 2 * limit
            latest = rows[is_recent].sort_values("micros").groupby(series).tail(limit)
            yield rows[
                is_recent
                | (
                    rows["micros"]
                    >= rows[series].map(latest.groupby(series)["micros"].min())
                )
            ]

    def update_state(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_id, packed = state.get if state.exists else (_NO_ARRIVAL_ID, b"")
        seed_rows, new, has_arrivals = empty, empty, False
        for frame in frames:
            rows = np.empty(len(frame), _RECORD_DTYPE)
            is_seed = frame["is_seed"].to_numpy()
            for name in _RECORD_DTYPE.names:
                rows[name] = frame[name].to_numpy()
            if is_seed.any():
                seed_rows = _get_latest_records(
                    _deduplicate_records(np.concatenate([seed_rows, rows[is_seed]])),
                    limit,
                )
            has_arrivals |= not is_seed.all()
            new = _merge_history(
                empty,
                np.concatenate([new, rows[~is_seed & (rows["source_id"] > last_id)]]),
                limit,
            )
        history = np.frombuffer(packed, _RECORD_DTYPE) if state.exists else seed_rows
        if len(history) or not policy.seeded_only:
            state.update(
                (
                    int(new["source_id"].max(initial=last_id)),
                    _merge_history(history, new, limit).tobytes(),
                )
            )
        if len(history) and has_arrivals:
            context = history[-(policy.context or limit) :].tobytes()
            yield pd.DataFrame(
                {
                    series: list(key),
                    "n_held": len(history),
                    "last_id": last_id,
                    "packed": [context],
                }
            )

    encoded = _encode_history(arrivals, series)
    updates = encoded.mapInPandas(prefilter_partition, encoded.schema).withColumn(
        "is_seed", F.lit(False)
    )
    if policy.seed is not None:
        # Seeds are extra streaming sources, read in one micro-batch. The checkpoint prevents reprocessing them.
        seeds = stream_table(arrivals.sparkSession, policy.seed, max_files=None)
        seeds = seeds.union(
            read_inbox_stream(arrivals.sparkSession, f"{output}/seeds", seeds.schema)
        )
        updates = updates.unionByName(
            _encode_history(seeds, series).withColumn("is_seed", F.lit(True))
        )
    output_schema = _keyed_schema(updates, series, f"n_held int, {_STATE_SCHEMA}")
    return updates.groupBy(series).applyInPandasWithState(
        update_state,
        output_schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
