"""Feature engineering as a Spark ML stage. Fitting determines the window sizes, and therefore the output schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from seriesml.concurrency import run_concurrently
from seriesml.ml.persistence import StoredModel
from seriesml.operators.features import (
    WINDOWS,
    FeatureSpec,
    add_features,
    add_online_features,
    derive_features,
    compute_rolling_by_size,
)
from seriesml.operators.lookup import Lookup
from seriesml.operators.sampling import (
    PREFIX,
    infer_window_plan,
    normalize_window_plan,
    infer_prefix_window_plans,
)
from seriesml.operators.wide import WideRows
from seriesml.schema import SIGNALS, numeric_columns, require_columns
from seriesml.storage import materialize

Windows = str | Sequence[int] | Mapping[object, Sequence[int]] | DataFrame


class FeatureStage(Estimator):
    """Estimator for the features in ``spec``, with window sizes taken from ``windows``.

    ``windows`` is ``"auto"`` to infer each series' sizes from the ``gap_statistic`` of its sampling intervals, a list
    of sizes for all series, a mapping from series to such lists, or a DataFrame with the series key and a ``windows``
    array column.
    """

    def __init__(
        self,
        windows: Windows = "auto",
        spec: FeatureSpec = FeatureSpec(),
        gap_statistic: str = "modal_gap",
    ):
        super().__init__()
        if isinstance(windows, str) and windows != "auto":
            raise ValueError(
                f"Windows must be 'auto', a list, a mapping or a table, not '{windows}'"
            )
        self.windows = windows
        self.spec = spec
        self.gap_statistic = gap_statistic

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        series_col = self.spec.series
        windows = self.windows
        require_columns(dataset, (*self.spec.order, series_col))
        if isinstance(windows, Mapping):
            schema = StructType(
                [
                    dataset.schema[series_col],
                    StructField(WINDOWS, ArrayType(LongType())),
                ]
            )
            windows = dataset.sparkSession.createDataFrame(
                list(windows.items()), schema
            )
        if isinstance(windows, DataFrame):
            return self._with_plan(
                materialize(normalize_window_plan(windows, series_col))
            )
        if isinstance(windows, str):
            return self._with_plan(
                materialize(
                    infer_window_plan(
                        dataset, series_col, self.spec.order, self.gap_statistic
                    )
                )
            )
        return FeatureModel(replace(self.spec, sizes=windows))

    def fit_prefixes(
        self, dataset: DataFrame, prefixes: Sequence[Column]
    ) -> list[FeatureModel]:
        """Fit one model per prefix. See :func:`infer_prefix_window_plans` for the definition of ``prefixes``."""
        spark, spec = dataset.sparkSession, self.spec
        if not isinstance(self.windows, str):
            return [self.fit(dataset)] * len(prefixes)
        if self.gap_statistic != "modal_gap":
            return run_concurrently(spark, self.fit, map(dataset.where, prefixes))
        require_columns(dataset, (*spec.order, spec.series))
        plans_df = materialize(
            infer_prefix_window_plans(dataset, prefixes, spec.series, spec.order)
        )
        return run_concurrently(
            spark,
            self._with_plan,
            (plans_df.where(F.col(PREFIX) == i) for i in range(len(prefixes))),
        )

    def _with_plan(self, plan: DataFrame) -> FeatureModel:
        sizes_df = plan.withColumn("_size", F.explode(WINDOWS))
        if isinstance(self.windows, str):
            # Short, irregular series can get windows larger than their row count, which would yield all-null columns.
            sizes_df = sizes_df.where(F.col("_size") <= F.col("n_rows"))
        distinct_sizes = sorted(sizes_df.agg(F.collect_set("_size")).first()[0])
        return FeatureModel(
            replace(self.spec, sizes=distinct_sizes),
            plan.select(self.spec.series, WINDOWS),
        )


class FeatureModel(StoredModel):
    """Fitted feature stage. With a per-series window ``plan``, only the series in that plan are supported."""

    def __init__(self, spec: FeatureSpec, plan: DataFrame | None = None):
        super().__init__()
        self.spec, self.plan = spec, plan
        self._lookup = None if plan is None else Lookup(plan, [spec.series])

    def known(self, df: DataFrame) -> DataFrame:
        """Return the rows of known series, joined with their ``windows`` if there is a plan."""
        return df if self.plan is None else self._lookup.join(df)

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose series is missing from the plan. Transforming them raises an error."""
        return (
            df.where(F.lit(False))
            if self.plan is None
            else self._lookup.join(df, "left_anti")
        )

    @property
    def reach(self) -> Column:
        """Lookback: the number of preceding rows a series' features depend on. Evaluate on :meth:`known` rows."""
        if self.plan is None:
            return F.lit(self.spec.reach)
        series_lookback = F.greatest(
            F.array_max(WINDOWS) - 1, F.lit(replace(self.spec, sizes=()).reach)
        )
        return F.least(series_lookback, F.lit(self.spec.reach))

    def require_history(self, limit: int) -> None:
        """Raise ``ValueError`` if the history ``limit`` is too small for the features shared by all series.

        Per-series window sizes may exceed the limit; the affected features are imputed.
        """
        shared_spec = self.spec if self.plan is None else replace(self.spec, sizes=())
        # The most recent arrival may occupy one history slot even if it is too old to affect the features.
        if limit <= shared_spec.reach:
            raise ValueError(
                f"A history of {limit} readings is too short; these features need {shared_spec.reach + 1}"
            )

    def predictors(self, df: DataFrame | WideRows) -> list[str]:
        """Return the predictor columns: the signals in ``df``, its series key if numeric, and the derived features."""
        numeric_cols = numeric_columns(df)
        raw_cols = dict.fromkeys((*SIGNALS, *self.spec.signals, self.spec.series))
        return [*(name for name in raw_cols if name in numeric_cols), *self.spec.names]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.derive(dataset).to_frame()

    def derive(self, df: DataFrame) -> WideRows:
        """Return the output of ``transform`` as ``WideRows``, so downstream steps can run in the same tasks."""
        return derive_features(self._planned(df), self.spec)

    def transform_backlog(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        is_new_col: str,
        history_limit: int | None,
    ) -> DataFrame:
        """Compute features for rows flagged by ``is_new_col``, from all preceding rows or up to ``history_limit``."""
        return add_features(
            self._planned(df),
            replace(self.spec, order=order_cols),
            history_limit,
            only=F.col(is_new_col),
        )

    def transform_online(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        arrival_col: str,
        history_limit: int,
    ) -> DataFrame:
        """Compute features in ``arrival_col`` order; see :func:`add_online_features`."""
        return add_online_features(
            self._planned(df),
            replace(self.spec, order=order_cols),
            arrival_col,
            history_limit,
        )

    def transform_by_size(self, df: DataFrame) -> DataFrame:
        """Compute rolling statistics with one row per reading and window size; see :func:`compute_rolling_by_size`."""
        if self.plan is None:
            df = df.withColumn(
                WINDOWS, F.lit(list(self.spec.sizes)).cast("array<long>")
            )
        return compute_rolling_by_size(self._planned(df), self.spec)

    def _planned(self, df: DataFrame) -> DataFrame:
        if self.plan is None or WINDOWS in df.columns:
            return df
        series_key = F.coalesce(F.col(self.spec.series).cast("string"), F.lit("null"))
        unknown_series_error = F.raise_error(
            F.concat(F.lit("No window sizes are known for series "), series_key)
        )
        return self._lookup.join(df, "left").withColumn(
            WINDOWS, F.coalesce(WINDOWS, unknown_series_error)
        )

    def _state(self):
        return asdict(self.spec), {} if self.plan is None else {"plan": self.plan}

    @classmethod
    def _restore(cls, settings, parts):
        return cls(FeatureSpec(**settings), parts.get("plan"))
