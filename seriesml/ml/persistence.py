"""Saving and loading for fitted stages, alone or inside a ``PipelineModel``."""

from __future__ import annotations

import json
from abc import abstractmethod
from typing import Any

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesml.concurrency import run_concurrently

ModelParts = dict[str, DataFrame | Model]


class StoredModel(Model, MLReadable, MLWritable):
    """A fitted stage whose state is JSON settings plus parts: other models, or tables, which stay distributed."""

    @abstractmethod
    def _state(self) -> tuple[dict[str, Any], ModelParts]:
        """The settings and parts from which :meth:`_restore` rebuilds this stage."""

    @classmethod
    @abstractmethod
    def _restore(cls, settings: dict[str, Any], parts: ModelParts) -> StoredModel:
        """The stage with the given :meth:`_state`."""

    def write(self) -> MLWriter:
        return _StoredModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StoredModelReader(cls)


class _StoredModelWriter(MLWriter):
    def __init__(self, model: StoredModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        settings, parts = self.model._state()
        schemas = {
            name: p.schema.jsonValue() if isinstance(p, DataFrame) else None
            for name, p in parts.items()
        }

        def save(name: str) -> None:
            writer = (
                parts[name].write.format("parquet")
                if schemas[name]
                else parts[name].write()
            )
            writer.save(f"{path}/{name}")

        run_concurrently(self.sparkSession, save, parts)
        # A pipeline finds the reader for a stage by the class that its metadata names.
        model_type = type(self.model)
        metadata = {
            "class": f"{model_type.__module__}.{model_type.__name__}",
            "settings": settings,
            "parts": schemas,
        }
        self.sparkSession.range(1, numPartitions=1).select(
            F.lit(json.dumps(metadata))
        ).write.text(f"{path}/metadata")


class _StoredModelReader(MLReader):
    def __init__(self, model_type: type[StoredModel]):
        super().__init__()
        self.model_type = model_type

    def load(self, path: str) -> StoredModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        schemas = metadata["parts"]

        def load(name: str) -> DataFrame | Model:
            if schemas[name] is None:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{name}", self.sparkSession
                )
            return self.sparkSession.read.schema(
                StructType.fromJson(schemas[name])
            ).parquet(f"{path}/{name}")

        parts = dict(zip(schemas, run_concurrently(self.sparkSession, load, schemas)))
        return self.model_type._restore(metadata["settings"], parts)
