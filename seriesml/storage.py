"""Manage tables and folders on the cluster's shared file system."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seriesml.concurrency import run_concurrently

_RUN_ID = uuid.uuid4().hex
_SCRATCH_SCOPE = "seriesml.scratchScope"
# Spark's readers skip folders whose name starts with an underscore.
REPLACED_SUFFIX = "_replaced"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _create_temp_folder(spark, f"{tempfile.gettempdir()}/seriesml-{_RUN_ID}")
    return root.rstrip("/")


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that is deleted on application exit, unless it already exists."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return folder


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root for persistent output."""
    return f"{get_shared_root(spark)}/seriesml/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch folder under the shared root. The folder is deleted on exit."""
    folder = _create_temp_folder(
        spark, f"{get_shared_root(spark)}/seriesml/scratch-{_RUN_ID}"
    )
    return f"{spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE) or folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Long-running jobs need this cleanup."""
    sc = spark.sparkContext
    folder = new_scratch_path(spark)
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE)
    sc.setLocalProperty(_SCRATCH_SCOPE, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE, outer_scope)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for tasks that write files directly, and return its URI. Raise if it is not empty."""
    fs, folder = _resolve_hadoop_path(spark, path)
    fs.mkdirs(folder)
    if fs.listStatusIterator(folder).hasNext():
        raise FileExistsError(f"{path} is not empty")
    return fs.makeQualified(folder).toUri().toASCIIString()


def rename(spark: SparkSession, old_path: str, new_path: str) -> None:
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, old_path
    ), _resolve_hadoop_path(spark, new_path)
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {old_path} to {new_path}")


def find_first_file(spark: SparkSession, path: str) -> str:
    """Return the name of the first data file found at ``path``, which may be a file, folder or glob pattern."""
    fs, pattern = _resolve_hadoop_path(spark, path)
    for match in fs.globStatus(pattern) or ():
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    raise ValueError(f"There is no data file at {path}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it does not exist yet.

    Existing output stays readable until the block completes, so a failed rerun loses no data. It is then moved to the
    sibling ``REPLACED_SUFFIX`` folder. Nothing is deleted; the owner is responsible for expiring old output.
    """
    if not exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    attempt_folder = posixpath.join(parent, REPLACED_SUFFIX, uuid.uuid4().hex)
    staging_path = f"{attempt_folder}/pending-{name}"
    yield staging_path
    rename(spark, path, f"{attempt_folder}/{name}")
    rename(spark, staging_path, path)
    spark.catalog.refreshByPath(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, :func:`replacing` any existing table, and read it back."""
    with replacing(df.sparkSession, path) as target:
        df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``folder/<name>``, and read them back."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark,
                lambda name: write_table(tables[name](), f"{folder}/{name}"),
                tables,
            ),
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table for reuse. Unlike a cache, it survives executor loss and prunes columns."""
    return write_table(df, new_scratch_path(df.sparkSession))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the actions inside the block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class Versions:
    """Numbered, immutable versions of a table or model in one folder.

    A version becomes visible only when it is published, so readers never see a partial write.
    """

    _MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version}"

    def latest(self) -> int | None:
        """Return the highest published version, or ``None`` if there is none."""
        return next(
            filter(self.is_published, sorted(self._begun(), reverse=True)), None
        )

    def latest_path(self) -> str:
        version = self.latest()
        if version is None:
            raise ValueError(f"Nothing is stored in {self.folder}")
        return self.path(version)

    def published(self) -> list[int]:
        return sorted(filter(self.is_published, self._begun()))

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the path for a new version, and publish it if the block succeeds."""
        version = self.following()
        yield self.path(version)
        self.publish(version)

    def following(self) -> int:
        """Reserve and return the next version number, skipping any already claimed by other writers."""
        version = max(self._begun(), default=0) + 1
        while not self._claim(version):
            version += 1
        return version

    def _claim(self, version: int) -> bool:
        fs, claim_path = _resolve_hadoop_path(
            self.spark, f"{self.folder}/_claims/{version}"
        )
        return fs.createNewFile(claim_path)

    def is_published(self, version: int) -> bool:
        return exists(self.spark, f"{self.path(version)}/{self._MARKER}")

    def publish(self, version: int) -> None:
        fs, marker_path = _resolve_hadoop_path(
            self.spark, f"{self.path(version)}/{self._MARKER}"
        )
        fs.create(marker_path).close()

    def _begun(self) -> list[int]:
        fs, folder = _resolve_hadoop_path(self.spark, self.folder)
        names = (
            [status.getPath().getName() for status in fs.listStatus(folder)]
            if fs.exists(folder)
            else []
        )
        return [int(name[1:]) for name in names if re.fullmatch(r"v-?\d+", name)]


class VersionedTable(Versions):
    """A Parquet table that is replaced atomically."""

    def read(self, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(
            self.latest_path() if version is None else self.path(version)
        )

    def write(self, df: DataFrame, version: int) -> None:
        write_table(df, self.path(version))
        self.publish(version)
