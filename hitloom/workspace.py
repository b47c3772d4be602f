"""Directory utilities and scratch space on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitloom.session import session_options

_SCRATCH_DIR_KEY = "spark.hitloom.scratch.dir"


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, entry: str = "") -> bool:
        """Return whether the directory, or the given entry in it, exists."""
        return self._files.exists(self._entry(entry))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def first_name_with(self, substring: str) -> str | None:
        """Return any entry name containing ``substring``, or None. Listing pages are fetched lazily."""
        entries = (
            self._files.listStatusIterator(self._location) if self.exists() else None
        )
        while entries and entries.hasNext():
            if substring in (name := entries.next().getPath().getName()):
                return name
        return None

    def size_of(self, entry: str) -> tuple[int, int]:
        """Return the number of files under an entry and their total size in bytes."""
        summary = self._files.getContentSummary(self._entry(entry))
        return summary.getFileCount(), summary.getLength()

    def create(self, entry: str = "") -> None:
        """Create the directory, or the given subdirectory, including any missing parents."""
        if not self._files.mkdirs(self._entry(entry)):
            raise OSError(f"could not create {self.path}/{entry}")

    def rename(self, entry: str, new_entry: str) -> None:
        """Rename or move an entry within the directory."""
        if not self._files.rename(self._entry(entry), self._entry(new_entry)):
            raise OSError(f"could not rename {entry} to {new_entry} in {self.path}")

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SCRATCH_DIR_KEY, None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root := configured_dir or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitloom-"))
    return sc.getCheckpointDir()


def _get_scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/hitloom-{label}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, for a table that a lazy result will read."""
    return f"{_get_scratch_prefix(spark, label)}-{uuid.uuid4().hex}"


@contextmanager
def new_folder(
    spark: SparkSession, prefix: str, *, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a directory at ``prefix`` plus a random suffix, yield its path and delete it on exit."""
    folder = Folder(spark, f"{prefix}-{uuid.uuid4().hex}")
    folder.create()
    skip_cleanup = keep_on_error
    try:
        yield folder.path
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            folder._files.delete(folder._location, True)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """The path of a new folder under ``spark.checkpoint.dir`` that is removed when the block ends."""
    return new_folder(spark, _get_scratch_prefix(spark, label))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's intermediate tables to a temporary directory that is deleted on exit."""
    with temporary_folder(spark, "scratch") as scratch_dir, session_options(
        spark, {_SCRATCH_DIR_KEY: scratch_dir}
    ):
        yield


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet table on shared storage and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the planner its
    actual size, so a join broadcasts it only if it is below the session's broadcast threshold.
    """
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
