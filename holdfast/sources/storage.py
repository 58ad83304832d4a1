"""Utilities for folders and small files on any file system that Spark is configured to use."""

import json
import tempfile
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(folder: str, name: str) -> str:
    """Join a folder and a single entry name, rejecting path traversal."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not the name of a folder entry")
    return f"{str(folder).rstrip('/')}/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that code outside Spark resolves the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def generate_staging_name() -> str:
    """Generate a unique name for in-progress output, hidden from listings and Spark's readers."""
    return f"_unfinished-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path inside the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else join_path(get_shared_folder(spark), f"holdfast-{uuid.uuid4().hex}")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss.

    This preserves partitioning and suits small results; large ones are better written as a table.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Journal:
    """A single-writer, append-only log of JSON records, stored as one file per record.

    Appends are atomic, so a crash never loses or corrupts a committed record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Record numbers are contiguous, so exponential search finds the end of a long journal in a few probes.
        bound = 1
        while exists(spark, self._path(bound - 1)):
            bound *= 2
        self._length = bisect_left(
            range(bound),
            True,
            bound // 2,
            key=lambda i: not exists(spark, self._path(i)),
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> dict:
        fs, hadoop_path = _resolve_hadoop_path(
            self.spark, self._path(range(self._length)[position])
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        staging_path = join_path(self.folder, generate_staging_name())
        fs, hadoop_path = _resolve_hadoop_path(self.spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(record, default=str).encode() + b"\n")
        finally:
            stream.close()
        rename(self.spark, staging_path, self._path(self._length))
        self._length += 1

    def _path(self, position: int) -> str:
        return join_path(self.folder, f"{position:08d}.json")
