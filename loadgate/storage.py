"""Shared storage utilities for scratch directories, checkpoints and small control files."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._fs.getContentSummary(self._path).getFileCount()

    def with_parents(self) -> list["Location"]:
        """Return this location and all of its ancestor directories."""
        parent = self._path.getParent()
        return [
            self,
            *(
                Location(self._spark, parent.toString()).with_parents()
                if parent
                else []
            ),
        ]

    def contains(self, other: "Location") -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last child by name that matches a glob pattern, or None."""
        matches = self._fs.globStatus((self / pattern)._path)
        if not matches:
            return None
        return Location(self._spark, matches[len(matches) - 1].getPath().toString())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")

    def new_scratch_folder(self) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"loadgate-{uuid.uuid4().hex}"
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return folder


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only local mode may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadgate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage for this application's temporary output."""
    return Location(spark, shared_folder(spark)).new_scratch_folder().uri


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, which allows column pruning and gives a known size.

    With `checkpoint_to_storage`, the result inherits its plan's size estimate, which grows without
    bound in iterative joins.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_output_outside_inputs(
    spark: SparkSession, output_root: str, *input_dirs: str
) -> None:
    """Raise if the output is inside an input directory, where the next run would ingest it."""
    output = Location(spark, output_root)
    for input_dir in input_dirs:
        if Location(spark, input_dir).contains(output):
            raise ValueError(f"output {output_root} lies inside input {input_dir}")
