"""Read the stored input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadgate.schemas import TABLE_SCHEMAS

# Maps job parameter names to table names.
INPUT_TABLES = {
    "samples": "request_samples",
    "runs": "test_runs",
    "summaries": "run_summaries",
    "objects": "store_objects",
    "log_files": "log_files",
    "log_lines": "log_lines",
    "summary_files": "summary_files",
    "documents": "statistics_docs",
    "listings": "artifact_listings",
    "archives": "report_archives",
    "polls": "runner_polls",
}


@dataclass(frozen=True)
class Tables:
    """The tables in `data_dir`, each a Parquet file or directory named `<table>.parquet`.

    Each table is also exposed as an attribute under its short name, such as `samples`. Schemas are
    explicit, so opening a table does not trigger a schema inference job.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_TABLES:
            raise AttributeError(name)
        return self.read(INPUT_TABLES[name])
