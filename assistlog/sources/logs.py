"""Reading raw logs and the label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from assistlog.schema import LOG_SCHEMA, REPLIES_SCHEMA, TOPICS_SCHEMA


def with_declared_types(declared: T.StructType, found: T.StructType) -> T.StructType:
    """``declared`` fields with their declared types, then any other field of ``found``."""
    names = {f.name for f in declared.fields}
    return T.StructType(declared.fields + [f for f in found.fields if f.name not in names])


_FILE_SCHEMAS: dict[tuple, T.StructType] = {}


def parquet_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the Parquet data at ``path``.  For a single file the result is kept for
    as long as the file's length and modification time stay the same, so repeated reports
    over one file do not read its footer again."""
    from assistlog.sources.files import FileStore

    version = FileStore(spark, path).file_version(path)
    key = (path, version)
    if version is not None and key in _FILE_SCHEMAS:
        return _FILE_SCHEMAS[key]
    schema = spark.read.parquet(path).schema
    if version is not None:
        _FILE_SCHEMAS[key] = schema
    return schema


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """JSON objects with a repeated key keep its last value; by default Spark fails to parse them,
    and such a payload would read as NULL."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_logs(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: T.StructType = LOG_SCHEMA,
) -> DataFrame:
    """Scan raw log entries with a declared envelope schema; JSON columns stay strings.

    For Parquet the declared columns keep their types and any further column of the files
    passes through unchanged.  JSON lines are read with the declared schema only, so no
    inference pass scans the data.
    """
    keep_last_of_repeated_keys(spark)
    if format == "parquet":
        found = parquet_schema(spark, path)
        return spark.read.schema(with_declared_types(schema, found)).parquet(path)
    return spark.read.schema(schema).format(format).load(path)


class LogTables:
    """A folder holding the tables of one deployment, one Parquet dataset per table.

    ``assistant_logs`` is the raw log feed, ``log_archive`` the archive as earlier runs left
    it, ``content_topics`` the stored labels and ``model_replies`` recorded model output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        keep_last_of_repeated_keys(spark)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def raw_logs(self) -> DataFrame:
        return read_logs(self.spark, self.path("assistant_logs"))

    def log_archive(self) -> DataFrame:
        return read_logs(self.spark, self.path("log_archive"))

    def content_topics(self) -> DataFrame:
        found = parquet_schema(self.spark, self.path("content_topics"))
        return self.spark.read.schema(with_declared_types(TOPICS_SCHEMA, found)).parquet(
            self.path("content_topics")
        )

    def model_replies(self) -> DataFrame:
        return self.spark.read.schema(REPLIES_SCHEMA).parquet(self.path("model_replies"))
