"""Parquet directory tables written by the ride job.

A table is a directory of Parquet files.  It must exist before the job
appends to it (the job never creates its targets), and rows are matched to
the table's columns by name.

`append_once` gives each micro-batch a folder of its own inside the table, so a
batch replayed after a crash takes the place of its earlier attempt.
`read_rows` reads a table with all its folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_COUNTS_SCHEMA = T.StructType([
    T.StructField("ride_status", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])
PASSENGER_COUNTS_SCHEMA = T.StructType([
    T.StructField("sum_passengers", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])
FILTERED_RECORDS_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ride_status", T.StringType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("processed", T.TimestampType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("subscription", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("reason", T.StringType()),
    T.StructField("missing_field", T.StringType()),
])
DUPLICATE_LOG_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ride_status", T.StringType()),
    T.StructField("raw", T.LongType()),
    T.StructField("distinct", T.LongType()),
    T.StructField("dropped", T.LongType()),
])

LATE_RECORDS_SCHEMA = ("message_id long, publish_time timestamp, ride_id string, ride_status string, passenger_count long, "
                       "window_start timestamp, window_end timestamp")
RIDE_GROUPS_SCHEMA = ("window_start timestamp, window_end timestamp, ride_status string, ride_id string, message_id long, "
                      "publish_time timestamp, passenger_count long, copies long")


class TableMissing(FileNotFoundError):
    """The target table does not exist; the job does not create targets."""


def create_table(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """Create an empty table (the one-time setup step before a job appends); fails if there is one."""
    spark.createDataFrame([], schema).write.parquet(path)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table, whoever appended them; raises `TableMissing` when it is absent."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise TableMissing(f"target table {path} does not exist") from error


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of an existing table; raises `TableMissing` when it is absent."""
    return read_rows(spark, path).schema


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the table's columns by name, in its order and types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_once(df: DataFrame, path: str, sink_id: str, batch_id: int, schema: T.StructType | None = None) -> None:
    """Append ``df`` to the table at ``path``, once per ``(sink_id, batch_id)``.

    The batch has its own folder, which Spark overwrites when the batch is
    repeated.  ``sink_id`` must belong to one run of one job, as the ids made up
    for a checkpoint do; then the folder can only hold that run's earlier attempt.
    ``schema`` is the table's schema when the caller has read it already.
    """
    schema = schema or table_schema(df.sparkSession, path)
    conform(df, schema).write.mode("overwrite").parquet(f"{path}/{sink_id}-{batch_id}")


def append(df: DataFrame, path: str) -> None:
    """Plain batch append to an existing table, columns matched by name."""
    schema = table_schema(df.sparkSession, path)
    conform(df, schema).write.mode("append").parquet(path)
