"""Handing rows to Python functions in batches of limited size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Spark's own limit of 64 MB is held several times over, by the executor and by each of its Python workers.
BATCH_BYTES = "8m"


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with batches of BATCH_BYTES, however long the texts or arrays of a row are.

    Spark reads the limit when the rows are computed, so it stays set in the session.
    A limit that the session already has is kept.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_SIZE, conf.get(BATCH_SIZE, BATCH_BYTES))
    return df.mapInArrow(function, schema)
