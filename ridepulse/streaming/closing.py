"""Windows that set late messages aside instead of dropping them.

A streaming aggregate leaves out records for windows that have closed, without a
trace.  `settle_messages` instead keeps each window's messages in state until
the watermark passes the window's end, and marks those that come later.
"""

from __future__ import annotations

import contextlib
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ridepulse.operators import windows as W

#: Parts that a window's messages are dealt to, so that no task holds a whole window.
PARTS = 16

_MESSAGE = "ride_status string, ride_id string, published long, passenger_count long, late boolean"
_SETTLED = f"closes long, message_id long, {_MESSAGE}"
_Settled = Row(*[field.split()[0] for field in _SETTLED.split(", ")])


#: The setting for where queries keep state, and its only value that can hold the maps of `Settling`.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start a query on `settle_messages` within this: it takes the store it needs, whatever the session's is.

    A query copies the session's settings when it starts, so the session gets its own back.
    """
    previous = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, previous)


class Settling(StatefulProcessor):
    """The messages of one part of one window.

    Those in time are passed on together when the window closes, late ones at
    once.  Ids are kept for ``remember_ms`` longer, to recognise repeated copies.
    """

    def __init__(self, remember_ms: int):
        self.remember_ms = remember_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.messages = handle.getMapState("messages", "message_id long", _MESSAGE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        closes = key[0]
        late = closes <= timerValues.getCurrentWatermarkInMs()
        self.handle.registerTimer(closes + self.remember_ms if late else closes)
        for row in rows:
            if not self.messages.containsKey((row.message_id,)):
                message = (row.ride_status, row.ride_id, row.published, row.passenger_count, late)
                self.messages.updateValue((row.message_id,), message)
                if late:
                    yield _Settled(closes, row.message_id, *message)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        closes = key[0]
        if expiredTimerInfo.getExpiryTimeInMs() > closes:
            self.messages.clear()
            return
        for (message_id,), message in self.messages.iterator():
            if not message[-1]:
                yield _Settled(closes, message_id, *message)
        self.handle.registerTimer(closes + self.remember_ms)

    def close(self) -> None:
        pass


# Ship this module's code with the query, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def settle_messages(kept: DataFrame, window_seconds: int, remember_seconds: float) -> DataFrame:
    """Each kept message once, with its ``window`` and whether it is ``late``.

    ``kept`` is a stream with a watermark on ``publish_time``.  A message is late
    if the watermark had passed its window's end when its micro-batch began.  All
    others of a window come out in the micro-batch that closes it.
    """
    # Times as numbers: Spark would drop late rows by a column that carries the watermark.
    timed = W.with_window(kept, window_seconds).select(
        F.unix_millis("window.end").alias("closes"), F.pmod(F.xxhash64("message_id"), F.lit(PARTS)).alias("part"),
        "message_id", "ride_status", "ride_id", F.unix_micros("publish_time").alias("published"), "passenger_count")
    settled = timed.groupBy("closes", "part").transformWithState(
        Settling(int(remember_seconds * 1000)), _SETTLED, outputMode="Append", timeMode="EventTime")
    window = F.struct(F.timestamp_millis(F.col("closes") - window_seconds * 1000).alias("start"), F.timestamp_millis("closes").alias("end"))
    return settled.select(window.alias(W.WINDOW), "ride_status", "ride_id", "message_id", F.timestamp_micros("published").alias("publish_time"),
                          "passenger_count", "late")
