"""Publishing keyed rows to a key-value store in batches.

:func:`publish_rows` runs on the executors: each partition sends its rows to
the store in batches of at most ``batch_size`` and flushes the remainder. A
failed batch raises, so the task - and after Spark's retries, the job - fails.
Writes are keyed upserts, so a retried task rewriting the same keys is safe.

Any client can be plugged in as a :class:`BatchStore`. :class:`FileKeyValueStore`
keeps the rows in a folder that Spark writes and reads, on any file system it
knows, which is what the jobs use when no external store is configured.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchWriter = Callable[[list[dict]], None]

log = logging.getLogger(__name__)

# The partition writer runs in executor Python workers; ship this module's
# code with it so the workers need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BatchStore:
    """A store that accepts batches of ``{key, value, ttl_seconds}`` rows.

    ``batch_writer(version)`` returns a picklable function that writes one
    batch from an executor; ``version`` orders writes between runs.
    """

    def batch_writer(self, version: int) -> BatchWriter:
        raise NotImplementedError


class FileKeyValueStore(BatchStore):
    """Keyed rows in a shared folder: ``<path>/v=<version>/run=<id>/``, a new
    folder for each write.

    Reading resolves each key to its row with the greatest version, so a
    written key replaces any earlier value and expiry. The time at which a row
    expires is stored with it, and expired keys are not returned.
    """

    _SCHEMA = "key string, value string, ttl_seconds long, expires_at timestamp, v long, run string"

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: DataFrame, version: int, now: dt.datetime | None = None) -> int:
        """Add ``rows``, written at ``now``; returns how many."""
        folder = f"{self.path}/v={version:020d}/run={uuid.uuid4().hex}"
        expiry = F.timestamp_seconds(F.unix_seconds(F.lit(now or _clock())) + F.col("ttl_seconds"))
        rows.select("key", "value", "ttl_seconds", expiry.alias("expires_at")).write.parquet(folder)
        return rows.sparkSession.read.parquet(folder).count()

    def read(self, spark: SparkSession, now: dt.datetime | None = None) -> DataFrame:
        """``(key, value, ttl_seconds)`` of every key that holds at ``now``;
        none if nothing was ever written."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
            return spark.createDataFrame([], "key string, value string, ttl_seconds long")
        rows = spark.read.schema(self._SCHEMA).parquet(self.path)
        latest = F.max_by(F.struct("value", "ttl_seconds", "expires_at"), F.struct("v", "run", "value", "ttl_seconds"))
        return (rows.groupBy("key").agg(latest.alias("row")).select("key", "row.*")
                .where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(now or _clock())))
                .select("key", "value", "ttl_seconds"))


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _batches(rows: Iterable, batch_size: int) -> Iterable[list[dict]]:
    batch: list[dict] = []
    for r in rows:
        batch.append({"key": r["key"], "value": r["value"], "ttl_seconds": r["ttl_seconds"]})
        if len(batch) >= batch_size:
            yield batch
            batch = []
    if batch:
        yield batch


def publish_rows(rows: DataFrame, store: BatchStore, batch_size: int = 50,
                 version: int | None = None, now: dt.datetime | None = None) -> int:
    """Write ``(key, value, ttl_seconds)`` rows to ``store``; reports and
    returns the number of rows written. An external store gets them in batches
    of at most ``batch_size`` per partition, a folder in files of normal size.
    ``now`` is the time from which the rows' seconds count."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    version = version if version is not None else time.time_ns()
    if isinstance(store, FileKeyValueStore):
        written = store.write(rows, version, now)
    else:
        written = _send(rows, store.batch_writer(version), batch_size)
    log.info("published %d rows", written)
    return written


def _send(rows: DataFrame, write: BatchWriter, batch_size: int) -> int:
    # Updated inside an action, so each successful task counts once.
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def run(partition):
        for batch in _batches(partition, batch_size):
            write(batch)
            counter.add(len(batch))

    rows.foreachPartition(run)
    return counter.value
