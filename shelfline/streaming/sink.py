"""Exactly-once table updates from a Structured Streaming `foreachBatch`.

Each micro-batch writes the next complete version of a `KeyedTable`, and
the version number follows from the micro-batch id.  When a query restarts
from its checkpoint and replays a micro-batch whose write had already
committed, the version is there and the batch is skipped; when the write
had failed half-way, its folder has no commit marker and is written again.
The table therefore changes once per micro-batch, however often it is
replayed, and the checkpoint keeps source offsets and streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.operators.merge import KeyedTable


def apply_once(table: KeyedTable, batch_id: int, update: Callable[[DataFrame], DataFrame],
               step: int = 1) -> bool:
    """Write `update(current table)` as the micro-batch's own version unless it is
    already committed.  Returns whether the batch was applied now.

    Versions of micro-batches are `step` apart; those between are free for
    changes made while no stream runs."""
    version = (batch_id + 1) * step
    if table.has_version(version):
        return False
    table.write_as(update(table.read()), version)
    return True


@contextmanager
def partitions_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside deal their state out to two partitions a core, or to fewer if the session says so.

    Every task of a stateful stream reports on all partitions of the state, so
    what the driver receives grows with their square. A stream copies the
    session's settings when it starts; queries on its tables keep the session's.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_available(stream_writer, checkpoint: str, name: str | None = None,
                  settings: AbstractContextManager = nullcontext()) -> StreamingQuery:
    """Start a writer with `checkpoint`, process every file that has landed
    and wait until it stops (the availableNow trigger); raises what the
    query raised.  `settings` are in force while the query starts."""
    writer = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    with settings:
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query

