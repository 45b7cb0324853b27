"""Batched writes to an external collection with connection retries.

``write_in_batches`` sends independent batches side by side.  ``deliver`` sends
the batches of a sync run one after another and stops for good at the first one
that the collection doesn't acknowledge.

Rows are numbered within their kind and cut into batches of at most
``size``; each batch is sent by the task that holds it, so no batch passes
through the driver.  A retried task sends its batches again, so the sink
must be idempotent (upserts and deletes keyed by slug are).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.operators.ordering import positions
from tvpulse.session import materialize

ATTEMPTS = 5
RETRY_WAIT_SECONDS = 3.0
BATCHES_PER_TASK = 500
OK, REFUSED, LOST = "ok", "refused", "lost"

Sink = Callable[[str, list[dict]], None]


def assign_batches(df: DataFrame, size: int = 200, group_by: list[str] | None = None,
                   order_by: str = "slug") -> DataFrame:
    """Add ``batch`` (1-based): consecutive runs of at most ``size`` rows per group."""
    numbered = positions(df, [F.col(order_by)], group_by=group_by, name="_pos")
    return numbered.withColumn("batch", (F.floor((F.col("_pos") - 1) / size) + 1).cast("int")) \
        .drop("_pos")


def send_with_retry(send: Callable[[str, list[dict]], None], kind: str, rows: list[dict],
                    attempts: int = ATTEMPTS, wait: float = RETRY_WAIT_SECONDS) -> None:
    for attempt in range(1, attempts + 1):
        try:
            send(kind, rows)
            return
        except ConnectionError:
            if attempt == attempts:
                raise
            time.sleep(wait)


def write_in_batches(df: DataFrame, kind: str, send: Callable[[str, list[dict]], None],
                     size: int = 200, attempts: int = ATTEMPTS,
                     wait: float = RETRY_WAIT_SECONDS) -> None:
    """Send every row of ``df`` exactly once, in batches of at most ``size``."""
    batched = assign_batches(df, size)
    parts = batched.repartition("batch").sortWithinPartitions("batch", "slug")

    def run(rows):
        current, buf = None, []
        for r in rows:
            d = r.asDict()
            b = d.pop("batch")
            if current is not None and b != current:
                send_with_retry(send, kind, buf, attempts, wait)
                buf = []
            current = b
            buf.append(d)
        if buf:
            send_with_retry(send, kind, buf, attempts, wait)

    parts.foreachPartition(run)


class Batch(list):
    """Rows sent together, with the batch's number within its kind and the number of the attempt."""

    def __init__(self, rows: list[dict], number: int, attempt: int):
        super().__init__(rows)
        self.number = number
        self.attempt = attempt


def attempt_batch(send: Sink, kind: str, number: int, rows: list[dict], attempts: int, wait: float) -> list[str]:
    """Send a batch until it is acknowledged; the outcome of every attempt.

    A refused connection means that nothing arrived.  After any other connection
    error or timeout the batch may have arrived, although its answer was lost.
    """
    outcomes = []
    while len(outcomes) < attempts and OK not in outcomes:
        if outcomes:
            time.sleep(wait)
        try:
            send(kind, Batch(rows, number, len(outcomes) + 1))
            outcomes.append(OK)
        except ConnectionRefusedError:
            outcomes.append(REFUSED)
        except (ConnectionError, TimeoutError):
            outcomes.append(LOST)
    return outcomes


def deliver(writes: DataFrame, kind: str, send: Sink, order_by: str, size: int = 200,
            attempts: int = ATTEMPTS, wait: float = RETRY_WAIT_SECONDS) -> tuple[DataFrame, bool]:
    """Send ``writes`` in the order of ``order_by``, batch by batch, until one fails for good.

    Returns a table of all rows that were sent (``kind``, ``slug``, ``batch`` and the
    batch's ``outcomes``), and whether every batch was acknowledged.  As later
    batches must not be sent after a failure, tasks take turns; rows go from
    executors to the sink and never through the driver.  A task that is retried
    sends its batches again, so the sink must be idempotent.
    """
    batched = materialize(assign_batches(writes, size, order_by=order_by)
                          .withColumn("_turn", F.floor((F.col("batch") - 1) / BATCHES_PER_TASK)), "outbox")

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for frame in frames for row in frame.to_pylist())
        for number, group in groupby(rows, key=lambda row: row.pop("batch")):
            waiting = list(group)
            outcomes = attempt_batch(send, kind, number, waiting, attempts, wait)
            n = len(waiting)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * n), pa.array([r["slug"] for r in waiting]), pa.array([number] * n, pa.int32()),
                 pa.array([outcomes] * n)], ["kind", "slug", "batch", "outcomes"])
            if outcomes[-1] != OK:
                return

    log, complete = None, True
    turns = (batched.agg(F.max("_turn")).first()[0] or 0) + 1
    for turn in range(turns):
        rows = batched.where(F.col("_turn") == turn).drop("_turn").coalesce(1).sortWithinPartitions("batch", order_by)
        sent = materialize(rows.mapInArrow(run, "kind string, slug string, batch int, outcomes array<string>"), "delivered")
        log = sent if log is None else log.unionByName(sent)
        complete = sent.where(F.element_at("outcomes", -1) != OK).isEmpty()
        if not complete:
            break
    return log, complete


def arrived(log: DataFrame) -> DataFrame:
    """Rows of a delivery log that the collection has, or may have, received."""
    return log.where(F.arrays_overlap("outcomes", F.array(F.lit(OK), F.lit(LOST))))
