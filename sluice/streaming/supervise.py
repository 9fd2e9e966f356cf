"""Keep an ingest job running through passing storage faults, and read its counters meanwhile."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COMPLETED, STOPPED = "completed", "stopped"

# Errors that may pass by themselves, and kinds of them that don't, by class name.
TRANSIENT = {
    "ConnectionError",
    "TimeoutError",
    "java.io.IOException",
    "java.net.ConnectException",
    "java.net.SocketException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
    "java.util.concurrent.TimeoutException",
}
PERMANENT = {
    "java.io.FileNotFoundException",
    "java.nio.file.AccessDeniedException",
    "org.apache.hadoop.security.AccessControlException",
    "org.apache.spark.sql.AnalysisException",
}


def _java_classes(error) -> Iterator[str]:
    """The class names of a Java error, its causes, and their superclasses."""
    while error is not None:
        kind = error.getClass()
        while kind is not None:
            yield kind.getName()
            kind = kind.getSuperclass()
        error = error.getCause()


def class_names(error: BaseException | None) -> Iterator[str]:
    """The class names of an error and of all that led to it, in Python and in the JVM."""
    while error is not None:
        yield from (kind.__name__ for kind in type(error).__mro__)
        yield from _java_classes(getattr(error, "java_exception", None) or getattr(error, "_origin", None))
        error = error.__cause__ or error.__context__


def is_transient(error: BaseException) -> bool:
    """Whether trying again may help; unknown errors count as permanent."""
    names = set(class_names(error))
    return bool(names & TRANSIENT) and not names & PERMANENT


@dataclass
class IngestMonitor:
    """Counts of a running job's complete batches, and the error that stopped its last one.

    Counts are kept by batch, so a batch that is repeated counts once.
    """

    batches: dict[int, dict[str, int]] = field(default_factory=dict)
    error: BaseException | None = None

    def complete(self, batch_id: int, checked: DataFrame) -> None:
        """Count the messages of a checked batch whose outputs are all written."""
        loaded = F.col("row").isNotNull()
        counts = checked.agg(F.count_if(loaded).alias("loaded"), F.count_if(~loaded).alias("failed")).first()
        self.batches[batch_id] = counts.asDict()

    @property
    def loaded(self) -> int:
        return sum(b["loaded"] for b in self.batches.values())

    @property
    def failed(self) -> int:
        return sum(b["failed"] for b in self.batches.values())

    @property
    def read(self) -> int:
        return self.loaded + self.failed


@dataclass
class SupervisedRun:
    status: str
    retries: int
    error: BaseException | None


def supervise(
    start: Callable[[], StreamingQuery], monitor: IngestMonitor, most_retries: int = 5, pause: float = 1.0
) -> SupervisedRun:
    """Run a job to its end, starting it again from its checkpoint after each transient error.

    ``start`` starts the job with ``monitor``.  A permanent error, or the one after ``most_retries`` in a row
    without a complete batch between them, stops it.  The pause doubles with each retry in a row.
    """
    retries = in_a_row = 0
    while True:
        monitor.error, complete = None, len(monitor.batches)
        try:
            start().awaitTermination()
            return SupervisedRun(COMPLETED, retries, None)
        except StreamingQueryException as stopped:
            error = monitor.error or stopped
        in_a_row = 0 if len(monitor.batches) > complete else in_a_row
        if not is_transient(error) or in_a_row >= most_retries:
            return SupervisedRun(STOPPED, retries, error)
        time.sleep(pause * 2**in_a_row)
        retries, in_a_row = retries + 1, in_a_row + 1
