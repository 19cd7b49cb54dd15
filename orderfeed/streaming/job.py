"""Lifecycle management for ``foreachBatch`` streaming queries: startup, time limits, shutdown."""

import json
import logging
import math
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderfeed.paths import SharedPath
from orderfeed.session import in_background
from orderfeed.tables.commit_log import Batch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatchJob:
    """Passes each micro-batch of ``rows`` to ``handle``. An exception there fails the job.

    After a crash Spark replays the last batch with the same ``Batch``, so ``handle`` gets
    exactly-once semantics if it passes that to the tables it writes. Without
    ``trigger_seconds``, each batch starts as soon as possible.

    ``housekeeping`` starts in the background after each batch, unless it is still running.
    """

    rows: DataFrame
    checkpoint: str
    handle: Callable[[DataFrame, Batch], object]
    trigger_seconds: float | None = None
    output_mode: str = "append"
    housekeeping: Callable[[], object] = lambda: None

    def catch_up(self) -> None:
        """Process all currently available data, then stop."""
        if self.trigger_seconds is None:
            with self._started(availableNow=True) as query:
                query.awaitTermination()
        else:
            with self.running() as query:
                query.processAllAvailable()

    def run(self, seconds: float | None = None) -> None:
        """Run until ``seconds`` have passed, if given, or a shutdown signal is received."""
        deadline = time.monotonic() + (math.inf if seconds is None else seconds)
        with _trap_shutdown_signals() as shutdown_event, self.running() as query:
            while query.isActive and time.monotonic() < deadline:
                if shutdown_event.wait(0.2):
                    log.info(
                        "Shutting down; an unfinished batch will be redone on the next start"
                    )
                    return
            if error := query.exception():
                raise error

    def running(self) -> AbstractContextManager[StreamingQuery]:
        """Run the job in the background for the duration of a ``with`` block."""
        interval_ms = round((self.trigger_seconds or 0) * 1000)
        return self._started(processingTime=f"{interval_ms} milliseconds")

    @contextmanager
    def _started(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        with in_background(self.housekeeping) as start_housekeeping:

            def process_batch(batch_df: DataFrame, batch_id: int) -> None:
                # Batch ids restart at 0 with a new checkpoint, so use its query id as the writer.
                metadata = (
                    SharedPath(self.rows.sparkSession, self.checkpoint) / "metadata"
                )
                self.handle(
                    batch_df, Batch(json.loads(metadata.read_text())["id"], batch_id)
                )
                start_housekeeping()

            writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
                process_batch
            )
            query = writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
            try:
                yield query
            finally:
                query.stop()


@contextmanager
def _trap_shutdown_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGTERM or SIGINT. Only the main thread can handle signals."""
    shutdown_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGTERM, signal.SIGINT) if is_main_thread else ()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: shutdown_event.set()) for sig in signals
    }
    try:
        yield shutdown_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
