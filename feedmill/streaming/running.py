"""Run configuration and lifecycle management for streaming jobs."""

import enum
import math
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.evaluation import materialize
from feedmill.session import default_settings, is_single_machine
from feedmill.sources.scratch import scratch_scope
from feedmill.sources.storage import Location

# Writes one micro-batch. The second argument is its load id, which is stable across replays.
BatchWriter = Callable[[DataFrame, str], None]

_POLL_SECONDS = 5

# Target bytes per output task, and so per file. Avoids writing one file per state partition.
_BYTES_PER_TASK = 8 * 2**20

# Stored input is read in batches of this many files, so a failure reprocesses at most one batch.
_STORED_FILES_PER_BATCH = 5_000

# A query copies the session config on start, so only one may override the config at a time.
_start_lock = threading.Lock()

_STATE_DEFAULTS = {
    # State is stored off-heap and may exceed memory; each batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a high-volume source shuffles sessions instead of rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SINGLE_MACHINE_DEFAULTS = {
    # On a local disk the default manager forks several processes for each checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class Until(enum.StrEnum):
    """The condition under which a streaming job terminates."""

    STOPPED = "stopped"
    """Process new input continuously until the job is stopped."""

    CAUGHT_UP = "caught-up"
    """Process the available input. Open windows stay in the checkpoint for the next run."""

    END_OF_INPUT = "end-of-input"
    """Process the available input and close every window, because no more input will arrive."""


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: shared directory for the job's offsets and state. Reuse it to resume.
        until: the stop condition.
        batch_limit: the maximum number of files, or Kafka records, per micro-batch.
        trigger_seconds: the trigger interval when running continuously.
        disorder_seconds: the allowed lateness, or how much longer windows stay open for rows that
            the source delivers out of arrival order. Rows later than that still update the written
            results. None keeps all windows open until the end of input.
    """

    checkpoint: str
    until: Until = Until.STOPPED
    batch_limit: int | None = None
    trigger_seconds: int = 10
    disorder_seconds: int | None = 60

    @classmethod
    def over_stored_input(cls, checkpoint: str) -> "StreamRun":
        """Configure a one-off run over input that is complete and may be stored in any order."""
        return cls(checkpoint, Until.END_OF_INPUT, _STORED_FILES_PER_BATCH)

    def for_part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one of several jobs."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


class StreamJob:
    """A streaming job that starts on creation and passes each micro-batch of `rows` to `write_fn`.

    If `updates` is set, `rows` is an aggregation run in update mode, so a batch contains the groups
    that changed. `write_fn` is then skipped for empty batches and may read a batch more than once.
    """

    def __init__(
        self,
        rows: DataFrame,
        write_fn: BatchWriter,
        run: StreamRun,
        updates: bool = False,
    ):
        self._rows = rows
        self._write = write_fn
        self._run = run
        self._updates = updates
        self._is_stopped = False
        self._identity = _identity(Location(rows.sparkSession, run.checkpoint))
        self.query = self._start()

    def wait(self, timeout_seconds: int | None = None) -> bool:
        """Wait for the job to terminate and return whether it has. Raises if the job failed."""
        while True:
            terminated = self.query.awaitTermination(timeout_seconds or _POLL_SECONDS)
            if terminated or timeout_seconds is not None:
                return terminated

    def stop(self) -> None:
        """Stop the query immediately, leaving open windows in the checkpoint."""
        self._is_stopped = True
        self.query.stop()

    def _start(self) -> StreamingQuery:
        spark = self._rows.sparkSession
        writer = (
            self._rows.writeStream.foreachBatch(self._write_batch)
            .outputMode("update" if self._updates else "append")
            .option("checkpointLocation", f"{self._run.checkpoint}/query")
        )
        if self._run.until == Until.STOPPED:
            writer = writer.trigger(
                processingTime=f"{self._run.trigger_seconds} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        defaults = dict(_STATE_DEFAULTS)
        if is_single_machine(spark):
            defaults |= _SINGLE_MACHINE_DEFAULTS
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _start_lock, default_settings(spark, defaults):
            return writer.start()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = self._load_name(batch_id)
        with scratch_scope():
            if not self._updates:
                self._write(batch_df, load_id)
                return
            # Materializing runs the stateful operator exactly once, whatever the writer does, and
            # moves the rows to the caller's session, where adaptive execution is not disabled.
            materialized = materialize(batch_df, self._rows.sparkSession)
            if materialized.row_count:
                num_partitions = math.ceil(materialized.byte_count / _BYTES_PER_TASK)
                self._write(materialized.rows.coalesce(num_partitions), load_id)

    def _load_name(self, sequence_number: int) -> str:
        return f"{self._identity}-{sequence_number:010d}"


def _identity(checkpoint: Location) -> str:
    """Get or create the checkpoint's persistent id, to distinguish jobs that share an output."""
    if not checkpoint.find("identity=*"):
        (checkpoint / f"identity={uuid.uuid4().hex}").make_folder()
    return checkpoint.find("identity=*")[0].removeprefix("identity=")
