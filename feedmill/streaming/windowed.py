"""Streaming jobs that emit results on window close without dropping late or out-of-order rows.

Spark's watermark drops rows that are read after their window has closed, and its state store keeps
an entry for every distinct key. These jobs use neither. Each micro-batch is reduced to narrow
partial results, which are buffered as Parquet in the checkpoint directory. Once the job's own
watermark passes their `closes_at`, a batch job finalizes them, and does so again if late data
arrives. Each such finalization pass is called a settlement.

The job's watermark (`_clock`) is the latest arrival time seen, minus `disorder_seconds`. It is not
based on publish times, because a single publisher with clock skew could advance it prematurely. A
continuous job finalizes after every micro-batch; a bounded run does so once, after reading all
input.
"""

import abc
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedmill.functions.times import MICROS_PER_SECOND
from feedmill.operators.evaluation import cached, measure
from feedmill.operators.joins import lookup_join
from feedmill.schemas import BIGINT, BOOLEAN, TIMESTAMP, columns
from feedmill.sources.scratch import scratch_scope
from feedmill.sources.storage import Location, OwnFolder, draft_folder
from feedmill.sources.tables import (
    AppendTable,
    append_to_partitions,
    empty_dataframe,
    read_table,
)
from feedmill.streaming.running import BatchWriter, StreamJob, StreamRun, Until

Transform = Callable[[DataFrame], DataFrame]

# The columns that a `RevisingJob` adds to its table.
REVISION = columns(closes_at=TIMESTAMP, revision=BIGINT, is_notice=BOOLEAN)

_MAX_TIMESTAMP_MICROS = 2**62


@dataclass(frozen=True)
class _Progress:
    """A job's checkpointed progress. Times are epoch microseconds.

    Attributes:
        load: the load id of the last micro-batch whose partial results are stored.
        arrivals: the latest arrival time seen on each input.
        waiting: the directories of partial results that are not finalized yet.
        settlements: the number of completed finalization passes.
        settled_to: the watermark of the last completed pass.
        settling_to: the watermark of the pass in progress, so it replays identically after a crash.
    """

    load: str = ""
    arrivals: dict[str, int] = field(default_factory=dict)
    waiting: list[str] = field(default_factory=list)
    settlements: int = 0
    settled_to: int = -_MAX_TIMESTAMP_MICROS
    settling_to: int | None = None


class _WindowedJob(StreamJob, abc.ABC):
    """Base class for jobs that buffer partial results until their window closes.

    `reduce_fn` turns a batch of `rows` into partial results with a `closes_at` column. `arrivals`
    names an arrival time column for each input; the slowest input determines the watermark.
    `set_aside` also receives every batch, as a side output for rows that need no windowing.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrivals: Sequence[str],
        reduce_fn: Transform,
        run: StreamRun,
        set_aside: BatchWriter | None = None,
    ):
        self._spark = rows.sparkSession
        self._arrivals = arrivals
        self._reduce = reduce_fn
        self._set_aside = set_aside
        self._partial_schema = reduce_fn(
            empty_dataframe(self._spark, rows.schema)
        ).schema
        self._held = Location(self._spark, f"{run.checkpoint}/held")
        self._journal = Location(self._spark, f"{run.checkpoint}/progress")
        self._own_entry: OwnFolder | None = None
        self._entry_number = 0
        self._progress = _Progress()
        if entries := self._journal.find("[0-9]*"):
            self._entry_number = int(entries[-1])
            progress_json = (self._journal / f"{entries[-1]}/progress.json").read_text()
            self._progress = _Progress(**json.loads(progress_json))
        super().__init__(rows, self._take, run)

    def wait(self, timeout_seconds: int | None = None) -> bool:
        terminated = super().wait(timeout_seconds)
        if terminated and not self._is_stopped and self._run.until != Until.STOPPED:
            self._settle_to(
                _MAX_TIMESTAMP_MICROS
                if self._run.until == Until.END_OF_INPUT
                else self._clock()
            )
        return terminated

    @abc.abstractmethod
    def _hold(self, partials_df: DataFrame, load_id: str) -> list[str]:
        """Buffer a batch's partial results idempotently and return the directories holding them."""

    @abc.abstractmethod
    def _due(self, watermark: int) -> list[str]:
        """Return the pending directories that must be read to finalize up to `watermark`."""

    @abc.abstractmethod
    def _settle(
        self, partials_df: DataFrame, watermark: int, load_id: str
    ) -> list[str]:
        """Write the closed windows and return any directories that open results were moved to."""

    def _take(self, batch_df: DataFrame, load_id: str) -> None:
        self._finish_settlement()
        if load_id > self._progress.load:
            with cached(batch_df) as cached_df:
                batch_arrivals = self._latest_arrivals(cached_df)
                written_dirs = self._hold(self._reduce(cached_df), load_id)
                if self._set_aside:
                    self._set_aside(cached_df, load_id)
            arrivals = dict(self._progress.arrivals)
            for name, arrival_micros in batch_arrivals.items():
                if arrival_micros is not None:
                    arrivals[name] = max(
                        arrival_micros, arrivals.get(name, arrival_micros)
                    )
            pending_dirs = sorted({*self._progress.waiting, *written_dirs})
            self._record(load=load_id, arrivals=arrivals, waiting=pending_dirs)
        if self._run.until == Until.STOPPED:
            self._settle_to(self._clock())

    def _latest_arrivals(self, df: DataFrame) -> dict[str, int | None]:
        """Return each input's latest arrival time, in one pass that also fills `df`'s cache."""
        observation = Observation()
        max_exprs = [unix_micros(F.max(name)).alias(name) for name in self._arrivals]
        observed_df = df.select(*self._arrivals).observe(observation, *max_exprs)
        observed_df.write.format("noop").mode("append").save()
        return observation.get

    def _clock(self) -> int:
        if self._run.disorder_seconds is None:
            return -_MAX_TIMESTAMP_MICROS
        min_arrival = min(
            self._progress.arrivals.get(name, -_MAX_TIMESTAMP_MICROS)
            for name in self._arrivals
        )
        return min_arrival - self._run.disorder_seconds * MICROS_PER_SECOND

    def _settle_to(self, watermark: int) -> None:
        self._finish_settlement()
        watermark = max(watermark, self._progress.settled_to)
        if self._due(watermark):
            self._record(settling_to=watermark)
            self._finish_settlement()

    def _finish_settlement(self) -> None:
        watermark = self._progress.settling_to
        sequence_number = self._progress.settlements
        if watermark is None:
            return
        ready_dirs = self._due(watermark)
        reader = self._spark.read.schema(self._partial_schema).option(
            "recursiveFileLookup", True
        )
        partials_df = reader.parquet(
            *(f"{self._held.path}/{dir_name}" for dir_name in ready_dirs)
        )
        with scratch_scope():
            carryover_dirs = self._settle(
                partials_df, watermark, self._load_name(sequence_number)
            )
        pending_dirs = sorted(
            set(self._progress.waiting) - set(ready_dirs) | set(carryover_dirs)
        )
        self._record(
            waiting=pending_dirs,
            settlements=sequence_number + 1,
            settled_to=watermark,
            settling_to=None,
        )
        self._release(ready_dirs)

    def _release(self, dir_names: list[str]) -> None:
        """Retain finalized partial results. Subclasses that no longer need them may delete them."""

    def _record(self, **changes) -> None:
        progress = replace(self._progress, **changes)
        entry_number = self._entry_number + 1
        with draft_folder(self._journal) as staging_dir:
            (staging_dir / "entry/progress.json").write_text(
                json.dumps(asdict(progress))
            )
            entry = staging_dir.publish("entry", self._journal / f"{entry_number:012d}")
        if self._own_entry:
            self._own_entry.remove()
        self._progress, self._entry_number, self._own_entry = (
            progress,
            entry_number,
            entry,
        )


class MergingJob(_WindowedJob):
    """A windowed job whose partial results can be merged incrementally, such as counts.

    Merged results for closed windows go to `write_fn`, and open windows stay buffered. Late data
    for a window that was already written is emitted as an additional increment, which readers merge
    in the same way.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        reduce_fn: Transform,
        merge_fn: Transform,
        write_fn: BatchWriter,
        run: StreamRun,
        set_aside: BatchWriter | None = None,
    ):
        self._merge = merge_fn
        self._write_closed = write_fn
        super().__init__(rows, [arrival_col], reduce_fn, run, set_aside)

    def _hold(self, partials_df: DataFrame, load_id: str) -> list[str]:
        AppendTable(self._spark, self._held.path, self._partial_schema).append(
            partials_df, load_id
        )
        return self._held.find(f"load={load_id}")

    def _due(self, watermark: int) -> list[str]:
        return self._progress.waiting if watermark > -_MAX_TIMESTAMP_MICROS else []

    def _settle(
        self, partials_df: DataFrame, watermark: int, load_id: str
    ) -> list[str]:
        if watermark == _MAX_TIMESTAMP_MICROS:
            self._write_closed(self._merge(partials_df), load_id)
            return []
        is_closed = unix_micros("closes_at") <= watermark
        with cached(self._merge(partials_df)) as merged_df:
            self._write_closed(merged_df.filter(is_closed).hint("rebalance"), load_id)
            return self._hold(
                merged_df.filter(~is_closed).hint("rebalance"), f"open-{load_id}"
            )

    def _release(self, dir_names: list[str]) -> None:
        for dir_name in dir_names:
            if owned_dir := (self._held / dir_name).if_written_by_this_run():
                owned_dir.remove()


class RevisingJob(_WindowedJob):
    """A windowed job that needs all of a window's partial results at once, such as a ranking.

    Partial results are partitioned by window, and `finalize_fn` turns whole windows into rows of
    `table` with their `closes_at`. A window that receives late data after it was written is
    recomputed and appended with a retraction marker (`is_notice`) that invalidates its earlier
    rows. `read_latest_revisions` applies these retractions.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrivals: Sequence[str],
        reduce_fn: Transform,
        finalize_fn: Transform,
        table: str,
        schema: StructType,
        run: StreamRun,
    ):
        self._conclude = finalize_fn
        self._table = AppendTable(rows.sparkSession, table, columns(schema, REVISION))
        self._table.create_if_absent()
        super().__init__(rows, arrivals, reduce_fn, run)

    def _hold(self, partials_df: DataFrame, load_id: str) -> list[str]:
        windowed_df = partials_df.withColumn("window", unix_micros("closes_at"))
        return append_to_partitions(windowed_df, self._held, "window", load_id)

    def _due(self, watermark: int) -> list[str]:
        return [
            dir_name
            for dir_name in self._progress.waiting
            if _parse_close_time(dir_name) <= watermark
        ]

    def _settle(
        self, partials_df: DataFrame, watermark: int, load_id: str
    ) -> list[str]:
        results_df = self._conclude(partials_df).withColumn("is_notice", lit(False))
        if revised_windows := [
            _parse_close_time(dir_name)
            for dir_name in self._due(self._progress.settled_to)
        ]:
            retractions_df = (
                self._spark.range(1)
                .select(explode(lit(revised_windows)).alias("micros"))
                .select(timestamp_micros("micros").alias("closes_at"))
                .withColumn("is_notice", lit(True))
            )
            results_df = results_df.unionByName(
                retractions_df, allowMissingColumns=True
            )
        revision = lit(self._progress.settlements).cast("bigint")
        self._table.append(results_df.withColumn("revision", revision), load_id)
        return []


def read_latest_revisions(
    spark: SparkSession, table: str, schema: StructType
) -> DataFrame:
    """Read the output table of a `RevisingJob`, keeping only the latest revision of each window."""
    df = read_table(spark, table, columns(schema, REVISION))
    retractions_df = (
        df.filter("is_notice")
        .groupBy("closes_at")
        .agg(F.max("revision").alias("latest"))
    )
    results_df = lookup_join(
        df.filter(~col("is_notice")), measure(retractions_df), ["closes_at"], "left"
    )
    return results_df.filter(col("revision") >= zeroifnull("latest")).select(
        *schema.names
    )


def _parse_close_time(dir_name: str) -> int:
    return int(dir_name.removeprefix("window="))
