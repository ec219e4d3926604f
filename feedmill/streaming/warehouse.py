"""End-to-end tweet pipeline: from the feed, through a topic, into the raw and count tables."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedmill.operators.windows import WINDOW_SECONDS
from feedmill.streaming.counts import count_sources
from feedmill.streaming.export import export_tweets
from feedmill.streaming.feed import publish_feed
from feedmill.streaming.running import StreamJob, StreamRun, Until


@dataclass(frozen=True)
class Warehouse:
    """Paths of the tweet pipeline's tables under one root directory."""

    root: str

    @property
    def raw_tweets(self) -> str:
        return f"{self.root}/raw_tweets"

    @property
    def source_counts(self) -> str:
        return f"{self.root}/source_counts"

    def dead_letters(self, consumer: str) -> str:
        return f"{self.root}/dead_letters/{consumer}"


def run_tweet_flow(
    spark: SparkSession,
    feed: str,
    keyword: str,
    topic: str,
    warehouse: str,
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
) -> None:
    """Run the publish, raw export and count jobs until all three terminate.

    Each has its own checkpoint and resumes independently. If one fails, the others are stopped.
    """
    tables = Warehouse(warehouse)
    with ExitStack() as stack:
        active_jobs: list[StreamJob] = []

        def register_job(job: StreamJob) -> StreamJob:
            stack.callback(job.stop)
            active_jobs.append(job)
            return job

        publisher = register_job(
            publish_feed(spark, feed, keyword, topic, run.for_part("publish"))
        )
        if run.until != Until.STOPPED:
            # A bounded consumer reads only what is on the topic when it starts.
            publisher.wait()
        dead_letter_path, job_run = tables.dead_letters("export"), run.for_part(
            "export"
        )
        register_job(
            export_tweets(spark, topic, tables.raw_tweets, dead_letter_path, job_run)
        )
        dead_letter_path, job_run = tables.dead_letters("count"), run.for_part("count")
        register_job(
            count_sources(
                spark,
                topic,
                tables.source_counts,
                dead_letter_path,
                job_run,
                window_seconds,
            )
        )
        while active_jobs:
            active_jobs = [
                job for job in active_jobs if not job.wait(timeout_seconds=1)
            ]
