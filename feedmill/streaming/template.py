"""Job template that validates its parameters and launches the windowed count by resource name."""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from feedmill.operators.windows import WINDOW_SECONDS
from feedmill.sources.catalog import TableName
from feedmill.streaming.counts import count_sources
from feedmill.streaming.running import StreamJob, StreamRun

# Required formats for subscription and table names.
SUBSCRIPTION_PATTERN = r"projects/[^/]+/subscriptions/[a-zA-Z][-_.~+%a-zA-Z0-9]{2,}"
TABLE_PATTERN = r"([^:]+:)?[^.]+[.].+"


class ParameterError(ValueError):
    """Raised for an invalid template parameter, before anything is written."""


@dataclass(frozen=True)
class CountTemplate:
    """Deployment configuration for the windowed count.

    Attributes:
        subscriptions: a mapping from subscription name to topic address.
        dead_letters: the directory that contains one dead-letter table per output table.
        run: the run configuration. Each launch gets its own checkpoint under `run.checkpoint`.
    """

    subscriptions: Mapping[str, str]
    dead_letters: str
    run: StreamRun

    def launch(
        self,
        spark: SparkSession,
        input_subscription: str,
        output_table: str,
        window_interval_sec: int = WINDOW_SECONDS,
    ) -> StreamJob:
        """Start the count job. Relaunching with the same parameters resumes from its checkpoint."""
        _validate_parameter_format(
            "input_subscription", input_subscription, SUBSCRIPTION_PATTERN
        )
        _validate_parameter_format("output_table", output_table, TABLE_PATTERN)
        if TableName.parse(spark, output_table) is None:
            raise ParameterError(
                f"the catalog cannot hold a table named {output_table!r}"
            )
        if type(window_interval_sec) is not int or window_interval_sec <= 0:
            raise ParameterError(
                f"window_interval_sec must be a positive integer, not {window_interval_sec!r}"
            )
        if input_subscription not in self.subscriptions:
            raise ParameterError(f"there is no subscription {input_subscription}")

        checkpoint_key = repr((input_subscription, output_table, window_interval_sec))
        return count_sources(
            spark,
            self.subscriptions[input_subscription],
            output_table,
            f"{self.dead_letters}/{_safe_folder_name(output_table)}",
            self.run.for_part(hashlib.sha256(checkpoint_key.encode()).hexdigest()[:32]),
            window_interval_sec,
        )


def launch_count_template(
    spark: SparkSession,
    input_subscription: str,
    output_table: str,
    subscriptions: Mapping[str, str],
    dead_letters: str,
    run: StreamRun,
    window_interval_sec: int = WINDOW_SECONDS,
) -> StreamJob:
    """Start the windowed count from a named subscription into a named catalog table."""
    template = CountTemplate(subscriptions, dead_letters, run)
    return template.launch(spark, input_subscription, output_table, window_interval_sec)


def _validate_parameter_format(name: str, value: str, pattern: str) -> None:
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        raise ParameterError(f"{name} must match {pattern}, not {value!r}")


def _safe_folder_name(table_name: str) -> str:
    """Encode a table name as a single, non-hidden path segment to prevent path traversal."""
    return f"table-{quote(table_name, safe='')}"
