"""Tests for which files a file stream reads, with and without a maximum file age."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmill.schemas import BIGINT, columns
from feedmill.session import default_settings
from feedmill.sources.tables import MAX_FILE_AGE_SETTING, stream_table
from feedmill.streaming.running import StreamJob, StreamRun, Until


@pytest.mark.parametrize(
    ("settings", "expected"), [({}, [0, 2, 400]), ({MAX_FILE_AGE_SETTING: "3"}, [0, 2])]
)
def test_old_files_are_read_unless_they_exceed_max_file_age(
    spark, tmp_path, settings, expected
):
    input_dir, actual = tmp_path / "input", []
    input_dir.mkdir()
    run = StreamRun(str(tmp_path / "checkpoint"), Until.CAUGHT_UP)

    def collect_batch(batch_df, load_id):
        actual.extend(row.days_old for row in batch_df.collect())

    for days_old in (0, 2, 400):
        file = input_dir / f"{days_old}.parquet"
        pq.write_table(pa.table({"days_old": [days_old]}), file)
        os.utime(file, (time.time(), time.time() - days_old * 86_400))
        with default_settings(spark, settings):
            StreamJob(
                stream_table(spark, str(input_dir), columns(days_old=BIGINT)),
                collect_batch,
                run,
            ).wait()
    assert actual == expected
