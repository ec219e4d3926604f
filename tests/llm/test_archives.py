"""Tests for ARC conversion and WARC reading. All captures, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from feedmill.llm.arc import ArcReader
from feedmill.llm.arc_conversion import convert_arc
from feedmill.llm.warc import read_warc, resolve_revisits
from tests.helpers import row_multiset, collect_dicts, snapshot_files

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: none\r\n\r\n"
DECOY_RECORD = b"\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\0"


def make_arc_record(
    version: int, url: str, content: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} text/html; q=1{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def make_filedesc_record(version: int) -> bytes:
    return make_arc_record(
        version, "filedesc://some.arc", b"%d 0 tests\nURL IP-address\n" % version
    )


@pytest.mark.parametrize("version", [1, 2])
def test_reader_splits_records_by_declared_length(version):
    parts = [
        make_filedesc_record(version),
        make_arc_record(version, "http://a.example/x y", DECOY_RECORD),
        b"noise\n",
    ]
    parts += [
        make_filedesc_record(3 - version),
        make_arc_record(3 - version, "dns:b.example", b"whole", "1" * 12)[:-3],
    ]
    reader = ArcReader(io.BytesIO(b"".join(parts)))
    captures = [rec for rec in reader if not rec.describes_file]
    assert [
        (rec.url, rec.media_type, rec.content, rec.is_truncated) for rec in captures
    ] == [
        ("http://a.example/x y", "text/html; q=1", DECOY_RECORD, False),
        ("dns:b.example", "text/html; q=1", b"who", True),
    ]
    assert captures[0].offset == len(parts[0])
    assert captures[0].date == datetime(1996, 11, 4, 14, 21, 3)
    assert (reader.skipped_bytes, reader.damage) == (6, None)


def test_conversion_deduplicates_payloads(spark, tmp_path):
    source = tmp_path / "old files"
    (source / "sub").mkdir(parents=True)
    payloads = {
        "late": DECOY_RECORD,
        "early": DECOY_RECORD,
        "empty": b"",
        "void": b"",
        "long": b"x" * 3_000_000,
    }
    dates = {
        "early": "19950101000000",
        "empty": "19950101000000",
        "long": "19961399999999",
    }
    v1_bytes = make_filedesc_record(1)
    v2_records = [
        make_filedesc_record(2),
        make_arc_record(2, "dns:a.example", DECOY_RECORD),
    ]
    for i, (name, payload) in enumerate(payloads.items()):
        capture = (
            f"http://{name}.example/",
            HTTP_HEADER + payload,
            dates.get(name, "19970101000000"),
        )
        if i % 2:
            v2_records.append(make_arc_record(2, *capture))
        else:
            v1_bytes += make_arc_record(1, *capture)
    (source / "one.arc").write_bytes(v1_bytes)
    (source / "sub" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (source / "cut.arc.gz").write_bytes(gzip.compress(v1_bytes)[:30])

    report = {
        row["file"]: row
        for row in collect_dicts(convert_arc(spark, str(source), f"{tmp_path}/new"))
    }
    assert {
        file: row["revisit"] for file, row in report.items() if not row["damage"]
    } == {
        "one.arc": 1,
        "sub/two.arc.gz": 1,
    }
    records_df = read_warc(spark, f"{tmp_path}/new", with_payloads=True)
    actual = collect_dicts(resolve_revisits(records_df))
    assert (
        all(row["is_intact"] for row in actual)
        and len({row["record_id"] for row in actual}) == 8
    )
    by_url = {row["url"]: row for row in actual}
    original_urls = {"late": "http://early.example/", "void": "http://empty.example/"}
    for name, payload in payloads.items():
        row = by_url[f"http://{name}.example/"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_digest"] == f"sha1:{digest}"
        assert (row["payload_bytes"], row["original_url"]) == (
            len(payload),
            original_urls.get(name),
        )
        expected = ("revisit", b"") if name in original_urls else ("response", payload)
        assert (row["record_type"], row["payload"]) == expected
    assert by_url["dns:a.example"]["record_type"] == "resource"
    assert by_url["http://long.example/"]["date"] == datetime(1995, 1, 1, tzinfo=UTC)

    warc_bytes = gzip.decompress((tmp_path / "new" / "one.arc.warc.gz").read_bytes())
    while warc_bytes:
        header, _, rest = warc_bytes.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        warc_bytes = rest[length + 4 :]

    convert_arc(spark, str(source), f"{tmp_path}/again")
    first_run, rerun = (
        set(snapshot_files(tmp_path / name).values()) for name in ("new", "again")
    )
    assert first_run == rerun
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(source), f"{tmp_path}/new")


@pytest.mark.usefixtures("as_if_huge")
def test_dedup_selects_original_by_precedence_and_skips_small_payloads(spark, tmp_path):
    captures = [
        make_arc_record(1, f"http://{n:02}.example/", HTTP_HEADER + b"x" * (n % 2 + 1))
        for n in range(40)
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "all.arc").write_bytes(
        b"".join([make_filedesc_record(1), *captures * 2])
    )
    convert_arc(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", col("url"), min_revisit_bytes=2
    )
    actual = row_multiset(
        resolve_revisits(read_warc(spark, f"{tmp_path}/new")),
        "record_type",
        "original_url",
    )
    assert actual == Counter(
        {
            ("warcinfo", None): 1,
            ("response", None): 41,
            ("revisit", "http://39.example/"): 39,
        }
    )


def test_empty_source_produces_empty_output_directory(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc(spark, f"{tmp_path}/old", f"{tmp_path}/new").collect() == []
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/new")).collect() == []
