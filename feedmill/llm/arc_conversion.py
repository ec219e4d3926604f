"""Convert legacy ARC files to WARC files, deduplicating identical payloads.

The files are streamed twice to avoid shuffling payloads. The first pass indexes the digests, from
which Spark selects each payload's original record. The second writes one WARC file per ARC file.
Record ids are derived from each record's location and header, so a retry writes the same bytes.
"""

import ipaddress
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, to_timestamp, unix_seconds

from feedmill.llm.arc import ArcReader, ArcRecord
from feedmill.llm.archive_files import create_archive, list_archives, open_archive
from feedmill.llm.tasks import map_records
from feedmill.llm.warc import HTTP_RESPONSE_CONTENT_TYPE, WarcRecord, digest, split_http
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.sources.storage import Location, draft_folder

REPORT_SCHEMA = (
    "file string, warc_file string, warcinfo bigint, response bigint, resource bigint, "
    "revisit bigint, skipped_bytes bigint, damage string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEXED_FIELDS = {
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert ARC files under `source` into the new folder `target` and return a per-file report.

    A filedesc record becomes a `warcinfo` record, an HTTP message a `response`, and anything else
    a `resource`. Responses with identical payloads of at least `min_revisit_bytes` are deduplicated:
    the one with the highest `precedence` is kept and the rest become `revisit` records referring to
    it. `precedence` is an expression over `file`, `offset`, `url` and `date`, and by default prefers
    the earliest capture. Ties go to the last file and offset. Empty payloads get no special handling.

    A record cut off by the end of the file is marked as truncated and excluded from deduplication.
    A record with an invalid date inherits the previous record's date. See `ArcReader` for other
    kinds of corruption. `target` is published atomically, and is empty if there are no ARC files.
    """
    source_dir = Location(spark, source)
    target_dir = Location(spark, target)
    if target_dir.exists():
        raise FileExistsError(f"{target} exists already")
    if precedence is None:
        precedence = -unix_seconds(to_timestamp("date"))
    files = list_archives(source_dir, "arc")
    responses = _index_responses(files, source_dir.uri())
    eligible = materialize(
        responses.filter(col("payload_bytes") >= min_revisit_bytes)
    ).rows

    # Each file's own row has a null offset, so it sorts before that file's revisits.
    write_plan = (
        files.unionByName(
            _find_revisits(eligible, precedence), allowMissingColumns=True
        )
        .repartition(max(files.count(), 1), "file")
        .sortWithinPartitions("file", "offset")
    )
    with draft_folder(Location(spark, posixpath.dirname(target_dir.uri()))) as draft:
        (draft / "files").make_folder()
        write_results = _write(
            write_plan, source_dir.uri(), (draft / "files").uri(), compression_level
        )
        report = materialize(write_results).rows
        draft.publish("files", target_dir)
    return report


def convert_records(
    file: str, records: Iterable[ArcRecord]
) -> Iterator[tuple[int, WarcRecord]]:
    """Yield the offset and converted WARC record for each ARC record."""
    date, warcinfo_id = datetime(1970, 1, 1), None
    for record in records:
        date = record.date or date
        url = quote(record.url, _URI_SAFE_CHARS, errors="surrogateescape")
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{file} {record.offset} {date} {url}"
        )
        fields = {
            "WARC-Record-ID": f"<{record_uuid.urn}>",
            "WARC-Date": f"{date.isoformat()}Z",
        }
        if record.describes_file:
            warcinfo_id = fields["WARC-Record-ID"]
            yield record.offset, _build_warcinfo_record(file, record, fields)
        else:
            fields |= {"WARC-Target-URI": url, "WARC-Warcinfo-ID": warcinfo_id}
            yield record.offset, _build_capture_record(record, fields)


def _build_warcinfo_record(
    file: str, filedesc: ArcRecord, fields: dict[str, str]
) -> WarcRecord:
    version_line = filedesc.content.partition(b"\n")[0].strip()
    template = (
        b"format: WARC File Format 1.1\r\nconverted-from: %b\r\narc-version: %b\r\n"
    )
    fields = {
        "WARC-Type": "warcinfo",
        **fields,
        "WARC-Filename": posixpath.basename(_warc_name(file)),
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(fields, b"", template % (file.encode(), version_line))


def _build_capture_record(record: ArcRecord, fields: dict[str, str]) -> WarcRecord:
    if record.content.startswith(b"HTTP/"):
        warc_type, content_type, (http_head, payload) = (
            "response",
            HTTP_RESPONSE_CONTENT_TYPE,
            split_http(record.content),
        )
    else:
        content_type = (
            record.media_type
            if "/" in record.media_type
            else "application/octet-stream"
        )
        warc_type = "resource"
        http_head = b""
        payload = record.content
    fields = {"WARC-Type": warc_type, **fields, "Content-Type": content_type}
    fields["WARC-Payload-Digest"] = digest(payload)
    if _is_specified_ip_address(record.ip):
        fields["WARC-IP-Address"] = record.ip
    if record.is_truncated:
        fields["WARC-Truncated"] = "unspecified"
    return WarcRecord(fields, http_head, payload)


def _build_revisit_record(response: WarcRecord, original: dict) -> WarcRecord:
    fields = {
        **response.fields,
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return WarcRecord(fields, response.http_head, b"")


def _index_responses(files: DataFrame, source: str) -> DataFrame:
    def index_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_archive(f"{source}/{row['file']}") as stream:
                records = convert_records(row["file"], ArcReader(stream))
                for offset, (fields, _, payload) in records:
                    if (
                        fields["WARC-Type"] == "response"
                        and "WARC-Truncated" not in fields
                    ):
                        indexed = {
                            column: fields[name]
                            for column, name in _INDEXED_FIELDS.items()
                        }
                        yield {
                            **row,
                            **indexed,
                            "offset": offset,
                            "payload_bytes": len(payload),
                        }

    schema = ", ".join(f"{column} string" for column in ("file", *_INDEXED_FIELDS))
    return map_records(
        files, index_partition, f"{schema}, offset bigint, payload_bytes bigint"
    )


def _find_revisits(responses: DataFrame, precedence: Column) -> DataFrame:
    """Return the `file`, `offset` and `original` of each response with a duplicate payload."""
    payload_key = ["payload_digest", "payload_bytes"]
    original = max_by(
        struct("record_id", "url", "date"), struct(precedence, "file", "offset")
    )
    duplicate_payloads = (
        responses.groupBy(*payload_key)
        .agg(original.alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    return (
        lookup_join(responses, materialize(duplicate_payloads), payload_key)
        .filter(col("record_id") != col("original.record_id"))
        .select("file", "offset", "original")
    )


def _write(
    write_plan: DataFrame, source: str, target: str, compression_level: int
) -> DataFrame:
    """Write each WARC file, applying the revisits listed after it by offset in `write_plan`."""

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        next_row = next(rows, None)
        while next_row:
            file = next_row["file"]
            next_row = next(rows, None)
            counts = Counter(warcinfo=0, response=0, resource=0, revisit=0)
            with (
                open_archive(f"{source}/{file}") as stream,
                create_archive(f"{target}/{_warc_name(file)}") as output,
            ):
                reader = ArcReader(stream)
                for offset, record in convert_records(file, reader):
                    if next_row and next_row["offset"] == offset:
                        record = _build_revisit_record(record, next_row["original"])
                        next_row = next(rows, None)
                    output.write(record.compressed(compression_level))
                    counts[record.fields["WARC-Type"]] += 1
            if next_row and next_row["file"] == file:
                raise RuntimeError(f"{file} changed while it was converted")
            diagnostics = {
                "skipped_bytes": reader.skipped_bytes,
                "damage": reader.damage,
            }
            yield {"file": file, "warc_file": _warc_name(file), **counts, **diagnostics}

    return map_records(write_plan, write_partition, REPORT_SCHEMA)


def _warc_name(file: str) -> str:
    return f"{file}.warc.gz"


def _is_specified_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(text).is_unspecified
    except ValueError:
        return False
