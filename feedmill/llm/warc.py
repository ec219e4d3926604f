"""Serialize WARC 1.1 records (ISO 28500) and read WARC archives into a DataFrame."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.llm.archive_files import list_archives, open_archive, read_up_to
from feedmill.llm.tasks import map_records
from feedmill.operators.evaluation import materialize
from feedmill.operators.joins import lookup_join
from feedmill.sources.storage import Location

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
}
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")


class WarcRecord(NamedTuple):
    """A WARC record whose content block is split into the HTTP head and the payload.

    `fields` excludes the content length and block digest, which are computed on serialization.
    """

    fields: dict[str, str]
    http_head: bytes
    payload: bytes

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a standalone gzip member to allow random access by offset."""
        block = self.http_head + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (
            header.encode(errors="replace"),
            block,
        )
        return gzip.compress(record, level, mtime=0)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the blank line) and its raw body."""
    head_end = _END_OF_HTTP_HEAD.search(message).end()
    return message[:head_end], message[head_end:]


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read the WARC files under `folder` into one row per record, streaming each file in one task.

    Each row has the source `file`, the header values `record_type`, `record_id`, `date`, `url`,
    `payload_digest` and `refers_to_id`, and the stored payload size in `payload_bytes`. `payload`
    is included if `with_payloads` is set. `is_intact` is false if the block is truncated or does
    not match its base32 SHA-1 digest. Reading a non-WARC file raises an error.
    """
    location = Location(spark, folder)
    root_uri = location.uri()

    def read_records(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with open_archive(f"{root_uri}/{file['file']}") as stream:
                for fields, block in _records(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    payload = split_http(block)[1] if is_http else block
                    yield {
                        **file,
                        **{
                            column: fields.get(name)
                            for column, name in _HEADER_COLUMNS.items()
                        },
                        "is_intact": _is_intact(fields, block),
                        "payload_bytes": len(payload),
                        "payload": payload if with_payloads else b"",
                    }

    schema = ", ".join(f"{column} string" for column in ("file", *_HEADER_COLUMNS))
    schema += (
        ", is_intact boolean, payload_bytes bigint" + ", payload binary" * with_payloads
    )
    files = list_archives(location, "warc")
    records = map_records(
        files, read_records, schema, lambda row: 1024 + len(row["payload"])
    )
    return records.withColumn("date", col("date").try_cast("timestamp"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload_bytes` and `original_url` from the record it references.

    Both are null if the referenced record is not in `records`.
    """
    records = materialize(records).rows
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    originals = (
        non_revisits.select(
            col("record_id").alias("refers_to_id"),
            col("url").alias("original_url"),
            "payload_bytes",
        )
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id")
        .dropDuplicates(["refers_to_id"])
    )
    unresolved = revisits.drop("payload_bytes")
    resolved = lookup_join(unresolved, materialize(originals), ["refers_to_id"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        fields, name = {}, ""
        while header_line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if header_line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {header_line.strip()}".strip()
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, read_up_to(stream, int(fields.get("content-length", 0)))


def _is_intact(fields: dict[str, str], block: bytes) -> bool:
    expected_digest = fields.get("warc-block-digest", "")
    is_verifiable = re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
    is_complete = len(block) == int(fields.get("content-length", -1))
    return is_complete and (not is_verifiable or expected_digest == digest(block))
