"""Read version 1 and 2 ARC files.

A file starts with a `filedesc://` record whose content specifies the version. Each record is a
version-specific header line ending in the content length, followed by that many bytes.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from feedmill.llm.archive_files import read_up_to

# Old crawlers left spaces in URLs and media types, and wrote timestamps of varying length.
_HEADER_PREFIX = r"(?P<url>.*?) (?P<ip>[^ ]++) (?P<date>\d{12,17}) (?P<media_type>.*)"
HEADER_PATTERNS = {
    b"1": re.compile(rf"{_HEADER_PREFIX} (?P<length>\d{{1,18}})", re.ASCII),
    b"2": re.compile(
        rf"{_HEADER_PREFIX} (?P<status>-?\d*) (?P<checksum>[^ ]+) (?P<location>[^ ]+) (?P<offset>\d+)"
        r" (?P<filename>[^ ]+) (?P<length>\d{1,18})",
        re.ASCII,
    ),
}

_FILEDESC_PREFIX = "filedesc://"
_MAX_LINE_BYTES = 2**20


class ArcRecord(NamedTuple):
    """An ARC record with its byte offset in the decompressed file. `date` is None if invalid."""

    offset: int
    url: str
    ip: str
    date: datetime | None
    media_type: str
    content: bytes
    is_truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


class ArcReader:
    """Iterates over the records of a single ARC file or several concatenated files.

    Lines that do not match an expected header are skipped and counted in `skipped_bytes`.
    Reading stops at the first decompression error, whose message is stored in `damage`.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0
        self.damage: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            self.damage = str(error)

    def _records(self) -> Iterator[ArcRecord]:
        version_pattern, offset = None, 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if not (text := line.rstrip(b"\r\n").decode(errors="surrogateescape")):
                continue
            # The version is unknown until the filedesc content is read, but every header format
            # ends in the length, so the version 1 pattern works for both.
            is_filedesc = text.startswith(_FILEDESC_PREFIX)
            pattern = HEADER_PATTERNS[b"1"] if is_filedesc else version_pattern
            if not (header := pattern and pattern.fullmatch(text)):
                self.skipped_bytes += len(line)
                continue
            length = int(header["length"])
            content = read_up_to(self._stream, length)
            offset += len(content)
            if is_filedesc:
                version_pattern = HEADER_PATTERNS.get(content.partition(b" ")[0])
            fields = (
                header["url"],
                header["ip"],
                _parse_date(header["date"]),
                header["media_type"],
            )
            yield ArcRecord(start, *fields, content, len(content) < length)


def _parse_date(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return None
