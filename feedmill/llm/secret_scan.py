"""Detect and redact secrets in the full text of documents.

Three kinds are detected by regex alone: `assign` (a value assigned to a name such as `password`),
`access` (an access key id) and `hex` (a long hex string). All other candidates must be decoded and
structurally validated: ASCII-armoured blocks, base64 and hex containing a private key, signed
JWTs, and encoded text that itself contains a secret.

Rows are scanned independently, without a shuffle. Null and empty texts have no findings; null ids
and duplicate rows need no special handling. Offsets are in code points, and ends are exclusive.
"""

import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from feedmill.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)
from feedmill.llm.tasks import prepare_workers, sanitize_text

# Maps each kind to a regex whose first group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}

_ARMOUR = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:(?!-----[BE]).)*+)-----END [A-Z0-9 ]+-----",
    re.DOTALL,
)
_LINE_BREAK = re.compile(r"\s+|\\[nr]")
_ARMOUR_HEADER = re.compile(r"^ *[A-Za-z-]+: .*$", re.MULTILINE)
_CIPHER_HEADER = re.compile("DEK-Info: [A-Z0-9-]+,((?:[0-9A-Fa-f]{16}){1,2})")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]++)", re.ASCII)
_BASE64 = re.compile(r"[\w+/-]{24,}+(?:(?<=[\w+/]{60})\r?\n[\w+/]++)*={0,2}", re.ASCII)
_HEX = re.compile("(?:[0-9A-Fa-f]{2}){16,}")

# Every secret matches this prefilter, so non-matching texts skip conversion from Arrow to Python.
_PREFILTER_PATTERN = (
    r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[\w+/-]{24}|-----BEGIN"
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `spans`, the (kind, start, end) array from `find_secrets`."""
    prepare_workers(documents.sparkSession)

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _map_candidate_texts(texts, find_secrets, otherwise=[]), _SPANS_TYPE
        )

    return documents.select("doc_id", find_spans(sanitize_text()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret with `placeholder`, preserving all rows and columns.

    For assignments, only the value is redacted. If given, `length_column` is updated to the new
    text length in redacted rows. Other rows are unchanged.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = _map_candidate_texts(
            texts, lambda text: _redact(text, placeholder), otherwise=None
        )
        return pa.array(redacted, pa.string())

    redacted_text = redact_texts(sanitize_text())
    updates = {"text": coalesce(redacted_text, "text")}
    if length_column:
        updates[length_column] = coalesce(length(redacted_text), length_column)
    return documents.withColumns(updates)


def find_secrets(text: str, values_only: bool = False) -> list[Span]:
    """Return the secret spans in `text`, sorted by start offset.

    Ties are ordered `assign`, `access`, `hex`, then the validated kinds. An `assign` span starts at
    the name, or at the value if `values_only` is set.
    """
    spans = [
        Span(kind, *match.span(1 if values_only else 0))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    max_end = 0
    for span in sorted(
        _find_validated_secrets(text), key=lambda span: (span.start, -span.end)
    ):
        if span.end > max_end:
            spans.append(span)
            max_end = span.end
    return sorted(spans, key=lambda span: span.start)


def _find_validated_secrets(text: str) -> Iterator[Span]:
    for match in _ARMOUR.finditer(text):
        if kind := _detect_armoured_key(match[1]):
            yield Span(kind, *match.span())
    for match in _JWT.finditer(text):
        if is_signed_token(*match.groups()):
            yield Span("signed_token", *match.span())
    for pattern, decode in ((_BASE64, decode_base64), (_HEX, bytes.fromhex)):
        for match in pattern.finditer(text):
            if kind := _classify_decoded_secret(decode(_LINE_BREAK.sub("", match[0]))):
                yield Span(kind, *match.span())


def _detect_armoured_key(body: str) -> str | None:
    """Detect the private key kind in an armoured block. Line breaks may be JSON-escaped."""
    encoded = _LINE_BREAK.sub("", _ARMOUR_HEADER.sub("", body.replace("\\n", "\n")))
    data = decode_base64(encoded.partition("=")[0])
    if cipher_header := _CIPHER_HEADER.search(body):
        block_size = len(cipher_header[1]) // 2
        return "encrypted_key" if data and len(data) % block_size == 0 else None
    return detect_private_key_kind(data)


def _classify_decoded_secret(data: bytes) -> str | None:
    if kind := detect_private_key_kind(data):
        return kind
    # Each decoding step shrinks the data by at least a quarter, so the recursion terminates.
    nested_spans = find_secrets(data.decode(errors="replace"))
    # Ignore hex-only matches in decoded text, since they are usually digests.
    return (
        "encoded_secret" if any(span.kind != "hex" for span in nested_spans) else None
    )


def _redact(text: str, placeholder: str) -> str | None:
    """Replace secrets with `placeholder`, merging overlaps. Return None if there are no secrets."""
    segments, cursor = [], 0
    for span in find_secrets(text, values_only=True):
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return placeholder.join([*segments, text[cursor:]]) if segments else None


def _map_candidate_texts(
    texts: pa.Array, func: Callable[[str], Any], otherwise: Any
) -> list:
    results = [otherwise] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        results[row] = func(texts[row].as_py())
    return results
