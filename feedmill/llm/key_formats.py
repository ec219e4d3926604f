"""Structural validation of private keys and signed tokens to rule out false positives."""

import base64
import binascii
import json

# ASN.1 DER tags (X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30

# OID prefixes for password-based encryption: PKCS #5 and PKCS #12.
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"
OPENPGP_SECRET_KEY_TAG = 5

# Signature sizes in bytes by JWS algorithm (RFC 7518, 8037 and 8812).
SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


class _ByteReader:
    """A sequential byte reader that raises ValueError on reads past the end of the buffer."""

    def __init__(self, data: bytes):
        self.rest = memoryview(data)

    def take(self, count: int) -> bytes:
        if count > len(self.rest):
            raise ValueError("a declared length exceeds the data")
        chunk, self.rest = self.rest[:count], self.rest[count:]
        return bytes(chunk)

    def number(self, width: int) -> int:
        return int.from_bytes(self.take(width))

    def ssh_string(self) -> bytes:
        return self.take(self.number(4))

    def der_item(self) -> tuple[int, bytes]:
        tag, length = self.take(2)
        return tag, self.take(length if length < 0x80 else self.number(length - 0x80))


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    if len(unpadded) % 4 == 1:
        unpadded = unpadded[:-1]
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key at the start of `data`.

    Returns None for anything else, including public keys and certificates.
    """
    for detector in (_detect_der_key, _detect_openssh_key, _detect_openpgp_key):
        try:
            if kind := detector(_ByteReader(data)):
                return kind
        except ValueError:
            continue
    return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the header decodes to JSON and the signature size matches its `alg`."""
    try:
        header_fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = header_fields.get("alg") if isinstance(header_fields, dict) else None
    return len(decode_base64(signature)) in SIGNATURE_SIZES.get(str(algorithm), [])


def _parse_der_items(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of `data` as consecutive DER items and return their tags and contents."""
    reader, items = _ByteReader(data), []
    while reader.rest:
        items.append(reader.der_item())
    return [tag for tag, _ in items], [content for _, content in items]


def _detect_der_key(reader: _ByteReader) -> str | None:
    tag, body = reader.der_item()
    if tag != SEQUENCE:
        return None
    tags, fields = _parse_der_items(body)
    if tags == [INTEGER] * 9:
        version, modulus, _, _, first_prime, second_prime = map(
            int.from_bytes, fields[:6]
        )
        return (
            "rsa_key"
            if version == 0 and modulus == first_prime * second_prime
            else None
        )
    if tags == [INTEGER] * 6:
        version, prime, order = map(int.from_bytes, fields[:3])
        return "dsa_key" if version == 0 and order and prime % order == 1 else None
    if tags[:2] == [INTEGER, OCTET_STRING]:
        return "ec_key" if fields[0] == b"\1" and 20 <= len(fields[1]) <= 72 else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING]:
        wraps_one_item = len(_parse_der_items(fields[2])[0]) == 1
        is_key = (
            fields[0] in (b"\0", b"\1")
            and _parse_algorithm_oid(fields[1])
            and wraps_one_item
        )
        return "pkcs8_key" if is_key else None
    if tags == [SEQUENCE, OCTET_STRING] and _parse_algorithm_oid(fields[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, fields = _parse_der_items(identifier)
    return fields[0] if tags[:1] == [OBJECT_ID] else b""


def _detect_openssh_key(reader: _ByteReader) -> str | None:
    if reader.take(len(OPENSSH_MAGIC)) != OPENSSH_MAGIC:
        return None
    cipher, _kdf_name, _kdf_options = (reader.ssh_string() for _ in range(3))
    for _public_key in range(reader.number(4)):
        reader.ssh_string()
    private_section = _ByteReader(reader.ssh_string())
    # An unencrypted private section starts with two identical check integers.
    checkints_match = private_section.take(4) == private_section.take(4)
    return "openssh_key" if cipher != b"none" or checkints_match else None


def _detect_openpgp_key(reader: _ByteReader) -> str | None:
    """Detect a v4 or v6 secret key packet followed by another complete packet (RFC 9580)."""
    tag, body = _read_openpgp_packet(reader)
    _read_openpgp_packet(reader)
    packet = _ByteReader(body)
    version = packet.number(1)
    _created_at = packet.number(4)
    algorithm = packet.number(1)
    is_key = (
        tag == OPENPGP_SECRET_KEY_TAG and version in (4, 6) and 1 <= algorithm <= 28
    )
    return "openpgp_key" if is_key else None


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192) * 256 + reader.number(1) + 192
    return header & 0x3F, reader.take(length)
