"""Secrets in texts: suspicious patterns, and keys and tokens proved by their structure.

Patterns find assignments to password-like names, access key ids and long hex runs.
Private keys and signed tokens are reported only after decoding: a key must parse as
nested elements whose lengths fit each other exactly, a token must start with a
header that names its signature algorithm. Random text of the right alphabet fails.
"""

from __future__ import annotations

import base64
import json
import re
import struct

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.arrow_text import chunks

CHUNK_BYTES = 2 << 20
#: Pattern, the group whose length counts, and its least length. Matches too short
#: are dropped after matching, so that what they cover isn't searched again.
PATTERNS = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: All kinds, in the order in which spans with one start are listed.
KINDS = (*PATTERNS, "private_key", "signed_token")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# A DER sequence starts with byte 0x30, which is M and a letter up to P in base64;
# b3BlbnNzaC1rZXktdjE is "openssh-key-v1". The place may follow an escaped line end.
KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/_=-])|(?<=\\n))(?:M[A-P]|b3BlbnNzaC1rZXktdjE)(?=[A-Za-z0-9+/_-]{6})")
HEX_KEY_START = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]7373682[Dd]6)(?=[0-9A-Fa-f]{14})")
LINE_END = re.compile(r"\r?\n[ \t]*|(?:\\r)?\\n")
ALPHABETS = {4: re.compile(r"[A-Za-z0-9+/_-]+"), 2: re.compile(r"[0-9A-Fa-f]+")}
# JSON starts with "{", which is e and one of w to z, a digit, - or _ in base64.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z0-9_-][A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]+"
                   r"(\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)?")

OPENSSH = b"openssh-key-v1\0"
#: The longest key read, in bytes: what a DER length of two bytes can tell.
LONGEST_KEY = 1 << 16
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 2, 4, 6, 0x30
# Object ids of password-based encryption start with 1.2.840.113549.1.5 or .12.
ENCRYPTED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at a position. The end
    may lie past the data."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size - 0x80
        if width not in (1, 2) or at + width > len(data):
            return None
        size, at = int.from_bytes(data[at:at + width]), at + width
    return tag, at, at + size


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the elements that fill the data exactly."""
    found, at = [], 0
    while at < len(data):
        element = _element(data, at)
        if element is None or element[2] > len(data):
            return None
        tag, start, at = element
        found.append((tag, data[start:at]))
    return found


def is_private_key(data: bytes) -> bool:
    """Whether DER bytes are a private key: RSA or DSA numbers, an elliptic curve
    key, or the general form for any algorithm, plain or encrypted."""
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = _elements(outer[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags == [SEQUENCE, OCTETS]:
        scheme = _elements(parts[0][1])
        return bool(scheme) and scheme[0][0] == OBJECT_ID and scheme[0][1].startswith(ENCRYPTED)
    if tags[:1] != [INTEGER] or parts[0][1] not in (b"\0", b"\1"):
        return False
    if tags == [INTEGER] * 6 or tags[:9] == [INTEGER] * 9 and tags[9:] in ([], [SEQUENCE]):
        return all(len(number) > 0 for _, number in parts)
    if tags[1:2] == [OCTETS]:
        return parts[0][1] == b"\1" and len(parts[1][1]) >= 16 and set(tags[2:]) <= {0xA0, 0xA1}
    if tags[1:3] == [SEQUENCE, OCTETS]:
        scheme, inner = _elements(parts[1][1]), _elements(parts[2][1])
        return bool(scheme) and scheme[0][0] == OBJECT_ID and bool(inner) and len(inner) == 1
    return False


def openssh_length(data: bytes) -> int | None:
    """Length of the OpenSSH private key at the start of the data, whose fields each
    tell their own length; None if they don't fit."""
    at = len(OPENSSH)

    def field() -> bool:
        nonlocal at
        if at + 4 > len(data):
            return False
        at += 4 + struct.unpack_from(">I", data, at)[0]
        return at <= len(data)

    if not (data.startswith(OPENSSH) and field() and field() and field() and at + 4 <= len(data)):
        return None
    keys = struct.unpack_from(">I", data, at)[0]
    at += 4
    return at if 0 < keys < 100 and all(field() for _ in range(keys + 1)) else None


def _decoded(text: str, start: int, width: int, size: int) -> tuple[bytes, list[tuple[int, int]]]:
    """Up to ``size`` bytes encoded from a position on, over line ends, and where the
    encoding lies. ``width`` is 4 for base64 and 2 for hex."""
    wanted = -(-size * 4 // 3) if width == 4 else size * 2
    pieces, places, at = [], [], start
    while wanted > 0 and (piece := ALPHABETS[width].match(text, at, at + wanted)):
        pieces.append(piece[0])
        places.append(piece.span())
        wanted -= len(piece[0])
        line_end = LINE_END.match(text, piece.end())
        if line_end is None:
            break
        at = line_end.end()
    digits = "".join(pieces)
    if width == 2:
        return bytes.fromhex(digits[:len(digits) // 2 * 2]), places
    digits = digits[:-1] if len(digits) % 4 == 1 else digits
    return base64.b64decode(digits + "=" * (-len(digits) % 4), "-_" if "-" in digits or "_" in digits else None), places


def _end(text: str, places: list[tuple[int, int]], digits: int, width: int) -> int:
    """Position after so many digits, padding included."""
    for start, end in places:
        if digits <= end - start:
            end = start + digits
            return end + len(re.match("={0,2}", text[end:end + 2])[0]) if width == 4 else end
        digits -= end - start
    return places[-1][1]


def private_keys(text: str) -> list[tuple[int, int]]:
    """Spans of private keys in base64 or hex, line ends inside included."""
    spans = []
    for width, starts in ((4, KEY_START), (2, HEX_KEY_START)):
        done = 0
        for found in starts.finditer(text):
            start = found.start()
            if start < done:
                continue
            head, _ = _decoded(text, start, width, 6)
            if head.startswith(OPENSSH[:6]):
                data, places = _decoded(text, start, width, LONGEST_KEY)
                size = openssh_length(data)
            else:
                outer = _element(head, 0)
                # The first element inside is a version number or a scheme.
                if outer is None or outer[1] >= len(head) or head[outer[1]] not in (INTEGER, SEQUENCE):
                    continue
                size = outer[2]
                data, places = _decoded(text, start, width, size)
                size = size if is_private_key(data[:size]) else None
            if size:
                done = _end(text, places, -(-size * 4 // 3) if width == 4 else size * 2, width)
                spans.append((start, done))
    return spans


def signed_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of signed or encrypted web tokens: a JSON header that names an
    algorithm other than none, the claims, and the signature."""
    spans = []
    for found in TOKEN.finditer(text):
        head = found[1]
        try:
            header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
        except (ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str) and header["alg"].lower() != "none":
            whole = "enc" in header or found[2] is None
            spans.append((found.start(), found.end() if whole else found.start(2)))
    return spans


def secrets(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start, then in
    the order of KINDS."""
    found = [(start, place, end) for place, kind in enumerate(KINDS) for start, end in (
        private_keys(text) if kind == "private_key" else signed_tokens(text) if kind == "signed_token" else
        [m.span() for pattern, group, least in [PATTERNS[kind]] for m in pattern.finditer(text)
         if len(m[group]) >= least])]
    return [(KINDS[place], start, end) for start, place, end in sorted(found)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) of every row; none for a null or
    empty text. Repeated rows give repeated results; other columns are ignored."""

    def scan(batches):
        for batch in chunks(batches, "text", CHUNK_BYTES):
            rows = [[dict(zip(("kind", "start", "end"), span)) for span in secrets(text or "")]
                    for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(rows, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)


def written_out(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets each pattern finds, a digest of their places,
    and the places of all secrets, confirmed keys and tokens included."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written_out(of_kinds(*PATTERNS)), 256).alias("base_sha256"),
        written_out(F.col("spans")).alias("spans"))
