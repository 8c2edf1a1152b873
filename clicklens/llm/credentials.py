"""Detection of credentials in text, with structural confirmation of encoded keys.

Three plain patterns (assignments of a secret, access key ids, long hex runs)
are reported as they match.  Further base64 and hex candidates are reported only
after decoding shows the structure of a private key or a signed token: ASN.1 sequences
whose nested lengths add up, the length-prefixed fields of an SSH key, or a
token header that is JSON naming an algorithm.  Public keys, certificates and signatures
have other parts and are no secrets.
"""

import base64
import json
import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Starts only where a word starts, as encoded lists of objects hold its first letters many times.
#: The letters are those of an opening brace, before a quote or white space.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{9,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")
#: A line end within a key, as such or as written in a quoted string, with the next line's indent.
BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
#: Letters on the first line of an encoded key at least.
MIN_LINE = 16
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{" + str(MIN_LINE) + r",}(?:" + BREAK.pattern + r"[A-Za-z0-9+/_-]+)*={0,2}")
#: First letters of an ASN.1 sequence and of a private SSH key in base64.
KEY_START = ("M", "b3BlbnNz")
SSH_HEADER = b"openssh-key-v1\0"
HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{46,}(?![0-9A-Fa-f])")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 6
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "jwt", "ssh", "der")
#: Types of ASN.1 parts.
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _length(data: bytes, at: int) -> tuple[int, int] | None:
    """The ASN.1 length written at ``at`` and where the content starts."""
    if at >= len(data):
        return None
    first = data[at]
    if first < 0x80:
        return first, at + 1
    size = first & 0x7F
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return None
    return int.from_bytes(data[at + 1:at + 1 + size]), at + 1 + size


def der_key_size(data: bytes) -> int:
    """Bytes of the private ASN.1 key at the start of ``data``; 0 if there is none.

    A key is a sequence whose parts fill it exactly: a version with at least five more numbers, a
    version with an octet string or with an algorithm and one, or an algorithm with one (an encrypted
    key).  Two numbers make a signature or public key, and a bit string ends a public key or certificate.
    """
    if len(data) < 24 or data[0] != 0x30 or (outer := _length(data, 1)) is None or not 24 <= sum(outer) <= len(data):
        return 0
    (size, at), tags, versioned = (sum(outer), outer[1]), [], False
    while at < size:
        inner = _length(data, at + 1)
        if inner is None or sum(inner) > size:
            return 0
        if not tags:
            versioned = data[at] == INTEGER and inner[0] == 1 and data[inner[1]] < 4
        tags.append(data[at])
        at = sum(inner)
    if versioned:
        private = tags[1:2] == [OCTETS] or tags[1:3] == [SEQUENCE, OCTETS] or len(tags) >= 6 and set(tags[:6]) == {INTEGER}
    else:
        private = tags == [SEQUENCE, OCTETS]
    return size if private else 0


def ssh_key_size(data: bytes) -> int:
    """Bytes of the private SSH key at the start of ``data``; 0 if there is none.

    After the header come three fields, the number of keys, a public field for each key
    and one private field, every field after its 4-byte length.
    """
    if data[:15] != SSH_HEADER:
        return 0
    at, fields, counted = 15, 3, False
    while at <= len(data):
        if fields == 0 and counted:
            return at
        if fields == 0:
            fields, at, counted = int.from_bytes(data[at:at + 4]) + 1, at + 4, True
        at, fields = at + 4 + int.from_bytes(data[at:at + 4]), fields - 1
    return 0


def is_signed_token(candidate: str) -> bool:
    """Whether the first part decodes to a JSON object that names a signing algorithm."""
    header = candidate.split(".")[0]
    try:
        parsed = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except ValueError:
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def _decoded(body: str) -> memoryview:
    body = body[:len(body) - (len(body) % 4 == 1)]
    return memoryview(base64.b64decode(body + "=" * (-len(body) % 4)))


def _encoded_keys(text: str) -> list[tuple[str, int, int]]:
    """Keys in base64, over one or more lines.

    A key may start on any line and ends with a line, so keys can follow each other
    or other long words, and words on the lines after a key are not part of it.
    """
    found = []
    for m in BASE64.finditer(text):
        # The n of a line end written as \\n is no part of the key.
        start = m.start() + (text[max(m.start() - 1, 0):m.start() + 1] == "\\n")
        gaps = list(BREAK.finditer(text, start, m.end()))
        starts, stops = [start, *(g.end() for g in gaps)], [*(g.start() for g in gaps), m.end()]
        lines = [text[a:b].rstrip("=") for a, b in zip(starts, stops)]
        if not any(line.startswith(KEY_START) for line in lines):
            continue
        body = "".join(lines).replace("-", "+").replace("_", "/")
        offsets = [0, *accumulate(map(len, lines))]
        # Bytes depend on the place of their letters modulo 4 only, so four decoded copies serve all lines.
        decoded: dict[int, memoryview] = {}
        line = 0
        while line < len(lines):
            at, first = offsets[line], line
            line += 1
            if len(lines[first]) < MIN_LINE or not lines[first].startswith(KEY_START):
                continue
            if at % 4 not in decoded:
                decoded[at % 4] = _decoded(body[at % 4:])
            data = decoded[at % 4][at // 4 * 3:]
            for kind, size in (("ssh", ssh_key_size(data)), ("der", der_key_size(data))):
                end = at - (-size * 4 // 3)
                last = bisect_left(offsets, end)
                if size and last < len(offsets) and offsets[last] == end:
                    found.append((kind, starts[first], stops[last - 1]))
                    line = last
                    break
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then by kind; none for null or empty text."""
    text = text or ""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "ey" in text or "ew" in text:
        found += [("jwt", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    found += _encoded_keys(text)
    for m in HEX_DER.finditer(text):
        if len(m[0]) % 2 == 0 and der_key_size(bytes.fromhex(m[0])) == len(m[0]) // 2:
            found.append(("der", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every stretch covered by spans replaced by one mark."""
    pieces, at = [], 0
    for _, start, end in spans:
        if start >= at:
            pieces += [text[at:start], mark]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def secret_spans(text: Column | str) -> Column:
    """The secrets of each text as an array of (kind, start, end); empty for a null text."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts],
                         dtype=object)

    return spans(text)


def redact_secrets(text: Column | str) -> Column:
    """Each text with its secrets replaced by a mark; a null text stays null."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else redact(t, find_secrets(t)) for t in texts], dtype=object)

    return redacted(text)
