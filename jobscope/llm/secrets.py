"""Secrets in texts: passwords and tokens, access keys and long hexadecimal keys.

They also hide behind encodings, often several deep. So each text is the first layer
of a worklist: patterns scan a layer, and whatever in it is URL-encoded, escaped as
Unicode, base64 or compressed is unwrapped as a further layer, until nothing is left.
A layer equal to one that it came from is a cycle and is not followed. What a layer
reveals counts at the place in the original text that holds it.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kind, pattern, and how long the match, or its group, must be.
KINDS = {
    "assign": (
        re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32),
}
ESCAPED = re.compile(
    r"((?:%[0-9A-Fa-f]{2})+)|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,5});|&#([0-9]{1,6});"
)
#: One run of base64, or lines of 76 or 64 letters and what follows them.
BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{76}\r?\n)+[A-Za-z0-9+/]*|(?:[A-Za-z0-9+/]{64}\r?\n)+[A-Za-z0-9+/]*"
    r"|[A-Za-z0-9+/_-]{16,})={0,2}"
)
LETTERS = re.compile(r"[A-Za-z0-9+/_-]")
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
#: Bytes that all compressed layers of one text may unpack to, against layers made to fill the memory.
MOST_UNPACKED = 1 << 28

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass
class Layer:
    """A text and where it comes from in the layer around it.

    Piece ``n`` begins at ``at[n]`` and stands for ``begin[n]`` to ``end[n]`` of the outer
    layer. Where ``same[n]``, both have the same characters one by one.
    """

    text: str
    outer: Layer | None = None
    at: list[int] = field(default_factory=list)
    begin: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    same: list[bool] = field(default_factory=list)

    def add(self, at: int, begin: int, end: int, same: bool = False) -> None:
        self.at.append(at)
        self.begin.append(begin)
        self.end.append(end)
        self.same.append(same)

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` to ``end`` are in the original text."""
        if self.outer is None:
            return start, end
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        begin = self.begin[first] + (start - self.at[first] if self.same[first] else 0)
        stop = self.begin[last] + end - self.at[last] if self.same[last] else self.end[last]
        return self.outer.origin(begin, stop)

    def is_cycle(self) -> bool:
        outer = self.outer
        while outer is not None and outer.text != self.text:
            outer = outer.outer
        return outer is not None


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, least) in KINDS.items():
        for m in pattern.finditer(text):
            if len(m[m.lastindex or 0]) >= least:
                yield kind, *m.span()


def unescaped(layer: Layer) -> Layer | None:
    """The whole text with its escapes replaced, or None without any."""
    parts, new, done, size = [], Layer("", layer), 0, 0
    for m in ESCAPED.finditer(layer.text):
        octets, *codes = m.groups()
        if octets:
            chars = bytes.fromhex(octets.replace("%", "")).decode("utf-8", "surrogateescape")
            widths = [3 if "\udc80" <= c <= "\udcff" else 3 * len(c.encode()) for c in chars]
        else:
            code = int(codes[3]) if codes[3] else int(next(filter(None, codes)), 16)
            chars, widths = chr(code), [len(m[0])]
        if m.start() > done:
            parts.append(layer.text[done : m.start()])
            new.add(size, done, m.start(), True)
            size += m.start() - done
        done = m.start()
        for char, width in zip(chars, widths):
            new.add(size, done, done + width)
            parts.append(char)
            size, done = size + 1, done + width
    if not parts:
        return None
    if done < len(layer.text):
        new.add(size, done, len(layer.text), True)
    new.text = "".join(parts) + layer.text[done:]
    return new


def _unpack(raw: bytes, most: int) -> bytes | None:
    """The content of one compressed layer, or None if it is none or has more than ``most`` bytes."""
    if raw[:2] == b"\x1f\x8b" or (raw[:1] == b"\x78" and len(raw) > 1 and int.from_bytes(raw[:2]) % 31 == 0):
        opener = zlib.decompressobj(47)  # gzip or zlib, by its header
    elif raw[:3] == b"BZh":
        opener = bz2.BZ2Decompressor()
    elif raw[:6] == b"\xfd7zXZ\x00":
        opener = lzma.LZMADecompressor()
    else:
        return None
    try:
        content = opener.decompress(raw, most + 1)
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return None
    return content if len(content) <= most else None


def _decoded(layer: Layer, start: int, run: str, most: int) -> Layer | None:
    """The text behind a run of base64 that begins at ``start``, compressed or not."""
    places = [m.start() for m in LETTERS.finditer(run)] if "\n" in run else range(len(run.rstrip("=")))
    letters = "".join(run[i] for i in places) if "\n" in run else run.rstrip("=")
    if len(letters) % 4 == 1:
        return None
    raw = binascii.a2b_base64(letters.replace("-", "+").replace("_", "/") + "=" * (-len(letters) % 4))
    content, before = _unpack(raw, most), {raw}
    if content is None:
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            return None
        if CONTROL.search(text):
            return None
        new, octet = Layer(text, layer), 0
        for n, char in enumerate(text):
            after = octet + len(char.encode())
            new.add(n, start + places[octet * 4 // 3], start + places[min(-(-after * 4 // 3), len(letters)) - 1] + 1)
            octet = after
        return new
    while (inner := _unpack(content, most)) is not None and inner not in before:
        before.add(content)
        content = inner
    new = Layer(content.decode("utf-8", "replace"), layer)
    new.add(0, start, start + len(run))
    return new


def _inner_layers(layer: Layer, most: int) -> Iterator[Layer]:
    if plain := unescaped(layer):
        yield plain
    for m in BASE64.finditer(layer.text):
        if found := _decoded(layer, m.start(), m[0], most):
            yield found
        else:  # a path or a name may stand in front
            for part in re.finditer(r"[A-Za-z0-9+]{16,}={0,2}", m[0]):
                if part[0] != m[0] and (found := _decoded(layer, m.start() + part.start(), part[0], most)):
                    yield found


def secrets_of(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(kind, start, end) of what patterns find in the text itself, and of everything found."""
    plain = list(_matches(text))
    found, work, left = set(plain), [Layer(text)], MOST_UNPACKED
    while work:
        for layer in _inner_layers(work.pop(), left):
            if layer.text and not layer.is_cycle():
                found.update((kind, *layer.origin(start, end)) for kind, start, end in _matches(layer.text))
                left -= len(layer.text) if len(layer.text) > len(layer.outer.text) else 0
                work.append(layer)
    order = list(KINDS)
    rank = lambda span: (span[1], order.index(span[0]), span[2])
    return sorted(plain, key=rank), sorted(found, key=rank)


def secret_spans(text: Column | str) -> Column:
    """``plain`` and ``spans`` of each text: arrays of (kind, start, end), by start.

    ``plain`` has what stands in the text itself; ``spans`` adds what decoding reveals.
    Positions count characters, and ``end`` is the one behind. A null or empty text has none.
    """

    @F.arrow_udf(f"struct<plain:{SPANS},spans:{SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        both = [secrets_of(t.as_py() or "") for t in texts]
        one = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
        columns = [pa.array([rows(spans) for spans in side], pa.list_(one)) for side in ([b[0] for b in both], [b[1] for b in both])]
        return pa.StructArray.from_arrays(columns, ["plain", "spans"])

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
