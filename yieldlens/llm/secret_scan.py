"""Find credentials in texts, also under layers of encoding.

Every text is searched as it stands.  Then its URL escapes, its Unicode escapes and each
stretch of base64, with compressed data inside, are decoded; each decoded layer is searched
and unwrapped in turn, until no new layer appears.  Escapes are decoded in their whole text,
as a credential's name and its value need not be written the same way.  Layers already
seen are skipped, so data that decodes to itself ends.  Findings are given as positions in
the original text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# An escape whose own sign is escaped, however often, is decoded in one step.
URL_ESCAPE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE_ESCAPE = re.compile(r"\\u(?:005[Cc]u)*([0-9A-Fa-f]{4})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
PACKED = re.compile("\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")  # how gzip and zlib streams begin
LINE_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*")
WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]++{LINE_BREAK.pattern})?"
                     rf"[A-Za-z0-9+/_-]{{16,}}+(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]++)*+")
# Text in two bytes a character shows as ASCII between NULs.
WIDE = re.compile(r"[\t-~](?:\0[\t-~]){7,}")
PIECE = 1 << 25


class Layer(NamedTuple):
    """A decoded text; ``starts`` and ``ends`` give each character's place in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def matches(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of each credential that stands in the text itself."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _unescaped(layer: Layer, escape: re.Pattern) -> Layer | None:
    """A layer with each escape replaced by the byte or UTF-16 unit that it stands for.

    Credentials are ASCII, so characters of several units need not be put together.
    """
    kept = np.ones(len(layer.text), bool)
    for m in escape.finditer(layer.text):
        kept[m.start() + 1:m.end()] = False
    if kept.all():
        return None
    at = np.flatnonzero(kept)
    return Layer(escape.sub(lambda m: chr(int(m[1], 16)), layer.text),
                 layer.starts[at], layer.ends[np.append(at[1:], kept.size) - 1])


def _narrowed(layer: Layer) -> Layer | None:
    """A layer without the NULs of text that has two bytes a character."""
    kept = np.ones(len(layer.text), bool)
    for m in WIDE.finditer(layer.text):
        kept[m.start() + 1:m.end():2] = False
    if kept.all():
        return None
    text = WIDE.sub(lambda m: m.group()[::2], layer.text)
    return Layer(text, layer.starts[kept], layer.ends[kept])


def _inflated(data: bytes | memoryview) -> Iterator[tuple[bytes, int]]:
    """Pieces of an unpacked gzip or zlib stream, each with how many bytes follow the stream."""
    stream = zlib.decompressobj(47)
    while not stream.eof:
        piece = stream.decompress(data, PIECE)
        data = stream.unconsumed_tail
        if not piece and not stream.eof:
            raise zlib.error("the stream is cut short")
        yield piece, len(stream.unused_data)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """What the gzip or zlib streams anywhere in a layer hold.

    A stream is unpacked in parts of two pieces, each part sharing one with the next, so
    memory stays bounded.  Every character stands for the whole stream.
    """
    end, data = 0, None
    for opening in PACKED.finditer(layer.text):
        at = opening.start()
        if at < end:
            continue
        data = data or memoryview(layer.text.encode("latin-1", "replace"))
        try:
            for _, left in _inflated(data[at:]):
                pass
        except zlib.error:
            continue
        end, before = len(layer.text) - left, b""
        for piece, _ in _inflated(data[at:]):
            text = (before + piece).decode("latin-1")
            yield Layer(text, np.broadcast_to(layer.starts[at], len(text)), np.broadcast_to(layer.ends[end - 1], len(text)))
            before = piece


def _stretches(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Everything that may be base64, without line breaks, and where its characters stand.

    Wrapped base64 has lines of one length, but the first may follow other text and the last
    may be shorter.  Each such run is given from every line on where the length changes, so
    a word on the line above does not shift it.  What follows its end does no harm.
    """
    for m in BASE64.finditer(text):
        yield m.group(), np.arange(*m.span())
    for m in WRAPPED.finditer(text) if "\n" in text or "\\n" in text else ():
        breaks = [b.span() for b in LINE_BREAK.finditer(text, *m.span())]
        lines = list(zip([m.start(), *(end for _, end in breaks)], [*(start for start, _ in breaks), m.end()]))
        sizes = [end - start for start, end in lines]
        last = 0
        for i in range(len(lines) - 1):
            if i and sizes[i] == sizes[i - 1]:
                continue
            last = max(last, i + 1)
            while last + 1 < len(lines) and sizes[last] == sizes[i + 1]:
                last += 1
            own = lines[i:last + 1]
            yield "".join(text[a:b] for a, b in own), np.concatenate([np.arange(a, b) for a, b in own])


def _decoded(layer: Layer, body: str, at: np.ndarray) -> Layer:
    """A base64 stretch decoded, one character a byte: whatever else it holds, credentials are ASCII."""
    body = body[:len(body) - (len(body) % 4 == 1)].replace("-", "+").replace("_", "/")
    text = base64.b64decode(body + "=" * (-len(body) % 4)).decode("latin-1")
    byte = np.arange(len(text))
    return Layer(text, layer.starts[at[byte * 4 // 3]], layer.ends[at[(byte * 4 + 6) // 3 - 1]])


def decoded_layers(layer: Layer) -> Iterator[Layer]:
    """What one decoding step makes of the encoded stretches of a layer."""
    for sign, decode in (("%", lambda x: _unescaped(x, URL_ESCAPE)), ("\\u", lambda x: _unescaped(x, UNICODE_ESCAPE)),
                         ("\0", _narrowed)):
        if sign in layer.text and (plainer := decode(layer)):
            yield plainer
    for body, at in _stretches(layer.text):
        for lead in range(4):  # the characters before may belong to an address, a name or a path
            yield _decoded(layer, body[lead:], at[lead:])
    yield from _unpacked(layer)


def scan(text: str) -> list[tuple[int, int, int, bool]]:
    """Start, kind number, end, and whether it stands in the text itself, in order.

    Of decoded findings with one start and kind the longest counts: the others end where a
    line of the encoded text does.
    """
    found, longest = {span: True for span in matches(text)}, {}
    places = np.arange(len(text) + 1)
    work, seen = [decoded_layers(Layer(text, places[:-1], places[1:]))], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if not layer.text:
            continue
        key = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.starts[0])
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in matches(layer.text):
            place = int(layer.starts[start]), kind
            longest[place] = max(longest.get(place, 0), int(layer.ends[end - 1]))
        work.append(decoded_layers(layer))
    for place, end in longest.items():
        found.setdefault((*place, end), False)
    return [(*span, plain) for span, plain in sorted(found.items())]


FINDINGS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("plain", pa.bool_())]))


def _scanned(batches):
    for batch in batches:
        found = [[{"kind": KINDS[kind], "start": start, "end": end, "plain": plain}
                  for start, kind, end, plain in scan(text.as_py() or "")] for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(found, FINDINGS)], ["id", "findings"])


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``findings``, by start, then kind.

    A finding has its ``kind``, ``start`` and ``end`` (code points of the original text, end
    exclusive), and ``plain``: false if it only shows after decoding.  A null text has none.
    Compressed data is searched in overlapping parts of 64 MiB, so memory stays bounded; time
    grows with what it unpacks to.  Data encoded inside it is opened if a part holds all of
    it, which is so up to 32 MiB.  Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string"))
            .mapInArrow(_scanned, f"id {kind}, findings array<struct<kind string, start long, end long, plain boolean>>")
            .withColumnRenamed("id", id_column))
