"""Find credentials in texts, also inside encoded layers.

A text is scanned with one pattern for each kind.  Whatever in it looks
encoded (percent escapes, Unicode escapes, base64 in one or more lines, deflated
data inside base64) is decoded into a new layer, which is scanned and unwrapped in turn,
until no new layer appears.  Each distinct layer is decoded once, so data that
decodes to itself ends too.  Findings in a layer are mapped back to every place
in the original text that holds it.

An escape that stands for the start of another escape is read on at once, so
texts escaped many times over are one layer.  Compressed data is inflated and
searched piece by piece, however large it grows.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.spans import count_kind, digest, listed
from dugout.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Escapes that stand for characters one by one.
ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Neighbouring lines that may be one run of base64, broken at a fixed width.
#: Each run is tried once, from its first character, so long ones take no more than linear time.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
#: The shortest run, and the shortest full line, that is tried as base64.
SHORTEST = 16
#: Inflated bytes that are searched together, and characters that the next ones repeat.
PIECE, OVERLAP = 1 << 20, 1 << 12

Place = Callable[[int, int], tuple[int, int]]
FOUND = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of each kind in one layer, leftmost and not overlapping; too short ones are dropped."""
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def _plain(escape: str) -> str:
    """The characters that a run of escapes stands for."""
    if escape[0] == "%" or escape[:2] == "\\x":
        return bytes.fromhex(re.sub(r"%|\\x", "", escape)).decode("utf-8", "replace")
    if escape[0] == "&":
        code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
        return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be", "replace")


def _read_on(text: str, plain: str, end: int) -> tuple[str, int]:
    """``plain`` and its end, after reading on where its last character starts a further escape."""
    done: list[str] = []
    while plain and plain[-1] in "%\\&":
        reach = 16
        while (more := ESCAPE.match(plain[-1] + text[end : end + reach])) and more.end() > reach and end + reach < len(text):
            reach *= 4  # the run may go on
        if not more:
            break
        done.append(plain[:-1])
        plain, end = _plain(more[0]), end + more.end() - 1
    return "".join([*done, plain]), end


def _unescaped(text: str) -> tuple[str, Place] | None:
    """The text with all escapes replaced, and where its spans lie; None without escapes."""
    parts, at, from_, to = [], 0, [], []  # piece i starts at at[i] and covers from_[i] to to[i]
    starts, done = [], 0
    while m := ESCAPE.search(text, done):
        plain, end = _read_on(text, _plain(m[0]), m.end())
        for piece, a, b in ((text[done : m.start()], done, m.start()), (plain, m.start(), end)):
            starts.append(at)
            from_.append(a)
            to.append(b)
            parts.append(piece)
            at += len(piece)
        done = end
    if not parts:
        return None
    starts.append(at)
    from_.append(done)
    to.append(len(text))
    parts.append(text[done:])

    def back(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        # Odd pieces are escapes and count whole; even ones are as they were.
        return from_[i] if i % 2 else from_[i] + start - starts[i], to[j] if j % 2 else from_[j] + end - starts[j]

    return "".join(parts), back


def _inflated(data: bytes) -> Iterator[bytes]:
    """Inflated zlib or gzip data in pieces, as far as it is sound."""
    inflate = zlib.decompressobj(wbits=47)
    try:
        while piece := inflate.decompress(data, PIECE):
            yield piece
            data = inflate.unconsumed_tail
    except zlib.error:
        return


def _unpacked(code: str) -> Iterator[tuple[str, bool]]:
    """The text in a run of base64, inflated where it is compressed; nothing if it holds no text.

    Data that inflates to more than a piece comes in overlapping parts, marked so.
    """
    body = code.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return
    packed = data[:1] == b"\x78" or data[:2] == b"\x1f\x8b"
    decoder, before = codecs.getincrementaldecoder("utf-8")(), ""
    for piece in _inflated(data) if packed else [data]:
        try:
            text = before + decoder.decode(piece, len(piece) < PIECE or not packed)
        except UnicodeDecodeError:
            return
        if not "".join(text.split()).isprintable() and sum(c.isprintable() or c.isspace() for c in text) < 0.95 * len(text):
            return
        yield text, packed and (len(piece) == PIECE or before != "")
        before = text[-OVERLAP:]


def _wrapped(layer: str) -> Iterator[tuple[int, int]]:
    """Spans of lines that may be one run: some of one width, with or without the other lines beside them.

    The first line can share its line with a name, and the last can be short;
    either can also be a word that isn't part of the run.
    """
    for m in WRAPPED.finditer(layer):
        lines = [line.span() for line in LINE.finditer(layer, *m.span())]
        widths = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            after = first + 1
            while after < len(lines) and widths[after] == widths[first]:
                after += 1
            if widths[first] >= SHORTEST:
                for i in {max(first - 1, 0), first}:
                    for j in {after, min(after + 1, len(lines))}:
                        if j - i > 1:
                            yield lines[i][0], lines[j - 1][1]
            first = after


def _inner(layer: str) -> Iterator[tuple[str, Place, bool]]:
    """Each text that the layer holds in code, where in the layer its spans lie, and whether it is a part of one."""
    if ("%" in layer or "\\" in layer or "&#" in layer) and (unescaped := _unescaped(layer)):
        yield *unescaped, False
    for m in BASE64.finditer(layer):
        for inner, part in _unpacked(m[0]):
            yield inner, lambda start, end, whole=m.span(): whole, part
    for run in _wrapped(layer):
        for inner, part in _unpacked("".join(layer[slice(*run)].split())):
            yield inner, lambda start, end, whole=run: whole, part


def find(text: str, parts: dict[bytes, set[str]] | None = None) -> list[tuple[str, int, int, bool]]:
    """All spans of the text by start and kind: kind, start, end, and whether it was there in plain.

    A span from a deeper layer is added only where no plain span of its kind
    lies, so the plain ones always stay as they are; of a longer one, the parts
    beside them that hold code are added.  Where deeper spans overlap, the one
    that starts first and reaches furthest comes first.  ``parts`` has the
    kinds found in parts of inflated data, which are searched but not kept.
    """
    parts = {} if parts is None else parts
    plain = list(scan(text))
    holders: dict[str, list[tuple[str, Place]]] = {text: []}  # for each layer the ones that hold it, once for each place
    spans: dict[str, set[tuple[str, int, int]]] = {text: set()}
    layers, moves = [text], []
    while layers:
        layer = layers.pop()
        for inner, place, part in _inner(layer):
            if part:
                mark = blake2b(inner.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                if mark not in parts:
                    parts[mark] = set()  # data that inflates to itself ends here
                    parts[mark] = {kind for kind, *_ in find(inner, parts)}
                new = {(kind, *place(0, 0)) for kind in parts[mark]} - spans[layer]
                spans[layer] |= new
                moves += [(layer, span) for span in new]
                continue
            if inner not in holders:
                holders[inner], spans[inner] = [], set(scan(inner))
                layers.append(inner)
                moves += [(inner, span) for span in spans[inner]]
            holders[inner].append((layer, place))
    while moves:
        inner, (kind, start, end) = moves.pop()
        for layer, place in holders[inner]:
            span = (kind, *place(start, end))
            if span not in spans[layer]:
                spans[layer].add(span)
                moves.append((layer, span))
    taken = {kind: sorted((s, e) for k, s, e in plain if k == kind) for kind in KINDS}
    found = [(*span, True) for span in plain]
    for kind, start, end in sorted(spans[text], key=lambda s: (s[0], s[1], -s[2])):
        beside = taken[kind]
        i = max(bisect_right(beside, (start, float("inf"))) - 1, 0)
        at, free = start, []
        while i < len(beside) and beside[i][0] < end:
            if beside[i][1] > start:
                free.append((at, beside[i][0]))
                at = beside[i][1]
            i += 1
        free.append((at, end))
        for a, b in free:
            if (a, b) != (start, end):
                code = list(LINE.finditer(text, a, b)) if a < b else []
                if max((len(line[0]) for line in code), default=0) < SHORTEST:
                    continue
                a, b = code[0].start(), code[-1].end()
            insort(beside, (a, b))
            found.append((kind, a, b, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id of each row and ``secrets``, its spans as in :func:`find`.

    A null text is empty and has none; repeated rows each keep their row.
    Ids and texts are all that is read of ``docs``.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
        keys = ("kind", "start", "end", "plain")
        for batch in batches:
            spans = [[dict(zip(keys, s, strict=True)) for s in find(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[doc_id, "secrets"])

    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string")).mapInArrow(search, f"`{doc_id}` {id_type}, secrets {FOUND}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the plain ones, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))
    plain = F.filter("secrets", lambda s: s["plain"])
    counts = [count_kind(plain, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, digest(plain).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
