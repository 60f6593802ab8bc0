"""Pack tokenised documents into fixed-length training sequences.

Full windows are cut from each document.  The rest of a document goes to an
open window whose fill level is chosen by the sum-of-squares rule: the level
whose change leaves the smallest sum of squared counts of partly filled
windows.  That keeps a healthy spread of levels, so later rests find windows
that they fill exactly.  What is still open at the end of a partition is
joined and cut again, the last of it at powers of two, which need no padding.

Each partition packs its own rows, so there is no shuffle and nothing grows
with the data but the number of partitions.  A recomputed partition reads the
same rows in the same order and gives the same sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.tables import read_table

#: How byte-level BPE files of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 100_000
ID_BYTES = 4


def token_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Token bytes to ids, from a byte-level vocabulary written in printable characters.

    Such files write printable bytes as themselves and the others as the
    characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}


def make_encoder(vocabulary: dict[str, int], special: dict[str, int]) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit numbers.

    A special token written out in a text is that token, and what stands
    before and after it is encoded apart.  Texts are encoded space by space
    with a bounded cache, since no token reaches over a single space into the
    next word; a text with other white space beside a space is encoded whole.
    """
    import tiktoken

    ranks = token_ranks({t: i for t, i in vocabulary.items() if t not in special})
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pack = lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()
    written = re.compile("|".join(sorted(map(re.escape, special), key=len, reverse=True)) or r"(?!)")
    first: dict[str, bytes] = {}
    cache: dict[str, bytes] = {}

    def learn(word: str) -> bytes:
        """The ids of a space and the word; empty where the word can't be encoded apart."""
        if len(cache) >= CACHED_WORDS:
            cache.clear()
        cache[word] = ids = b"" if not word or word[0].isspace() or word[-1].isspace() else pack(" " + word)
        return ids

    def encode(text: str) -> bytes:
        start, parts = 0, []
        for token in written.finditer(text):
            parts += [ordinary(text[start : token.start()]), np.array([special[token[0]]], "<u4").tobytes()]
            start = token.end()
        return b"".join([*parts, ordinary(text[start:])])

    def ordinary(text: str) -> bytes:
        words = text.split(" ")
        if not words[0] or words[0][-1].isspace():
            return pack(text)
        if len(first) >= CACHED_WORDS // 4:
            first.clear()
        if words[0] not in first:
            first[words[0]] = pack(words[0])
        parts = [first[words[0]]]
        for word in words[1:]:
            ids = cache.get(word) or learn(word)
            if not ids:
                return pack(text)
            parts.append(ids)
        return b"".join(parts)

    return encode


class Windows:
    """Open windows by fill level; ``count[h]`` windows hold h tokens."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.at: list[list[list]] = [[] for _ in range(length + 1)]

    def place(self, size: int, piece: tuple) -> list | None:
        """Put a piece of ``size`` tokens into the best window; return the window if that fills it.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (count[h + size] - count[h]) + 2; levels 0 and full count nothing.
        """
        fits = self.length - size
        change = 2 * (self.count[size : size + fits + 1] - self.count[: fits + 1]) + 2
        change[0] = 2 * self.count[size] + 1
        change[fits] = 1 - 2 * self.count[fits] if fits else 0
        change[1:][self.count[1 : fits + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.at[level].pop() if level else []
        self.count[level] -= level > 0
        window.append(piece)
        if level == fits:
            return window
        self.count[level + size] += 1
        self.at[level + size].append(window)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all open windows."""
        return [piece for level in self.at for window in level for piece in window]


def cut_again(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """Windows of the pieces in order: full ones, then one for each power of two that is left."""
    left = sum(end - start for _, start, end in pieces)
    room, window = 0, []
    for doc, start, end in pieces:
        while start < end:
            if not room:
                room = length if left >= length else 1 << (left.bit_length() - 1)
                left -= room
            take = min(room, end - start)
            window.append((doc, start, start + take))
            start, room = start + take, room - take
            if not room:
                yield window
                window = []


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    A document is the ids of its text and then ``end_id``, so a null or empty
    text has one token.  Returns the document's id, ``start`` (its tokens
    before the piece), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in the sequence), and
    with ``with_ids`` the token ids themselves.  Repeated rows are packed each.
    ``tokenizer_file`` is read once, on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    shipped = docs.sparkSession.sparkContext.broadcast((spec["model"]["vocab"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}))
    id_type = docs.schema[doc_id].dataType
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task, so that no worker holds its word cache while other jobs need the memory.
        encode = make_encoder(*shipped.value)
        windows, made = Windows(length), TaskContext.get().partitionId() << 33
        out: list[tuple] = []

        def emit(window: list[tuple]) -> None:
            nonlocal made
            offset = 0
            for doc, start, stop in window:
                name, base, total, ids = doc
                part = ids[(start - base) * ID_BYTES : (stop - base) * ID_BYTES]
                out.append((name, start, stop - start, zlib.crc32(part), total, made, offset, part))
                offset += stop - start
            made += 1

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(content or "") + end
                total = len(ids) // ID_BYTES
                full = total - total % length
                for start in range(0, full, length):
                    emit([((name, 0, total, ids), start, start + length)])
                if full < total:
                    filled = windows.place(total - full, ((name, full, total, ids[full * ID_BYTES :]), full, total))
                    if filled:
                        emit(filled)
                if len(out) >= 5000:
                    yield _rows(out, id_arrow, with_ids)
                    out.clear()
        for window in cut_again(windows.rest(), length):
            emit(window)
        yield _rows(out, id_arrow, with_ids)

    from pyspark.sql.pandas.types import to_arrow_type

    id_arrow = to_arrow_type(id_type)
    schema = f"`{doc_id}` {id_type.simpleString()}, {PIECES}" + ", ids array<int>" * with_ids
    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`").cast("string")).mapInArrow(pack, schema)


def _rows(rows: list[tuple], id_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 8
    arrays = [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7])]
    if with_ids:
        arrays.append(pa.array([np.frombuffer(part, "<i4") for part in columns[7]], pa.list_(pa.int32())))
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][: 7 + with_ids])


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), default_tokenizer())
