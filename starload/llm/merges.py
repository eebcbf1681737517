"""BPE encoding and decoding with a tokenizer file, merging by a segment tree.

The parts of a piece of text start as its single bytes. A segment tree over
the gaps between neighbouring parts holds, for each gap, the rank of the merge
across it; the root is the leftmost merge of the lowest rank. Merging changes
three gaps at most, each in logarithmic time, until the root is empty. So a
run of a million letters without a space takes little longer for each letter
than a short word.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.llm.words import joined, pieces

# How a byte-level tokenizer parts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose tokens a worker remembers before it forgets those not met since as many, and the longest that is remembered.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 64

_EMPTY = 1 << 62


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer file in JSON, from a local path or any that Spark opens.

    It is read where the job is planned and sent to the tasks: a vocabulary's size is fixed.
    """
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"]).decode()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a tokenizer file: itself if it is visible, else the next from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Tokenizer(dict):
    """Encodes and decodes single texts.

    As a dictionary it gives the tokens of a piece of text, packed as 32-bit
    integers with the lowest byte first; what it does not hold it works out.
    """

    def __init__(self, content: str):
        self.older: dict[str, bytes] = {}
        settings = json.loads(content)
        model = settings["model"]
        if model["type"] != "BPE" or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel" or settings["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without normalizer")
        ids, letters = model["vocab"], byte_letters()
        self.of_byte = [ids[letter] for letter in letters]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.added = {text: np.array([i], "<u4").tobytes() for text, i in added.items()}
        longest_first = sorted(map(regex.escape, added), key=len, reverse=True)
        self.part_added = regex.compile("(" + "|".join(longest_first) + ")").split if added else lambda text: [text]
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        tokens = self.older.get(piece)
        if tokens is None:
            merged = self.merged(piece.encode())
            tokens = struct.pack(f"<{len(merged)}I", *merged)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = tokens
        return tokens

    def merged(self, piece: bytes) -> list[int]:
        """The tokens of one piece, given as bytes."""
        parts = [self.of_byte[b] for b in piece]
        n, merges = len(parts), self.merges
        if n < 2:
            return parts
        # Gap i lies behind the part at i; its entry in the tree orders merges by rank, then place.
        gaps, get = n - 1, merges.get
        tree = [_EMPTY] * (gaps + n)
        for i in range(gaps):
            found = get((parts[i], parts[i + 1]))
            if found:
                tree[gaps + i] = found[0] * n + i
        for node in range(gaps - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _EMPTY:
            left = tree[1] % n
            right = after[left]
            parts[left] = get((parts[left], parts[right]))[1]
            parts[right] = -1
            end = after[left] = after[right]
            changed = []
            if right < gaps:
                changed.append((right, None))
            if end < n:
                before[end] = left
                changed.append((left, get((parts[left], parts[end]))))
            else:
                changed.append((left, None))
            if left:
                changed.append((before[left], get((parts[before[left]], parts[left]))))
            for gap, found in changed:
                entry, node = found[0] * n + gap if found else _EMPTY, gaps + gap
                while node and tree[node] != entry:
                    tree[node] = entry
                    beside = tree[node ^ 1]
                    if beside < entry:
                        entry = beside
                    node >>= 1
        return [part for part in parts if part >= 0]

    def encode(self, text: str) -> bytes:
        """The packed tokens of a whole text; the text of an added token is that token."""
        found = []
        for i, part in enumerate(self.part_added(text)):
            found += [self.added[part]] if i % 2 else map(self.__getitem__, self.split(part))
        return b"".join(found)


@lru_cache(1)
def _tokenizer(content: str) -> Tokenizer:
    """One for each worker, however many tasks it runs."""
    return Tokenizer(content)


@lru_cache(1)
def _contents(content: str) -> pa.Array:
    """The bytes of each token at the place of its id."""
    settings, to_byte = json.loads(content), {letter: b for b, letter in enumerate(byte_letters())}
    tokens = {i: bytes(to_byte[c] for c in token) for token, i in settings["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def encode(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "ids", keep_text: bool = True) -> DataFrame:
    """Add the token ids of every whole text; a null or empty text has none.

    ``tokenizer`` is the content of a tokenizer file. An added token, such as
    an end of text, is found in texts; none is put around them. A column named
    ``out`` is replaced. Without ``keep_text`` the texts are left out of the result.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(shared.value)
        for batch in pieces(batches, text):
            each = [own.encode(x) if x else b"" for x in batch.column(text).to_pylist()]
            offsets = np.cumsum([0, *map(len, each)]) // 4
            ids = np.frombuffer(b"".join(each), "<u4").astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, out])

    kept = [c for c in docs.columns if keep_text or c != text]
    return docs.mapInArrow(run, T.StructType([*docs.select(kept).schema, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for, added tokens included; null ids give null.

    Bytes that are no UTF-8, as where tokens were cut off, become replacement
    characters. A column named ``out`` is replaced.
    """
    encoded = encoded.drop(out)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = _contents(shared.value)
        for batch in pieces(batches, ids):
            found = joined(contents, batch.column(ids))
            texts = pa.array([None if x is None else x.decode(errors="replace") for x in found.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, out])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(out, T.StringType())]))
