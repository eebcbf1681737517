"""Remove passages that repeat across a corpus, by content-defined chunking.

A gear rolling hash over the last 32 bytes gives every word start a number,
and a text is cut where that number is lowest among the neighbouring word
starts. The cuts depend on the nearby text alone, so an inserted word moves
only the cuts around it and a passage is cut alike wherever it stands. Chunks
are compared by digest; a run of chunks that all occur earlier is removed if
it is long enough to be a passage and not a common phrase. In scripts written
without spaces, characters stand for words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.words import BYTE, SPACE, Texts, mix, pieces, segment_hashes
from starload.llm.work import written

# A cut is the lowest of this many word starts on either side, so chunks have about 9 words.
REACH = 4
# Fewest words in a run of repeated chunks that is removed. A repeated passage
# loses at most a few chunks' words at its ends, so passages of 50 words are found.
RUN_WORDS = 25

# Lengths are measured in quarters of a word. In scripts without spaces a word has about two
# characters (Chinese, Japanese) or four (Thai, Lao, Tibetan, Burmese, Khmer), counted with their marks.
_WORD = 4
_UNSPACED = np.zeros(1 << 16, np.int64)
for _first, _end, _length in (
    (0x0E00, 0x1000, 1), (0x1000, 0x10A0, 1), (0x1780, 0x1800, 1), (0x3040, 0x3100, 2), (0x3400, 0xA000, 2), (0xF900, 0xFB00, 2),
):
    _UNSPACED[_first:_end] = _length
# Marks belong to the character before them.
_MARK = np.array([unicodedata.category(chr(c)).startswith("M") for c in range(1 << 16)])

_MEMORY = 32
_GEAR = np.where(SPACE, np.uint64(0x5851F42D), mix(BYTE)).astype(np.uint32)


def chunks(texts: Texts) -> tuple[np.ndarray, ...]:
    """The chunks of all texts in order: first byte, text, number of words, and length in quarters of a word.

    Texts without spaces may also be cut before characters of three or more
    bytes. No character is ever split, or parted from its marks.
    """
    data = texts.data
    if not len(data):
        return (np.zeros(0, np.int64),) * 4
    space = SPACE[data]
    word_start = ~space & (np.concatenate(([True], space[:-1])) | texts.edges()[:-1])
    gear, span = _GEAR[data], 1
    while span < _MEMORY:  # the sum over twice as many bytes, older ones shifted further
        gear[span:] += gear[:-span] << np.uint32(span)
        span *= 2
    wide = np.flatnonzero(data >= 0xE0)
    code = (data[wide].astype(np.int64) & 15) << 12 | (data[wide + 1].astype(np.int64) & 63) << 6 | data[wide + 2] & 63
    code[data[wide] >= 0xF0] = 0  # four bytes: neither a mark nor in these scripts
    length = word_start * _WORD
    length[wide] = np.where(_UNSPACED[code] > 0, _UNSPACED[code], length[wide])
    may_cut = word_start.copy()
    may_cut[wide[~_MARK[code]]] = True
    at = np.flatnonzero(may_cut)
    of = texts.text_of(at)
    at, of = (x[at - texts.offsets[of] >= _MEMORY] for x in (at, of))
    value = gear[at - 1]
    lowest = np.ones(len(at), bool)
    for d in range(1, min(REACH + 1, len(at))):
        near = of[d:] == of[:-d]
        lowest[d:] &= ~near | (value[d:] < value[:-d])
        lowest[:-d] &= ~near | (value[:-d] <= value[d:])
    full = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    starts = np.union1d(full, at[lowest])
    words, length = (np.add.reduceat(x.astype(np.int64), starts) for x in (word_start, length))
    return starts, texts.text_of(starts), words, length


# Most places of repeated chunks that are sent to all tasks.
SHARED_PLACES = 5_000_000


def _places(texts: Texts) -> tuple[np.ndarray, ...]:
    """The chunks with their place in their text."""
    starts, of, words, length = chunks(texts)
    first = np.searchsorted(of, np.arange(len(texts)))
    return starts, of, words, length, np.arange(len(of)) - first[of]


def _digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every chunk that is not only white space: (digest, id, place). White space of any kind counts alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            texts = Texts.of(batch.column(text))
            starts, of, _, _, place = _places(texts)
            digest = segment_hashes(np.where(SPACE[texts.data], np.uint64(0), BYTE[texts.data]), starts)
            full = np.add.reduceat(~SPACE[texts.data], starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
            ids = batch.column(key).take(pa.array(of[full]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest[full].view(np.int64)), ids, pa.array(place[full].astype(np.int32))], ["digest", "id", "place"]
            )

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, "digest long, id long, place int")


def _runs(of: np.ndarray, length: np.ndarray, repeated: np.ndarray, least: int) -> np.ndarray:
    """The repeated chunks that lie in runs of at least ``least`` words within a text."""
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (repeated[1:] != repeated[:-1])
    run = np.cumsum(new) - 1
    return repeated & (np.bincount(run, length)[run] >= least * _WORD)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = RUN_WORDS) -> DataFrame:
    """All rows and columns, with repeated passages cut out of ``text``, and ``removed_words``.

    Each chunk stays where it occurs first: in the text with the smallest key,
    at its first place. Repeats within a text count too. Texts without repeats
    are returned as they are, a null text as null; a text that is wholly a repeat becomes empty.
    Keys are integers; rows that share a key are cut alike. A column named ``removed_words`` is replaced.
    """
    docs = docs.drop("removed_words")
    found = written(_digests(docs, key, text), "chunks")
    seen = found.groupBy("digest").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
    seen = written(seen.where("n > 1").select("digest", "first"), "repeated-chunks")
    again = found.join(seen, "digest").where(F.struct("id", "place") != F.col("first")).select("id", "place")
    again = written(again.groupBy(F.col("id").alias("__id")).agg(F.collect_set("place").alias("__places")), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            places = batch.column("__places")
            texts = Texts.of(batch.column(text))
            starts, of, words, length, place = _places(texts)
            first = np.searchsorted(of, np.arange(len(texts)))
            repeated = np.zeros(len(of), bool)
            repeated[first[pc.list_parent_indices(places).to_numpy()] + pc.list_flatten(places).to_numpy()] = True
            cut = _runs(of, length, repeated, least)
            removed = np.bincount(of[cut], words[cut], len(texts)).astype(np.int64)
            column = batch.column(text).to_pylist()
            kept = np.repeat(~cut, np.diff(starts, append=len(texts.data)))
            for i in np.unique(of[cut]):
                own = slice(texts.offsets[i], texts.offsets[i + 1])
                column[i] = texts.data[own][kept[own]].tobytes().decode()
            at = batch.schema.get_field_index(text)
            batch = batch.set_column(at, text, pa.array(column, batch.schema.field(at).type))
            yield batch.drop_columns(["__places"]).append_column("removed_words", pa.array(removed))

    # Where few chunks go, their places travel to the texts, not the texts to them.
    sent = again.agg(F.coalesce(F.sum(F.size("__places")), F.lit(0))).first()[0] <= SHARED_PLACES
    joined = docs.join(F.broadcast(again) if sent else again, F.col(key).cast("long") == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(run, T.StructType([*docs.schema, T.StructField("removed_words", T.LongType())]))
