"""Pack tokenized documents into training sequences, neighbours in topic next to each other.

A document's words are hashed to a point in three dimensions, the point's place on a Hilbert
curve is its key, and documents are range-partitioned and sorted by it.  Every partition then
fills its sequences one after the other, cutting documents where a sequence is full.  What is
left at a partition's end goes into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.llm.arrays import WordReader, text_parts

SEQUENCE = 2048
END_OF_DOCUMENT = 1
AXES, LEVELS = 3, 10
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def encoder(ranks_file: str, special: dict[str, int]) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a file of ranks; ``special`` strings are single tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def hilbert_index(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row each, below ``2 ** levels``."""
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    bit = 1 << (levels - 1)
    while bit > 1:
        low = bit - 1
        for k in range(axes):
            flip = (x[k] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[k] ^= swap
        bit >>= 1
    for k in range(1, axes):
        x[k] ^= x[k - 1]
    turn, bit = np.zeros_like(x[0]), 1 << (levels - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(levels - 1, -1, -1):
        for k in range(axes):
            index = (index << 1) | ((x[k] >> level) & 1)
    return index


class Curve:
    """Keys along the curve; the low bits come from the text, so that ties spread evenly."""

    def __init__(self) -> None:
        self.reader = WordReader()

    def keys(self, texts: pa.Array, salt: np.ndarray) -> np.ndarray:
        keys = [np.zeros(0, np.int64)]
        for part in text_parts(texts):
            rows = part.stop - part.first
            words = self.reader.read(part)
            scale = np.sqrt(np.maximum(np.bincount(words.row, minlength=rows), 1))
            point = []
            for axis in range(AXES):
                pull = ((words.hash >> np.uint64(16 * axis)) & np.uint64(0xFFFF)).astype(np.float64)
                total = np.bincount(words.row, pull / 32768 - 1, rows) / scale
                point.append(np.clip((total + 2) * (1 << LEVELS) / 4, 0, (1 << LEVELS) - 1))
            keys.append(hilbert_index(np.stack(point, axis=1).astype(np.int64)))
        return (np.concatenate(keys) << 32) | (salt & 0xFFFFFFFF)


def pack(docs: DataFrame, ranks_file: str, special: dict[str, int] | None = None,
         with_ids: bool = True) -> DataFrame:
    """Cut the token ids of ``docs`` (``doc_id``, ``text``) into pieces of packed sequences.

    One row per piece: ``doc_id``; ``start`` and ``length`` within the document's ids, which
    end with ``END_OF_DOCUMENT``; ``ids`` (unless ``with_ids`` is false) and their CRC-32 as
    little-endian 32-bit numbers; ``doc_tokens``, the whole document's count; and the piece's
    ``sequence_id`` and ``offset``.  A null text counts as empty: one id.  Repeated rows are
    packed as often as they occur.
    """
    spark, special = docs.sparkSession, special or {}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    salted = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("salt"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve = Curve()
        for batch in batches:
            keys = curve.keys(batch.column("text"), batch.column("salt").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

    shares = [k / partitions for k in range(1, partitions)] or [0.5]
    bounds = np.array(salted.select("text", "salt").mapInArrow(place, "key long").agg(
        F.percentile_approx("key", shares, 10_000)).head()[0] or [], np.int64)
    bounds = bounds[:partitions - 1]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve, encode = Curve(), encoder(ranks_file, special)
        small = encode.n_vocab <= 1 << 16
        for batch in batches:
            keys = curve.keys(batch.column("text"), batch.column("salt").to_numpy())
            ids = [encode.encode_to_numpy(text.as_py() or "", allowed_special="all").astype(
                np.uint16 if small else np.uint32).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(bounds, keys, "right").astype(np.int32)),
                 pa.array(keys), batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array(np.full(len(keys), 2 if small else 4, np.int32))],
                ["part", "key", "doc_id", "ids", "width"])

    dealt = (salted.mapInArrow(tokenize, f"part int, key long, doc_id {kind}, ids binary, width int")
             .repartitionById(partitions, "part").sortWithinPartitions("part", "key"))
    fields = [("doc_id", docs.schema["doc_id"].dataType.simpleString()), ("start", "long"),
              ("length", "long"), ("ids_crc32", "long"), ("doc_tokens", "long"),
              ("sequence_id", "long"), ("offset", "long"), *[("ids", "array<int>")] * with_ids]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_pieces, filled, sequence = [], 0, None

        def rows(pieces: list) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            arrays = [pa.concat_arrays(columns[0])]
            arrays += [pa.array(columns[k], pa.int64()) for k in (1, 2)]
            arrays += [pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in columns[3]], pa.int64())]
            arrays += [pa.array(columns[k], pa.int64()) for k in (4, 5, 6)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(columns[2])])
                arrays.append(pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(columns[3]).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])

        for batch in batches:
            done = []
            for at in range(batch.num_rows):
                doc_id = batch.column("doc_id").slice(at, 1)
                kind = np.uint16 if batch.column("width")[at].as_py() == 2 else np.uint32
                ids = np.append(np.frombuffer(batch.column("ids")[at].as_buffer(), kind),
                                kind(END_OF_DOCUMENT))
                if sequence is None:
                    sequence = batch.column("part")[at].as_py() << 40
                start = 0
                while start < len(ids):
                    length = min(SEQUENCE - filled, len(ids) - start)
                    open_pieces.append((doc_id, start, length, ids[start:start + length], len(ids),
                                        sequence, filled))
                    start, filled = start + length, filled + length
                    if filled == SEQUENCE:
                        done += open_pieces
                        open_pieces, filled, sequence = [], 0, sequence + 1
                if len(done) > 4096:
                    yield rows(done)
                    done = []
            if done:
                yield rows(done)
        if open_pieces:
            yield rows(rest(open_pieces, filled, sequence))

    return dealt.mapInArrow(fill, ", ".join(f"{name} {kind}" for name, kind in fields))


def rest(pieces: list, filled: int, sequence: int) -> list:
    """Deal the pieces of an unfinished sequence anew, to lengths that are powers of two."""
    out, offset = [], 0
    room = 1 << (filled.bit_length() - 1)
    for doc_id, start, length, ids, total, _, _ in pieces:
        done = 0
        while done < length:
            step = min(room - offset, length - done)
            out.append((doc_id, start + done, step, ids[done:done + step], total, sequence, offset))
            done, offset = done + step, offset + step
            if offset == room:
                filled, offset, sequence = filled - room, 0, sequence + 1
                room = 1 << (filled.bit_length() - 1) if filled else 0
    return out
