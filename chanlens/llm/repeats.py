"""Passages that several documents share, found with a sparse suffix array.

A suffix starts at every word run whose hash is the smallest in its window, so equal passages
keep suffixes at equal places whatever surrounds them.  Suffixes are sorted by the hash of
their first words, and those that begin alike by the words that follow, then by those that go
before.  In each order the neighbours of a suffix tell how far it matches any other on that side.
It is then extended to the length of a passage, some words to the left and the rest to the right,
only where both sides allow it, and the passages this gives are compared.  A window is as wide as
the shortest passage minus one word run, so every passage of that length holds a suffix and is one
of its extensions.  Where a text repeats a few words over and over, a suffix starts at every
repetition; those with the same words all around them are kept as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.llm.arrays import Words, WordReader, constants, grams, mix, text_parts
from chanlens.llm.graph import settle
from chanlens.llm.rows import packed, unpacked

LEAST_WORDS = 50
LEADING_WORDS = 25


def with_key(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text``: rows with the same id and text are one document."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def suffix_starts(docs: DataFrame, least_words: int = LEAST_WORDS,
                  leading_words: int = LEADING_WORDS) -> DataFrame:
    """``key, doc_id, grams, places, lasts``: each document's suffixes and their first words' hashes.

    A suffix that a text goes on repeating starts at its place for the first time, and at its
    last for the last time.
    """
    window = least_words - leading_words + 1

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            lists = []
            for part in text_parts(batch.column("text")):
                words = reader.read(part)
                hashes, at = grams(words, leading_words)
                first = np.searchsorted(words.row, words.row[at])
                chosen = minimisers(hashes, words.row[at], window)
                fresh = ~repeated(words, at[chosen], least_words - leading_words, leading_words)
                last, chosen = at[chosen[np.roll(fresh, -1)]], chosen[fresh]
                sizes = np.bincount(words.row[at[chosen]], minlength=part.stop - part.first)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lists.append((pa.ListArray.from_arrays(ends, pa.array(hashes[chosen].view(np.int64))),
                              *(pa.ListArray.from_arrays(
                                  ends, pa.array((x - first[chosen]).astype(np.int32)))
                                for x in (at[chosen], last))))
            if lists:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("doc_id"),
                     *(pa.concat_arrays(x) for x in zip(*lists))],
                    ["key", "doc_id", "grams", "places", "lasts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_key(docs).mapInArrow(
        select, f"key long, doc_id {kind}, grams array<long>, places array<int>, lasts array<int>")


def repeated(words: Words, start: np.ndarray, reach: int, leading_words: int) -> np.ndarray:
    """Which suffixes have the same words as the one before them, from ``reach`` words before their
    start to ``reach`` words after their first ones."""
    same = np.arange(1, len(start))
    for k in range(-reach, leading_words + reach):
        one, two = start[same - 1] + k, start[same] + k
        inside = (one >= 0) & (two < len(words.row))
        same, one, two = same[inside], one[inside], two[inside]
        row = words.row[start[same]]
        same = same[(words.hash[one] == words.hash[two]) & (words.row[one] == row) & (words.row[two] == row)]
    found = np.zeros(len(start), bool)
    found[same] = True
    return found


def minimisers(hashes: np.ndarray, row: np.ndarray, window: int) -> np.ndarray:
    """Indices of the first smallest hash among some ``window`` consecutive ones of one row."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least, place, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < window:
        step = min(span, window - span)
        lower = least[step:] < least[:-step]
        place = np.where(lower, place[step:], place[:-step])
        least = np.minimum(least[:-step], least[step:])
        span += step
    return np.unique(place[row[:len(place)] == row[window - 1:]])


def begun_alike(suffixes: DataFrame) -> DataFrame:
    """The rows of ``key, gram, place, last`` whose first words another document has too.

    Suffixes are sorted by their first words, then by document, so one that begins like another
    document's has it in its run of equal rows.  A run at the edge of a batch may go on in the next
    one and stays whole; comparing the words around its suffixes settles it.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gram, key = batch.column("gram").to_numpy(), batch.column("key").to_numpy()
                starts = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
                ends = np.append(starts[1:], len(gram))
                several = key[starts] != key[ends - 1]
                several[[0, -1]] = True
                yield batch.filter(pa.array(np.repeat(several, ends - starts)))

    return sorted_by(suffixes, "gram", "key").mapInArrow(keep, suffixes.schema)


def packed_words(words: np.ndarray) -> pa.Array:
    """One binary value per row: three bytes of every word's hash, the first word first."""
    data = np.ascontiguousarray(words.view(np.uint8).reshape(*words.shape, 4)[..., :3])
    size = 3 * words.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(size), len(words), [None, pa.py_buffer(data)]).cast(pa.binary())


def unpacked_words(column: pa.Array, reach: int) -> np.ndarray:
    data = np.zeros((len(column), reach, 4), np.uint8)
    data[..., :3] = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), reach, 3)
    return data.view(np.uint32)[..., 0]


def matched(gram: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many of its ``words`` each suffix shares with a neighbour, if both begin alike.

    In sorted rows no other suffix shares more.  The first and last row, whose other neighbour is
    not at hand, may share them all.
    """
    alike = (words[1:] == words[:-1]) & (gram[1:] == gram[:-1])[:, None]
    shared = np.pad(np.logical_and.accumulate(alike, axis=1).sum(axis=1), 1, constant_values=words.shape[1])
    return np.maximum(shared[:-1], shared[1:])


def contexts(found: DataFrame, least_words: int, leading_words: int) -> DataFrame:
    """One row per suffix in ``places``, with hashes of the words before and after its start."""
    reach = least_words - leading_words

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for part in text_parts(batch.column("text")):
                words = reader.read(part)
                hashes, at = grams(words, leading_words)
                places = batch.column("places").slice(part.first, part.stop - part.first)
                sizes = places.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                row = np.repeat(np.arange(len(sizes)), sizes)
                place, last = (places.flatten().field(x).to_numpy() for x in ("place", "last"))
                start = np.searchsorted(words.row, row) + place
                short = (words.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                around = np.zeros((2, len(start), reach), np.uint32)
                for k in range(reach):
                    for side, other in ((0, start - 1 - k), (1, start + leading_words + k)):
                        inside = (other >= 0) & (other < len(words.row))
                        inside[inside] = words.row[other[inside]] == row[inside]
                        around[side, inside, k] = short[other[inside]]
                key = batch.column("key").slice(part.first).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[np.searchsorted(at, start)].view(np.int64)), key,
                     pa.array(place, pa.int32()), pa.array(last, pa.int32()),
                     *map(packed_words, around)],
                    ["gram", "key", "place", "last", "before", "after"])

    return found.select("key", "text", "places").mapInArrow(
        surround, "gram long, key long, place int, last int, before binary, after binary")


def sorted_by(suffixes: DataFrame, *order: str) -> DataFrame:
    """The suffixes in one order over all partitions.

    An order that ends with the key keeps a passage that very many documents hold from landing in
    one partition.
    """
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def with_match_after(suffixes: DataFrame, reach: int) -> DataFrame:
    """Add ``right``: how many words after its first ones a suffix can share with another."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shared = matched(batch.column("gram").to_numpy(), unpacked_words(batch.column("after"), reach))
                yield batch.append_column("right", pa.array(shared.astype(np.int32)))

    return sorted_by(suffixes, "gram", "after", "key").mapInArrow(
        measure, "gram long, key long, place int, last int, before binary, after binary, right int")


def compare_neighbours(suffixes: DataFrame, least_words: int, leading_words: int) -> DataFrame:
    """Extend sorted suffixes to ``least_words`` where they match others, and compare the passages.

    Gives ``key, start, stop, other, later``: words, end exclusive, that the document ``other``
    holds as well; ``later`` if that one has a lower key.  Suffixes that begin alike may lie in
    several batches or partitions.  For the first and last kind of each batch, the lowest holder
    of every extension therefore comes back undecided, with the extension's hash as ``passage``
    and the highest holder as ``other``; ``decided`` compares these across batches.
    """
    reach = least_words - leading_words
    names = ["key", "start", "stop", "other", "later", "passage"]

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from compared(batch)

    def compared(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = batch.num_rows
        gram, key, place, last = (batch.column(c).to_numpy() for c in ("gram", "key", "place", "last"))
        split = (gram == gram[0]) | (gram == gram[-1])
        words, sums = [], []
        for side, seed in (("before", 31), ("after", 37)):
            found = unpacked_words(batch.column(side), reach)
            words.append(found)
            sums.append(np.pad(np.cumsum(found * constants(reach, seed), axis=1), ((0, 0), (1, 0))))
        before, after = matched(gram, words[0]), batch.column("right").to_numpy()
        first, later = np.zeros((2, n, reach + 1), bool)
        other = np.zeros((n, reach + 1), np.int64)
        for left in range(reach + 1):
            right = reach - left
            inside = (left <= before) & (right <= after)
            for side, count in ((0, left), (1, right)):
                if count:
                    inside &= words[side][:, count - 1] != 0
            at = np.flatnonzero(inside)
            if not len(at):
                continue
            passage = mix(gram[at].view(np.uint64) + sums[0][at, left] + sums[1][at, right])
            order = np.argsort(passage)
            at, passage = at[order], passage[order]
            starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
            sizes = np.diff(np.append(starts, len(at)))
            low, high = (np.repeat(f.reduceat(key[at], starts), sizes) for f in (np.minimum, np.maximum))
            is_later = low < key[at]
            later[at, left] = is_later
            first[at, left] = ~is_later & (high > low) & ~split[at]
            other[at, left] = np.where(is_later, low, high)
            open_ = np.flatnonzero(split[at] & ~is_later)
            start, stop = place[at[open_]] - left, last[at[open_]] - left + least_words
            yield spans(key[at[open_]], start, stop, high[open_], None, passage[open_])
        for chosen, is_later in ((first, False), (later, True)):
            edges = np.diff(np.pad(chosen, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, least = np.nonzero(edges == 1)
            most = np.nonzero(edges == -1)[1] - 1
            yield spans(key[row], place[row] - most, last[row] - least + least_words,
                        other[row, least], is_later, None)

    def spans(key, start, stop, other, later: bool | None, passage) -> pa.RecordBatch:
        n = len(key)
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(other),
             pa.nulls(n, pa.bool_()) if later is None else pa.array(np.full(n, later)),
             pa.nulls(n, pa.int64()) if passage is None else pa.array(passage.view(np.int64))], names)

    ordered = sorted_by(with_match_after(suffixes, reach), "gram", "before", "key")
    return ordered.mapInArrow(
        extend, "key long, start int, stop int, other long, later boolean, passage long")


def decided(compared: DataFrame) -> DataFrame:
    """``key, start, stop, other, later`` of all shared words, also those shared across batches."""
    alike = Window.partitionBy("passage")
    undecided = (compared.where("passage is not null")
                 .withColumn("low", F.min("key").over(alike))
                 .withColumn("high", F.max("other").over(alike)).where("low < high"))
    later = F.col("low") < F.col("key")
    return compared.where("passage is null").drop("passage").union(undecided.select(
        "key", "start", "stop", F.when(later, F.col("low")).otherwise(F.col("high")), later))


def joined_spans(found: DataFrame) -> DataFrame:
    """``key, other, repeats, cuts``: the spans of each document, overlapping ones joined.

    ``repeats`` are all passages of a document that another one holds too, ``cuts`` those that
    a document earlier in the order of keys holds.
    """
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

    def union(spans: pa.StructArray, row: np.ndarray, rows: int) -> pa.ListArray:
        start, stop = (spans.field(n).to_numpy().astype(np.int64) for n in ("start", "stop"))
        order = np.lexsort((start, row))
        row, start, stop = row[order], start[order], stop[order]
        reach = np.maximum.accumulate((row << 32) + stop)
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] << 32) + start[1:] > reach[:-1]
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        row, start, stop = row[first], start[first], reach[last] & 0xFFFFFFFF
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (start, stop)], fields=list(span)))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = batch.column("spans"), batch.num_rows
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            row, spans = np.repeat(np.arange(rows), sizes), lists.flatten()
            later = spans.field("later").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("other"), union(spans, row, rows),
                 union(spans.filter(pa.array(later)), row[later], rows)],
                ["key", "other", "repeats", "cuts"])

    lists = found.groupBy("key").agg(
        F.max_by("other", F.col("stop") - F.col("start")).alias("other"),
        F.collect_list(F.struct("start", "stop", "later")).alias("spans"))
    kind = "array<struct<start:int,stop:int>>"
    return lists.mapInArrow(join, f"key long, other long, repeats {kind}, cuts {kind}")


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS,
                    leading_words: int = LEADING_WORDS) -> tuple[DataFrame, DataFrame]:
    """Passages per document key (see ``joined_spans``), and ``key, doc_id`` of all documents.

    A passage is a run of words, each of which lies in a run of ``least_words`` or more that
    another document holds as well, however many documents share it.  Words are split at
    ASCII white space and compared as they are.  Null and short texts hold no passages.
    """
    starts = settle(suffix_starts(docs, least_words, leading_words))
    flat = starts.select("key", F.explode(F.arrays_zip("grams", "places", "lasts")).alias("x")).select(
        "key", F.col("x.grams").alias("gram"), F.col("x.places").alias("place"), F.col("x.lasts").alias("last"))
    hits = (begun_alike(flat).groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("place", "last"))).alias("places")))
    suffixes = contexts(with_key(docs).join(hits, "key"), least_words, leading_words)
    spans = joined_spans(decided(settle(compare_neighbours(suffixes, least_words, leading_words))))
    return spans, starts.select("key", "doc_id").distinct()


def cut_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document keeps; no row is dropped.

    "Earlier" follows a hash of id and text, so one holder of each passage keeps it.
    """
    spans, _ = shared_passages(docs, least_words)
    rows = packed(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    marked = rows.join(spans.select("key", "cuts"), "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            texts, cuts = batch.column("text").to_pylist(), batch.column("cuts")
            for at in np.flatnonzero(pc.greater(pc.fill_null(pc.list_value_length(cuts), 0), 0)):
                part = next(text_parts(batch.column("text").slice(at, 1)))
                words, data = reader.read(part), part.data.tobytes()
                start, kept, done = np.append(words.start, len(data)), [], 0
                for span in cuts[at].as_py():
                    kept.append(data[done:start[span["start"]]])
                    done = start[span["stop"]]
                texts[at] = b"".join([*kept, data[done:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kind = marked.schema["row"].dataType.simpleString()
    cleaned = marked.select("row", "row.text", "cuts").mapInArrow(cut, f"row {kind}, text string")
    return unpacked(cleaned, F.col("text"))
