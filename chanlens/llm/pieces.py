"""SentencePiece encoding and decoding on numpy arrays, for whole text columns.

Words of equal length are segmented together.  Hashes of all their substrings are looked up
among the sorted hashes of the vocabulary's pieces, which gives a table of piece by start and
length.  A unigram vocabulary is solved on it as a shortest path: position by position the
best predecessor is a maximum over piece lengths, and its choice is kept as backpointer.  A
merge (BPE) vocabulary defines its segmentation by the order of merges instead, so there the
best-ranked pair of each word is merged step by step on the same table.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from chanlens.llm.arrays import FACTOR, WRAP, mix

SPACE = "▁"
# White space starts a word and never follows other characters inside a piece.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CELLS = 1 << 21
LONG_WORD = 64
UNKNOWN_PENALTY = 10.0


class Pieces(NamedTuple):
    """A vocabulary: sorted hashes of its pieces, their ids and scores, and how ids decode."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    merges: bool
    unknown: int
    byte_ids: np.ndarray
    texts: list[bytes]


def load(model_file: str) -> Pieces:
    """Read a model that marks spaces with ``SPACE``, keeps them all and normalises nothing.

    Merge vocabularies score their pieces with whole numbers, the order of merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i)
                                      or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    bytes_ = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
    texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else b"" if model.is_control(i) else b" \xe2\x81\x87 " if model.is_unknown(i)
             else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
    return build([model.id_to_piece(i) for i in plain], plain, scores,
                 merges=all(score == int(score) for score in scores),
                 unknown=model.unk_id(), byte_ids=[bytes_.get(b, model.unk_id()) for b in range(256)],
                 texts=texts)


def build(pieces: list[str], ids: list[int], scores: list[float], merges: bool, unknown: int,
          byte_ids: list[int], texts: list[bytes]) -> Pieces:
    keys = np.array([key(piece) for piece in pieces], np.uint64)
    order = np.argsort(keys)
    return Pieces(keys[order], np.array(ids)[order], np.array(scores, float)[order],
                  max(map(len, pieces)), merges, unknown, np.array(byte_ids), texts)


def key(piece: str) -> np.uint64:
    """The hash that ``Segmenter.table`` computes for the same characters."""
    total = sum((ord(c) + 1) * pow(FACTOR, k, WRAP) for k, c in enumerate(piece)) % WRAP
    return mix(np.array([total], np.uint64))[0]


class Segmenter:
    """Cuts words into pieces."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.power = np.array([pow(FACTOR, k, WRAP) for k in range(LONG_WORD + 1)], np.uint64)
        self.back = np.array([pow(FACTOR, -k, WRAP) for k in range(LONG_WORD + 1)], np.uint64)
        # Where the keys with the same first 20 bits begin, and the most that share them.
        bounds = np.searchsorted(pieces.keys >> np.uint64(44), np.arange((1 << 20) + 1))
        self.bucket = bounds[:-1].astype(np.int32)
        self.filled = bounds[1:] > bounds[:-1]
        self.deepest = int(np.diff(bounds).max())
        self.padded = np.append(pieces.keys, np.zeros(self.deepest, np.uint64))

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words one after the other, and how many each word has."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        word, start, piece = [], [], []
        for size in np.unique(length[length <= LONG_WORD]):
            group = np.flatnonzero(length == size)
            step = max(1, CELLS // (int(size) * min(int(size), self.pieces.longest)))
            for low in range(0, len(group), step):
                some = group[low:low + step]
                codes = np.frombuffer("".join(words[k] for k in some).encode("utf-32-le", "replace"),
                                      np.uint32).reshape(len(some), size)
                table = self.table(codes)
                cut = self.merged(table) if self.pieces.merges else self.shortest(table)
                at, first, found = self.spelled(codes, table, cut)
                word.append(some[at])
                start.append(first)
                piece.append(found)
        for at in np.flatnonzero(length > LONG_WORD):
            found = self.long(words[at])
            word.append(np.full(len(found), at))
            start.append(np.arange(len(found)))
            piece.append(np.array(found))
        if not word:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, start, piece = map(np.concatenate, (word, start, piece))
        order = np.lexsort((start, word))
        return piece[order], np.bincount(word, minlength=len(words))

    def table(self, codes: np.ndarray) -> np.ndarray:
        """Index of the piece, or -1, by word, start and length less one."""
        n, size = codes.shape
        sums = np.zeros((n, size + 1), np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.power[:size], axis=1, out=sums[:, 1:])
        out = np.full((n, size, min(size, self.pieces.longest)), -1, np.int32)
        for k in range(out.shape[2]):
            hashes = mix((sums[:, k + 1:] - sums[:, :size - k]) * self.back[:size - k])
            hashes = hashes.ravel()
            cell = np.flatnonzero(self.filled[hashes >> np.uint64(44)])
            wanted = hashes[cell]
            place, found = self.bucket[wanted >> np.uint64(44)], np.full(len(cell), -1, np.int32)
            for step in range(self.deepest):
                found = np.where(self.padded[place + step] == wanted, place + step, found)
            out[cell // (size - k), cell % (size - k), k] = found
        return out

    def shortest(self, table: np.ndarray) -> np.ndarray:
        """Length of the piece at each start on the path with the largest sum of scores, else 0."""
        n, size, longest = table.shape
        score = np.where(table >= 0, self.pieces.scores[table], -np.inf)
        unknown = self.pieces.scores.min() - UNKNOWN_PENALTY
        score[:, :, 0] = np.where(table[:, :, 0] >= 0, score[:, :, 0], unknown)
        best, back = np.zeros((n, size + 1)), np.zeros((n, size + 1), np.int64)
        for end in range(1, size + 1):
            lengths = np.arange(min(end, longest))
            total = best[:, end - 1 - lengths] + score[:, end - 1 - lengths, lengths]
            back[:, end] = total.argmax(axis=1) + 1
            best[:, end] = total.max(axis=1)
        cut, at, row = np.zeros((n, size), np.int64), np.full(n, size), np.arange(n)
        while len(row):
            length = back[row, at]
            at = at - length
            cut[row, at] = length
            row, at = row[at > 0], at[at > 0]
        return cut

    def merged(self, table: np.ndarray) -> np.ndarray:
        """Length of the piece at each start after all merges, the best and leftmost first."""
        n, size, longest = table.shape
        rank = np.append(-self.pieces.scores, np.inf).astype(np.float32)[table]
        end = np.tile(np.append(np.arange(1, size + 1), size), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        pair = np.full((n, size), np.inf, np.float32)
        if longest > 1:
            pair[:, :-1] = rank[:, :-1, 1]

        def renew(row: np.ndarray, at: np.ndarray) -> None:
            middle = end[row, at]
            length = end[row, middle] - at
            fits = (middle < size) & (length <= longest)
            pair[row, at] = np.where(fits, rank[row, at, np.minimum(length, longest) - 1], np.inf)

        row = np.arange(n)
        while len(row):
            at = pair[row].argmin(axis=1)
            going = pair[row, at] < np.inf
            row, at = row[going], at[going]
            middle = end[row, at]
            last = end[row, middle]
            end[row, at], before[row, last], pair[row, middle] = last, at, np.inf
            end[row, middle] = np.where(middle < size, -1, size)
            renew(row, at)
            left = before[row, at] >= 0
            renew(row[left], before[row, at][left])
        return np.where(end[:, :size] > 0, end[:, :size] - np.arange(size), 0)

    def spelled(self, codes: np.ndarray, table: np.ndarray,
                cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, order and id of every piece; a character without one is spelled in bytes."""
        word, start = np.nonzero(cut)
        piece = table[word, start, cut[word, start] - 1]
        known = piece >= 0
        out = [(word[known], start[known] * 8, self.pieces.ids[piece[known]])]
        for w, s in zip(word[~known], start[~known]):
            ids = self.bytes(chr(codes[w, s]))
            out.append((np.full(len(ids), w), s * 8 + np.arange(len(ids)), np.array(ids)))
        return tuple(map(np.concatenate, zip(*out)))

    def bytes(self, char: str) -> list[int]:
        ids = [int(self.pieces.byte_ids[b]) for b in char.encode("utf-8", "replace")]
        return [self.pieces.unknown] if self.pieces.unknown in ids else ids

    def long(self, word: str) -> list[int]:
        """Ids of one long word: a heap holds its possible merges; or the path over its length."""
        size, longest = len(word), self.pieces.longest
        found = {}

        def piece(low: int, high: int) -> int:
            text = word[low:high]
            if text not in found:
                place = int(np.searchsorted(self.pieces.keys, key(text)))
                known = place < len(self.pieces.keys) and self.pieces.keys[place] == key(text)
                found[text] = place if known else -1
            return found[text]

        end, before = list(range(1, size + 1)), list(range(-1, size))
        if self.pieces.merges:
            heap = []

            def offer(low: int) -> None:
                high = end[end[low]] if low >= 0 and end[low] < size else size + 1
                if high <= size and high - low <= longest and piece(low, high) >= 0:
                    heapq.heappush(heap, (-self.pieces.scores[piece(low, high)], low, end[low], high))

            for low in range(size):
                offer(low)
            while heap:
                _, low, middle, high = heapq.heappop(heap)
                if end[low] == middle and middle < size and end[middle] == high:
                    end[low], end[middle] = high, 0
                    before[high] = low
                    offer(low)
                    offer(before[low])
        else:
            best, back = [0.0] + [-np.inf] * size, [0] * (size + 1)
            for high in range(1, size + 1):
                for low in range(max(0, high - longest), high):
                    at = piece(low, high)
                    score = (self.pieces.scores[at] if at >= 0 else -np.inf if high - low > 1
                             else self.pieces.scores.min() - UNKNOWN_PENALTY)
                    if best[low] + score > best[high]:
                        best[high], back[high] = best[low] + score, low
            high = size
            while high:
                end[back[high]] = high
                high = back[high]
        ids, at = [], 0
        while at < size:
            known = piece(at, end[at])
            ids += [int(self.pieces.ids[known])] if known >= 0 else self.bytes(word[at])
            at = end[at]
        return ids


class Vocabulary(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def split(text: str) -> list[str]:
    """The words of a text that is not empty, each without the space mark that it begins with."""
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


class Encoder:
    """Encodes texts, cutting each word once as long as it remembers no more than ``most`` words."""

    def __init__(self, pieces: Pieces, most: int = 250_000) -> None:
        self.segmenter, self.most = Segmenter(pieces), most
        self.forget()

    def forget(self) -> None:
        self.seen = Vocabulary()
        self.ids, self.first, self.size = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        if len(self.seen) > self.most:
            self.forget()
        known, number = len(self.seen), []
        for text in texts:
            words = split(text) if text else []
            number.append(np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words)))
        ids, size = self.segmenter.ids([SPACE + word for word in islice(self.seen, known, None)])
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.ids = np.concatenate([self.ids, ids])
        self.size = np.concatenate([self.size, size])
        word = np.concatenate([*number, np.zeros(0, np.int64)])
        total = self.size[word]
        shift = np.repeat(self.first[word] - (np.cumsum(total) - total), total)
        ends = np.concatenate([[0], np.cumsum(total)])[np.cumsum([0, *map(len, number)])]
        return self.ids[np.arange(len(shift)) + shift], np.diff(ends)


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; a null text counts as empty and has no ids."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                ids, size = encoder.encode(part.column("text").to_pylist())
                ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``; null ids give an empty text."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.array([len(t) for t in pieces.texts])
        first, letters = np.cumsum(size) - size, np.frombuffer(b"".join(pieces.texts), np.uint8)
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int64)
                total = size[ids]
                shift = np.repeat(first[ids] - (np.cumsum(total) - total), total)
                text = letters[np.arange(len(shift)) + shift].tobytes().decode("utf-8", "replace")
                texts.append(text[1:] if text[:1] == " " else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.mapInArrow(decoded, f"{kinds}, text string")
