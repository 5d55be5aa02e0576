"""Spelling variants: words of a corpus that differ from a far more frequent one by one letter.

Near words are found through lists of the words holding a gram at a place.  Grams vary in length:
a gram that many words hold is made longer, up to ``LONGEST`` letters, so that lists stay short.
One edit changes only the grams that cover its place.  A word therefore reads the lists of its
rarest grams, just so many that no single edit could have changed them all; every near word is in
one of them.  The distance of each word found there is then measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.llm.arrays import Part, WordReader, text_parts
from chanlens.llm.graph import settle

LEAST_LETTERS, LEAST_COUNT, TIMES = 6, 5, 5
SHORTEST, LONGEST = 3, 5
# Words with a gram beyond which it is worth making it longer.
COMMON = 50
PART_BYTES = 1 << 22


def letters_only(part: Part) -> Part:
    """The part in lower case (A-Z only), with blanks for all but A-Z and the letters from À to ÿ.

    In UTF-8 the latter are two bytes, the first of which is 0xC3.
    """
    data, wide = part.data, part.data == 0xC3
    upper = (data >= ord("A")) & (data <= ord("Z"))
    kept = upper | ((data >= ord("a")) & (data <= ord("z"))) | wide
    kept[1:] |= wide[:-1]
    return part._replace(data=np.where(kept, data | (upper.astype(np.uint8) << 5), np.uint8(32)))


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n`` for every word of ``least_letters`` or more: how often all texts hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for part in map(letters_only, text_parts(batch.column("text"), PART_BYTES)):
                words = reader.read(part)
                wide = np.append(np.int32(0), np.cumsum(part.data == 0xC3, dtype=np.int32))
                long = words.end - words.start - wide[words.end] + wide[words.start] >= least_letters
                _, first, times = np.unique(words.hash[long], return_index=True, return_counts=True)
                start, end = words.start[long][first], words.end[long][first]
                ends = np.append(0, np.cumsum(end - start))
                at = np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])
                text = pa.LargeStringArray.from_buffers(
                    len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part.data[at]))
                yield pa.RecordBatch.from_arrays([text.cast(pa.string()), pa.array(times)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def chosen_grams(holders: list[list[int]]) -> tuple[list[int], list[int]]:
    """The length of the gram at each place of a word, and the places whose lists to read.

    ``holders[place]`` says how many words hold the gram of each length there, 0 for few; lengths
    that the word's end cuts off are missing.  A gram is as short as it can be while few hold it.
    Places are taken from the rarest gram on, skipping those that any edit changing all grams
    taken so far would change as well.
    """
    sizes = [next((k for k, n in enumerate(counts) if not n), len(counts) - 1) for counts in holders]
    order = sorted(range(len(sizes)), key=lambda place: (holders[place][sizes[place]], -sizes[place], place))
    low, high, places = 0, len(sizes) + LONGEST, []
    for place in order:
        left, right = max(low, place), min(high, place + SHORTEST + sizes[place])
        if (left, right) != (low, high):
            places.append(place)
            low, high = left, right
        if low >= high:
            break
    return [SHORTEST + k for k in sizes], places


def with_grams(words: DataFrame) -> DataFrame:
    """``word, n, marked, sizes, places``: the word between end marks, with its ``chosen_grams``."""
    marked = words.withColumn("marked", F.concat(F.lit("^"), "word", F.lit("$")))
    gram = F.expr("substring(marked, place + 1, size)")
    cut = marked.select("word", F.length("marked").alias("length"), "marked", F.explode(
        F.sequence(F.lit(0), F.length("marked") - SHORTEST)).alias("place"))
    cut = (cut.select("*", F.explode(F.sequence(F.lit(SHORTEST), F.least(
        F.lit(LONGEST), F.col("length") - F.col("place")))).alias("size"))
        .select("word", "place", "size", gram.alias("gram")))
    common = cut.groupBy("gram").agg(F.count("*").alias("holders")).where(F.col("holders") > COMMON)
    held = (cut.join(common, "gram").groupBy("word")
            .agg(F.collect_list(F.struct("place", "size", "holders")).alias("common")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for word, common in zip(batch.column("marked").to_pylist(), batch.column("common").to_pylist()):
                holders = [[0] * (min(LONGEST, len(word) - place) - SHORTEST + 1)
                           for place in range(len(word) - SHORTEST + 1)]
                for gram in common or ():
                    holders[gram["place"]][gram["size"] - SHORTEST] = gram["holders"]
                size, place = chosen_grams(holders)
                sizes.append(size)
                places.append(place)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("word", "n", "marked")), pa.array(sizes, pa.list_(pa.int32())),
                 pa.array(places, pa.list_(pa.int32()))], ["word", "n", "marked", "sizes", "places"])

    return marked.join(held, "word", "left").select("word", "n", "marked", "common").mapInArrow(
        choose, "word string, n long, marked string, sizes array<int>, places array<int>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` one inserted, deleted or replaced letter apart.

    A near word holds an unchanged gram at the same place from its start or from its end; lists are
    kept by place and length of the word, so the two differ by one place at most.
    """
    cut = settle(with_grams(words))
    length, gram = F.length("marked"), F.expr("substring(marked, place + 1, sizes[place])")
    lists = (cut.select("*", F.posexplode("sizes").alias("place", "size"))
             .select(gram.alias("gram"), "place", length.alias("length"),
                     F.col("word").alias("near"), F.col("n").alias("near_n")))
    moves = F.array(*[F.struct(F.lit(place).alias("place"), F.lit(size).alias("length"))
                      for place, size in ((0, 0), (0, -1), (-1, -1), (0, 1), (1, 1))])
    read = (cut.select("*", F.explode("places").alias("place"))
            .select("word", gram.alias("gram"), "place", length.alias("length"), F.explode(moves).alias("move"))
            .select("word", "gram", (F.col("place") + F.col("move.place")).alias("place"),
                    (F.col("length") + F.col("move.length")).alias("length")))
    return (read.join(lists, ["gram", "place", "length"])
            .where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word of ``forms`` ends.

    Every round doubles the steps taken; forms lead to ever more frequent words, so there are few.
    """
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settle(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")))
        roots = moved.select("word", "root")
        if moved.where("on").isEmpty():
            return roots


def variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
             times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for all words of the texts of ``docs``.

    Words are runs of the letters A-Z and À-ÿ, told apart in lower case (A-Z only), if they have
    ``least_letters`` and the texts hold them ``least_count`` times.  ``form`` is the most frequent
    of the ``n_near`` near words, the first in code-point order of equal ones, if it is ``times`` as
    frequent as the word; ``root`` is reached by following forms, and is the word itself without
    one.  Null texts hold no words; repeated rows count as often as they stand there.
    """
    if least_letters < LONGEST + 1:
        raise ValueError(f"words need {LONGEST + 1} letters to keep a gram through every edit")
    words = settle(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    often = -F.col("best.order") >= times * F.col("n")
    known = settle(joined.select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, -F.col("best.order")).alias("form_n")))
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
