"""Near-duplicate documents: an LSH forest finds candidates, exact Jaccard confirms them.

Every text is a set of word shingles.  Its MinHash values fill the paths of several prefix
tries, each kept as one sorted list.  Texts next to each other on a list that share a long
enough prefix become candidates; the prefix length starts at the full depth and is shortened
until a pair exactly at the threshold is found with the wanted probability.  Candidates form
clusters, and within a cluster the shingle sets of all texts are compared exactly, in blocks.
Links are counted per text, never listed as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.llm.arrays import WordReader, constants, shingles, text_parts
from chanlens.llm.graph import components, settle
from chanlens.llm.rows import packed, unpacked

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 32
DEPTH = 6
RECALL = 0.99999
BLOCK_TEXTS = 512


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair at ``threshold`` meets in some trie with ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, node, paths``: the text's fingerprint and its path in each trie.

    A path is one byte for the trie and two for each level.  A text without words has none.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, factors = WordReader(), constants(TREES * DEPTH, 23)
        for batch in batches:
            lists = []
            for part in text_parts(batch.column("text")):
                rows = part.stop - part.first
                found, row = shingles(reader.read(part), rows, shingle_words)
                filled, first = np.unique(row, return_index=True)
                path = np.zeros((len(filled), TREES, 1 + 2 * DEPTH), np.uint8)
                path[:, :, 0] = np.arange(TREES)
                if len(filled):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(found * factor, first)
                        tree, level = divmod(k, DEPTH)
                        path[:, tree, 1 + 2 * level] = (least * factor) >> np.uint64(56)
                        path[:, tree, 2 + 2 * level] = ((least * factor) >> np.uint64(48)) & np.uint64(255)
                sizes = np.zeros(rows, np.int64)
                sizes[filled] = TREES
                flat = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(1 + 2 * DEPTH), len(filled) * TREES, [None, pa.py_buffer(path.tobytes())])
                lists.append(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    flat.cast(pa.binary())))
            paths = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), paths], ["doc_id", "node", "paths"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed(docs).mapInArrow(sign, f"doc_id {kind}, node binary, paths array<binary>")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, node`` with a null text as empty; equal texts share a node."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("node"))


def neighbours(sorted_paths: DataFrame, length: int) -> DataFrame:
    """Link every row to the first one that shares its prefix within the partition.

    The first and last row of each partition come back with their path, so that a second
    call over those few rows links across partitions.
    """
    width = 1 + 2 * length

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, edge, last = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            node = np.array(batch.column("node").to_pylist(), object)
            path = batch.column("path").to_pylist()
            prefix = np.frombuffer(b"".join(p[:width] for p in path), f"V{width}")
            fresh = np.ones(len(node), bool)
            fresh[1:] = prefix[1:] != prefix[:-1]
            at = np.maximum.accumulate(np.where(fresh, np.arange(len(node)), 0))
            heads = node[at]
            if head is not None and head[0] == path[0][:width]:
                heads[at == 0] = head[1]
            keep = heads != node
            edge = edge or (path[0], node[0])
            last, head = (path[-1], node[-1]), (path[-1][:width], heads[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[keep], pa.binary()), pa.array(heads[keep], pa.binary()),
                 pa.nulls(int(keep.sum()), pa.binary())], ["a", "b", "path"])
        if edge:
            ends = [edge, last]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for _, n in ends], pa.binary()), pa.nulls(2, pa.binary()),
                 pa.array([p for p, _ in ends], pa.binary())], ["a", "b", "path"])

    return sorted_paths.mapInArrow(link, "a binary, b binary, path binary")


def candidate_links(signed: DataFrame, length: int) -> DataFrame:
    """``a, b``: links that connect all texts sharing a prefix of ``length`` in some trie."""
    spark = signed.sparkSession
    paths = signed.select("node", F.explode("paths").alias("path"))
    tries = (paths.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                      "path", "node").sortWithinPartitions("path", "node"))
    linked = settle(neighbours(tries, length))
    ends = (linked.where("path is not null").select(F.col("a").alias("node"), "path")
            .repartition(1).sortWithinPartitions("path", "node"))
    return linked.union(neighbours(ends, length)).where("b is not null").select("a", "b")


def shared_counts(found: np.ndarray, row: np.ndarray, left: np.ndarray,
                  right: np.ndarray) -> np.ndarray:
    """How many shingles each left text shares with each right one.

    ``found`` is sorted; shingles of a single text are left out, and the others are taken a
    few thousand at a time, each as one column of a matrix.
    """
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    column = np.cumsum(fresh) - 1
    shared = (np.bincount(column) > 1)[column] if len(column) else fresh
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    total = int(column[-1]) + 1 if len(column) else 0
    common = np.zeros((int(left.sum()), int(right.sum())))
    for low in range(0, total, 2048):
        high = min(low + 2048, total)
        inside = slice(*np.searchsorted(column, [low, high]))
        has = np.zeros((len(left), high - low), np.float32)
        has[row[inside], column[inside] - low] = 1
        common += has[left] @ has[right].T
    return common


def compare(threshold: float, shingle_words: int):
    """A function for one block pair of a cluster: links per text, and a tree of its links."""

    readers = []

    def compared(table: pa.Table) -> pa.Table:
        if not readers:
            readers.append(WordReader())
        table = table.combine_chunks()
        node = np.array(table.column("node").to_pylist(), object)
        _, once = np.unique(node, return_index=True)
        table, node = table.take(pa.array(once)), node[once]
        copies, block = (table.column(c).to_numpy() for c in ("copies", "block"))
        i, j = (table.column(c)[0].as_py() for c in ("i", "j"))
        found, row = [], []
        for part in text_parts(table.column("text").combine_chunks()):
            some, at = shingles(readers[0].read(part), part.stop - part.first, shingle_words)
            found.append(some)
            row.append(at + part.first)
        found, row = np.concatenate(found), np.concatenate(row)
        order = np.lexsort((row, found))
        found, row = found[order], row[order]
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        found, row = found[keep], row[keep]
        size = np.bincount(row, minlength=len(node)).astype(np.float64)
        left, right = block == i, block == j
        common = shared_counts(found, row, left, right)
        union = size[left][:, None] + size[right][None, :] - common
        close = (common > 0) & (common >= threshold * union - 1e-9)
        near = np.zeros((len(node), len(node)), bool)
        near[np.ix_(left, right)] = close
        near |= near.T
        np.fill_diagonal(near, False)
        label = np.arange(len(node))
        while True:
            lower = np.minimum(label, np.where(near, label[None, :], len(node)).min(axis=1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        links = near @ copies
        linked = links > 0
        return pa.table({"node": pa.array(node[linked], pa.binary()),
                         "links": pa.array(links[linked], pa.int64()),
                         "root": pa.array(node[label][linked], pa.binary())})

    return compared


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD,
                    shingle_words: int = SHINGLE_WORDS, recall: float = RECALL) -> DataFrame:
    """``doc_id, node, n_links, class_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their texts are equal or the Jaccard similarity of their
    shingle sets is at least ``threshold``.  ``n_links`` counts the other documents linked
    directly, ``class_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that the class keeps: that of its smallest id (with the smallest fingerprint,
    where ids tie).  Null texts count as empty, and texts without words are
    linked with their equals only.  Rows may repeat; other columns of ``docs`` are ignored.
    """
    signed = settle(signatures(docs, shingle_words))
    texts = settle(signed.groupBy("node").agg(F.count("*").alias("copies"),
                                              F.min("doc_id").alias("first_id")))
    clusters = components(candidate_links(signed, prefix_length(threshold, recall)))
    members = settle(clusters.join(texts, "node"))
    sizes = members.groupBy("component").agg(
        F.ceil(F.count("*") / F.lit(BLOCK_TEXTS)).cast("int").alias("blocks"))
    placed = (members.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumnRenamed("node", "member"))
    source = keyed(docs)
    dealt = (source.join(placed, source.doc_id.eqNullSafe(placed.first_id)
                         & (source.node == placed.member))
             .select("node", "text", "copies", "component", "block",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    verified = settle(dealt.groupBy("component", "i", "j").applyInArrow(
        compare(threshold, shingle_words), "node binary, links long, root binary"))
    classes = components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    known = (texts.join(classes, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    heads = known.groupBy("component").agg(
        F.min(F.struct("first_id", "node")).alias("head"))
    found = (known.join(heads, "component")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.col("head.first_id").alias("class_id"),
                     (F.col("head.node") == F.col("node")).alias("kept")))
    return (signed.select("doc_id", "node").join(found, "node")
            .select("doc_id", "node", "n_links", "class_id",
                    (F.col("kept") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept")))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row for every near-duplicate class, all its columns as they were."""
    chosen = (near_duplicates(docs, **settings).where("kept")
              .groupBy("node").agg(F.min("doc_id").alias("id")))
    whole = packed(docs).withColumn("key", F.unhex(F.md5(F.coalesce("row.text", F.lit("")))))
    joined = whole.join(chosen, (whole.key == chosen.node)
                        & whole.row.doc_id.eqNullSafe(chosen.id))
    place = F.row_number().over(Window.partitionBy("node", "id").orderBy("id"))
    return unpacked(joined.withColumn("place", place).where("place = 1"))
