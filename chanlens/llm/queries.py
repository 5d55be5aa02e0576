"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.llm import aliases, epsilon, languages, lexical, near, packing, pieces, private, quality, repeats, topk


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its near-duplicate class, direct links, and whether the class keeps its text."""
    return near.near_duplicates(table(spark, folder, "documents")).drop("node")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding passages that others hold too: where, how many words, and one partner.

    Places count words from 0, ends exclusive; ``cut_words`` is what deduplication removes.
    """
    spans, ids = repeats.shared_passages(table(spark, folder, "documents"))
    words = "aggregate({}, 0L, (n, x) -> n + x.stop - x.start)"
    other = ids.select(F.col("key").alias("other"), F.col("doc_id").alias("shared_with"))
    return (spans.join(ids, "key").join(other, "other")
            .select("doc_id", "shared_with", F.col("repeats").alias("passages"),
                    F.expr(words.format("repeats")).alias("repeated_words"),
                    F.expr(words.format("cuts")).alias("cut_words")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels"))
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    return quality.scored(rows, model).select(
        "row.doc_id", quality.held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the basic kinds, their digest, and all spans."""
    docs = table(spark, folder, "documents")
    model = private.train(docs)
    found = private.tagged(docs.select(F.struct("doc_id").alias("row"), "text"), model)
    joined = "concat_ws(',', transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    counts = [F.expr(f"size(filter(spans, s -> s.basic and s.kind = '{kind}'))").cast("long")
              .alias(f"n_{kind}") for kind in private.BASIC]
    basic = F.expr(joined.format("filter(spans, s -> s.basic)"))
    return found.select("row.doc_id", *counts, F.sha2(basic.cast("binary"), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences, one row per piece, without the ids."""
    return packing.pack(table(spark, folder, "documents"), with_ids=False, **vocabulary(tokenizers))


def vocabulary(tokenizers: str | None = None) -> dict:
    """The byte-level vocabulary in the folder ``tokenizers``, or else in ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return {"ranks_file": os.path.join(folder, "byte_bpe_50k.tiktoken"),
            "special": {"<|endoftext|>": 50256}}


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.95 or more."""
    return epsilon.near_vectors(table(spark, folder, "embeddings"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
             "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by ``URL_RULES`` and by what its aliases are known for."""
    return aliases.judged(table(spark, folder, "pages"), URL_RULES)


def piece_coding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary and decode them again.

    Gives the number of ids, their digest, and whether decoding restored the text.
    """
    model = pieces.load(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, folder, "documents").select(
        F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
        .alias("doc_id"), "text")
    decoded = pieces.decode(pieces.encode(docs, model), model)
    return decoded.select(
        "doc_id.doc_id", F.size("ids").cast("long").alias("n_ids"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        (F.sha2(F.col("text").cast("binary"), 256) == F.col("doc_id.digest")).alias("restored"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model trained on those with a known one."""
    docs = table(spark, folder, "documents")
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    return languages.identified(rows, languages.train(docs)).select(
        "row.doc_id", quality.held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score", "sure")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match every benchmark item best, to see what may have leaked."""
    return lexical.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"), "item_id")
