"""Ready-to-run jobs over the corpus tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import bpe, divergence, language_model, mixing, neighbours, ngram_join, pieces, quality, substrings, warc
from vigilo.sources.store import shared_root
from vigilo.sources.tables import read_table


def _joined_words(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 35-word runs that occur elsewhere, with a digest of what is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = substrings.remove_repeats(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words(F.col("text")), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of documents whose 5-word shingles overlap by 80% or more."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return ngram_join.ngram_groups(docs).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs).withColumn("size", mixing.word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        digests = [hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), pa.array(digests), batch.column("decoded_sha256")],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    decoded = bpe.decode_documents(encoded).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return decoded.mapInArrow(_id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into web archives and describe what is read back from them."""
    folder = f"{shared_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex[:12]}"
    index = warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned without the documents held out by their id."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The masked pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return language_model.score_likelihood(docs, language_model.fit_language_model(docs)).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th embedding."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    encoded = pieces.encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return pieces.decode_pieces(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's words are from those of the other sources in its language."""
    return divergence.audit_sources(read_table(spark, root, "documents"))
