"""From raw documents to token ids: the corpus pipeline.

Each stage takes what its predecessor kept and the folder of the tables, and
returns documents with the same columns, the last one token ids.  ``run`` writes
every stage's result before the next one starts, so a failure repeats one stage
at most and no stage computes an earlier one again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import bpe, mixing, ngram_join, quality, substrings
from vigilo.sources.store import materialize
from vigilo.sources.tables import read_table

# Documents that score lower are rejected.
LEAST_QUALITY = 0.5


# The columns that stages work with.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _apply(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of ``docs``, whose other columns meanwhile have names that no operator uses."""
    plain = {c: f"_other{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT}
    kept = stage(docs.withColumnsRenamed(plain))
    return kept.select(*[F.col(plain.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored as an empty passage.  Labels of ids that are null
    or missing teach nothing.  Repeated rows are judged alike.
    """
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _apply(docs, lambda own: quality.score_quality(own, model).where(F.col("score") >= LEAST_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by 80% or more.

    Of repeated rows, and of copies without an id, one stays as well.  Texts without
    words are in no group and all stay.
    """
    return ngram_join.keep_one_of_each_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that repeat; ``n_chars`` follows the text.

    Where ids are null or repeat, rows are numbered instead.  Null texts stay null.
    """
    return _apply(docs, lambda own: substrings.remove_repeats(own).withColumn("n_chars", F.char_length("text").cast("long")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks.

    A null source is one of its own.  Texts without words count nothing, so any number of them may stay.
    """
    return _apply(docs, lambda own: mixing.repeat_rows(mixing.mix_sources(own)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text; a null or empty one has none.

    Repeated rows all come back.  A column ``ids`` is replaced.
    """
    return bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("source mixing", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
