"""Turn a table of raw documents into packed training sequences.

Five stages, each a job over everything that the one before it kept:

1. documents in no recognisable language go
2. lines repeated across documents go, except in one of them
3. one document of each group of near duplicates stays
4. documents that hold benchmark text go
5. what is left is tokenised and packed into sequences of 1024 tokens

``run(spark, base_dir)`` applies them to ``<base_dir>/documents.parquet``. Every stage's result is
written to the shared checkpoint folder and read again, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import decontaminate, language_id, line_dedup, packing, simhash
from jobtrail.llm.common import staged
from jobtrail.llm.jobs import END_ID, tokenizer_file
from jobtrail.sources.tables import read_table

#: A document stays if its likeliest language has at least this probability.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents teach."""
    model = language_id.train(docs.select("text", "lang"))
    out = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)
    return out.where(known).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with repeated lines gone from ``text`` and ``n_chars`` counted anew."""
    out = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The smallest ``doc_id`` of every group with nearly equal fingerprints."""
    return simhash.one_per_group(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of ``benchmark`` items."""
    return decontaminate.without_contaminated(docs, read_table(spark, base_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document's tokens as pieces with their place in a training sequence."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
