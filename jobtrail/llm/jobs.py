"""The corpus operators as jobs over a folder of tables.

Each function takes ``(spark, base_dir)``, applies its operator to the whole table and
returns compact rows: ids, counts and digests instead of texts, so that two runs can be
compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import (
    byte_pairs,
    chat,
    decontaminate,
    html_text,
    infill,
    language_id,
    line_dedup,
    lm_score,
    packing,
    simhash,
    token_counts,
    vector_search,
)
from jobtrail.llm.common import staged
from jobtrail.sources.tables import read_table

#: Id that ends a document in the packed sequences.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """Path of a file in the tokenizer folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines repeated across ``documents`` dropped: per document the number of lines, how many
    went, and the SHA-256 of the text that stays."""
    out = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` as tokens, cut and packed into sequences of at most 1024: per piece
    its place in the document and in the sequence, and the CRC-32 of its ids."""
    docs = read_table(spark, base_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each of ``documents`` is text of ``benchmark`` items, and of which."""
    found = decontaminate.contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: fingerprint (hex) and smallest id of the group."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _in_fold(folds: int, fold: int) -> F.Column:
    """Whether ``doc_id`` falls into ``fold`` of ``folds``, by the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each of ``documents``, learned from the labelled three quarters."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_in_fold(4, 2), F.lit(False))
    model = language_id.train(docs.where(~held_out).select("text", "lang"))
    out = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return out.select("doc_id", "held_out", "lang_pred", "score")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (``conv_id, turn, role, text``) for training, then read turns and
    loss text back from what was written: per conversation their counts and digests."""
    out = chat.format_conversations(chat.linear_replies(conversations)).select(
        "conv_id",
        "n_turns",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all ``documents``, with the model learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(_in_fold(5, 1), F.lit(False))
    scored = lm_score.score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of each of ``documents`` under a unigram vocabulary."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("text")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by whole-number inner product, of every fiftieth of ``embeddings``."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector")
    )
    return vector_search.exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of all ``pages``."""
    return html_text.extract_text(read_table(spark, base_dir, "pages"))


def infill_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` rearranged for filling in a middle, then read back: per document where it
    was cut, and the SHA-256 of what was written and of the text restored from it."""
    out = infill.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select(
        "doc_id",
        F.col("lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` encoded with a byte-level BPE vocabulary and decoded again: per document the
    number of ids, their SHA-256 and that of the decoded text."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = byte_pairs.encode(read_table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary)
    # Encoded and decoded one after the other, a task needs one Python worker, not two that both remember words.
    out = staged(encoded.select("doc_id", "ids"), "document-ids", "zstd")
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
