"""The operators applied to the tables of a folder; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import (
    byte_bpe,
    exact_copies,
    infill,
    kneser_ney,
    language,
    main_text,
    near_copies,
    packing,
    repeats,
    shards,
    sketches,
    toxicity,
)
from estate_analytics.sources.tables import read_table
from estate_analytics.workspace import materialize

SEQUENCE_TOKENS = 4096
SHARDS = 16


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The part of each document when the table is split by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the table."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.learn_languages(documents.where("not held_out"))
    return language.label_languages(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans"
    )


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    The edited copy has the second half replaced by the beginning of the next
    document's text; near_edited and near_next are the estimated resemblances.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    rows = sketches.with_next(documents, "doc_id", ["text"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), length - half),
        F.substring(F.col("next_text"), F.lit(1), half),
    )
    rows = rows.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        sketches.sketch(F.col("text")).alias("own"),
        sketches.sketch(edited).alias("edited"),
        sketches.sketch(F.col("next_text")).alias("following"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sketches.fingerprint(F.col("own")).alias("fingerprint"),
        sketches.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("following")).alias("near_next"),
        sketches.containment(F.col("edited"), F.col("own")).alias("edited_within"),
    )


def _token_pieces(documents: DataFrame) -> DataFrame:
    """The documents' tokens in pieces of at most 4096."""
    path = _tokenizer("word_bpe_49k.json")
    return packing.token_pieces(documents, path, SEQUENCE_TOKENS, end_id=1)


def pack_documents(documents: DataFrame) -> DataFrame:
    """The documents' token ids, placed in sequences of at most 4096 tokens.

    ``ids`` holds each piece's tokens as little-endian 32-bit integers; the pieces
    of a sequence, in order of their offsets, are its tokens.
    """
    # Keys may be NULL or repeated, so pieces are told apart by a number of their own.
    numbered = _token_pieces(documents).withColumn("_piece_id", F.monotonically_increasing_id())
    pieces = materialize(numbered, "pieces")
    places = packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)
    return places.join(pieces.select("_piece_id", "ids"), "_piece_id").drop("_piece_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and checksums of every document's tokens in sequences of at most 4096 tokens."""
    digests = _token_pieces(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(materialize(digests, "pieces"), SEQUENCE_TOKENS)


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of texts that are equal but for the case of A-Z."""
    return exact_copies.copy_groups(read_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(documents, ranks).select("doc_id", "token_ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    groups = near_copies.near_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return repeats.without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of four fifths of the table."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", _fold(5) == 0)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(documents.where("not held_out"), labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what stands around it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by a model counted over six sevenths of the table."""
    documents = read_table(spark, tables_dir, "documents").withColumn("held_out", _fold(7) == 2)
    model = kneser_ney.learn_model(documents.where("not held_out"))
    return kneser_ney.score_texts(documents, model).select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def infill_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    examples = infill.infill_examples(read_table(spark, tables_dir, "documents"))
    return infill.restored_texts(examples).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard once there are 17.

    The key decides alone: size and text_crc32 only describe the document.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = shards.even_tree(SHARDS)
    placed = shards.place(documents, tree)
    placed = shards.place(placed, shards.with_new_shard(tree), shard="grown_shard")
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return shards.with_slots(placed).select(columns)
