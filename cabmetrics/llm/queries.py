"""The operators applied to the tables of one folder, each over the whole table.

Every function takes a session and the folder that holds ``<table>.parquet`` datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import bpe, chats, decontamination, filter_audit, jaccard, near_vectors, personal_data, repeated_text, secret_scan, sharding, spans, token_alignment, toxicity, url_lists

SHARD_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and the vector to keep for every embedding."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of 4-word shingles are at least 85 % alike."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"), percent=85, n_words=4)


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, per document."""
    words = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), words)
    return bpe.decode(coded, words).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _span_report(found: DataFrame, column: str, base: list[str]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    own = F.filter(column, lambda s: s["kind"].isin(base))
    counts = [spans.count_of(F.col(column), kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans.listed(own), 256).alias("base_sha256"), spans.listed(F.col(column)).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(secret_scan.find_secrets(docs).drop("text"), "secrets", ["assign", "access", "hex"])


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds mail and network addresses, card, phone and account numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(personal_data.find_personal_data(docs).drop("text"), "personal_data", ["email", "ip", "card", "phone"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with shards of at most 64 MB of text."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.octet_length("text").alias("bytes"))
    return sharding.assign_shards(docs, SHARD_BYTES, ["doc_id"], F.col("bytes"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def formatted_chat_report(rows: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, from a table with one row per turn.

    All are read back from the formatted text: the turns, and the text under the loss mask.
    """
    formatted = chats.format_chats(chats.canonical_turns(chats.turns_by_row(rows)))
    turns = chats.read_chat(F.col("formatted"))
    learned = chats.learned_text(F.col("formatted"), F.col("loss"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, line), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The list entry in force for each captured page when it was fetched."""
    return url_lists.judge_captures(captures, entries).select("page_id", "url", "fetched_at", "verdict", "listed_host")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.Model:
    """A model trained on the labels of documents that are not held out."""
    return toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, spark, folder), into="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per source."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match, per document."""
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), *token_alignment.read_tokenizers(*paths))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = token_alignment.score_alignment(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    kept = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
