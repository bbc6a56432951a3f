"""Queries that apply each operator to a full corpus table, as functions of `(spark, data_dir)`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from ticketlake.llm import pii_labelers, secret_scan
from ticketlake.llm.corpus import held_out, read_table, read_training_labels
from ticketlake.llm.decontamination import Decontaminator
from ticketlake.llm.embedding_dedup import EmbeddingDedup
from ticketlake.llm.expressions import span_summary
from ticketlake.llm.jaccard_join import JaccardJoin
from ticketlake.llm.license_scan import find_license_notices
from ticketlake.llm.main_text import extract_main_text
from ticketlake.llm.markov import RandomnessModel, samples_from_corpus
from ticketlake.llm.mixing import SourceMix
from ticketlake.llm.pii import find_personal_data
from ticketlake.llm.token_output import read_tokens, write_tokens
from ticketlake.llm.toxicity import ToxicityModel
from ticketlake.sources.scratch import resolve_output_folder

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
# Phrases whose exact matches are counted in the license report.
COUNTED_PHRASES = ("cc by", "general public license", "all rights reserved")


def build_training_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return SourceMix(documents, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token shards, then read back each document's offset, token count and checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, output_dir, "tokens")
    write_tokens(
        documents,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.98, and its duplicate group."""
    return EmbeddingDedup(threshold=0.98).groups(
        read_table(spark, data_dir, "embeddings")
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and summarize the stored output per document."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and the closest match."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's rule-based PII matches, plus all its PII spans."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_df.select("doc_id", *span_summary(col("spans"), pii_labelers.RULE_KINDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, along with its source's target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).allotments()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, from a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = ToxicityModel.fit(
        documents, read_training_labels(spark, data_dir)
    ).score(documents, threshold=0.7)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "evidence"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of three common notices, plus the labels and top score of all notices."""

    def join_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices.label)), ",")

    all_notices = col("notices")
    exact_matches = F.filter(
        all_notices,
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*COUNTED_PHRASES),
    )
    return find_license_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("bigint").alias("n_base"),
        array_min(exact_matches.word).alias("first_word"),
        array_max(exact_matches.word).alias("last_word"),
        join_labels(exact_matches).alias("base_labels"),
        join_labels(all_notices).alias("labels"),
        coalesce(array_max(all_notices.score), lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's rule-based secret matches, plus all its secret spans."""
    documents = read_table(spark, data_dir, "documents")
    secrets_df = secret_scan.find_secrets(
        documents, RandomnessModel.fit(samples_from_corpus(documents))
    )
    return secrets_df.select(
        "doc_id", *span_summary(col("spans"), secret_scan.RULE_KINDS)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and group, at Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )
