"""Pipeline that turns raw documents into token shards for a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is
the directory containing the corpus tables. Every stage except the last preserves its input columns.
See the underlying operators for how each stage handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.llm.corpus import read_table, read_training_labels
from ticketlake.llm.decontamination import Decontaminator
from ticketlake.llm.jaccard_join import JaccardJoin
from ticketlake.llm.queries import export_tokens, build_training_mix
from ticketlake.llm.toxicity import ToxicityModel
from ticketlake.sources.scratch import create_scratch_folder, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on `labels` and keep documents scoring below 0.7. Null and empty texts are also scored."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).clean(
        docs, threshold=0.7
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 over 5-word shingles, keeping the smallest id in each group.

    Rows with no words or a null id are always kept.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from `benchmark`. Null and empty texts are kept."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times for the training mix. Null is treated as its own source."""
    return build_training_mix(docs).documents()


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids and return its location, length and checksum.

    Duplicate rows are included, and null text is treated as empty.
    """
    return export_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared scratch storage and deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = store(stage(spark, docs, sf_dir), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
