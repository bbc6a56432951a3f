"""Writing a corpus as compressed token ids, and reading it back.

A token set is a folder containing `shards/` (files in the :mod:`ticketlake.llm.plane_file` format) and
`manifest/` (a Parquet table listing the shards in order). Each task attempt writes its shard under a
unique name, and only attempts that Spark commits are recorded in the manifest. A lost executor therefore
leaves at most an orphaned file. The folder needs no renames, so it can be kept in an object store.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
    zeroifnull,
)

from ticketlake.errors import UsageError
from ticketlake.llm.plane_file import ShardLayout, ShardReader, ShardWriter
from ticketlake.llm.repeats import with_salt
from ticketlake.llm.runtime import prepare_workers
from ticketlake.llm.word_encoder import shared_encoder
from ticketlake.operators.running import sum_before, with_running_aggregates
from ticketlake.sources.files import FileSystems
from ticketlake.sources.scratch import create_scratch_folder, store

_SHARD_COLUMNS = "shard int, file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_path` must point to a `tokenizers` library file that every executor can read. Returns the
    manifest, or raises `UsageError` if the folder already contains a token set. Each shard covers one
    `doc_id` range and follows Spark's advisory partition size; a heavily skewed id spans several shards.

    Null or empty text produces only `end_id`, and no text is truncated. Rows with duplicate ids are all
    written, ordered by ascending text length and then text hash. Null ids sort last. Other columns are
    ignored. Empty input produces a token set with no shards.
    """
    spark = documents.sparkSession
    fs = FileSystems(spark)
    if fs.names(f"{folder}/manifest"):
        raise UsageError(f"{folder} already holds a token set")
    prepare_workers(spark)
    fs.create_folder(f"{folder}/shards")
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    salted_df = with_salt(
        documents.select(col("doc_id").cast("bigint"), text.alias("text")), "doc_id"
    )
    sort_keys = (
        asc_nulls_last("doc_id"),
        octet_length("text"),
        xxhash64("text"),
        col("salt"),
    )
    write_partition = functools.partial(
        _write_shard, fs.qualified(f"{folder}/shards"), tokenizer_path, end_id, layout
    )
    shards = (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_COLUMNS)
    )
    with create_scratch_folder(spark, "shards") as scratch:
        manifest = with_running_aggregates(
            store(shards, scratch), [], ["shard"], first_token=sum_before("n_tokens")
        )
        manifest.write.mode("append").parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's index, file name, `doc_id` range, document and token counts, and starting token offset."""
    return spark.read.schema(f"{_SHARD_COLUMNS}, first_token long").parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32)."""
    prepare_workers(spark)
    manifest = read_manifest(spark, folder)
    num_shards = manifest.agg(zeroifnull(F.max("shard")) + 1).first()[0]
    read_partition = functools.partial(
        _read_shards, FileSystems(spark).qualified(f"{folder}/shards")
    )
    partitioned_manifest = manifest.repartitionById(num_shards, "shard")
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    shards_uri: str,
    tokenizer_path: str,
    end_id: int,
    layout: ShardLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06}-{uuid.uuid4().hex}.planes"
    fs, path = _locate(shards_uri)
    with shared_encoder(tokenizer_path) as encoder, fs.open_output_stream(
        f"{path}/{file_name}"
    ) as stream:
        writer = ShardWriter(stream, layout)
        for batch in itertools.chain([first_batch], batches):
            encoded = encoder.encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy()
            token_ids = np.insert(
                encoded.flatten().to_numpy(), lengths.cumsum(), end_id
            )
            writer.add(batch["doc_id"], lengths + 1, token_ids)
        doc_ids, lengths = writer.finish()
    yield pa.record_batch(
        {
            "shard": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(lengths)],
            "n_tokens": [lengths.sum()],
        }
    )


def _read_shards(
    shards_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _locate(shards_uri)
    for shard in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{shard['file']}") as stream:
            reader = ShardReader(stream)
            _, batch_starts = np.unique(
                reader.starts[:-1] // _TOKENS_PER_BATCH, return_index=True
            )
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                offsets = reader.starts[start : end + 1]
                tokens_per_document = np.split(
                    reader.tokens(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": offsets[:-1] + shard["first_token"],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            token_ids.tobytes() for token_ids in tokens_per_document
                        ],
                    }
                )


def _locate(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path, adding the URI escaping that Hadoop omits."""
    return FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://", 1), safe=":/@")
    )
