"""Word shingling and prefix filtering, using each document's rarest shingles by document frequency.

Under any global ordering, two sets with Jaccard similarity >= t share a shingle among the first
`size - ceil(t * size) + 1` of each. Ordering rare shingles first makes that prefix unique for almost
every document without a near-duplicate, even if it contains passages shared by millions of others.

One row per shingle would shuffle several times the corpus size. Instead, documents are hash-partitioned
into chunks and shingles into the same number of buckets. Each chunk sends each bucket one packed row of
its distinct shingles and their counts, and receives the global counts in the same order. A shingle that
appears in every document therefore adds only one entry per chunk to its bucket. Hash collisions within
a bucket are counted together, which can only overestimate a shingle's frequency.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from ticketlake.llm.repeats import with_salt
from ticketlake.llm.runtime import prepare_workers

_CHUNK_BYTES = 4 << 20
_BYTES_PER_ROW = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKED_COLUMNS = "chunk long, bucket long, shingles binary, counts binary"
_PROFILE_COLUMNS = "id long, size long, digest binary, prefix array<long>, text binary"


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's `width`-word shingles.

    A text with fewer words yields a single shingle, or none if it has no words. Words are split on
    ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    hashes = np.zeros(
        max(len(word_hashes) - width + 1, min(len(word_hashes), 1)), np.uint64
    )
    for offset in range(min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_shingle_profiles(
    df: DataFrame, width: int, threshold: Fraction, chunk_bytes: int = _CHUNK_BYTES
) -> DataFrame:
    """Compute the shingle set's `size`, `digest` and shared `prefix` shingles for each row of `id` and binary `text`.

    `prefix` and `text` are null for rows that cannot match another row. `digest` is null if the id is null.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    total_bytes = (
        df.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[0] or 0
    )
    num_chunks = max(
        math.ceil(total_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, width, num_chunks)

    def build_profiles(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_chunk_profiles(chunk, totals, width, threshold)

    chunks = (
        with_salt(df, "id")
        .withColumn("chunk", pmod(xxhash64("id", "salt"), lit(num_chunks)))
        .groupBy("chunk")
    )
    partial_counts = chunks.applyInArrow(count_shingles, _PACKED_COLUMNS)
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, "chunk long, bucket long, counts binary"
    )
    return chunks.cogroup(global_counts.groupBy("chunk")).applyInArrow(
        build_profiles, _PROFILE_COLUMNS
    )


def _count_chunk_shingles(chunk: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(chunk, width)), return_counts=True
    )
    # The high 32 bits of a hash select the bucket, preserving hash order; only the low 32 bits are shuffled.
    buckets, starts = np.unique((shingles >> 32) * num_buckets >> 32, return_index=True)
    offsets = np.append(starts, len(shingles))
    return pa.table(
        {
            "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "shingles": _pack(shingles, offsets),
            "counts": _pack(counts, offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    shingles, offsets = _unpack(bucket["shingles"])
    _, inverse_indices = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse_indices, _unpack(bucket["counts"])[0]).clip(
        max=np.iinfo(np.uint32).max
    )
    return bucket.select(["chunk", "bucket"]).append_column(
        "counts", _pack(totals[inverse_indices], offsets)
    )


def _build_chunk_profiles(
    chunk: pa.Table, totals: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    shingle_sets = _build_shingle_sets(chunk, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, inverse_indices = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    global_counts = _unpack(totals.sort_by("bucket")["counts"])[0][inverse_indices]
    digests, prefixes, texts = [], [], []
    for doc_id, text, shingles, counts in zip(
        chunk["id"],
        chunk["text"],
        shingle_sets,
        np.split(global_counts, sizes.cumsum()),
    ):
        prefix_indices = np.argsort(counts, kind="stable")[
            : len(shingles) - math.ceil(threshold * len(shingles)) + 1
        ]
        shared_shingles = shingles[prefix_indices[counts[prefix_indices] > 1]]
        is_candidate = doc_id.is_valid and len(shared_shingles) > 0
        digests.append(xxhash.xxh3_128_digest(shingles) if doc_id.is_valid else None)
        prefixes.append(shared_shingles.view(np.int64) if is_candidate else None)
        texts.append(text.as_py() if is_candidate else None)
    return pa.table(
        {
            "id": chunk["id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _build_shingle_sets(chunk: pa.Table, width: int) -> list[np.ndarray]:
    return [shingle_set(text.as_py(), width) for text in chunk["text"]]


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive `offsets` into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer((offsets * 4).astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_pylist()
    return (
        np.frombuffer(b"".join(values), "<u4"),
        np.cumsum([0, *map(len, values)]) // 4,
    )
