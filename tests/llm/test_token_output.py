"""Round-trip tests checking that token shards exactly match the tokenizer's output."""

from __future__ import annotations

import io
import itertools
import os
import threading
import weakref
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, random_text
from ticketlake.errors import StorageError, UsageError
from ticketlake.llm import word_encoder
from ticketlake.llm.plane_file import ShardLayout, ShardReader, ShardWriter
from ticketlake.llm.token_output import read_tokens, write_tokens
from ticketlake.llm.word_encoder import Encoder, shared_encoder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b",
    "It's 42°C\xa0— naïve 😀",
    "e ́ ΟΔΟΣ",
    "a<|startoftext|>b <|endoftext|>",
    "\0\x1c",
]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            random_text(0, 20_000),
            *(random_text(seed, seed) for seed in range(60)),
        ],
        start=-3,
    ),
    *[(70, "the same row")] * 2,
    (70, "z shares its id"),
    (None, "without an id"),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(
    ("session", "layout"),
    [("spark", ShardLayout()), ("split_spark", ShardLayout(100, plane_bits=1))],
)
def test_shards_contain_all_documents_in_id_order(
    request, tmp_path, tokenizer_path, session, layout
):
    spark = request.getfixturevalue(session)
    output_dir = tmp_path / "a b"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_tokens(
        documents(spark, ROWS[::-1]), str(output_dir), tokenizer_path, 1, layout
    )
    # Simulate a partial shard left behind by a lost task.
    Path(output_dir, "shards", "000000-unfinished.planes").write_bytes(b"half")
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in ROWS
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (offset, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for offset, (doc_id, _), ids in zip(offsets, ROWS, token_ids)
    ]
    assert (
        collect_sorted_rows(
            read_tokens(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )


def test_skewed_id_spans_multiple_shards(split_spark, tmp_path, tokenizer_path):
    manifest_df = write_tokens(
        documents(split_spark, [(None, None), (5, "")] * 700),
        str(tmp_path),
        tokenizer_path,
        1,
    )
    assert max(collect_sorted_rows(manifest_df, "n_documents")) < (350,)
    stored_rows = collect_sorted_rows(
        read_tokens(split_spark, str(tmp_path)), "start", "doc_id"
    )
    assert stored_rows == list(enumerate([5] * 700 + [None] * 700))


def test_empty_input_writes_empty_dataset_and_overwrite_is_rejected(
    spark, tmp_path, tokenizer_path
):
    assert write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_path, 1
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(UsageError):
        write_tokens(documents(spark, ROWS), str(tmp_path), tokenizer_path, 1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(path, memory_bytes=2000)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, database=None)
    @given(st.lists(st.text() | st.text("ab's. \ńΣ1"), max_size=8))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_tokenizer()


def test_shared_encoder_is_reused_and_freed_after_idle_timeout(
    tokenizer_path, monkeypatch
):
    monkeypatch.setattr(word_encoder, "_REST_SECONDS", 1)
    with shared_encoder(tokenizer_path) as encoder:
        encoder_ref = weakref.ref(encoder)
    with shared_encoder(tokenizer_path) as encoder:
        assert encoder is encoder_ref()
    freed = threading.Event()
    weakref.finalize(encoder, freed.set)
    del encoder
    assert freed.wait(30)


def make_shard(token_ids, layout):
    stream = io.BytesIO()
    writer = ShardWriter(stream, layout)
    writer.add(
        pa.array([7]), np.array([len(token_ids)]), np.array(token_ids, np.uint32)
    )
    writer.finish()
    return stream


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_arbitrary_token_ranges_round_trip(token_ids, chunk_size, plane_bits, data):
    start = data.draw(st.integers(0, len(token_ids)))
    end = data.draw(st.integers(start, len(token_ids)))
    assert (
        ShardReader(make_shard(token_ids, ShardLayout(chunk_size, plane_bits)))
        .tokens(start, end)
        .tolist()
        == token_ids[start:end]
    )


def test_unused_bit_planes_use_no_space_and_truncated_shard_is_rejected():
    shard_bytes = make_shard(
        np.random.default_rng(0).integers(0, 1 << 10, 80_000), ShardLayout(plane_bits=1)
    ).getvalue()
    assert 100_000 < len(shard_bytes) < 101_000
    with pytest.raises(StorageError):
        ShardReader(io.BytesIO(shard_bytes[:-1]))
