"""Query tests on a realistic corpus, checked against SQL or plain Python reference implementations."""

from __future__ import annotations

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.pii_rules import find_rule_spans
from ticketlake.equivalent_sql import build_equivalent_sql
from ticketlake.llm import queries


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(Path(data_dir, f"{name}.parquet"))


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").set_index("doc_id").text.fillna("").sort_index().to_dict()


def summary(spans, kinds):
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize(
    "query", [queries.embedding_groups, queries.near_duplicate_groups]
)
def test_groups_match_equivalent_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(build_equivalent_sql(query)).to_arrow_table(),
        )


def test_token_checksums(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(queries.token_shards(spark, data_dir)) == expected


def test_extracts_article_text(spark, data_dir, table):
    def extract_article(page_html):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in table("pages").itertuples()
    ]
    assert collect_sorted_rows(queries.page_articles(spark, data_dir)) == sorted(
        expected
    )


def test_flags_only_documents_with_verbatim_benchmark_items_as_contaminated(
    spark, data_dir, table, texts
):
    benchmark_items = list(table("benchmark").text)
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.contamination_report(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_pii_report_matches_rules_without_false_positives(spark, data_dir, texts):
    expected = [
        (doc_id, *summary(find_rule_spans(text), ["email", "ip", "card", "phone"]))
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(queries.personal_data_report(spark, data_dir)) == expected
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir, texts):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    source_totals = mix_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.01
    )


def test_toxicity_on_held_out_labels(spark, data_dir, table):
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(table("labels"))
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.7
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.02


def test_license_match_positions(spark, data_dir, texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            position: label
            for phrase, label in phrases.items()
            for position in range(len(words))
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert (
        collect_sorted_rows(
            queries.license_report(spark, data_dir).drop("labels", "score")
        )
        == expected
    )


def test_secret_report_matches_rules_without_false_positives(spark, data_dir, texts):
    def find_secret_spans(text):
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ]
        for kind, pattern, min_length in (
            ("access", "AKIA[A-Z0-9]+", 20),
            ("hex", "[0-9a-f]+", 24),
        ):
            spans += [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[0]) >= min_length
            ]
        return sorted(spans, key=lambda span: span[1])

    expected = [
        (doc_id, *summary(find_secret_spans(text), ["assign", "access", "hex"]))
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(queries.secret_report(spark, data_dir)) == expected
