"""Tests for the corpus pipeline: end to end, and each stage in isolation on edge-case and empty inputs."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from careerrank.llm.token_files import read_token_files
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import create_df

BENCHMARK_ITEM = generate_prose(500, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus where source b has twice the weight and clean words of a, so each clean text is sampled once."""
    path = str(tmp_path_factory.mktemp("corpus"))
    clean_rows = [
        (n, generate_prose(n), "en", "b" if n % 3 else "a") for n in range(30)
    ]
    dirty_rows = [
        (30, "Too short.", "en", "a"),
        (31, "over and " * 50, "en", "b"),
        (32, generate_prose(1), "en", "b"),
        (33, generate_prose(2).upper().replace(" ", "\n "), "en", "a"),
        (34, f"{generate_prose(34)} {BENCHMARK_ITEM} {generate_prose(35)}", "en", "b"),
    ]
    documents(spark, clean_rows + dirty_rows + clean_rows[:1]).write.parquet(
        f"{path}/documents.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_writes_only_clean_documents_to_token_files(spark, folder, tmp_path):
    digests = corpus_pipeline.run(spark, folder, str(tmp_path / "tokens"))
    assert sorted(row.doc_id for row in digests.collect()) == list(range(30))
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 30


def test_upsampled_copies_are_shuffled_in_token_files(spark, folder):
    mix = documents(spark, [(n // 3, f"Text {n // 3}.") for n in range(600)])
    output_rows = (
        corpus_pipeline.write_token_ids(spark, mix, folder).orderBy("start").collect()
    )
    assert Counter(row.doc_id for row in output_rows) == dict.fromkeys(range(200), 3)
    assert all(
        prev.start + prev.n_tokens == curr.start for prev, curr in pairwise(output_rows)
    )
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(output_rows)) < 10


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(spark, folder, name, stage, rows):
    docs = documents(spark, rows)
    result = stage(spark, docs, folder)
    if stage is corpus_pipeline.write_token_ids:
        assert result.count() == len(rows)
        return
    input_counts = Counter(docs.collect())
    output_counts = Counter(result.collect())
    assert result.dtypes == docs.dtypes and bool(output_counts) == bool(rows)
    assert all(
        count <= input_counts[row] * (3 if name == "source_mix" else 1)
        for row, count in output_counts.items()
    )
