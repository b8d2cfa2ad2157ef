"""Tests for source mixing: targets against a reference implementation, and invariants of rates and copy counts."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from careerrank.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support import assert_same_rows, executed_plan


def expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    scale = total / sum(weights.values())
    capped = {
        source: 3 * sizes[source]
        for source in weights
        if weights[source] * scale > 3 * sizes[source]
    }
    if not capped:
        return {source: weight * scale for source, weight in weights.items()}
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | expected_targets(
        sizes, remaining_weights, total - sum(capped.values())
    )


def rates_by_bisection(sizes: np.ndarray, target: float) -> np.ndarray:
    low, high = -50.0, 50.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes, np.log(3)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


def assert_balanced(plan: pd.DataFrame, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sources)}, sizes.total()
    )
    assert sorted(plan["size"]) == sorted(len(split_words(row[1])) for row in rows)
    assert (
        plan.copies.between(0, 3).all() and ((plan.copies - plan.rate).abs() < 1).all()
    )
    for source, target in targets.items():
        group = plan[
            (plan.source.isna() if source is None else plan.source == source)
            & (plan["size"] > 0)
        ]
        assert set(group.source_size) == {sizes[source]}
        assert group.target.to_numpy() == pytest.approx(target)
        assert (group.rate * group["size"]).sum() == pytest.approx(target, rel=1e-5)
        assert abs(group.taken.sum() - target) <= group["size"].max() / 2
        tilts = (np.log(group.rate) / group["size"])[
            group.rate.between(1e-300, 3, "neither")
        ]
        assert tilts.to_numpy() == pytest.approx(tilts.mean(), abs=1e-12)
        assert group.rate.to_numpy() == pytest.approx(
            rates_by_bisection(group["size"].to_numpy(), target), abs=1e-3
        )


def test_sample_sources_meet_their_targets(spark, sample_folder, sample_rows):
    assert_balanced(queries.source_mix(spark, sample_folder).toPandas(), sample_rows)


def test_plan_handles_edge_case_rows_and_undersized_sources(spark):
    plan = mixing.plan_mix(
        documents(spark, EDGE_CASE_ROWS), queries.SOURCE_WEIGHTS
    ).toPandas()
    assert_balanced(plan, EDGE_CASE_ROWS)
    assert set(plan.copies[plan["size"] == 0]) == {0}
    assert (plan.target == 3 * plan.source_size).any()


def test_identical_documents_are_sampled_uniformly_and_deterministically(spark):
    """A skewed source of 600 identical texts is downsampled to 40% of its words; the other is upsampled to 120%."""
    rows = [(n, "same five words each time", "en", "hot") for n in range(600)]
    rows += [(600 + n, "word " * (1 + n % 9), "en", "other") for n in range(594)] + [
        (-1, "word " * 30, "en", "other")
    ]
    docs = documents(
        spark, [*rows, (-2, "", "en", "unnamed"), (-3, "word " * 2000, "en", "unnamed")]
    )
    weights = mixing.named_weights({"hot": 1, "other": 3})
    mix, repartitioned_mix = (
        mixing.mix_sources(corpus, weights, share=0.6)
        .select("doc_id", "text", "source")
        .collect()
        for corpus in (docs, docs.repartition(5))
    )
    assert_same_rows(mix, repartitioned_mix)
    word_counts = Counter(row.source for row in mix for _ in row.text.split())
    assert word_counts == {"hot": 1200, "other": pytest.approx(3600, abs=15)}
    assert sum(row.doc_id in range(300) for row in mix) == pytest.approx(120, abs=25)


@pytest.mark.parametrize("doc_id, source", [(7, "a"), (None, None)])
def test_heavily_duplicated_document_is_rounded_per_row(spark, doc_id, source):
    rows = [
        (doc_id, "same five words each time", f"l{n % 7}", source) for n in range(300)
    ]
    rows += [(10 + n, "word " * (1 + n % 7), "en", "bc"[n % 2]) for n in range(600)]
    docs = documents(spark, rows)
    plan = mixing.plan_mix(docs, queries.SOURCE_WEIGHTS)
    assert_balanced(plan.toPandas(), rows)
    mix, repartitioned_mix = (
        mixing.mix_sources(df, queries.SOURCE_WEIGHTS)
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(
        mix.select("doc_id"),
        [row[:1] for row in plan.collect() for _ in range(row.copies)],
    )
    assert_same_rows(mix, repartitioned_mix)
    assert not re.search("(?<!Broadcast)Exchange", executed_plan(mix))


def test_mix_matches_plan_without_shuffle(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    plan, mix = (
        transform(docs, queries.SOURCE_WEIGHTS)
        for transform in (mixing.plan_mix, mixing.mix_sources)
    )
    assert_same_rows(
        mix.select("doc_id"),
        [row[:1] for row in plan.collect() for _ in range(row.copies)],
    )
    assert not re.search("(?<!Broadcast)Exchange", executed_plan(mix))


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        mixing.named_weights({"a": -1})
