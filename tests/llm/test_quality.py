"""Tests for text quality metrics against SQL and hand-computed values, and for shrinkage of host failure rates."""

import numpy as np
import pytest

from careerrank.llm import quality, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df


def test_metrics_match_reference_sql(spark, sql_tables, sample_folder):
    scored_df = queries.quality_verdicts(spark, sample_folder)
    metrics_df = scored_df.select("doc_id", *quality.METRIC_COLUMNS, "base_failed")
    sql_tables(sample_folder).assert_matches(
        metrics_df, queries.statement("text_measures")
    )
    assert scored_df.where("kept = base_failed").isEmpty()


def test_scores_edge_case_rows(spark):
    scored_df = quality.score_documents(
        documents(spark, EDGE_CASE_ROWS),
        rules=quality.QualityRules(max_host_failure_rate=1),
    )
    rows = scored_df.select("doc_id", *quality.METRIC_COLUMNS, "kept").collect()
    assert_same_rows(
        (row for row in rows if row.doc_id in range(1, 8)),
        [
            *((doc_id, 0, 0, 0, 0, 0, False) for doc_id in (1, 2, 3)),
            (4, 1, 3, 0, 0, 0, False),
            (5, 2, 8, 0, 0, 0, False),
            (6, 7, 31, 12, 0, 0, False),
            (7, 10, 10, 0, 1, 9, False),
        ],
    )
    passing_ids = [8, 10, 10, 11, 12, None, None, -(2**63), 2**63 - 1]
    assert_same_rows((row[:1] for row in rows if row.kept), zip(passing_ids))
    assert len(rows) == len(EDGE_CASE_ROWS)


def test_base_rules_at_threshold_boundaries(spark):
    def build_text(num_repeated: int, num_unique: int) -> str:
        return " ".join(["again"] * num_repeated + [f"w{i}" for i in range(num_unique)])

    texts = [
        build_text(0, 49),
        build_text(0, 50),
        build_text(30, 30),
        build_text(31, 30),
    ]
    scored_df = quality.score_documents(documents(spark, enumerate(texts)))
    assert_same_rows(
        scored_df.select("doc_id", "base_failed"), enumerate([True, False, False, True])
    )


def test_drops_large_host_but_keeps_small_host_with_same_failure_rate(spark):
    """Both hosts have a 2/3 failure rate. Null-host rows fail at the same rate but are not treated as a host."""
    host_counts = {"spam": (60, 30), "unlucky": (2, 1), None: (60, 30)} | {
        f"site{n}": (n % 4, 18) for n in range(20)
    }
    pages = [
        (host, text)
        for host, (num_failed, num_passed) in host_counts.items()
        for text in [generate_prose(1).replace(" ", "## ")] * num_failed
        + [generate_prose(2)] * num_passed
    ]
    docs = documents(
        spark, [(doc_id, text, "en", host) for doc_id, (host, text) in enumerate(pages)]
    )
    retained_counts = dict(
        quality.drop_low_quality(docs).groupBy("source").count().collect()
    )
    assert retained_counts == {
        host: sum(counts) for host, counts in host_counts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    rows = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    hosts = create_df(spark, "n_docs bigint, n_failed bigint", [*rows, (10**9, 10**9)])
    mean, strength = quality.fit_beta_prior(hosts)
    assert (mean * strength, (1 - mean) * strength) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "failed, rates",
    [
        ([4, 5, 6], [0.5, 0.5, 0.5]),
        ([0, 0, 10], [0.0, 0.0, 1.0]),
        ([1, 5, 9], [0.125, 0.5, 0.875]),
        ([7], [0.7]),
    ],
    ids=[
        "no more spread than by chance",
        "all or nothing",
        "a prior worth two thirds of a document",
        "one host",
    ],
)
def test_host_failure_rates_and_filter_decisions(spark, failed, rates):
    texts = [generate_prose(1), generate_prose(1).replace(" ", "## ")]
    rows = [
        (n, texts[n < count], "en", str(host))
        for host, count in enumerate(failed)
        for n in range(10)
    ]
    scored_df = (
        quality.score_documents(documents(spark, rows))
        .select("host", "host_failure_rate", "kept")
        .distinct()
    )
    assert_same_rows(
        scored_df, [(str(host), rate, rate <= 0.5) for host, rate in enumerate(rates)]
    )


def test_extracts_domain_from_url(spark):
    urls = {
        "https://WWW.Site.example/a?b": "site.example",
        "http://m.site.example:80": "site.example",
        "no url": None,
    }
    assert_same_rows(
        create_df(spark, "url string", zip(urls)).select(
            "url", quality.extract_domain("url")
        ),
        urls.items(),
    )
