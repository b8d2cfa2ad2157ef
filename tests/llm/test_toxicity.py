"""Tests for the toxicity model, including held-out accuracy. The insults in the small corpora are synthetic."""

import math
import re
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from careerrank.llm import queries, toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Train a model on a corpus where every fourth document contains one insult with a varying suffix."""
    names = [
        "zorgl" + generate_prose(n, 1) if n % 4 == 0 else "friend" for n in range(240)
    ]
    rows = [
        (n, f"{generate_prose(n, 45)} you {name}. {generate_prose(500 + n)}")
        for n, name in enumerate(names)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "zorgl")])
    return toxicity.train_toxicity_model(
        docs,
        create_df(spark, LABELS_SCHEMA, labels),
        toxicity.TrainingConfig(rows_per_label=100),
    )


def test_held_out_recall_and_false_positive_rate(
    spark, sql_tables, sample_folder, sample_rows
):
    scored = queries.toxicity_scores(spark, sample_folder).toPandas()
    assert sorted(scored.doc_id) == [row[0] for row in sample_rows]
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    test_set = scored[scored.held_out].merge(
        sql_tables(sample_folder).query("FROM labels").df()
    )
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.8
    assert test_set.predicted[test_set.toxic == 0].mean() <= 0.02


def test_finds_toxic_span_at_end_of_long_text(spark, model):
    clean_text = "É🏀. " + generate_prose(1000, 20_000) + "\n"
    texts = [clean_text, clean_text + "What a “ZORGLING” you are! Good day."]
    clean_row, toxic_row = sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert clean_row.score < 0.5 <= toxic_row.score and not clean_row.offending
    assert [texts[1][span.start : span.end] for span in toxic_row.offending] == [
        "What a “ZORGLING” you are"
    ]


def test_score_is_noisy_or_of_sentences_with_single_leak_term(spark, model):
    filler = "Good day. " * toxicity.CONTEXT_WORDS
    texts = [
        "You zorglax.",
        "Such a zorglum!",
        filler,
        f"You zorglax. {filler}Such a zorglum!",
    ]
    first, second, leak, both = (
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
        .toPandas()
        .score
    )
    assert leak < 0.5 < first < both
    assert (1 - both) * (1 - leak) == pytest.approx(
        (1 - first) * (1 - second), rel=1e-9, abs=0
    )


def test_scores_match_reference_implementation(spark, model):
    def get_cues(word: str) -> list[int]:
        hashes = [
            0,
            *accumulate(
                ord(char) * 0x9E3779B97F4A7C15**pos for pos, char in enumerate(word, 1)
            ),
        ]
        features = [
            ~hashes[-1],
            *(hashes[size] for size in toxicity.STEM_LETTERS if size < len(word)),
        ]
        return [
            cue_index[feature % 2**64]
            for feature in features
            if feature % 2**64 in cue_index
        ]

    def score_text(text: str) -> float:
        words = [
            (sentence, word)
            for sentence, part in enumerate(text.split("."))
            for word in re.findall(r"\w+", part)
        ]
        matches = {
            pos: (sentence, cues)
            for pos, (sentence, word) in enumerate(words)
            if (cues := get_cues(word))
        }
        weight_ids = {sentence: set() for sentence, _ in matches.values()}
        for pos, (sentence, cues) in matches.items():
            has_nearby_cue = any(
                0 < abs(other_pos - pos) <= toxicity.CONTEXT_WORDS
                for other_pos in matches
            )
            weight_ids[sentence].update(
                cues, (cue + len(cue_index) for cue in cues if has_nearby_cue)
            )
        logits = [
            model.leak,
            *(
                toxicity.BASE_LOGIT + model.weights[list(ids)].sum()
                for ids in weight_ids.values()
            ),
        ]
        return 1 - math.prod(1 / (1 + math.exp(logit)) for logit in logits)

    cue_index = {int(cue) % 2**64: i for i, cue in enumerate(model.cues)}
    model = replace(
        model, weights=np.random.default_rng(0).uniform(0, 2, len(model.weights))
    )
    texts = [
        f"zorgl{generate_prose(n, 1)} {generate_prose(n, 12 * n)} {'zorgs zorglx ' * (n % 3)}{generate_prose(900 + n)}"
        for n in range(20)
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(texts)), model
    ).select("doc_id", "score")
    assert_same_rows(scored_df, enumerate(map(score_text, texts)))


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.arange(12) % 2 == 0
    sample_weights = np.linspace(0.5, 2, 12)
    bags = [
        [rng.choice(5, rng.integers(1, 4), replace=False) for _ in range(size % 4)]
        for size in range(12)
    ]

    def loss(params: np.ndarray) -> float:
        total = 0.4 * params[:-1].sum()
        for sentences, label, weight in zip(bags, labels, sample_weights):
            logits = [
                params[-1],
                *(toxicity.BASE_LOGIT + params[cues].sum() for cues in sentences),
            ]
            p_non_toxic = math.prod(1 / (1 + math.exp(logit)) for logit in logits)
            total -= weight * math.log(1 - p_non_toxic if label else p_non_toxic)
        return total

    hits = pa.array(
        [
            [
                {"sentence": n, "weight": cue}
                for n, cues in enumerate(bag)
                for cue in cues
            ]
            for bag in bags
        ]
    )
    params = np.append(rng.uniform(0, 5, 5), -2)
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert toxicity.loss_gradient(hits, labels, sample_weights, 0.4)(
        params[:-1], -2
    ) == pytest.approx(expected, rel=1e-5)


def test_number_of_selected_cues_is_not_capped(spark):
    insults = generate_prose(1, 12_000)
    rows = [(n, insults if n < 12 else "Good day.") for n in range(40)]
    labels = [(n, int(n < 12)) for n in range(40)]
    config = toxicity.TrainingConfig(steps=3)
    assert (
        len(
            toxicity.train_toxicity_model(
                documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels), config
            ).cues
        )
        > 20_000
    )


def test_learns_rare_insult_and_ignores_spuriously_correlated_word(spark):
    remarks = (
        ["you zorgl. quux."] * 20
        + ["you zorgl."] * 20
        + ["you wyrx."] * 3
        + ["you friend."] * 120
    )
    rows = [
        (n, f"{generate_prose(n % 2, 18)} {remark}") for n, remark in enumerate(remarks)
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int("friend" not in text)) for n, text in rows]
    )
    model = toxicity.train_toxicity_model(documents(spark, rows), labels)
    docs = documents(
        spark, enumerate(["you wyrx.", "you zorgl.", "you zorgl. quux.", "you friend."])
    )
    rare, common, with_correlated_word, clean = (
        toxicity.score_toxicity(docs, model).toPandas().score
    )
    assert clean < 0.5 <= rare and with_correlated_word == common


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS).repartition(12), model
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.score < 0.5) for row in rows),
        [(row[0], True) for row in EDGE_CASE_ROWS],
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0.0}


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        (EDGE_CASE_ROWS, [(4, 0)]),
        (EDGE_CASE_ROWS, [(1, 1), (2, 0), (6, 1), (10, 0)]),
        (EDGE_CASE_ROWS[:3], [(1, 1)]),
    ],
    ids=["empty", "no toxic", "no cue", "no word"],
)
def test_degenerate_training_data_yields_valid_scores(spark, rows, labels):
    docs = documents(spark, rows)
    scored_df = toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)
