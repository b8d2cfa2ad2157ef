"""Tests for fact-checking descriptions against a career profile. All sentences are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest

from careerrank.models.claims import SCORE_NAMES, Vocabulary
from careerrank.models.description_checks import fact_check
from careerrank.models.descriptions import build_prompts, template_descriptions
from careerrank.plans.build import Build
from careerrank.queries.descriptions import draft_fact_check, draft_verdict_shares
from careerrank.sources.schemas import CAREER_PROFILES, DESCRIPTION_DRAFTS
from tests.support import create_df

CAREER = ("1", "Era Long", "1990-91", "1991-92", 2, 3.2, 1.0, None, -0.3)

FALSE_CLAIMS = [
    "Won five championships and two MVP trophies",
    "Scored 81 points in game 7 of the 1998 Finals",
    "A peak z-score of 9.90 over 14 prime seasons",
    "Peak dominance (z=9.9)",
    "peak: 9.90; winning: 7.00; elite seasons: 14",
    "The peak rating came out at 3.24.",
    "They posted a 2.5 winning score.",
    "Longevity sits at +0.3.",
    "Winning impact was above 2.0.",
    "The era score is 1.0.",
    "That is a z-score of 5.5!",
    "Seven straight elite seasons followed.",
    "The prime lasted eleven years.",
    "It began in 1987-88.",
    "At their best from 1990 to 1996.",
    "What outstanding winning impact!",
    "Peak form was merely average.",
    "There was no elite peak to speak of.",
    "The peak wasn’t elite.",
    "THE PRIME WAS REMARKABLY LONG.",
    "Staying power clearly outweighed the peak.",
    "Peak form did not exceed winning impact.",
    "A three-time All-Star who belongs in the Hall of Fame.",
    "Averaged 31.4 points.",
    "…",
]
TRUE_CLAIMS = [
    "This was not a long prime",
    "Never had elite winning impact",
    "A peak z-score of 3.2 over 2 prime seasons",
    "peak: 3.20; winning: +1.0; era: not enough data; longevity: −0.30; elite seasons: 2",
    "They posted a 3.2 peak and a 1.0 winning score.",
    "Winning impact stayed below 1.5.",
    "The peak was not 9.9.",
    "That is a z-score of 3.2!",
    "Just two elite seasons, from 1990 to 1992.",
    "A brief reign, with an outstanding peak in 1991-92.",
    "Winning impact wasn't strong.",
    "Hardly a lengthy run, but an elite peak.",
    "Not only an elite peak.",
    "The peak was far higher than their longevity.",
    "Longevity never matched peak form.",
    "In the long run a gap of 0.5 matters little.",
    "Form peaked early and did not atrophy.",
    "The Era Long prime was short.",
]


def run_claim_checks(
    spark, texts: list[str], vocabulary: Vocabulary = Vocabulary()
) -> dict:
    drafts = [
        *((draft_id, "1", text) for draft_id, text in enumerate(texts)),
        (-1, "orphan", "Drafted."),
    ]
    teams = create_df(spark, "team string", [("RED FOXES",), (None,)])
    profiles = create_df(spark, CAREER_PROFILES.schema, [CAREER])
    results = fact_check(
        create_df(spark, DESCRIPTION_DRAFTS.schema, drafts),
        profiles,
        teams,
        "draft_id",
        vocabulary,
    )
    return dict(zip(texts, sorted(results.collect()), strict=True))


def test_flags_only_false_claims(spark):
    assert [
        text
        for text, row in run_claim_checks(spark, FALSE_CLAIMS + TRUE_CLAIMS).items()
        if row.rewrite != (text in FALSE_CLAIMS)
    ] == []


def test_findings_report_matched_text(spark):
    expected_findings = {
        "A short, bright peak. Per-minute output outruns staying power.": ([], []),
        "Elite peak dominance (z=3.20) from 1990-91 to 1991-92.": ([], []),
        "A long and level prime of 9 elite seasons.": (
            ["9 elite seasons", "long and level prime"],
            [],
        ),
        "Strong winning impact (z=1.70).": (
            ["winning impact (z=1.70)", "strong winning impact"],
            [],
        ),
        "Filler. " * 5000 + "Two separate high points.": (["separate high points"], []),
        "Peak dominance trails the share of team success.": (
            ["peak dominance trails the share of team success"],
            [],
        ),
        "Longevity keeps pace with peak dominance.": (
            ["longevity keeps pace with peak dominance"],
            [],
        ),
        "Shooting efficiency exceeds longevity.": (
            ["shooting efficiency exceeds longevity"],
            [],
        ),
        "Drafted by the Red Foxes for the playoffs.": (
            [],
            ["drafted", "playoffs", "RED FOXES"],
        ),
    }
    rows = run_claim_checks(spark, list(expected_findings)).values()
    assert [(row.false_claims, row.outside_facts) for row in rows] == list(
        expected_findings.values()
    )


def test_marks_unparseable_claims_as_unchecked(spark):
    unparseable_claims = [
        "His prime lasted a dozen seasons",
        "His longevity is remarkable",
        "He led the league in scoring three times",
        "A five-time All-NBA selection",
        "His peak rings true in the numbers",
        "An elite peak and breathtaking efficiency.",
    ]
    rows = run_claim_checks(
        spark,
        [
            f"An elite peak (z=3.2). {text}\nWhat a career!"
            for text in [*unparseable_claims, ""]
        ],
    ).values()
    expected = [("unchecked", [text.lower()]) for text in unparseable_claims] + [
        ("confirmed", [])
    ]
    assert [(row.verdict, row.unchecked) for row in rows] == expected


def test_supports_custom_vocabulary(spark):
    custom_vocabulary = replace(
        Vocabulary(), scores=SCORE_NAMES | {"peak_z": "ceiling"}
    )
    rows = run_claim_checks(
        spark, ["A ceiling of 3.2.", "A ceiling of 4.0."], custom_vocabulary
    ).values()
    assert [row.rewrite for row in rows] == [False, True]


@pytest.mark.parametrize("write", [template_descriptions, build_prompts])
def test_generated_texts_pass_fact_check_until_scores_change(
    spark, messy_folder, write
):
    profiles = Build.from_folder(spark, messy_folder).profiles
    texts = write(profiles).toDF("player_id", "description")
    teams = create_df(spark, "team string", [])
    updated_profiles = profiles.withColumn("peak_z", profiles.peak_z + 0.02)
    assert {row.rewrite for row in fact_check(texts, profiles, teams).collect()} == {
        False
    }
    assert {
        row.rewrite for row in fact_check(texts, updated_profiles, teams).collect()
    } == {True}


def test_assigns_verdict_to_every_draft_with_matching_career(
    spark, sql_tables, sample_folder
):
    results = draft_fact_check(spark, sample_folder).collect()
    drafts = sql_tables(sample_folder).rows(
        "FROM description_drafts SEMI JOIN export_career_scores USING (player_id)"
    )
    assert sorted(row.draft_id for row in results) == sorted(
        draft[0] for draft in drafts
    )
    assert {row.rewrite for row in results} == {True, False}
    expected_shares = [
        (verdict, count, count / len(drafts))
        for verdict, count in Counter(r.verdict for r in results).items()
    ]
    assert len(expected_shares) == 3 and sorted(
        draft_verdict_shares(spark, sample_folder).collect()
    ) == sorted(expected_shares)
