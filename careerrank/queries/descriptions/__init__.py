"""Queries that generate career descriptions and validate the saved ones."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.jobs import publish
from careerrank.models import description_checks, descriptions
from careerrank.plans.build import Build
from careerrank.session import run_concurrently
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import (
    ADVANCED_FEED,
    DESCRIPTION_DRAFTS,
    SAVED_DESCRIPTIONS,
)
from careerrank.sources.site import Site


def career_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a tier label to each of a career's four scores."""
    return descriptions.assign_tiers(Build.from_folder(spark, folder).profiles)


def template_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a two-sentence description from each career's stats without using an LLM."""
    return descriptions.template_descriptions(Build.from_folder(spark, folder).profiles)


def description_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build an LLM prompt for each career that has no description yet."""
    build = Build.from_folder(spark, folder)
    pending = descriptions.pending_descriptions(
        build.profiles, build.inputs.read(SAVED_DESCRIPTIONS)
    )
    return descriptions.build_prompts(pending)


def audit_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The published descriptions checked against the published careers, with orphans marked."""
    build = Build.from_folder(spark, folder)
    site = Site.temporary(spark)
    published_descriptions, published_careers = run_concurrently(
        spark,
        lambda: publish.export_descriptions(
            build.inputs.read(SAVED_DESCRIPTIONS), site
        ),
        lambda: publish.export_career_scores(build.profiles, site),
    )
    return description_checks.audit_descriptions(
        published_descriptions, published_careers
    )


def description_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which saved descriptions mention teams, the draft or awards."""
    inputs = Inputs(spark, folder)
    return description_checks.rule_check(
        inputs.read(SAVED_DESCRIPTIONS), inputs.read(ADVANCED_FEED)
    )


def description_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which careers' saved descriptions contradict their current scores or bring in outside facts."""
    build = Build.from_folder(spark, folder)
    saved_descriptions = build.inputs.read(SAVED_DESCRIPTIONS)
    teams = build.inputs.read(ADVANCED_FEED)
    return description_checks.fact_check(saved_descriptions, build.profiles, teams)


def draft_fact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check unpublished drafts for stale or fabricated figures and external facts."""
    build = Build.from_folder(spark, folder)
    drafts = build.inputs.read(DESCRIPTION_DRAFTS)
    teams = build.inputs.read(ADVANCED_FEED)
    return description_checks.fact_check(drafts, build.profiles, teams, key="draft_id")


def draft_verdict_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of drafts that pass the fact check, fail it or need manual review."""
    return description_checks.verdict_shares(draft_fact_check(spark, folder))
