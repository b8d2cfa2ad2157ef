"""Queries that rank careers and serve site requests."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.functions.seasons import pulled_before
from careerrank.jobs.refresh import Refresh
from careerrank.jobs.search import index_names
from careerrank.models import careers, ranking, requests, sweeps
from careerrank.plans.build import Build
from careerrank.queries.careers import export_career_scores
from careerrank.session import run_concurrently
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import SAVED_DESCRIPTIONS, SITE_REQUESTS
from careerrank.sources.site import Site
from careerrank.sources.warehouse import Warehouse


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 careers from the career export using the default weights."""
    return ranking.leaderboard(export_career_scores(spark, folder), DEFAULTS.weights)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from feeds to site directory and return the published ranking."""
    pipeline = Refresh(
        Inputs(spark, folder), Warehouse.temporary(spark), Site.temporary(spark)
    )
    pipeline.run("first")
    return pipeline.served_ranking()


def rank_all_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every career with its composite score and exact overall rank."""
    return _build_ranking(Inputs(spark, folder))


def refresh_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each career's rank change caused by pulls that arrived after the initial load."""
    inputs = Inputs(spark, folder)
    initial_inputs = inputs.where(pulled_before(DEFAULTS.first_load_end))
    return ranking.rank_changes(
        *run_concurrently(
            spark,
            lambda: _build_ranking(initial_inputs),
            lambda: _build_ranking(inputs),
        )
    )


def prime_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the leaderboard for each of six prime season thresholds."""
    build = Build.from_folder(spark, folder)
    candidates = build.by_career(
        lambda: build.season_scores.where(
            careers.is_prime(min(sweeps.PRIME_THRESHOLDS))
        )
    )
    return sweeps.prime_threshold_sweep(
        candidates, build.career_names, DEFAULTS.weights
    )


def parse_weight_mixes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each shared URL into four valid weights."""
    return Build.from_folder(spark, folder).weight_mixes


def mix_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 careers for each shared weight mix."""
    build = Build.from_folder(spark, folder)
    return ranking.mix_leaderboards(build.profiles, build.weight_mixes)


def rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of each career's rank to user-selected weights."""
    build = Build.from_folder(spark, folder)
    return ranking.rank_stability(build.profiles, build.weight_mixes)


def leaderboard_contenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return fully scored careers that are dominated by fewer than 100 others."""
    return ranking.find_leaderboard_candidates(
        Build.from_folder(spark, folder).profiles
    )


def similar_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each career's five nearest neighbors by score."""
    return ranking.similar_careers(Build.from_folder(spark, folder).profiles)


def search_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top matching careers for each name search, ranked using the user's weights."""
    build = Build.from_folder(spark, folder)
    site_requests = build.inputs.read(SITE_REQUESTS)
    return requests.search_leaderboards(
        site_requests, build.profiles, build.weight_mixes, DEFAULTS.weights
    )


def career_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the career's scores, composite, span label and description for each detail request."""
    build = Build.from_folder(spark, folder)
    site_requests = build.inputs.read(SITE_REQUESTS)
    descriptions = build.inputs.read(SAVED_DESCRIPTIONS)
    return requests.career_details(
        site_requests,
        build.profiles,
        descriptions,
        build.weight_mixes,
        DEFAULTS.weights,
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the composite and individual scores of the two careers in each comparison request."""
    build = Build.from_folder(spark, folder)
    site_requests = build.inputs.read(SITE_REQUESTS)
    return requests.head_to_head(
        site_requests, build.profiles, build.weight_mixes, DEFAULTS.weights
    )


def opponent_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to eight opponent autocomplete suggestions for each partial name."""
    build = Build.from_folder(spark, folder)
    return requests.opponent_search(build.inputs.read(SITE_REQUESTS), build.profiles)


def indexed_search_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all name searches from a stored name index instead of a full scan."""
    build = Build.from_folder(spark, folder)
    site_requests = build.inputs.read(SITE_REQUESTS)
    index = index_names(build.profiles, Warehouse.temporary(spark))
    return requests.search_leaderboards(
        site_requests, index, build.weight_mixes, DEFAULTS.weights
    )


def random_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one career uniformly for each random career request."""
    build = Build.from_folder(spark, folder)
    return requests.random_careers(build.inputs.read(SITE_REQUESTS), build.profiles)


def _build_ranking(inputs: Inputs) -> DataFrame:
    return ranking.rank_all(Build(inputs).profiles, DEFAULTS.weights)
