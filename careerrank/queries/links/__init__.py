"""Record linkage queries that match players across the provider cutover."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.jobs import link
from careerrank.learning import link_classifier, link_weights
from careerrank.models import link_audits, linkage, staging
from careerrank.plans.build import Build
from careerrank.sources.schemas import LEGACY_STINT_FEED, MODERN_PLAYER_FEED
from careerrank.sources.warehouse import Warehouse


def boundary_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return players active near the provider cutover, with their last or first year."""
    return Build.from_folder(spark, folder).boundary_records


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and candidate pair count of each name key near the provider cutover."""
    return linkage.term_frequencies(Build.from_folder(spark, folder).boundary_records)


def score_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the match probability for each pair of legacy and modern records with the same name key."""
    return Build.from_folder(spark, folder).candidate_pairs


def link_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate pairs, apply manual reviews, publish the crosswalk as CSV and read it back."""
    return link.link_careers(
        Build.from_folder(spark, folder), Warehouse.temporary(spark)
    )


def stage_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the published crosswalk as a typed model input."""
    return staging.stage_crosswalk(link_careers(spark, folder))


def link_confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count links in the high, medium and low confidence bands."""
    build = Build.from_folder(spark, folder)
    counts = linkage.link_counts(
        build.boundary_records, build.reviews, build.settings.linking
    )
    return linkage.confidence_bands(counts, build.settings.linking)


def link_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return uncertain links for manual review, lowest confidence first."""
    build = Build.from_folder(spark, folder)
    return linkage.review_queue(build.crosswalk, build.settings.linking)


def era_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of the gap in years between each name's last legacy and first modern season."""
    build = Build.from_folder(spark, folder)
    return linkage.gap_histogram(build.totals, build.settings)


def identity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each source ID to the canonical ID of every career it belongs to."""
    return Build.from_folder(spark, folder).identity_map


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of linked IDs to detect merged or double-counted careers."""
    build = Build.from_folder(spark, folder)
    return linkage.identity_clusters(
        linkage.spanning_links(build.boundary_records, build.reviews)
    )


def link_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per linked ID. The fact table repeats a legacy ID's seasons once per match."""
    build = Build.from_folder(spark, folder)
    return link_audits.link_fanout(build.boundary_records, build.reviews)


def one_to_one_links(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the crosswalk to one match per ID, selecting the best links first."""
    build = Build.from_folder(spark, folder)
    return linkage.one_to_one_links(
        build.boundary_records, build.reviews, build.settings.linking
    )


def near_name_links(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unlinked legacy and modern records by name to find careers that a typo may have split."""
    return link_audits.near_name_links(
        Build.from_folder(spark, folder).boundary_records
    )


def verify_links_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Validate links against the archive's slugs for modern seasons and report missing links."""
    build = Build.from_folder(spark, folder)
    evidence = link_audits.slug_evidence(build.modern_totals, build.advanced_stats)
    return link_audits.verify_links(build.crosswalk, evidence, build.legacy_totals)


def estimate_link_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match and non-match probabilities for each comparison from the candidate pairs."""
    build = Build.from_folder(spark, folder)
    return link_weights.estimate_link_weights(
        build.boundary_records, build.settings.linking
    )


def learn_link_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on manual reviews and predict the match probability of each candidate pair."""
    build = Build.from_folder(spark, folder)
    feeds = map(build.inputs.read, (LEGACY_STINT_FEED, MODERN_PLAYER_FEED))
    return link_classifier.train_link_classifier(
        build.candidate_pairs, *feeds, build.reviews
    )
