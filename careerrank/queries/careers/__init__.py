"""Queries that aggregate seasons into careers, then persist and export the results."""

from pyspark.sql import DataFrame, SparkSession

from careerrank.config import DEFAULTS
from careerrank.functions.seasons import before_season, pulled_before
from careerrank.jobs import catalog, ingest, link, publish, score
from careerrank.learning import archetypes
from careerrank.models import careers, history, scoring
from careerrank.plans.build import Build, StoredBuild
from careerrank.session import run_concurrently
from careerrank.sources.inputs import Inputs
from careerrank.sources.schemas import NAME_FIXES, SAVED_DESCRIPTIONS
from careerrank.sources.scratch import materialize, new_scratch_path
from careerrank.sources.site import Site
from careerrank.sources.warehouse import Warehouse


def prime_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each career's prime seasons across both eras, with all three season scores."""
    return Build.from_folder(spark, folder).prime_seasons


def career_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, span and mean scores of each career's prime seasons."""
    return Build.from_folder(spark, folder).career_scores


def longevity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each career's prime season count relative to all careers with at least one prime season."""
    return Build.from_folder(spark, folder).longevity_summary


def build_season_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw tables and crosswalk, build all models from them and return the stored fact table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    ingest.ingest_raw_tables(inputs, warehouse, DEFAULTS.calendar)
    build = StoredBuild(inputs, warehouse)
    run_concurrently(
        spark,
        lambda: (link.link_careers(build, warehouse), build.identity),
        lambda: build.season_scores,
    )
    views = [name for name in catalog.MODELS if name != catalog.FACT_TABLE]
    run_concurrently(
        spark,
        lambda: score.store_season_fact(build, warehouse),
        lambda: catalog.publish_models(build, views),
    )
    catalog.publish_models(build, [catalog.FACT_TABLE])
    return spark.table(catalog.FACT_TABLE)


def publish_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all sixteen models to the catalog and list their columns with row and NULL counts."""
    build_season_fact(spark, folder)
    return catalog.describe_models(spark)


def reopen_model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish models after the initial load, ingest all pulls, then compare fact table and views in a new session."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)

    def ingest_and_link(feeds: Inputs) -> None:
        ingest.ingest_raw_tables(feeds, warehouse, DEFAULTS.calendar)
        link.link_careers(StoredBuild(feeds, warehouse), warehouse)

    ingest_and_link(inputs.where(pulled_before(DEFAULTS.first_load_end)))
    catalog.publish_catalog(warehouse, inputs.read(NAME_FIXES))
    ingest_and_link(inputs)
    new_session = spark.newSession()
    drift_path = new_scratch_path(spark, "drift")
    catalog.Catalog(new_session, warehouse.root).register()
    catalog.compute_fact_drift(new_session).write.parquet(drift_path)
    return spark.read.parquet(drift_path)


def export_season_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Export player seasons with a peak score from the stored fact table to JSON and read them back."""
    fact = score.store_season_fact(
        Build.from_folder(spark, folder), Warehouse.temporary(spark)
    )
    return publish.export_season_scores(fact, Site.temporary(spark))


def export_career_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Export the career profiles used to serve the ranking to JSON and read them back."""
    return publish.export_career_scores(
        Build.from_folder(spark, folder).profiles, Site.temporary(spark)
    )


def publish_site_files(spark: SparkSession, folder: str) -> DataFrame:
    """The array of careers and the object of descriptions that the static page loads, published and read back."""
    build = Build.from_folder(spark, folder)
    site = Site.temporary(spark)
    publish.publish_page_files(
        build.profiles, build.inputs.read(SAVED_DESCRIPTIONS), site
    )
    return site.read_page_files()


def add_new_season(spark: SparkSession, folder: str) -> DataFrame:
    """Run the yearly refresh: load all prior seasons, add the latest and report the changes to each career."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    season = DEFAULTS.calendar.last_season
    prior_inputs = inputs.where(before_season(season))
    run_concurrently(
        spark,
        lambda: ingest.ingest_raw_tables(prior_inputs, warehouse, DEFAULTS.calendar),
        lambda: link.link_careers(Build(prior_inputs), warehouse),
    )
    prior_profiles = materialize(score.store_scores(prior_inputs, warehouse, DEFAULTS))
    return careers.profile_changes(
        score.add_season(inputs, warehouse, season, DEFAULTS), prior_profiles
    )


def longevity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each career's longevity score as of each of its prime seasons."""
    return history.longevity_history(Build.from_folder(spark, folder).prime_peaks)


def prime_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each career's streaks of consecutive prime seasons."""
    return history.prime_streaks(Build.from_folder(spark, folder).prime_peaks)


def team_all_time_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five careers per team by winning impact."""
    build = Build.from_folder(spark, folder)
    return history.team_leaders(
        build.by_career(
            lambda: scoring.winning_impacts(build.seasons, build.team_totals)
        )
    )


def career_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster careers into six archetypes based on their four scores."""
    return archetypes.cluster_careers(Build.from_folder(spark, folder).profiles)
