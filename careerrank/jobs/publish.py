"""Exporting scores and descriptions to the site folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from careerrank.models.ranking import descending
from careerrank.sources.schemas import CAREER_EXPORT, SEASON_EXPORT
from careerrank.sources.site import Site

log = logging.getLogger(__name__)


def export_season_scores(season_fact: DataFrame, site: Site) -> DataFrame:
    """Replace the export of all player seasons with a peak score, and return it read back."""
    return site.publish(SEASON_EXPORT, season_fact.where("peak_z IS NOT NULL"))


def export_career_scores(profiles: DataFrame, site: Site) -> DataFrame:
    """Overwrite the career profile export, sorted by descending peak score, and return the published data."""
    exported = site.publish(
        CAREER_EXPORT, profiles.orderBy(desc("peak_z"), "player_id")
    )
    log.info("Exported %d careers to %s", profiles.count(), site.path(CAREER_EXPORT))
    return exported


def export_descriptions(descriptions: DataFrame, site: Site) -> DataFrame:
    """Replace the published descriptions and return them read back."""
    exported = site.publish_descriptions(descriptions)
    log.info(
        "Published %d descriptions to %s", descriptions.count(), site.descriptions_path
    )
    return exported


def publish_page_files(profiles: DataFrame, descriptions: DataFrame, site: Site) -> int:
    """Overwrite the static page's two data files, sorting careers by descending peak score. Return the career count."""
    num_careers, num_texts = site.publish_page_files(
        profiles.orderBy(descending("peak_z"), "player_id"), descriptions
    )
    log.info(
        "Published %d careers in %s and %d texts in %s",
        num_careers,
        site.career_file,
        num_texts,
        site.description_file,
    )
    return num_careers
