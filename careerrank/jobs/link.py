"""Publish the crosswalk between legacy and modern IDs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from careerrank.models import linkage
from careerrank.plans.build import Build, read_crosswalk
from careerrank.session import run_concurrently
from careerrank.sources.csv_files import write_csv
from careerrank.sources.schemas import CROSSWALK, DOUBTFUL_LINKS
from careerrank.sources.scratch import briefly_materialized
from careerrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def link_careers(build: Build, warehouse: Warehouse) -> DataFrame:
    """Overwrite the crosswalk CSV and the CSV of links for manual review. Return the stored crosswalk."""
    model = build.settings.linking
    with briefly_materialized(build.reviewed_pairs) as links:
        links_to_review = linkage.doubtful_links(links, model).orderBy(
            *linkage.worst_link_order()
        )
        band_counts, *_ = run_concurrently(
            build.spark,
            linkage.confidence_bands(links.selectExpr("*", "1 AS pairs"), model).first,
            lambda: write_csv(
                links.orderBy(desc("match_probability"), *CROSSWALK.key),
                CROSSWALK,
                warehouse.root,
            ),
            lambda: write_csv(links_to_review, DOUBTFUL_LINKS, warehouse.root),
        )
    log.info(
        "Linked %d pairs: %d with high, %d with medium and %d with low confidence",
        *band_counts
    )
    log.info(
        "The pairs below %.2f are listed in %s",
        model.doubtful_below,
        warehouse.path(DOUBTFUL_LINKS),
    )
    return read_crosswalk(warehouse)
