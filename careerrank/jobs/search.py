"""Maintain a player name index in the warehouse so that searches avoid a full scan."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from careerrank.models.requests import SEARCH_TEXT, with_search_text
from careerrank.operators.gram_index import GramIndex
from careerrank.sources.versions import VersionLog
from careerrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def index_names(profiles: DataFrame, warehouse: Warehouse) -> GramIndex:
    """Atomically replace the index. It also stores the profiles, so searches need no other table."""

    def write_index(folder: str) -> dict:
        index = GramIndex.write(with_search_text(profiles), SEARCH_TEXT, folder)
        return {
            field: value for field, value in asdict(index).items() if field != "folder"
        }

    version_log = _versions(warehouse)
    version_log.commit(version_log.latest(), write_index)
    log.info("Indexed the careers' names in %s", version_log.folder)
    return open_name_index(warehouse)


def has_name_index(warehouse: Warehouse) -> bool:
    return _versions(warehouse).latest().number > 0


def open_name_index(warehouse: Warehouse) -> GramIndex:
    version_log = _versions(warehouse)
    if not (latest := version_log.latest()).number:
        raise FileNotFoundError(f"No name index is stored in {version_log.folder}.")
    return GramIndex(f"{version_log.data}/{latest.folders[0]}", **latest.notes)


def _versions(warehouse: Warehouse) -> VersionLog:
    return VersionLog(warehouse.spark, f"{warehouse.root}/name_index")
