"""Tests for reading published models across Spark sessions. The corrected name is synthetic."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

import careerrank
from careerrank import cli
from careerrank.config import DEFAULTS
from careerrank.jobs import catalog
from careerrank.jobs.catalog import FACT_TABLE, MODELS, Catalog
from careerrank.jobs.refresh import Refresh
from careerrank.plans.build import Build
from careerrank.sources.inputs import Inputs
from tests.support import assert_same_rows

LENIENT_SETTINGS = replace(DEFAULTS, prime_threshold=-0.5)


@pytest.fixture
def published(spark, tiny_folder, warehouse, site) -> Refresh:
    pipeline = Refresh(Inputs(spark, tiny_folder), warehouse, site)
    pipeline.ingest()
    pipeline.link()
    threshold_arg = f"--prime-threshold={LENIENT_SETTINGS.prime_threshold}"
    cli.main(
        [
            "publish-catalog",
            "--inputs",
            tiny_folder,
            "--warehouse",
            warehouse.root,
            threshold_arg,
        ]
    )
    return pipeline


def test_separate_process_reads_models_given_only_warehouse_path(
    spark, published, tmp_path
):
    statement = f"""
        SELECT canonical_player_id, prime_season_count FROM int_player_career_scores
        SEMI JOIN {FACT_TABLE} USING (canonical_player_id)"""
    cli_args = [
        "sql",
        "--warehouse",
        published.warehouse.root,
        statement,
        "--output",
        str(tmp_path / "answer"),
    ]
    project_root = Path(careerrank.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "careerrank", *cli_args],
        cwd=project_root,
        check=True,
        timeout=300,
    )
    expected = Build(published.inputs, LENIENT_SETTINGS).career_scores.select(
        "canonical_player_id", "prime_season_count"
    )
    assert (
        expected.count()
        > Build.from_folder(spark, published.inputs.folder).career_scores.count()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), expected)


def test_rejects_model_with_schema_drift(spark, published, monkeypatch):
    monkeypatch.setitem(
        catalog.MODELS,
        "int_team_standings_unified",
        lambda build: build.standings.drop("win_pct"),
    )
    with pytest.raises(ValueError, match="publish the models again"):
        Catalog(spark.newSession(), published.warehouse.root).sql(
            "SELECT * FROM int_team_standings_unified"
        )


def test_rejects_warehouse_without_published_models(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="No models"):
        Catalog(spark, warehouse.root)
