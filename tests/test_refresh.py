"""End-to-end refresh tests: resuming after failures, reruns, incremental season loads and the CLI."""

from pathlib import Path

import pytest

from careerrank import cli
from careerrank.config import DEFAULTS
from careerrank.jobs import catalog, score, search
from careerrank.jobs.refresh import JOBS, Refresh
from careerrank.models.conform import LOADS
from careerrank.plans.build import Build
from careerrank.queries.careers import publish_model_catalog
from careerrank.queries.rankings import refresh_rank_changes
from careerrank.sources import schemas
from tests.support import assert_same_rows, get_data_file_mtimes, create_df

TRACKED_CALLS = ("build_season_fact", "career_scores", "saved_descriptions")


def test_refresh_resumes_after_interruption_before_each_job(
    spark, messy, warehouse, site, sql_tables, monkeypatch, tmp_path, reports
):
    pipeline = Refresh(messy, warehouse, site)
    tables = sql_tables(messy.folder)
    completed_jobs = []

    def interrupt_once(name: str):
        job = getattr(Refresh, name)
        pending_errors = [InterruptedError()]

        def run(self: Refresh) -> None:
            if pending_errors:
                raise pending_errors.pop()
            job(self)
            completed_jobs.append(name)

        return run

    for name in JOBS:
        monkeypatch.setattr(Refresh, name, interrupt_once(name))
    for _ in JOBS:
        with pytest.raises(InterruptedError):
            pipeline.run("first")
    pipeline.run("first")
    assert completed_jobs == list(JOBS)
    tables.assert_matches(pipeline.served_ranking(), "FROM full_refresh")

    season_count, career_count, saved_count = (
        len(tables.rows(f"FROM {name}")) for name in TRACKED_CALLS
    )
    (band_counts,) = tables.rows("FROM link_confidence_bands")
    for message in (
        "Linked {} pairs: {} with high, {} with medium and {} with low".format(
            *band_counts
        ),
        f"The pairs below 0.80 are listed in {warehouse.path(schemas.DOUBTFUL_LINKS)}",
        f"Stored {season_count} player seasons",
        f"found {saved_count} texts at its start and leaves {site.read_descriptions().count()}",
        f"Exported {career_count} careers",
        f"Published {site.read_descriptions().count()} descriptions",
    ):
        assert message in reports.text

    common_args = ["--inputs", messy.folder, "--warehouse", warehouse.root]
    cli.main(["refresh", *common_args, "--site", site.root])
    assert completed_jobs == list(JOBS) * 2
    tables.assert_matches(pipeline.served_ranking(), "FROM full_refresh")
    assert set(tables.rows("FROM saved_descriptions")) <= set(
        map(tuple, site.read_descriptions().collect())
    )

    cli.main(
        [
            "leaderboard",
            "--site",
            site.root,
            "--mix",
            "peak=0&win=0&era=0",
            "--output",
            str(tmp_path / "board"),
        ]
    )
    leaderboard_df = spark.read.parquet(str(tmp_path / "board")).select(
        "rank", "player_id"
    )
    tables.assert_matches(
        leaderboard_df, "SELECT rank, player_id FROM mix_leaderboards WHERE mix_id = 3"
    )

    cli.main(
        [
            "sql",
            *common_args,
            "SELECT * FROM identity_map",
            "--output",
            str(tmp_path / "map"),
        ]
    )
    tables.assert_matches(
        spark.read.parquet(str(tmp_path / "map")), "FROM identity_map"
    )


def test_cli_runs_named_query(spark, tiny_folder, capsys):
    cli.main(["query", "career_tiers", "--inputs", tiny_folder])
    assert "Ana Simic" in capsys.readouterr().out


def test_cli_runs_maintenance_commands(spark, tiny_folder, warehouse, site, tmp_path):
    input_args = ["--inputs", tiny_folder]
    warehouse_args = ["--warehouse", warehouse.root]
    landing_path = str(tmp_path / "arrivals")
    csv_path = tmp_path / "totals.csv"
    spark.read.parquet(f"{tiny_folder}/advanced_feed.parquet").write.parquet(
        landing_path
    )
    csv_path.write_text("1,Someone,1990-91,RED,8,,,,,,,\n")
    score.store_season_fact(Build.from_folder(spark, tiny_folder), warehouse)

    cli.main(["restore", *input_args, *warehouse_args])
    cli.main(
        ["merge-pulls", *warehouse_args, f"{tiny_folder}/modern_player_feed.parquet"]
    )
    cli.main(["stream", "peak-scores", landing_path, *input_args, *warehouse_args])
    cli.main(["load-csv", *warehouse_args, str(csv_path)])
    cli.main(["export-seasons", *warehouse_args, "--site", site.root])

    columns = ["player_id", "season", "peak_z"]
    assert_same_rows(
        warehouse.read(schemas.PEAK_SCORES).select(columns),
        site.read(schemas.SEASON_EXPORT).select(columns),
    )
    assert [
        warehouse.read(table).count()
        for table in (schemas.PEAK_SCORES, schemas.FALLBACK_TOTALS)
    ] == [9, 1]


def test_models_are_queryable_by_name_and_listed_in_catalog(
    spark, sql_tables, messy_folder
):
    win_pct_cast = "REPLACE (TRY_CAST(win_pct::VARCHAR AS DECIMAL(5, 3)) AS win_pct)"
    statements = [
        *(
            "FROM stage_modern_totals",
            "FROM stage_legacy_totals",
            "FROM stage_advanced_stats",
        ),
        f"SELECT * {win_pct_cast} FROM ingest_modern_standings",
        f"SELECT team AS team_name, * EXCLUDE (team) {win_pct_cast} FROM ingest_legacy_standings",
        *(
            "FROM stage_crosswalk",
            "FROM unify_totals",
            "FROM enrich_seasons",
            "FROM unify_standings",
        ),
        *(
            "FROM identity_map",
            "FROM peak_scores",
            "FROM winning_scores",
            "FROM era_scores",
        ),
        *("FROM career_scores", "FROM longevity_scores", "FROM build_season_fact"),
    ]
    catalog_df = publish_model_catalog(spark, messy_folder)
    tables = sql_tables(messy_folder)
    expected = []
    for name, statement in zip(catalog.MODELS, statements, strict=True):
        tables.assert_matches(spark.sql(f"SELECT * FROM {name}"), statement)
        materialization, rows = (
            "table" if name.startswith("fct_") else "view"
        ), tables.rows(statement)
        columns = zip(tables.query(statement).columns, zip(*rows))
        expected += [
            (name, column, materialization, len(rows), values.count(None))
            for column, values in columns
        ]
    assert_same_rows(catalog_df, expected)


def test_add_season_matches_full_build_without_rewriting_other_seasons(
    messy, warehouse, site, sql_tables
):
    """Identity links depend on the added season, so they must be recomputed."""
    season = "1996-97"
    scores_path = warehouse.path(schemas.OWN_SEASON_SCORES)
    for job in JOBS[:3]:
        getattr(Refresh(messy.where(f"season != '{season}'"), warehouse, site), job)()
    mtimes_before = get_data_file_mtimes(scores_path)
    tables = sql_tables(messy.folder)
    search.index_names(warehouse.read(schemas.CAREER_PROFILES), warehouse)
    for _ in range(2):
        tables.assert_matches(
            score.add_season(messy, warehouse, season, DEFAULTS),
            "FROM export_career_scores",
        )
    assert {
        Path(path).parent.name
        for path, _ in mtimes_before.items() ^ get_data_file_mtimes(scores_path).items()
    } == {f"season={season}"}
    tables.assert_matches(warehouse.read(schemas.SEASON_FACT), "FROM build_season_fact")
    indexed_df = search.open_name_index(warehouse).matches(
        create_df(messy.spark, "term string", [("",)])
    )
    tables.assert_matches(
        indexed_df.select(*schemas.CAREER_PROFILES.columns), "FROM export_career_scores"
    )
    for load in LOADS:
        for table, expected_df in load.contents(
            messy.read(load.feed), DEFAULTS.calendar
        ).items():
            assert_same_rows(warehouse.read(table), expected_df)


def test_add_season_rejects_season_outside_calendar(messy, warehouse):
    with pytest.raises(ValueError, match="2026-27"):
        score.add_season(messy, warehouse, "2026-27", DEFAULTS)


def test_rank_changes_match_diff_of_two_full_builds(
    spark, sql_tables, messy_folder, first_load_folder
):
    old_rankings, new_rankings = (
        {
            row[0]: row[1:]
            for row in sql_tables(folder).rows(
                "SELECT player_id, rank, composite FROM rank_all_careers"
            )
        }
        for folder in (first_load_folder, messy_folder)
    )
    expected = []
    for player_id in old_rankings | new_rankings:
        (old_rank, old_composite), (new_rank, new_composite) = old_rankings.get(
            player_id, (None, None)
        ), new_rankings.get(player_id, (None, None))
        if old_rank and new_rank:
            movement = (
                "up"
                if new_rank < old_rank
                else "down" if new_rank > old_rank else "same"
            )
        else:
            movement = "entered" if new_rank else "left"
        expected.append(
            (player_id, old_rank, new_rank, old_composite, new_composite, movement)
        )
    assert {"entered", "left", "up", "down"} <= {row[-1] for row in expected}
    assert_same_rows(refresh_rank_changes(spark, messy_folder), expected)
