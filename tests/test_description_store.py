"""Tests for journal compaction and regenerating stale descriptions. All data is synthetic and crashes are simulated."""

import sys
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from careerrank.jobs.describe import RunReport, generate_descriptions
from careerrank.jobs.pacing import Pacing
from careerrank.jobs.writers import TemplateWriter
from careerrank.models.descriptions import refresh_statuses
from careerrank.sources import files
from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.journal import Journal
from careerrank.sources.schemas import CAREER_PROFILES, SAVED_DESCRIPTIONS
from tests.support import assert_same_rows, create_df

DEFAULT_PROFILE = dict(
    zip(
        CAREER_PROFILES.columns,
        (None, "Name", "1990-91", "1992-93", 3, 2.0, 1.0, None, 0.5),
    )
)


@pytest.fixture
def store(warehouse) -> DescriptionStore:
    return DescriptionStore(warehouse)


def profiles(spark, overrides_by_player: dict[str, dict]):
    rows = [
        (DEFAULT_PROFILE | overrides | {"player_id": player_id}).values()
        for player_id, overrides in overrides_by_player.items()
    ]
    return create_df(spark, CAREER_PROFILES.schema, rows)


def crash_after_saving(store: DescriptionStore, player_id: str, run: int) -> None:
    journal = Journal(Path(store.journal(store.fold_journal()), "share-0").as_uri())
    journal.save(
        DEFAULT_PROFILE
        | {
            "player_id": player_id,
            "description": f"Of run {run}.",
            "revision": 0,
            "run": run,
        }
    )


def journal_files(df) -> list[str]:
    return [path for path in df.inputFiles() if path.endswith(".json")]


def test_repeated_crashes_do_not_increase_journal_files_read(spark, store):
    for run in range(1, 5):
        crash_after_saving(store, str(run), run)
        assert len(journal_files(store.texts())) == 1
    saved_rows = [(str(run), f"Of run {run}.", run) for run in range(1, 5)]
    assert_same_rows(store.texts(), saved_rows)
    report = generate_descriptions(
        profiles(spark, {"4": {}, "5": {}}), store, TemplateWriter("Late.")
    )
    assert report == RunReport(5, 4, 1, 0)
    assert_same_rows(store.texts(), [*saved_rows, ("5", "Late.", 5)])
    assert not journal_files(store.texts()) and len(store.folded_journals()) == 4


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    store, monkeypatch, committed
):
    def interrupt_commit(*args):
        if committed:
            original_create_text(*args)
        raise InterruptedError

    original_create_text = files.create_text
    crash_after_saving(store, "1", run=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", interrupt_commit)
        store.fold_journal()
    for _ in range(2):
        assert_same_rows(store.texts(), [("1", "Of run 1.", 1)])
        assert store.fold_journal().number == 1


def test_refresh_generates_only_stale_and_missing_descriptions(spark, store):
    def refresh(overrides_by_player: dict[str, dict], text: str) -> RunReport:
        def stub_writer(prompt, career):
            if text == "second" and career["player_id"] == "unlucky":
                raise ValueError("no answer")
            return text

        return generate_descriptions(
            profiles(spark, overrides_by_player), store, stub_writer, stale_beyond=0.1
        )

    stale_careers = {
        "renamed": {"player_name": "name"},
        "unnamed": {"player_name": None},
        "earlier": {"prime_span_start": "1989-90"},
        "later": {"prime_span_end": "1993-94"},
        "shorter": {"prime_season_count": 2},
        "scored": {"era_score": 0.0},
        "unscored": {"winning_z": None},
        "lower": {"longevity_z": 0.39},
    }
    other_careers = {
        "same": {},
        "drifting": {"peak_z": 2.07},
        "unlucky": {"peak_z": 3.0},
    }
    store.adopt(create_df(spark, SAVED_DESCRIPTIONS.schema, [("adopted", "by hand")]))
    assert refresh(
        dict.fromkeys([*stale_careers, *other_careers, "gone", "adopted"], {}), "first"
    ) == RunReport(1, 1, 12, 0)
    current_careers = (
        stale_careers | other_careers | {"new": {}, "adopted": {"peak_z": 9.0}}
    )
    assert refresh(current_careers, "second") == RunReport(2, 13, 9, 1, rewritten=8)
    assert_same_rows(
        refresh_statuses(
            store.entries(), profiles(spark, current_careers), first_run=2
        ),
        [(player_id, "second", "rewritten") for player_id in stale_careers]
        + [(player_id, "first", "kept") for player_id in other_careers]
        + [
            ("new", "second", "added"),
            ("gone", "first", "orphaned"),
            ("adopted", "by hand", "kept"),
        ],
    )
    current_careers["drifting"] = {"peak_z": 2.14}
    assert [refresh(current_careers, "third") for _ in range(2)] == [
        RunReport(3, 14, 2, 0, 2),
        RunReport(4, 14, 0, 0),
    ]
    assert_same_rows(
        store.texts().where("description = 'third'"),
        [("drifting", "third", 3), ("unlucky", "third", 3)],
    )
    assert_same_rows(store.failures().select("player_id", "run"), [("unlucky", 2)])


def test_crash_during_refresh_preserves_completed_updates_and_remaining_old_descriptions(
    spark, store
):
    def crashing_writer(prompt, career, responses=iter(["new"] * 7)):
        return next(responses, None) or sys.exit()

    updated_profiles = profiles(spark, {str(n): {"peak_z": 5.0} for n in range(20)})
    generate_descriptions(
        profiles(spark, {str(n): {} for n in range(20)}), store, TemplateWriter("old")
    )
    with pytest.raises(PythonException):
        generate_descriptions(
            updated_profiles,
            store,
            crashing_writer,
            pacing=Pacing(calls=1),
            stale_beyond=0.1,
        )
    assert dict(store.texts().groupBy("description").count().collect()) == {
        "new": 7,
        "old": 13,
    }
    assert generate_descriptions(
        updated_profiles, store, TemplateWriter("last"), stale_beyond=0.1
    ) == RunReport(3, 20, 13, 0, 13)
    assert dict(store.texts().groupBy("description").count().collect()) == {
        "new": 7,
        "last": 13,
    }
