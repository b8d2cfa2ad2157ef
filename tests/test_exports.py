"""Tests that fixed-path exports survive a failed overwrite. Descriptions are synthetic and failures are simulated."""

import pytest

from careerrank import cli
from careerrank.sources import files
from careerrank.sources.schemas import SAVED_DESCRIPTIONS as TEXTS
from tests.support import assert_same_rows, create_df

OLD_DESCRIPTIONS = [("1", "Old."), ("2", "Gone.")]
NEW_DESCRIPTIONS = [("1", "New."), ("3", "Added.")]


@pytest.fixture
def texts(spark):
    return lambda rows: create_df(spark, TEXTS.schema, rows)


def test_rolls_back_to_previous_export_when_rename_fails(site, texts, monkeypatch):
    def fail_on_draft_rename(spark, path, new_path):
        if ".draft/" in path:
            raise OSError("made-up fault")
        original_rename(spark, path, new_path)

    site.publish(TEXTS, texts(OLD_DESCRIPTIONS))
    original_rename = files._rename
    monkeypatch.setattr(files, "_rename", fail_on_draft_rename)
    with pytest.raises(OSError, match="made-up fault"):
        site.publish(TEXTS, texts(NEW_DESCRIPTIONS))
    assert_same_rows(site.read(TEXTS), OLD_DESCRIPTIONS)


def test_replaced_export_is_retained_and_listed_as_unused(
    spark, site, warehouse, texts, capsys
):
    for rows in (OLD_DESCRIPTIONS, NEW_DESCRIPTIONS):
        site.publish(TEXTS, texts(rows))
    cli.main(["unused-folders", "--warehouse", warehouse.root, "--site", site.root])
    [previous_export_path] = capsys.readouterr().out.split()
    assert_same_rows(
        spark.read.schema(TEXTS.schema).json(previous_export_path), OLD_DESCRIPTIONS
    )
