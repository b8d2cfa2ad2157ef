"""Writing descriptions. All texts, and the model's answer, are made up for the tests."""

import io
import json
import urllib.request
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from careerrank import cli
from careerrank.jobs.describe import RunReport, generate_descriptions
from careerrank.jobs.writers import ChatWriter, TemplateWriter
from careerrank.models.descriptions import build_prompts, template_descriptions
from careerrank.sources.description_store import DescriptionStore
from careerrank.sources.journal import Journal
from careerrank.sources.schemas import CAREER_PROFILES, SAVED_DESCRIPTIONS
from tests.support import assert_same_rows, create_df


def create_careers_df(spark, count: int):
    rows = [
        (str(n), f"Name {{{n}}}", "1990-91", "1991-92", 2, 3.2, 1.0, None, -0.3)
        for n in range(count)
    ]
    return create_df(spark, CAREER_PROFILES.schema, rows)


def test_rerun_retries_failures_and_skips_completed_careers(spark, warehouse):
    store = DescriptionStore(warehouse)
    profiles = create_careers_df(spark, 6)
    call_count = spark.sparkContext.accumulator(0)

    def flaky_writer(prompt, career):
        call_count.add(1)
        if career["player_id"] == "1":
            raise TimeoutError("no answer")
        return None if career["player_id"] == "2" else f"\n {prompt} "

    def reliable_writer(prompt, career):
        call_count.add(1)
        return "later"

    assert store.texts().isEmpty()
    for text in ("", "ignored"):
        store.adopt(
            create_df(
                spark, SAVED_DESCRIPTIONS.schema, [("0", text), ("orphan", f" {text}")]
            )
        )
    reports = [
        generate_descriptions(profiles, store, writer, "On {player_name}")
        for writer in (flaky_writer, reliable_writer, reliable_writer)
    ]
    assert reports == [
        RunReport(1, 2, 3, 2),
        RunReport(2, 5, 2, 0),
        RunReport(3, 7, 0, 0),
    ]
    assert call_count.value == 7
    assert_same_rows(
        store.failures().where("error LIKE '%no answer%'").select("player_id", "run"),
        [("1", 1)],
    )
    first_run_rows = [(str(n), f"On Name {{{n}}}", 1) for n in (3, 4, 5)]
    second_run_rows = [("1", "later", 2), ("2", "later", 2)]
    assert_same_rows(
        store.texts(),
        [("0", "", 0), ("orphan", " ", 0), *first_run_rows, *second_run_rows],
    )


def test_crash_loses_only_in_flight_calls(spark, warehouse, tmp_path):
    store = DescriptionStore(warehouse)
    profiles = create_careers_df(spark, 200)
    call_log = tmp_path / "calls"

    def crashing_writer(prompt, career):
        if len(call_log.read_text()) >= 120:
            raise SystemExit
        with call_log.open("a") as log_file:
            log_file.write("+")
        return career["draft"]

    call_log.touch()
    with pytest.raises(PythonException):
        generate_descriptions(profiles, store, crashing_writer)
    saved_count = store.texts().count()
    assert 120 - spark.sparkContext.defaultParallelism <= saved_count < 200
    with next(Path(store.journals).rglob("*.json")).open("a") as journal:
        journal.write('{"player_id": "cut short", "descri')
    report = generate_descriptions(profiles, store, lambda _, career: career["draft"])
    assert report == RunReport(2, saved_count, 200 - saved_count, 0)
    assert_same_rows(
        store.texts().drop("added_in_run"), template_descriptions(profiles)
    )
    assert len(list(Path(store.journals).iterdir())) == 1


def test_retried_task_recovers_journal_records(tmp_path):
    records = [{"description": "Two\nlines é\u2028"}, {"description": ""}]
    first_attempt = Journal((tmp_path / "a task").as_uri())
    for record in records:
        first_attempt.save(record)
    (tmp_path / "a task" / "torn.json").write_text('{"descri')
    assert Journal((tmp_path / "a task").as_uri()).records() == records


def test_template_writer_uses_no_python_udfs(spark, warehouse, written_plans):
    store = DescriptionStore(warehouse)
    profiles = create_careers_df(spark, 3)
    assert generate_descriptions(profiles, store, TemplateWriter()) == RunReport(
        1, 0, 3, 0
    )
    assert written_plans and not any(
        "Python" in plan or "MapIn" in plan for plan in written_plans
    )
    assert_same_rows(
        store.texts().drop("added_in_run"), template_descriptions(profiles)
    )


def test_file_import_is_lossless_and_does_not_overwrite(spark, warehouse, tmp_path):
    path = tmp_path / "texts.json"
    descriptions = {"0": ' Two\r\n"lines" é🏀 ', "orphan": ""}
    for content in (None, descriptions, descriptions | {"0": "changed"}):
        if content:
            path.write_text(json.dumps(content, indent=2))
        cli.main(["adopt-descriptions", "--warehouse", warehouse.root, str(path)])
    assert_same_rows(
        DescriptionStore(warehouse).texts(),
        [(*entry, 0) for entry in descriptions.items()],
    )


@pytest.mark.parametrize("content", ["", " ", '{"1": "cut sho', '["1"]'])
def test_rejects_malformed_file(warehouse, tmp_path, content):
    (tmp_path / "texts.json").write_text(content)
    with pytest.raises(Exception, match="MALFORMED"):
        DescriptionStore(warehouse).adopt_file(str(tmp_path / "texts.json"))


def test_chat_writer_sends_prompt_and_parses_response(monkeypatch):
    payloads = []

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        return io.BytesIO(
            json.dumps(
                {"choices": [{"message": {"content": "A fine career."}}]}
            ).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        ChatWriter("http://model.invalid/v1/chat/completions", "small")("Describe.", {})
        == "A fine career."
    )
    assert (
        payloads[0]["model"],
        payloads[0]["max_tokens"],
        payloads[0]["messages"][-1]["content"],
    ) == ("small", 250, "Describe.")


def test_templates_accept_only_known_placeholders(spark):
    prompt = (
        build_prompts(
            create_careers_df(spark, 1), "{{{player_name}}}'s era: {era_score}"
        )
        .first()
        .prompt
    )
    assert prompt == "{Name {0}}'s era: not enough data"
    with pytest.raises(ValueError, match="salary"):
        build_prompts(create_careers_df(spark, 1), "{salary}")
