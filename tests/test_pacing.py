"""Tests for concurrency limits, retries and backoff. The service and its responses are faked."""

import threading
import time
import urllib.request
from itertools import accumulate
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import PythonException

from careerrank.jobs import describe, pacing
from careerrank.jobs.describe import RunReport, generate_descriptions
from careerrank.jobs.pacing import (
    SharedBackoff,
    Pacing,
    RetryableError,
    map_concurrently,
)
from careerrank.jobs.writers import ChatWriter
from careerrank.sources.description_store import DescriptionStore
from tests.test_descriptions import create_careers_df


class FakeClock:
    """Replacement for the time module that records sleeps instead of blocking."""

    def __init__(self):
        self.waits = []

    def monotonic(self) -> float:
        return sum(self.waits)

    def sleep(self, seconds: float) -> None:
        self.waits.append(seconds + 1e-9)


@pytest.mark.parametrize("calls", [3, 29])
def test_concurrency_limit_applies_across_tasks(spark, warehouse, monkeypatch, calls):
    def timed_writer(prompt, career):
        start = time.time()
        time.sleep(0.25)
        return f"{start} {time.time()}"

    monkeypatch.setattr(describe, "CAREERS_PER_JOURNAL", 20)
    store = DescriptionStore(warehouse)
    assert (
        generate_descriptions(
            create_careers_df(spark, 12 * calls),
            store,
            timed_writer,
            pacing=Pacing(calls),
        ).written
        == 12 * calls
    )
    intervals = (map(float, row.description.split()) for row in store.texts().collect())
    events = sorted(event for interval in intervals for event in zip(interval, (1, -1)))
    assert calls / 2 < max(accumulate(delta for _, delta in events)) <= calls


def test_only_transient_errors_are_retried(spark, warehouse):
    def flaky_writer(prompt, career, attempted_ids=[]):
        attempted_ids.append(career["player_id"])
        if career["player_id"] == "0":
            raise ValueError(f"refused {attempted_ids.count('0')}")
        if attempted_ids.count(career["player_id"]) < int(career["player_id"]):
            raise RetryableError(f"busy {attempted_ids.count(career['player_id'])}")
        return "At last."

    store = DescriptionStore(warehouse)
    policy = Pacing(attempts=3, first_wait=0.01)
    assert generate_descriptions(
        create_careers_df(spark, 5), store, flaky_writer, pacing=policy
    ) == RunReport(1, 0, 3, 2)
    failures = dict(store.failures().drop("run").collect())
    assert failures == {"0": "ValueError('refused 1')", "4": "TryAgain('busy 3')"}


def test_crash_loses_at_most_in_flight_calls(spark, warehouse, tmp_path):
    def crashing_writer(prompt, career):
        if len(counter_path.read_text()) >= 200:
            raise SystemExit
        with counter_path.open("a") as counter_file:
            counter_file.write("+")
        return "Done."

    store = DescriptionStore(warehouse)
    counter_path = tmp_path / "finished"
    counter_path.touch()
    with pytest.raises(PythonException):
        generate_descriptions(
            create_careers_df(spark, 400),
            store,
            crashing_writer,
            pacing=Pacing(calls=24),
        )
    assert 200 - 24 <= store.texts().count() <= 200 + 24


def test_backoff_doubles_up_to_max_and_respects_retry_after(monkeypatch):
    def raise_busy():
        raise RetryableError("busy", next(retry_after_values))

    clock = FakeClock()
    retry_after_values = iter([0, 0, 0, 0, 0, 9.9, 3600, 0])
    monkeypatch.setattr(pacing, "time", clock)
    with pytest.raises(RetryableError):
        SharedBackoff(Pacing(attempts=8, longest_wait=10)).call(raise_busy)
    expected_ranges = [(0.5, 1), (1, 2), (2, 4), (4, 8), (5, 10), (9.9, 10), (10, 10)]
    assert all(
        low <= wait <= high + 1e-6
        for wait, (low, high) in zip(clock.waits, expected_ranges, strict=True)
    )


def test_retryable_error_delays_other_calls_in_same_task():
    def fail_once(errors=[RetryableError("busy", 0.6)]):
        if errors:
            raise errors.pop()

    backoff = SharedBackoff(Pacing(first_wait=0.01))
    start = time.monotonic()
    threading.Thread(target=backoff.call, args=[fail_once]).start()
    time.sleep(0.2)
    assert backoff.call(time.monotonic) - start >= 0.6


def test_map_concurrently_consumes_input_lazily():
    items = iter(range(100))
    next(map_concurrently(4, abs, items))
    assert next(items) == 4
    assert sorted(map_concurrently(4, abs, items)) == list(range(5, 100))


@pytest.mark.parametrize(
    "error, seconds",
    [
        (HTTPError("", 429, "", {"Retry-After": "7"}, None), 7),
        (HTTPError("", 503, "", {}, None), 0),
        (URLError("unreachable"), 0),
        (TimeoutError(), 0),
        (HTTPError("", 401, "", {}, None), None),
    ],
)
def test_chat_writer_distinguishes_transient_from_permanent_errors(
    monkeypatch, error, seconds
):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(HTTPError if seconds is None else RetryableError) as exc_info:
        ChatWriter("http://model.invalid/v1/chat/completions", "small")("Describe.", {})
    assert vars(exc_info.value).get("seconds") == seconds
