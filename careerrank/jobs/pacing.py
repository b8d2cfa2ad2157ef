"""Calling a slow service from many tasks without swamping it."""

import random
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from itertools import count
from typing import TypeVar

from careerrank.session import register_module_by_value

register_module_by_value(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


class RetryableError(Exception):
    """A failure that may pass, such as a busy endpoint. ``seconds`` is how long the service asked to be left alone."""

    def __init__(self, reason: str, seconds: float = 0.0):
        super().__init__(reason)
        self.seconds = seconds


@dataclass(frozen=True)
class Pacing:
    """At most ``calls`` are in progress on the whole cluster, by default one per core.

    A call that raises ``TryAgain`` is made up to ``attempts`` times. The wait in between doubles from
    ``first_wait`` to ``longest_wait`` seconds, less a random part so that tasks do not come back together.
    """

    calls: int | None = None
    attempts: int = 4
    first_wait: float = 1.0
    longest_wait: float = 60.0

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.calls is not None and self.calls < 1:
            raise ValueError("There must be at least one call and one attempt.")

    def calls_of(self, task: int, tasks: int) -> int:
        """One task's part of ``calls``."""
        return len(range(task, self.calls, tasks)) if self.calls else 1

    def wait_after(self, failures: int, asked_for: float) -> float:
        own = min(
            self.first_wait * 2 ** (failures - 1), self.longest_wait
        ) * random.uniform(0.5, 1)
        return max(own, min(asked_for, self.longest_wait))


class SharedBackoff:
    """Shared by the calls of one task: when one of them has to wait, none of the others starts either."""

    def __init__(self, pacing: Pacing):
        self._pacing = pacing
        self._until = 0.0
        self._lock = threading.Lock()

    def call(self, function: Callable[[], Result]) -> Result:
        for attempt in count(1):
            while (left := self._until - time.monotonic()) > 0:
                time.sleep(left)
            try:
                return function()
            except RetryableError as refusal:
                if attempt == self._pacing.attempts:
                    raise
                with self._lock:
                    self._until = max(
                        self._until,
                        time.monotonic()
                        + self._pacing.wait_after(attempt, refusal.seconds),
                    )


def map_concurrently(
    calls: int, function: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """The results for all items in any order, with so many ``calls`` at once. No item is taken ahead of its turn.

    When a call raises, those in progress finish and no other starts.
    """
    if calls == 1:
        yield from map(function, items)
        return
    with ThreadPoolExecutor(calls) as pool:
        running = set()
        for item in items:
            running.add(pool.submit(function, item))
            if len(running) == calls:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                yield from (call.result() for call in finished)
        yield from (call.result() for call in running)
