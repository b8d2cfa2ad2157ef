"""Text generation backends for the description job."""

import json
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.error import HTTPError

from careerrank.jobs.pacing import RetryableError
from careerrank.models.descriptions import DESCRIPTION_TEMPLATE
from careerrank.session import register_module_by_value

register_module_by_value(__name__)

# HTTP status codes that indicate an overloaded or temporarily unavailable endpoint.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)

PromptWriter = Callable[[str, Mapping[str, str]], str]
"""Takes a prompt and a career (its ``player_id`` and a template ``draft``); returns generated text or raises.

The call is retried on ``RetryableError``. It runs on multiple threads if the ``Pacing`` allows more
concurrent calls than there are cores.
"""


@dataclass(frozen=True)
class TemplateWriter:
    """Render a template, for runs without a language model. Uses a column expression, so needs no Python UDF."""

    template: str = DESCRIPTION_TEMPLATE


Writer = PromptWriter | TemplateWriter


@dataclass(frozen=True)
class ChatWriter:
    """Generate text with a language model through a chat-completions endpoint."""

    url: str
    model: str
    max_tokens: int = 250
    timeout_seconds: float = 120.0
    instructions: str = (
        "You describe basketball careers from standard scores, where 1 is good, 1.5 rare and 3 exceptional. "
        "Say what the scores mean together. Use no outside knowledge: no teams, drafts, games or awards."
    )

    def __call__(self, prompt: str, career: Mapping[str, str]) -> str:
        messages = [
            {"role": "system", "content": self.instructions},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps(
            {"model": self.model, "messages": messages, "max_tokens": self.max_tokens}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except HTTPError as error:
            if error.code not in _RETRYABLE_STATUSES:
                raise
            retry_after = error.headers.get("Retry-After", "")
            raise RetryableError(
                str(error), int(retry_after) if retry_after.isdecimal() else 0
            ) from error
        except OSError as error:
            raise RetryableError(repr(error)) from error
