"""Model requests, call settings and retry logic."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

# Errors for which a retry may succeed.
TRANSIENT_ERRORS = ("service", "runtime", "client", "throttled")
# The client never sent the request, so it does not count as an attempt.
NOT_SENT = "not_sent"


class ModelError(Exception):
    """Raised when a single request fails. Any other exception is treated as a bug and fails the job."""

    def __init__(self, error_code: str):
        super().__init__(error_code)
        self.error_code = error_code


@dataclass(frozen=True)
class Request:
    """A request to a model client. ``attempt`` is zero-based; ``context`` comes from ``Model.attach``."""

    system_message: str
    prompt: str
    temperature: float
    max_tokens: int
    context: str | None = None
    attempt: int = 0


Client = Callable[[Request], str | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff with full jitter: each delay is sampled between zero and a growing upper bound."""

    retries: int = 3
    first_wait_seconds: float = 1.0
    backoff: float = 2.0
    jitter: bool = True

    def wait_seconds(self, attempt: int) -> float:
        """Return the delay in seconds after the given zero-based ``attempt`` fails."""
        max_delay = self.first_wait_seconds * self.backoff**attempt
        return random.uniform(0, max_delay) if self.jitter else max_delay


@dataclass(frozen=True)
class CallSettings:
    """Sampling, retry and concurrency settings for model calls.

    Attributes:
        tasks: Number of Spark tasks making calls. Defaults to the number of input partitions.
        threads: Concurrent calls per task, so total concurrency is at most ``tasks * threads``.
        chunk_rows: Approximate number of requests processed between journal writes.
    """

    temperature: float
    max_tokens: int
    retry: RetryPolicy = RetryPolicy()
    tasks: int | None = None
    threads: int = 1
    chunk_rows: int = 1000


# Sampling settings for the three tasks in the call log. Only reply calls are retried.
TASK_SETTINGS = {
    "reply": CallSettings(temperature=0.7, max_tokens=1000),
    "grade": CallSettings(
        temperature=0.2, max_tokens=200, retry=RetryPolicy(retries=0)
    ),
    "ticket": CallSettings(
        temperature=0.7, max_tokens=500, retry=RetryPolicy(retries=0)
    ),
}


def call_with_retries(
    client: Client, request: Request, policy: RetryPolicy
) -> tuple[str | None, int, str | None]:
    """Call the client with retries. Return the completion, the attempt count and, on failure, the last error code."""
    error_code = None
    for attempt in range(policy.retries + 1):
        if attempt:
            time.sleep(policy.wait_seconds(attempt - 1))
        try:
            return client(replace(request, attempt=attempt)), attempt + 1, None
        except Exception as error:
            # Check by attribute: the client may raise the installed ModelError, not this task's pickled copy of the class.
            if not hasattr(error, "error_code"):
                raise
            if error.error_code == NOT_SENT:
                return None, attempt, error_code or NOT_SENT
            error_code = error.error_code
        if error_code not in TRANSIENT_ERRORS:
            break
    return None, attempt + 1, error_code
