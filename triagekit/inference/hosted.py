"""HTTP client for hosted models that implement the chat completions API."""

from __future__ import annotations

import http.client
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from triagekit.inference.calls import TASK_SETTINGS, CallSettings, ModelError, Request
from triagekit.inference.model import Model

SETTINGS_PREFIX = "spark.triagekit.model"
_ERROR_CODE_BY_STATUS = {
    401: "denied",
    403: "denied",
    408: "timeout",
    413: "too_long",
    429: "throttled",
}


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat completions endpoint for a hosted model.

    Attributes:
        token_variable: Name of the executor environment variable holding the bearer token, if one
            is required. The token itself never appears in query plans or logs.
        concurrent_calls: Maximum number of concurrent calls across the cluster.
        send: HTTP transport compatible with ``urllib.request.urlopen``. Override for proxies or request signing.
    """

    url: str
    model_name: str
    token_variable: str | None = None
    timeout_seconds: float = 60
    concurrent_calls: int = 16
    send: Callable = urllib.request.urlopen

    def settings(self, task: str) -> CallSettings:
        """Return the task's default settings with this endpoint's concurrency limit applied."""
        return replace(TASK_SETTINGS[task], tasks=self.concurrent_calls)

    def as_model(self) -> Model:
        return Model(connect=lambda: self.complete)

    def complete(self, request: Request) -> str | None:
        """Return the completion text, or raise :class:`ModelError` with one of the call log's error codes."""
        try:
            with self.send(
                self._http_request(request), timeout=self.timeout_seconds
            ) as response:
                body = response.read()
        except urllib.error.HTTPError as error:
            fallback_code = "service" if error.code >= 500 else "rejected"
            raise ModelError(
                _ERROR_CODE_BY_STATUS.get(error.code, fallback_code)
            ) from error
        except TimeoutError as error:
            raise ModelError("timeout") from error
        except (OSError, http.client.HTTPException) as error:
            raise ModelError("client") from error
        try:
            return json.loads(body)["choices"][0]["message"]["content"]
        except (ValueError, LookupError, TypeError) as error:
            raise ModelError("runtime") from error

    def _http_request(self, request: Request) -> urllib.request.Request:
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        body = {
            "model": self.model_name,
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
            "messages": [
                {"role": "system", "content": request.system_message},
                {"role": "user", "content": request.prompt},
            ],
        }
        return urllib.request.Request(self.url, json.dumps(body).encode(), headers)


def configured_endpoint(spark: SparkSession) -> ChatEndpoint | None:
    """Build an endpoint from ``spark.triagekit.model.{url,name,tokenVariable,concurrentCalls}``, if a URL is set."""
    url = spark.conf.get(f"{SETTINGS_PREFIX}.url", None)
    if url is None:
        return None
    return ChatEndpoint(
        url,
        spark.conf.get(f"{SETTINGS_PREFIX}.name"),
        spark.conf.get(f"{SETTINGS_PREFIX}.tokenVariable", None),
        concurrent_calls=int(
            spark.conf.get(
                f"{SETTINGS_PREFIX}.concurrentCalls", str(ChatEndpoint.concurrent_calls)
            )
        ),
    )
