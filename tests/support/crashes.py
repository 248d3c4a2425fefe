"""Fault injection helpers that simulate a node failure at chosen points in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from triagekit.files import HadoopDirectory


class InjectedFailure(Exception):
    """Raised to simulate a job crash in a test."""


@contextmanager
def crashing(table: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before publishing to a path containing ``table``, or just after if ``after`` is set."""
    original_publish: Callable = HadoopDirectory.publish

    def publish_or_crash(directory: HadoopDirectory, staged: str, name: str) -> None:
        should_fail = table in directory.child(name)
        if after or not should_fail:
            original_publish(directory, staged, name)
        if should_fail:
            raise InjectedFailure(directory.child(name))

    with patch.object(HadoopDirectory, "publish", publish_or_crash):
        yield
