"""Inject a failure at a chosen point in a job to simulate node loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from brisa.sources.releases import Releases


class InjectedFailure(Exception):
    """The made-up failure."""


@contextmanager
def stop_before_publishing(table: str, times: int = 1_000) -> Iterator[list[str]]:
    """Fail between writing and publishing the files of ``table``. Yield a list with one entry per failure."""
    original_store, failures = Releases._store, []

    def store_or_fail(release_store, release):
        if release_store.path.endswith(f"/warehouse/{table}") and len(failures) < times:
            failures.append(table)
            raise InjectedFailure(table)
        original_store(release_store, release)

    with mock.patch.object(Releases, "_store", store_or_fail):
        yield failures
