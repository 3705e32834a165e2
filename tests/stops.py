"""Fault injection helpers that fail a job between writing and committing its files, or just after the commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock

from tallyhouse import folders


class Stopped(Exception):
    """Injected failure that aborts a job."""


def stop_before_commit(number: int) -> AbstractContextManager:
    return _inject_commit_failure(number, committed=False)


def stop_after_commit(number: int) -> AbstractContextManager:
    return _inject_commit_failure(number, committed=True)


def _inject_commit_failure(number: int, committed: bool) -> AbstractContextManager:
    original_create_text = folders.create_text
    call_counter = count(1)

    def create_text_or_fail(*args) -> None:
        should_fail = next(call_counter) >= number
        if committed or not should_fail:
            original_create_text(*args)
        if should_fail:
            raise Stopped

    return mock.patch.object(folders, "create_text", create_text_or_fail)
