"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_call(
    owner: object, name: str, number: int, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise on call `number` (1-based), running it first if `after` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) == number
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise SimulatedJobFailure
        return result

    with patch.object(owner, name, inject_failure):
        yield
