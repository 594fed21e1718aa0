"""Fault injection helpers for failing a job at a specific point."""

from itertools import count
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_on(target: type, method_name: str, call: int = 1, after: bool = False):
    """Return a context manager that fails a method's n-th call, before or after it executes."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(f"call {call} of {method_name}")

    return patch.object(target, method_name, wrapper)
