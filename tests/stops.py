"""Fault injection for simulating a job that fails mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping_after(
    owner: type, method: str, first_argument: str | None = None
) -> Iterator[None]:
    """Inject a failure after `method` returns (only for `first_argument`, if given) and assert the block raises it."""
    original = getattr(owner, method)

    def call_then_raise(self, *args, **kwargs):
        result = original(self, *args, **kwargs)
        if first_argument in (None, args[0]):
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield
