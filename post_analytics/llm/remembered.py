"""What Python workers remember between batches.

A worker outlives a task and may serve one operator after another. Only the
latest one keeps its remembered words, so that a worker's memory stays bounded
however many operators a job runs.
"""

from __future__ import annotations

from typing import Protocol


class Remembers(Protocol):
    """Something that can forget what it only remembers to save work."""

    def forget(self) -> None: ...


_latest: Remembers | None = None


def at_work(operator: Remembers) -> None:
    """Let the operator that worked before this one forget its words."""
    global _latest
    if _latest is not None and _latest is not operator:
        _latest.forget()
    _latest = operator
