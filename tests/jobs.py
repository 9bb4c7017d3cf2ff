"""Looking up a job of the library by its name."""

from __future__ import annotations

from shelfrank.cli import jobs

_JOBS = jobs()


def job(name: str):
    return _JOBS[name]
