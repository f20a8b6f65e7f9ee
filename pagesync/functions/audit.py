"""Audit values stamped on target rows: who wrote and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_time(now: dt.datetime | str | None = None) -> Column:
    """One timestamp literal for the whole run, cut to the second.

    Passing `now` makes a run repeatable; without it the current time is used once.
    """
    if now is None:
        now = dt.datetime.now().replace(microsecond=0)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    # from text, so that neither the session nor the process time zone shifts it
    text = now.replace(microsecond=0, tzinfo=None).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def resolve_actor(supplied: Column | None, actor: str) -> Column:
    """A supplied user name, else the acting user of the run."""
    if supplied is None:
        return F.lit(actor)
    return F.coalesce(supplied, F.lit(actor))
