"""Run context shared by every job: who runs it, under which run id, and the clock it uses."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed default clock keeps reruns reproducible: the day after the reporting period ends.
DEFAULT_NOW = datetime(2024, 4, 1, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Explicit replacement for ambient state (``now()``, ``current_user``, job arguments).

    Every timestamp a job stamps on its output comes from ``now`` so a rerun with the same
    context writes the same rows.
    """

    run_id: str = "lake-run-0001"
    job_name: str = "lakeward_job"
    actor: str = "mdm_steward"
    now: datetime = field(default=DEFAULT_NOW)

    def now_col(self) -> Column:
        return ts_lit(self.now)

    def now_text(self) -> str:
        """The clock as text, ``YYYY-MM-DD HH:MM:SS[.ffffff]`` in UTC."""
        return str(self.now.astimezone(timezone.utc).replace(tzinfo=None))

    def with_(self, **changes) -> "RunContext":
        return replace(self, **changes)


def ts_lit(value: datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
