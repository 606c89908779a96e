"""The frozen context of one pipeline run: ingest clock, batch id and run date."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class RunContext:
    """Clock and identity shared by every row a run writes.

    ``ingest_ts`` is a UTC instant; ``run_date`` is the local calendar date of the run
    and the fallback snapshot date for files without a date in their name.
    """

    ingest_ts: dt.datetime
    batch_id: str
    run_date: dt.date

    @staticmethod
    def batch_id_for(ts: dt.datetime, salt: str = "") -> str:
        """Batch ids look like ``batch_<UTC yyyyMMddHHmmss>_<8 hex>``."""
        ts = ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts
        digest = hashlib.sha1(f"{ts.isoformat()}|{salt}".encode()).hexdigest()[:8]
        return f"batch_{ts:%Y%m%d%H%M%S}_{digest}"

    @classmethod
    def at(cls, ts: dt.datetime, batch_id: str | None = None,
           run_date: dt.date | None = None, utc_offset_hours: int = 1) -> "RunContext":
        """Context for a run starting at ``ts``; the run date defaults to local time."""
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        if run_date is None:
            run_date = (ts + dt.timedelta(hours=utc_offset_hours)).date()
        return cls(ts, batch_id or cls.batch_id_for(ts), run_date)

    @property
    def ingest_ts_naive_utc(self) -> dt.datetime:
        """The ingest instant as a naive UTC datetime (for Spark literals)."""
        return self.ingest_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


# The fixed context used by the query catalogue: a run on 2025-12-22 at 04:00 UTC.
CATALOGUE_CONTEXT = RunContext(
    ingest_ts=dt.datetime(2025, 12, 22, 4, 0, 0, tzinfo=dt.timezone.utc),
    batch_id="batch_20251222040000_00000000",
    run_date=dt.date(2025, 12, 22),
)
