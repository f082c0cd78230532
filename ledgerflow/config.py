"""Business settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Settings for a single run. Jobs read the current time from `run_time`, which makes runs reproducible.

    Attributes:
        allowed_orgs: codes of the organisations whose deposits are sent to the workflow system.
        org_account_codes: mapping from organisation code to account number in the workflow system.
        excluded_names: counterparties, usually group companies, whose deposits are never sent automatically.
        start_date: inclusive lower bound for scheduled sweeps; a blank or unparseable value means no bound.
        claim_cutoff: claims that reference a bank line from before this date are left for manual handling.
        tolerance: maximum difference, inclusive, for two amounts to be considered equal.
        locale_id: locale used to display master data names.
        notice_routes: notification endpoint for each type of paid bill.
        operator_id: workflow user on whose behalf deposits are sent.
        system_id: system identifier used to sign requests.
        secret: shared secret used to sign requests.
        run_time: timezone-naive wall-clock time of the run.
    """

    allowed_orgs: tuple[str, ...] = ("102", "104", "108")
    org_account_codes: Mapping[str, str] = field(
        default_factory=lambda: {"108": "1", "102": "2", "104": "3"}
    )
    excluded_names: tuple[str, ...] = ()
    start_date: str | None = None
    claim_cutoff: date = date(2026, 6, 15)
    tolerance: Decimal = Decimal("0.01")
    locale_id: int = 2052
    notice_routes: Mapping[str, str] = field(
        default_factory=lambda: {
            "payment": "/notice/payment",
            "refund": "/notice/refund",
        }
    )
    operator_id: str = ""
    system_id: str = ""
    secret: str = field(default="", repr=False)
    run_time: datetime = field(default_factory=datetime.now)

    def days_ago(self, days: int) -> date:
        """Return the run date minus the given number of days."""
        return self.run_time.date() - timedelta(days)


# Default settings for the named queries: a fictional company at its 2026 year-end close.
SAMPLE_SETTINGS = Settings(
    excluded_names=("Affiliate Co",),
    start_date="2026-04-01",
    operator_id="7",
    system_id="ledger-test",
    secret="not-a-secret",
    run_time=datetime(2027, 1, 1, 8, 30, 5),
)
