"""Default dates for the predefined queries, and helpers that derive job dates from `now`.

Operators and jobs never read the system clock: `now` and all cutoffs are passed in as naive UTC datetimes.
"""

from datetime import datetime, timedelta

LABEL_WINDOW_DAYS = 7


def run_stamp(now: datetime) -> str:
    """Return the timestamp string that names a run's snapshots. Stamps sort chronologically."""
    return now.strftime("%Y%m%d_%H%M%S")


def midnight_days_before(now: datetime, days: int) -> datetime:
    """Return the start of the day `days` days before `now`.

    Study days have no time component, so a mid-day training cutoff would leak the rest of that day
    into the features.
    """
    return datetime(now.year, now.month, now.day) - timedelta(days=days)


def training_cutoff(now: datetime, window_days: int = LABEL_WINDOW_DAYS) -> datetime:
    """Return the latest cutoff whose label window has closed, with a one-day buffer for late-arriving data."""
    return midnight_days_before(now, window_days + 1)


def weekly_timestamps(start: datetime, weeks: int) -> list[datetime]:
    """Return `weeks` timestamps one week apart, beginning at `start`."""
    return [start + timedelta(weeks=week) for week in range(weeks)]


def require_closed_window(cutoff: datetime, window_days: int, as_of: datetime) -> None:
    """Raise ValueError if the label window is empty or still open at `as_of`.

    In an open window, unobserved days would be mistaken for inactivity.
    """
    if window_days < 1:
        raise ValueError(f"A label window needs at least one day, not {window_days}")
    if cutoff + timedelta(days=window_days) > as_of:
        raise ValueError(
            f"The {window_days}-day label window from {cutoff} ends after {as_of}"
        )


NOW = datetime(2025, 6, 30)
CUTOFF = training_cutoff(NOW)
