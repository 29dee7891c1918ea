"""Dates and thresholds used to build the feature matrix."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class FeatureSettings:
    """Feature build settings. A stored matrix is reused only if all settings match.

    Attributes:
        cutoff: Last training date. Later history is held out for validation.
        as_of: Reference date for competitor and campaign ages.
        history_end: Last date whose sales are included in medians and ratios. The default uses
            all history, which gives the best forecast but optimistic validation scores. Set it
            to ``cutoff`` to avoid this target leakage.
        year_days, quarter_days, week_days: Lengths of the lookback windows ending at ``cutoff``.
        outlier_alpha: Significance level of the Grubbs test.
        holiday_window: Size of the holiday count windows, measured in dates present in the data.
        newest_first: Order those windows by descending date, which swaps "last" and "next".
        min_event_days: Minimum duration for a closure or promotion to count as an event.
        keep_last_run: Include each store's last run of days, which may still be ongoing.
        truncate_cycle_weight: Truncate the campaign weight to an integer, which disables it.
    """

    cutoff: date = date(2015, 6, 15)
    as_of: date = date(2015, 8, 1)
    history_end: date | None = None
    year_days: int = 319
    quarter_days: int = 92
    week_days: int = 7
    outlier_alpha: float = 0.05
    holiday_window: int = 7
    newest_first: bool = False
    min_event_days: int = 6
    keep_last_run: bool = False
    truncate_cycle_weight: bool = False


DEFAULT_SETTINGS = FeatureSettings()
