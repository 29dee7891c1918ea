"""Event detection and proximity features for refurbishments and long promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import poisson_probability
from tillcast.operators.runs import run_length, find_date_runs
from tillcast.settings import FeatureSettings

CLOSURE, PROMO = "closure", "promo"
EVENT_WINDOW_DAYS = 5

# Weight by day offset. Offsets are negative before an event starts and positive after it ends.
OFFSET_WEIGHTS = {
    offset: 10 * poisson_probability(10 - offset, 10)
    for offset in range(-EVENT_WINDOW_DAYS, EVENT_WINDOW_DAYS + 1)
    if offset
}

# Maps each proximity input to its event type and direction (-1 for before, 1 for after).
PROXIMITY_INPUTS = {
    "soon_refurbishments": (CLOSURE, -1),
    "was_refurbishments": (CLOSURE, 1),
    "soon_promo": (PROMO, -1),
    "was_promo": (PROMO, 1),
}


def find_events_by_store(panel: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per store with arrays of its long closure runs and long promotion runs.

    Dates are deduplicated before the shuffle, so a store's aggregation state is bounded by the
    number of distinct dates regardless of its row count.
    """
    conditions = {CLOSURE: F.col("is_open") == 0, PROMO: F.col("promo") == 1}
    sale_date = F.col("sale_date")
    date_sets = [
        F.collect_set(F.when(cond, sale_date)).alias(kind)
        for kind, cond in conditions.items()
    ]

    def filter_events(runs: Column) -> Column:
        n_ended = F.size(runs) - (0 if settings.keep_last_run else 1)

        def is_event(run: Column, index: Column) -> Column:
            meets_min_length = (
                run_length(run["start_date"], run["end_date"])
                >= settings.min_event_days
            )
            return meets_min_length & (index < n_ended)

        return F.filter(runs, is_event)

    return (
        panel.where(conditions[CLOSURE] | conditions[PROMO])
        .groupBy("store")
        .agg(*date_sets)
        .withColumns({kind: find_date_runs(F.col(kind)) for kind in conditions})
        .withColumns({kind: filter_events(F.col(kind)) for kind in conditions})
    )


def explode_events(store_events: DataFrame) -> DataFrame:
    """Return one row per event with its ``kind``, start date, end date and length in days."""
    return (
        store_events.unpivot("store", [CLOSURE, PROMO], "kind", "events")
        .select("store", "kind", F.inline("events"))
        .withColumn("n_days", run_length(F.col("start_date"), F.col("end_date")))
    )


def explode_event_windows(events: DataFrame) -> DataFrame:
    """Explode each event into the dates before and after it, so proximity can use an equi-join."""
    offset = F.col("day_offset")
    boundary_date = F.when(offset < 0, F.col("start_date")).otherwise(F.col("end_date"))
    return events.withColumn(
        "day_offset", F.explode(F.lit(list(OFFSET_WEIGHTS)))
    ).select(
        "store", F.date_add(boundary_date, offset).alias("sale_date"), "kind", offset
    )


def build_proximity_dates(store_events: DataFrame) -> DataFrame:
    """Return one row per store with an array of the dates to weight for each proximity input.

    Each array has ``EVENT_WINDOW_DAYS`` equal segments: dates one day from an event, then two, etc.
    """

    def build_window_dates(kind: str, direction: int) -> Column:
        boundaries = F.col(kind)["start_date" if direction < 0 else "end_date"]
        offsets = F.lit(_day_offsets(direction))
        return F.flatten(
            F.transform(offsets, lambda n: F.transform(boundaries, lambda day: day + n))
        )

    arrays = [
        build_window_dates(kind, direction).alias(name)
        for name, (kind, direction) in PROXIMITY_INPUTS.items()
    ]
    return store_events.select("store", *arrays)


def weigh_proximity(rows: DataFrame) -> DataFrame:
    """Replace the :func:`build_proximity_dates` arrays on panel rows with each date's weight.

    The weight is 0 unless the store is known to be open on that date.
    """

    def lookup_weight(name: str, direction: int) -> Column:
        index = F.array_position(name, F.col("sale_date")) - 1
        segment = F.floor(
            F.try_divide(index * EVENT_WINDOW_DAYS, F.array_size(name))
        ).cast("int")
        weights = F.lit([OFFSET_WEIGHTS[offset] for offset in _day_offsets(direction)])
        return F.coalesce(
            F.when(F.col("is_open") == 1, F.get(weights, segment)), F.lit(0.0)
        )

    directions = {name: direction for name, (_, direction) in PROXIMITY_INPUTS.items()}
    return rows.withColumns(
        {name: lookup_weight(name, direction) for name, direction in directions.items()}
    )


def _day_offsets(direction: int) -> list[int]:
    return [direction * days for days in range(1, EVENT_WINDOW_DAYS + 1)]
