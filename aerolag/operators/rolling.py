"""Lagged rolling means of daily aggregates, for any table of dated events.

Events are first aggregated to one row per key and date. Partial aggregation runs before the shuffle, so even a hot
key's window partition holds at most one row per calendar day. All features of a key then share one aggregation, one
window and one join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerolag.functions.columns import ColumnOrName, as_indicator, alias_columns, number
from aerolag.operators.joins import as_lookup, hint_sort_merge_join
from aerolag.session import run_concurrently, ensure_scan_parallelism


@dataclass(frozen=True)
class WindowFrame:
    """The window frame of a rolling mean: ``span`` dates, ending ``lag`` dates before the current one.

    The frame counts only dates on which the key has rows, or all calendar days if ``calendar`` is set. Dates are
    weighted equally, and the mean is null with fewer than ``min_values`` non-null daily values.
    """

    span: int = 7
    lag: int = 7
    calendar: bool = False
    min_values: int = 2

    def __post_init__(self) -> None:
        if self.span < 1 or self.lag < 0:
            raise ValueError(
                f"A frame needs span >= 1 and lag >= 0, got span {self.span} and lag {self.lag}"
            )

    @property
    def reach(self) -> int:
        """The maximum lookback: the number of dates from the start of the frame to the current row."""
        return self.lag + self.span - 1

    def window(self, key: Sequence[str], date: str) -> WindowSpec:
        """Return the window spec for a table with one row per key and date."""
        by_key = Window.partitionBy(*key)
        if self.calendar:
            return by_key.orderBy(F.unix_date(date)).rangeBetween(
                -self.reach, -self.lag
            )
        return by_key.orderBy(date).rowsBetween(-self.reach, -self.lag)

    def mean(self, column: ColumnOrName, key: Sequence[str], date: str) -> Column:
        """Return the rolling mean of a column in a table with one row per key and date."""
        window = self.window(key, date)
        return F.when(
            F.count(column).over(window) >= self.min_values, F.avg(column).over(window)
        )


@dataclass(frozen=True)
class RollingKey:
    """The columns that partition a rolling window.

    Set ``few_values`` for a low-cardinality key, such as airport, whose distinct count does not grow with the table.
    Its daily table is then measured and broadcast if small, which avoids shuffling the events.
    """

    columns: tuple[str, ...]
    few_values: bool = False


@dataclass(frozen=True)
class RollingFeature:
    """A feature defined as the per-key rolling mean of a daily aggregate.

    The aggregate is a column's ``mean``, its non-null ``count``, or the number of ``rows``. If ``count_name`` is
    given, a column of that name holds the number of non-null daily values in the frame.
    """

    name: str
    key: RollingKey
    column: str | None = None
    daily: Literal["mean", "count", "rows"] = "mean"
    frame: WindowFrame = WindowFrame()
    count_name: str | None = None

    def contribution(self) -> Column:
        """Return the per-event input to the daily aggregate."""
        if self.daily == "mean":
            return number(self.column)
        return (
            as_indicator(F.isnotnull(self.column))
            if self.daily == "count"
            else F.lit(1)
        )

    def figure(self, contributions: ColumnOrName) -> Column:
        """Return the daily aggregate expression over the per-event contributions."""
        return F.avg(contributions) if self.daily == "mean" else F.sum(contributions)


def aggregate_by_key_and_date(
    events: DataFrame, key: Sequence[str], date: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key and date, dropping events with a null key or date."""
    group_cols = [*key, date]
    for name in group_cols:
        events = events.filter(F.isnotnull(name))
    return events.groupBy(group_cols).agg(*alias_columns(aggregates))


def build_rolling_table(
    history: DataFrame,
    features: Sequence[RollingFeature],
    date: str,
    target_events: DataFrame | None = None,
) -> DataFrame:
    """Compute features that share a key, with one row per key and date in ``history`` or ``target_events``."""
    (key,) = {feature.key.columns for feature in features}
    events = history.select(
        *key,
        date,
        *[feature.contribution().alias(feature.name) for feature in features],
    )
    if target_events is not None:
        events = events.unionByName(
            target_events.select(*key, date), allowMissingColumns=True
        )
    daily = aggregate_by_key_and_date(
        events, key, date, **{feat.name: feat.figure(feat.name) for feat in features}
    )

    columns = {}
    for feature in features:
        if feature.count_name:
            columns[feature.count_name] = (
                F.count(feature.name).over(feature.frame.window(key, date)).cast("int")
            )
        columns[feature.name] = feature.frame.mean(feature.name, key, date)
    return daily.select(*key, date, *alias_columns(columns))


def add_rolling_features(
    events: DataFrame,
    features: Sequence[RollingFeature],
    date: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the rolling features to every event. Events with a null key or date get null features.

    Features are computed from the events themselves or, for events that have no outcomes yet, from ``history``. The
    latter requires calendar frames, since the dates on which a key will have rows are not known in advance.
    """
    if history is not None and not all(feature.frame.calendar for feature in features):
        raise ValueError("Features from a separate history need calendar frames")
    by_key: dict[RollingKey, list[RollingFeature]] = defaultdict(list)
    for feature in features:
        by_key[feature.key].append(feature)

    def build_lookup(key: RollingKey) -> DataFrame:
        source, target_events = (events, None) if history is None else (history, events)
        table = build_rolling_table(source, by_key[key], date, target_events)
        return as_lookup(table) if key.few_values else hint_sort_merge_join(table)

    # Run the shuffle joins first, while the rows are still narrow.
    keys = sorted(by_key, key=lambda key: key.few_values)
    enriched = (
        ensure_scan_parallelism(events)
        if len(keys) > 1 and keys[0].few_values
        else events
    )
    for key, table in zip(
        keys,
        run_concurrently(
            events.sparkSession, *[partial(build_lookup, key) for key in keys]
        ),
    ):
        enriched = enriched.join(table, [*key.columns, date], "left")
    counts = {
        feat.count_name: F.zeroifnull(feat.count_name)
        for feat in features
        if feat.count_name
    }
    return enriched.select(
        *events.columns, *[feat.name for feat in features], *alias_columns(counts)
    )


def filter_history_to_frame(
    history: DataFrame, events: DataFrame, date: str, frame: WindowFrame
) -> DataFrame:
    """Filter ``history`` to the date range the events' calendar frames span, using a predicate that is pushed down."""
    min_date, max_date = events.agg(F.min(date), F.max(date)).first()
    start_date = F.date_sub(F.lit(min_date).cast("date"), frame.reach)
    end_date = F.date_sub(F.lit(max_date).cast("date"), frame.lag)
    return history.filter(F.col(date).between(start_date, end_date))
