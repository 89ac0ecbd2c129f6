"""The download throttle: keep an entry only if it is more than ``gap`` after the last kept one.

The rule is sequential -- whether an entry counts depends on which earlier entries counted --
so neither ``lag`` nor session windows express it (seconds 0, 40, 80, 120, 160 keep 0, 80 and
160 but form a single session). Still, a busy group is worked on by many tasks:

1. Time is cut into segments. All that a segment needs to know of the past is the time of the
   last kept entry, and all that it hands on is that time at its end. So each segment is
   reduced to a map from one to the other: a step function, as most starts soon lead to the
   same entries.
2. The maps of a group are chained in order, a row per segment, which gives each segment the
   last kept time before it.
3. With that, each segment picks its kept entries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

# The steps run in Python workers; shipping this module by value means workers do
# not need kpiforge on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Gaps in a segment, unless given otherwise.
SEGMENT_GAPS = 15

_US, _SEGMENT, _LAST = "_throttle_us", "_throttle_segment", "_throttle_last"
_NEVER = -(1 << 62)


def key_runs(batch: pd.DataFrame, keys: Sequence[str], before: tuple | None) -> tuple[list[tuple[int, int]], bool, tuple]:
    """Start and end of each run of equal keys in a sorted batch, whether the first goes on from ``before``, and the last key."""
    columns = [batch[key].astype(object).where(batch[key].notna(), None).to_numpy() for key in keys]
    changed = np.zeros(len(batch), dtype=bool)
    changed[0] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed).tolist()
    spans = list(zip(starts, [*starts[1:], len(batch)]))
    return spans, tuple(column[0] for column in columns) == before, tuple(column[-1] for column in columns)


def segment_map(times: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The step function of a segment's sorted times: up to which first kept time, which last one.

    Only entries up to one gap after the first can come to be kept first.
    """
    following = np.searchsorted(times, times + gap, side="right")
    first = np.arange(min(following[0] + 1, len(times)))
    last = first.copy()
    while (more := following[last] < len(times)).any():
        last[more] = following[last[more]]
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    return times[first[ends]], times[last[ends]]


def map_segments(keys: Sequence[str], gap: int):
    """One row per segment with its step function, from rows sorted by segment and time."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, held, waiting = None, [], None  # times and key of the segment that may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            times = batch[_US].to_numpy(dtype=np.int64)
            spans, goes_on, last_key = key_runs(batch, keys, last_key)
            done, maps = [], []
            for start, end in spans:
                if held and not (start == 0 and goes_on):
                    maps.append(segment_map(np.concatenate(held), gap))
                    done.append(waiting)
                    held = []
                held.append(times[start:end])
                waiting = (batch, start)
            if maps:
                yield mapped(done, maps)
        if held:
            yield mapped([waiting], [segment_map(np.concatenate(held), gap)])

    def mapped(places: list[tuple[pd.DataFrame, int]], maps: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        first, rest = places[0], [start for _, start in places[1:]]  # only the first may lie in an earlier batch
        parts = [first[0].iloc[[first[1]]], *([places[-1][0].iloc[rest]] if rest else [])]
        rows = pd.concat(parts, ignore_index=True)[list(keys)]
        return rows.assign(firsts=[firsts for firsts, _ in maps], lasts=[lasts for _, lasts in maps])

    return reduce


def chain_segments(groups: Sequence[str], gap: int):
    """The last kept time before each segment, from the segments' maps in order."""

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last = None, _NEVER
        for batch in batches:
            if batch.empty:
                continue
            spans, goes_on, last_key = key_runs(batch, groups, last_key)
            begins = {start for start, _ in spans if not (start == 0 and goes_on)}
            before = []
            for row, (firsts, lasts) in enumerate(zip(batch["firsts"], batch["lasts"])):
                last = _NEVER if row in begins else last
                before.append(last)
                place = int(np.searchsorted(firsts, last + gap, side="right"))
                last = int(lasts[place]) if place < len(lasts) else last
            yield batch.drop(columns=["firsts", "lasts"]).assign(**{_LAST: before})

    return chain


def keep_entries(keys: Sequence[str], gap: int):
    """The kept entries of each segment, from rows that carry the last kept time before it."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last = None, _NEVER
        for batch in batches:
            if batch.empty:
                continue
            times, before = batch[_US].to_numpy(dtype=np.int64), batch[_LAST].to_numpy(dtype=np.int64)
            spans, goes_on, last_key = key_runs(batch, keys, last_key)
            kept = []
            for start, end in spans:
                if not (start == 0 and goes_on):
                    last = int(before[start])
                while (start := start + int(np.searchsorted(times[start:end], last + gap, side="right"))) < end:
                    kept.append(start)
                    last = int(times[start])
            yield batch.iloc[kept].drop(columns=[_SEGMENT, _LAST])

    return keep


def throttle_dedup(
    entries: DataFrame,
    group_cols: Sequence[str],
    ts_col: str,
    tie_col: str,
    gap_seconds: int = 60,
    segment_gaps: int = SEGMENT_GAPS,
) -> DataFrame:
    """Entries kept by the throttle, per group, in time order with ties by ``tie_col``.

    The first entry of a group is kept; a later one is kept only if its time is
    more than ``gap_seconds`` (compared in microseconds) after the last kept entry.
    Rows with a NULL time are dropped. ``segment_gaps`` is the length of a segment in gaps;
    the result doesn't depend on it.
    """
    gap = int(gap_seconds) * 1_000_000
    groups, keys = list(group_cols), [*group_cols, _SEGMENT]
    timed = entries.filter(F.col(ts_col).isNotNull()).withColumn(_US, F.unix_micros(F.col(ts_col))).drop(ts_col)
    cut = timed.withColumn(_SEGMENT, F.floor(F.col(_US) / (gap * segment_gaps)))
    fields = lambda names: [cut.schema[name] for name in names]

    times = cut.select(*keys, _US).repartition(*keys).sortWithinPartitions(*keys, _US)
    lists = StructType([*fields(keys)]).add("firsts", ArrayType(LongType())).add("lasts", ArrayType(LongType()))
    maps = times.mapInPandas(map_segments(keys, gap), lists)
    ordered = maps.repartition(*groups).sortWithinPartitions(*keys)
    before = ordered.mapInPandas(chain_segments(groups, gap), StructType([*fields(keys)]).add(_LAST, LongType()))

    same = [cut[name].eqNullSafe(before[name]) for name in keys]
    placed = cut.join(before, same).select(*[cut[name] for name in cut.columns], before[_LAST])
    sorted_entries = placed.repartition(*keys).sortWithinPartitions(*keys, _US, tie_col)
    kept = sorted_entries.mapInPandas(keep_entries(keys, gap), timed.schema)
    return kept.withColumn(ts_col, F.timestamp_micros(F.col(_US))).drop(_US).select(*entries.columns)
