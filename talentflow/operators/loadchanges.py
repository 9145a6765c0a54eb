"""Days on which the usual load of a search term changed for good.

A single small run is for the volume check. Here, each term's history is read
in order by a self-starting cumulative sum: every day is compared with all days
since the last change, and small deviations to the same side add up until they
can't be chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.isotime import utc_date

#: Days that make a first level, deviation (in standard deviations) that is let
#: pass each day, sum that means a change, and the most that one day counts.
LEARN, SLACK, LIMIT, MOST = 10, 0.5, 10.0, 4.0


def _difference(before: np.ndarray, after: np.ndarray) -> float:
    """How far two levels lie apart, by the weight that their numbers of days give."""
    return (before.mean() - after.mean()) ** 2 * len(before) * len(after) / (len(before) + len(after))


def change_days(loads: np.ndarray) -> list[tuple[int, int]]:
    """(first day of the new level, day on which it was certain) for each change of a series."""
    found, start = [], 0
    day, sums, since = 0, [0.0, 0.0], [0, 0]
    count = mean = squares = 0.0
    while day < len(loads):
        if count >= LEARN:
            # Counts vary by their square root at least, however even the first days were.
            spread = max((squares / (count - 1)) ** 0.5, mean ** 0.5, 1.0)
            off = float(np.clip((loads[day] - mean) / spread * (count / (count + 1)) ** 0.5, -MOST, MOST))
            for side, sign in enumerate((1, -1)):
                if sums[side] == 0:
                    since[side] = day
                sums[side] = max(0.0, sums[side] + sign * off - SLACK)
            if max(sums) > LIMIT:
                # The sum may have begun in chance deviations: the change lies where both sides differ most.
                splits = range(since[int(np.argmax(sums))], day + 1)
                start = max(splits, key=lambda at: _difference(loads[start:at], loads[at:day + 1]))
                found.append((start, day))
                day, sums, count, mean, squares = start, [0.0, 0.0], 0.0, 0.0, 0.0
                continue
        count += 1
        step = loads[day] - mean
        mean += step / count
        squares += step * (loads[day] - mean)
        day += 1
    return found


def load_change_points(runs: DataFrame) -> DataFrame:
    """(query_term, changed_on, certain_on, level_before, level_after): lasting changes of rows loaded per run.

    Successful runs count, by UTC day of their start; a null load is 0, runs
    without a start are left out, and those without a term form a history of
    their own. Levels are means of the days between changes. Runs are averaged
    by day first, so a term's history is as long as its calendar, not its ledger.
    """
    daily = (runs.filter((F.col("status") == "SUCCESS") & F.col("started_at").isNotNull())
             .groupBy("query_term", utc_date(F.col("started_at")).alias("day"))
             .agg(F.avg(F.coalesce("records_loaded", F.lit(0))).alias("loads")))

    def changes(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day")
        days, loads = history["day"].tolist(), history["loads"].to_numpy(float)
        found = change_days(loads)
        edges = [0, *(first for first, _ in found), len(loads)]
        level = [float(loads[a:b].mean()) for a, b in zip(edges, edges[1:])]
        rows = [(history["query_term"].iloc[0], days[first], days[sure], level[i], level[i + 1]) for i, (first, sure) in enumerate(found)]
        return pd.DataFrame(rows, columns=["query_term", "changed_on", "certain_on", "level_before", "level_after"])

    return daily.groupBy("query_term").applyInPandas(
        changes, "query_term string, changed_on date, certain_on date, level_before double, level_after double")
