"""Sums over earlier events nearby: a join by distance and time that forms no pairs of events.

Events collapse to one row per place, kind and day, so a place with very many events
is small.  These rows are dealt to squares of the map and, where a square holds
many, to spans of time; each row also goes to squares and spans that it can count for.  A task
then reads, for each place, differences of running sums over the places around it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of the squares that tasks work on, in metres.
SQUARE = 20_000
#: Rows that one task should hold; fuller squares are cut into spans of time.
ROWS_PER_TASK = 500_000


def _sums_around(rows: pd.DataFrame, radius: int, window: int) -> pd.DataFrame:
    """For the asking rows of one kind: number and total of all rows near their place on the ``window`` days before."""
    rows = rows.sort_values("day", kind="stable")
    x, y, day, n, total = (rows[name].to_numpy() for name in ("x", "y", "day", "n", "total"))
    _, first, at = np.unique(x * (1 << 31) + y, return_index=True, return_inverse=True)
    place_x, place_y = x[first], y[first]
    asking = np.flatnonzero(rows["asks"].to_numpy())
    asking = asking[np.argsort(at[asking], kind="stable")]
    near_n, near_total = np.zeros((2, len(rows)), np.int64)
    for mine in np.split(asking, np.flatnonzero(np.diff(at[asking])) + 1) if len(asking) else []:
        here = at[mine[0]]
        near = ((place_x - place_x[here]) ** 2 + (place_y - place_y[here]) ** 2 <= radius ** 2)[at]
        start, end = np.searchsorted(day, day[mine] - window), np.searchsorted(day, day[mine])
        for values, sums in ((n, near_n), (total, near_total)):
            running = np.concatenate([[0], np.cumsum(np.where(near, values, 0))])
            sums[mine] = running[end] - running[start]
    found = rows[["x", "y", "kind", "day"]].assign(near_n=near_n, near_total=near_total)
    return found[rows["asks"].to_numpy()]


def earlier_nearby(events: DataFrame, radius: int, window: int, square: int = SQUARE,
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number and total of the events near each place in the days before.

    ``events`` has whole-number coordinates x and y, a kind, a day number and a value,
    none null.  Returns a row per place, kind and day in ``events``: near_n and
    near_total, over events of the same kind at most ``radius`` away (limit included),
    1 to ``window`` days earlier.
    """
    daily = events.groupBy("x", "y", "kind", "day").agg(F.count("*").alias("n"), F.sum("value").alias("total"))

    def squares(axis: str) -> Column:
        low, high = (F.floor((F.col(axis) + shift) / square) for shift in (-radius, radius))
        return F.explode(F.sequence(low, high))

    dealt = daily.withColumn("sx", squares("x")).withColumn("sy", squares("y"))
    days = (F.max("day") - F.min("day") + 1).cast("long")
    # one row per square of the map that has events
    spans = dealt.groupBy("sx", "sy").agg(
        F.min("day").alias("from"), F.max("day").alias("to"),
        F.greatest(F.lit(window), F.ceil(days * rows_per_task / F.count("*"))).alias("span"))
    dealt = dealt.join(F.broadcast(spans), ["sx", "sy"])
    own = F.floor((F.col("day") - F.col("from")) / F.col("span"))
    last = F.floor((F.least(F.col("day") + window, "to") - F.col("from")) / F.col("span"))
    dealt = dealt.withColumn("own", own).withColumn("part", F.explode(F.sequence(own, last)))
    home = (F.col("sx") == F.floor(F.col("x") / square)) & (F.col("sy") == F.floor(F.col("y") / square))
    dealt = dealt.select("sx", "sy", "part", "x", "y", "kind", "day", "n", "total", (home & (F.col("own") == F.col("part"))).alias("asks"))

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_sums_around(alike, radius, window) for _, alike in rows.groupby("kind")])

    kind = events.schema["kind"].dataType.simpleString()
    # a fixed number of partitions, as adaptive execution would pack these few but laborious rows into one task
    n_tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(n_tasks, "sx", "sy", "part").groupBy("sx", "sy", "part").applyInPandas(
        sums, f"x long, y long, kind {kind}, day int, near_n long, near_total long")
