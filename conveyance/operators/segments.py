"""Trend lines of a series: the cuts into straight runs that cost least."""

from __future__ import annotations

import math

import numpy as np


def _line(y: np.ndarray) -> np.ndarray:
    """Values of the least-squares line through a run."""
    at = np.arange(len(y)) - (len(y) - 1) / 2
    spread = float(at @ at)
    return y.mean() + (at * (float(at @ y) / spread) if spread else 0.0)


def _misfits(y: np.ndarray, end: int, starts: np.ndarray) -> np.ndarray:
    """Squared residuals of the lines through y[start:end], for all starts at once."""
    t = np.arange(len(y), dtype=float)
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (t, t * t, y, y * y, t * y)]
    st, stt, sy, syy, sty = (s[end] - s[starts] for s in sums)
    n = end - starts
    along, across = stt - st * st / n, sty - st * sy / n
    return np.maximum(syy - sy * sy / n - np.where(along > 0, across ** 2 / np.where(along > 0, along, 1), 0), 0)


def trend_runs(y: np.ndarray, noise: float, shortest: int = 8, penalty: float = 3.0) -> list[int]:
    """First positions of the runs, each of ``shortest`` values or more, with the least cost.

    Cost is the sum of squared residuals over ``noise``, plus ``penalty`` times the log of the series' length for each run.
    The best cuts before each position are kept, so all cuts are covered without trying them one by one.
    """
    n = len(y)
    if noise <= 0 or n < 2 * shortest:
        return [0]
    y = y - y.mean()  # keeps sums of squares small
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        cost = best[starts] + _misfits(y, end, starts) / noise + penalty * math.log(n)
        cut[end] = cost.argmin()
        best[end] = cost[cut[end]]
    runs, end = [], n
    while end:
        end = int(cut[end])
        runs.append(end)
    return runs[::-1]


def trend_lines(y: np.ndarray, **rules: float) -> tuple[np.ndarray, np.ndarray, float | None]:
    """For each value the start of its run and the run's line, and the noise: half the mean squared change."""
    noise = float(np.mean(np.diff(y) ** 2)) / 2 if len(y) > 1 else None
    starts = trend_runs(y, noise or 0.0, **rules)
    ends = [*starts[1:], len(y)]
    first = np.repeat(starts, np.diff([*starts, len(y)]))
    return first, np.concatenate([_line(y[a:b]) for a, b in zip(starts, ends, strict=True)]), noise
