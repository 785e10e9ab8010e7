"""How probable it is that two records belong together, learned from which fields agree.

Every pair of records of one block (a postcode) is part of the model, but no pair is
formed.  The number of pairs that agree on some fields follows from how often their
values occur on both sides, so counts for each pattern of agreement are enough to fit
the model by expectation-maximisation.  As all pairs of one pattern are equally
probable, the best partner comes from plain joins on the fields of each good pattern.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conveyance.session import cut_lineage

Pattern = frozenset[str]


def _patterns(fields: list[str]) -> list[Pattern]:
    return [frozenset(some) for n in range(len(fields) + 1) for some in combinations(fields, n)]


def _agreeing_pairs(alike: DataFrame, on: list[str]) -> DataFrame:
    """One row: how many pairs agree at least ``on`` these columns."""
    sums = alike.groupBy(*on).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    pairs = F.sum(F.col("l").cast("decimal(19,0)") * F.col("r").cast("decimal(19,0)"))
    return sums.agg(F.coalesce(pairs, F.lit(0)).alias("pairs"))


def pattern_counts(left: DataFrame, right: DataFrame, fields: list[str], block: str) -> dict[Pattern, int]:
    """For each set of fields, how many pairs within a block agree on exactly these.

    ``fields`` and ``block`` are columns of both tables without nulls.
    """
    patterns = _patterns(fields)
    sides = left.select(block, *fields, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(block, *fields, F.lit(0).alias("l"), F.lit(1).alias("r")))
    alike = cut_lineage(sides.groupBy(block, *fields).agg(F.sum("l").alias("l"), F.sum("r").alias("r")))
    # each pattern is summed by itself, so that no task holds the groups of all patterns at once
    at_least = {pattern: int(_agreeing_pairs(alike, [block, *sorted(pattern)]).first().pairs) for pattern in patterns}
    exactly: dict[Pattern, int] = {}
    for pattern in reversed(patterns):
        exactly[pattern] = at_least[pattern] - sum(n for wider, n in exactly.items() if pattern < wider)
    return exactly


def match_chances(counts: dict[Pattern, int], share: float = 0.01, agreement: float = 0.9,
                  tolerance: float = 1e-9) -> dict[Pattern, float]:
    """The match probability of each pattern, fitted to the number of pairs that show it.

    A ``share`` of pairs are matches, in which each field agrees with a chance of its
    own; in other pairs it agrees as often as in all.  Both are refitted until none moves by ``tolerance``.
    """
    total, fields = sum(counts.values()), sorted(max(counts, key=len))
    if not total:
        return dict.fromkeys(counts, 0.0)
    other = {f: sum(n for pattern, n in counts.items() if f in pattern) / total for f in fields}
    match, moved = dict.fromkeys(fields, agreement), 1.0

    def product(pattern: Pattern, chance: dict[str, float]) -> float:
        return reduce(lambda so_far, f: so_far * (chance[f] if f in pattern else 1 - chance[f]), fields, 1.0)

    while True:
        chances = {}
        for pattern in counts:
            yes, no = share * product(pattern, match), (1 - share) * product(pattern, other)
            chances[pattern] = yes / (yes + no) if yes else 0.0
        if moved < tolerance:
            return chances
        matches = sum(n * chances[pattern] for pattern, n in counts.items())
        if not matches:
            return chances
        better = {f: sum(n * chances[pattern] for pattern, n in counts.items() if f in pattern) / matches for f in fields}
        moved = max(abs(matches / total - share), *(abs(better[f] - match[f]) for f in fields))
        share, match = matches / total, better


def best_partners(left: DataFrame, right: DataFrame, chances: dict[Pattern, float], block: str, left_id: str, right_id: str,
                  least: float = 0.5) -> DataFrame:
    """Each left record's most probable partner at ``least`` or more, ties to the smallest id, with its ``confidence``."""
    fields = sorted(max(chances, key=len))
    found = []
    for pattern in sorted((p for p, chance in chances.items() if chance >= least), key=len):
        on = [block, *sorted(pattern)]
        if all(chances[wider] >= chances[pattern] for wider in chances if pattern < wider):
            # partners that agree on more are at least as good, and come up with their own pattern too
            pairs = left.join(right.groupBy(*on).agg(F.min(right_id).alias(right_id)), on)
        else:
            rest = [f for f in fields if f not in pattern]
            kinds = right.groupBy(*on, *[F.col(f).alias(f"other_{f}") for f in rest]).agg(F.min(right_id).alias(right_id))
            pairs = left.join(kinds, on).where(reduce(lambda a, b: a & b, [F.col(f) != F.col(f"other_{f}") for f in rest]))
        found.append(pairs.select(left_id, F.struct(F.lit(-chances[pattern]).alias("worse"), right_id).alias("partner")))
    if not found:
        return left.select(left_id).join(right.select(right_id).limit(0), F.lit(False)).withColumn("confidence", F.lit(0.0))
    best = reduce(DataFrame.unionByName, found).groupBy(left_id).agg(F.min("partner").alias("partner"))
    return best.select(left_id, F.col(f"partner.{right_id}").alias(right_id), (-F.col("partner.worse")).alias("confidence"))
