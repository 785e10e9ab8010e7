"""The sales register: deduplicated sales kept current by monthly add (A),
change (C) and delete (D) files.

Rules, per transaction id and release (releases in month order):
* a D removes the id (a D for an absent id is ignored and rejected);
* otherwise the release's winning row -- larger price, then larger postcode,
  nulls last, then an A before a C, then larger other columns -- replaces the id's row; an A inserts an absent id, a C for an
  absent id is ignored and rejected.
Exact repeats within a release collapse first, so re-applying a release
changes nothing.

``apply_changes`` states the whole history as one plan: each id's events
(its base row, then one collapsed event per release) are ordered in a window
partitioned by id -- a partition holds one id's releases, a bounded number --
and the presence before each event comes from ``last(ignorenulls)``.
``apply_release`` applies a single release to a register table; the
release-by-release job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conveyance.sources.tables import PRICE_PAID_COLUMNS

SALE_COLUMNS = PRICE_PAID_COLUMNS[:-1]
_VALUE_COLUMNS = SALE_COLUMNS[1:]


def dedupe(sales: DataFrame) -> DataFrame:
    """One row per transaction id.  Copies are identical; the smallest whole-row
    struct is kept so the result is deterministic.  A partial aggregate, so a
    heavily repeated id is combined map-side."""
    cols = [c for c in sales.columns if c != "transaction_id"]
    return (sales.groupBy("transaction_id").agg(F.min(F.struct(*cols)).alias("_r"))
            .select("transaction_id", "_r.*"))


def collapse_releases(changes: DataFrame) -> DataFrame:
    """One event per (transaction_id, release_month): kind D, A or C and the winning row."""
    status = F.col("record_status_monthly_file_only")
    row = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    rank = F.struct("price", "postcode", status == "A", *[c for c in _VALUE_COLUMNS if c not in ("price", "postcode")])
    non_delete = status != "D"
    grouped = changes.groupBy("transaction_id", "release_month").agg(
        F.max(F.when(status == "D", 1).otherwise(0)).alias("_has_d"),
        F.max_by(F.when(non_delete, F.struct(status.alias("_kind"), row.alias("_row"))),
                 F.when(non_delete, rank)).alias("_win"))
    return grouped.select(
        "transaction_id", "release_month",
        F.when(F.col("_has_d") == 1, F.lit("D")).otherwise(F.col("_win._kind")).alias("kind"),
        F.when(F.col("_has_d") == 1, F.lit(None)).otherwise(F.col("_win._row")).alias("row"))


def _events(base: DataFrame, collapsed: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    start = base.select("transaction_id", F.lit(None).cast("date").alias("release_month"),
                        F.lit("BASE").alias("kind"), row.alias("row"))
    return start.unionByName(collapsed.select("transaction_id", "release_month", "kind", "row"))


def _resolve(events: DataFrame) -> DataFrame:
    """Annotate each event with the presence before it and whether it applies."""
    order = Window.partitionBy("transaction_id").orderBy(F.col("release_month").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sets = (F.when(F.col("kind").isin("BASE", "A"), F.lit(True))
            .when(F.col("kind") == "D", F.lit(False)))
    prior = F.coalesce(F.last(sets, ignorenulls=True).over(before), F.lit(False))
    return (events.withColumn("_sets", sets).withColumn("_prior", prior)
            .withColumn("applied", F.col("kind").isin("BASE", "A") | F.col("_prior")))


def apply_changes(base: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(register, rejects) after applying every release to the deduplicated base."""
    resolved = _resolve(_events(dedupe(base).select(*SALE_COLUMNS), collapse_releases(changes)))
    effective = F.when(F.col("applied"), F.col("_sets"))
    final = resolved.groupBy("transaction_id").agg(
        F.max_by(effective, F.when(effective.isNotNull(),
                                   F.coalesce(F.col("release_month"), F.lit("0001-01-01").cast("date")))
                 ).alias("_present_raw"),
        F.count_if(effective.isNotNull()).alias("_n_sets"),
        F.max_by(F.col("row"), F.when(F.col("applied") & (F.col("kind") != "D"),
                                      F.coalesce(F.col("release_month"), F.lit("0001-01-01").cast("date")))
                 ).alias("_row"))
    register = (final.where((F.col("_n_sets") > 0) & F.col("_present_raw"))
                .select("transaction_id", "_row.*"))
    rejects = (resolved.where(~F.col("applied") & F.col("kind").isin("C", "D"))
               .select("transaction_id", "release_month", "kind"))
    return register, rejects


def version_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each sale with the releases that brought it and ended it.

    ``valid_from`` is null for the starting table, ``valid_to`` for current
    versions.  A release that brings the same values starts no new version.
    """
    applied = _resolve(_events(dedupe(base).select(*SALE_COLUMNS), collapse_releases(changes))).where("applied")
    order = Window.partitionBy("transaction_id").orderBy(F.col("release_month").asc_nulls_first())
    changed = (applied.withColumn("_before", F.lag("row").over(order))
               .where(~F.col("row").eqNullSafe(F.col("_before")))
               .withColumn("valid_to", F.lead("release_month").over(order)))
    return changed.where(F.col("row").isNotNull()).select(
        "transaction_id", "row.*", F.col("release_month").alias("valid_from"), "valid_to")


def apply_release(register: DataFrame, release: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one release's change rows to a register; returns (register, rejects).

    Untouched ids pass straight through; only ids named in the release are
    joined and re-decided.
    """
    events = collapse_releases(release)
    present = register.select("transaction_id").withColumn("_present", F.lit(True))
    decided = events.join(present, "transaction_id", "left").withColumn(
        "_present", F.coalesce("_present", F.lit(False)))
    rejects = decided.where(~F.col("_present") & F.col("kind").isin("C", "D")) \
        .select("transaction_id", "release_month", "kind")
    upserts = decided.where((F.col("kind") == "A") | ((F.col("kind") == "C") & F.col("_present"))) \
        .select("transaction_id", "row.*")
    touched = decided.where((F.col("kind") != "C") | F.col("_present")).select("transaction_id")
    kept = register.join(touched, "transaction_id", "left_anti")
    return kept.unionByName(upserts.select(*SALE_COLUMNS)), rejects
