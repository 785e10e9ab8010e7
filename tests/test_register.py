"""The register rules against a sequential, release-by-release simulation,
on small rows built here and on a small scale of the tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

from conveyance.operators import register
from conveyance.plans import register as plan
from conveyance.sources.tables import MONTHLY_CHANGES_SCHEMA, PRICE_PAID_SCHEMA, read_table
from tests.conftest import scale_dir
from tests.oracle import assert_rows_equal

COLS = register.SALE_COLUMNS


def simulate(base: pd.DataFrame, changes: pd.DataFrame) -> list[tuple]:
    state = {}
    for row in base.sort_values(list(base.columns[1:]), na_position="first").itertuples(index=False):
        d = row._asdict()
        state.setdefault(d["transaction_id"], tuple(d[c] for c in COLS))
    for month in sorted(changes.release_month.unique()):
        rel = changes[changes.release_month == month]
        for tid, g in rel.groupby("transaction_id"):
            if (g.record_status_monthly_file_only == "D").any():
                state.pop(tid, None)
                continue
            g = g.assign(_has=g.postcode.notna()).sort_values(["price", "_has", "postcode"], ascending=False,
                                                              na_position="last")
            w = g.iloc[0]
            if w.record_status_monthly_file_only == "A" or tid in state:
                state[tid] = tuple(w[c] for c in COLS)
    return list(state.values())


def _sale(tid, price, postcode, status="A", month=None):
    row = [tid, price, dt.datetime(2022, 5, 1), postcode, "T", "N", "F", "1", None, "HIGH STREET", None,
           "TOWN", "DISTRICT", "COUNTY", "A", status]
    return row + ([month] if month else [])


def test_rules_on_built_rows(spark):
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    base = [_sale("{1}", 100, "AB1 2CD"), _sale("{1}", 100, "AB1 2CD"), _sale("{2}", 200, "AB1 2CD"),
            _sale("{3}", 300, None)]
    changes = [
        _sale("{1}", 150, "AB1 2CD", "C", jan),            # change of a present id
        _sale("{2}", 200, "AB1 2CD", "D", jan),            # delete
        _sale("{2}", 250, "AB1 2CD", "A", feb),            # re-added later
        _sale("{4}", 400, "ZZ1 1ZZ", "C", jan),            # change of an absent id: ignored
        _sale("{5}", 500, "ZZ1 1ZZ", "D", jan),            # delete of an absent id: ignored
        _sale("{6}", 600, None, "A", jan),                 # insert; two rows, same price:
        _sale("{6}", 600, "AA1 1AA", "A", jan),            # the non-null postcode wins
        _sale("{3}", 310, "BB1 1BB", "C", feb),
        _sale("{3}", 305, "CC1 1CC", "C", feb),            # larger price wins
        _sale("{3}", 310, "BB1 1BB", "C", feb),            # exact repeat
    ]
    b = spark.createDataFrame(base, PRICE_PAID_SCHEMA)
    c = spark.createDataFrame(changes, MONTHLY_CHANGES_SCHEMA)
    got, rejects = register.apply_changes(b, c)
    expected = simulate(b.toPandas(), c.toPandas())
    assert_rows_equal([tuple(r) for r in got.collect()], expected)
    assert sorted(r["transaction_id"] for r in rejects.collect()) == ["{4}", "{5}"]


def test_matches_simulation_on_tables(spark):
    root = scale_dir("sf0.001")
    base, changes = read_table(spark, root, "price_paid"), read_table(spark, root, "monthly_changes")
    expected = simulate(base.toPandas(), changes.toPandas())
    got, _ = register.apply_changes(base, changes)
    assert_rows_equal([tuple(r) for r in got.collect()], expected)


def test_release_by_release_job_resumes(spark):
    root = scale_dir("sf0.001")
    base, changes = read_table(spark, root, "price_paid"), read_table(spark, root, "monthly_changes")
    out = os.path.join(tempfile.mkdtemp(prefix="register-"), "out")
    months = sorted({str(r[0]) for r in changes.select("release_month").distinct().collect()})
    first = changes.where(changes.release_month <= months[len(months) // 2])
    applied_first = plan.run_monthly_updates(spark, base, first, out)
    applied_rest = plan.run_monthly_updates(spark, base, changes, out)
    assert applied_first + applied_rest == months
    assert plan.run_monthly_updates(spark, base, changes, out) == []
    expected, _ = register.apply_changes(base, changes)
    assert_rows_equal([tuple(r) for r in plan.latest_register(spark, out).collect()],
                      [tuple(r) for r in expected.collect()])


def test_tied_rows_of_a_release_have_one_winner(spark):
    """An add and a change with equal price and postcode: the add wins in either order."""
    month = dt.date(2023, 1, 1)
    tied = [_sale("{1}", 100, "AB1 2CD", status, month) for status in ("A", "C")]
    for rows in (tied, tied[::-1]):
        events = register.collapse_releases(spark.createDataFrame(rows, MONTHLY_CHANGES_SCHEMA).coalesce(1))
        assert [row["kind"] for row in events.collect()] == ["A"]
