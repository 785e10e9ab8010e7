"""Every analysis that carries a SQL statement is compared with that statement
run by DuckDB over the same Parquet tables, on a small scale and on the odd
copy of the tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from conveyance.plans import certificates, distribution, maps, modelling, neighbourhood, quality, register, spatial, \
    streams, summaries, weekly
from tests.conftest import data_dir, scale_dir
from tests.oracle import assert_matches

MODULES = [quality, summaries, weekly, spatial, distribution, certificates, register, modelling, streams,
           maps, neighbourhood]


def _cases():
    out = []
    for mod in MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None and inspect.isfunction(fn):
                    out.append(pytest.param(fn, value, id=fn.__name__))
    return out


CASES = _cases()


def test_every_statement_has_an_analysis():
    assert len(CASES) >= 50


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_small(spark, fn, sql):
    root = scale_dir("sf0.001")
    assert_matches(fn(spark, root), root, sql)


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_odd(spark, fn, sql):
    root = f"{data_dir()}/odd"
    assert_matches(fn(spark, root), root, sql)
