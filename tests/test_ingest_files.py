"""Readers of published files, and writes that leave other sessions' settings alone (rows made up for the tests)."""

import numpy as np
import pytest
from pyspark.sql import types as T

from conveyance.functions.special import gammainc
from conveyance.plans import summaries
from conveyance.sources.ingest import TRANSACTION_ID_PATTERN
from conveyance.sources.tables import read_headered_csv, read_sales_csv
from conveyance.streaming.changes import tile_counts_result, weekly_result


def test_quoted_fields_keep_their_columns(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text('"{A}","100","2020-01-01 00:00","XE1 1AA","D","N","F","THE ""OLD"", BARN","","STREET","","T","D","C","A","A"\n')
    row = read_sales_csv(spark, str(path)).first()
    assert (row.paon, row.street, row.county) == ('THE "OLD", BARN', "STREET", "C")


def test_headers_with_spaces_are_matched(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text("Date Changed,Rate\n01 Aug 24,5.0\n")
    schema = T.StructType().add("date_changed", "string").add("rate", "double")
    assert tuple(read_headered_csv(spark, str(path), schema).first()) == ("01 Aug 24", 5.0)


def test_identifier_may_not_end_in_a_newline(spark):
    good = "{0A1B2C3D-0000-1111-2222-0A1B2C3D4E5F}"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string")
    assert rows.filter(rows.id.rlike(TRANSACTION_ID_PATTERN)).count() == 1


def test_directory_is_written_whole(spark, tiny, tmp_path):
    for _ in range(2):
        summaries.write_postcode_directory(spark, tiny, str(tmp_path / "directory"))
    written = spark.read.parquet(str(tmp_path / "directory"))
    assert sorted(map(str, written.collect())) == sorted(map(str, summaries.ingest_postcode_directory(spark, tiny).collect()))


def test_streams_without_additions_give_empty_tables(spark, tmp_path):
    assert weekly_result(spark, str(tmp_path)).count() == 0
    assert tile_counts_result(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("a", [10.0, 999.0, 1e3, 1e5, 1e10])
def test_incomplete_gamma_at_its_shape(a):
    expected = 0.5 + 1 / (3 * np.sqrt(2 * np.pi * a))
    assert gammainc(a, np.array([a]))[0] == pytest.approx(expected, abs=0.02 / a ** 1.5 + 3e-7)  # the normal distribution is good to 1e-7
    spread = gammainc(a, a + np.sqrt(a) * np.array([-8.0, 0.0, 8.0]))
    assert spread[0] < 1e-6 and spread[2] > 1 - 1e-6
