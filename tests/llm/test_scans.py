"""Neighbour search, licences and secrets on small rows made up for the tests."""

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from conveyance.llm import licenses, neighbours, secrets


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(800, 16))
    data[100:160] = data[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, []), (904, [1.0, None])]
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for row in neighbours.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query in range(0, 800, 20):
        scores = np.round(data @ data[query], 9)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(800), -scores))[:10]) & set(got[query]))
        assert len(got[query]) == 10
    assert hits >= 0.9 * 400
    assert got[120] == [7, *range(100, 109)]
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 30, 500])
def test_clustered_unit_vectors_have_all_their_neighbours(spark, n):
    rng = np.random.default_rng(n)
    data = np.repeat(rng.normal(size=(-(-n // 10), 16)), 10, axis=0)[:n] + 1e-4 * rng.normal(size=(n, 16))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, rows).groupBy("query_id").count().collect()
    assert {row.query_id: row["count"] for row in got} == dict.fromkeys(range(n), min(20, n - 1))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "text\nReleased under the MIT license."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c/x.py", "no notice"), ("a/y.py", None), ("a/b/z.py", "GNU General Public License, version 3"),
        (None, ""), ("q/license_test.py", "this license sentence names nothing known at all here")], "path string, text string")
    got = {row.path: (row.license, row.licensed_by) for row in
           licenses.file_licenses(files, licenses.notice_templates(spark)).collect()}
    assert got == {"LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/b"),
                   "a/y.py": ("MIT", ""), "a/b/z.py": ("GPL-3.0", None), None: (None, None),
                   "q/license_test.py": ("MIT", "")}
    assert licenses.file_licenses(files.limit(0), licenses.notice_templates(spark)).count() == 0


def test_notices_without_a_template_are_not_inherited_over(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a.txt", "Licensed under CC BY-NC 4.0."),
        ("b.txt", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("c.txt", "Licensed under the Zebra Studio Terms for pictures, all uses to be paid"),
        ("d.txt", "See the LICENSE file for the terms of use."), ("e/LICENSE", "Zebra Studio Paid License"), ("e/f.txt", "x"),
        ("g.txt", "Licensed under CC BY 4.0")], "path string, text string")
    got = {row.path: row.license for row in licenses.file_licenses(files, licenses.notice_templates(spark)).collect()}
    assert got == {"LICENSE": "MIT", "a.txt": "CC-BY-NC-4.0", "b.txt": "CC-BY-NC-4.0", "c.txt": "unknown", "d.txt": "MIT",
                   "e/LICENSE": "unknown", "e/f.txt": "unknown", "g.txt": "CC-BY-4.0"}


def test_secrets_are_told_from_other_findings(spark):
    # invented credentials and order numbers
    rng = np.random.default_rng(4)
    rows, labels = [], []
    for n in range(300):
        secret = n % 2
        value = "".join(rng.choice(list("0123456789abcdef"), 40)) if secret else "".join(rng.choice(list("0123456789"), 16))
        rows.append((n, f"the order {'token' if secret else 'number'} {value}1 was sent", "web"))
        if n % 3:
            labels.append((n, 16 if secret else 17, secret))
    docs = spark.createDataFrame([*rows, (300, None, None), (301, "", "web")], "doc_id long, text string, source string")
    labelled = spark.createDataFrame(labels, "doc_id long, start int, secret int")
    found = {row.doc_id for row in secrets.find_secrets(docs, labelled).collect()}
    assert found == {n for n in range(300) if n % 2}
    assert secrets.find_secrets(docs, labelled.limit(0)).filter(F.col("score").isNull()).count() == 300


def test_short_and_odd_passwords_are_found(spark):
    # invented passwords and settings
    secret = ["hunter2", "correcthorsebattery", "a&b!c", "x"]
    forms = ["password={}", 'db_password = "{}"', "API_KEY: {}", '{{"token": "{}"}}']
    for form in forms:
        for value in secret:
            text = f"set {form.format(value)} here"
            assert (text.index(form.format(value)) + form.index("{}") - form.count("{{"), value) in secrets.candidate_values(text)
    rows = [(n, f"password={secret[n // 2 % 3]}{n}!" if n % 2 else f"key: number {n}", "web") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labelled = spark.createDataFrame([(n, 9 if n % 2 else 5, n % 2) for n in range(150)], "doc_id long, start int, secret int")
    assert {row.doc_id for row in secrets.find_secrets(docs, labelled).collect()} == set(range(1, 200, 2))


def _wrapped(text, width=76, mark=""):
    return "\n".join(mark + line for line in textwrap.wrap(text, width))


def test_usual_headers_and_whole_texts_are_recognised(spark):
    # made-up files under real licences
    known, owner = licenses.PASSAGES, "Copyright (c) 2021 Jo Example\n\n"
    gpl2, gpl3 = known["GPL-2.0"][1], known["GPL-3.0"][1]
    files = {
        "1/LICENSE": ("MIT", owner + _wrapped(known["MIT"][-1])),
        "2/LICENSE": ("MIT", "MIT License\n\n" + owner + _wrapped(known["MIT"][-1])),
        "3/LICENSE": ("BSD-3-Clause", owner + _wrapped(known["BSD-3-Clause"][1])),
        "4/LICENSE": ("BSD-2-Clause", owner + _wrapped(known["BSD-2-Clause"][1])),
        "5/COPYING": ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n"
                                 "The GNU General Public License is a free, copyleft license for software."),
        "6/LICENSE": ("Apache-2.0", "          Apache License\n      Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n"
                                    "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
        "7/a.c": ("GPL-2.0", _wrapped(gpl2, 70, " * ") + "\nint main(void);"),
        "7/b.c": ("GPL-3.0", _wrapped(gpl3, 70, " * ") + "\nint main(void);"),
        "7/c.c": ("GPL-3.0", _wrapped(gpl3, 90, "# ") + "\nimport os"),
        "8/a.py": ("MIT", "# SPDX-License-Identifier: MIT\nimport os"),
        "8/b.py": ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"),
        "8/c.py": ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later"),
        "8/d.py": ("unknown", "// SPDX-License-Identifier: Zebra-1.0"),
        "3/part/x.py": ("BSD-3-Clause", "import os"),
    }
    rows = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    got = {row.path: row.license for row in licenses.file_licenses(rows, licenses.notice_templates(spark)).collect()}
    assert got == {path: name for path, (name, _) in files.items()}


def test_whole_texts_of_a_folder_are_templates(spark, tmp_path):
    # an invented licence
    terms = "You may feed the zebra twice a day, paint its stripes in green and lend it to friends. This license ends at dusk."
    (tmp_path / "Zebra-1.0.txt").write_text(terms)
    files = spark.createDataFrame([("LICENSE", "Zebra keepers\n\n" + _wrapped(terms, 30))], "path string, text string")
    assert licenses.file_licenses(files, licenses.template_files(spark, str(tmp_path))).first().license == "Zebra-1.0"
