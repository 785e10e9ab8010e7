"""Licences of files, from their notices and from licence files in directories above.

A passage that speaks of a licence is a notice: a line, the few lines around it,
a paragraph, or the whole of a licence file.  Distinct notices and the templates
become sparse TF-IDF vectors, and a notice takes the template with the largest
cosine.  A line that grants a licence no template knows makes the file's
licence unknown.  A file without a notice of its own inherits from the nearest
directory at or above it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Wordings by which projects name their licence, one a line, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license with three clauses",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License\n"
                 "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0\n"
                    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0\nThis work is licensed under a Creative Commons "
                       "Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0\nThis work is licensed under a Creative Commons "
                       "Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0\n"
                    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0\n"
                    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License 2.0",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "ISC": "Released under the ISC License",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This source code is subject to the terms of the Mozilla Public License, version 2.0",
}
_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
          "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
          "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")
_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              'documentation files (the "Software"), to deal in the Software without restriction, including without '
              "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
              "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
              "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
              "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
              "materials provided with the distribution.")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_AS_IS = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
              "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
              "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
              "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
              "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _gnu_header(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.")


_GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
             "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
#: The GNU licences: name, version and the date below the title.
_GNU = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-1.0": ("General Public License", "1", "February 1989"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
#: Titles, usual headers and whole texts of licences, each compared as one passage.
PASSAGES = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."],
    "BSD-2-Clause": ["BSD 2-Clause License", f"{_BSD_GRANT} {_BSD_AS_IS}"],
    "BSD-3-Clause": ["BSD 3-Clause License", f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_AS_IS}"],
    "ISC": ["ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": ["MIT License", "The MIT License (MIT)", _MIT_GRANT,
            f"{_MIT_GRANT} The above copyright notice and this permission notice shall be included in all copies or "
            f"substantial portions of the Software. {_AS_IS}"],
    "MPL-2.0": ["Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
} | {licence: [f"GNU {name} Version {version}, {date}", _gnu_header(name, version),
               _gnu_header(name, version) + _GNU_REST.format(name)] for licence, (name, version, date) in _GNU.items()}
#: Licence of a file whose notice is like no template.
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([^a-z].*)?$"
_SPEAKS_OF_LICENCE = r"(?i)licen[cs]e"
#: Wordings of licence texts that don't name themselves.
_PERMITS = r"(?i)licen[cs]e|permission\s+to\s+use|redistribution\s+and\s+use|\bendorse\s+or\s+promote"
#: A tag that names a licence by its SPDX identifier; of several, the first counts.
_TAG = r"(?i)spdx-licen[cs]e-identifier:[\s(]*([a-z0-9.-]+?)(-only|-or-later|\+)?(?![a-z0-9.+-])"
#: Lines read together, from the one before a line that speaks of a licence, as headers wrap.
_WRAPPED_LINES = 4
#: Lines that grant or name a licence, unlike those that only mention one or point to the licence file.
_GRANTS_LICENCE = (r"(?i:licen[cs]ed|licen[cs]e(-identifier)?\s*[:=]|\b(under|governed|subject|terms|proprietary|commercial)\b)"
                   r"|\b\p{Lu}[\w.-]*\s+(?i:licen[cs]e)\b")
_POINTS_TO_FILE = r"(?i)\b(see|in|read)\s+(the\s+|our\s+)?(accompanying\s+)?(licen[cs]e|copying|notice)\b"


def notice_templates(spark: SparkSession, notices: dict[str, str] | None = None,
                     passages: dict[str, list[str]] | None = None) -> DataFrame:
    """Templates as a table of license and notice.

    ``notices`` gives a licence's short wordings, one a line, ``passages`` its longer ones.
    Each licence is also known by its SPDX tag.
    """
    notices, passages = (NOTICES, PASSAGES) if notices is None and passages is None else (notices or {}, passages or {})
    rows = [(name, line) for name, wordings in notices.items() for line in wordings.splitlines()]
    rows += [(name, passage) for name, several in passages.items() for passage in several]
    rows += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({*notices, *passages})]
    return spark.createDataFrame(rows, "license string, notice string")


def template_files(spark: SparkSession, folder: str) -> DataFrame:
    """Templates from a folder of whole licence texts, each file named after its licence (``.txt`` is left off)."""
    name = F.regexp_replace(F.element_at(F.split("_metadata.file_name", "/"), -1), r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(name.alias("license"), F.col("value").alias("notice"))


def _terms(notice: Column) -> Column:
    """Words in lower case; a passage with an SPDX tag has the tag as its only word."""
    tag = F.regexp_extract(notice, _TAG, 1)
    words = F.filter(F.split(F.lower(notice), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.when(tag != "", F.array(F.concat(F.lit("spdx:"), F.lower(tag)))).otherwise(words)


def match_notices(notices: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """The template nearest to each distinct notice: notice_id, license and similarity.

    ``notices`` has notice_id, notice and n, how often it occurs; rare words weigh more.  Ties
    go to the smaller licence name, and notices under ``least`` are left out.
    """
    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(*keys, "term").agg(
            F.count("*").alias("tf"))

    found = counted(notices, "notice_id", "n")
    known = counted(templates.withColumn("wording", F.xxhash64("notice")), "license", "wording")
    total = notices.agg(F.sum("n").alias("total"))
    spread = found.groupBy("term").agg(F.sum("n").alias("df"))
    idf = spread.join(F.broadcast(total)).select("term", F.log(1 + F.col("total") / F.col("df")).alias("idf"))
    weighed = found.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    lengths = weighed.groupBy("notice_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    # a template's word that no notice has still counts in its length
    rare = F.coalesce("idf", F.log(F.lit(2.0)))
    known = known.join(idf, "term", "left").withColumn("tw", F.col("tf") * rare).drop("idf", "tf")
    one = Window.partitionBy("license", "wording")
    known = known.withColumn("template_length", F.sqrt(F.sum(F.col("tw") * F.col("tw")).over(one)))
    products = (weighed.join(known, "term").groupBy("notice_id", "license", "wording", "template_length")
                .agg(F.sum(F.col("w") * F.col("tw")).alias("product")))
    cosine = F.col("product") / (F.col("length") * F.col("template_length"))
    best = F.min(F.struct((-cosine).alias("away"), "license"))
    return (products.join(lengths, "notice_id").groupBy("notice_id").agg(best.alias("best"))
            .select("notice_id", "best.license", (-F.col("best.away")).alias("similarity")).filter(F.col("similarity") >= least))


def _notices(files: DataFrame) -> DataFrame:
    """path, notice, notice_id, single (it is one line) and grants (it is one and grants a licence) for all notices."""
    lines = F.split("text", "\n")
    near = F.transform(lines, lambda line, at: F.when(line.rlike(_SPEAKS_OF_LICENCE), F.array_join(
        F.slice(lines, F.greatest(at, F.lit(1)), F.lit(_WRAPPED_LINES)), " ")))
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda part: part.rlike(_PERMITS))
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.array("text")).otherwise(
        F.array().cast("array<string>"))
    single = F.transform(F.filter(lines, lambda line: line.rlike(_SPEAKS_OF_LICENCE)), lambda line: F.struct(
        F.trim(line).alias("notice"), F.lit(True).alias("single"),
        (line.rlike(_GRANTS_LICENCE) & ~line.rlike(_POINTS_TO_FILE)).alias("grants")))
    longer = F.transform(F.array_distinct(F.concat(F.array_compact(near), paragraphs, whole)), lambda part: F.struct(
        F.trim(part).alias("notice"), F.lit(False).alias("single"), F.lit(False).alias("grants")))
    return (files.filter(F.col("text").rlike(_PERMITS)).select("path", F.explode(F.concat(single, longer)).alias("one"))
            .select("path", "one.*", F.unhex(F.md5("one.notice")).alias("notice_id")))


def file_licenses(files: DataFrame, templates: DataFrame, least: float = 0.7, least_of_passages: float = 0.8) -> DataFrame:
    """Licence of every file: path, license, similarity, and licensed_by, the directory it is inherited from.

    ``files`` has path (parts joined by /) and text; all of a text is read.
    A file with several notices takes the most similar; longer passages must be more similar
    than single lines, as legal texts share much of their wording.  If none is like a template but
    one grants a licence, license is UNKNOWN and similarity null, for the file and for
    those that inherit from it.  licensed_by is null for a
    file's own notice, "" is the top directory.  Without any licence, or without a
    path, the last three columns are null unless the file has its own notice.
    Repeated rows each give a row.
    """
    notices = _notices(files)
    distinct = notices.groupBy("notice_id").agg(F.first("notice").alias("notice"), F.count("*").alias("n"))
    matched = match_notices(distinct, templates, least)
    # an unknown licence is further away than any known one
    nearness = F.struct((-F.coalesce("similarity", F.lit(0.0))).alias("away"),
                        F.coalesce("license", F.lit(UNKNOWN)).alias("license"))
    known = F.col("single") | (F.col("similarity") >= least_of_passages)
    own = (notices.drop("notice").join(matched, "notice_id", "left")
           .filter((F.col("license").isNotNull() & known) | F.col("grants"))
           .groupBy("path").agg(F.min(nearness).alias("own")))

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    name = F.element_at(parts, -1)
    by_folder = (own.filter(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
                 .agg(F.min("own").alias("inherited")))
    folders = files.filter("path is not null").select(folder.alias("folder")).distinct()
    steps = F.filter(F.split("folder", "/"), lambda part: part != "")
    above = folders.select("folder", steps.alias("steps")).select(
        "folder", F.explode(F.sequence(F.lit(0), F.size("steps"))).alias("depth"), "steps")
    nearest = (above.withColumn("above", F.array_join(F.slice("steps", F.lit(1), F.col("depth")), "/"))
               .join(by_folder, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "inherited"), "depth").alias("nearest")))

    rows = (files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left"))
    chosen = F.coalesce("own", "nearest.inherited")
    similarity = F.when(chosen["license"] != UNKNOWN, -chosen["away"])
    return rows.select("path", chosen["license"].alias("license"), similarity.alias("similarity"),
                       F.when(F.col("own").isNull(), F.col("nearest.above")).alias("licensed_by"))
