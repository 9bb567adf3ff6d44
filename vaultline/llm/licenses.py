"""Which licence covers each file of a tree of source or text files.

Whole licence files, and the header blocks, paragraphs and lines of any file that speak of licences or
permission, are compared with full licence texts and customary headers by the cosine of their TF-IDF
vectors; only tokens that a template has are ever joined. SPDX tags are read as they are. A file without a
statement of its own takes the licence of the nearest directory above it that holds a licence file, found
by joining the directories' ancestors with those of the licence files. A licence file that fits no template
makes that licence ``unknown``.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import staged
from vaultline.operators.broadcast import checked_broadcast

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License"
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}General Public License for more details. You should have"
    " received a copy of the GNU {name}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
_CREATIVE_COMMONS = [
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
]
#: Customary notices and headers by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted under the BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions:",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
        ' writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with"
        " this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *[(i, (_GNU_HEADER + rest).format(name=n, version=v)) for i, n, v in _GNU for rest in ("", _GNU_REST)],
    *[(i, f"Creative Commons {name} 4.0 International Public License") for i, name in _CREATIVE_COMMONS],
    *[(i, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for i, name in _CREATIVE_COMMONS],
]
#: Lowest cosine at which a statement is taken for a template's licence.
MIN_COSINE = 0.7

#: Licence of licence files that fit no template, and of the files below them.
UNKNOWN = "unknown"

_STATEMENT = r"(?i)licen[sc]e|permission|redistribution|public domain|spdx"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)[^/]*$"
#: Licence files proper: neither notices, which may state no licence, nor program files about licences.
_LICENCE_TEXT = r"(?i)(^|/)(un)?(licen[sc]es?|copying)([0-9._-](?!([^/]*\.)?(py|js|ts|java|c|cc|cpp|h|go|rs|rb|php|sh|json|xml|css|cs|kt|scala|swift)$)[^/]*)?$"
_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+( +(AND|OR|WITH) +[A-Za-z0-9.+-]+)*)"
#: A comment that opens a file, and the lines between blocks (blank) and paragraphs (blank but for comment marks).
_OPENING = r"(?s)^\s*(/\*.*?\*/|<!--.*?-->)"
_BLANK, _UNMARKED = r"\n[ \t\r]*\n", r"\n[ \t\r/*#;%-]*(?=\n)"


def license_templates() -> list[tuple[str, str]]:
    """Notices, headers and full licence texts by SPDX identifier."""
    folder = resources.files("vaultline.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # The Affero licence is the GPL under its own name, but for one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return NOTICES + sorted(texts.items())


def _tokens(text: str):
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _vectors(lines: DataFrame) -> DataFrame:
    """``id``, ``token`` and its count ``tf``, from statements with an ``id`` and a ``line`` text."""
    return lines.select("id", F.explode(_tokens("line")).alias("token")).groupBy("id", "token").agg(F.count(F.lit(1)).alias("tf"))


def statement_licenses(lines: DataFrame) -> DataFrame:
    """``id``, ``license`` and ``cosine`` of each distinct statement that fits a template; the best one wins."""
    spark = lines.sparkSession
    known = license_templates()
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(known)], "id int, license string, line string")
    vectors = staged(_vectors(lines.select("id", "line").dropDuplicates(["id"])), "statement_vectors")
    theirs = staged(_vectors(templates), "template_vectors")
    # Rarity of the templates' tokens in statements and templates together; other tokens count as in one.
    seen = theirs.select("token").unionByName(vectors.join(F.broadcast(theirs.select("token").distinct()), "token", "left_semi").select("token"))
    total = vectors.select("id").distinct().count() + len(known)
    idf = seen.groupBy("token").agg(F.log(F.lit(1.0 + total) / F.count(F.lit(1))).alias("idf"))
    rarest = math.log(1.0 + total)

    def weighted(frame: DataFrame) -> DataFrame:
        return frame.join(F.broadcast(idf), "token", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(rarest)))

    def normed(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias(name))

    ours, theirs = weighted(vectors), weighted(theirs)
    theirs = theirs.join(normed(theirs, "norm"), "id").select(F.col("id").alias("template"), "token", (F.col("w") / F.col("norm")).alias("v"))
    dots = ours.join(F.broadcast(theirs), "token").groupBy("id", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(normed(ours, "norm"), "id").withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= MIN_COSINE)
    named = scored.join(F.broadcast(templates.select(F.col("id").alias("template"), "license")), "template")
    return named.groupBy("id").agg(F.max(F.struct("cosine", "license")).alias("best")).select("id", "best.license", "best.cosine")


def _statements(texts: DataFrame) -> DataFrame:
    """``path``, ``line``, its ``id`` and ``rank`` of all that may state a licence; whole licence files rank above their parts."""
    whole = F.when(F.col("path").rlike(_LICENCE_FILE), F.col("text"))
    parts = F.concat(F.split("text", "\n"), F.split("text", _BLANK), F.split("text", _UNMARKED), F.array(F.regexp_extract("text", _OPENING, 1)))
    parts = F.transform(F.array_distinct(F.transform(parts, F.trim)), lambda p: F.struct(F.lit(1).alias("rank"), p.alias("line")))
    found = texts.where(F.col("text").rlike(_STATEMENT)).select(
        "path", F.inline(F.concat(parts, F.array(F.struct(F.lit(3).alias("rank"), whole.alias("line")))))
    )
    return found.where(F.col("line").rlike(_STATEMENT)).withColumn("id", F.sha2("line", 256))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``path``, ``license``, ``basis`` (``own``, ``inherited`` or null) and ``directory`` it is inherited from.

    The whole of every text is searched. A licence file counts as a whole first, then an SPDX tag, then any
    statement. Of several statements or licence files at one place, the one that fits best counts, then the
    last identifier in order. Null and empty texts state nothing; files without
    a path can only have a licence of their own; rows that share a path share its licence. Only licence
    files proper set the licence of the files below them, not notices or program files.
    """
    texts = files.select(F.col(f"`{path_col}`").alias("path"), F.col(f"`{text_col}`").alias("text"))
    lines = staged(_statements(texts), "license_statements")
    stated = lines.join(checked_broadcast(staged(statement_licenses(lines), "statement_licenses")), "id").select("path", "rank", "cosine", "license")
    tag = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"-(only|or-later)\b|\+", "")
    tagged = texts.select("path", F.lit(2).alias("rank"), F.lit(1.0).alias("cosine"), tag.alias("license")).where("license != ''")
    unread = texts.where(F.col("path").rlike(_LICENCE_TEXT)).select("path", F.lit(0).alias("rank"), F.lit(0.0).alias("cosine"), F.lit(UNKNOWN).alias("license"))
    stated = stated.unionByName(tagged).unionByName(unread)
    own = staged(stated.groupBy("path").agg(F.max(F.struct("rank", "cosine", "license")).alias("own")), "file_licenses")

    def folder(path: str):
        return F.regexp_replace(path, r"[^/]*$", "")

    granted = own.where(F.col("path").rlike(_LICENCE_TEXT)).groupBy(folder("path").alias("directory")).agg(F.max("own").alias("granted"))
    directories = texts.select(folder("path").alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))
    nearest = directories.select("folder", F.explode(F.array_distinct(above)).alias("directory")).join(granted, "directory")
    nearest = nearest.groupBy("folder").agg(F.max(F.struct(F.length("directory").alias("depth"), "directory", "granted")).alias("up"))
    nearest = checked_broadcast(staged(nearest, "directory_licenses"))
    found = texts.select("path", folder("path").alias("folder")).join(checked_broadcast(own), "path", "left").join(nearest, "folder", "left")
    return found.select(
        "path",
        F.coalesce("own.license", "up.granted.license").alias("license"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("up").isNotNull(), "inherited").alias("basis"),
        F.when(F.col("own").isNull(), F.col("up.directory")).alias("directory"),
    )
