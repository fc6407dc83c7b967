"""Finding licence texts and notices by canonical digests.

A text and each of its lines are brought to a canonical form (case,
punctuation, copyright lines and equivalent spellings do not matter); its
digest is joined to the digests of known licences. Everything is DataFrame
work.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.batches import free_name

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.")
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE.")

#: Full texts, short ones without their copyright lines; the others are files.
LICENSE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. " + _WARRANTY),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. " + _ISC_WARRANTY),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. " + _ISC_WARRANTY),
    **{file.name.removesuffix(".txt"): file.read_text("utf-8")
       for file in sorted((files(__package__) / "license_texts").iterdir(), key=lambda file: file.name)},
}

#: Names under which notices mention a licence.
LICENSE_NAMES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "0BSD": ["Zero-Clause BSD", "0BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    **{f"CC-{kind}-{version}": [f"CC {kind} {version}", f"CC-{kind}-{version}"]
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "3.0", "4.0")},
}

#: How notices begin.
NOTICES = ["{}", "Licensed under {}", "Released under {}", "Distributed under {}", "Available under {}", "Published under {}",
           "This work is licensed under {}", "This software is licensed under {}", "This project is licensed under {}",
           "SPDX-License-Identifier: {}"]

#: Equivalent spellings, applied in this order to lower-case words between spaces.
SPELLINGS = [(" licence", " license"), (" https ", " http "), (" non infringement ", " noninfringement "), (" sub license ", " sublicense "),
             (" license ", " "), (" the ", " "), (" a ", " "), (" an ", " "), (" terms of ", " "), (" version ", " ")]

#: Lines of copyright owners; other lines that begin with the word are prose that was wrapped there.
_OWNER_LINE = r"^copyright(?! (holders?|notices?|owners?|and|or|on|to|in|then|also|laws?|disclaimer|interest)\b)|^all rights reserved$"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case and one spelling, without punctuation and copyright lines."""
    for mark in ("(c)", "(C)", "©"):
        text = F.replace(text, F.lit(mark), F.lit("copyright "))
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for written, spelling in SPELLINGS:
        text = F.replace(text, F.lit(written), F.lit(spelling))
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(_OWNER_LINE))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical.cast("binary"), 256)


def known_licenses(spark: SparkSession, texts: DataFrame | None = None) -> DataFrame:
    """Columns ``digest`` and ``license``: full texts, and notices built from the names and beginnings above.

    ``texts`` adds full texts of other licences, in columns ``license`` and ``text``.
    """
    more, texts = texts, list(LICENSE_TEXTS.items())
    texts += [(key, notice.format(name)) for key, names in LICENSE_NAMES.items() for name in names for notice in NOTICES]
    known = spark.createDataFrame(texts, "license string, text string")
    if more is not None:
        known = known.unionByName(more.select("license", "text"))
    whole = F.array_join(canonical_lines(F.col("text")), " ")
    return known.select(digest(whole).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def find_licenses(documents: DataFrame, known: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences of each document: columns ``id_column``, ``text_license`` and ``notices``.

    ``text_license`` is the licence whose text the whole document is, else
    NULL; ``notices`` are the licences that some line names, ascending. Rows
    of one id are one document. Missing and empty texts have no licence.
    """
    key, lines, piece, whole = (free_name(known, n) for n in ("_id", "_lines", "_piece", "_whole"))
    pieces = (documents.select(F.col(id_column).alias(key), canonical_lines(F.coalesce(F.col(text_column), F.lit(""))).alias(lines))
              .select(key, F.explode(F.array_append(
                  F.transform(lines, lambda x: F.struct(x.alias("text"), F.lit(False).alias("whole"))),
                  F.struct(F.array_join(lines, " ").alias("text"), F.lit(True).alias("whole")))).alias(piece)))
    found = pieces.select(key, F.col(piece)["whole"].alias(whole), digest(F.col(piece)["text"]).alias("digest")).join(
        known, "digest", "left")
    return found.groupBy(F.col(key).alias(id_column)).agg(
        F.min(F.when(F.col(whole), F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(~F.col(whole), F.col("license")))).alias("notices"))
