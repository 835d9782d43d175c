"""Recognising licence texts by the digest of their canonical form.

Licences are copied with other line breaks, capitals, punctuation, copyright holders and
spellings.  The canonical form removes these differences, so equal licences have equal
digests and a hash join finds them.  A licence inside other text is found as a run of
paragraphs whose digests are those of the licence's own paragraphs, in order.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that licence texts spell in several ways.  What stands outside the parentheses differs
#: between the spellings and doesn't count.
EQUIVALENT_SPELLINGS = [
    "(licen)[cs](e)", "(licens)[eo](r)", "(sub)[- ](license)", "(non)[- ](commercial)", "(organi)[sz](ation)",
    "(recogni)[sz](e)", "(authori)[sz](e)", "(utili)[sz](e)", "(favo)u?(r)", "(hono)u?(r)", "(acknowledg)e?(ment)",
    "(judg)e?(ment)", "(merchant)[ai](bility)", "(per)[ -]?(cent)", "(http)s?(://)", "(copyright )(?:holder|owner)",
    "( v)(?:ersion |er[.] ?|[.] ?)?([0-9])",
    # Parties that licences name, and the numbers of conditions.
    r"(?:\b[0-9][.)][ \t]*)?(neither the names? of )[\s\S]{1,90}?( nor )", r"(software is provided by )[\s\S]{1,90}?(as is)",
    r"(in no event shall )[\s\S]{1,90}?(be liable)", r"\b[0-9][.)][ \t]*(redistributions )()",
]

#: A line that names the copyright holder, perhaps in a comment; not one that speaks of copyright.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*?(?:copyright\b(?![ \t]*(?:$|[,.;:)\"]|(?:notices?|holders?|owners?|laws?|licen[cs]es?|and|or|in|on|to|of|the"
    r"|interests?|statements?|treaty|permission|disclaimers?|is|as|for|which|that|rights?)\b))|\(c\)|©|all rights reserved)[^\n]*$"
)

_MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ZERO_BSD_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_APACHE_NOTICE = (
    _APACHE_HEADER.replace(" https:", "\n\nhttps:").replace("LICENSE-2.0\n", "LICENSE-2.0\n\n")
)
_BSD_PERMISSION = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
_BSD_CONDITIONS = [
    """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.""",
]
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _bsd(conditions: int) -> list[str]:
    """The BSD licence with its first conditions, in the usual divisions into paragraphs."""
    kept = _BSD_CONDITIONS[:conditions]
    return [
        "\n\n".join([_BSD_PERMISSION, *kept, _BSD_WARRANTY]),
        "\n\n".join([_BSD_PERMISSION, "\n".join(kept), _BSD_WARRANTY]),
        "\n\n".join(["\n".join([_BSD_PERMISSION, *kept]), _BSD_WARRANTY]),
    ]


def _gnu_notices() -> list[tuple[str, str]]:
    """The sentence that puts a program under a GNU licence, for each licence and version."""
    notices = []
    for short, name, versions in (
        ("GPL", "GNU General Public License", ("2", "3")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)),
    ):
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            for what in ("program", "library", "software", "file"):
                start = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation"
                notices.append((f"{spdx}-or-later", f"{start}, either version {version} of the License, or (at your option) any later version."))
                notices.append((f"{spdx}-only", f"{start}, version {version} of the License."))
                notices.append((f"{spdx}-only", f"{start}, version {version}."))
    return notices


def _full_texts() -> list[tuple[str, str]]:
    """The stored licence texts, also without the advice on using them that follows some."""
    texts = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += [(path.stem, one) for one in dict.fromkeys([text, terms + end, terms])]
    return texts


#: Licence texts and the notices that stand for them, by SPDX identifier.
KNOWN_LICENSES = [
    ("MIT", "\n\n".join([_MIT_PERMISSION, _MIT_NOTICE, _MIT_WARRANTY])),
    ("MIT", "MIT License\n\n" + "\n\n".join([_MIT_PERMISSION, _MIT_NOTICE, _MIT_WARRANTY])),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "\n\n".join([_ISC_PERMISSION, _ISC_WARRANTY])),
    ("ISC", "ISC License\n\n" + "\n\n".join([_ISC_PERMISSION, _ISC_WARRANTY])),
    ("0BSD", "\n\n".join([_ZERO_BSD_PERMISSION, _ISC_WARRANTY])),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Apache-2.0", _APACHE_NOTICE),
    ("MPL-2.0", _MPL_NOTICE),
    *[("BSD-2-Clause", text) for text in _bsd(2)],
    *[("BSD-3-Clause", text) for text in _bsd(3)],
    *_gnu_notices(),
    *_full_texts(),
]


def canonical_text(text: Column) -> Column:
    """``text`` without the differences that leave a licence the same, line by line.

    Copyright lines become empty, letters are lower-cased, equivalent spellings are unified,
    and what is neither letter nor digit becomes one space.
    """
    groups = "".join(f"${k + 1}" for k in range(2 * len(EQUIVALENT_SPELLINGS) - 1))
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, "|".join(EQUIVALENT_SPELLINGS), groups)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _digest(canonical: Column) -> Column:
    """SHA-256 of a canonical text on one line."""
    return F.sha2(F.trim(F.regexp_replace(canonical, "[ \n]+", " ")).cast("binary"), 256)


def _parts(canonical: str, divider: str) -> str:
    """SQL for the parts of a canonical text that have words."""
    return f"filter(split({canonical}, '{divider}'), part -> trim(replace(part, '\\n')) <> '')"


_PARAGRAPH, _LINE = "\\\\n[ \\\\n]*\\\\n", "\\\\n"


def known_digests(spark: SparkSession, known: DataFrame | None = None) -> DataFrame:
    """Digests of the known licences: license, text_id, n_parts, at, digest.

    Every text is there as a whole (one part) and as its paragraphs.  ``known`` has license and text.
    """
    if known is None:
        known = spark.createDataFrame(KNOWN_LICENSES, "license string, text string")
    texts = known.select("license", F.xxhash64("text").alias("text_id"), canonical_text(F.col("text")).alias("text"))
    paragraphs = texts.select("license", "text_id", "text", F.expr(_parts("text", _PARAGRAPH)).alias("parts")).where("size(parts) > 0")
    forms = paragraphs.select("license", "text_id", F.explode(F.array(F.array("text"), F.col("parts"))).alias("parts"))
    return (
        forms.select("license", "text_id", F.size("parts").alias("n_parts"), F.posexplode("parts").alias("at", "part"))
        .select("license", "text_id", "n_parts", "at", _digest(F.col("part")).alias("digest"))
        .distinct()
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The licences stated in each row of ``docs``: doc_id, licenses, license_only.

    The whole document, each block between blank lines and each line is looked up as an
    entire text, and runs of blocks or lines as the paragraphs of one.  ``licenses`` has the identifiers in order without repeats (empty if there
    are none); ``license_only`` tells that the document is nothing but a licence text.  Null
    and empty texts state none.  Every row has its result, rows of one id too.  Only ids and
    matches are shuffled; Spark broadcasts the digests of the known texts if they are small.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    # Empty parts keep runs from crossing between the document, its blocks and its lines.
    units = "concat(array(canonical, ''), blocks, array(''), if(size(lines) = size(blocks), array(), lines))"
    # A licence may quote the notice that applies it or a later one; what lies in a longer text isn't stated itself.
    inside = "exists(runs, r -> r.n_parts > f.n_parts and r.start <= f.start and r.start + r.n_parts >= f.start + f.n_parts)"
    matches = (
        rows.select("doc_id", "text_hash", canonical_text(F.col("text")).alias("canonical"))
        .select("*", F.expr(_parts("canonical", _PARAGRAPH)).alias("blocks"), F.expr(_parts("canonical", _LINE)).alias("lines"))
        .select("doc_id", "text_hash", F.posexplode(F.expr(units)).alias("place", "unit"))
        .select("doc_id", "text_hash", "place", _digest(F.col("unit")).alias("digest"))
        .join(known_digests(docs.sparkSession, known), "digest")
        .groupBy("doc_id", "text_hash", "license", "text_id", "n_parts", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.count_distinct("at").alias("n_found"))
        .where("n_found = n_parts")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "n_parts", "license")).alias("found"), F.bool_or(F.col("start") == 0).alias("license_only"))
        .withColumn("runs", F.expr("filter(found, f -> f.n_parts > 1)"))
        .withColumn("licenses", F.expr(f"array_sort(array_distinct(filter(found, f -> not {inside}).license))"))
    )
    same = F.col("r.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("r.text_hash") == F.col("m.text_hash"))
    return (
        rows.select("doc_id", "text_hash").alias("r")
        .join(matches.alias("m"), same, "left")
        .select(
            "r.doc_id",
            F.coalesce("m.licenses", F.array().cast("array<string>")).alias("licenses"),
            F.coalesce("m.license_only", F.lit(False)).alias("license_only"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
