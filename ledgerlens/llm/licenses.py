"""License scans: canonical digests of texts, looked up among those of known licences.

Texts are made canonical before hashing: case, punctuation, white space,
copyright lines and equivalent spellings no longer matter.  A document is
looked up as a whole, by line and by paragraph, since licences are often
given as a short notice.  A notice inside a longer line or paragraph is not
found.  Spark expressions only.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import once
from ledgerlens.llm.license_table import license_notices, license_texts, wordings

# Spellings that count as equal, from the public SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "catalogue": "catalog", "favour": "favor",
    "favourite": "favorite", "fulfil": "fulfill", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "licenced": "licensed", "organisation":
    "organization", "organise": "organize", "practise": "practice", "programme": "program", "recognise": "recognize",
    "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# What may follow "copyright" or "(c)" at the start of a line that is part of a sentence, not a copyright line.
_RUNNING_TEXT = (r"(?:notices?|holders?|owners?|ownership|licen[sc]es?|laws?|treaty|permission|statement|disclaimers?|"
                 r"interests?|doctrines|patent|line|like|on|are|if|and|or|of|also|those|resulting|the software)\b")
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?=[^\n]*[\p{L}\p{N}])(?![^\p{L}\p{N}\n]+" + _RUNNING_TEXT +
                   r")|\(c\)(?! *(?:you|under|the licen[sc]es|representations)\b)|©)[^\n]*$"
                   r"|\ball rights reserved\b")
# In a canonical text: the clause against endorsements names other holders in each copy.
_OWN_TO_COPIES = r"\ball rights reserved\b ?|\bneither the names? (?:of )?.{1,200}? nor the names of (?:its|the|any) "


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form; copyright lines and lines without words become empty."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"(?:\bhttps?://|[^\p{L}\p{N}\n])+", " "), F.lit(" "))

    def respelt(line: Column) -> Column:
        standard = line
        for spelling, equal in EQUIVALENT_SPELLINGS.items():
            standard = F.regexp_replace(standard, rf"\b{spelling}\b", equal)
        return F.when(line.rlike(rf"\b(?:{'|'.join(EQUIVALENT_SPELLINGS)})\b"), standard).otherwise(line)

    return F.transform(F.split(once(plain, respelt), "\n"), lambda line: F.trim(line))


def license_digests(text: Column) -> Column:
    """``{digest, whole}`` of the whole canonical text and of each of its lines and paragraphs.

    Lines without words end a paragraph.
    """

    def digests(lines: Column) -> Column:
        whole = F.array_join(F.filter(lines, lambda line: line != ""), " ")
        whole = F.trim(F.regexp_replace(whole, _OWN_TO_COPIES, ""))
        paragraphs = F.transform(F.split(F.array_join(lines, "\n"), "\n{2,}"),
                                 lambda paragraph: F.trim(F.translate(paragraph, "\n", " ")))
        return F.concat(
            F.array(F.struct(F.xxhash64(whole).alias("digest"), F.lit(True).alias("whole"))),
            F.transform(F.array_union(lines, paragraphs), lambda part: F.struct(F.xxhash64(part).alias("digest"),
                                                                                F.lit(False).alias("whole"))))

    return once(canonical_lines(text), digests)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license, text`` rows of the built-in licences and notices or of ``texts``."""
    if texts is None:
        stored = license_texts() | {"MIT": "MIT License\n\n" + MIT, "ISC": "ISC License\n\n" + ISC}
        texts = [(license, wording) for license, text in stored.items() for wording in wordings(text)]
        texts += [*license_notices(), ("MIT", MIT.partition("\nThe above")[0]), ("ISC", ISC.partition("\nTHE SOFT")[0])]
    licenses, wanted = zip(*dict.fromkeys(texts)) if texts else ((), ())
    return spark.createDataFrame(pa.table({"license": pa.array(licenses, pa.string()),
                                           "text": pa.array(wanted, pa.string())}))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, licenses, whole_text`` for every key: the licences found and whether one is the entire text.

    ``known`` holds ``license, text`` rows: a list of licences kept by hand,
    small enough for every executor.  Documents without a known licence have
    an empty list.  Null and empty texts match nothing; rows that share a key
    are one document; other columns are ignored.
    """
    listed = (known.select("license", F.element_at(license_digests(F.col("text")), 1)["digest"].alias("digest"))
              .where(F.col("digest") != F.xxhash64(F.lit(""))).distinct())
    looked_up = docs.select(F.col(key).alias("key"), F.explode(license_digests(F.col(text))).alias("part"))
    found = looked_up.select("key", "part.*").join(F.broadcast(listed), "digest", "left")
    return found.groupBy("key").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.max(F.col("license").isNotNull() & F.col("whole")).alias("whole_text")).withColumnRenamed("key", key)
