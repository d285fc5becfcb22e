"""Recognise documents that are a known licence text, whatever its typing.

Case, punctuation, line breaks, titles, copyright notices, list marks and
equivalent spellings do not matter.  Texts are normalised and hashed, and the digests joined with
those of the known licences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that the matching guidelines for licence lists treat as equal.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "fulfil": "fulfill",
    "initialise": "initialize",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "modelled": "modeled",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# How licence texts go on after a title or a copyright notice in the same line.
OPENINGS = r"permission (?:is|to)\b|redistribution and use\b|everyone is permitted\b|licensed under\b|this (?:program|software|library) is\b"
END = rf"(?=\s*(?:{OPENINGS})|[\r\n]|\z)"
COPYRIGHT_NOTICE = rf"(?:\bcopyright\s*(?:\(c\)|©|\d{{4}}|[<\[])|(?:\(c\)|©)\s*[\d<])[^\r\n]{{0,300}}?{END}"
RIGHTS_RESERVED = r"\ball rights reserved\b"
TITLE = rf"\A\W*[^\r\n]{{0,50}}?\blicen[sc]e\b[^\r\n]{{0,50}}?{END}"
LIST_MARK = r"(?<!\S)\(?(?:\d{1,2}|[a-z])[.)](?=\s)"


def normal_text(text: str) -> Column:
    """The words of a text in lower case and one spelling, without title, copyright notices and list marks."""
    plain = reduce(lambda column, part: F.regexp_replace(column, part, " "), (COPYRIGHT_NOTICE, RIGHTS_RESERVED, TITLE, LIST_MARK), F.lower(text))
    # Two spaces between words, so that neighbours don't share the one that ends a spelling.
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
    for other, usual in SPELLINGS.items():
        for end in ("", "s"):
            old, new = (f" {words}{end} ".replace(" ", "  ")[1:-1] for words in (other, usual))
            plain = F.replace(plain, F.lit(old), F.lit(new))
    return F.trim(plain)


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest`` and ``licence_ids``.

    ``licences`` has ``licence_id`` and ``text``.  A document matches if its
    whole text is a licence, and then lists all that share the digest, in
    order; other documents have an empty list.  A null text, or one without a
    word, has no digest and matches nothing.
    """

    def digest(text: str) -> Column:
        normal = normal_text(text)
        return F.when(F.length(normal) > 0, F.sha2(normal, 256))

    known = licences.select("licence_id", digest("text").alias("digest")).where(F.col("digest").isNotNull())
    known = known.groupBy("digest").agg(F.sort_array(F.collect_set("licence_id")).alias("licence_ids"))
    none = F.array().cast(known.schema["licence_ids"].dataType)
    found = docs.select("doc_id", digest("text").alias("digest")).join(known, "digest", "left")
    return found.select("doc_id", "digest", F.coalesce("licence_ids", none).alias("licence_ids"))
