"""Licence texts recognised by the digest of their canonical form.

Texts differ in case, punctuation, line breaks, spelling, title, list marks and
the names of holders, not in substance. All of that is normalised away before the
digest, so an entire text is looked up with one hash join. Every single line is looked up in the same
way among known notices ("Released under the MIT License."), which name a licence
without quoting it.

Defined results: null texts and texts without a letter or digit have no licence.
Known texts with equal canonical forms count as the first by name.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that count as equal, the second standing for both.
SPELLINGS = (("licence", "license"), ("sub-license", "sublicense"), ("non-commercial", "noncommercial"),
             ("organisation", "organization"), ("authorised", "authorized"), ("recognise", "recognize"),
             ("favour", "favor"), ("behaviour", "behavior"), ("copyright owner", "copyright holder"),
             ("per cent", "percent"), ("https:", "http:"), ("&", "and"))
#: Words that follow "copyright" where a line of a licence's own text starts with it.
_BODY = ("holders?|notices?|owners?|(own|hold)ership|laws?|line|interests?|disclaimers?|licenses?|permissions?|treaty|statements?|"
         "patents?|doctrines|and|or|of|on|in|if|is|are|as|also|like|those|the (software|library|resulting|program)")
#: A line that starts so names a holder or repeats a reservation.
COPYRIGHT_LINE = (r"^[\s\p{P}]*(copyright\s*(\(c\)|©|\d|by\b)|copyright:?\s+(?!(" + _BODY + r")\b)[\p{L}\[<{]|"
                  r"\(c\)\s*(\d|copyright\b)|©|all rights reserved[\s\p{P}]*$)")
#: A line of such words only, a short licence's name among them, is a title.
TITLE_LINE = (r"^(?=.{0,80}$)(?=.*\b(mit|isc|bsd|expat|x11|unlicense)\b)[\s\p{P}]*((the|mit|isc|bsd|expat|x11|unlicense|license|"
              r"new|or|revised|modified|simplified|clause|style|two|three|[23])\b[\s\p{P}]*){1,12}$")
#: Patterns that count as equal in a whole text, and what stands for them.
WORDINGS = (("copyright owner", "copyright holder"),
            (r"(?<!\S)\(?([0-9]{1,2}|[a-z]|[ivx]{1,4})[.)](?=\s)", ""),  # list marks
            (r"neither the names? of .{1,150}? nor the names? of", "neither the name of the holder nor the names of"),
            (r"software is provided by .{1,150}?\bas is\b", "software is provided by the holder as is"),
            (r"in no event shall .{1,150}? be liable", "in no event shall the holder be liable"),
            (r"(51 franklin|59 temple|675 mass).{1,60}?\b0[0-9]{4}(-[0-9]{4})?,?( usa)?", ""))  # the FSF's addresses
#: Notices by licence identifier.
NOTICES = (("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
           ("MIT", "Released under the MIT License."),
           ("MIT", "Licensed under the MIT License."),
           ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
           ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
           ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
           ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
           ("CC-BY-4.0", "Licensed under CC BY 4.0."))


def _letters(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def _own_lines(text: Column) -> Column:
    """Lines of a text in lower case and one spelling, copyright lines left out."""
    plain = F.lower(text)
    for other, spelling in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(spelling))
    return F.filter(F.split(plain, "\n"), lambda line: ~F.rlike(line, F.lit(COPYRIGHT_LINE)))


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical form, copyright lines left out."""
    return F.transform(_own_lines(text), _letters)


def canonical_text(text: Column) -> Column:
    """A whole text in canonical form, without titles, list marks and names of holders."""
    lines = F.filter(_own_lines(text), lambda line: ~F.rlike(line, F.lit(TITLE_LINE)))
    whole = F.regexp_replace(F.array_join(lines, " "), r"\s+", " ")
    for pattern, wording in WORDINGS:
        whole = F.regexp_replace(whole, pattern, wording)
    return _letters(whole)


def digest(letters: Column) -> Column:
    return F.when(letters != "", F.sha2(letters, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licences that come with the package.

    Those with an appendix on how to apply them are listed with and without it.
    """
    rows, end = [], "END OF TERMS AND CONDITIONS"
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text("utf-8")
        rows.append((file.stem, text))
        if end in text:
            rows.append((file.stem, text[:text.index(end) + len(end)]))
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, notices: tuple = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, digest, licence, notices`` of every row.

    ``licence`` names the known text that the whole text equals; ``notices`` lists
    the licences that single lines refer to.
    """
    table = known.select("licence", digest(canonical_text(F.col("text"))).alias("digest"))
    table = table.filter("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    spark = docs.sparkSession
    lines = spark.createDataFrame(list(notices), "licence string, text string").select(
        "licence", F.array_join(canonical_lines(F.col("text")), "").alias("line"))
    by_line = {r["line"]: r["licence"] for r in lines.collect()}  # one entry per notice given
    rows = docs.select(F.col(id_col).alias("doc_id"), canonical_lines(F.col(text_col)).alias("lines"),
                       digest(canonical_text(F.col(text_col))).alias("digest"))
    named = F.array_intersect("lines", F.array(*map(F.lit, by_line)).cast("array<string>"))
    names = F.create_map(*[F.lit(x) for pair in by_line.items() for x in pair]) if by_line else F.create_map().cast("map<string,string>")
    rows = rows.select("doc_id", "digest",
                       F.array_sort(F.array_distinct(F.transform(F.coalesce(named, F.array().cast("array<string>")),
                                                                 lambda line: F.element_at(names, line)))).alias("notices"))
    return rows.join(table, "digest", "left").select("doc_id", "digest", "licence", "notices")
