"""Licence texts in other dress, and texts that only resemble them."""

import re
import textwrap

from pyspark.sql import functions as F

from stashflow.llm.licences import known_licences, scan_licences


def test_whole_texts_and_notices(spark):
    known = known_licences(spark)
    mit = known.filter("licence = 'MIT'").first().text
    changed = "Copyright (c) 2020 Some One\nAll rights reserved.\n\n" + mit.replace("sublicense", "sub-licence").replace(" ", "\n", 30).upper()
    rows = [(1, mit), (2, changed), (3, mit + " Except on Sundays."), (4, None), (5, "... !"), (None, mit), (1, mit),
            (6, "Some text.\n  released under the MIT Licence\nLicensed under CC BY-NC 4.0.\nMore."), (7, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    got = sorted(((r.doc_id, r.licence, r.notices) for r in scan_licences(docs, known).collect()), key=str)
    assert got == sorted([(1, "MIT", []), (2, "MIT", []), (3, None, []), (4, None, []), (5, None, []), (None, "MIT", []),
                          (1, "MIT", []), (6, None, ["CC-BY-NC-4.0", "MIT"]), (7, None, [])], key=str)
    assert scan_licences(docs, known.limit(0), notices=(("X", "nothing"),)).filter("licence is not null").count() == 0


def rewrapped(text):
    """Other line breaks in all paragraphs but those with a copyright line."""
    parts = re.split(r"\n\s*\n", text)
    return "\n\n".join(p if re.search(r"(?i)copyright (\(c\)|\[)", p) else textwrap.fill(p, 50) for p in parts)


def test_common_licences_as_they_are_usually_written(spark):
    known = known_licences(spark)
    text = {r.licence: r.text for r in known.collect() if r.licence in ("MIT", "ISC", "BSD-2-Clause")}
    full = {r.licence: r.text for r in known.orderBy(F.length("text")).collect()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= set(full)
    bullets = full["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    owned = bullets.replace("the copyright holder nor", "Jane Doe Inc. nor").replace("THE COPYRIGHT HOLDERS AND", "JANE DOE AND")
    rows = [("MIT", "MIT License\n\nCopyright (c) 2020 Jane Doe\n\n" + text["MIT"]),
            ("MIT", "The MIT License (MIT)\nCopyright Jane Doe\n" + textwrap.fill(text["MIT"], 60)),
            ("ISC", "ISC License\n\nCopyright The Example Authors\n\n" + text["ISC"]),
            ("BSD-2-Clause", "BSD 2-Clause License\n\n" + text["BSD-2-Clause"]),
            ("BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License\n' + owned),
            *((name, rewrapped(body)) for name, body in full.items()),
            *full.items(), ("Apache-2.0", full["Apache-2.0"].split("APPENDIX:")[0])]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in scan_licences(docs, known).collect()}
    assert [got[i] for i in range(len(rows))] == [name for name, _ in rows]
