"""Documents whose whole text is a known licence, found by canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, the copyright
lines on top, the holders' names and spellings such as "licence". All of these are
normalised, and the digest of what remains is joined to the digests of known
licences, each with and without its title, its list numbers and the advice on how
to apply it. Only built-in functions are used, so nothing leaves the JVM.

Texts that are null or hold nothing but punctuation have no digest and match
nothing. Known licences with equal digests count once, under the first name.
"""

from __future__ import annotations

import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean the same in a licence text, and the form used here.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "behaviour": "behavior", "cancelled": "canceled", "catalogue": "catalog",
    "centre": "center", "favour": "favor", "fulfil ": "fulfill ", "judgement": "judgment", "labelled": "labeled",
    "licence": "license", "modelled": "modeled", "organisation": "organization", "organised": "organized",
    "per cent": "percent", "programme": "program", "recognised": "recognized", "sub license": "sublicense",
    "utilisation": "utilization", "wilful": "willful", "copyright owner": "copyright holder",
    " https ": " http ",
}

# Words after "copyright" where it is part of a sentence that a line break happens to cut.
_PROSE = (r"(?:notices?|holders?|owners?|ownership|laws?|disclaimers?|interests?|permission|resulting|licen[sc]es?|treaty|doctrines?"
          r"|statements?|the software|and|are|if|of|on|or|to)\b")
_COPYRIGHT_LINES = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?:portions|parts|modifications)[ \t]+)?"
    r"(?:copyright(?=[^\n]*[\p{L}\p{N}])(?:(?=[^\n]*\b(?:19|20)[0-9]{2}\b)|(?![^\p{L}\p{N}(©\[<\n]*" + _PROSE + r"))"
    r"|©|\(c\)[ \t]*(?:copyright|[0-9]{4})|all rights reserved)"
    # A list of holders goes on after a comma. Lines once taken are not tried again, so long lists need no stack.
    r"(?:[^\n]*,[ \t\r]*\n)*+[^\n]*$")

# Names and addresses that differ between copies, in text without punctuation.
NAMES = {
    r" neither the names? of .{1,200}? nor the names of (?:its|their|the|any|other) contributors ":
        " neither the name of the copyright holder nor the names of its contributors ",
    r" software is provided by .{1,200}? and (?:its )?contributors as is ":
        " software is provided by the copyright holders and contributors as is ",
    r" in no event shall .{1,200}? or (?:its )?contributors be liable ":
        " in no event shall the copyright holder or contributors be liable ",
    r" (?:51 franklin|59 temple|675 mass) .{1,40}? ma [0-9]{5}(?: [0-9]{4})?(?: usa)? ": " ",
}

_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
          "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
          "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
          "permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
          "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
          "Software.\n"
          "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
          "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
                 "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
                 "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
                 "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
                 "USE OR PERFORMANCE OF THIS SOFTWARE.")

# Where the terms start in the longer texts, which lie in the folder license_texts.
STARTS = {
    "Apache-2.0": "TERMS AND CONDITIONS FOR USE", "Artistic-1.0-Perl": "Preamble", "CC0-1.0": "CREATIVE COMMONS CORPORATION",
    "MPL-1.1": "1. Definitions", "MPL-2.0": "1. Definitions",
} | dict.fromkeys(("GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"), "Everyone is permitted")
# Usual titles of texts that are kept without one.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "BSD License"),
}

# Texts of short licences, and the one-line notices that stand for longer ones.
KNOWN = {
    "MIT": _GRANT,
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_WARRANTY,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted.\n" + _ISC_WARRANTY,
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0-notice": "Licensed under CC BY-NC 4.0.",
}


def canonical_digest(text: Column) -> Column:
    """Digest of a licence text without its copyright lines, case, punctuation and variant spellings."""
    lines = F.regexp_replace(F.lower(text), _COPYRIGHT_LINES, " ")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    spelled = plain
    for variant, usual in SPELLINGS.items():
        spelled = F.replace(spelled, F.lit(variant), F.lit(usual))
    for named, usual in NAMES.items():
        spelled = F.regexp_replace(spelled, named, usual)
    return F.when(F.length(plain) > 2, F.sha2(spelled.cast("binary"), 256))


def known_texts() -> pa.Table:
    """``license`` and ``text`` of every known licence, in each form that copies of it take."""
    folder = resources.files("tarmac.llm") / "license_texts"
    texts = KNOWN | {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    forms = set()
    for name, text in texts.items():
        found = {text, text.replace("and/or distribute", "and distribute")}
        if name in STARTS:
            found.add(text[text.index(STARTS[name]):])
        for whole in list(found):
            before, end, _ = whole.partition("END OF TERMS AND CONDITIONS")
            found |= {before, before + end}
        if name in TITLES:
            found |= {re.sub(r"(?m)^[ \t]*[0-9]\.[ \t]", "", x) for x in found}
            found |= {f"{title}\n{x}" for title in TITLES[name] for x in found}
        forms |= {(name, x) for x in found}
    names, found = zip(*sorted(forms))
    return pa.table({"license": names, "text": found})


def match_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """``row``, the text's ``digest`` and its ``license`` (null if none) for every document.

    ``known`` has the columns ``license`` and ``text``; by default those of known_texts.
    """
    spark = docs.sparkSession
    if known is None:
        known = spark.createDataFrame(known_texts())
    digests = known.select("license", canonical_digest(F.col("text")).alias("digest")).where("digest IS NOT NULL").groupBy(
        "digest").agg(F.min("license").alias("license"))
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), canonical_digest(F.col(text).cast("string")).alias("digest"))
    return rows.join(digests, "digest", "left").select("row", "digest", "license")
