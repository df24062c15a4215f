"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings don't tell licences apart, so they are evened out first. The
digest of a whole document, of each of its paragraphs and of each of its lines is then joined to the digests of known texts.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every known text has one of these words, so other documents needn't be taken apart.
SIGNS = r"(?i)licen[cs]e|permission|redistribution|(?:released|distributed)\W+under"

#: Spellings that count as one.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial", r"v(?:er)? ?(?=\d)": "version ", "favour": "favor", "whilst": "while", "https?": "http"}
#: Where a BSD licence names its holder. Any name of up to 15 words there counts as the usual one.
_NAME = r"(?:[\p{L}\p{N}]+ ){1,15}?"
HOLDERS = {
    rf"neither the names? of {_NAME}nor the names of (?:its|their|any) contributors": "neither the name of the copyright holder nor the names of its contributors",
    rf"this software is provided by {_NAME}(?:and contributors )?as is and any express": "this software is provided by the copyright holders and contributors as is and any express",
    rf"in no event shall {_NAME}(?:or contributors )?be liable for any direct indirect incidental": "in no event shall the copyright holder or contributors be liable for any direct indirect incidental",
}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(name: str, text: str) -> list[str]:
    """The usual forms of a BSD licence: with or without a title, numbers, and the line on reserved rights."""
    forms = [text, re.sub(r"(?m)^\d\. ", "* ", text)]
    return [f"{title}{rights}{x}" for title in ("", f"{name}\n") for rights in ("", "All rights reserved.\n") for x in forms]


def _whole(name: str) -> list[str]:
    """A licence from its file, with and without what surrounds its terms."""
    text, end = files(__package__).joinpath("licence_texts", f"{name}.txt").read_text("utf-8"), "END OF TERMS AND CONDITIONS"
    ruled = re.split(r"\n={40,}\n", text)  # a title, an introduction, the terms and a note on the publisher
    return [text, text[: text.index(end)] + end] if end in text else [text, *ruled[2:3]]


#: Known texts by SPDX identifier: whole licences, and the notices by which works name them.
KNOWN = {
    "MIT": [f"MIT License\n{_MIT}\n{_AS_IS}", f"{_MIT}\n{_AS_IS}", "MIT License", "The MIT License"],
    "ISC": [f"ISC License\n{_ISC}\n{_ISC_END}", f"{_ISC}\n{_ISC_END}", "ISC License"],
    "Apache-2.0": [f'Licensed under the Apache License, Version 2.0 (the "License"); {_APACHE}', "Apache License, Version 2.0", *_whole("Apache-2.0")],
    "GPL-3.0": ["GNU General Public License, version 3", *_whole("GPL-3.0")], "GPL-2.0": ["GNU General Public License, version 2", *_whole("GPL-2.0")],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", *_whole("LGPL-3.0")], "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", *_whole("LGPL-2.1")],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", *_whole("MPL-2.0")],
    "BSD-3-Clause": ["BSD 3-Clause License", *_bsd("BSD 3-Clause License", f"{_BSD}\n{_BSD_NAMES}\n{_BSD_END}")],
    "BSD-2-Clause": ["BSD 2-Clause License", *_bsd("BSD 2-Clause License", f"{_BSD}\n{_BSD_END}")],
    **{f"CC-{k}-4.0": [f"CC {k} 4.0"] for k in ("BY", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", *_whole("CC-BY-SA-4.0")], "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", *_whole("CC0-1.0")],
}
#: How a notice introduces the licence that it names.
NOTICES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under {}", "This work is licensed under the {}", "This project is licensed under the {}")


#: A line that states a copyright: with a sign and a year or holder. Wrapped sentences can begin with the same words.
_YEAR = r"[^\n]*\b(?:19|20)\d\d\b"
_HOLDER = r"[ \t]+(?!(?i:notices?|holders?|owners?|laws?|licen[sc]es?|statements?|and|or|on|in|is)\b)\p{Lu}"
COPYRIGHT = rf"(?m)^[^\p{{L}}\p{{N}}©(\n]*(?:©|(?i:\(c\)){_YEAR}|(?i:copyright)(?:[ \t]*(?:(?i:\(c\))|[©<\[{{])|{_YEAR}|{_HOLDER}))[^\n]*$"


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, in one spelling."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT, " "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for pattern, spelling in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{pattern}" + r"\b" * pattern[-1].isalpha(), spelling)
    for pattern, usual in HOLDERS.items():
        text = F.regexp_replace(text, pattern, usual)
    return F.trim(text)


def known_texts() -> list[tuple[str, str]]:
    """Licences and their notices as (identifier, text)."""
    short = [(k, t) for k, texts in KNOWN.items() for t in texts if len(t) < 60]
    return [(k, t) for k, texts in KNOWN.items() for t in texts if len(t) >= 60] + [(k, n.format(t)) for k, t in short for n in NOTICES]


def licence_notices(docs: DataFrame, known: list[tuple[str, str]] | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per place where a document has a known text: `licence`, and the `unit` it fills (text, paragraph or line).

    `at` counts the units of that kind from 0. A unit matches as a whole or not at all. Null and empty texts, and units
    without letters, match nothing. Repeated rows are looked at one by one. Other columns are ignored. Each of the known
    texts, (identifier, text), must match SIGNS.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(known_texts() if known is None else known, "licence string, body string")
    known = known.select("licence", F.sha2(canonical(F.col("body")), 256).alias("digest")).distinct()
    units = lambda name, parts: F.transform(parts, lambda x, i: F.struct(F.lit(name).alias("unit"), i.alias("at"), x.alias("body")))
    body = F.col("text")
    parts = F.concat(units("text", F.array(body)), units("paragraph", F.split(body, r"\n\s*\n")), units("line", F.split(body, r"\n")))
    signed = docs.select(docs[id_column], docs[text].alias("text")).where(body.rlike(SIGNS))
    found = signed.select(id_column, F.explode(F.filter(parts, lambda p: p["body"].rlike(SIGNS))).alias("part")).select(id_column, "part.*")
    return found.withColumn("digest", F.sha2(canonical(F.col("body")), 256)).join(known, "digest").select(id_column, "licence", "unit", "at")
