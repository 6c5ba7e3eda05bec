"""Finding known licences by the digest of their canonical text.

Texts are put into a canonical form (lower case, no punctuation, no copyright lines, one
spelling for words that licences spell in two ways) and whole canonical texts are joined
with the known ones by digest.  Both the whole document and each of its lines are looked up,
so a document that is a licence and a document that only carries a notice are both found.

Everything runs as DataFrame expressions.  Null or empty texts, and texts that hold nothing
but copyright lines, match nothing.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
{n[0]} Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
{n[1]} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""

_BSD_NAMES = """{n[2]} Neither the name of the {holder} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Licence texts and notices by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""" + _WARRANTY),
    ("ISC", "ISC License\n" + _ISC_GRANT.format(
        condition=", provided that the above copyright notice and this permission notice appear in all copies")),
    ("0BSD", "BSD Zero Clause License\n" + _ISC_GRANT.format(condition="")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Titles under which the short licences are found; each is also known without a title.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}

#: Spellings that mean the same in a licence, and the one that is kept.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("and or", "or"), ("copyright owner", "copyright holder"),
    ("organisation", "organization"), ("acknowledgement", "acknowledgment"), ("per cent", "percent"),
]

# The leading class holds no line breaks, so that each line is read once.
_COPYRIGHT_LINE = r"(?im)^[\h\f\x0B\p{P}]*(copyright\s*(\(c\)|©|\d|[\[<{]|[^\n]*\b(19|20)\d\d[\s\p{P}]*(all rights reserved[\s\p{P}]*)?$)|\(c\)\s*\d|©|all rights reserved).*$"


def canonical_text(text: Column) -> Column:
    """The text in the form in which licences are compared."""
    out = F.regexp_replace(text, _COPYRIGHT_LINE, "")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    for spelling, kept in EQUIVALENT_SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit(kept))
    return out


def bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with numbered or starred conditions and the usual names for the holder."""
    texts = []
    for n in (["1.", "2.", "3."], ["*", "*", "*"]):
        for holders, liable in (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("COPYRIGHT HOLDERS", "COPYRIGHT HOLDERS"),
                                ("REGENTS", "REGENTS"), ("AUTHOR", "AUTHOR")):
            start, end = _BSD_START.format(n=n), _BSD_END.format(holders=holders, liable=liable)
            texts.append(("BSD-2-Clause", start + end))
            texts += [("BSD-3-Clause", start + _BSD_NAMES.format(n=n, holder=holder) + end)
                      for holder in ("copyright holder", "copyright holders", "University", "author")]
    return texts


def long_texts() -> list[tuple[str, str]]:
    """The long licences, with and without their title and what follows the terms."""
    texts = []
    for file in sorted((files("martflow.llm") / "license_texts").iterdir(), key=lambda f: f.name):
        whole, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = whole.partition(end)[0]
        for text in {whole, terms, terms + end}:
            texts += [(file.name.removesuffix(".txt"), t) for t in (text, text.strip().partition("\n\n")[2])]
    return texts


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of all known licences and notices."""
    short = [(name, text.partition("\n")[2]) for name, text in KNOWN_TEXTS if "\n" in text] + bsd_texts()
    titled = [(name, f"{title}\n{text}") for name, text in short for title in TITLES[name]]
    return spark.createDataFrame(KNOWN_TEXTS + short + titled + long_texts(), "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document, place and licence: id, ``line_no`` (0: the whole text), ``license``.

    ``known`` has the columns ``license`` and ``text``.
    """
    digest = lambda c: F.sha2(canonical_text(c), 256)
    listed = (known.select("license", canonical_text(F.col("text")).alias("_canonical"))
                   .where(F.col("_canonical") != "")
                   .select("license", F.sha2("_canonical", 256).alias("_digest")).distinct())
    places = F.concat(F.array(F.col(text)), F.split(F.col(text), "\n"))
    return (docs.where(F.col(text).isNotNull())
                .select(F.col(doc_id), F.posexplode(places).alias("line_no", "_place"))
                .where(F.col("_place") != "")
                .select(doc_id, "line_no", digest(F.col("_place")).alias("_digest"))
                .join(listed, "_digest")
                .select(doc_id, "line_no", "license"))
