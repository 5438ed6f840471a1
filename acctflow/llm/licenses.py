"""Find licence statements in texts, sentence by sentence.

The words of each sentence are followed through a tree of known licence
sentences, in lower case and without articles.  What a text says is then a sequence of identifiers, and a
licence is found where that sequence contains one of the ordered rules below.
Rules of several sentences hold for licences whose short notices look alike:
the longest rule that fits decides.
"""

from __future__ import annotations

import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctflow.llm.tables import small_text_batches

# Names under which a notice may mention a licence, after normalisation.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "MIT": ["mit license", "mit licence"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gpl v3", "gplv3"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gpl v2", "gplv2"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl v2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0"],
    "ISC": ["isc license", "isc licence"],
    "CC0-1.0": ["cc0 1 0", "cc0"],
    **{f"CC-{kind.upper()}-4.0": [f"cc {kind.replace('-', ' ')} 4 0"] for kind in
       ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")},
}
_OPENINGS = [a + b for a in ("", "this work is ", "this file is ", "this software is ", "this program is ", "this project is ", "code is ")
             for b in ("licensed under ", "released under ", "distributed under ", "available under ") for b in (b, f"{b}terms of ")]
# Sentences of full licence texts. A star stands for one or more words.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission": "bsd-names",
    "the name of the author may not be used to endorse or promote products derived from this software without specific prior "
    "written permission": "bsd-names",
    "licensed under the apache license version 2 0 the license": "notice:Apache-2.0",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as "
    "is basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    "see the license for the specific language governing permissions and limitations under the license": "apache-limits",
    "apache license version 2 0 january 2004": "title:Apache-2.0",
    "end of terms and conditions": "end-of-terms",
    # The stop of "v. 2.0" ends the sentence.
    "this source code form is subject to the terms of the mozilla public license v": "notice:MPL-2.0",
    "mozilla public license version 2 0": "title:MPL-2.0",
    "this source code form is incompatible with secondary licenses as defined by the mozilla public license v": "mpl-secondary",
    "if the library as you received it specifies that a proxy can decide whether future versions of the gnu lesser general "
    "public license shall apply that proxy s public statement of acceptance of any version is permanent authorization for you "
    "to choose that version for the library": "lgpl-proxy",
    "cc0 1 0 universal": "title:CC0-1.0",
    "affirmer understands and acknowledges that creative commons is not a party to this document and has no duty or obligation "
    "with respect to this cc0 or use of the work": "cc0-party",
    "creative commons may be contacted at creativecommons org": "cc-contact",
}
# The address may follow on the same line, and the next sentence after it.
_COPY, _WARRANTY = (next(k for k, v in SENTENCES.items() if v == x) for x in ("apache-copy", "apache-warranty"))
for _site in ("http www apache org", "https www apache org", "http apache org", "https apache org"):
    SENTENCES[f"{_COPY} {_site} licenses license 2 0"] = "apache-copy"
    SENTENCES[f"{_COPY} {_site} licenses license 2 0 {_WARRANTY}"] = "apache-copy-warranty"
for _site in ("http mozilla org", "https mozilla org", "http www mozilla org", "https www mozilla org"):
    SENTENCES[f"if a copy of the mpl was not distributed with this file you can obtain one at {_site} mpl 2 0"] = "mpl-copy"
for _licence, _name, _version, _date in (
        ("GPL-2.0", "general", 2, "june 1991"), ("GPL-3.0", "general", 3, "29 june 2007"), ("LGPL-2.1", "lesser general", "2 1", "february 1999"),
        ("LGPL-3.0", "lesser general", 3, "29 june 2007"), ("AGPL-3.0", "affero general", 3, "19 november 2007")):
    _name = f"gnu {_name} public license"
    SENTENCES[f"{_name} version {_version} {_date}"] = f"title:{_licence}"
    for _terms in (f"the {_name} as published by the free software foundation either version {_version} of the license",
                   f"the {_name} as published by the free software foundation version {_version} of the license",
                   f"the {_name} version {_version} as published by the free software foundation",
                   f"version {_version} of the {_name} as published by the free software foundation"):
        for _later in ("", " or at your option any later version"):
            SENTENCES[f"you can redistribute it and or modify it under the terms of {_terms}{_later}"] = f"notice:{_licence}"
for _kind, _name in (("BY", ""), ("BY-SA", " sharealike"), ("BY-ND", " noderivatives"), ("BY-NC", " noncommercial"),
                     ("BY-NC-SA", " noncommercial sharealike"), ("BY-NC-ND", " noncommercial noderivatives")):
    _name = f"creative commons attribution{_name} 4 0 international"
    SENTENCES[f"{_name} public license"] = f"title:CC-{_kind}-4.0"
    SENTENCES[f"by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of "
              f"this {_name} public license public license"] = f"accept:CC-{_kind}-4.0"
    for _start in ("this work is licensed under a", "this work is licensed under the", "this work is licensed under", "licensed under a"):
        SENTENCES[f"{_start} {_name} license"] = f"notice:CC-{_kind}-4.0"
# Ordered sentence identifiers of each licence text; unknown sentences may stand between them.
RULES = [
    (("mit-grant", "mit-notice"), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
]
_APACHE = ("notice:Apache-2.0", "apache-use", "apache-copy", "apache-warranty", "apache-limits")
_MPL = ("notice:MPL-2.0", "mpl-copy")
# Headers of files, and full texts with the header that they end with. Each also counts if it breaks off.
for _texts, _licence in (
        ([_APACHE, (*_APACHE[:2], "apache-copy-warranty", "apache-limits"), ("title:Apache-2.0", "end-of-terms", *_APACHE)], "Apache-2.0"),
        ([_MPL, ("title:MPL-2.0", *_MPL, "mpl-secondary")], "MPL-2.0"),
        *(([(f"title:{x}", "end-of-terms", f"notice:{x}")], x) for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0")),
        ([("title:LGPL-3.0", "lgpl-proxy")], "LGPL-3.0"), ([("title:CC0-1.0", "cc0-party")], "CC0-1.0"),
        *(([(f"title:{x}", f"accept:{x}", "cc-contact"), (f"title:{x}", f"title:{x}", f"accept:{x}", "cc-contact"),
            (f"accept:{x}", "cc-contact")], x) for x in NAMES if x.startswith("CC-"))):
    RULES += [(_text[:n], _licence) for _text in _texts for n in range(1, len(_text) + 1)]
# A full stop ends a sentence. A colon, a semicolon or a line break may.
_END = re.compile(r"[.!?:;](?=\s|$)|\n")
_WORDS = re.compile(r"[^\W_]+")
_ARTICLES = {"the", "a", "an"}
_TAG = "spdx-tag"
# What follows the tag: licence names joined by operators. A name after WITH is an exception, not a licence.
_NAME = r"[A-Za-z][A-Za-z0-9.+-]*"
_EXPRESSION = re.compile(rf"[ \t(]*{_NAME}[ \t)]*(?:\b(?:AND|OR|WITH)\b[ \t(]*{_NAME}[ \t)]*)*")
_LICENCE = re.compile(rf"(?<!WITH )(?!(?:AND|OR|WITH)\b)(?<![A-Za-z0-9.+-]){_NAME}")
_VERSIONS = re.compile(r"(-only|-or-later|\+)$")


def _tree() -> dict:
    """Known sentences as nested dictionaries from word to word; the empty word leads to a sentence's identifier."""
    notices = {f"{start}{name}": f"notice:{licence}" for licence, names in NAMES.items() for name in names
               for start in ("", "license ", *_OPENINGS) if start or name.endswith(("license", "licence"))}
    short = {f"{start} {' '.join(_WORDS.findall(x.lower()))}": f"notice:{x}" for x in NAMES for start in ("licensed under", "license", "licence")}
    root: dict = {}
    for sentence, known in {**notices, **short, **SENTENCES, "spdx license identifier": _TAG}.items():
        node = root
        for word in sentence.split():
            if word not in _ARTICLES:
                node = node.setdefault(word, {})
            if word == "*":
                node["*"] = node
        node[""] = known
    return root


TREE = _tree()


def _follow(places: list[tuple[int, dict]], word: str) -> list[tuple[int, dict]]:
    """Where ``word`` leads from each of ``places`` (start of the sentence, node); of equal nodes the earliest start stays."""
    reached = {}
    for start, node in places:
        for to in (node.get(word), node.get("*")):
            if to is not None:
                reached.setdefault(id(to), (start, to))
    return list(reached.values())


def _tagged(text: str, at: int) -> list[tuple[str, int, int]]:
    """The licences of the SPDX expression at ``at``; ``GPL-2.0-only`` and ``GPL-2.0-or-later`` count as ``GPL-2.0``."""
    expression = _EXPRESSION.match(text, at)
    names = _LICENCE.finditer(text, at, expression.end()) if expression else ()
    return [(f"notice:{_VERSIONS.sub('', m[0].rstrip('.'))}", m.start(), m.end()) for m in names]


def sentence_ids(text: str) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of each known sentence of ``text``, in order.

    A line break may end a sentence or only wrap it, and a colon or semicolon may
    stand inside one, so a sentence may start at each of these parts and end with
    each later one, however the text is wrapped or indented.  A number may stand in front.
    """
    found, places, at = [], [], 0
    for end in chain(_END.finditer(text), [None]):
        stop = end.start() if end else len(text)
        first = True
        for match in _WORDS.finditer(text, at, stop):
            word = match[0].lower()
            if first:
                places.append((match.start(), TREE))
            if word not in _ARTICLES:
                places = _follow(places, word)
            if first and len(word) == 1 and word.isdigit():
                places.append((match.start(), TREE))
            first = False
            if not places:
                break
        at = end.end() if end else stop
        known = next(((node[""], start) for start, node in places if "" in node), None)
        if known:
            found += _tagged(text, at) if known[0] == _TAG else [(*known, stop)]
            places = []
        elif end and (end.group() in ".!?" and not text[at:at + 2].strip()[:1].islower() or end.group() == text[at:at + 1] == "\n"):
            places = []
    return found


def licences(text: str | None) -> list[tuple[str, int, int, list[str]]]:
    """``(licence, start, end, identifiers)`` for each licence statement of ``text``, in order."""
    found = sentence_ids(text or "")
    result, at = [], 0
    while at < len(found):
        known, start, _ = found[at]
        count, licence = (1, known.removeprefix("notice:")) if known.startswith("notice:") else (0, "")
        for rule, name in RULES:
            if len(rule) > count and tuple(x[0] for x in found[at:at + len(rule)]) == rule:
                count, licence = len(rule), name
        if count:
            result.append((licence, start, found[at + count - 1][2], [x[0] for x in found[at:at + count]]))
        at += max(count, 1)
    return result


_FOUND = T.StructType([T.StructField("license", T.StringType()), T.StructField("start", T.IntegerType()),
                       T.StructField("end", T.IntegerType()), T.StructField("sentences", T.ArrayType(T.StringType()))])


@F.arrow_udf(T.ArrayType(_FOUND))
def _licences(texts: pa.Array) -> pa.Array:
    names = ["license", "start", "end", "sentences"]
    return pa.array([[dict(zip(names, x)) for x in licences(t.as_py())] for t in texts], pa.list_(pa.struct(
        [("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sentences", pa.list_(pa.string()))])))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, license, start, end, sentences)`` per licence statement; ``start`` and ``end`` count code points.

    Texts that are null, empty or without a known sentence give no row; repeated rows give repeated results.
    """
    return small_text_batches(docs).select(F.col(id_col), _licences(F.col(text_col)).alias("found")).select(id_col, F.inline("found"))
