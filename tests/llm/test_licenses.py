"""Licence statements in standard wordings, however they are wrapped, and over a table with odd rows."""

from __future__ import annotations

import textwrap

import pytest

from acctflow.llm import licenses

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
       "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
       "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
       "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
       "substantial portions of the Software.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
       "are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
       "disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
       "disclaimer in the documentation and/or other materials provided with the distribution.\n")
NAMES = ("3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software "
         "without specific prior written permission.")


def names(text: str) -> list[str]:
    return [x[0] for x in licenses.licences(text)]


@pytest.mark.parametrize("width", [10, 40, 79, 10_000])
@pytest.mark.parametrize("margin", ["", " " * 16, " * ", "# " + " " * 300])
def test_wrapping_and_indentation_do_not_matter(width, margin):
    assert names("\n".join(margin + line for line in textwrap.wrap(MIT, width, break_long_words=False))) == ["MIT"]


def test_named_holders():
    assert names(BSD) == ["BSD-2-Clause"]
    for holder in ("the copyright holder", "Acme Corporation", "Acme Corp. nor its parent", "the University of Somewhere\n   Far Away"):
        assert names(BSD + NAMES.format(holder)) == ["BSD-3-Clause"]


@pytest.mark.parametrize("expression, expected", [
    ("GPL-2.0-only", ["GPL-2.0"]), ("GPL-2.0-or-later */", ["GPL-2.0"]), ("GPL-3.0+", ["GPL-3.0"]), ("ISC", ["ISC"]), ("MIT.", ["MIT"]),
    ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("(MIT AND (BSD-3-Clause OR ISC)) -->", ["MIT", "BSD-3-Clause", "ISC"]),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0"]), ("", []), ("\nMIT", [])])
def test_tags_hold_expressions(expression, expected):
    text = f"// SPDX-License-Identifier: {expression}\nint x;"
    assert names(text) == expected
    assert all(text[start:end].startswith(name) for name, start, end, _ in licenses.licences(text))


@pytest.mark.parametrize("text, expected", [
    ("This file is licensed under the terms of the MIT license.", ["MIT"]), ("License: MIT", ["MIT"]), ("3-Clause BSD License", ["BSD-3-Clause"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as "
     "published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1"]),
    ("It was released. Under the MIT license nothing changes.", []), ("A driving license: mitigation", []), ("neither the name of " * 20_000, [])])
def test_short_notices(text, expected):
    assert names(text) == expected


def test_tables_with_odd_rows(spark):
    """Every row is searched, repeated ones too; an extra column named like a result column does not matter."""
    texts = [None, "", MIT, MIT, "License: MIT", "no licence", "x" * 100_000 + "\n" + MIT]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)] + [(None, MIT, "x")], "doc_id long, text string, license string")
    expected = [(k // 2, *x) for k, t in enumerate(texts) for x in licenses.licences(t)] + [(None, *x) for x in licenses.licences(MIT)]
    assert sorted(map(str, map(tuple, licenses.find_licences(docs).collect()))) == sorted(map(str, expected)) and len(expected) == 5
