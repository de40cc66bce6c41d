"""Licence notices, recognised by their sentences.

Every sentence of a text is put into a normal form and looked up among known
licence sentences.  Rules list, in order, the sentences that make up a notice;
a text carries a licence where a rule's sentences follow one another, with
nothing but other known licence sentences between them.

A sentence ends at ``.``, ``;``, ``:``, ``!`` or ``?`` before white space.  As
notices are wrapped over lines and often follow a line that ends without a
full stop, a known sentence may begin at any line of a text's sentence.
List markers such as ``1.``, ``(b)`` or ``*`` do not count as text, and ``{name}`` in a
known sentence stands for any one to twelve words, such as an organisation's name.
Null and empty texts carry no licence.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import free_name

# Known licence sentences by identifier, as the licences and common notices word them.
SENTENCES = {
    "apache-2.0-under": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2.0-comply": "you may not use this file except in compliance with the License.",
    "apache-2.0-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2.0-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-under": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl-3.0-under": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "cc-by-nc-4.0-under": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0-under": "Licensed under CC BY 4.0.",
    "cc-by-4.0-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4.0-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0-under": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "mpl-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
}

# SPDX licence identifiers with the sentences of a notice, in order; longer rules come first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("Apache-2.0", ("apache-2.0-header", "apache-2.0-comply")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2.0-under",)),
    ("MIT", ("mit-under",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl-3.0-under",)),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-2.0-or-later", ("gpl-2-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0-under",)),
    ("CC-BY-4.0", ("cc-by-4.0-under",)),
    ("CC-BY-4.0", ("cc-by-4.0-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0-work",)),
    ("CC0-1.0", ("cc0-under",)),
    ("MPL-2.0", ("mpl-2.0-header",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense-domain",)),
)

SENTENCE = re.compile(r"\S(?:[^.;:!?]|[.;:!?](?!\s))*+(?:[.;:!?]|\Z)")
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
LINE = re.compile(r"\n\s*")
# Number or letter of a list item: alone, as its full stop ends a sentence, or before the item's text.
MARKER = re.compile(r"\W*(?:[0-9]{1,3}|[A-Za-z]|[ivxIVX]{1,5})?\W*")
ITEM = re.compile(r"\(?(?:[0-9]{1,3}|[A-Za-z]|[ivxIVX]{1,5})\)\s+")
NAME = "{name}"
NAME_WORDS = 12

FOUND = "array<struct<licence: string, start: int, end: int>>"


def normal_form(sentence: str) -> str:
    """Words and version numbers in lower case, single-spaced."""
    return " ".join(WORD.findall(sentence.lower()))


class KnownSentences:
    """Looks up pieces of known sentences by their normal form.

    ``pieces`` gives the pieces of each sentence, as texts are cut the same way.
    """

    def __init__(self, sentences: Mapping[str, str]):
        self.exact: dict[str, str] = {}
        self.named: dict[tuple[str, str], str] = {}
        self.pieces: dict[str, tuple[str, ...]] = {}
        for name, sentence in sentences.items():
            cut = [m[0] for m in SENTENCE.finditer(sentence) if normal_form(m[0])]
            self.pieces[name] = tuple(self._add(piece, f"{name}/{i}") for i, piece in enumerate(cut))
        # White space included, a known sentence takes up no more characters.
        self.longest = 2 * max(map(len, sentences.values()))

    def _add(self, piece: str, identifier: str) -> str:
        if NAME not in piece:
            return self.exact.setdefault(normal_form(piece), identifier)
        before, after = piece.split(NAME)
        return self.named.setdefault((normal_form(before) + " ", " " + normal_form(after)), identifier)

    def find(self, text: str, start: int, ends: list[int]) -> tuple[str, int] | None:
        """Identifier and end of the known piece from ``start`` to the first of ``ends``.

        A name may hold full stops ("Example Inc."), so a piece with a name may reach to a later one.
        """
        if ends[0] - start > self.longest:
            return None
        form = normal_form(text[start : ends[0]])
        if identifier := self.exact.get(form):
            return identifier, ends[0]
        for (before, after), identifier in self.named.items():
            if form.startswith(before):
                for end in ends:
                    whole = normal_form(text[start : min(end, start + self.longest)])
                    if whole.endswith(after) and 1 <= len(whole[len(before) : -len(after)].split()) <= NAME_WORDS:
                        return identifier, end
        return None


def known_sentences(text: str, known: KnownSentences) -> list[tuple[str, int, int, bool]]:
    """(identifier, start, end, adjoins) of known sentences; ``adjoins``: right after the one before."""
    found, adjoins, done = [], False, 0
    spans = [m.span() for m in SENTENCE.finditer(text)]
    for i, (start, end) in enumerate(spans):
        if start < done or end - start <= 8 and MARKER.fullmatch(text, start, end):
            continue
        ends, name = [e for _, e in spans[i : i + 4]], None
        for line in (start, *(b.end() for b in LINE.finditer(text, max(start, end - known.longest), end))):
            item = ITEM.match(text, line, end)
            begin = item.end() if item else line
            if name := known.find(text, begin, ends):
                found.append((name[0], begin, name[1], adjoins and line == start))
                done = name[1]
                break
        adjoins = bool(name)
    return found


def licences(
    text: Column,
    sentences: Mapping[str, str] | None = None,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> Column:
    """Licence notices in a text column: array of (licence, start, end) in characters, in order."""
    known = KnownSentences(sentences or SENTENCES)
    ordered = [(licence, tuple(p for s in names for p in known.pieces[s])) for licence, names in rules]

    def scan(text: str | None) -> list[dict]:
        found, out, at = known_sentences(text or "", known), [], 0
        while at < len(found):
            for licence, wanted in ordered:
                last, left = at, list(wanted)
                while left and last < len(found) and (last == at or found[last][3]):
                    if found[last][0] == left[0]:
                        left.pop(0)
                    elif last == at:
                        break
                    last += 1
                if not left:
                    out.append({"licence": licence, "start": found[at][1], "end": found[last - 1][2]})
                    at = last - 1
                    break
            at += 1
        return out

    @F.pandas_udf(FOUND)
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in texts], dtype=object)

    return scanned(text)


def scan_licences(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with column ``licences``, see :func:`licences`; a clashing name gets underscores."""
    return documents.withColumn(free_name(documents, "licences"), licences(F.col("text"), **options))
