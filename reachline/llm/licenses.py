"""Licence notices in texts, by likeness to templates.

Passages are reduced to lower-case words and compared with the licence templates by
the Dice coefficient of their word pairs. Two sets of a and b pairs can reach a
coefficient d only if a lies between b d / (2 - d) and b (2 - d) / d, and if they
share b d / (2 - d). So only texts with that many pairs of a template are searched,
by windows of the allowed size that start at one of its pairs: a notice is found
wherever it stands. Whole lines and paragraphs are compared as well, as one that
repeats itself may be longer than a window.

Licences of one family differ in a word or two, which hardly lower a coefficient. So a
passage must also agree with the template in all words that tell it from its siblings,
and must not deny the licence.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licence and notice text as authors put it into their works.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Released under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]
#: Licences that come in kinds and versions: (name, what the text calls the kind, versions).
GNU = [("GPL", "", ["2", "3"]), ("LGPL", "Lesser ", ["2.1", "3"]), ("AGPL", "Affero ", ["3"])]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for _name, _kind, _versions in GNU:
    TEMPLATES.append((_name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                             f"{_kind}General Public License as published by the Free Software Foundation"))
    TEMPLATES += [(f"{_name}-{v if '.' in v else v + '.0'}",
                   f"This work is licensed under the GNU {_kind}General Public License, version {v}.") for v in _versions]
for _name, _kind in CREATIVE_COMMONS:
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        TEMPLATES += [(f"CC-{_name}-{_version}", f"Licensed under CC {_name} {_version}."),
                      (f"CC-{_name}-{_version}", f"This work is licensed under a Creative Commons {_kind} {_version} License.")]
#: Words that deny what follows, in English, German, French and Spanish.
DENIALS = frozenset("not never no isn wasn aren weren nicht nie kein keine pas jamais nunca".split())
#: Templates of different licences that are at least this much alike are siblings.
SIBLINGS = 0.5
WORD = re.compile(r"[^\W_]+")
#: Signs that close a notice.
CLOSING = re.compile(r"[^\w\s]*")


def pairs(text: str) -> frozenset[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


def denied(text: str, start: int) -> bool:
    """Whether one of the three words before a place, in its sentence, is a denial."""
    before = re.split(r"[.!?;\n]", text[max(0, start - 80):start])[-1]
    return not DENIALS.isdisjoint(WORD.findall(before.lower())[-3:])


class Matcher:
    """Templates sorted by size, searched within the bounds of a coefficient."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        self.known = sorted(((len(p), name, p) for name, t in templates if (p := pairs(t))), key=lambda x: x[:2])
        self.sizes = [k[0] for k in self.known]
        self.pairs = frozenset().union(*(p for _, _, p in self.known))
        # For each template, the words that tell it from its siblings, and those of them that it has.
        self.telling: dict[frozenset, tuple[frozenset, frozenset]] = {}
        for n, name, p in self.known:
            own = frozenset(w for pair in p for w in pair)
            telling = set(DENIALS - own)
            for m, other, q in self.known:
                if other != name and 2 * len(p & q) >= SIBLINGS * (n + m):
                    telling |= own ^ {w for pair in q for w in pair}
            self.telling[p] = frozenset(telling), own & telling

    def best(self, text: str) -> tuple[float, str] | None:
        """The likeliest licence of a piece of text; ties go to the first name."""
        own = pairs(text)
        low = bisect_left(self.sizes, len(own) * self.least / (2 - self.least) - 1e-9)
        high = bisect_right(self.sizes, len(own) * (2 - self.least) / self.least + 1e-9)
        words = {w for pair in own for w in pair}
        found = [(-2 * len(own & p) / (len(own) + n), name) for n, name, p in self.known[low:high]
                 if own and words & self.telling[p][0] == self.telling[p][1]]
        score, name = min(found, default=(0.0, ""))
        return (-score, name) if -score >= self.least else None

    def windows(self, text: str, likely: list[tuple[int, str, frozenset]]) -> list[tuple[float, int, str, int, int]]:
        """(-coefficient, -length, licence, start, end) of the best window from each
        place where a pair of a likely template stands, if it is like enough."""
        places = [m.span() for m in WORD.finditer(text)]
        low = [text[a:b].lower() for a, b in places]
        own = list(zip(low, low[1:]))
        found = []
        for n, name, template in likely:
            telling, wanted = self.telling[template]
            longest = math.floor(n * (2 - self.least) / self.least + 1e-9)
            fewest = max(1, math.ceil(n * self.least / (2 - self.least) - 1e-9))
            at = [i for i, p in enumerate(own) if p in template]
            for i, last in zip(at, at[fewest - 1:]):
                if last - i >= longest:
                    continue
                seen, shared, best, end = set(), 0, 0.0, i
                told = {low[i]} & telling
                for j, p in enumerate(own[i:i + longest], i):
                    if p[1] in telling:
                        told.add(p[1])
                    if p not in seen:
                        seen.add(p)
                        shared += p in template
                    score = 2 * shared / (len(seen) + n)
                    if score > best and told == wanted:
                        best, end = score, j
                if best >= self.least and not denied(text, places[i][0]):
                    a, b = places[i][0], CLOSING.match(text, places[end + 1][1]).end()
                    found.append((-best, a - b, name, a, b))
        return sorted(found)

    def scan(self, text: str) -> list[tuple[str, float, str]]:
        """(licence, coefficient, notice) for each licence found, at its best place.
        Where notices overlap, the likeliest counts."""
        words = WORD.findall(text.lower())
        shared = self.pairs.intersection(zip(words, words[1:]))
        likely = [k for k in self.known if k[0] and len(shared & k[2]) >= k[0] * self.least / (2 - self.least) - 1e-9]
        if not likely:
            return []
        found: dict[str, tuple[float, str]] = {}
        taken = bytearray(len(text))
        for score, _, name, a, b in self.windows(text, likely):
            if taken.find(1, a, b) < 0:
                taken[a:b] = b"\1" * (b - a)
                found.setdefault(name, (-score, text[a:b]))
        for gap in ("\n", "\n\n"):
            a = 0
            for piece in text.split(gap):
                b = a + len(piece)
                # Distinct pairs may be far fewer than words, so only the shortest texts are skipped by length.
                if len(piece) > 5 and (gap == "\n" or "\n" in piece) and taken.find(1, a, b) < 0:
                    hit = self.best(piece)
                    if hit and hit[0] > found.get(hit[1], (0.0, ""))[0]:
                        found[hit[1]] = (hit[0], piece)
                a = b + len(gap)
        return sorted((name, score, piece) for name, (score, piece) in found.items())


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``licenses``, an array of (``license``,
    ``dice``, ``notice``) for every licence whose template some passage matches with
    a coefficient of ``least`` or more and the same telling words. Empty for null texts and texts
    without a notice. Other columns are left out."""
    templates = templates or TEMPLATES

    @F.pandas_udf("array<struct<license string, dice double, notice string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(templates, least)
        for batch in batches:
            yield pd.Series([[dict(license=a, dice=b, notice=c) for a, b, c in matcher.scan(t or "")] for t in batch],
                            dtype=object)

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("licenses"))
