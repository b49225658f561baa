"""License notices found by patience alignment with known texts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names in short notices, by SPDX identifier or, without a version, by the usual name.
_NAMES = {
    "Apache-2.0": ["the [Apache License, Version 2.0]"],
    "MIT": ["the [MIT] License"],
    "BSD": ["the [BSD] License"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License", "the [2-Clause BSD] License",
                     "the [Simplified BSD] License"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License", "the [3-Clause BSD] License",
                     "the [New BSD] License", "the [Modified BSD] License"],
    "MPL-2.0": ["the [Mozilla Public License, version 2.0]", "the [MPL 2.0]"],
    "EPL-1.0": ["the [Eclipse Public License, version 1.0]"],
    "EPL-2.0": ["the [Eclipse Public License, version 2.0]"],
    "CDDL-1.0": ["the [Common Development and Distribution License, version 1.0]"],
    "EUPL-1.2": ["the [European Union Public Licence, version 1.2]", "the [EUPL 1.2]"],
    "BSL-1.0": ["the [Boost Software License, Version 1.0]"],
    "Artistic-2.0": ["the [Artistic License 2.0]"],
    "OFL-1.1": ["the [SIL Open Font License, Version 1.1]"],
    "ODbL-1.0": ["the [Open Database License, version 1.0]"],
    "GFDL-1.3": ["the [GNU Free Documentation License, version 1.3]"],
    "ISC": ["the [ISC] License"],
    "Zlib": ["the [zlib] License"],
    "Unlicense": ["the [Unlicense]"],
    "CC0-1.0": ["[CC0 1.0]", "the [Creative Commons Zero 1.0] License"],
}
for _short, _long, _versions in (("GPL", "General", "2.0 3.0"), ("LGPL", "Lesser General", "2.1 3.0"),
                                 ("AGPL", "Affero General", "3.0")):
    _NAMES[_short] = [f"the [GNU {_long} Public License]", f"the [{_short}]"]
    for _version in _versions.split():
        _number = _version.removesuffix(".0")
        _NAMES[f"{_short}-{_version}"] = [f"the [GNU {_long} Public License, version {_number}]",
                                          f"the [{_short}, version {_number}]"]
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _spellings = [_kind]
    for _part, _words in (("BY", ["Attribution"]), ("NC", ["NonCommercial", "Non-Commercial"]),
                          ("SA", ["ShareAlike", "Share Alike"]),
                          ("ND", ["NoDerivatives", "NoDerivs", "No Derivatives"])):
        _spellings = [s.replace(_part, w) for s in _spellings for w in _words if _part in s] or _spellings
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _NAMES[f"CC-{_kind}-{_version}"] = [f"[CC {_kind} {_version}]", *(
            f"a [Creative Commons {s} {_version}] International License" for s in _spellings)]

# Notices by license. Words in brackets tell a license from its relatives: each pair of
# brackets must be found whole, with nothing but words like "version" in between.
TEMPLATES = {
    name: [f"{start} under {n}." for n in names
           for start in ("Licensed", "Released", "This work is licensed")]
    + [f"[SPDX-License-Identifier: {name}]"] for name, names in _NAMES.items()}
for _name in [n for n in TEMPLATES if n.startswith("CC-")]:
    _kind, _version = _name[3:].lower().rsplit("-", 1)
    TEMPLATES[_name].append(f"[creativecommons.org/licenses/{_kind}/{_version}]")
for _name, _license, _number in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    TEMPLATES[_name].append(
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the [GNU {_license} Public License] as published by the Free Software Foundation, either "
        f"version [{_number}] of the License, or (at your option) any later version.")
_BSD_CLAUSES = (
    "[Redistribution and use in source and binary forms], with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials ")
TEMPLATES["Apache-2.0"].append(
    "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License.")
TEMPLATES["BSD-2-Clause"].append(
    _BSD_CLAUSES + "[provided with the distribution. This software is provided by]")
TEMPLATES["BSD-3-Clause"].append(
    _BSD_CLAUSES + "provided with the distribution. [Neither the name of] the copyright holder nor "
    "the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
TEMPLATES["MPL-2.0"].append(
    "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a "
    "copy of the MPL was not distributed with this file, You can obtain one at "
    "http://mozilla.org/MPL/2.0/.")
TEMPLATES["ISC"].append(
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies.")
TEMPLATES["Unlicense"].append(
    "This is free and unencumbered software released into the public domain.")
TEMPLATES["CC0-1.0"].append(
    "To the extent possible under law, the author has waived all copyright and related or "
    "neighboring rights to this work.")
TEMPLATES |= {
    "all-rights-reserved": ["All rights reserved."],
    "public-domain": ["This work is in the [public domain]."],
    "MIT-text": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."],
}

# Words that may stand between those of a name and its version.
_LINKS = frozenset("the license licence version v gpl lgpl agpl mpl international".split())
_VERSION = re.compile(r"\bv(?=\d)")
_WORD = re.compile(r"[^\W_]+")


def _increasing(values: list[int]) -> list[int]:
    """Indices of the longest strictly increasing subsequence."""
    tails: list[int] = []
    places: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        before.append(places[at - 1] if at else -1)
        if at == len(tails):
            tails.append(value)
            places.append(i)
        else:
            tails[at], places[at] = value, i
    chain = []
    i = places[-1] if places else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matching positions in order: words unique to both sides anchor, gaps are aligned alike.

    A gap without such words matches its equal words at both ends.
    """
    matches = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        seen, wanted = Counter(text[a:a_end]), Counter(template[b:b_end])
        place = {w: i for i, w in enumerate(template[b:b_end], b) if wanted[w] == 1}
        common = [(i, place[w]) for i, w in enumerate(text[a:a_end], a)
                  if seen[w] == 1 and w in place]
        anchors = [common[k] for k in _increasing([j for _, j in common])]
        if anchors:
            matches.extend(anchors)
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            gaps.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in
                        zip(edges, edges[1:], strict=False))
    return sorted(matches)


@dataclass
class _Template:
    name: str
    words: list[str]
    # Places of the telling words, one list for each pair of brackets.
    telling: list[list[int]]
    # If a text covers the wanted share, it holds at least one of these words.
    keys: frozenset[str]


def _words(text: str) -> list[str]:
    return _WORD.findall(_VERSION.sub("", text.lower()))


def _template(name: str, notice: str, coverage: float) -> _Template:
    words, telling = [], []
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        found = _words(part)
        if i % 2:
            telling.append([len(words) + k for k, w in enumerate(found) if w not in _LINKS]
                           or [len(words) + k for k in range(len(found))])
        words += found
    if telling:
        return _Template(name, words, telling, frozenset([words[telling[0][0]]]))
    keys, missing = set(), 0
    for word, n in sorted(Counter(words).items(), key=lambda x: (-len(x[0]), x[0])):
        if missing > (1 - coverage) * len(words):
            break
        keys.add(word)
        missing += n
    return _Template(name, words, telling, frozenset(keys))


def _phrase_end(words: list[str], start: int, phrase: list[str]) -> int:
    """Place after the phrase that begins at `start`, or 0 if other words interrupt it."""
    at = start
    for word in phrase:
        while at < len(words) and words[at] != word and words[at] in _LINKS and at > start:
            at += 1
        if at == len(words) or words[at] != word:
            return 0
        at += 1
    return at


class LicenseScanner:
    """Finds notices of which a text covers at least `coverage` (a share of their words)."""

    def __init__(self, templates: dict[str, list[str]], coverage: float) -> None:
        self.coverage = coverage
        self.by_key: dict[str, list[_Template]] = {}
        for name, notices in templates.items():
            for notice in notices:
                template = _template(name, notice, coverage)
                for key in template.keys:
                    self.by_key.setdefault(key, []).append(template)

    def _matches(self, words: list[str], at: int, template: _Template) -> list[tuple[int, int]]:
        """Aligned places around the key word at `at`; none if a telling word is missing."""
        size = len(template.words)
        if not template.telling:
            start = max(0, at - size)
            return [(start + i, j) for i, j in align(words[start:at + size], template.words)]
        first, last = template.telling[0][0], template.telling[0][-1] + 1
        end = _phrase_end(words, at, [template.words[j] for j in template.telling[0]])
        if not end:
            return []
        # Both sides are aligned from the phrase outwards, so that the nearest words count.
        before = align(words[max(0, at - size):at][::-1], template.words[:first][::-1])
        inside = align(words[at:end], template.words[first:last])
        after = align(words[end:end + size], template.words[last:])
        matches = [(at - 1 - i, first - 1 - j) for i, j in reversed(before)] \
            + [(at + i, first + j) for i, j in inside] + [(end + i, last + j) for i, j in after]
        place = {j: i for i, j in matches}
        for phrase in template.telling[1:]:
            if not place.keys() >= set(phrase) or _phrase_end(
                    words, place[phrase[0]], [template.words[j] for j in phrase]) \
                    != place[phrase[-1]] + 1:
                return []
        return matches

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first word and word after the last of each notice, in text order.

        Of notices that claim the same words, the one with the most telling words counts,
        then the one with the most words less those that the text lacks.
        """
        text = (text or "").lower()
        if not any(key in text for key in self.by_key):
            return []
        words = _words(text)
        found = []
        done: dict[int, int] = {}
        for i, word in enumerate(words):
            for template in self.by_key.get(word, ()):
                if i < done.get(id(template), 0):
                    continue
                matches = self._matches(words, i, template)
                share = len(matches) / len(template.words)
                if matches and share >= self.coverage:
                    done[id(template)] = matches[-1][0] + 1
                    rank = sum(map(len, template.telling)), 2 * len(matches) - len(template.words)
                    found.append((rank, template.name, share, [place for place, _ in matches]))
        taken: set[int] = set()
        notices = []
        for _, name, share, places in sorted(found, key=lambda x: (
                -x[0][0], -x[0][1], x[3][0], x[1])):
            if taken.isdisjoint(places):
                taken.update(places)
                notices.append((name, share, places[0], places[-1] + 1))
        return sorted(notices, key=lambda x: (x[2], x[0]))


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] | None = None,
                  coverage: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License notices of each whole text.

    Returns one row per document: the id, `license` (that of the best covered notice,
    the first of equals, or null), its `coverage` and `notices`, an array of all
    notices with their places, counted in words. Null and empty texts have none.
    """
    scanner = LicenseScanner(templates or TEMPLATES, coverage)

    @F.pandas_udf("array<struct<license: string, coverage: double, start: int, end: int>>")
    def notices(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("license", "coverage", "start", "end"), n, strict=True))
                           for n in scanner.scan(t)] for t in texts], dtype=object)

    best = F.array_max(F.transform("notices", lambda n: F.struct(
        n["coverage"].alias("coverage"), (-n["start"]).alias("early"), n["license"].alias("license"))))
    return documents.select(F.col(id_col), notices(F.col(text_col)).alias("notices")) \
        .withColumn("best_", best) \
        .select(id_col, F.col("best_.license").alias("license"),
                F.coalesce("best_.coverage", F.lit(0.0)).alias("coverage"), "notices")
