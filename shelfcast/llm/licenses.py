"""Find license notices in documents, wherever they stand.

An index of all templates' word shingles tells where a text has any of them.
A template is found where a stretch little longer than itself holds most of
its shingles.  Related licenses share much of their wording, so of several
templates found in one place the one with the most shingles there counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_batches, texts_of

#: Public license notices by SPDX name; a name may have several.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""),
    ("LGPL-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
your option) any later version."""),
    ("LGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights
to this work."""),
    ("CC0-1.0", "This work is licensed under CC0 1.0 Universal."),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE
COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND"""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met"""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)

WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
CONTAINMENT = 0.8

def shingle_hashes(words: list[int]) -> np.ndarray:
    """Hashes of all runs of five words, given the words' own hashes."""
    own = np.array(words, np.uint64)
    count = len(own) - SHINGLE_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ own[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class Scanner:
    """The templates' shingles, and an index of them all."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.hashes: dict[str, int] = {}
        self.names, self.shingles = [name for name, _ in templates], []
        self.holders: dict[int, list[int]] = defaultdict(list)
        for k, (name, text) in enumerate(templates):
            own = np.unique(shingle_hashes(self.words(text)))
            if not len(own):
                raise ValueError(f"a template of {name} has fewer than {SHINGLE_WORDS} words")
            self.shingles.append(own)
            for shingle in own.tolist():
                self.holders[shingle].append(k)
        self.known = np.array(sorted(self.holders), np.uint64)

    def words(self, text: str) -> list[int]:
        """Hashes of a text's words, without case and punctuation."""
        if len(self.hashes) > 400_000:
            self.hashes.clear()
        words = WORD.findall(text.lower())
        for word in set(words).difference(self.hashes):
            self.hashes[word] = xxhash.xxh64_intdigest(word)
        return [*map(self.hashes.__getitem__, words)]

    def best_stretch(self, template: int, places: list[int], shingles: list[int]) -> tuple[int, list[int]]:
        """Most shingles of a template in one stretch a quarter longer than it, and their places."""
        size = len(self.shingles[template])
        reach, best, held, start = size + size // 4 + 1, (0, (0, 0)), Counter(), 0
        for end, place in enumerate(places):
            held[shingles[end]] += 1
            while places[start] <= place - reach:
                held[shingles[start]] -= 1
                if not held[shingles[start]]:
                    del held[shingles[start]]
                start += 1
            if len(held) > best[0]:
                best = len(held), (start, end + 1)
        return best[0], places[slice(*best[1])]

    def scan(self, words: list[int]) -> list[dict]:
        """The best place of every template that the text contains."""
        shingles = shingle_hashes(words)
        near = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits: dict[int, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        for place in np.flatnonzero(self.known[near] == shingles).tolist():
            shingle = int(shingles[place])
            for template in self.holders[shingle]:
                hits[template][0].append(place)
                hits[template][1].append(shingle)
        found = []
        for template, (places, own) in hits.items():
            size = len(self.shingles[template])
            if len(places) >= CONTAINMENT * size:
                held, stretch = self.best_stretch(template, places, own)
                if held >= CONTAINMENT * size:
                    found.append((held, held / size, -template, stretch))
        taken, notices = set(), []
        for _, share, template, stretch in sorted(found, reverse=True):
            if 2 * len(taken.intersection(stretch)) < len(stretch):
                taken.update(stretch)
                notices.append({"license": self.names[-template], "first_word": stretch[0],
                                "n_words": stretch[-1] - stretch[0] + SHINGLE_WORDS, "containment": share})
        return sorted(notices, key=lambda notice: notice["first_word"])


@lru_cache(2)
def scanner(templates: tuple[tuple[str, str], ...]) -> Scanner:
    return Scanner(templates)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """License notices of every document.

    ``templates`` are pairs of a license's name and a notice of five words or
    more; every task holds them all.  Takes ``doc_id`` and ``text``; other
    columns are ignored.  Returns one row per input row: ``doc_id``,
    ``licenses`` (distinct names, sorted) and ``notices``: ``license``,
    ``first_word`` and ``n_words`` of the stretch that holds it, and
    ``containment``, the share of the notice's shingles found there (0.8 at
    least).  Null, empty and short texts have none.
    """
    def run(batch):
        own = scanner(templates)
        return {"doc_id": batch.column("doc_id"), "notices": [own.scan(own.words(text)) for text in texts_of(batch)]}

    notices = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), run,
        "doc_id long, notices array<struct<license:string,first_word:int,n_words:int,containment:double>>")
    return notices.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
