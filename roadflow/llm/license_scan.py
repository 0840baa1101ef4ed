"""Find licence notices in texts by fingerprints and banded alignment.

Runs of three words of each template are winnowed into fingerprints: the smallest hash of
every two neighbouring runs.  The inverted index of fingerprints is small, so tasks look up
all runs of a document in it.  Around each hit the template is aligned with the document
in a narrow band, which tolerates changed, missing and added words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.llm.words import Words, word_chunks

GRAM, WINDOW, BAND = 3, 2, 4
MATCH, OTHER = 2, -1

GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

#: Licence and wording of common notices; a licence may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((name, f"This work is licensed under the {title}, version {version}") for name, title, version in GNU),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for name, title, version in GNU
    ),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    *(
        (f"CC-{terms}-{version}", text)
        for terms, title in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
        for text in (f"Licensed under CC {terms} {version}", f"licensed under a Creative Commons {title} {version} International License")
    ),
    ("all-rights-reserved", "All rights reserved"),
)

#: Words that tell related licences apart: a notice has the same ones as its template.
TELLING = (
    "lesser", "library", "affero", "sa", "nd", "nc", "sharealike", "noderivatives", "noderivs", "noncommercial",
    "0", "1", "2", "3", "4", "5", "neither",
)


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least_coverage: float = 0.75) -> DataFrame:
    """Notices in each document of which at least ``least_coverage`` of the words match.

    ``docs`` needs doc_id and text.  Returns one row per notice found: doc_id, license,
    coverage (matched share of the template's words), matched (words), start and end of
    the matched span in code points.  Where notices overlap, the one with more matched
    words is given, then the one with the higher coverage.  Versions and other words that tell
    related licences apart (``TELLING``) must match exactly.  Case and punctuation do not
    matter.  Null texts, and templates of under three words, match nothing.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(notices))
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _scan(b, index.value, least_coverage),
        "doc_id long, license string, coverage double, matched long, start long, end long",
    )


class Index:
    """Fingerprints of the templates: hash -> (template, position)."""

    def __init__(self, notices: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.words: list[list[int]] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        [(_, _, telling)] = word_chunks(pa.array([" ".join(TELLING)]), fold=True)
        self.telling = set(telling.hash.tolist())
        for t, (_, text) in enumerate(notices):
            [(_, _, words)] = word_chunks(pa.array([text]), fold=True)
            self.words.append(words.hash.tolist())
            _, grams = words.grams(GRAM)
            ends = range(max(1, len(grams) - WINDOW + 1)) if len(grams) else ()
            for p in {i + int(np.argmin(grams[i : i + WINDOW])) for i in ends}:
                self.places[int(grams[p])].append((t, p))
        self.hashes = np.sort(np.array(list(self.places), np.uint64))


def align(template: list[int], words: list[int], shift: int) -> tuple[int, int, int, int]:
    """Best local alignment as (score, matched words, start, end) in ``words``.

    Word i of the template may meet word i + shift + d for d within BAND.
    """
    best = (0, 0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for d in range(-BAND, BAND + 1):
            j = i + shift + d
            if not 0 <= j < len(words):
                continue
            score, matched, start = max(above.get(d, (0, 0, j)), (0, 0, j))
            equal = words[j] == word
            cell = (score + (MATCH if equal else OTHER), matched + equal, start)
            for gap in (above.get(d + 1), row.get(d - 1)):  # a word only the template, or only the text has
                if gap:
                    cell = max(cell, (gap[0] + OTHER, *gap[1:]))
            if cell[0] > 0:
                row[d] = cell
                if equal and cell[0] > best[0]:
                    best = (*cell, j + 1)
        above = row
    return best


def _scan(batches: Iterator[pa.RecordBatch], index: Index, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for low, _, words in word_chunks(batch.column("text"), fold=True):
            rows = words.rows()
            hits = defaultdict(list)
            starts, grams = words.grams(GRAM)
            for i in np.flatnonzero(np.isin(grams, index.hashes)):
                hits[int(rows[starts[i]])].append((int(starts[i]), index.places[int(grams[i])]))
            for row, found in hits.items():
                doc_id = batch.column("doc_id")[low + row].as_py()
                out += [(doc_id, *notice) for notice in _notices(words, row, found, index, least)]
        columns = list(zip(*out)) or [()] * 6
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "license", "coverage", "matched", "start", "end"]
        )


def _notices(words: Words, row: int, hits: list, index: Index, least: float) -> list[tuple]:
    """Notices of one text in order, the best of those that overlap."""
    first, last = int(words.first[row]), int(words.first[row + 1])
    seen: dict[int, int] = {}  # where the last alignment with each template ended
    found = []
    for at, places in hits:
        for t, position in places:
            if at < seen.get(t, 0):
                continue
            template = index.words[t]
            begin = max(first, at - position - BAND)
            stretch = words.hash[begin : min(last, at - position + len(template) + BAND)].tolist()
            _, matched, start, end = align(template, stretch, at - position - begin)
            same = index.telling.intersection(stretch[start:end]) == index.telling.intersection(template)
            if same and matched >= least * len(template):
                seen[t] = begin + end
                found.append((matched, matched / len(template), begin + start, begin + end, index.names[t]))
    taken: list[tuple] = []
    for notice in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[4])):
        if all(notice[3] <= other[2] or other[3] <= notice[2] for other in taken):
            taken.append(notice)
    text_start = int(words.offsets[row])
    place = lambda byte: len(words.data[text_start:byte].tobytes().decode())
    return [
        (name, coverage, matched, place(words.start[s]), place(words.end[e - 1]))
        for matched, coverage, s, e, name in sorted(taken, key=lambda f: f[2])
    ]
