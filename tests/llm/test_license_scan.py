import random

from roadflow.llm.license_scan import NOTICES, scan_licenses


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    return {(r.doc_id, r.license, r.start, r.end): round(r.coverage, 2) for r in scan_licenses(docs).collect()}


def test_every_notice_is_found_where_it_stands(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for i, (name, text) in enumerate(NOTICES * 3):
        before = "é ü " + " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 5000]))) + ". "
        shown = text.upper() if i % 2 else text.replace(" ", "\n ")
        rows.append((i, f"{before}{shown} and more"))
        want[(i, name, len(before), len(before) + len(shown.rstrip("./")))] = 1.0
    assert found(spark, rows) == want


def test_related_licences_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "This work is licensed under the GNU General Public License, version 9": None,
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under the Apache License, Version 1.1": None,
        "Text licensed under a Creative Commons Attribution-NonCommercial 3.0 International License.": "CC-BY-NC-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
    }
    got = {doc_id: name for doc_id, name, _, _ in found(spark, list(enumerate(texts)))}
    assert {text: got.get(i) for i, text in enumerate(texts)} == texts


def test_changed_words_repeats_and_odd_texts(spark):
    rows = [
        (1, "This work is now licensed under the GNU Public License, version 3"),
        (2, "All rights reserved. x y All rights reserved."),
        (3, "Licensed under the agreement of the parties"),
        (4, None),
        (5, ""),
        (None, "all rights reserved"),
    ]
    assert found(spark, rows) == {
        (1, "GPL-3.0", 0, 65): 0.92,
        (2, "all-rights-reserved", 0, 19): 1.0,
        (2, "all-rights-reserved", 25, 44): 1.0,
        (None, "all-rights-reserved", 0, 19): 1.0,
    }
    assert found(spark, rows[:0]) == {}
