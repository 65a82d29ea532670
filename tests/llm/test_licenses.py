"""License signatures against a plain search through every word."""

from __future__ import annotations

import re

from sellerlens.llm import licenses
from sellerlens.llm.secrets import trigram_query

GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software. "
)
TEXTS = [
    (1, "Released under the MIT License; see LICENSE. The mit license, MIT LICENSE!"),
    (2, "SPDX-License-Identifier: GPL-3.0-or-later"),
    (3, "GNU General Public License, version 2 or the GNU\nGeneral Public\tLicense"),
    (4, "This is CC-BY-NC-SA 4.0, not cc by. Apache  License 2.0 apache licenses"),
    (5, GRANT + "MIT License " * 3),
    (6, "permit licensed émit license mit licenseé"),
    (7, "mit license " * 3_000),
    (8, None),
    (9, "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. https://www.apache.org/licenses/LICENSE-2.0"),
    (None, "mit license"),
    (None, "gpl"),
    (1, "Released under the MIT License; see LICENSE. The mit license, MIT LICENSE!"),
    (1, "another text, all rights reserved"),
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        wanted = phrase.split()
        own = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
        places += own
        labels |= {label} if own else set()
    line = "".join(f" {word}" for word in words) + " "
    found = [
        (line[: m.start()].count(" "), line[: m.end()].count(" "), strength, -place, name)
        for place, (name, _, strength, pattern) in enumerate(licenses.signatures())
        for m in re.finditer(f" (?:{pattern})(?= )", line)
    ]

    def inside(a, b):
        return b[0] <= a[0] and b[1] >= a[1] and (b[2], b[1] - b[0], b[3]) > (a[2], a[1] - a[0], a[3])

    top = sorted(found, key=lambda a: a[1] - a[0])[-50:]  # the longest are enough to contain the rest, with those at the same place
    same: dict = {}
    for a in found:
        same.setdefault(a[:2], []).append(a)
    left = {a[4] for a in found if not any(inside(a, b) for b in [*top, *same[a[:2]], *(found if len(found) < 500 else [])])}
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels), sorted(left)


def test_licenses_by_plain_search(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in TEXTS], "doc_id long, text string, words string, place int").repartition(3)
    got = [(row.doc_id, row.n_words, row.n_base, row.first_word, row.last_word, sorted(row.base_labels), row.licenses) for row in licenses.find_licenses(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, *plain(text)) for i, text in TEXTS), key=str)


def test_stronger_and_longer_signatures_win(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    found = {row.doc_id: row for row in licenses.find_licenses(docs).where("doc_id > 1").collect()}
    assert found[2].licenses == ["GPL-3.0-or-later"] and found[2].score == 0.95
    assert found[9].licenses == ["Apache-2.0"] and found[9].score == 1
    assert found[3].licenses == ["GPL", "GPL-2.0-only"]
    assert found[8].score == 0 and found[8].n_words == 0


def test_odd_documents(spark, odd_docs, odd_rows, no_docs):
    assert licenses.find_licenses(odd_docs).count() == len(odd_rows)
    assert licenses.find_licenses(no_docs).count() == 0


def test_every_match_of_a_signature_holds_its_keyword():
    for _, keyword, _, pattern in licenses.signatures():
        demanded = {keyword[i : i + 3] for i in range(len(keyword) - 2)}
        assert all(demanded <= choice for choice in trigram_query(pattern)), pattern
