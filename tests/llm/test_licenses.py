"""Licence notices as projects write them, and phrases against a plain search."""

import re

import numpy as np
import pyarrow as pa

from fieldwork.llm import licenses

# Notices in common use, put together for the test.
NOTICES = {
    "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache-2", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "SPDX-License-Identifier: Unheard-Of": "", "GNU General Public License v3.0": "gpl-3", "GNU General Public License v2.0": "gpl-2",
    "GNU Affero General Public License v3": "agpl-3", "the GNU General Public License, version 2 or version 3": "gpl-2,gpl-3",
    "licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
    "above copyright notice and this permission notice appear in all copies.": "isc",
    "BSD 3-Clause License": "bsd", "The 2-Clause BSD License": "bsd", "the general public is licensed to use version 3 of the software": "",
}


def test_usual_notices_get_their_labels():
    spans = licenses.LicenseScanner().scan(pa.array(list(NOTICES)))["spans"].to_pylist()
    got = {text: ",".join(sorted({s["label"] for s in found})) for text, found in zip(NOTICES, spans)}
    assert got == NOTICES


def test_phrases_are_found_at_every_place():
    draw = np.random.default_rng(6)
    words = "Under the MIT license Apache LICENSE version 2 cc by nc é".split()
    texts = ["".join(w + sep for w, sep in zip(draw.choice(words, 300), draw.choice([" ", "-", ", ", "\n"], 300))) for _ in range(60)]
    texts = [t.replace("é", "under the MIT license") if k % 2 else t for k, t in enumerate(texts)]
    spans = licenses.LicenseScanner().scan(pa.array(texts))["spans"].to_pylist()
    for text, found in zip(texts, spans):
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = {(label, k) for label, phrases in licenses.PHRASES.items() for phrase in phrases
                for k in range(len(split)) if split[k: k + len(phrase.split())] == phrase.split()}
        assert {(s["label"], s["first"]) for s in found if s["phrase"]} == want


def labels(texts: list[str]) -> list[set[str]]:
    return [{s["label"] for s in found} for found in licenses.LicenseScanner().scan(pa.array(texts))["spans"].to_pylist()]


def test_whole_texts_are_found_inside_others_and_with_changes():
    draw, known = np.random.default_rng(8), licenses.license_texts()
    for label, (text,) in known.items():
        body = text.split()
        for at in draw.integers(len(body) // 4, len(body), len(body) // 60):
            body[at] = "changed"
        before = " ".join(f"w{k}" for k in draw.integers(0, 9999, 500))
        found = licenses.LicenseScanner(phrases={}, templates={}, identifiers={"none": ["none"]}).scan(
            pa.array([f"{before} {' '.join(body)} {before}", " ".join(body[: len(body) // 2]), before]))["spans"].to_pylist()
        assert [s["label"] for s in found[0]] == [label] and found[1] == found[2] == []
        assert 500 <= found[0][0]["first"] < 530 and 0.7 <= found[0][0]["cover"] < 1


def test_a_text_like_another_licence_gets_the_closest_label():
    known = licenses.license_texts()
    assert "lgpl-2" not in labels(known["lgpl-2.1"])[0] and "lgpl-2.1" not in labels(known["lgpl-2"])[0]
    # The Affero licence's text differs from the general one's by its title, date and one section; made up from it for the test.
    affero = known["gpl-3"][0].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC").replace("GNU General Public", "GNU Affero General Public").replace(
        "29 June 2007", "19 November 2007")
    assert labels([affero]) == [{"agpl-3"}]
    two_clauses = re.sub(r"3\. Neither.*?permission\.", "", known["bsd"][0], flags=re.S)
    assert labels([two_clauses]) == [{"bsd"}]
