"""Licence notices in documents, by matching statistics on a suffix automaton.

The automaton holds every run of words of the licence templates.  Streaming a
text's words through it gives, at each word, the longest run of template words
that ends there.  Long runs are chained, in template order, into spans that
cover a template more or less completely.  Notices and whole licence texts have
an automaton each, since a text's runs must be longer to mean anything.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldwork.llm.flat import ALPHANUMERIC, Texts, map_texts

#: Short forms that name a licence wherever they stand.
PHRASES = {"mit": ["under the mit license"], "apache-2": ["apache license version 2"], "cc-by-nc": ["cc by nc"]}

#: Opening sentences of the notices that the licences ask for, and common one-line references.
TEMPLATES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met",
            "bsd 2 clause license", "bsd 3 clause license", "2 clause bsd license", "3 clause bsd license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies",
            "under the isc license", "licensed under the isc license"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0",
              "mozilla public license version 2 0", "under the mozilla public license 2 0"],
    "cc0": ["to the extent possible under law has waived all copyright and related or neighboring rights to this work",
            "cc0 1 0 universal"],
}
#: Words that tell a licence from others with nearly the same notice: no span lacks one of them.
TELLING = {"apache-2": "apache 2", "bsd": "bsd", "isc": "isc", "mpl-2": "mozilla 2", "cc0": "cc0"}
for _label, _name, _version in (("gpl-2", "", "2"), ("gpl-3", "", "3"), ("lgpl-2.1", "lesser ", "2 1"), ("lgpl-3", "lesser ", "3"),
                                ("agpl-3", "affero ", "3")):
    TEMPLATES[_label] = [
        f"licensed under the gnu {_name}general public license version {_version}",
        f"you can redistribute it and or modify it under the terms of the gnu {_name}general public license as "
        f"published by the free software foundation either version {_version} of the license or any later version",
        f"gnu {_name}general public license version {_version}", f"gnu {_name}general public license v{_version}"]
    if " " not in _version:
        TEMPLATES[_label].append(f"gnu {_name}general public license v{_version} 0")
    TELLING[_label] = f"{_name}{_version} v{_version}"
TEMPLATES["gpl-3"].append("general public license version 2 or version 3")
for _label, _terms in (("cc-by", ""), ("cc-by-sa", "sharealike "), ("cc-by-nd", "noderivatives "), ("cc-by-nc", "noncommercial "),
                       ("cc-by-nc-sa", "noncommercial sharealike "), ("cc-by-nc-nd", "noncommercial noderivatives ")):
    TEMPLATES[_label] = [f"licensed under a creative commons attribution {_terms}{_edition} license"
                         for _edition in ("4 0 international", "3 0 unported")]
    TELLING[_label] = "attribution " + _terms
#: What stands after "SPDX-License-Identifier:" for each licence.
IDENTIFIERS = {"mit": ["MIT"], "apache-2": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "isc": ["ISC"], "mpl-2": ["MPL-2.0"],
               "gpl-2": ["GPL-2.0"], "gpl-3": ["GPL-3.0"], "lgpl-2.1": ["LGPL-2.1"], "lgpl-3": ["LGPL-3.0"], "agpl-3": ["AGPL-3.0"],
               "cc0": ["CC0-1.0"], "cc-by": ["CC-BY-4.0"], "cc-by-sa": ["CC-BY-SA-4.0"], "cc-by-nd": ["CC-BY-ND-4.0"],
               "cc-by-nc": ["CC-BY-NC-4.0"], "cc-by-nc-sa": ["CC-BY-NC-SA-4.0"], "cc-by-nc-nd": ["CC-BY-NC-ND-4.0"]}
#: Words that a whole text must hold where another licence has nearly the same text (the Affero licence is of November).
TEXT_TELLING = {"gpl-3": "29 june"}
LEAST_RUN = 3  # words in a run that can be part of a notice
LEAST_TEXT_RUN = 8  # words in a run that can be part of a whole licence text
LEAST_COVER = 0.7  # share of a template's words that a span must hold
SPAN = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("last", pa.int64()), ("cover", pa.float64())])


def license_texts() -> dict[str, list[str]]:
    """The whole texts of common licences, by label."""
    return {file.name.removesuffix(".txt"): [file.read_text(encoding="utf-8")]
            for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name) if file.name.endswith(".txt")}


class TemplateAutomaton:
    """Generalised suffix automaton of templates, with the places where each state's words end.

    ``entries`` have a label, whether the template is a phrase, whether only all
    of its words count, and its text.  Runs have ``least_run`` words or more.
    """

    def __init__(self, entries: Sequence[tuple[str, bool, bool, str]], telling: Mapping[str, str], least_run: int):
        self.least_run = least_run
        parsed = [Texts(pa.array([text])) for *_, text in entries]
        hashed = [t.hashes(t.runs(ALPHANUMERIC), fold=True) for t in parsed]
        self.words = np.unique(np.concatenate(hashed))
        #: Label, whether it is a phrase, number of words, whether only all of them count.
        self.entries = [(label, phrase, len(h), exact) for (label, phrase, exact, _), h in zip(entries, hashed)]
        #: Telling words before each place of each template.
        marks = [Texts(pa.array([telling.get(label, "")])) for label, *_ in entries]
        self.telling = [np.cumsum([0, *np.isin(h, t.hashes(t.runs(ALPHANUMERIC), fold=True))]).tolist() for h, t in zip(hashed, marks)]
        self.next, self.link, self.length = [{}], [-1], [0]
        sequences = [np.searchsorted(self.words, h).tolist() for h in hashed]
        #: Pairs of neighbours: a text's words that do not form one cannot be in the same run.
        self.pairs = np.unique([a * len(self.words) + b for sequence in sequences for a, b in zip(sequence, sequence[1:])])
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.ends, self.whole = [[] for _ in self.next], [[] for _ in self.next]
        for number, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence):
                state = above = self.next[state][word]
                while self.length[above] >= least_run:
                    self.ends[above].append((number, end))
                    above = self.link[above]
            if self.entries[number][3]:
                self.whole[state].append(number)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]  # phrases that end each state's words

    def _state(self, length: int, link: int, follow: dict) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the words of ``state`` and ``word``, cut off from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _runs(self, words: Sequence[int], at: int) -> list[tuple[int, int, int]]:
        """Template runs as (end, words, state): phrases wherever they end, others where they stop growing."""
        found, state, length = [], 0, 0
        for end, word in enumerate(words, at):
            follow = self.next[state].get(word)
            if follow is None and length >= self.least_run:
                found.append((end - 1, length, state))
            while follow is None and state:
                state = self.link[state]
                length = self.length[state]
                follow = self.next[state].get(word)
            state, length = (follow, length + 1) if follow is not None else (0, 0)
            if length >= self.least_run and any(self.entries[n][2] <= length for n in self.whole[state]):
                found.append((end, length, state))
        if length >= self.least_run:
            found.append((at + len(words) - 1, length, state))
        return found

    def spans(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Chains of a text's runs that cover a template, one for each place."""
        chains, done = {}, {}
        for end, length, state in runs:
            for number in self.whole[state]:
                if (size := self.entries[number][2]) <= length:
                    done[number, end - size + 1] = (end, 1.0)
            for number, last in self.ends[state]:
                _, _, size, exact = self.entries[number]
                if exact:
                    continue
                held = min(length, last + 1)
                first, begin = last - held + 1, end - held + 1
                chain = chains.get(number)  # (text begin, text end, template end, words held, telling ones)
                told = self.telling[number]
                if chain and chain[2] < last and chain[1] < end and begin - chain[1] <= size:
                    new = min(held, last - chain[2], end - chain[1])
                    chain = (chain[0], end, last, chain[3] + new, chain[4] + told[last + 1] - told[last + 1 - new])
                elif chain is None or end > chain[1] or held > chain[3]:
                    chain = (begin, end, last, held, told[last + 1] - told[first])
                chains[number] = chain
                if chain[3] >= LEAST_COVER * size and chain[4] == told[-1]:
                    done[number, chain[0]] = (end, chain[3] / size)
        return [{"label": self.entries[n][0], "phrase": self.entries[n][1], "first": first, "last": last, "cover": cover}
                for (n, first), (last, cover) in sorted(done.items(), key=lambda x: (x[0][1], x[0][0]))]

    def find(self, hashes: np.ndarray, first: np.ndarray) -> dict[int, list[dict]]:
        """Spans of each text that has any; the words of text k begin at ``first[k]``."""
        number = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[number] == hashes
        pair = number[:-1] * len(self.words) + number[1:]
        joined = known[:-1] & known[1:] & (self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair)
        cuts = first[(first > 0) & (first < len(hashes))]
        joined[cuts - 1] = False  # no run crosses from text to text
        edges = np.flatnonzero(np.diff(joined.astype(np.int8), prepend=0, append=0))
        begin, end = edges[::2], edges[1::2] + 1
        keep = end - begin >= self.least_run
        begin, end = begin[keep], end[keep]
        runs: dict[int, list] = {}
        for a, b, text in zip(begin.tolist(), end.tolist(), (np.searchsorted(first, begin, side="right") - 1).tolist()):
            if found := self._runs(number[a:b].tolist(), a - int(first[text])):
                runs.setdefault(text, []).extend(found)
        return {text: spans for text, found in runs.items() if (spans := self.spans(found))}


def _closest(spans: list[dict]) -> list[dict]:
    """Of spans that overlap, the one that covers its template best."""
    kept: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["first"], -s["cover"])):
        if not kept or span["first"] > kept[-1]["last"]:
            kept.append(span)
        elif span["cover"] > kept[-1]["cover"]:
            kept[-1] = span
    return kept


class LicenseScanner:
    """Finds phrases, notices, identifiers and whole licence texts."""

    def __init__(self, phrases: Mapping[str, Sequence[str]] = PHRASES, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                 telling: Mapping[str, str] = TELLING, identifiers: Mapping[str, Sequence[str]] = IDENTIFIERS,
                 texts: Mapping[str, Sequence[str]] | None = None):
        tagged = {label: [f"SPDX-License-Identifier: {name}" for name in names] for label, names in identifiers.items()}
        texts = license_texts() if texts is None else texts
        entries = lambda group, phrase, exact: [(label, phrase, exact, text) for label, some in group.items() for text in some]
        self.notices = TemplateAutomaton(entries(phrases, True, True) + entries(tagged, False, True) + entries(templates, False, False),
                                         telling, LEAST_RUN)
        self.texts = TemplateAutomaton(entries(texts, False, False), TEXT_TELLING, LEAST_TEXT_RUN) if texts else None

    def scan(self, column: pa.Array) -> dict:
        """Number of words and licence spans of each text of an Arrow array."""
        texts = Texts(column)
        words = texts.runs(ALPHANUMERIC)
        hashes = texts.hashes(words, fold=True)
        found = self.notices.find(hashes, words.first)
        for text, spans in (self.texts.find(hashes, words.first) if self.texts else {}).items():
            found[text] = sorted(found.get(text, []) + _closest(spans), key=lambda s: s["first"])
        return {"n_words": words.counts, "spans": pa.array([found.get(i, []) for i in range(len(texts))], pa.list_(SPAN))}


def license_spans(docs: DataFrame, scanner: LicenseScanner | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``spans`` for every document, over its whole text.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; the case of A-Z does not matter.  A span has the licence's
    ``label``, whether it is a ``phrase``, its ``first`` and ``last`` word
    (from 0) and the share of the template that it covers.  A null or empty
    text has no words and no spans; repeated rows are scanned each.
    """
    scanner = scanner or LicenseScanner()
    return map_texts(docs, key, text, "n_words long, spans array<struct<label: string, phrase: boolean, first: long, last: long, cover: double>>",
                     scanner.scan)
