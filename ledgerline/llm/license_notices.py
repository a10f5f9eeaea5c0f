"""Licence notices in documents, found with a suffix automaton of licence texts.

The automaton accepts every run of words of every licence template. A document
is streamed through it word by word, which gives the matching statistics: for
each word, how many words up to it stand together in some template. Long
matches of one template are chained, in order and with small gaps, into the
span of the document that the template covers.

A few phrases name a licence wherever they stand. They are templates too, and
each place is read off the automaton: a match that ends with the phrase.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.word_arrays import NOT_ALPHANUMERIC, hash_words, run_starts, small_batches

#: Phrases that name a licence, in lower case.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening or characteristic sentences of common licence notices.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so. Released under the MIT License.",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version. This work is licensed under the GNU General Public License, version 3.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "Lesser General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under "
    "CC BY 4.0.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. "
    "Licensed under CC BY-NC 4.0.",
}
#: Words of a match worth chaining, words that may lie between two of them, and words a notice covers at least.
LEAST_MATCH, MOST_GAP, LEAST_COVER = 4, 6, 6

SCANNED = (
    "doc_id bigint, n_words bigint, phrases array<struct<start: bigint, label: string>>, "
    "notices array<struct<start: bigint, n_words: bigint, covered: bigint, label: string>>"
)


class _State(NamedTuple):
    length: int
    link: int
    steps: dict[int, int]


class SuffixAutomaton:
    """Accepts every run of words of several sequences; a state is a set of equal end places."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0, -1, {})]
        self.owners: list[set[int]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for word in sequence:
                last = self._extend(last, word)
            state = 0
            for word in sequence:  # every prefix, and with it all that ends there
                state = self.states[state].steps[word]
                above = state
                while above > 0 and number not in self.owners[above]:
                    self.owners[above].add(number)
                    above = self.states[above].link

    def _add(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.states.append(_State(length, link, steps))
        self.owners.append(set())
        return len(self.states) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Set apart those runs of ``target`` that end a longer match only by way of ``state``."""
        if self.states[target].length == self.states[state].length + 1:
            return target
        copy = self._add(self.states[state].length + 1, self.states[target].link, dict(self.states[target].steps))
        self.states[target] = self.states[target]._replace(link=copy)
        while state >= 0 and self.states[state].steps.get(word) == target:
            self.states[state].steps[word] = copy
            state = self.states[state].link
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.states[last].steps:
            return self._split(last, word, self.states[last].steps[word])
        new, state = self._add(self.states[last].length + 1, 0, {}), last
        while state >= 0 and word not in self.states[state].steps:
            self.states[state].steps[word] = new
            state = self.states[state].link
        if state >= 0:
            link = self._split(state, word, self.states[state].steps[word])
            self.states[new] = self.states[new]._replace(link=link)
        return new

    def stream(self, words: list[int]):
        """After each word: the state, and the length of the longest run of a sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.states[state].steps:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].steps:
                state, length = self.states[state].steps[word], length + 1
            yield state, length


class Scanner:
    """Licence phrases and notices in the words of a document."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        texts = [*phrases, *templates.values()]
        words = hash_words(pa.array(texts), NOT_ALPHANUMERIC, fold_case=True)
        sequences = [words.hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.labels = [*phrases.values(), *templates]
        self.templates = range(len(phrases), len(texts))
        self.automaton = SuffixAutomaton(sequences)
        self.vocabulary = np.unique(words.hashes)
        self.shortest = min(LEAST_MATCH, *(len(sequences[k]) for k in range(len(phrases))))
        # the states whose runs end with a phrase lie below the phrase's own state
        self.phrases = defaultdict(list)
        links = [s.link for s in self.automaton.states]
        for number in range(len(phrases)):
            size = len(sequences[number])
            own = [state for state, _ in self.automaton.stream(sequences[number])][-1]
            for state in range(len(links)):
                above = state
                while above > 0 and above != own:
                    above = links[above]
                if above == own:
                    self.phrases[state].append((size, self.labels[number]))

    def scan(self, words: list[int], first: int):
        """Phrases as (start, label) and matches as (template, start, end), in the order of their ends."""
        phrases, matches = [], []
        seen = [*self.automaton.stream(words), (0, 0)]
        for at, (state, length) in enumerate(seen[:-1]):
            for size, label in self.phrases.get(state, ()):
                if length >= size:
                    phrases.append((first + at + 1 - size, label))
            if length >= LEAST_MATCH and seen[at + 1][1] <= length:
                owners = [k for k in self.automaton.owners[state] if k in self.templates]
                matches += [(k, first + at + 1 - length, first + at + 1) for k in owners]
        return phrases, matches

    def chain(self, matches):
        """Matches of one template with small gaps as one notice: start, length, words covered, label."""
        notices = []
        by_template = defaultdict(list)
        for template, start, end in matches:
            by_template[template].append((start, end))
        for template, spans in by_template.items():
            begin = reach = covered = None
            for start, end in [*sorted(spans), (float("inf"), 0)]:
                if begin is None or start > reach + MOST_GAP:
                    if begin is not None and covered >= LEAST_COVER:
                        notices.append((begin, reach - begin, covered, self.labels[template]))
                    begin, reach, covered = start, start, 0
                covered += max(0, end - max(start, reach))
                reach = max(reach, end)
        return sorted(notices)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists every place of a licence phrase, ``notices`` the spans that
    a template covers, with the number of words that match. Words are runs of
    ASCII letters (in any case), digits and all non-ASCII characters; places
    count words from 0. Only ``doc_id`` and ``text`` are read. Null and empty
    texts have no words and empty lists. An empty table gives no rows.
    """
    scanner = Scanner(phrases, templates)

    def scan(batches):
        for batch in small_batches(batches):
            words = hash_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            rows = words.documents()
            # only runs of template words can match; all others would lead back to the start state
            known = np.searchsorted(scanner.vocabulary, words.hashes)
            known = np.flatnonzero(scanner.vocabulary[np.minimum(known, len(scanner.vocabulary) - 1)] == words.hashes)
            new = run_starts(known - np.arange(len(known)), rows[known])
            sizes = np.diff(np.append(new, len(known)))
            found = [([], []) for _ in range(batch.num_rows)]
            for k in np.flatnonzero(sizes >= scanner.shortest):
                at = int(known[new[k]])
                row = int(rows[at])
                places, matches = scanner.scan(words.hashes[at : at + sizes[k]].tolist(), at - int(words.bounds[row]))
                found[row][0].extend(places)
                found[row][1].extend(matches)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "n_words": n_words,
                        "phrases": [{"start": s, "label": x} for s, x in places],
                        "notices": [
                            {"start": s, "n_words": n, "covered": c, "label": x}
                            for s, n, c, x in (scanner.chain(matches) if matches else ())
                        ],
                    }
                    for doc_id, n_words, (places, matches) in zip(
                        batch.column("doc_id").to_pylist(), np.diff(words.bounds).tolist(), found, strict=True
                    )
                ],
                schema=OUT,
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, SCANNED
    )


OUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
        (
            "notices",
            pa.list_(
                pa.struct(
                    [("start", pa.int64()), ("n_words", pa.int64()), ("covered", pa.int64()), ("label", pa.string())]
                )
            ),
        ),
    ]
)
