"""Licence text in documents, by matching statistics from a generalised suffix automaton.

The automaton holds every run of words of all templates. Read along a document it gives, for each
word, the longest run ending there that some template has. Long runs that follow each other as in
a template are chained into spans; a span that covers enough of a template names its licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.words import ALPHANUMERIC, hash_of, pieces, window_hashes, words_of

#: Labels of phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and opening terms of common licences, with their labels.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
            "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "this work is licensed under the creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "this work is licensed under the creative commons attribution sharealike 4 0 international license"),
    ("cc-by", "this work is licensed under the creative commons attribution 4 0 international license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

_SHORTEST = 4  # words; shorter common runs are chance


class SuffixAutomaton:
    """All runs of words of several templates. ``ends[state]`` maps a template to where the state's longest run first ends in it."""

    def __init__(self, templates: Sequence[Sequence[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(templates):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                state = last
                while state > 0 and number not in self.ends[state]:
                    self.ends[state][number] = at + 1
                    state = self.link[state]

    def _state(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.ends.append({} if copied is None else dict(self.ends[copied]))
        self.length.append(length)
        self.link.append(0 if copied is None else self.link[copied])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the run that ``state`` and ``word`` make; parted from a longer one if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, target)
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word, self.next[state][word]) if state >= 0 else 0
        return new

    def runs(self, words: Sequence[int]) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Maximal common runs as ``(end, length, ends)``: those that the next word does not prolong."""
        state, length = 0, 0
        for at, word in enumerate(words):
            before, size = state, length
            while state > 0 and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                state, length = 0, 0
            if size and length <= size:
                yield at, size, self.ends[before]
        if length:
            yield len(words), length, self.ends[state]


def chained(runs: Iterator[tuple[int, int, dict[int, int]]], gap: int = 12) -> list[tuple[int, int, int, int]]:
    """Join runs that follow each other in document and template: ``(template, start, end, covered words)``."""
    spans: list[tuple[int, int, int, int]] = []
    open_: dict[int, tuple[int, int, int, int]] = {}  # template: start, end, end in the template, covered
    for end, length, places in runs:
        if length < _SHORTEST:
            continue
        for template, place in places.items():
            start, last, at, covered = open_.get(template, (0, -gap - 1, 0, 0))
            if end - length - last <= gap and place > at and covered:
                open_[template] = (start, end, place, covered + min(length, place - at, end - last))
            else:
                if covered:
                    spans.append((template, start, last, covered))
                open_[template] = (end - length, end, place, length)
    return spans + [(template, start, last, covered) for template, (start, last, _, covered) in open_.items()]


def scan_licences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, share: float = 0.75) -> DataFrame:
    """Find licence phrases and template spans in every row.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans``.
    The base columns count every place of a phrase. A span names its licence if it covers ``share``
    of a template; ``score`` is the largest such share, and 1 where a phrase stands. Texts that are
    null or without words have no places, empty labels and score 0.
    """
    kind = dict(docs.dtypes)[doc_id]
    words = sorted({word for _, body in templates for word in body.split()})
    codes = {int(h): i for i, h in enumerate(hash_of(words))}
    bodies = [[codes[int(h)] for h in hash_of(body.split())] for _, body in templates]
    automaton = SuffixAutomaton(bodies)
    seeds = np.unique(np.concatenate([window_hashes(hash_of(body.split()), _SHORTEST) for _, body in templates]))
    places = [(len(phrase.split()), window_hashes(hash_of(phrase.split()), len(phrase.split()))[0], label) for phrase, label in phrases.items()]
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))

    def spans_of(hashes: np.ndarray, seeded: np.ndarray) -> list[dict]:
        """Spans of one document, read only where a run of the shortest length is known to stand."""
        known, found = np.zeros(len(hashes), bool), []
        for i in range(_SHORTEST):
            known[seeded + i] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        runs = ((start + end, length, ends) for start, stop in edges.reshape(-1, 2).tolist()
                for end, length, ends in automaton.runs([codes.get(h, -1) for h in hashes[start:stop].tolist()]))
        for template, start, end, covered in chained(runs):
            found.append({"label": templates[template][0], "start": start, "end": end, "share": min(1.0, covered / len(bodies[template]))})
        return [x for x in found if x["share"] >= share]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = words_of(batch.column("text"), ALPHANUMERIC)
            doc_of = lambda at, size: (at := at[at + size <= found.bounds[np.searchsorted(found.bounds, at, "right")]], np.searchsorted(found.bounds, at, "right") - 1)
            base: dict[int, list[tuple[int, str]]] = {}
            for size, key, label in places:
                for at, doc in zip(*map(np.ndarray.tolist, doc_of(np.flatnonzero(window_hashes(found.hashes, size) == key), size)), strict=True):
                    base.setdefault(doc, []).append((at - int(found.bounds[doc]), label))
            windows = window_hashes(found.hashes, _SHORTEST)
            near = np.minimum(np.searchsorted(seeds, windows), len(seeds) - 1)
            at, docs_of = doc_of(np.flatnonzero(seeds[near] == windows), _SHORTEST)
            spans = {int(doc): spans_of(found.hashes[found.bounds[doc] : found.bounds[doc + 1]], at[docs_of == doc] - found.bounds[doc]) for doc in np.unique(docs_of)}
            rows = []
            for doc in range(batch.num_rows):
                own, more = base.get(doc, []), spans.get(doc, [])
                labels = {label for _, label in own}
                rows.append((len(own), min(own)[0] if own else None, max(own)[0] if own else None, ",".join(sorted(labels)),
                             ",".join(sorted(labels | {x["label"] for x in more})), max([x["share"] for x in more] + [1.0] * bool(own), default=0.0), more))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), span_type]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.bounds)), *(pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
             "spans array<struct<label string, start long, end long, share double>>")
