"""Toxicity by compression distance: two zstandard dictionaries, one for each kind of text.

A word that the toxic dictionary holds and the ordinary one lacks costs fewer bytes with the
former. What is saved is added up over windows of words, and a logistic curve fitted on labelled
documents turns the savings of a text into a score.

Dictionaries hold words that stand in many different contexts, so that copies of one text do not
fill them. Words common to both kinds fill the same places in both: any other word then costs
about the same with either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from keyloom.llm.labelled import fit_logistic, sample, scored, sigmoid
from keyloom.llm.words import ALPHANUMERIC, Numbered, mix, pieces, text_bytes, word_spans

_LEVEL = 7
_NOISE = 2  # bytes; smaller savings are chance
_CACHED_WORDS = 3_000_000


class Savings:
    """Bytes that the toxic dictionary saves over the ordinary one, word by word."""

    def __init__(self, ordinary: bytes, toxic: bytes, frame: bytes) -> None:
        self.frame = frame
        self.both = []
        for content in (ordinary, toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=_LEVEL)
            self.both.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
        self.known, self.saved = Numbered(), np.zeros(0, np.int8)

    def of_word(self, word: bytes) -> int:
        """Words are compressed before a fixed phrase of both dictionaries: the last bytes of a block never match."""
        framed = b" " + word + self.frame
        ordinary, toxic = (len(x.compress(framed)) for x in self.both)
        return max(min(ordinary - toxic, 100), 0)

    def features(self, texts: pa.Array, window: int) -> np.ndarray:
        """For each text: the most saved in a window, the saved bytes in all, and those per 100 words."""
        raw, offsets = text_bytes(texts)
        hashes, starts, ends = word_spans(raw, offsets, ALPHANUMERIC)
        if len(self.known) > _CACHED_WORDS:
            self.known, self.saved = Numbered(), np.zeros(0, np.int8)
        numbers, new = self.known(hashes)
        self.saved = np.concatenate([self.saved, np.array([self.of_word(raw[starts[i] : ends[i]].tobytes().lower()) for i in new], np.int8)])
        saved = self.saved[numbers].astype(np.int64)
        saved[saved < _NOISE] = 0
        total = np.concatenate([[0], np.cumsum(saved)])
        bounds = np.searchsorted(starts, offsets)
        found = np.zeros((len(texts), 3))
        sums = np.diff(total[bounds])
        for i in np.flatnonzero(sums):
            own = total[bounds[i] : bounds[i + 1] + 1]
            most = (own[window:] - own[:-window]).max() if len(own) > window else sums[i]
            found[i] = np.log1p(most), np.log1p(sums[i]), np.log1p(100 * sums[i] / (len(own) + 20))
        return found


def dictionaries(texts: pa.Array, labels: np.ndarray, share: float, contrast: float) -> tuple[bytes, bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary, and the phrase that closes both.

    A word counts once for each different word before it. It enters if it has ``share`` times as
    many contexts as its kind has texts, and enters one dictionary alone if that rate is
    ``contrast`` times the other kind's.
    """
    raw, offsets = text_bytes(texts)
    hashes, starts, ends = word_spans(raw, offsets, ALPHANUMERIC)
    kind = np.repeat(labels, np.diff(np.searchsorted(starts, offsets)))
    pairs = mix(np.concatenate([np.zeros(1, np.uint64), hashes])[:-1] + np.uint64(1)) ^ hashes
    words, first = np.unique(hashes, return_index=True)
    rates = np.zeros((2, len(words)))
    for value in (0, 1):
        own = np.flatnonzero(kind == value)
        contexts = own[np.unique(pairs[own], return_index=True)[1]]
        rates[value] = np.bincount(np.searchsorted(words, hashes[contexts]), minlength=len(words)) / max((labels == value).sum(), 1)
    listed = lambda which: [raw[starts[i] : ends[i]].tobytes().lower() for i in first[which]]
    alone = [(rates[value] >= share) & (rates[value] > contrast * rates[1 - value]) for value in (0, 1)]
    common = np.flatnonzero((rates.max(axis=0) >= share) & ~alone[0] & ~alone[1])
    common = listed(common[np.argsort(rates[:, common].sum(axis=0), kind="stable")])
    frame = b" " + b" ".join([b"and", b"so", b"on", b"then", *common][-6:][::-1]) + b" "
    ordinary, toxic = (b" " + b" ".join([*sorted(listed(alone[value])), *common]) + frame for value in (0, 1))
    return ordinary, toxic, frame


def score_toxicity(docs: DataFrame, labels: DataFrame, *, learn: Column, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   per_class: int = 1500, max_chars: int = 50_000, share: float = 0.04, contrast: float = 4.0, window: int = 64,
                   carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns and ``score`` for every row, from 0 to 1.

    The dictionaries and the curve are learned from at most ``per_class`` documents of each label
    for which ``learn`` holds, none longer than ``max_chars``. Null and wordless texts save nothing
    and get the score of a text without toxic words. Without any label all scores are 0.
    """
    known = sample(docs, labels, label=label, learn=learn, doc_id=doc_id, text=text, per_class=per_class, max_chars=max_chars).toArrow().combine_chunks()
    texts, marks = known["text"], np.asarray(known["label"], np.int64)
    contents = dictionaries(texts, marks, share, contrast)
    curve = np.zeros(4)
    if len(marks):
        savings = Savings(*contents)
        curve = fit_logistic(np.concatenate([savings.features(x.column("text"), window) for x in pieces(iter(known.to_batches()), "text")]), marks, np.asarray(known["weight"]))

    marked = len(marks) > 0

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        savings = Savings(*contents)
        return lambda texts: sigmoid(savings.features(texts, window) @ curve[:-1] + curve[-1]) if marked else np.zeros(len(texts))

    return scored(docs, scorer, carry=carry, text=text)
