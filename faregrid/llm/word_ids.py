"""Token ids of texts by way of their different words.

Tokenizers whose tokens never reach over a boundary between words give a text
the ids of its words, one after another.  Most words of a corpus are repeats,
so each different word is encoded once and kept, up to a limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np

from faregrid.llm.texts import concat_ranges


#: Bytes or characters of text that are cut into words at a time.
GROUP_SIZE = 1 << 21


def in_groups(texts: list) -> Iterator[list]:
    """The texts in order, a few at a time, so that their words fit in memory; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_SIZE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class Codes(dict):
    """Numbers words as they are looked up for the first time; ``new`` lists those since it was last emptied."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, word: str | bytes) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class WordIds:
    """Looks up the ids of words and encodes those not seen yet.

    ``encode`` takes a list of different words and returns (order, ids,
    lengths): the words' positions in an order of its choice, all their ids in
    that order and how many belong to each.  Once more than ``limit`` words are
    held, only the half that was met first stays: common words come early.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray, np.ndarray]], limit: int):
        self.encode, self.limit = encode, limit
        self.codes = Codes()
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def forget(self) -> None:
        """Forget the words met last, and their ids."""
        known, self.codes = self.codes, Codes()
        self.codes.update(islice(known.items(), self.limit // 2))
        used = concat_ranges(self.starts[: len(self.codes)], self.lengths[: len(self.codes)])
        self.ids, self.lengths = self.ids[used], self.lengths[: len(self.codes)].copy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def texts(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (lists of words), joined, and the number of ids of each text."""
        if len(self.codes) > self.limit:
            self.forget()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        if self.codes.new:
            order, ids, lengths = self.encode(self.codes.new)
            starts = np.empty((2, len(order)), np.int64)
            starts[:, order] = len(self.ids) + np.cumsum(lengths) - lengths, lengths
            self.starts, self.lengths = np.r_[self.starts, starts[0]], np.r_[self.lengths, starts[1]]
            self.ids = np.concatenate([self.ids, ids])
            self.codes.new = []
        lengths = self.lengths[codes]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(sizes)]]
        return self.ids[concat_ranges(self.starts[codes], lengths)], np.diff(ends)
