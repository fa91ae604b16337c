"""Words of whole texts as arrays, computed batch by batch.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return), with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd 64-bit multipliers of the murmur finaliser.
_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that parts of them are usable on their own."""
    h = h ^ (h >> np.uint64(33))
    h = h * _M1
    h = h ^ (h >> np.uint64(33))
    h = h * _M2
    return h ^ (h >> np.uint64(33))


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of a batch of texts in order, and how many each text has.

    A null text has no words.  The words come dictionary-encoded, so work
    per distinct word is done once per batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    counts = np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(lists))
    return counts, words.filter(filled).dictionary_encode()


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit hash of each distinct word, in dictionary order."""
    distinct = words.dictionary.to_numpy(zero_copy_only=False).astype(object)
    if not len(distinct):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(distinct, categorize=False)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has the empty set.
    """
    counts, words = split_words(texts)
    hashes = word_hashes(words)[words.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    rolled = hashes.copy()
    for step in range(1, size):
        if len(hashes) > step:
            rolled[:-step] = (rolled[:-step] ^ (rolled[:-step] >> np.uint64(29))) * _M1 + hashes[step:]
    rolled = mix(rolled)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(rolled[start : start + n - size + 1]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[start : start + n]:
                with np.errstate(over="ignore"):
                    whole = (whole ^ (whole >> np.uint64(31))) * _M2 + h
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        start += n
    return sets
