"""Counts over words, lines and signs of each text in a slice."""

from __future__ import annotations

import numpy as np

from salesmart.llm.textbatch import ASCII_SPACE, HASH_BITS, Texts, per_document, shingles, span_hashes, windows

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_NO_BREAK = np.arange(256) != 0x0A
_LOW = np.uint64((1 << HASH_BITS) - 1)


def _packed(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (docs.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes & _LOW)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per document:

    n_words: runs without ASCII white space; word_chars: characters in them;
    n_symbols: signs such as # or |; n_dup_lines: lines with a word that equal
    an earlier line; n_repeat_words: words inside a window of three words that
    the text holds twice or more, its first occurrence included.
    """
    data = texts.data
    starts, ends, ranges = texts.spans(~ASCII_SPACE)
    prefix = texts.prefix()

    found, at = windows(span_hashes(prefix, starts, ends), ranges, 3)
    packed = _packed(np.searchsorted(ranges, at, "right") - 1, found)
    order = np.argsort(packed)
    equal = packed[order[1:]] == packed[order[:-1]]
    again = at[order[np.append(equal, False) | np.insert(equal, 0, False)]] if len(at) else at
    repeated = np.zeros(len(starts), bool)
    for i in range(3):
        repeated[again + i] = True

    line_starts, line_ends, line_ranges = texts.spans(_NO_BREAK)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    docs = np.repeat(np.arange(len(texts)), np.diff(line_ranges))[with_word]
    lines = _packed(docs, span_hashes(prefix, line_starts[with_word], line_ends[with_word]))
    distinct = np.bincount((np.unique(lines) >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(texts))
    return {
        "n_words": np.diff(ranges),
        "word_chars": per_document(((data & 0xC0) != 0x80) & ~ASCII_SPACE[data], texts.offsets),
        "n_symbols": per_document(SYMBOLS[data], texts.offsets),
        "n_dup_lines": np.bincount(docs, minlength=len(texts)) - distinct,
        "n_repeat_words": per_document(repeated, ranges),
    }


def shape(texts: Texts, counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row of measures of form per document: length, repetition, signs and letter case."""
    data = texts.data
    starts, ends, ranges = texts.spans(~ASCII_SPACE)
    _, sets = shingles(span_hashes(texts.prefix(), starts, ends), ranges, 1)
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(np.diff(texts.offsets), 1)
    share = lambda table: per_document(table[data], texts.offsets) / chars
    b = np.arange(256)
    upper, lower = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122)
    return np.stack([
        np.log1p(counts["n_words"]) / 5, np.minimum(counts["word_chars"] / words, 30) / 10, np.diff(sets) / words,
        counts["n_repeat_words"] / words, np.minimum(counts["n_dup_lines"] / words * 10, 2), np.sqrt(share(SYMBOLS)),
        np.sqrt(share(upper)), share(upper) > 2 * share(lower), np.sqrt(share((b >= 48) & (b <= 57))),
        np.sqrt(share(np.isin(b, np.frombuffer(b"!?", np.uint8)))), np.sqrt(share(b == 0x0A)), counts["n_words"] == 0,
    ], axis=1).astype(np.float64)
