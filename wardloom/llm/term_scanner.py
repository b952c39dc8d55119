"""Count vocabulary terms directly in raw text with an Aho-Corasick automaton.

A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with ASCII letters lowercased. The
automaton scans UTF-8 bytes in which every separator has been replaced by a space. Each pattern is a term with a space
on both sides, so it cannot match inside a longer term, and adjacent matches can share a space.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Texts are concatenated and scanned in one pass. Each is terminated by a newline, which normalized text never contains.
_END_OF_TEXT = -1

# pyahocorasick traverses its trie recursively, so longer terms are looked up in a dict instead of the automaton.
_MAX_KEY_BYTES = 1024


class TermCounts(NamedTuple):
    """Each text's length in terms, plus sparse (text, term, frequency) counts of vocabulary terms, ordered by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


class TermScanner(NamedTuple):
    """Finds vocabulary terms in texts, identifying each term by its vocabulary index."""

    automaton: ahocorasick.Automaton
    long_terms: dict[bytes, int]
    n_terms: int

    def count(self, texts: Sequence[bytes]) -> TermCounts:
        normalized = b"".join(
            b" %b \n" % text.translate(_NORMALIZATION_TABLE) for text in texts
        )
        match_ids = np.fromiter(
            map(itemgetter(1), self.automaton.iter(normalized.decode("latin-1"))),
            np.int64,
        )
        is_text_end = match_ids == _END_OF_TEXT
        hits = (np.cumsum(is_text_end) * self.n_terms + match_ids)[~is_text_end]

        data = np.frombuffer(normalized, np.uint8)
        text_ends = np.flatnonzero(data == ord("\n"))
        starts, ends = (np.flatnonzero(np.diff(data > ord(" "))) + 1).reshape(-1, 2).T
        long_hits = [
            np.searchsorted(text_ends, starts[i]) * self.n_terms + term_id
            for i in np.flatnonzero(ends - starts > _MAX_KEY_BYTES)
            if (term_id := self.long_terms.get(normalized[starts[i] : ends[i]]))
            is not None
        ]
        text_term_keys, frequencies = np.unique(
            np.append(hits, np.array(long_hits, np.int64)), return_counts=True
        )
        lengths = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        return TermCounts(
            lengths, *np.divmod(text_term_keys, self.n_terms), frequencies
        )


def extract_terms(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def build_scanner(vocabulary: Sequence[bytes]) -> TermScanner:
    automaton = ahocorasick.Automaton()
    long_terms = {}
    automaton.add_word("\n", _END_OF_TEXT)
    for term_id, term in enumerate(vocabulary):
        if len(term) > _MAX_KEY_BYTES:
            long_terms[term] = term_id
        else:
            automaton.add_word(f" {term.decode('latin-1')} ", term_id)
    automaton.make_automaton()
    return TermScanner(automaton, long_terms, len(vocabulary))
