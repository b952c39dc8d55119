"""Score how likely a constant is to be a secret, using summary statistics over all of its characters.

The statistics are fixed-size and mergeable, so a concatenated constant can be scored without materializing it.
Materializing would be infeasible after a few lines of ``a = a + a``, where the length grows exponentially.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

_MIN_LENGTH = 6
_STRONG_ENTROPY_BITS = 64
# Cap lengths to avoid overflow. The cap is far above any length that could affect a score.
_LENGTH_CAP = 1e100

_COMMON_VALUE_PATTERN = re.compile(
    r"(?is)(.)\1*+|true|false|null|none|undefined|required|optional|(?:pass(?:word)?|secret|token)s?"
)
_TEMPLATE_PATTERN = re.compile(r"(?i)[<{\[%]|\$[{(A-Z_]")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)change_?me|your[ _-]|placeholder|redacted|x{4,}+|\*{3,}+|(?:bearer|basic) \Z"
)
_IDENTIFIER_OR_WORD_PATTERN = re.compile(r"[^\W\d](?:[^\W\d]|[.-])*+[!?:]*+")
_WORD_GAP_PATTERN = re.compile(r"(?<=\S) (?=\S)")


class LiteralStats(NamedTuple):
    """Statistics of a constant. Byte length and byte frequencies exclude placeholders such as ``xxxx``."""

    length: float
    byte_shares: np.ndarray
    gap_share: float
    has_filler: bool
    is_template: bool
    is_stock_word: bool
    is_bare_word: bool

    @classmethod
    def of(cls, text: str, quoted: bool) -> LiteralStats:
        content, n_placeholders = _PLACEHOLDER_PATTERN.subn("", text)
        data = np.frombuffer(content.encode(errors="replace"), np.uint8)
        return cls(
            length=len(data),
            byte_shares=(np.bincount(data, minlength=256) / max(len(data), 1)).astype(
                np.float32
            ),
            gap_share=len(_WORD_GAP_PATTERN.findall(content)) / max(len(data), 1),
            has_filler=n_placeholders > 0,
            is_template=bool(_TEMPLATE_PATTERN.match(text)),
            is_stock_word=bool(_COMMON_VALUE_PATTERN.fullmatch(text)),
            is_bare_word=not quoted
            and bool(_IDENTIFIER_OR_WORD_PATTERN.fullmatch(text)),
        )

    def followed_by(self, other: LiteralStats) -> LiteralStats:
        weight = self.length / max(self.length + other.length, 1)
        return LiteralStats(
            length=min(self.length + other.length, _LENGTH_CAP),
            byte_shares=weight * self.byte_shares + (1 - weight) * other.byte_shares,
            gap_share=weight * self.gap_share + (1 - weight) * other.gap_share,
            has_filler=self.has_filler or other.has_filler,
            is_template=self.is_template,
            is_stock_word=False,
            is_bare_word=self.is_bare_word and other.is_bare_word,
        )

    def plausibility(self) -> float:
        """Return a score from 0 (placeholder, sentence or unquoted word) to 1 (at least 64 bits of entropy)."""
        is_sentence = (
            self.gap_share > 1 / 12 and round(self.gap_share * self.length) > 3
        )
        if (
            self.length < _MIN_LENGTH
            or is_sentence
            or self.is_template
            or self.is_stock_word
            or self.is_bare_word
        ):
            return 0.0
        frequencies = self.byte_shares[self.byte_shares > 0]
        strength = min(
            -self.length
            * float(frequencies @ np.log2(frequencies))
            / _STRONG_ENTROPY_BITS,
            1.0,
        )
        # A long random key may contain a placeholder-like substring by chance.
        if self.has_filler and not (
            strength == 1 and self.byte_shares[ord("0") : ord("9") + 1].any()
        ):
            return 0.0
        return 0.6 + 0.4 * strength
