"""Extract the constants assigned to names in source code and configuration embedded in arbitrary text.

The input may be prose mixed with snippets in any language, so no whole-file grammar applies. A single left-to-right
pass finds each assignment head (a name and its operator), and the value after each head is parsed once. A value may
contain nested assignments, as in a connection string. Such values are split into segments at the nested heads, and
values with a common suffix share segments. This keeps the lexer linear without limiting length or nesting depth.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_.-]*+"
_WORD_START = r"(?<![A-Za-z0-9_.-])"
_EQUALS = r"[ \t]*+=(?![=>])"

# The first matched group is the target. In ``name: type = v``, the ``typed`` group extends up to the value.
_ASSIGNMENT_TARGET = re.compile(
    "|".join(
        [
            rf"(?:#define[ \t]++|ENV[ \t]++|{_WORD_START}--)({_IDENTIFIER})[ \t]++(?![=:])",
            rf"<({_IDENTIFIER})>",
            rf"""\(["']({_IDENTIFIER})["'],""",
            r"(?<![A-Za-z0-9_])((?:set|with)_?[A-Za-z][A-Za-z0-9_]*+)(?=\()",
            rf"""{_WORD_START}[0-9.-]*+({_IDENTIFIER})["']?\]?(?:(?:[ \t]++string|\[\])?{_EQUALS}|[ \t]*+(?:=>|:=|:(?!:)"""
            rf"(?=(?P<typed>[ \t]*+&?[A-Za-z][\w.\[\]]*+{_EQUALS})?)))",
            r"(?<=:)//[A-Za-z0-9_.%-]*+:",
        ]
    )
)
# Every assignment head contains one of these tokens. Compatible with both Python and RE2.
ASSIGNMENT_PREFILTER = r"[=:(<]|--|#define|ENV"

# Skipped before a value: parentheses, and line breaks if followed by a string or by a line with a single indented word.
_VALUE_PREFIX = re.compile(
    r"""(?:[\s(]|\\\r?\n)*+(?=[bfru]{0,2}["'`])|[ \t]*+\r?\n[ \t]++(?=[^\s:=]++=*+[ \t\r]*+$)|[ \t(]*+""",
    re.MULTILINE,
)
_VALUE_OPENER = re.compile(
    r"""[bfru]{0,2}(?P<quote>"{3}|'{3}|["'`])|[|>][+-]?[ \t]*+\r?(?P<block>\n)\s*+|(?:Bearer |Basic )?"""
)
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\|)\s*+|[ \t]*+\.\.?[ \t]++|(?<=["'])(?:\s|\\\r?\n)++(?=["'])"""
)
_KEY_SEPARATOR = re.compile(r"[ \t]*+(?::|=>)")

# Group 1 matches a literal's terminator. The other alternative skips false terminators in escapes and interpolations.
_UNQUOTED_VALUE_END = re.compile(r"""\$\{\w++\}|([\s"'`,;&<>(){}\[\]])""")
_PASSWORD_END = re.compile(r"([\s/@])")
_STRING_END_PATTERNS = {quote: re.compile(rf"\\.|([{quote}\n])") for quote in "\"'`"}
_STRING_END_PATTERNS |= {quote * 3: re.compile(f"({quote * 3})") for quote in "\"'"}

_REFERENCE_PATTERN = re.compile(r"[$#]?\{(\w++)\}|\$(\w++)|%\((\w++)\)s")
_LINE_PATTERN = re.compile(r"^([ \t]*+)\S.*+", re.MULTILINE)


@dataclass(frozen=True, eq=False, slots=True)
class ConstantNode:
    """A constant value: either a leaf with the source span ``place``, or the concatenation of two ``parts``."""

    place: tuple[int, int] | None = None
    parts: tuple[ConstantNode, ...] = ()
    quoted: bool = False


class Assignment(NamedTuple):
    target: str
    value: ConstantNode


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield each constant assignment in source order, resolving references to earlier assignments.

    Supports ``name = v``, ``name: v``, ``name := v`` and ``name => v`` with quoted, subscripted or typed names;
    ``#define``, ``ENV``, ``--flag v``, ``<name>v</name>``, ``put("name", v)`` and ``setName(v)``; and the password
    in ``scheme://user:v@host``. A value is a quoted or unquoted literal, an indented block after ``|`` or ``>``, a
    previously assigned name, an interpolation, or a concatenation of these. It may be parenthesized or start on the
    next line. Function call results are treated as unknown.
    """
    lexer = _Lexer(text)
    for head in lexer.heads:
        if not head.lastindex:
            if password := lexer.password_at(head.end()):
                yield Assignment("password", password)
            continue
        target = next(filter(None, head.groups()))
        for position in (
            [head.end(), head.end("typed")] if head["typed"] else [head.end()]
        ):
            lexer.constants[target] = value = lexer.value_at(position)
            if value:
                yield Assignment(target, value)


def iter_postorder(
    value: ConstantNode, visited: set[ConstantNode]
) -> Iterator[ConstantNode]:
    """Yield the nodes of ``value`` in post-order, skipping those in ``visited`` and adding the rest to it."""
    stack = [value]
    while stack:
        if unvisited := [part for part in stack[-1].parts if part not in visited]:
            stack += unvisited
        elif (node := stack.pop()) not in visited:
            visited.add(node)
            yield node


class _Lexer:
    def __init__(self, text: str):
        self.heads = list(_ASSIGNMENT_TARGET.finditer(text))
        self.constants: dict[str, ConstantNode | None] = {}
        self._text = text
        self._references = {
            reference.start(): reference
            for reference in _REFERENCE_PATTERN.finditer(text)
        }
        self._cuts = sorted(
            {*self._references, *(head.end() for head in self.heads), len(text) + 1}
        )
        self._ends: dict[re.Pattern, list[int]] = {}
        self._tails: dict[Hashable, ConstantNode | None] = {None: None}
        self._sequels: dict[tuple[re.Pattern, int], int | None] = {}

    def value_at(self, position: int) -> ConstantNode | None:
        return self._chain(_VALUE_PREFIX.match(self._text, position).end(), self._term)

    def password_at(self, start: int) -> ConstantNode | None:
        end = self._next(_PASSWORD_END, start)
        return (
            self._literal(start, end, quoted=False)
            if self._text.startswith("@", end)
            else None
        )

    def _chain(self, cursor: Hashable, parse: Callable) -> ConstantNode | None:
        """Concatenate the nodes that ``parse`` returns from ``cursor`` on. Memoized, so each cursor is parsed once."""
        parsed = []
        while cursor not in self._tails:
            value, next_cursor = parse(cursor)
            parsed.append((cursor, value))
            cursor = next_cursor
        tail = self._tails[cursor]
        for cursor, value in reversed(parsed):
            self._tails[cursor] = tail = (
                ConstantNode(parts=(value, tail)) if value and tail else value or tail
            )
        return tail

    def _term(self, position: int) -> tuple[ConstantNode | None, int | None]:
        """Parse one operand of a concatenation and return it with the position of the next operand, if any."""
        text = self._text
        opener = _VALUE_OPENER.match(self._text, position)
        start = opener.end()
        if opener["block"]:
            return (
                self._literal(
                    start,
                    self._block_ends.get(opener.start("block"), start),
                    quoted=True,
                ),
                None,
            )
        if quote := opener["quote"]:
            end = self._next(_STRING_END_PATTERNS[quote], start)
            if not text.startswith(quote, end) or self._after(
                _KEY_SEPARATOR, end + len(quote)
            ):
                return None, None
            return self._literal(start, end, quoted=True), self._after(
                _CONCAT_OPERATOR, end + len(quote)
            )
        end = self._next(_UNQUOTED_VALUE_END, start)
        if end == start or text.startswith(("(", "["), end):
            return None, None
        resolved = self._next_cut(start) >= end and self.constants.get(text[start:end])
        return resolved or self._literal(start, end, quoted=False), self._after(
            _CONCAT_OPERATOR, end
        )

    def _literal(self, start: int, end: int, quoted: bool) -> ConstantNode | None:
        return self._chain((start, end, quoted), self._piece) if start < end else None

    def _piece(
        self, remainder: tuple[int, int, bool]
    ) -> tuple[ConstantNode, tuple | None]:
        """Parse the next segment of a literal: a resolved interpolation, or the text up to the next split point."""
        start, end, quoted = remainder
        reference = self._references.get(start)
        resolved = (
            reference
            and reference.end() <= end
            and self.constants.get(reference[reference.lastindex])
        )
        split = reference.end() if resolved else min(self._next_cut(start), end)
        return resolved or ConstantNode((start, split), quoted=quoted), (
            (split, end, quoted) if split < end else None
        )

    def _next_cut(self, position: int) -> int:
        return self._cuts[bisect_right(self._cuts, position)]

    def _next(self, pattern: re.Pattern, position: int) -> int:
        """Return the offset of the next literal terminator. The text is scanned only once per pattern."""
        if pattern not in self._ends:
            self._ends[pattern] = [
                *(end.start() for end in pattern.finditer(self._text) if end[1]),
                len(self._text),
            ]
        return self._ends[pattern][bisect_left(self._ends[pattern], position)]

    def _after(self, pattern: re.Pattern, position: int) -> int | None:
        if (pattern, position) not in self._sequels:
            match = pattern.match(self._text, position)
            self._sequels[pattern, position] = match and match.end()
        return self._sequels[pattern, position]

    @cached_property
    def _block_ends(self) -> dict[int, int]:
        """Map the end offset of each line to the end offset of the indented block below it."""
        ends, open_blocks, last_end = {}, [], 0
        for line in _LINE_PATTERN.finditer(self._text):
            while open_blocks and open_blocks[-1][0] >= len(line[1]):
                ends[open_blocks.pop()[1]] = last_end
            open_blocks.append((len(line[1]), last_end := line.end()))
        return ends | {line_end: last_end for _, line_end in open_blocks}
