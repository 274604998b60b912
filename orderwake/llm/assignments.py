"""Extract source code and configuration assignments from anywhere in a document.

Corpus documents mix prose and code, so a single unmatched apostrophe would break a lexer run over the whole text.
Instead, lexing restarts at each assignment and reads its target, its operator and then the terms of its value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

OPERATOR_CHARACTERS = "[:=>]"

_OPERATOR = re.compile(OPERATOR_CHARACTERS)
_ASSIGNMENT = re.compile(
    r"""<(?P<tag>[A-Za-z_][\w.-]*+)>(?=[^<\n]*+</(?P=tag)>)
      | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)["'\]]*+[ \t]*+
        (?::[ \t]*&?(?:[sS]tr(?:ing)?|bytes|Final)[ \t]*+(?==))?
        (?P<operator>\+=|:=|=>|=(?!=)|:(?![:/]))[ \t]*+""",
    re.VERBOSE,
)
_TERM = re.compile(
    r"""(?P<prefix>[bfru]{0,2})(?:(?P<fence>"{3}|'{3})(?P<block>(?s:.*?))(?P=fence)
                                | "(?P<double>(?:[^"\\\n]|\\.)*+)"
                                | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                                | `(?P<template>[^`\n]*+)`)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&(){}\[\]<>])++)(?![(\[])""",
    re.VERBOSE,
)
# In a chain such as a=b=c=d, rescan only the last assignment. Otherwise each would parse the remainder as its value.
_CHAIN_SEGMENT = r"""(?:\$\{\w+\}|[^\s"'`,;&(){}\[\]<>:=])*+[:=]++"""
_CHAINED = re.compile(rf"(?:{_CHAIN_SEGMENT}(?={_CHAIN_SEGMENT}\S))*+")
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\|)\s*+|[ \t]++\.[ \t]++|[ \t]*+(?=["'])"""
)
_SHELL_REFERENCE = re.compile(r"\$\{(\w+)\}|\$([A-Za-z_]\w*)")
_FORMAT_REFERENCE = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True, eq=False)
class Constant:
    """A string constant: either a literal at ``span`` in the text or the concatenation of ``parts``.

    Concatenations are never materialised, so the work stays linear in the text length for any chain of assignments.
    """

    length: int
    characters: frozenset[str]
    quoted: bool
    span: tuple[int, int] | None = None
    parts: Sequence[Constant] = ()


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, value)`` for each assignment of a constant, in document order.

    Supports ``a = b``, ``a: b``, ``a := b``, ``a => b``, ``a += b``, quoted and subscripted names, ``--a=b``,
    ``<a>b</a>``, and a ``value`` after a ``key`` or ``name``. Values can be quoted or bare literals, references to
    earlier constants, or concatenations and interpolations of these. Assigning any other value, such as a function
    call, marks the name as no longer constant.
    """
    constants: dict[str, Constant] = {}
    pending_key = None
    for match in _find_assignment_sites(text):
        name = match["tag"] or match["name"]
        if match["tag"]:
            value = _make_literal(
                text, match.end(), text.index("<", match.end()), quoted=True
            )
        else:
            value = _parse_expression(text, match.end(), constants)
        if value and match["operator"] == "+=" and name in constants:
            value = _concatenate([constants[name], value])
        if pending_key and name.lower() == "value":
            name = pending_key
        pending_key = (
            text[slice(*value.span)]
            if value and value.span and name.lower() in ("key", "name")
            else None
        )
        if value:
            constants[name] = value
            yield name, value
        else:
            constants.pop(name, None)


def _find_assignment_sites(text: str) -> Iterator[re.Match]:
    """Yield a match for each assignment target and operator, even inside quotes. Skip lines without an operator."""
    line_end = 0
    while operator := _OPERATOR.search(text, line_end):
        position = text.rfind("\n", 0, operator.start()) + 1
        line_end = text.find("\n", operator.end()) + 1 or len(text)
        while match := _ASSIGNMENT.search(text, position, line_end):
            yield match
            position = _CHAINED.match(text, match.end(), line_end).end()


def _parse_expression(
    text: str, position: int, constants: dict[str, Constant]
) -> Constant | None:
    parts = []
    while term := _TERM.match(text, position):
        bare_token = term["bare"]
        if bare_token in constants:
            parts.append(constants[bare_token])
        elif bare_token and parts and not bare_token.startswith("$"):
            break
        else:
            parts.extend(_interpolate(text, term, constants))
        if not (concat_op := _CONCAT_OPERATOR.match(text, term.end())) or (
            bare_token and not concat_op[0].strip()
        ):
            break
        position = concat_op.end()
    return _concatenate(parts)


def _interpolate(
    text: str, term: re.Match, constants: dict[str, Constant]
) -> Iterator[Constant | None]:
    """Yield the literal segments of ``term``, interleaved with the known constants it references."""
    (start, end), quoted = term.span(term.lastgroup), term.lastgroup != "bare"
    reference_pattern = (
        _FORMAT_REFERENCE if "f" in (term["prefix"] or "") else _SHELL_REFERENCE
    )
    for reference in reference_pattern.finditer(text, start, end):
        if value := constants.get(reference[reference.lastindex]):
            yield _make_literal(text, start, reference.start(), quoted)
            yield value
            start = reference.end()
    yield _make_literal(text, start, end, quoted)


def _make_literal(text: str, start: int, end: int, quoted: bool) -> Constant | None:
    return (
        Constant(end - start, frozenset(text[start:end]), quoted, (start, end))
        if start < end
        else None
    )


def _concatenate(parts: Sequence[Constant | None]) -> Constant | None:
    parts = [part for part in parts if part]
    if len(parts) < 2:
        return parts[0] if parts else None
    length = sum(part.length for part in parts)
    characters = frozenset().union(*(part.characters for part in parts))
    return Constant(
        min(length, 1 << 62),
        characters,
        any(part.quoted for part in parts),
        parts=parts,
    )
