"""Trigram queries: which three-letter pieces a text must have for a pattern to match.

A query is a list of clauses that must all hold. A clause is a set of
alternatives, each a set of trigrams that must all occur. An empty query says
nothing, so such a pattern is tried on every text. Trigrams are in lower case.
"""

from __future__ import annotations

from re import _constants as tokens
from re import _parser

Clause = frozenset[frozenset[str]]

# Literal alternatives followed at once, and the largest class taken letter by letter.
_MAX_STRINGS = 64
_MAX_CLASS = 8


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every text matched by ``pattern`` satisfies."""
    strings, clauses = _walk(_parser.parse(pattern))
    return sorted({*clauses, *_clause(strings)}, key=lambda clause: sorted(map(sorted, clause)))


def _clause(strings: set[str]) -> list[Clause]:
    """The clause that one of the strings occurs, if each is long enough to tell."""
    lowered = {s.lower() for s in strings}
    if not lowered or min(map(len, lowered)) < 3:
        return []
    return [frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in lowered)]


def _walk(parsed) -> tuple[set[str], list[Clause]]:
    """Strings that may stand at the end of the match so far, and the clauses before them."""
    strings, clauses = {""}, []
    for op, value in parsed:
        exact, own = _exact(op, value)
        clauses += own
        if exact is None:
            clauses += _clause(strings)
            strings = {""}
        elif len(strings) * len(exact) > _MAX_STRINGS:
            clauses += _clause(strings)
            strings = exact
        else:
            strings = {a + b for a in strings for b in exact}
    return strings, clauses


def _exact(op, value) -> tuple[set[str] | None, list[Clause]]:
    """All strings that one element can match, or None, with clauses that hold besides."""
    if op is tokens.LITERAL:
        return {chr(value)}, []
    if op is tokens.AT or op in (tokens.ASSERT, tokens.ASSERT_NOT):
        return {""}, []
    if op is tokens.IN and len(value) <= _MAX_CLASS and all(kind is tokens.LITERAL for kind, _ in value):
        return {chr(code) for _, code in value}, []
    if op is tokens.SUBPATTERN:
        return _whole(value[3])
    if op is tokens.BRANCH:
        parts = [_whole(part) for part in value[1]]
        if all(exact is not None for exact, _ in parts):
            return set().union(*(exact for exact, _ in parts)), []
        choices = [[*own, *_clause(exact or set())] for exact, own in parts]
        return None, [frozenset().union(*(own[0] for own in choices))] if all(choices) else []
    if op in (tokens.MAX_REPEAT, tokens.MIN_REPEAT):
        least, most, body = value
        exact, own = _whole(body)
        if exact is not None and most == 1:
            return exact | {""}, []
        return None, [*own, *_clause(exact or set())] if least else []
    return None, []


def _whole(parsed) -> tuple[set[str] | None, list[Clause]]:
    strings, clauses = _walk(parsed)
    simple = all(_exact(op, value)[0] is not None for op, value in parsed) and not clauses
    return (strings, []) if simple else (None, [*clauses, *_clause(strings)])
