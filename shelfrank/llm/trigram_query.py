"""Convert a regular expression into a Boolean query over lowercase ASCII trigrams that every match must satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The query may produce false positives but
never false negatives. Patterns are parsed with Python's regex parser, so they must use syntax common to Python and
Java. A pattern that Python cannot parse yields a query that matches everything.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

# A subpattern that expands to more strings than this is treated as a wildcard.
_MAX_STRINGS = 32
# The equivalent limit for character classes, which multiply the number of expansions of adjacent nodes.
_MAX_CHARACTERS = 8
_REPEAT_OPCODES = (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """Conjunction (AND) of subqueries."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern. Returns ``MATCH_ALL`` if the pattern has no required trigram."""
    try:
        return _query_for_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    required = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = frozenset(subqueries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _query_for_strings(strings: set[str]) -> Query:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    return _any_of(
        _all_of(trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _query_for_sequence(nodes: Iterable[tuple]) -> Query:
    """Build the query for a sequence of regex nodes, expanding runs of nodes that match only a few strings."""
    clauses, expansions = [], {""}
    for node in nodes:
        strings = _expand_node(*node)
        if strings is None:
            clauses += [_query_for_strings(expansions), _query_for_node(*node)]
            expansions = {""}
            continue
        if len(expansions) * len(strings) > _MAX_STRINGS:
            clauses.append(_query_for_strings(expansions))
            expansions = {text[-2:] for text in expansions}
        expansions = {prefix + suffix for prefix in expansions for suffix in strings}
    return _all_of([*clauses, _query_for_strings(expansions)])


def _query_for_node(opcode: int, args: tuple) -> Query:
    if opcode is op.SUBPATTERN or (opcode in _REPEAT_OPCODES and args[0] > 0):
        return _query_for_sequence(args[-1])
    if opcode is op.BRANCH:
        return _any_of(map(_query_for_sequence, args[-1]))
    return MATCH_ALL


def _expand_node(opcode: int, args: object) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode is op.LITERAL:
        return {chr(args).lower()} if args < 128 else None
    if opcode is op.RANGE:
        return _union_strings(
            _expand_node(op.LITERAL, code)
            for code in range(args[0], min(args[1], 128) + 1)
        )
    if opcode is op.IN:
        characters = _union_strings(_expand_node(*member) for member in args)
        return characters if characters and len(characters) <= _MAX_CHARACTERS else None
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}
    if opcode is op.SUBPATTERN:
        return _expand_sequence(args[-1])
    if opcode is op.BRANCH:
        return _union_strings(map(_expand_sequence, args[-1]))
    if opcode in _REPEAT_OPCODES and args[1] <= _MAX_STRINGS:
        min_count, max_count, subpattern = args
        return _union_strings(
            _expand_sequence(list(subpattern) * count)
            for count in range(min_count, max_count + 1)
        )
    return None


def _union_strings(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    strings = None if None in alternatives else set().union(*alternatives)
    return strings if strings and len(strings) <= _MAX_STRINGS else None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        strings = _expand_node(*node)
        if strings is None or len(expansions) * len(strings) > _MAX_STRINGS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in strings}
    return expansions
