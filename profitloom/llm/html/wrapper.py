"""Wrapper induction: infer union-free regular expressions over tokens by aligning pages.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), the first page is the initial wrapper, and
each subsequent page is aligned with it. A term found on only one side becomes optional. Terms that
recur, or appear in a different order on each side, become a repeated group. Text that differs
between pages is data; text that every page has in the same slot belongs to the template.

Tokens are tags, not names, and any two terms with the same token can be aligned. A wrapper
therefore stays as small as its most complex page, regardless of the page count. All traversals are
iterative, so nesting depth is unlimited.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from profitloom.llm.html.tokens import CLOSE, TEXT


class SlotStats(NamedTuple):
    """Statistics on the text observed in a slot, aggregated across pages."""

    pages: int
    unlinked_chars: int
    common: list[int]
    """The `block_key` of each text block that all observed pages have in this slot."""
    least_page: int
    greatest_page: int
    """Minimum and maximum page checksums, which differ unless all pages are duplicates."""

    @property
    def template(self) -> list[int]:
        return self.common if self.is_compared else []

    @property
    def is_compared(self) -> bool:
        return self.least_page != self.greatest_page

    @property
    def varying_chars(self) -> float:
        """The mean number of unlinked characters per page, excluding template text."""
        return max(
            self.unlinked_chars / self.pages - sum(key >> 32 for key in self.template),
            0,
        )

    def joined(self, other: SlotStats) -> SlotStats:
        return SlotStats(
            self.pages + other.pages,
            self.unlinked_chars + other.unlinked_chars,
            sorted(set(self.common).intersection(other.common)),
            min(self.least_page, other.least_page),
            max(self.greatest_page, other.greatest_page),
        )


def block_key(text: str, unlinked_chars: int) -> int:
    return unlinked_chars << 32 | zlib.crc32(text.encode())


class Term:
    """A wrapper tree node: either an element with its children in `body`, or a text slot.

    `joined` marks a term as part of the same repeated group as its previous sibling. `inside` is a
    bitmask of descendant tokens. In a page wrapper, `places` lists the positions of the tokens the
    term represents. In a host wrapper, `seen` holds a slot's statistics.
    """

    __slots__ = (
        "token",
        "body",
        "inside",
        "optional",
        "repeated",
        "joined",
        "seen",
        "places",
    )

    def __init__(self, token: str, positions: Iterable[int] = ()) -> None:
        self.token, self.places = token, list(positions)
        self.body: list[Term] = []
        self.inside = 0
        self.optional = self.repeated = self.joined = False
        self.seen: SlotStats | None = None

    def __str__(self) -> str:
        rendered: dict[Term, str] = {}
        for term in reversed(list(self.terms())):
            groups = (
                [rendered.pop(member) for member in group] for group in term.groups()
            )
            body = " ".join(f"({' '.join(g)})+" if len(g) > 1 else g[0] for g in groups)
            quantifier = ["", "?", "+", "*"][term.optional + 2 * term.repeated]
            rendered[term] = (
                f"{term.token}({body}){quantifier}" if body else term.token + quantifier
            )
        return rendered[self]

    def groups(self) -> list[list[Term]]:
        """Split the body into repeated groups and single terms."""
        starts = [i for i, term in enumerate(self.body) if not term.joined]
        return [
            self.body[start:end] for start, end in pairwise([*starts, len(self.body)])
        ]

    def terms(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.body)

    def slots(self) -> Iterator[Term]:
        return (term for term in self.terms() if term.token == TEXT)

    def absorb(self, other: Term) -> None:
        """Generalise this term in place to also match `other`, which must not be reused."""
        pairs = [(self, other)]
        while pairs:
            target, source = pairs.pop()
            target.optional |= source.optional
            target.repeated |= source.repeated
            target.inside |= source.inside
            target.places += source.places
            target.seen = (
                target.seen.joined(source.seen) if target.seen else source.seen
            )
            if target.body or source.body:
                matches = align(source.body, target.body)
                pairs += (pair for pair in zip(matches, source.body) if pair[0])
                target.body = _merge_aligned_terms(target.body, source.body, matches)

    def to_json(self) -> str:
        fields = (
            [t.token, len(t.body), t.optional + 2 * t.repeated + 4 * t.joined, t.seen]
            for t in self.terms()
        )
        return json.dumps(list(fields), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Term:
        stack: list[Term] = []
        for token, n_children, flags, stats in reversed(json.loads(text)):
            term = cls(token)
            term.enclose([stack.pop() for _ in range(n_children)])
            term.optional, term.repeated, term.joined = (
                bool(flags & bit) for bit in (1, 2, 4)
            )
            term.seen = stats and SlotStats(*stats)
            stack.append(term)
        return stack[0]

    def enclose(self, body: list[Term]) -> None:
        self.body = body
        for term in body:
            self.inside |= term.inside | 1 << zlib.crc32(term.token.encode()) % 509


def build_page_wrapper(tokens: Sequence[str]) -> Term:
    """Build a single page's wrapper, dropping elements without text and collapsing repeats."""
    stack = [Term("html")]
    for position, token in enumerate(tokens):
        if token == TEXT:
            stack[-1].body.append(Term(TEXT, [position]))
        elif token != CLOSE:
            stack.append(Term(token, [position]))
        elif (closed := stack.pop()).body:
            closed.enclose(_collapse_repeats(closed.body))
            stack[-1].body.append(closed)
    stack[0].enclose(_collapse_repeats(stack[0].body))
    return stack[0]


def match(tokens: Sequence[str], wrapper: Term | None) -> list[Term | None]:
    """Return the matching wrapper term for each page token, or None if it is unmatched."""
    matches: list[Term | None] = [None] * len(tokens)
    pairs = [(build_page_wrapper(tokens), wrapper)] if wrapper else []
    while pairs:
        term, matched = pairs.pop()
        for position in term.places:
            matches[position] = matched
        pairs += (
            pair for pair in zip(term.body, align(term.body, matched.body)) if pair[1]
        )
    return matches


def align(terms: list[Term], candidates: list[Term]) -> list[Term | None]:
    """Greedily match terms to candidates with the same token, by similarity and then position."""
    by_token = defaultdict(list)
    for j, candidate in enumerate(candidates):
        by_token[candidate.token].append(j)
    ranked_pairs = sorted(
        (-_term_similarity(term, candidates[j]), i, j)
        for i, term in enumerate(terms)
        for j in by_token[term.token]
    )
    matches = [None] * len(terms)
    available = list(candidates)
    for _, i, j in ranked_pairs:
        if not matches[i]:
            matches[i], available[j] = available[j], None
    return matches


def _term_similarity(left: Term, right: Term) -> float:
    union_size = (left.inside | right.inside).bit_count()
    return (left.inside & right.inside).bit_count() / union_size if union_size else 1.0


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Merge terms by token and descendant mask: `x x` becomes `x+`, `x y x` becomes `(x? y?)+`."""
    body, index_by_key, indices = [], {}, []
    for term in terms:
        index = index_by_key.setdefault((term.token, term.inside), len(body))
        if index == len(body):
            body.append(term)
        else:
            body[index].absorb(term)
            body[index].repeated |= index == indices[-1]
        indices.append(index)
    return _mark_repeated_groups(
        body, [(curr, prev) for prev, curr in pairwise(indices) if curr < prev]
    )


def _merge_aligned_terms(
    target: list[Term], source: list[Term], matches: list[Term | None]
) -> list[Term]:
    """Merge two aligned bodies, inserting each unmatched source term after its predecessor."""
    insertions, anchor = defaultdict(list), None
    for term, matched in zip(source, matches):
        anchor = matched or anchor
        if not matched:
            insertions[anchor].append(term)
    body = [
        term for head in (None, *target) for term in (head, *insertions[head]) if term
    ]
    for term in set(body).difference(matches):
        term.optional = True

    positions = {term: i for i, term in enumerate(body)}
    transitions = pairwise(
        positions[matched or term] for term, matched in zip(source, matches)
    )
    spans = [
        (positions[prev], positions[term])
        for prev, term in pairwise(target)
        if term.joined
    ]
    spans += (
        sorted(pair)
        for pair, term in zip(transitions, source[1:])
        if term.joined or pair[1] < pair[0]
    )
    return _mark_repeated_groups(body, spans)


def _mark_repeated_groups(body: list[Term], spans: list[Sequence[int]]) -> list[Term]:
    """Mark the terms in each inclusive index span as part of one repeated group."""
    deltas = [0] * len(body)
    for first, last in spans:
        deltas[first] += 1
        deltas[last] -= 1
    for (prev, term), open_spans in zip(pairwise(body), accumulate(deltas)):
        if open_spans:
            prev.optional = term.optional = term.joined = True
    return body
