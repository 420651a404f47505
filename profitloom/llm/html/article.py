"""Locate a page's article using the slots of its host's wrapper.

Each block is scored by the amount of variable, non-link text in its slot, averaged over the host's
pages. Template text and links score zero, and repeated records such as comments and teasers score
close to zero. The article is the element where the score is concentrated, from its title to its
last variable block. Everything in between is kept unless its markup identifies it as boilerplate.

Markup roles only weight the scores, which decides close cases and helps when a host has a single
page. They cannot suppress an article that appears nowhere else on the page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from profitloom.llm.html.roles import ASIDE, CHROME, DOUBTFUL, HEADER, MAIN
from profitloom.llm.html.tokens import CLOSE, TEXT, Page
from profitloom.llm.html.wrapper import Term, block_key

# Fractions used as score thresholds and weights.
MOST, SOME, LITTLE = 0.7, 0.25, 0.05
BYLINE_CHARS = 60

_HEADINGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = _HEADINGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BODY_TEXT_TAGS = _HEADINGS - {"h1"} | set("blockquote dl ol p pre ul".split())


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM element spanning the blocks from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    role: str
    term: Term | None
    parent: _Element | None
    first: int
    end: int = 0
    children: list[_Element] = field(default_factory=list)
    in_article: bool = False
    in_record: bool = False
    is_suspect: bool = False
    trust: float = 1.0
    is_firm: bool = True
    """Whether it is outside suspected boilerplate, excepting containers of a title or an article."""

    def with_ancestors(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class _PrefixSum:
    """Prefix sums of per-block values, giving any element's total in constant time."""

    def __init__(self, values: Iterable[float]) -> None:
        self._before = list(accumulate(values, initial=0))

    def __call__(self, element: _Element) -> float:
        return self.between(element.first, element.end)

    def between(self, start: int, end: int) -> float:
        return self._before[end] - self._before[start]


def find_article_blocks(page: Page, terms: Sequence[Term | None]) -> list[int]:
    """Return the indices of a page's article blocks, given the wrapper term for each token."""
    analysis = _PageAnalysis(page, terms)
    if any(terms) and not analysis.worth(analysis.elements[0]):
        # No text varies, so the host only has duplicates of this article. Retry without the wrapper.
        analysis = _PageAnalysis(page, [None] * len(terms))
    return analysis.article()


class _PageAnalysis:
    """A page's elements and blocks, scored using the wrapper's slot statistics."""

    def __init__(self, page: Page, terms: Sequence[Term | None]) -> None:
        self.page = page
        self.elements, self.holders, slots = _build_element_tree(page.tokens, terms)
        self.tags = [element.tag for element in self.holders]
        templates = {slot: set(slot.seen.template) for slot in set(slots) if slot}
        self.is_template = [
            bool(templates.get(slot)) and block_key(text, chars) in templates[slot]
            for slot, text, chars in zip(slots, page.blocks, page.unlinked_chars)
        ]
        self.varies = [
            bool(slot) and slot.seen.is_compared and not is_template
            for slot, is_template in zip(slots, self.is_template)
        ]
        self.chars = [
            chars * (not t) for chars, t in zip(page.unlinked_chars, self.is_template)
        ]
        self.titles = _PrefixSum(
            tag == "h1" and not t for tag, t in zip(self.tags, self.is_template)
        )
        self._weigh_elements()

        chars_by_slot = Counter()
        for slot, chars in zip(slots, self.chars):
            chars_by_slot[slot] += chars
        self.values = [
            (slot.seen.varying_chars / chars_by_slot[slot] if slot and chars else 1)
            * chars
            * element.trust
            * (1 if element.tag in _PROSE_TAGS else SOME)
            for slot, chars, element in zip(slots, self.chars, self.holders)
        ]
        self.worth = _PrefixSum(self.values)
        self.body_worth = self._worth_where(tag not in _HEADINGS for tag in self.tags)

    def article(self) -> list[int]:
        declared = self._declared_article()
        body = declared or self._densest()
        ancestors = set(body.with_ancestors())
        end = self._end_of_story(body)
        excluded = self._left_out(ancestors, (ASIDE, CHROME, HEADER, DOUBTFUL, MAIN))
        body_blocks = range(body.first, end)
        if all(
            self.tags[b] in _HEADINGS or self.holders[b] in excluded
            for b in body_blocks
        ):
            excluded = self._left_out(ancestors, (ASIDE, CHROME, HEADER))
        blocks = [*self._opening(body, ancestors, excluded), *body_blocks]
        blocks = [block for block in blocks if self.holders[block] not in excluded]
        return self._within_edges(blocks, bool(declared))

    def _worth_where(self, mask: Iterable[bool]) -> _PrefixSum:
        return _PrefixSum(
            score * is_selected for score, is_selected in zip(self.values, mask)
        )

    def _weigh_elements(self) -> None:
        """Flag suspected boilerplate and assign each element's score weight, top-down."""
        text_chars = _PrefixSum(self.chars)
        prose_chars = _PrefixSum(
            chars * (tag in _PROSE_TAGS) for chars, tag in zip(self.chars, self.tags)
        )
        heading_chars = _PrefixSum(
            chars * (tag in _HEADINGS) for chars, tag in zip(self.chars, self.tags)
        )
        headline_count = _PrefixSum(
            varies and tag in _HEADINGS for varies, tag in zip(self.varies, self.tags)
        )
        total_chars = _PrefixSum(map(len, self.page.blocks))
        article_ancestors = set()
        for element in reversed(self.elements):
            if element.role == MAIN or element in article_ancestors:
                article_ancestors.add(element.parent)

        for element in self.elements[1:]:
            parent, role = element.parent, element.role
            element.in_article = parent.in_article or role == MAIN
            element.is_suspect = {
                "": False,
                MAIN: parent.in_article and element.tag == "article",
                HEADER: not (
                    parent.in_article or parent.tag == "main" or headline_count(element)
                ),
                DOUBTFUL: 2 * prose_chars(element) <= total_chars(element),
            }.get(role, True)
            element.in_record = parent.in_record or self._is_record(element)
            element.trust = parent.trust * (
                LITTLE if element.in_record > parent.in_record else 1
            )
            element.is_firm = parent.is_firm
            if element.is_suspect and role != MAIN:
                has_heading_and_body = text_chars(element) > heading_chars(element) > 0
                wraps_article = (
                    element in article_ancestors
                    or has_heading_and_body
                    and self.titles(element) > 0
                )
                element.is_firm &= wraps_article and role != ASIDE
                if role == ASIDE:
                    element.trust *= wraps_article * LITTLE**2
                elif wraps_article or has_heading_and_body:
                    element.trust *= SOME
                else:
                    element.trust *= LITTLE * (
                        role == DOUBTFUL or prose_chars(element) > 0
                    )

    def _is_record(self, element: _Element) -> bool:
        """Return whether the element is a repeated record: a byline followed by longer text."""
        if not (
            element.term and element.term.repeated and element.end - element.first > 1
        ):
            return False
        byline = self.page.blocks[element.first]
        return (
            element.tag in ("article", "div", "li")
            and self.tags[element.first]
            not in ("h1", "h2", "h3", "li", "td", "th", "dt")
            and len(byline) <= min(BYLINE_CHARS, len(self.page.blocks[element.end - 1]))
            and not byline.endswith((".", "!", "?"))
            and not self.is_template[element.first]
        )

    def _declared_article(self) -> _Element | None:
        """Return the highest-scoring element marked up as an article, unless it is only a teaser."""
        trusted_score = self._worth_where(element.is_firm for element in self.holders)
        candidates = (e for e in self.elements if e.role == MAIN and e.is_firm)
        best = max(candidates, key=trusted_score, default=None)
        return (
            best
            if best and trusted_score(best) >= SOME * trusted_score(self.elements[0])
            else None
        )

    def _densest(self) -> _Element:
        """Descend while a child has the title and enough body text, or dominates the score."""
        element = self.elements[0]
        while containers := [
            c for c in element.children if c.tag not in _BODY_TEXT_TAGS | {"h1"}
        ]:
            best, total_score = max(containers, key=self.worth), self.worth(element)
            titled = [
                container
                for container in containers
                if self.titles(container)
                and self.body_worth(container) > SOME * total_score
                and (container is best or container.end - container.first > 2)
                and container.role != HEADER
                and container.tag != "section"
            ]
            has_sibling_content = any(
                sibling.tag in _BODY_TEXT_TAGS or sibling.tag == best.tag == "section"
                for sibling in element.children
                if sibling is not best
                and self.worth(sibling)
                and not sibling.is_suspect
            )
            if not titled and (
                has_sibling_content or self.worth(best) <= MOST * total_score
            ):
                break
            element = max(titled, key=self.worth, default=best)
        return element

    def _end_of_story(self, body: _Element) -> int:
        """Return the article's end index, excluding trailing comment threads that only some pages have."""
        record_score = self._worth_where(element.in_record for element in self.holders)
        end, stack = body.end, list(body.children)
        while stack:
            if not self.worth(child := stack.pop()):
                continue
            is_thread = (
                child.term
                and child.term.optional
                and record_score(child) > MOST * self.worth(child)
            )
            is_last = not self.worth.between(child.end, end)
            if (
                is_thread
                and is_last
                and self.body_worth.between(body.first, child.first)
            ):
                end = child.first
            else:
                stack = list(child.children)
        while body.first < end < body.end and self.is_template[end - 1]:
            end -= 1
        return end

    def _left_out(
        self, ancestors: set[_Element], roles: Sequence[str]
    ) -> set[_Element]:
        """Return suspect elements with these roles that are not in `ancestors`, and their descendants."""
        excluded = set()
        for element in self.elements:
            is_boilerplate = (
                element.is_suspect
                and element.role in roles
                and element not in ancestors
            )
            if is_boilerplate or element.parent in excluded:
                excluded.add(element)
        return excluded

    def _opening(
        self, body: _Element, ancestors: set[_Element], excluded: set[_Element]
    ) -> list[int]:
        """Return the title and lead blocks that precede the article body, if any."""
        if body.first == body.end or self.titles(body):
            return []
        is_untitled = self.tags[body.first] not in _HEADINGS
        preceding = [b for b in range(body.first) if self.holders[b] not in excluded]
        preceding = [block for block in preceding if not self.is_template[block]]
        titles = [
            b
            for b in preceding
            if self.tags[b] == "h1" and (is_untitled or self.varies[b])
        ]
        if is_untitled and not titles:
            titles = [
                block for block in preceding[-1:] if self.tags[block] in _HEADINGS
            ]
        if not titles:
            return []
        allowed_parents = ancestors | {self.holders[title := titles[-1]].parent}
        lead = (
            b
            for b in preceding
            if b > title and self.tags[b] in _PROSE_TAGS and self.chars[b]
        )
        return [
            title,
            *(block for block in lead if self.holders[block].parent in allowed_parents),
        ]

    def _within_edges(self, blocks: list[int], is_declared: bool) -> list[int]:
        """Trim template text from both ends, plus links and fragments unless markup delimits the article."""
        total_score = sum(self.values[block] for block in blocks)
        is_prose = (
            sum(self.values[b] for b in blocks if self.tags[b] in _PROSE_TAGS)
            > MOST * total_score
        )

        def is_content(block: int) -> bool:
            tag = self.tags[block]
            is_template = self.is_template[block]
            if is_declared:
                return tag in _PROSE_TAGS or not is_template
            is_text = self.chars[block] >= SOME * len(self.page.blocks[block])
            return (
                tag == "h1" or is_text and (tag in _PROSE_TAGS or not is_prose)
            ) and not is_template

        content_indices = [i for i, block in enumerate(blocks) if is_content(block)]
        return (
            blocks[content_indices[0] : content_indices[-1] + 1]
            if content_indices
            else blocks * is_declared
        )


def _build_element_tree(
    tokens: Sequence[str], terms: Sequence[Term | None]
) -> tuple[list[_Element], list[_Element], list[Term | None]]:
    """Return all elements in document order, and each block's parent element and slot."""
    current = _Element("html", "", None, None, 0)
    elements, block_parents, slots = [current], [], []
    for token, term in zip(tokens, terms):
        if token == TEXT:
            block_parents.append(current)
            slots.append(term)
        elif token == CLOSE:
            current.end, current = len(block_parents), current.parent
        else:
            tag, _, role = token.partition("/")
            current.children.append(
                child := _Element(tag, role, term, current, len(block_parents))
            )
            elements.append(current := child)
    current.end = len(block_parents)
    return elements, block_parents, slots
