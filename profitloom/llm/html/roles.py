"""Infer an element's role from its markup. Roles are only hints for locating the article."""

from __future__ import annotations

import re

MAIN = "main"
"""An element explicitly marked up as an article."""
HEADER = "header"
"""A header of either the site or the article."""
ASIDE = "aside"
"""Peripheral content, such as navigation or reader comments."""
CHROME = "chrome"
"""Site boilerplate of a kind that sometimes wraps a page's entire content."""
DOUBTFUL = "doubtful"
"""An ambiguous class or id that only partly matches boilerplate keywords, such as `social-history`."""

# Tags and ARIA roles.
_DECLARED_ROLES = {
    **dict.fromkeys(["article", "articlebody"], MAIN),
    **dict.fromkeys(["header", "banner"], HEADER),
    **dict.fromkeys(["form", "search"], CHROME),
    **dict.fromkeys(["aside", "button", "dialog", "footer", "menu", "nav"], ASIDE),
    **dict.fromkeys(["alert", "complementary", "contentinfo", "navigation"], ASIDE),
}

# Class and id keywords for comments and related content, site boilerplate, and generic layout.
_DISCUSSION_KEYWORDS = "comment disqus related replies".split()
_SITE_KEYWORDS = """ad advert advertisement alert banner breadcrumb consent cookie dialog footer masthead
    menu modal nav navigation newsletter notice pagination popup promo share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
_LAYOUT_KEYWORDS = """area bar block bottom box button container form inline item left link list main page
    panel post primary reader right section site slot thread top unit user wrap wrapper""".split()

_KEYWORD_PATTERN = "|".join(
    sorted(
        [*_DISCUSSION_KEYWORDS, *_SITE_KEYWORDS, *_LAYOUT_KEYWORDS, HEADER],
        key=len,
        reverse=True,
    )
)
_COMPOUND_NAME_PATTERN = re.compile(
    f"({_KEYWORD_PATTERN})s?(?:({_KEYWORD_PATTERN})s?)?[0-9]{{0,2}}"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# On these tags, class and id are used for styling or anchors and do not indicate a role.
_NAME_EXEMPT_TAG_PATTERN = re.compile(
    r"h\d|t[dhr]|thead|tbody|tfoot|pre|code|blockquote|d[dt]"
)


def role_of(tag: str, attributes: str) -> str:
    """Return the element's role, or an empty string if it has none."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attrs or re.search(r"display\s*:\s*none", attrs.get("style", "")):
        return ASIDE
    role_hints = tag, attrs.get("role", "").lower(), attrs.get("itemprop", "").lower()
    roles = set(map(_DECLARED_ROLES.get, role_hints))
    if not _NAME_EXEMPT_TAG_PATTERN.fullmatch(tag):
        element_id = "" if tag in ("p", "span", "a") else attrs.get("id", "")
        roles.update(
            map(_infer_role_from_name, f"{attrs.get('class', '')} {element_id}".split())
        )
    return next(
        (role for role in (ASIDE, CHROME, MAIN, HEADER, DOUBTFUL) if role in roles), ""
    )


def _infer_role_from_name(name: str) -> str | None:
    """Infer a role from a class or id. Boilerplate keywords mixed with unknown words give `DOUBTFUL`."""
    parts = re.findall("[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
    matches = [
        _COMPOUND_NAME_PATTERN.fullmatch(part) for part in parts if not part.isdigit()
    ]
    words = {word for match in matches if match for word in match.groups()}
    for role, keywords in ((ASIDE, _DISCUSSION_KEYWORDS), (CHROME, _SITE_KEYWORDS)):
        if not words.isdisjoint(keywords):
            return role if all(matches) else DOUBTFUL
    return HEADER if HEADER in words else None
