"""Tests for HTML wrapper induction and main text extraction. All pages are synthetic."""

import hashlib
import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profitloom.llm.html import extraction
from profitloom.llm.html.extraction import extract_main_text, infer_wrappers
from profitloom.llm.html.tokens import CLOSE, TEXT, tokenize
from profitloom.llm.html.wrapper import Term, match, build_page_wrapper
from profitloom.llm.queries import page_texts
from profitloom.llm.tables import read_table
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = "<p> </p> <div> </div> <ul> <li> </ul> <h2> </h2> <br> <b> <td> <tr> x y < &amp;".split()
TAG_SOUP = st.lists(st.sampled_from(TAGS), max_size=60).map("".join)


def learn_single_wrapper(*pages):
    wrapper, *others = (build_page_wrapper(tokenize(page).tokens) for page in pages)
    for other in others:
        wrapper.absorb(other)
    return wrapper


def make_single_host_pages(spark, pages):
    return spark.createDataFrame(
        [(n, f"http://a/{n}", p) for n, p in enumerate(pages)], PAGES_SCHEMA
    )


def collect_main_texts(pages_df, wrappers_df=None):
    return [
        row.text for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
    ]


def unmarked_page(n):
    """Return a page with no semantic container tags or classes, and its expected main text."""
    paragraphs = [
        f"Story {n} goes on and on, at some length, in part {k}."
        for k in range(2 + n % 3)
    ]
    page = f"""<div><a href=/>Home {n}</a> <a href=/b>More</a></div>
        <table><tr><td><h4>Weather</h4><i>{n} degrees</i>
        <td><h1>Title {n}</h1><p>{"<p>".join(paragraphs)}<center>Tell a friend about us</center></table>
        <address>All the rights that there are, reserved by the owners of this site</address>"""
    return page, "\n".join([f"Title {n}", *paragraphs])


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<p>a", "<p>a<p>b"], "p(#text)+"),
        (["<h1>a</h1><p>a", "<p>b"], "h1(#text)? p(#text)"),
        (["<h1>a</h1>", "<h1>a</h1><p>a<p>b"], "h1(#text) p(#text)*"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dd>e"], "(dt(#text)? dd(#text)*)+"),
        (["<ul><li>a</ul>", "<ul><li>a<li>b</ul><ul><li>c</ul>"], "ul(li(#text)+)+"),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expected):
    assert (
        str(learn_single_wrapper(*pages))
        == str(learn_single_wrapper(*pages[::-1]))
        == f"html({expected})"
    )


def term_matches_element(term, element):
    """Return whether a wrapper term matches an element, given as a (token, children) pair."""
    token, children = element
    reachable = {0}

    def advance(member, positions):
        return {
            pos + 1
            for pos in positions
            if pos < len(children) and term_matches_element(member, children[pos])
        }

    for group in term.groups() if term.token == token else ():
        is_repeated, visited, frontier = (
            len(group) > 1 or group[0].repeated,
            set(),
            reachable,
        )
        while (
            frontier := set().union(*(advance(member, frontier) for member in group))
            - visited
        ):
            visited, frontier = visited | frontier, frontier if is_repeated else ()
        reachable = (
            visited | reachable if all(member.optional for member in group) else visited
        )
    return term.token == token and len(children) in reachable


def build_element_tree(tokens):
    stack = [("html", [])]
    for token in tokens:
        if token == TEXT:
            stack[-1][1].append((TEXT, []))
        elif token != CLOSE:
            stack.append((token, []))
        elif (element := stack.pop())[1]:
            stack[-1][1].append(element)
    return stack[0]


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=1, max_size=4))
def test_wrapper_matches_every_malformed_training_page(pages):
    wrapper = Term.from_json(learn_single_wrapper(*pages).to_json())
    for page in pages:
        tokens = tokenize(page).tokens
        assert term_matches_element(wrapper, build_element_tree(tokens))
        text_terms = [
            term
            for term in match(tokens, learn_single_wrapper(page))
            if term and term.token == TEXT
        ]
        assert len(text_terms) == tokens.count(TEXT)


def make_non_semantic_pages():
    """Yield (host, html, expected text) rows for templates without semantic markup."""
    about_text = (
        "We are a small team that has written about all sorts of things for many years. "
        * 4
    )
    for n in range(9):
        paragraphs = [
            f"Story {n} goes on and on, at some length, part {k}."
            for k in range(2 + n % 3)
        ]
        body, article_lines = "".join(
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        ), [f"Title {n}", *paragraphs]
        comments = "".join(
            f"<div><div>Reader {n}{k}</div><p>{f'I have much to add, {n}{k}. ' * 9}</p></div>"
            for k in range(n % 4)
        )
        comments = comments and f"<div><h3>What you say</h3>{comments}</div>"
        templates = {
            "columns": f"<div><h3>About</h3><p>{about_text}</div><div><h2>Title {n}</h2>{body}</div>",
            "flat": f"<h1>Site</h1><p>{about_text}<h2>Title {n}</h2>{body}<p>All rights reserved.",
            "talk": f"<p>We use cookies.<div><h1>Title {n}</h1>{body}{comments}</div>",
            "split": f"<div><h1>Title {n}</h1></div><div><div>{body}</div>{comments}</div><p>{about_text}",
        }
        yield from (
            (host, page, "\n".join(article_lines)) for host, page in templates.items()
        )


def test_non_semantic_pages_require_wrappers_for_extraction(spark, monkeypatch):
    hosts, pages, expected = zip(*make_non_semantic_pages())
    pages_df = spark.createDataFrame(
        list(zip(range(len(pages)), hosts, pages)), PAGES_SCHEMA
    )
    wrappers_df = infer_wrappers(pages_df).cache()
    assert collect_main_texts(pages_df, wrappers_df) == list(expected)
    fallback_texts = collect_main_texts(pages_df, wrappers_df.limit(0))
    assert {
        host
        for host, text, expected_text in zip(hosts, fallback_texts, expected)
        if text != expected_text
    } == {*hosts}
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(extraction, "PAGES_PER_SHARE", 2)
    assert collect_main_texts(pages_df, wrappers_df) == list(expected)


def test_hashed_class_names_do_not_grow_the_wrapper():
    def make_page(n):
        a, b, c = (hashlib.sha1(f"{n} {k}".encode()).hexdigest() for k in range(3))
        return (
            f"<div class=x{a}><h1 id=y{b}>T</h1><div class=z{c}>{'<p>x' * (1 + n % 5)}"
        )

    small_sample_wrapper, large_sample_wrapper = (
        learn_single_wrapper(*map(make_page, range(count))) for count in (5, 2000)
    )
    assert (
        str(small_sample_wrapper)
        == str(large_sample_wrapper)
        == "html(div(h1(#text) div(p(#text)+)))"
    )


ARTICLE_HTML = "<p>The story of @, told at some length."
MISLEADING_TEMPLATES = {
    f'<article class="post comments-open"><h1>On @</h1>{ARTICLE_HTML}': [],
    f"<div>Site</div><form id=aspnetForm><h2>On @</h2>{ARTICLE_HTML}</form>": [],
    f'<article><h1>On @</h1><div class="entry-content share-enabled">{ARTICLE_HTML}': [],
    f'<article><h1>On @</h1><div class="share-enabled">{ARTICLE_HTML[3:]}': [],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<section id=related-work><p>By @</section>": [
        "By @"
    ],
    f"<article><header><h1>On @</h1>{ARTICLE_HTML}</header><p>After the lead, @": [
        "After the lead, @"
    ],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<pre>@ <span class=comment># why</span></pre>": [
        "@ # why"
    ],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<p>@ <span class=hljs-comment># why</span>": [
        "@ # why"
    ],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<table><tr class=header><th>Year<tr><td>@": [
        "Year",
        "@",
    ],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<h2>Method</h2><p>Stir @<p>Enjoy": [
        "Method",
        "Stir @",
        "Enjoy",
    ],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<ol class=commentlist><li>{'Me too, @! ' * 40}</ol>": [],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<div id=disqus_thread><p>First, @!</div>": [],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<script src=/a/>var x=1;</script><script />x</script>": [],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<svg><svg/><svg></svg><text>A label</text></svg>": [],
    f"<article><h1>Other</h1><p>A teaser.</article><article><h1>On @</h1>{ARTICLE_HTML}</article>": [],
    f"<article><h1>On @</h1>{ARTICLE_HTML}<p>@ &#{'0' * 5000}65;": ["@ A"],
    f"{'<div>' * 50}<ul><li><a href=/>Home</a></ul><div><h1>On @</h1>{ARTICLE_HTML}</div>": [],
}


@pytest.mark.parametrize("pages_per_host", [1, 5, 30])
def test_misleading_markup_yields_same_text_regardless_of_host_size(
    spark, pages_per_host
):
    cases = [
        (
            f"http://{host}/",
            page,
            "\n".join(["On @", ARTICLE_HTML[3:], *extra_lines]),
            f"topic {n}",
        )
        for host, (page, extra_lines) in enumerate(MISLEADING_TEMPLATES.items())
        for n in range(pages_per_host)
    ]
    rows = [
        (n, url, page.replace("@", topic))
        for n, (url, page, _, topic) in enumerate(cases)
    ]
    assert collect_main_texts(spark.createDataFrame(rows, PAGES_SCHEMA)) == [
        text.replace("@", topic) for _, _, text, topic in cases
    ]


def test_wrapper_extracts_article_without_semantic_markup(spark):
    pages, expected = zip(*map(unmarked_page, range(12)))
    train_df = make_single_host_pages(spark, pages[:10])
    assert collect_main_texts(train_df) == list(expected[:10])
    assert collect_main_texts(
        make_single_host_pages(spark, pages[10:]), infer_wrappers(train_df)
    ) == list(expected[10:])
    assert collect_sorted_rows(infer_wrappers(train_df)) == collect_sorted_rows(
        infer_wrappers(train_df.coalesce(1))
    )


def test_removes_boilerplate_and_preserves_full_article(spark):
    page = """<html><head><title>Tab</title><style>p{}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><form><main>
        <article class="post tag-social"><header><h1>Caf&eacute; &#38; tea</h1><p>By us</header>
        <p title="a > b">One <b>bold</b>ly\t put,&nbsp; 1 < 2<span class=ad>Buy</span>.<br>Two
        <script>if (a<b) write("</p>")</script><!-- <p>old --><div class="ad-slot">Buy</div>
        <ul><li>Three<li><a href=x>Four</a></ul><form><label>Mail</label></form><p>Five<p>Five
        <aside>See also</aside><p hidden>Secret</p><footer>Filed under</footer></article>
        <section class=comments><article><p>First!</article></section></main></form>"""
    assert collect_main_texts(make_single_host_pages(spark, [page])) == [
        "Café & tea\nBy us\nOne boldly put, 1 < 2.\nTwo\nThree\nFour\nFive\nFive"
    ]


def test_extracts_article_despite_layout_classes_and_long_comments(spark):
    body = "Long enough to be most of the page."
    comment = "Me too! " * 99
    article = f"<article><h2 class=section-header>Part</h2><p>{body}</article>"
    sidebar_page = (
        f"<div class=content-sidebar-wrap>{article}<div class=sidebar>Links</div></div>"
    )
    comments_page = (
        f"{article}<section id=comments><h1>Replies</h1><article><p>{comment}</section>"
    )
    assert (
        collect_main_texts(make_single_host_pages(spark, [sidebar_page, comments_page]))
        == [f"Part\n{body}"] * 2
    )


def test_topic_specific_classes_and_ids_do_not_grow_the_wrapper(spark):
    topics = [consonant + vowel for consonant in "bcdfg" for vowel in "aeiou"]
    pages = [
        f"""<article id=on-{topic} class="post tag-{topic} category-{topic}">
        <section id=of-{topic}><p>All about {topic}</section><center>Tell a friend</center>"""
        for topic in topics
    ]
    assert str(learn_single_wrapper(*pages)) == str(learn_single_wrapper(pages[0]))
    assert collect_main_texts(make_single_host_pages(spark, pages)) == [
        f"All about {topic}" for topic in topics
    ]


def test_generated_pages_match_reference(spark, test_data):
    def extract_reference_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    data_dir = str(test_data / "sf0.1")
    assert collect_sorted_rows(page_texts(spark, data_dir)) == sort_rows(
        (page_id, url, text := extract_reference_text(page), len(text))
        for page_id, url, page in read_table(spark, data_dir, "pages").collect()
    )


def test_edge_case_rows(spark):
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "not a url", "just text 😀", "just text 😀"),
        *[(3, "http://copies/", "<article><p>Same</article>", "Same")] * 12,
        (4, "http://deep/", "<div>" * 5000 + "<nav>Menu</nav><article>Deep", "Deep"),
        (
            5,
            "http://long/",
            "<article>" + "<p>Line" * 50_000,
            "\n".join(["Line"] * 50_000),
        ),
        (6, "http://cut/", f"<p>Kept&#{'9' * 5000};<a href='never closed", "Kept�"),
        (7, "http://nested/", "<article>" * 5000 + "Inner", "Inner"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_empty_input(spark):
    assert not collect_main_texts(make_single_host_pages(spark, []))
