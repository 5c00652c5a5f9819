"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.html_extraction import extract_main_text, induce_wrappers
from starmart.llm.outlines import Outline, parse_page, simple_tree_matching
from starmart.llm.queries import SCHEMAS
from starmart.llm.wrappers import Wrapper
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def _extract_without_wrapper(markup: str) -> str:
    return Wrapper.of(None).main_text(parse_page(markup))


def _make_unlabeled_page(page_number: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup, where the longest text is a boilerplate notice."""
    title, *paragraphs = blocks
    comment_template = "<div class=r><h4>user {}</h4><p>{}</p></div>"
    comments = "".join(
        comment_template.format(i, generate_text(9, 50 * page_number + i))
        for i in range(page_number % 5)
    )
    return (
        f"<div><ul><li><a href=/a>Home</a><li><a href=/b>{generate_text(2, page_number)}</a></ul></div>"
        + ("<table><tr><td>Only today</td></tr></table>" if page_number == 3 else "")
        + f"<div><h3>About us</h3><p>{generate_text(300, -1000)}</p></div>"
        f"<div><h1>{title}</h1>{''.join(f'<p>{text}</p>' for text in paragraphs)}<p>Thanks for reading.</p></div>"
        f"<div>{comments}</div><div>Offer {page_number % 2}</div>"
    )


def test_learns_template_per_host(spark):
    articles = [
        [
            f"Title {n}",
            *(generate_text(20, 1000 * n + i + 5000) for i in range(1 + n % 4)),
        ]
        for n in range(8)
    ]
    articles[5] = ["Brief", "Two words"]
    cases = [
        (f"http://News.example/{n}", _make_unlabeled_page(n, blocks), "\n".join(blocks))
        for n, blocks in enumerate(articles)
    ]
    assert _extract_without_wrapper(cases[0][1]) != cases[0][2]
    shared_markup = f"<article><h1>Same</h1><p>{generate_text(40, 1)}</p>"
    long_text = generate_text(200_000, 2)
    cases += [
        (f"http://copies.example/{n}", shared_markup, f"Same\n{generate_text(40, 1)}")
        for n in range(5)
    ]
    cases += [
        (
            f"http://edits.example/{n}",
            f"{shared_markup}<p>v{n}",
            f"Same\n{generate_text(40, 1)}\nv{n}",
        )
        for n in range(5)
    ]
    cases += [
        (
            f"http://two.example/{n}",
            f"<p>Hello</p><p>{generate_text(9, n)}",
            f"Hello\n{generate_text(9, n)}",
        )
        for n in range(2)
    ]
    cases += [
        cases[0],
        (None, f"<p>{long_text}", long_text),
        ("http://news.example/x", None, ""),
        ("nonsense", "", ""),
    ]
    pages_df = spark.createDataFrame(
        [(None, url, markup) for url, markup, _ in cases], SCHEMAS["pages"]
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df, "host", "wrapper", "Text")
    )
    assert_same_rows(
        extracted_df.select("url", "text"), [(url, text) for url, _, text in cases]
    )


def _make_pages_df(spark, cases):
    return spark.createDataFrame(
        [(None, url, markup) for url, markup, _ in cases], SCHEMAS["pages"]
    )


def _make_section_cases(host: str, page_numbers) -> list[tuple[str, str, str]]:
    articles = {n: [f"Title {n}", generate_text(20, 5000 + n)] for n in page_numbers}
    return [
        (
            f"http://{host}/section/{n}",
            _make_unlabeled_page(n, blocks),
            "\n".join(blocks),
        )
        for n, blocks in articles.items()
    ]


def test_learns_rare_layouts_and_slots_on_large_host(spark):
    def make_story_case(n, inset="", inset_text="", suffix=""):
        markup = f"<div>Daily</div><div><h1>Story {n}</h1><p>{generate_text(30, n)}</p>{inset}</div>{suffix}"
        return (
            f"http://large.example/{n}",
            markup,
            f"Story {n}\n{generate_text(30, n)}{inset_text}",
        )

    cases = [make_story_case(n) for n in range(190)]
    cases += [
        make_story_case(
            n, suffix=f"<div class=legal><p>{generate_text(300, -2000)}</p></div>"
        )
        for n in (190, 191)
    ]
    cases += [
        make_story_case(n, "<table><tr><td>Same figures</table>", "\nSame figures")
        for n in (192, 193)
    ]
    cases += _make_section_cases("large.example", range(6)) + _make_section_cases(
        "own.example", range(6)
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(_make_pages_df(spark, cases), "outline_hash")
    )
    assert_same_rows(
        extracted_df.select("url", "text"), [(url, text) for url, _, text in cases]
    )


def test_stored_wrappers_apply_to_unseen_outlines(spark):
    wrappers_df = induce_wrappers(
        _make_pages_df(spark, _make_section_cases("news.example", (1, 2, 4, 7)))
    )
    new_cases = _make_section_cases("news.example", (0, 3))
    assert_same_rows(
        extract_main_text(_make_pages_df(spark, new_cases), wrappers_df).select("text"),
        [(text,) for *_, text in new_cases],
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>t='</p><p>x'</script>"
            "<header><h1>Site</h1></header><nav>Menu</nav>"
            "<div class='cookie-notice'>We use cookies, and have very much to say about each one of them</div>"
            "<article><header><h1>Head</h1></header><p>A <b>bo</b>ld\n &amp;lt; <a href='?a>b'>link</a><!-- <p>no -->"
            "<div class=ad>Buy</div><p>Next<br>line<button>Like</button><form>Mail</form><ul><li>One<li>Two</ul>"
            "<section id=comments><p>First!</p></section></article><aside>More</aside><footer>&copy;</footer>",
            "Head\nA bold &lt; link\nNext\nline\nOne\nTwo",
        ),
        (
            "<form><div class=menu>Menu</div><div><h1>Head</h1><p>All in a form</p></div></form>",
            "Head\nAll in a form",
        ),
        (
            "<div><h1>Head</h1></div><div>Aside</div><div><p>The longer body</p></div>",
            "Head\nThe longer body",
        ),
        (
            "<article><p>Story text</p><ul><li><a href=x>Other story</a></ul></article>",
            "Story text",
        ),
        ("<div class=ad>Buy</div><article></article>", ""),
        ("<p>1 < 2 <span hidden>no</span>&#233;&#x41; <i", "1 < 2 éA"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["furniture", "frame", "headline", "link list", "no article", "broken", "deep"],
)
def test_extracts_main_text_without_wrapper(markup, text):
    assert _extract_without_wrapper(markup) == text


@pytest.mark.parametrize("frame", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "<div><p>long part one</div><div class=ad>x</div><div><p>part two</div>",
            "long part one\npart two",
        ),
        (
            "<div><div><p>one</div></div><h2>Sub</h2><div><div><p>long part two</div></div>",
            "one\nSub\nlong part two",
        ),
        (
            "<div><p>long part one</div><div><p>two<table><tr><td>7</table></div>",
            "long part one\ntwo\n7",
        ),
        (
            "<div><p>long part one</div><div>Offer</div><div>Part two.</div>",
            "long part one\nPart two.",
        ),
        (
            "<div><p>the body</div><div><p><a href=x>More</a></div>"
            + "<div class=r><p>Hi</div>" * 2,
            "the body",
        ),
    ],
    ids=["advert", "nested", "table", "bare text", "links and records"],
)
def test_extracts_full_body_split_across_containers(frame, body, text):
    assert _extract_without_wrapper(frame.format(f"<h1>T</h1>{body}")) == f"T\n{text}"


def test_removes_only_boilerplate_and_comments_from_split_body(spark):
    def make_split_body_case(n):
        first_part = generate_text(40, n)
        second_part = generate_text(10, 100 + n)
        comments = "".join(
            f"<div class=r><p>{generate_text(9, 1000 + 10 * n + i)}</p></div>"
            for i in range(1 + n % 3)
        )
        markup = (
            f"<main><h1>Title {n}</h1><div><p>{first_part}</p></div><div class=ad>Buy {n}</div><div><p>{second_part}</p></div>"
            f"<div><p>{generate_text(60, -3000)}</p></div>{comments}</main><div><p>{generate_text(9, 200 + n)}</p></div>"
        )
        return (
            f"http://split.example/{n}",
            markup,
            f"Title {n}\n{first_part}\n{second_part}",
        )

    cases = [make_split_body_case(n) for n in range(6)]
    assert_same_rows(
        extract_main_text(_make_pages_df(spark, cases)).select("text"),
        [(text,) for *_, text in cases],
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left = Outline.of(
        parse_page("<nav></nav><div><h1></h1><p></p></div><aside></aside>").outline
    )
    right = Outline.of(
        parse_page(
            "<aside></aside><div><p></p></div><div><h1></h1><p></p></div><nav></nav>"
        ).outline
    )
    assert simple_tree_matching(left, right) == [(0, 0), (2, 4), (3, 5), (4, 6)]


_TAGS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<td>",
    "<tr>",
    "</table>",
    "<a href=x>",
    "</a>",
    "<h1>",
    "<nav>",
]
_HTML_FRAGMENTS = [
    *_TAGS,
    "<svg>",
    "<!--",
    "-->",
    "<",
    ">",
    '"',
    "=",
    "&",
    "&#0;",
    "word",
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*_HTML_FRAGMENTS, " ", "&#" + "9" * 5000]), max_size=60)
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = _extract_without_wrapper("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )
