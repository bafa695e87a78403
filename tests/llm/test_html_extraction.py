"""Tests for wrapper induction and main text extraction on synthetic sites with known articles."""

import itertools
import random
import re
import sys
from functools import reduce
from unittest.mock import patch

import pytest

from tallylake.llm.html_extraction import extract_main_text, infer_wrappers
from tallylake.llm.html_tokens import TEXT, Token, from_skeleton, to_skeleton, tokenise
from tallylake.llm.layouts import infer_layout_wrappers, select_wrapper
from tallylake.llm.main_text import extract_main_blocks, infer_site_wrapper
from tallylake.llm.wrappers import (
    TermCount,
    Term,
    aligned,
    infer_shape,
    infer_wrapper,
    merge_shapes,
    tallies,
    text_hash,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_synthetic_text,
    with_clashing_columns,
)
from tests.support import (
    collect_row_counts,
    create_df,
    collect_rows,
    collect_sorted_values,
)

MENU = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("Home", "News", "About us")
)
COOKIE_NOTICE = "This site uses cookies to improve your experience, and by staying here you agree to all of them."
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{other}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        </header>{body}<footer>{other}</footer></article><section id="comments"><article><p>{comment}</p></article>
        </section></main><aside><p>{other}</p></aside><form><p>{notice}</p><input></form><footer>{other}</footer>""",
    "classes": """<div class="page has-sidebar"><div class="siteHeader">{other}</div><div class="cookie-bar">{notice}
        </div><div class="row"><div class="post"><h1>{title}</h1><div class="ad-slot">{other}</div><div class="text">
        {body}</div><div class="share">{other}</div></div><div id="sidebar"><p>{comment}</p></div></div>
        <div class="comment-list"><div><p>{comment}</p></div></div></div>""",
    "unmarked": """<div>{menu}</div><div>{notice}</div><div><div><h1>{title}</h1>{body}<div>Share this story</div></div>
        <div><h3>More</h3><ul><li><a href="/1">{other}</a><li><a href="/2">{title}</a></ul></div></div>
        <div><h3>Readers say</h3><div><b>ann</b><p>{comment}</p></div><div><b>bob</b><p>{other}</p></div></div>
        <div>{notice} {notice}</div>""",
    "opaque": """<div class="x1">{menu}</div><div class="x2"><p>{notice}</p></div><div class="x3"><h2>{title}</h2>{body}
        </div><div class="x4"><p>{other}</p></div><div class="x5"><div class="x6"><p>{comment}</p></div><div class="x6">
        <p>{other}</p></div></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}
        <tr><td>Contact us</table>""",
    "form": """<form id="page"><div>{menu}</div><div><h1>{title}</h1></div><div>{body}</div>
        <div>{notice}</div></form>""",
    "flat": """<div>{menu}</div><h1>{title}</h1>{body}<div class="footer">{other}</div><div>{notice}</div>""",
}


def make_article(seed: object) -> tuple[str, list[str]]:
    """Return the HTML and text blocks of a random sequence of paragraphs, headings, lists, quotes and tables."""
    rng = random.Random(str(seed))
    templates = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<ul><li>{}<li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    templates += ["<pre>{}</pre>", "<table><tr><td>{}<td>{}</table>"]
    markup = "<p>{}</p>" + "".join(rng.choices(templates, k=rng.randrange(8)))
    blocks = [
        make_synthetic_text("en", (seed, i), rng.randint(12, 60))
        for i in range(markup.count("{}"))
    ]
    linked_blocks = [
        re.sub(r"^(\S+) (\S+)", r'<em>\1</em>\n <a href="/x">\2</a>', block)
        for block in blocks
    ]
    return markup.format(*linked_blocks), blocks


def make_page(layout: str, seed: object) -> tuple[str, str]:
    (body, blocks), title = make_article(seed), make_synthetic_text(
        "en", (seed, "title"), 5
    )
    boilerplate = {
        "other": make_synthetic_text("en", (seed, "other"), 8),
        "comment": make_synthetic_text("en", (seed, "comment"), 50),
    }
    inner_html = LAYOUTS[layout].format(
        title=title, body=body, menu=MENU, notice=COOKIE_NOTICE, **boilerplate
    )
    head = f"<head><title>{title}</title><style>p{{}}</style><script>if (a<b) write('</p>')</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{inner_html}</body></html>", "\n\n".join(
        [title, *blocks]
    )


def pages(spark, rows: list[tuple]):
    return create_df(spark, "url string, html string", rows).repartition(3)


def spelled(token: Token) -> str:
    return (
        "#"
        if token.tag == TEXT
        else f"<{token.tag}>{''.join(map(spelled, token.children))}</{token.tag}>"
    )


def assert_articles_extracted(spark, site: list[tuple[str, str]]) -> None:
    pages_df = pages(
        spark, [(f"//a.example/{i}", source) for i, (source, _) in enumerate(site)]
    )
    expected = {f"//a.example/{i}": text for i, (_, text) in enumerate(site)}
    actual = dict(collect_rows(extract_main_text(pages_df), "url", "text"))
    assert [url for url, text in expected.items() if actual[url] != text] == []


def test_mismatches_generalise_to_text_fields_optionals_and_repeats():
    sources = [
        "<h1>Books</h1><dl><dt>a<dd>b<dt>c<dd>d</dl>",
        "<h1>Books</h1><div>Sale</div><dl><dt>e<dd>f</dl>",
    ]
    assert infer_wrapper([tokenise(source) for source in sources]).expression() == (
        "<body><h1>#LITERAL</h1>(<div>#TEXT</div>)?<dl>(<dt>#TEXT</dt><dd>#TEXT</dd>)+</dl></body>"
    )


def test_skips_feature_extraction_when_tag_and_classes_are_unambiguous():
    tokens = tokenise(
        "<div class='top'>a</div><div class='post wide'><h1>b</h1><p>c<p>d<ul><li>e<li>f</ul></div>"
    )
    wrapper = infer_shape([tokens])
    with patch("tallylake.llm.wrappers._traits", side_effect=AssertionError):
        assert extract_main_blocks(tokens, wrapper) == [*"bcdef"]


@pytest.mark.parametrize(
    ("source", "places"),
    [
        ("<div><table><tr><td>x</table></div>", [1]),
        (
            "<div class='k3 n'>x</div><div class='k2 n'>x</div><div class='n'><a href=/>x</a></div>",
            [3, None, None],
        ),
        ("<div class='k62'>x</div><div class='k63'>x</div>", [62, 63]),
        ("<div class='k63'><a href=/>x</a></div>", [None]),
        ("no markup", [None]),
        ("", []),
    ],
)
def test_aligns_element_to_most_similar_term_within_lookahead(source, places):
    divs = "".join(f"<div class='k{i}'>x</div>" for i in range(2, 80))
    wrapper = infer_shape(
        [tokenise(f"<div><p>x</div><div><table><tr><td>x</table></div>{divs}")]
    )
    assert aligned(wrapper, tokenise(source)) == [
        None if index is None else wrapper.terms[index] for index in places
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_regex_matches_all_sampled_pages(layout):
    sample = [tokenise(make_page(layout, i)[0]) for i in range(16)]
    expression = re.sub("#TEXT|#LITERAL", "#", infer_wrapper(sample).expression())
    assert "|" not in expression and all(
        re.fullmatch(expression, spelled(tokens)) for tokens in sample
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("sampled", [4, 16])
def test_wrapper_extracts_articles_from_unseen_pages(layout, sampled):
    wrapper = infer_site_wrapper(
        [tokenise(make_page(layout, i)[0]) for i in range(sampled)]
    )
    for source, text in (make_page(layout, i) for i in range(200)):
        assert "\n\n".join(extract_main_blocks(tokenise(source), wrapper)) == text


@pytest.mark.usefixtures("no_broadcasts")
def test_infers_wrapper_per_host_regardless_of_page_count(spark):
    page_counts = dict.fromkeys(LAYOUTS, 10) | {
        "unmarked": 300,
        "semantic": 1,
        "classes": 1,
    }
    site = {
        f"https://{layout}.example/{i}": make_page(layout, i)
        for layout, count in page_counts.items()
        for i in range(count)
    }
    pages_df = pages(spark, [(url, source) for url, (source, _) in site.items()])
    assert dict(collect_rows(extract_main_text(pages_df), "url", "text")) == {
        url: text for url, (_, text) in site.items()
    }
    assert collect_sorted_values(infer_wrappers(pages_df), "count") == sorted(
        page_counts.values()
    )


@pytest.mark.parametrize(
    "layouts", list(itertools.combinations(LAYOUTS, 5)), ids="+".join
)
def test_infers_wrapper_per_layout(layouts):
    wrappers = infer_layout_wrappers(
        [tokenise(make_page(layout, i)[0]) for i in range(4) for layout in layouts]
    )
    assert len(wrappers) == 1 + len(layouts)
    for source, text in (make_page(layout, i) for layout in layouts for i in range(30)):
        tokens = tokenise(source)
        assert (
            "\n\n".join(extract_main_blocks(tokens, select_wrapper(tokens, wrappers)))
            == text
        )


def test_rare_or_unseen_layout_falls_back_to_site_wrapper():
    sample = [
        tokenise(make_page(layout, i)[0])
        for i, layout in enumerate(["table"] * 4 + ["opaque"])
    ]
    site_wrapper, layout_wrapper = wrappers = infer_layout_wrappers(sample)
    assert select_wrapper(sample[0], wrappers) is layout_wrapper
    assert (
        select_wrapper(sample[-1], wrappers)
        is select_wrapper(tokenise(""), wrappers)
        is site_wrapper
    )
    assert len(infer_layout_wrappers(sample[:4])) == 1


def test_extracts_articles_from_host_with_multiple_layouts(spark):
    site = {
        f"//a.example/{i}": make_page(("unmarked", "table", "flat")[i % 3], i)
        for i in range(150)
    }
    pages_df = pages(spark, [(url, source) for url, (source, _) in site.items()])
    assert dict(collect_rows(extract_main_text(pages_df), "url", "text")) == {
        url: text for url, (_, text) in site.items()
    }
    assert collect_sorted_values(infer_wrappers(pages_df), "size(expressions)") == [4]


def test_infers_literals_for_minority_layout_of_large_host(spark):
    assert_articles_extracted(
        spark, [make_page("flat" if i < 6 else "semantic", i) for i in range(600)]
    )


@pytest.mark.parametrize("other_heading", ["Outlook", "Conclusion"])
def test_heading_shared_by_some_articles_is_not_a_literal(spark, other_heading):
    def make_article_page(seed: int) -> tuple[str, str]:
        heading = "" if seed % 3 else "Conclusion" if seed > 6 else other_heading
        blocks = [
            make_synthetic_text("en", (seed, "title"), 5),
            make_synthetic_text("en", seed, 40),
            heading,
        ]
        return (
            "<article><h1>{}</h1><p>{}</p><h2>{}</h2></article>".format(*blocks),
            "\n\n".join(blocks).strip(),
        )

    assert_articles_extracted(spark, [make_article_page(i) for i in range(300)])


def test_term_counts_include_duplicate_and_empty_pages_without_aligning_leaves():
    site = [
        tokenise(source)
        for source in ("<p>a<p>a<p>b", "<p>a<p>a<p>b", "", "<div>unknown</div>")
    ]
    shape = infer_shape(site[:1])
    with patch("tallylake.llm.wrappers.aligned", side_effect=aligned) as align_spy:
        actual = tallies(shape, site)
    term_totals = [
        TermCount(0, None, 4, 4, 13),
        TermCount(1, None, 2, 6, 6),
        TermCount(2, None, 2, 6, 6),
    ]
    assert sorted(actual, key=str) == sorted(
        [*term_totals, *(TermCount(2, text_hash(text), 2) for text in "ab")], key=str
    )
    assert all(call.args[1].children for call in align_spy.call_args_list)


@pytest.mark.parametrize(
    "source",
    ["", "é😀", f"<nav class='a b'>{MENU}</nav><p>c<p>c", "<div>" * 500 + "deep"],
)
def test_skeleton_round_trip_preserves_tokens(source):
    assert from_skeleton(to_skeleton(tokenise(source))) == tokenise(source)


def test_literal_detection_tolerates_one_outlier_page():
    sources = [make_page("flat", i)[0] for i in range(100)]
    wrapper = infer_site_wrapper(
        [
            tokenise(source)
            for source in [*sources[:-1], sources[-1].replace(COOKIE_NOTICE, "Closed")]
        ]
    )
    assert (
        "\n\n".join(extract_main_blocks(tokenise(sources[0]), wrapper))
        == make_page("flat", 0)[1]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_merged_shape_matches_pages_of_all_input_shapes(layout):
    site = [tokenise(make_page(layout, i)[0]) for i in range(24)]
    merged = reduce(merge_shapes, (infer_shape(site[start::8]) for start in range(8)))
    assert all(
        re.fullmatch(merged.expression().replace("#TEXT", "#"), spelled(tokens))
        for tokens in site
    )


def test_multilevel_merge_counts_every_page(spark):
    site = {
        f"//a.example/{i}": make_page("unmarked" if i % 10 else "flat", i)
        for i in range(200)
    }
    # Exclude pages dominated by the cookie notice, which would be treated as duplicates of each other.
    site = {
        url: (source, text)
        for url, (source, text) in site.items()
        if len(text) > 4 * len(COOKIE_NOTICE)
    }
    pages_df = pages(spark, [(url, source) for url, (source, _) in site.items()])
    wrappers_df = infer_wrappers(pages_df, group_pages=2)
    site_page_count, *layout_page_counts = (
        Term.from_json(wrapper).pages for wrapper in wrappers_df.first()["wrappers"]
    )
    assert (
        site_page_count == sum(layout_page_counts) == len(site)
        and len(layout_page_counts) == 2
    )
    texts = dict(collect_rows(extract_main_text(pages_df, wrappers_df), "url", "text"))
    assert texts == {url: text for url, (_, text) in site.items()}


def test_very_long_page_does_not_bloat_or_break_wrapper(spark):
    site = {f"//a.example/{i}": make_page("flat", i) for i in range(10)}
    body = "<ol>" + "".join(f"<li>entry {i}" for i in range(15_000)) + "</ol>"
    long_page = LAYOUTS["flat"].format(
        title="Index", body=body, menu=MENU, notice=COOKIE_NOTICE, other="End"
    )
    pages_df = pages(
        spark,
        [
            ("//a.example/long", long_page),
            *((url, source) for url, (source, _) in site.items()),
        ],
    )
    wrappers_df = infer_wrappers(pages_df)
    texts = dict(collect_rows(extract_main_text(pages_df, wrappers_df), "url", "text"))
    assert all(texts[url] == text for url, (_, text) in site.items())
    assert max(map(len, wrappers_df.first()["wrappers"])) < 20_000


@pytest.mark.usefixtures("no_broadcasts")
def test_large_wrapper_is_not_dropped(spark):
    clauses_html = "".join(
        f'<div class="{"x" * 1_500}-{i}">Clause {i}</div>' for i in range(100)
    )
    large_pages = [make_page("flat", i) for i in range(12)]
    large_pages = [
        (source.replace("</body>", clauses_html), text)
        for source, text in large_pages
        if len(text) > 1_200
    ]
    assert len(large_pages) > 2
    assert_articles_extracted(
        spark, large_pages + [make_page("table", i) for i in range(20, 30)]
    )


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    source, text = make_page("semantic", "copied")
    duplicates = [
        (f"https://a.example/{i}", f"{source}<!-- {i} -->") for i in range(30)
    ]
    assert collect_row_counts(extract_main_text(pages(spark, duplicates)), "text") == {
        (text,): 30
    }


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;c", ["a&b <i> é😀 c"]),
        (
            "<P TITLE='a>b'>un<B>broken</B><br>line<p>1 < 2<!-- <p>no --></div>",
            ["unbroken line", "1 < 2"],
        ),
        ("<div>one<br> <br>two<hr>three</div>", ["one", "two", "three"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<button>f</button><p style='display: none'>g",
            ["ae"],
        ),
        (
            "<article><p><a href='/'>only a link</a><p>same<p>same</article>",
            ["only a link", "same", "same"],
        ),
        ("<p>cut off<a href='", ["cut off"]),
        ("<p>kept<script>never closed<p>", ["kept"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        (
            "<p>a <span class='ad'>buy</span>b</p><div><h3>3 Comments</h3><p>a far longer remark</div>",
            ["a b"],
        ),
        (
            "<div class='sidebar-left'><article><p>the story</article></div>",
            ["the story"],
        ),
        (
            "<div><p>short</p></div><div>"
            + "<div><b>ann</b><p>a far longer remark</p></div>" * 2,
            ["short"],
        ),
        (
            "<div>by far the longest paragraph</div><div>end</div>",
            ["by far the longest paragraph", "end"],
        ),
        (f"<p>&#{'9' * 5_000};", ["\ufffd"]),
        ("no markup", ["no markup"]),
        (f"<nav>{MENU}</nav><footer>x</footer>", []),
    ],
    ids=range(15),
)
def test_handles_edge_case_markup(source, blocks):
    assert extract_main_blocks(tokenise(source), None) == blocks


def test_bare_tags_and_plain_text_skip_decoding_and_repair():
    with (
        patch("html.unescape", side_effect=AssertionError),
        patch("tallylake.llm.html_tokens._described", side_effect=AssertionError),
        patch(
            "tallylake.llm.html_tokens._Builder._end_open", side_effect=AssertionError
        ),
    ):
        tokens = tokenise("<div><p>a <b>b</b></p><ul><li>c</li><li>d</li></ul></div>")
    assert (
        spelled(tokens)
        == "<body><div><p>#</p><ul><li>#</li><li>#</li></ul></div></body>"
    )


def test_normalises_all_whitespace_to_single_space():
    for space in [
        *filter(str.isspace, map(chr, range(sys.maxunicode + 1))),
        "  ",
        "&#32; ",
    ]:
        assert extract_main_blocks(
            tokenise(f"<p>{space}a{space}b{space}<p>{space}"), None
        ) == ["a b"]
    assert extract_main_blocks(tokenise("<p>a\u200bb\x00c"), None) == ["a\u200bb\x00c"]


def test_handles_nulls_duplicate_rows_and_very_long_page(spark):
    long_page = "".join(f"<p>paragraph {i}" for i in range(50_000))
    rows = [
        (None, "<p>😀"),
        (None, "<p>😀"),
        ("no url", ""),
        ("http://a.example", None),
        ("HTTP://B.example:80", long_page),
    ]
    result_df = extract_main_text(with_clashing_columns(pages(spark, rows)))
    long_text = long_page.replace("<p>", "\n\n").strip()
    assert collect_row_counts(result_df, "text", "n_chars") == {
        ("😀", 1): 2,
        ("", 0): 2,
        (long_text, len(long_text)): 1,
    }
    assert_clashing_columns_preserved(result_df)
    assert extract_main_text(pages(spark, [])).count() == 0
