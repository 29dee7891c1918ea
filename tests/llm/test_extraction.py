"""Tests for main text extraction. All inline HTML pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, prose
from tests.support import frame
from tillcast.llm.extraction import BlockModel, extract_main_text, fit_block_model
from tillcast.llm.html_blocks import parse_blocks
from tillcast.llm.min_cut import min_cut_labels
from tillcast.llm.queries import page_main_text
from tillcast.llm.tables import SCHEMAS, read_table

FIRST = prose(1, 50)
SECOND = prose(2, 40)
NOISE = prose(3, 25)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a>b'>About us</a></ul>"
BODY = f"<h1>Head line</h1><p>{FIRST}<p>Yes<p>{SECOND}"
NODE = st.integers(0, 6)


def get_content_blocks(page, model=BlockModel()):
    blocks = parse_blocks(page)
    return [
        block.text
        for block, is_content in zip(blocks, model.labels(blocks))
        if is_content
    ]


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODE, NODE, st.integers(0, 6)), max_size=14),
)
def test_min_cut_cost_matches_brute_force_minimum(gains, edges):
    def cost(labels):
        unary_cost = sum(
            abs(gain) for gain, label in zip(gains, labels) if (gain > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    assert cost(min_cut_labels(gains, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1>{menu}</header><main>{body}</main><aside><p>{noise}</aside>",
        "<div class=cookie-notice>{noise}</div><article>{body}</article><footer>{noise}",
        "<article>{body}<section id=comments><article><p>{noise}</article></section></article>",
        "<article>{body}<form><label>{noise}</label></form><div class='adSlot'>{noise}</div>",
        "<body class=sidebar><div class='has-sidebar'><div id=content>{body}</div><p>{noise}",
        "<div>{menu}</div><div>{body}</div><div><a href=/x>{noise}</a></div><div>(c) Us</div>",
        "<table><tr><td>{menu}<td><div>{body}</div><td><a href=/x>More</a></table>",
        "<title>{noise}</title><script>'</p>{noise}'</script><!-- {noise} --><main>{body}",
        "<main>{body}<p hidden>{noise}<p style='display: none'>{noise}</p><button>Go</button>",
        "<form id=page><nav>{menu}</nav><article>{body}</article><footer>{noise}</footer></form>",
        "<form><div class=content-sidebar-wrap><div>{body}</div><div class=sidebar><p>{noise}",
        "<article>{body}</article><div id=comments><h1>Replies</h1>"
        + "<p>{noise}" * 20,
    ],
)
def test_extracts_article_across_layouts(layout):
    page = layout.format(menu=MENU, body=BODY, noise=NOISE)
    assert get_content_blocks(page) == ["Head line", FIRST, "Yes", SECOND]


def test_keeps_content_in_misleading_markup_and_drops_inline_ads(
    spark, sample_dir, tmp_path
):
    title = "<h2>Title</h2>"
    first = f"<p>{FIRST}</p>"
    second = f"<p>{SECOND}</p>"
    sections = (
        f"<section id=discussion>{first}</section><section id=related-work>{second}"
    )
    layouts = [
        f"<article>{title}{sections}</section></article>",
        f"<article class='post comments-open'>{title}{first}{second}</article>",
        f"<form><article>{title}{first}{second}</article></form>",
        f"<form><div>{title}{first}{second}</div></form>",
        f"<article>{title}{first}<ins class=advert>{NOISE}</ins>{second}</article>",
        f"<article>{title}{first}<p class=ad-unit>{NOISE}</p>{second}</article>",
    ]
    rows = [
        (-n, "u", f"<nav>{MENU}</nav>{layout}<footer>{NOISE}</footer>")
        for n, layout in enumerate(layouts, 1)
    ]
    pages = frame(spark, SCHEMAS["pages"], rows).union(
        read_table(spark, sample_dir, "pages")
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    actual = page_main_text(spark, str(tmp_path)).where("page_id < 0").collect()
    assert [row.text for row in actual] == [f"Title\n{FIRST}\n{SECOND}"] * len(layouts)
    assert [get_content_blocks(row[2]) for row in rows] == [
        ["Title", FIRST, SECOND]
    ] * len(layouts)


@pytest.mark.parametrize(
    "name", ["class=related", "class=social-history", "id=cookie-recipes"]
)
def test_prose_overrides_boilerplate_attribute_but_links_do_not(name):
    page = f"<article><p>{FIRST}</p><section {name}>{{}}</section></article>"
    assert get_content_blocks(page.format(f"<h2>More</h2><p>{SECOND}")) == [
        FIRST,
        "More",
        SECOND,
    ]
    if name.startswith("class"):
        assert get_content_blocks(page.format(MENU)) == [FIRST]


@pytest.mark.parametrize("box", ["footer", "aside", "div class=cookie-notice", "form"])
def test_boilerplate_only_page_has_no_content(box):
    assert get_content_blocks(f"<nav>{MENU}</nav><{box}><p>{NOISE}</p>") == []


def test_excludes_many_nested_comments_from_short_post():
    comment = f"<li><article><div><div><p>{FIRST}</p></div></div></article></li>"
    page = f"<main><article><p>A short post of one line.</article><ol id=comments>{comment * 300}"
    assert get_content_blocks(page) == ["A short post of one line."]


def test_keeps_paragraph_containing_span_with_boilerplate_class():
    page = f"<article><p><span class=comment>First</span> {FIRST}</p><p>{SECOND}</p></article>"
    assert get_content_blocks(page) == [f"First {FIRST}", SECOND]


@pytest.mark.parametrize("n_zeros", [0, 6, 100, 10_000])
def test_numeric_character_references_ignore_leading_zeros(n_zeros):
    (block,) = parse_blocks("&#{0}65;&#{0}128512&#x{0}42;&#{0}0;".format("0" * n_zeros))
    assert block.text == "A😀B�"


def test_neighbour_smoothing_corrects_misclassified_block():
    page = f"<div><p>{FIRST}</p><ul><li>See <a href=/x>it</a></li></ul><p>{SECOND}</p></div>"
    assert get_content_blocks(page) == [FIRST, "See it", SECOND]
    assert get_content_blocks(page, BlockModel(adjacency=0, kinship=0)) == [
        FIRST,
        SECOND,
    ]


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<P> a&amp;lt;<b>b</b>\n\t&#233;&#x1F600;&nbsp;1 < 2 &nosuch; <BR/>next</p></div>"
    assert [block.text for block in parse_blocks(page)] == [
        "a&lt;b é😀 1 < 2 &nosuch;",
        "next",
    ]


@given(
    st.lists(
        st.sampled_from([*"<>/='\"& x", "<p", "</p>", "<a href", "<!--", "<li>", "&#"])
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        text == text.strip() != ""
        for text in get_content_blocks("<main>" + "".join(fragments))
    )


def extract_article_text(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(part).split())
        for part in re.split("<[^>]*>", inner_html)
    ]
    return "\n".join(filter(None, blocks))


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages")
    expected = {row.page_id: extract_article_text(row.html) for row in pages.collect()}
    rows_by_id = collect_by_id(page_main_text(spark, sample_dir))
    assert {
        page_id: (row.text, row.n_chars) for page_id, row in rows_by_id.items()
    } == {page_id: (text, len(text)) for page_id, text in expected.items()}
    generic_html = F.regexp_replace(
        "html", r'<(/?)(article|nav|footer|div class="ad")>', "<$1div>"
    )
    held_out_df = pages.where("page_id % 2 = 1").withColumn("html", generic_html)
    rows = extract_main_text(
        held_out_df, fit_block_model(pages.where("page_id % 2 = 0"))
    ).collect()
    assert sum(row.text == expected[row.page_id] for row in rows) >= 0.8 * len(rows)


def test_edge_case_pages(spark):
    lines = [f"Line {n}." for n in range(30_000)]
    nested_html = (
        "<main>" + "<div>" * 20_000 + "<p>".join(["", *lines]) + "<p>&#" + "9" * 5000
    )
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", MENU),
        (2, "u", MENU),
        (3, None, nested_html),
    ]
    pages = frame(spark, SCHEMAS["pages"], rows).withColumns(
        {"text": F.lit(1), "main": F.lit(2)}
    )
    actual = (
        extract_main_text(pages, fit_block_model(pages)).orderBy("page_id").collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in rows]
    assert [row.text for row in actual] == ["", "", "", "", "\n".join([*lines, "�"])]
    empty_df = frame(spark, SCHEMAS["pages"], [])
    assert (
        fit_block_model(empty_df) == BlockModel()
        and extract_main_text(empty_df).isEmpty()
    )
