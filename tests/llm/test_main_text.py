"""Test main text extraction. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted
from tests.llm.texts import table
from tillwater.llm.corpus import Corpus
from tillwater.llm.decision_tree import format_tree, fit_tree, predict
from tillwater.llm.html_blocks import FEATURES, page_blocks
from tillwater.llm.labelled_pages import generate_labelled_pages
from tillwater.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    extract_labelled_blocks,
    extract_main_text_batch,
)
from tillwater.llm.queries import page_texts

PROSE = "The ferry left at dawn and nobody on the quay could say when it would be back again."
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">All news</a></ul>'
BODY = f"<p>{PROSE}<p>No.</p><h2>Later</h2><p>See <a href=x>the timetable</a>.</p><p>End.</p>"
EXPECTED_TEXT = f"Ferry\n{PROSE}\nNo.\nLater\nSee the timetable.\nEnd."
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>Ferry</h1>
        </header>{BODY}<aside>{PROSE}</aside></article>
        <section id="comments"><article><p>{PROSE * 9}
        </article></section></main><form><p>{PROSE}</p></form><footer>{PROSE}</footer>""",
    "classes": f"""<div class="page with-sidebar"><div id="cookieBar"><p>{PROSE}</div>{LINKS}
        <div class="post"><h1>Ferry</h1><div class="ad-slot">{PROSE}</div>{BODY}</div>
        <div class="sidebar"><p>{PROSE}</p></div></div>""",
    "nameless": f"""<div>{LINKS}</div><div><p>{PROSE}</p></div><div><h1>Ferry</h1>{BODY}</div>
        <div><div><b>Ana</b><p>{PROSE * 3}</p></div></div><div>All rights reserved</div>""",
    "pieces": f"""{LINKS}<div><h1>Ferry</h1></div><div class="t"><p>{PROSE}<p>No.</div>
        <div>Buy</div><div class="t">{BODY[BODY.index("<h2>") :]}</div><div>{PROSE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Ferry</h1>{BODY}<td>{PROSE}</table>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    page = """<title>no</title><script>a="<p>"</script><p> Fish &amp;\n<b>ch</b>ips&#33;<!-- no -->
              <p hidden>no<p><a href=x>one two</a> three four<br>last"""
    texts, features = page_blocks(page)
    assert texts == ["Fish & chips!", "one two three four", "last"]
    assert features[1][:6] == (4, 0.5, 3, 0, 1, 0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from('< > / ! [ & - ? = " p li td h1 a div article x; #'.split())
    )
)
def test_parses_arbitrary_markup(fragments):
    texts, features = page_blocks("".join(fragments))
    assert [len(row) for row in features] == [len(FEATURES)] * len(texts)


def test_decision_tree_learns_nested_rules():
    features = np.array([(x, y) for x in range(6) for y in range(6)], float)
    labels = (features[:, 0] > 1) & (features[:, 1] < 5)
    tree = fit_tree(features, labels, max_depth=3, min_leaf=1)
    assert (predict(tree, features) == labels).all()
    assert format_tree(tree, "xy").startswith(
        "if x <= 1.5:\n  no\nelse:\n  if y <= 4.5:"
    )


def test_classifies_held_out_blocks_and_uses_neighbour_features(spark, tree):
    held_out_df = extract_labelled_blocks(generate_labelled_pages(spark, seed=5000))
    features, is_main = zip(*held_out_df.collect(), strict=True)
    assert np.mean(predict(tree, np.array(features)) == is_main) > 0.98
    assert "next_link_density" in format_tree(tree, FEATURES)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_hand_written_layouts(tree, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], tree) == [EXPECTED_TEXT]


def test_handles_edge_case_long_and_duplicate_pages(spark, tree):
    nested_page = "<div>" * 20_000 + PROSE
    long_page = f"<p>{PROSE}" * 20_000
    pages = [None, "", "<script>", "😀", "😀", nested_page, long_page]
    pages_df = table(
        spark, "n int, html string, text int", [(n, p, 0) for n, p in enumerate(pages)]
    )
    expected_texts = ["", "", "", "😀", "😀", PROSE, "\n".join([PROSE] * 20_000)]
    extracted = collect_sorted(
        extract_main_text(pages_df, tree), "n", "text", "n_chars"
    )
    assert extracted == [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_keeps_all_blocks_without_labelled_pages(spark):
    assert (
        fit_block_tree(table(spark, "html string, main_text string", [(None, None)]))
        is True
    )


def test_corpus_main_text_matches_article_elements(spark, sample_folder):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            " ".join(html.unescape(text).split()) for text in fragments if text.strip()
        )

    pages = collect_sorted(Corpus(spark, sample_folder).pages(), "page_id", "html")
    expected = [(page_id, extract_article_text(page)) for page_id, page in pages]
    assert (
        collect_sorted(page_texts(spark, sample_folder), "page_id", "text") == expected
    )
