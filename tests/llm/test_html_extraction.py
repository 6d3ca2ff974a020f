"""Tests for leaf block parsing, linear-chain inference against brute force, and extraction on unseen pages."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswake.llm.html_blocks import extract_leaf_blocks
from crosswake.llm.html_extraction import (
    BlockModel,
    forward_backward,
    train_block_model,
)
from crosswake.llm.queries import main_texts
from crosswake.llm.starter_pages import generate_starter_pages
from tests.llm.corpus import (
    LONG_TEXT,
    frame,
    sort_nulls_last,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

ARTICLE_LINES = [
    "Ferry delayed",
    "The evening ferry left two hours late & arrived after midnight, the port said.",
    "Why?",
]
ARTICLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1><p>{html.escape(ARTICLE_LINES[1])}</p><p>{ARTICLE_LINES[2]}</p>"
BOILERPLATE_TEXT = "This is a long sentence that reads like an article, although it is not a part of one at all."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
LAYOUTS = [
    f"<header><h1>Port News</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><h2>2 replies</h2><article><p>{BOILERPLATE_TEXT}</p></article></section></main>'
    f"<aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>",
    f'<body class="sidebar-left"><div class="cookie-bar">{BOILERPLATE_TEXT}<button>OK</button></div><div class="has-sidebar">'
    f'<div class="entryContent">{ARTICLE_HTML}</div><div class="comment-list"><p>{BOILERPLATE_TEXT}</p></div></div>',
    f'<article>{ARTICLE_HTML.replace("</p>", f"</p><div class=ad-slot>{BOILERPLATE_TEXT}</div>", 1)}'
    f"<form><label>Your address</label><input></form></article><div>{BOILERPLATE_TEXT}</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><div>© Port News {MENU_HTML}</div>",
    ARTICLE_HTML,
    f"<div>{BOILERPLATE_TEXT}</div><div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3><p>{BOILERPLATE_TEXT}</p></div></div>"
    f"<div><div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div><div><b>Bob</b><p>{BOILERPLATE_TEXT}</p></div></div><div>{BOILERPLATE_TEXT}</div>",
    f'<form><nav>{MENU_HTML}</nav><div class="sidebar-layout"><div>{ARTICLE_HTML}</div><aside>{BOILERPLATE_TEXT}</aside></div></form>',
]


@pytest.fixture(scope="module")
def model(spark):
    return train_block_model(generate_starter_pages(spark))


def chain_score(labels, emissions, transitions):
    return np.dot(labels, emissions) + sum(
        transitions[pair] for pair in pairwise(labels)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p>&lt;f&gt; &amp;amp; &#233;",
            ["a bc d e", "<f> &amp; é"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p hidden>h<p>shown",
            ["shown"],
        ),
        (
            "<div>before<p>inside</p>after</div></span></div>tail",
            ["before", "inside", "after", "tail"],
        ),
        (
            "<p>one <button><div>press</div></button>two<![odd]> &#"
            + "9" * 5_000
            + ";",
            ["one two �"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<P title='a > b'>1 < 2<svg/> <!-->too<SCRIPT>x</Script >"
            + "<a " * 200_000,
            ["1 < 2 too"],
        ),
        ("kept" + "<!--" * 200_000, ["kept"]),
    ],
    ids=["inline", "unread", "nested", "malformed", "deep", "open-tag", "open-comment"],
)
def test_extracts_leaf_blocks(page, expected):
    assert [block.text for block in extract_leaf_blocks(page)] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>[-x ", "</", "<!", "&#", '="', "<p>", "<li>", "</li>", "<svg>"]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=1 + seed % 6)
    transitions = rng.normal(size=(2, 2))
    label_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
    scores = np.array(
        [chain_score(labels, emissions, transitions) for labels in label_sequences]
    )

    model = BlockModel(
        {str(i): weight for i, weight in enumerate(emissions)}, transitions.tolist()
    )
    assert (
        model.best_labels([[name, "unknown"] for name in model.weights])
        == label_sequences[scores.argmax()].tolist()
    )

    valid_mask = np.arange(8) < len(emissions)
    log_partition, marginals, transition_counts = forward_backward(
        np.resize(emissions, (1, 8)), valid_mask[None], transitions
    )
    probabilities = np.exp(scores - log_partition)
    assert probabilities.sum() == pytest.approx(1) and marginals[
        0, valid_mask
    ] == pytest.approx(probabilities @ label_sequences)
    assert transition_counts[0, 1] == pytest.approx(
        probabilities @ (np.diff(label_sequences) == 1).sum(axis=1)
    )


def test_query_extracts_exact_article_text_from_sample(spark, corpus_dir, corpus_db):
    expected = []
    for page_id, url, page in corpus_db.sql(
        "SELECT page_id, url, html FROM pages"
    ).fetchall():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(main_texts(spark, corpus_dir), "*") == sort_nulls_last(
        expected
    )


def test_extraction_accuracy_on_held_out_starter_pages(spark, model):
    pages = generate_starter_pages(spark, 300, first_seed=10_000).collect()
    assert sum(model.main_text(page.html) == page.text for page in pages) >= 0.95 * len(
        pages
    )


@pytest.mark.parametrize(
    "page", LAYOUTS, ids="semantic named interrupted table bare unmarked framed".split()
)
def test_extracts_article_from_hand_written_layouts(model, page):
    assert model.main_text(page).split("\n") == ARTICLE_LINES


def test_training_labels_determine_extracted_content(spark):
    rows = [
        (f"<article>{prose(n)}</article><aside>{prose(n + 50)}</aside>", prose(n + 50))
        for n in range(20)
    ]
    rows += [rows[0], (None, "a"), ("<p>b", None), ("", "")]
    pages = with_conflicting_columns(frame(spark, rows, "html string, text string"))
    page = "<article>In the article.</article><aside>In the margin.</aside>"
    assert train_block_model(pages).main_text(page) == "In the margin."
    assert train_block_model(pages.limit(0)).main_text(page) == ""


def test_handles_edge_case_pages(spark, model):
    edge_cases = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        f"<article><p>{LONG_TEXT}",
        "<article>" + "<p>Again and again." * 5_000,
    ]
    pages = frame(spark, enumerate(edge_cases), "n int, html string")
    actual = [
        text
        for _, text in collect_sorted_tuples(
            pages.withColumn("text", model.extract("html")), "n", "text"
        )
    ]
    assert actual == ["", "", "", LONG_TEXT, "\n".join(["Again and again."] * 5_000)]


def test_query_trains_on_labelled_pages_in_data_dir(spark, tmp_path):
    layout = "<article><p>Boilerplate on this site.</p></article><footer>{}</footer>"
    labelled_pages = [
        (layout.format(text), text)
        for text in ("one note", "another note", "a third note")
    ]
    frame(spark, labelled_pages, "html string, text string").write.parquet(
        f"{tmp_path}/labelled_pages.parquet"
    )
    pages = frame(
        spark,
        [(1, "", layout.format("a new note"))],
        "page_id bigint, url string, html string",
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_tuples(main_texts(spark, str(tmp_path)), "text") == [
        ("a new note",)
    ]
