"""Tests for leaf block parsing, the BiLSTM, and main text extraction on unseen pages. All pages are synthetic."""

import numpy as np
import pytest

from filmhouse.llm.batches import RaggedArray
from filmhouse.llm.bilstm import BiLstm
from filmhouse.llm.extraction import BlockLabeller
from filmhouse.llm.html_blocks import BIT_BY_NAME, extract_leaf_blocks
from filmhouse.llm.plans import read_corpus_table
from tests.llm.support import assert_gradients, with_clashing_columns
from tests.support import get_data_folder, create_df, collect_sorted_rows

FIRST_PARAGRAPH = "The harbour was rebuilt over three winters, and the town has changed with it in ways that few expected."
SECOND_PARAGRAPH = "Boats now land their catch a mile to the north, where the water is deep enough at every tide."
ARTICLE_HTML = (
    f"<h1>A new harbour</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"A new harbour {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years and I cannot say that I agree with a word of this report.</p>"

PAGES = {
    "every kind of furniture": (
        f"<body class='has-sidebar'><header><h1>The Gazette</h1></header><nav>{NAV_LINKS_HTML}</nav>"
        f"<div id=cookieBanner><p>We use cookies to improve this site.</p></div><main><article>{ARTICLE_HTML}</article>"
        f"<section class=comments><h2>Comments</h2><article>{COMMENT_HTML}</article></section></main>"
        f"<aside><h3>More</h3>{COMMENT_HTML}</aside><form><label>Email</label><button>Go</button></form>"
        "<footer>2025</footer>",
        ARTICLE_TEXT,
    ),
    "furniture within the article": (
        f"<article><header><h1>A new harbour</h1></header><p>{FIRST_PARAGRAPH}</p><div class=ad-slot>Buy a boat today.</div>"
        f"<aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}</p><p hidden>Secret</p><div id=comments>{COMMENT_HTML}</div>"
        "<footer>Filed under towns</footer></article>",
        ARTICLE_TEXT,
    ),
    "unmarked text beside an article": (
        f"<div>Sign up now</div><article>{ARTICLE_HTML}</article><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    "no article element": (
        f"<nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{COMMENT_HTML}</footer>",
        ARTICLE_TEXT,
    ),
    "no declarations at all": (
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/x>Imprint</a></div>",
        ARTICLE_TEXT,
    ),
    "classes only": (
        f"<div class=menu>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}",
        ARTICLE_TEXT,
    ),
    "wrapped in a form": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
        ARTICLE_TEXT,
    ),
    "short": (
        "<article><h2>Ports</h2><ul><li>One<li>Two</ul><table><tr><td>3<td>4</table>",
        "Ports One Two 3 4",
    ),
    "very long": (
        f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 3000}</article><footer>End",
        " ".join([ARTICLE_TEXT] * 3000),
    ),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{COMMENT_HTML}</footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> c<br>d\n\t e<p>f", ["ab c d e", "f"]),
        (
            "<title>t</title><script>var p='</p>'</script><STYLE>p{}</STYLE><!-- <p>x --><p>y",
            ["y"],
        ),
        (
            "<p title='a>b' x=\"<\">&lt;i&gt; &amp;amp; &#233;&#x4e2d;&nbsp;1 < 2",
            ["<i> &amp; é中 1 < 2"],
        ),
        ("plain</div></b>text<a href='never closed", ["plain", "text"]),
        (f"&#{'9' * 5000};<script>never closed", ["�"]),
        (
            "<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<" * 50_000,
            ["deep" + "<" * 50_000],
        ),
    ],
    ids=["inline", "invisible", "references", "stray tags", "huge reference", "deep"],
)
def test_extracts_visible_text_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_block_paths_handle_implicitly_closed_elements():
    blocks = extract_leaf_blocks(
        "<form><article><p class=ad><b>x<p><a>yy</a>zz</article>w"
    )
    paragraph_bits = (
        BIT_BY_NAME["outer form"] | BIT_BY_NAME["article"] | BIT_BY_NAME["paragraph"]
    )
    assert blocks == [
        ("x", paragraph_bits | BIT_BY_NAME["advert"], 0),
        ("yyzz", paragraph_bits, 0.5),
        ("w", BIT_BY_NAME["form"], 0),
    ]


def test_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(1)
    network = BiLstm(
        {
            name: values.astype(float)
            for name, values in BiLstm.untrained(5, rng).weights.items()
        }
    )
    sequences = RaggedArray.of_sizes(rng.normal(size=(9, 5)), [3, 0, 5, 1])
    labels = rng.integers(2, size=9)
    gradients = network.gradients(sequences, labels)
    assert_gradients(
        network.weights, gradients, lambda: network.probabilities(sequences), labels
    )
    assert network.probabilities(sequences.take(np.array([2]))) == pytest.approx(
        network.probabilities(sequences)[3:8]
    )


@pytest.mark.parametrize(
    "crawled", ["true", "false"], ids=["with a crawl", "without pages"]
)
def test_extracts_main_text_from_unseen_layouts(spark, crawled):
    crawl_df = read_corpus_table(spark, get_data_folder("sf0.01"), "pages").filter(
        crawled
    )
    labeller = BlockLabeller.fit(crawl_df)
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    pages_df = with_clashing_columns(
        create_df(spark, "name string, html string", [*rows, rows[0]]), "text"
    )
    actual = collect_sorted_rows(pages_df.select("name", labeller.main_text()))
    assert len(actual) == len(PAGES) + 1
    assert [(name, text) for name, text in actual if text != PAGES[name][1]] == []
    assert pages_df.limit(0).select(labeller.main_text()).collect() == []
