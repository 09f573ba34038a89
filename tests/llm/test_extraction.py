"""Test HTML block parsing, BiLSTM gradients, and main-text extraction on unseen pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulastat.llm import queries
from aulastat.llm.extraction import (
    fit_block_labeller,
    extract_main_texts,
    with_main_text,
)
from aulastat.llm.html_blocks import extract_text_blocks
from aulastat.llm.lstm import BiLstm
from tests.comparing import sorted_rows
from tests.llm.texts import TextGenerator, read_sample_rows, add_conflicting_columns
from tests.tables import create_df

PAGE_SCHEMA = "page_id long, html string"
# Synthetic page layouts. Only {article} is main text; the rest is boilerplate.
LAYOUTS = {
    "semantic": """<div class="cookie-bar">{short}<button>OK</button></div>
        <header><h1>Site</h1><nav>{links}</nav></header><main><article>{article}</article>
        <section id="comments"><h2>Replies</h2><article class="comment"><p>{long}</p></article>
        <form><label>Name</label><textarea>{short}</textarea></form></section></main>
        <aside><p>{long}</p>{links}</aside><footer><p>{short}</p></footer>""",
    "classes": """<div id="top">{links}</div><div class="wrap"><div class="postBody">{article}</div>
        <div class="sidebar"><h3>More</h3><p>{long}</p></div>
        <div class="comments"><div><p>{long}</p></div></div></div><div id=footer>{short}</div>""",
    "unnamed": """<div class="c1">{links}</div><div class="c2">{short}</div>
        <div class="c3">{article}</div><div><h3>More</h3>{links}</div><div>&copy; {short}</div>""",
    "insets": """<nav>{links}</nav><article>{article}<div class="ad">{short}</div>
        <aside>{long}</aside></article><footer>{short}</footer>""",
    "flat": "<nav>{links}</nav>{article}<footer>{short}</footer>",
}


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return fit_block_labeller(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> c<br>d<p>e</div></p>f", ["ab c d", "e", "f"]),
        ("<P title='1>0'>&lt;x&gt;&nbsp;&#233;&amp\n y < z", ["<x> é& y < z"]),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>c --><svg/>a<style>p{}',
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul><p hidden>c</p><p class='hidden'>d<a href='",
            ["a", "b", "d"],
        ),
        (f"<p>a&#{'1' * 5000};&#xD800;&#{'0' * 5000}65;", ["a��A"]),
        (
            '<p>a<span style="display: none">b<span>c</span>d</span><span>e</span>',
            ["ae"],
        ),
    ],
    ids=range(6),
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& a!", "<p>", "</p>", "<li", "</div>", "<!--", "<td>"]
        )
    )
)
def test_extracts_normalized_text_from_arbitrary_markup(labeller, fragments):
    [text] = extract_main_texts(pa.array(["".join(fragments)]), labeller).to_pylist()
    assert text == " ".join(text.split())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    network = BiLstm(6, 4, 3)
    network.weights = {
        name: rng.normal(size=param.shape) for name, param in network.weights.items()
    }
    inputs = rng.normal(size=(8, 6))
    labels = rng.integers(2, size=8)
    sample_weights = rng.random(8)

    def compute_perturbed_loss(name, step):
        network.weights[name] += step
        logits = network.logits(network.embed(inputs), lengths)
        network.weights[name] -= step
        return sample_weights @ (np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(
        inputs, lengths, labels, sample_weights
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(loss_delta, rel=1e-5)


def test_extracts_main_text_from_mostly_unseen_sample_pages(spark, data_root):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = read_sample_rows(data_root / "sf0.1", "pages")
    assert sorted_rows(queries.page_texts(spark, data_root / "sf0.1")) == sorted(
        map(build_expected_row, pages)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts_and_vocabulary(labeller, layout):
    text_gen = TextGenerator(1)
    pages = []
    expected = []
    for _ in range(100):
        title, *body = text_gen.text(6), *(
            text_gen.text(text_gen.randint(10, 90)) for _ in range(4)
        )
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in body
        )
        links = (
            "<ul>"
            + "".join(f"<li><a href=/>{word}</a>" for word in text_gen.words(5))
            + "</ul>"
        )
        parts = {
            "article": article,
            "links": links,
            "short": text_gen.text(9),
            "long": text_gen.text(70),
        }
        pages.append(f"<html><body>{LAYOUTS[layout].format(**parts)}</body></html>")
        expected.append(" ".join([title, *body]))
    actual = extract_main_texts(pa.array(pages), labeller).to_pylist()
    assert (
        sum(text == expected_text for text, expected_text in zip(actual, expected))
        >= 95
    )


def test_handles_edge_case_pages(spark, labeller):
    short_html = "<article><p>Ñandú 📚 here.</p></article>"
    long_html = (
        "<nav><a>Home</a></nav><article>"
        + "<p>One more sentence of the story.</p>" * 20_000
    )
    rows = [
        (None, short_html),
        (None, short_html),
        (1, None),
        (2, ""),
        (3, "<div>" * 50_000),
        (4, long_html),
    ]
    pages_df = add_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows), "text")
    long_text = " ".join(["One more sentence of the story."] * 20_000)
    texts = [text for *_, text in sorted_rows(with_main_text(pages_df, labeller))]
    assert texts == ["Ñandú 📚 here.", "Ñandú 📚 here.", "", "", "", long_text]


def test_handles_empty_table(spark):
    pages_df = create_df(spark, PAGE_SCHEMA, [])
    assert with_main_text(pages_df, fit_block_labeller(pages_df, layouts=10)).isEmpty()
