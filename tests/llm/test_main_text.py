import random
from itertools import product

import numpy as np
import pytest

from fixledger.llm.dom import parse_blocks
from fixledger.llm.main_text import (
    WRAPPER,
    PageForest,
    extract_main_text,
    train_page_model,
)
from fixledger.llm.page_features import PageFeatureExtractor
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_rows, table

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int, n_paragraphs: int | None = None) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        prose(seed + 7919 * i, rng.randint(2, 40))
        for i in range(n_paragraphs or rng.randint(2, 7))
    ]
    body = [f"<h1>{blocks[0]}</h1>", *(f"<p>{block}" for block in blocks[1:])]
    body.insert(
        rng.randint(1, len(body)),
        rng.choice(["", f'<div class="ad">{prose(-seed - 1, 9)}</div>']),
    )
    sections = [
        rng.choice(["<article>{}</article>", '<div class="x1">{}</div>']).format(
            "".join(body)
        ),
        "<ul>" + "<li><a href=/>home</a>" * rng.randint(2, 5) + "</ul>",
        '<div id="comments">'
        + f"<p>{prose(-seed - 2, 41)}</p>" * rng.randint(1, 9)
        + "</div>",
        f"<footer>{prose(-seed - 3, 42)}</footer>",
    ]
    rng.shuffle(sections)
    return "".join(sections), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "text"), ("<p>text", None), ("", ""), page(0)]
    return train_page_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, [*map(page, range(60)), *edge_cases])
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>one <b>t</b>wo<br>three\n\t four<p>five<br>\n<BR/>six",
            ["one two three four", "five", "six"],
        ),
        ("a &amp;amp; &lt;b&gt;&nbsp;&#x20AC; 1 < 2", ["a &amp; <b> € 1 < 2"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style>a<!-- <p>c -->b',
            ["ab"],
        ),
        (
            '<div title="a>b" lang=it\'s>one<div>two</div>three</span></div></div>',
            ["one", "two", "three"],
        ),
        (
            "<p>a <button>b<div>c</div></button><svg/> d<select><option>e</p>f",
            ["a d", "f"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ("text<p class='never closed", ["text"]),
        ('a<script src="x"/>b</script>c<script src="y"/>d<script>e</script>', ["acd"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(9),
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse_blocks(html) if node.text] == blocks


def test_named_inline_and_custom_elements_become_separate_nodes():
    html = '<p>a <span class="ad">b</span> c <b class=x>d</b><label>e</label><p><code><i class=comment>f</i></code></p>'
    nodes = parse_blocks(
        f"{html}g<cookie-notice>h<p>i</cookie-notice><x-date>j</x-date>k",
        PageFeatureExtractor().stands_apart,
    )
    blocks = [(nodes[node.parent].tag, node.text) for node in nodes if node.text]
    assert blocks[:4] == [("span", "b"), ("label", "e"), ("p", "a c d"), ("p", "f")]
    assert blocks[4:] == [
        ("#page", "g"),
        ("cookie-notice", "h"),
        ("p", "i"),
        ("#page", "jk"),
    ]


@pytest.mark.parametrize(
    ("tag", "attributes", "hint"),
    [
        ("div", 'id="site-footer"', "furniture"),
        ("div", 'class="discussion"', "furniture"),
        ("section", 'id="discussion"', "topic"),
        ("section", 'id="binary-search"', "topic"),
        ("h2", 'id="comments"', ""),
    ],
)
def test_distinguishes_topic_ids_from_boilerplate(tag, attributes, hint):
    assert PageFeatureExtractor().naming(tag, f" {attributes}")[1] == hint


def test_duplicate_pages_do_not_change_model(spark):
    labelled_dfs = (
        table(spark, LABELLED_SCHEMA, [*map(page, range(30))] * repeats)
        for repeats in (1, 100)
    )
    base_model, duplicated_model = (
        train_page_model(labelled_df, max_pages=20, steps=5)
        for labelled_df in labelled_dfs
    )
    assert base_model.features == duplicated_model.features and np.array_equal(
        base_model.weights, duplicated_model.weights
    )


def test_pair_marginals_match_brute_force():
    forest = PageForest(["<div><p>a<p>b c</div>d"])
    potentials = np.random.default_rng(0).normal(size=(len(forest.kinds), 3, 3))
    nodes = np.arange(len(forest.parents))
    expected = np.zeros((len(forest.parents), 3, 3))
    for states in product(range(3), repeat=len(nodes)):
        parent_states = np.append(states, WRAPPER)[forest.parents]
        expected[nodes, parent_states, states] += np.exp(
            potentials[forest.kind_of, parent_states, states].sum()
        )
    assert forest.pair_marginals(potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark, model):
    html, text = page(500)
    edge_cases = [(None, ""), ("", ""), ("<footer>only</footer>", ""), page(100)]
    edge_cases += [page(501, 5000), (html + "<div>" * 3000, text)]
    pages_df = with_conflicting_columns(
        table(spark, LABELLED_SCHEMA, [*map(page, range(100, 200)), *edge_cases])
    )
    result = collect_rows(pages_df.select("main_text", extract_main_text(model)))
    assert len(result) == 106
    assert [expected for expected, actual in result if expected != actual] == []


def test_handles_empty_inputs(spark, model):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    assert empty_df.select(extract_main_text(model)).collect() == []
    assert collect_rows(
        table(spark, LABELLED_SCHEMA, [page(1)]).select(
            extract_main_text(train_page_model(empty_df))
        )
    ) == [("",)]
