import html
import json
import re
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors

from cardloom.errors import ModelLoadError
from cardloom.llm import jobs, main_text
from cardloom.llm.dom import parse_page
from cardloom.llm.node_features import Forest, node_features
from cardloom.llm.page_layouts import SyntheticPageBuilder
from cardloom.sources import storage
from cardloom.sources.tables import create_literal_df, read_table, write_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

# Synthetic test pages with layouts that are not in the model's training data.
A, B, C = (
    generate_text(seed, n_words) + "." for seed, n_words in enumerate((45, 20, 70))
)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Some section</a>" * 5 + "</ul>"
HTML_TEST_CASES = {
    f"""<header><a href=/>Daily News</a><nav>{NAV_LINKS_HTML}</nav></header>
    <div id=cookieNotice>We use cookies to improve things. <button>OK</button></div>
    <main><article><h1>The headline</h1><p>{A}<div class="ad-box">Buy this now</div><p>{B}
    <h2>Part two</h2><ul><li>First point<li>Second point</ul><p>Yes.</p></article>
    <section id=comments><h3>3 replies</h3><article><p>{C}</p></article></section></main>
    <aside><p>{C}</p></aside><footer>All rights reserved.</footer>""": (
        f"The headline\n{A}\n{B}\nPart two\nFirst point\nSecond point\nYes."
    ),
    f"""<div class=topMenu>{NAV_LINKS_HTML}</div><div id=wrapper><div class="left sidebar">{NAV_LINKS_HTML}</div>
    <div class=post-body><h1>A title</h1><p>{A}</p><p>{C}</p></div>
    <div class=user-comments><div><p>{B}</p></div><div><p>{A}</p></div></div></div>
    <form><p>Sign up now</p><input></form><div id=footer>Contact us</div>""": f"A title\n{A}\n{C}",
    f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><h1>Bare layout</h1><p>{A}</p><p>{B}</p>
    <p>{C}</p></div><div class=x3><a href=/>Imprint</a> <a href=/>Privacy</a></div>""": (
        f"Bare layout\n{A}\n{B}\n{C}"
    ),
    f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Old style</h1><p>{C}<p>{A}</table>
    <div class=copyright>1999</div>""": f"Old style\n{C}\n{A}",
    f"<nav>{NAV_LINKS_HTML}</nav><footer>Nothing else here.</footer>": "",
}


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")


def extract_texts(spark, model, html_pages):
    pages_df = pages(
        spark, [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    )
    return [
        row.text
        for row in sorted(main_text.extract_main_text(pages_df, model).collect())
    ]


def extract_all_lines(source):
    page = parse_page(source)
    return page.lines([True] * len(page.tags))


@pytest.fixture(scope="module")
def model(spark, small_dir):
    labelled_df = main_text.compose_labelled_pages(
        read_table(spark, small_dir, "pages")
    )
    return main_text.fit_node_model(labelled_df)


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<p><b>one<br><P>t<i class=x>w</i>o\n &amp;&#x21; &lt;p&gt;",
            ["one", "two &! <p>"],
        ),
        (
            "<title>no</title><script>a='</p>'</SCRIPT ><!-- <p>no -->yes<style>p{}",
            ["yes"],
        ),
        ("<div>a<p>b</p>c</div></span></p>d", ["a", "b", "c", "d"]),
        ("<a title='x > y'>1 < 2</a> <3 <p class='", ["1 < 2 <3"]),
        ("&#" + "9" * 5000 + ";&#000000000065;", ["�A"]),
    ],
)
def test_parses_html_into_text_lines(source, lines):
    assert extract_all_lines(source) == lines


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <li> <td> <tr> <a> </a> <b x> </b> < > ' & x".split())
    )
)
def test_arbitrary_markup_parses_to_tree_in_document_order(fragments):
    forest = Forest.of([parse_page("".join(fragments))] * 2)
    for node, parent in enumerate(forest.parents):
        assert parent <= node < forest.ends[node] <= forest.ends[parent]
    assert all(np.isfinite(values).all() for values in node_features(forest).values())


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), min_size=1, max_size=8)
)
def test_selects_highest_scoring_valid_subtree(nodes):
    parents = [
        raw_parent % max(index, 1) for index, (raw_parent, _) in enumerate(nodes)
    ]
    scores = [score for _, score in nodes]
    masks = product([False, True], repeat=len(nodes))
    valid_masks = [
        m
        for m in masks
        if all(m[parent] >= is_selected for is_selected, parent in zip(m, parents))
    ]
    selected = tuple(main_text.select_best_subtree(parents, scores))
    assert selected in valid_masks and np.dot(selected, scores) == max(
        np.dot(valid_masks, scores)
    )


def test_exported_tree_scores_match_fitted_model(model):
    forest = Forest.of(list(map(parse_page, HTML_TEST_CASES)))
    features = np.array(list(node_features(forest).values()), np.float32).T[::4].copy()
    margins = [model.predictRaw(Vectors.dense(row.tolist()))[1] for row in features]
    assert main_text.NodeScorer.of(model).log_odds(features) / 2 == pytest.approx(
        margins
    )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, HTML_TEST_CASES) == list(
        HTML_TEST_CASES.values()
    )


def test_keeps_article_content_with_boilerplate_like_attributes(spark, model):
    cases = {
        f'<h2 id="legal-background">Law</h2><p>{B}</p>': f"Law\n{B}\n",
        f'<h3 id="comments-on-the-ad-market">Ads</h3><p>{B}</p>': f"Ads\n{B}\n",
        f'<section id="related-work"><h2>Others</h2><p>{B}</p></section>': f"Others\n{B}\n",
        f'<section id="related-work"><p>{B}</p></section>': f"{B}\n",
        f"<div id=sideEffects><h3>Harm</h3><p>{B}<p>{A}</div>": f"Harm\n{B}\n{A}\n",
        f'<section id="discussion"><h2>Why</h2><p>{C}</p></section>': f"Why\n{C}\n",
        '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>': "x = 1 # one\n",
        '<pre><span class="cm-comment">// no</span> y()</pre>': "// no y()\n",
        f'<div id="ad-leaderboard"><h3>Offer</h3><p>{B}</p></div>': "",
        f'<section id="reader-comments"><h2>Comments</h2><p>{B}</p></section>': "",
        f'<section id="related-posts"><h2>More</h2>{NAV_LINKS_HTML}</section>': "",
        f'<div id="cookie-notice"><p>{B}</p></div>': "",
        f'<div class="legal"><h2>Terms</h2><p>{B}</p></div>': "",
    }
    html_pages = [
        f"<article><h1>Title</h1><p>{A}</p>{fragment}<p>{C}</p></article>"
        for fragment in cases
    ]
    assert extract_texts(spark, model, html_pages) == [
        f"Title\n{A}\n{text}{C}" for text in cases.values()
    ]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    html_pages = [
        SyntheticPageBuilder([generate_text(seed, 3000)], seed).page()
        for seed in range(300)
    ]
    n_matched = n_actual = n_expected = 0
    for source, text in zip(html_pages, extract_texts(spark, model, html_pages)):
        page = parse_page(source)
        expected = set(page.lines(main_text.get_node_labels(Forest.of([page]))))
        actual = text.split("\n")
        n_matched += len("".join(expected & set(actual)))
        n_actual = n_actual + len("".join(set(actual)))
        n_expected = n_expected + len("".join(expected))
    assert n_matched >= 0.96 * max(n_actual, n_expected)


def test_extracts_articles_from_another_sample_dataset(spark, model, medium_dir):
    pages_df = read_table(spark, medium_dir, "pages")
    expected = []
    for page_id, url, source in pages_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(main_text.extract_main_text(pages_df, model), expected)
    assert_rows_equal(jobs.page_main_text(spark, medium_dir), expected)


def test_later_crawls_reuse_saved_model(spark, model, out_dir, monkeypatch):
    training_calls = []
    monkeypatch.setattr(main_text, "compose_labelled_pages", training_calls.append)
    monkeypatch.setattr(main_text, "fit_node_model", lambda _: model)
    rows = [(page_id, "u", source) for page_id, source in enumerate(HTML_TEST_CASES)]
    for crawl_rows in (rows[:1], rows):
        write_table(pages(spark, crawl_rows), out_dir, "pages")
        texts_df = jobs.page_main_text(spark, out_dir, f"{out_dir}/model").select(
            "page_id", "text"
        )
        assert_rows_equal(
            texts_df,
            [(page_id, HTML_TEST_CASES[source]) for page_id, _, source in crawl_rows],
        )
    assert len(training_calls) == 1


def test_saved_model_round_trips_and_rejects_corrupt_feature_list(
    spark, model, out_dir
):
    assert main_text.load_node_model(spark, out_dir) is None
    main_text.save_node_model(spark, model, out_dir)
    loaded_scorer = main_text.NodeScorer.of(main_text.load_node_model(spark, out_dir))
    np.testing.assert_equal(vars(loaded_scorer), vars(main_text.NodeScorer.of(model)))

    # Deliberately corrupt the feature list: first reorder it, then truncate it.
    (path,) = Path(out_dir).rglob(main_text.FEATURES_FILE)
    reordered = json.dumps(json.loads(path.read_text())[::-1])
    for text, error_pattern in [(reordered, "other features"), ("[", "damaged")]:
        storage.write_text(spark, str(path), text)
        with pytest.raises(ModelLoadError, match=error_pattern):
            main_text.load_node_model(spark, out_dir)


def test_handles_edge_case_rows(spark, model):
    article = f"<article><h1>😀</h1><p>{A}</p></article>"
    text = f"😀\n{A}"
    long_text = "\n".join([B] * 20_000)
    rows = [(1, "u", None), (2, None, ""), (None, "u", article), (None, "u", article)]
    rows += [
        (3, "u", "<div>" * 20_000 + article),
        (4, "u", "<article>" + f"<p>{B}" * 20_000),
    ]
    pages_df = with_conflicting_columns(pages(spark, rows), "text", "n_chars")
    texts = ["", "", text, text, text, long_text]
    expected = [
        (*row[:2], page_text, len(page_text)) for row, page_text in zip(rows, texts)
    ]
    assert_rows_equal(main_text.extract_main_text(pages_df, model), expected)


def test_handles_empty_input(spark):
    empty_df = pages(spark, [])
    model = main_text.fit_node_model(
        main_text.compose_labelled_pages(empty_df, 10), n_trees=1
    )
    assert main_text.extract_main_text(empty_df, model).count() == 0
