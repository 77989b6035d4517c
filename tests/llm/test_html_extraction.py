"""All HTML pages in this module are synthetic test data."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesweep.llm.html import extraction
from tablesweep.llm.html.dom import parse_page
from tablesweep.llm.html.features import extract_node_features
from tablesweep.llm.html.layouts import generate_synthetic_pages
from tablesweep.llm.html.names import out_of_fold_features
from tests.llm.support import prose, with_conflicting_columns

A, B, C, D = (prose(seed, 45) for seed in range(4))
LINKS = "<ul>" + "<li><a href='/'>Some section</a>" * 5 + "</ul>"
MARKUP = "<p> </p> <li> <div> </div> <a> </a> <svg> <![ < > & x <hr> </b>".split()
MARKUP += ["<b class=ad>", " y "]
PAGES = {
    f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><div id=cookieBar><p>{D}</p></div>
    <main><article><h1>Title &amp; more</h1><p>{A}<div class="ad-slot">Buy now</div>
    <h2>Part</h2><p>{B} <a href=x>link</a>.</p><ul><li>one<li>two</ul>
    <section id="comments"><div><b>Kim</b><p>{C}</p></div></section></article>
    <aside><p>{D}</p></aside></main><footer><p>Imprint</footer>""": (
        f"Title & more\n{A}\nPart\n{B} link.\none\ntwo"
    ),
    f"""<div class=topbar>{LINKS}</div><div class=wrap><div class=post><h1>Title</h1><p>{A}</p>
    <p>Yes.</p><blockquote>{B}</blockquote><form><label>Mail</label><input></form></div>
    <div class=sidebar><p>{C}</p></div></div>
    <div class="comment-list"><p>{C} {D}</p><p>{D}</p></div>
    <div id=footer>Imprint</div>""": f"Title\n{A}\nYes.\n{B}",
    f"<div>{LINKS}</div><div><h1>Title</h1><p>{A}</p><p>{B}</p></div><div><a>Imprint</a></div>": (
        f"Title\n{A}\n{B}"
    ),
    f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
    f"<p>{A}</p><p>{B}</p>": f"{A}\n{B}",
    f"<article><p>{A}</p><p>cut off he<a hre": f"{A}\ncut off he",
    "<article>" + f"<p>{A}</p>" * 5_000: "\n".join([A] * 5_000),
    "<div>" * 5_000 + f"<article><p>{A}": A,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(
        generate_synthetic_pages(spark, extraction.MAX_TRAINING_PAGES)
    )


def test_blocks_contain_only_visible_text():
    page = parse_page(
        "<title>t</title><script>'<p>'</script>a<!-- b --><p> c&lt;<b>d\n</b>&nbsp;e<br>f"
        "<span hidden>g</span><noscript><p>h</p></noscript>i<p style='display: none'>j</p>k</i>l"
    )
    assert [block.text for block in page.blocks] == ["a", "c<d e fi", "kl"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_arbitrary_markup_parses_to_well_nested_tree(fragments):
    page = parse_page("".join(fragments))
    for node in page.nodes[1:]:
        assert (
            page.nodes[node.parent].first
            <= node.first
            < node.end
            <= page.nodes[node.parent].end
        )
    assert np.isfinite(extract_node_features([page])).all()


def test_decode_never_selects_node_without_its_ancestors():
    page = parse_page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    assert extraction.decode(page, np.array([1, -1, 3, -2, -5, 2.0])) == "a"


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("<div> </div> <p>a b <p>c".split()), max_size=8),
    st.integers(0),
)
def test_decode_finds_highest_scoring_valid_selection(fragments, seed):
    page = parse_page("".join(fragments))
    log_odds = np.random.default_rng(seed).normal(size=len(page.nodes))
    valid_masks = [
        mask
        for mask in product([False, True], repeat=len(page.nodes))
        if all(
            mask[node.parent]
            for node, selected in zip(page.nodes[1:], mask[1:])
            if selected
        )
    ]
    best_mask = max(valid_masks, key=log_odds.dot)
    expected = "\n".join(block.text for block in page.blocks if best_mask[block.node])
    assert extraction.decode(page, log_odds) == expected


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        *(
            (f"<section id={name}><h2>Part</h2><p>{B}</p></section>", f"Part\n{B}\n")
            for name in (
                "discussion",
                "binary-search",
                "history",
                "cookie-recipes",
                "zur-lage",
            )
        ),
        *(
            (f"<h2 id={name}>Part</h2><p>{B}</p>", f"Part\n{B}\n")
            for name in ("related-work", "social-history")
        ),
        (f"<p>{B} <span class=ad>Buy this now</span> {D}</p>", f"{B} {D}\n"),
        (f"<p>{B}<a class=sponsored> <b>Buy</b> this </a>{D}</p>", f"{B} {D}\n"),
        ("<span class=ad>Buy this now</span>", ""),
        ("<ins class=adsbygoogle>Buy this now</ins>", ""),
        (
            f"<p>{B} un<mark class=search-hit>like</mark>ly {D}</p>",
            f"{B} unlikely {D}\n",
        ),
        (f"<aside class=kasten>{LINKS}</aside>", ""),
        (f"<section id=comments><h2>Comments</h2><p>{B}</p></section>", ""),
    ],
    ids=lambda value: value[:30],
)
def test_class_and_id_names_in_article_are_weighed_against_structure(
    model, part, expected
):
    page = parse_page(
        f"<div class=kopfleiste>{LINKS}</div><article><h1>Title</h1><p>{A}</p>{part}<p>{C}</p>"
        f"</article><div class=weiterlesen><h3>More</h3>{LINKS}</div>"
    )
    actual = extraction.decode(page, model.log_odds([page]))
    assert actual == f"Title\n{A}\n{expected}{C}"


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, model):
    pages = spark.createDataFrame([(page,) for page in PAGES] * 2, "html string")
    rows = extraction.extract_main_text(
        with_conflicting_columns(pages, "text"), model
    ).collect()
    assert [row.text for row in rows] == list(PAGES.values()) * 2
    assert extraction.extract_main_text(pages.limit(0), model).collect() == []


def test_accuracy_on_held_out_layouts(spark, model):
    pages = generate_synthetic_pages(spark, 400, first_seed=10**6).withColumnRenamed(
        "text", "expected"
    )
    rows = extraction.extract_main_text(pages, model).collect()
    assert sum(row.text == row.expected for row in rows) >= 0.9 * len(rows)


def test_learns_unlisted_class_names_from_labeled_pages(spark):
    def make_labeled_page(seed):
        """Return (HTML, main text) for a page where only the class name identifies the ad."""
        class_names = ["absatz", "absatz", "reklame"]
        random.Random(seed).shuffle(class_names)
        parts = [(name, prose(3 * seed + i, 30)) for i, name in enumerate(class_names)]
        markup = "".join(
            f"<div class={name}><div><p>{text}</div></div>" for name, text in parts
        )
        return markup, "\n".join(text for name, text in parts if name == "absatz")

    labeled_df = spark.createDataFrame(
        list(map(make_labeled_page, range(80))), "html string, text string"
    )
    site_model = extraction.fit_extractor(labeled_df, n_trees=20)
    for markup, expected in map(make_labeled_page, range(1_000, 1_050)):
        page = parse_page(markup)
        assert extraction.decode(page, site_model.log_odds([page])) == expected


def test_name_unique_to_one_page_does_not_leak_label():
    labeled_pages = [([(-1, [token])], bytes([token % 2])) for token in range(20)]
    assert not out_of_fold_features(labeled_pages).any()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    extracted_df = extraction.run_html_extraction(spark, str(data_root / "sf0.1"))
    rows = extracted_df.join(pages, ["page_id", "url"]).collect()
    assert len(rows) == pages.count()
    for row in rows:
        assert row.n_chars == len(row.text)
        article = row.html.split("<article>")[1].split("</article>")[0]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_training_without_text_raises(spark):
    with pytest.raises(ValueError):
        extraction.fit_extractor(
            spark.createDataFrame([(None, None)], "html string, text string")
        )
