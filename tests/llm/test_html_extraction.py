"""The test pages are synthetic, and none appears in the classifier's training set."""

import html
import re
from itertools import count
from pathlib import Path

import numpy as np
import pytest

from fundnav.llm.decision_tree import Split, fit_tree
from fundnav.llm.html_blocks import flatten
from fundnav.llm.html_extraction import (
    load_bundled_examples,
    extract_main_text,
    fit_block_classifier,
)
from fundnav.llm.jobs import page_texts
from tests.llm.corpus import read_sample_table

FIRST_PARAGRAPH = "The orchard had its best harvest in ten years, and the press ran from morning until well after dark."
SECOND_PARAGRAPH = "Most of the juice was sold at the gate within a week, although a few barrels were kept for the winter fair."
STORY = f"<h1>Apples</h1><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Apples\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
ARTICLE_TEXT = f"Pears\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/shop'>Our farm shop</a></ul>"
COMMENT_HTML = (
    "<p>" + "I would like to add a rather long remark of my own here. " * 6 + "</p>"
)

PAGES = {
    "semantic": (
        f"<header>Farm</header><nav>{MENU_HTML}</nav><article>{STORY}</article><aside>{COMMENT_HTML}</aside>",
        TEXT,
    ),
    "comments inside": (
        f"<article>{STORY}<div id=readerComments><article>{COMMENT_HTML}</article></div></article>",
        TEXT,
    ),
    "names": (
        f"<div class=top-nav>Farm</div><div class=story>{STORY}</div><div class=ad_1>{COMMENT_HTML}</div>",
        TEXT,
    ),
    "no names": (
        f"<div>{MENU_HTML}</div><div><div>Buy two for one</div></div><div>{STORY}</div><div>Est. 1920</div>",
        TEXT,
    ),
    "no layout": (
        f"<p>Farm{MENU_HTML}<h1>Pears</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<h3>More</h3>{MENU_HTML}<p>Est. 1920",
        ARTICLE_TEXT,
    ),
    "named wrapper": (
        f"<div class=sidebar-left><div class=post>{STORY}</div><aside>{COMMENT_HTML}</aside></div>",
        TEXT,
    ),
    "nested parts": (
        f"<article><h1>Pears</h1><blockquote><p>{FIRST_PARAGRAPH}</blockquote><ul><li>{SECOND_PARAGRAPH}</ul>",
        ARTICLE_TEXT,
    ),
    "all in a form": (
        f"<form>Search<main>{STORY}</main></form><form>{COMMENT_HTML}</form>",
        TEXT,
    ),
    "article header": (
        f"<article><header><h1>Pears</h1></header><p>{FIRST_PARAGRAPH}</article>",
        f"Pears\n\n{FIRST_PARAGRAPH}",
    ),
    "unclosed advert": (
        "<article><p class=ad>Buy now<p><b>One<br><p>Two</span></div>",
        "One\n\nTwo",
    ),
    "unseen": (
        "<article>a<script>'</p>'</script><style>p{}</style><!-- <p>x --><i hidden><p>y</p></i>b",
        "ab",
    ),
    "references": (
        "<article><p> &lt;b&gt; &amp;amp;\n\t&eacute;&#x1F642; 1 < 2<br>x",
        "<b> &amp; é🙂 1 < 2 x",
    ),
    "inline markup": ("<article>un<i>believ</i>able ", "unbelievable"),
    "broken": (
        f"<![x[ y ]]><?z><ARTICLE title='>'><svg/>a&#{'9' * 5_000};"
        + '<a b="' * 50_000,
        "a\ufffd",
    ),
    "padded reference": (f"<article>&#{'0' * 5_000}65;&#0;", "A\ufffd"),
    "topical ids": (
        f"<article><h1>Pears</h1><p>{FIRST_PARAGRAPH}<section id=related-work><p>{SECOND_PARAGRAPH}</section>",
        ARTICLE_TEXT,
    ),
    "open for comments": (
        f"<article class='post comments-open'><h2>Pears</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>",
        ARTICLE_TEXT,
    ),
    "page builder": (
        f"<main><h1>Pears</h1><div class=site-widget-container><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></main>",
        ARTICLE_TEXT,
    ),
    "teaser": (
        f"<div class=content>{STORY}</div><article><h3>Pears</h3><p>3 min read</article>",
        TEXT,
    ),
    "discussion": (
        f"<article>{STORY}</article><section id=discussion><article>{COMMENT_HTML}</article></section>",
        TEXT,
    ),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "only a menu": (MENU_HTML, ""),
    "empty": ("", ""),
    "null": (None, ""),
    "long": (
        "<article>" + f"<p>{FIRST_PARAGRAPH}" * 10_000,
        "\n\n".join([FIRST_PARAGRAPH] * 10_000),
    ),
    "deep": (
        "<article>" + "<div><b>" * 10_000 + FIRST_PARAGRAPH + "</u>" * 10_000,
        FIRST_PARAGRAPH,
    ),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_block_classifier(load_bundled_examples(spark))


@pytest.fixture(scope="module")
def extracted(spark, classifier):
    pages_df = spark.createDataFrame(
        [(name, page) for name, (page, _) in PAGES.items()], "name string, html string"
    )
    return dict(extract_main_text(pages_df, classifier).drop("html").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_edge_case_pages(extracted, name):
    assert extracted[name] == PAGES[name][1]


@pytest.mark.parametrize("names", [r"\g<0>", ""], ids=["as written", "without names"])
def test_word_precision_and_recall_reach_90_percent_on_held_out_layouts(
    spark, classifier, names
):
    word_ids = count()
    template = (
        Path(__file__).with_name("held_out_pages.html").read_text(encoding="utf-8")
    )
    rendered = re.sub(
        r"\{(\d+)}",
        lambda match: " ".join(f"w{next(word_ids)}" for _ in range(int(match[1]))),
        template,
    )
    pages = re.sub(r' (class|id|role)="[^"]*"', names, rendered).split(
        "<!DOCTYPE html>"
    )[1:]
    main_blocks = [
        block.words
        for page in pages
        for block in flatten(page)[1]
        if block.words[0].startswith("¶")
    ]
    expected = set(re.findall(r"w\d+", str(main_blocks)))
    pages_df = spark.createDataFrame(
        [(page.replace("¶", ""),) for page in pages], "html string"
    )
    actual = set(
        re.findall(
            r"w\d+",
            " ".join(
                row.text for row in extract_main_text(pages_df, classifier).collect()
            ),
        )
    )
    precision = len(actual & expected) / len(actual)
    recall = len(actual & expected) / len(expected)
    assert precision >= 0.9 and recall >= 0.9


def test_sample_page_classification_depends_on_neighbour_features(
    spark, small_dir, classifier
):
    def prune_neighbour_splits(tree):
        """Replace every split on a neighbouring block's features with a leaf that drops the block."""
        if isinstance(tree, bool) or tree.feature.startswith(("previous", "next")):
            return tree is True
        return tree._replace(
            low=prune_neighbour_splits(tree.low), high=prune_neighbour_splits(tree.high)
        )

    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    assert {
        row.text
        for row in extract_main_text(
            pages_df, prune_neighbour_splits(classifier)
        ).collect()
    } == {""}


def test_fit_tree_learns_two_feature_rule():
    words = np.array([1.0, 2, 8, 9, 8, 9, 1, 3])
    links = np.array([0.0, 0, 0, 0, 1, 1, 0, 0])
    tree = fit_tree(
        {"words": words, "links": links},
        (words > 5) & (links == 0),
        depth=3,
        split_cost=0,
    )
    assert tree == Split("links", 0.5, Split("words", 5.5, False, True), False)


def test_classifier_learns_neighbour_rule_from_custom_examples(spark):
    template = (
        "<p>a b<p><a href=x>c d</a><p>{0} f<p>g h<p><a href=x>i j</a><p>{0} l<p>m n"
    )
    examples_df = spark.createDataFrame(
        [(template.format("e"), "e f\n\ne l"), (None, None)], "html string, text string"
    )
    pages_df = spark.createDataFrame(
        [("<p>y y" + template.format("z"),)], "html string"
    )
    assert (
        extract_main_text(pages_df, fit_block_classifier(examples_df, split_cost=0))
        .first()
        .text
        == "z f\n\nz l"
    )


def test_job_extracts_article_from_each_sample_page(spark, medium_dir):
    expected = []
    for page in read_sample_table(medium_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_texts(spark, medium_dir).collect()) == sorted(expected)
