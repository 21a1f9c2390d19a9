"""Test main text extraction on synthetic pages not seen during training."""

import html
import itertools
import re

import numpy as np
import pytest

from moodtide.llm import crf, queries
from moodtide.llm.html_blocks import extract_leaf_blocks
from moodtide.llm.html_extraction import (
    extract_main_text,
    build_training_pages,
    train_extractor,
)
from moodtide.llm.page_layouts import generate_synthetic_pages
from moodtide.session import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text, table
from tests.support import index_by_key

SCHEMA = "page_id long, url string, html string"
FIRST = f"{generate_text(1, 40)}."
SECOND = f"{generate_text(2, 25)}."
CLUTTER = f"{generate_text(3, 30)}."
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"A title\n\n{FIRST}\n\n{SECOND}"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>About us</a></ul>"

UNSEEN_LAYOUTS = [
    f"<header><p>{CLUTTER}</header><nav>{LINKS}</nav><article>{BODY}</article><aside><p>{CLUTTER}</aside><footer>© X",
    f"<div id=gdprBanner>{CLUTTER}</div><div class='story-body'>{BODY}</div><div id=reader-comments><p>{CLUTTER}</div>",
    f"<body class=has-sidebar><main><article>{BODY}<section class=discussion><p>{CLUTTER}</section></article></main>",
    f"<article><h1>A title</h1><p>{FIRST}<div class=advert-slot><p>{CLUTTER}</div><p>{SECOND}<form><p>{CLUTTER}</form>",
    f"<div>{LINKS}</div><div><div>{BODY}</div></div><div><a href=/p>Privacy policy</a> | © X</div>",
    f"<div class=k1>{LINKS}</div><div class=k2><h1>A title</h1><div>{FIRST}</div><div>{SECOND}</div></div><p>© X",
    f"<div class=k1>{BODY}</div><div class=k2>"
    + f"<div class=k3><a href=/u>Kim</a><p>{CLUTTER}</div>" * 4
    + "</div>",
    f"<article>{BODY}<div class=k1><h4>More stories</h4>{LINKS}</div></article>",
    f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr></table>",
    f"<article>{BODY}</article><div class=x7><h3>Readers say</h3><p>{CLUTTER}</p></div>",
    f"<article><header><h1>A title</h1></header><p>{FIRST}<p hidden>{CLUTTER}<p>{SECOND}<footer>{LINKS}</footer>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return train_extractor(build_training_pages(table(spark, [], SCHEMA)))


def extract_texts(spark, extractor, pages):
    result = extract_main_text(
        table(spark, [(n, None, page) for n, page in enumerate(pages)], SCHEMA),
        extractor,
    )
    return [row.text for row in result.orderBy("page_id").collect()]


def test_removes_boilerplate_from_unseen_layouts(spark, extractor):
    assert extract_texts(spark, extractor, UNSEEN_LAYOUTS) == [ARTICLE] * len(
        UNSEEN_LAYOUTS
    )


def test_exact_match_rate_on_held_out_layout_combinations(spark, extractor):
    pages, articles = zip(*generate_synthetic_pages(400, seed=1))
    assert (
        np.mean(np.array(extract_texts(spark, extractor, pages)) == np.array(articles))
        > 0.9
    )


def test_report_matches_article_text_of_crawled_pages(spark, large_dir):
    report = index_by_key(queries.page_main_texts(spark, large_dir), "page_id")
    for page in queries.read_corpus_table(spark, large_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(report.pop(page.page_id).values()) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
    assert not report


def test_handles_edge_case_pages_and_duplicate_rows(spark, extractor):
    text_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}": "",
        "<article><p>😀 &lt;é&gt;": "😀 <é>",
    }
    text_by_page["<article>" + "<div>" * 5000 + f"<p>{FIRST}" * 5000] = "\n\n".join(
        [FIRST] * 5000
    )
    records = [(None, "u", page) for page in text_by_page] * 2
    expected = [
        (None, "u", text_by_page[page], len(text_by_page[page]))
        for _, _, page in records
    ]
    assert to_multiset(
        extract_main_text(table(spark, records, SCHEMA), extractor)
    ) == to_multiset(expected)
    assert to_multiset(
        extract_main_text(table(spark, [], SCHEMA), extractor)
    ) == to_multiset([])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>one<b>two</b> \n three<br>four<p>five", ["onetwo three four", "five"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>x'</script><!-- <p>c --><svg><text>s</svg>a",
            ["a"],
        ),
        ("<div>a<div>b</div>c</span>d</div>e<hr>f", ["a", "b", "cd", "e", "f"]),
        (
            "<p title='a>b'>&amp;lt; &#233;&#x1F600;&nbsp;&copy; 1 < 2<![if x]>",
            ["&lt; é😀 © 1 < 2"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><p style='display: none'>e<p>f",
            ["a", "b", "c", "d", "f"],
        ),
    ],
)
def test_splits_pages_into_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_extractor_learns_from_custom_labels(spark):
    pages = [
        (
            f"<article><p>{generate_text(n, 20)}</article><aside><p>note {n}</aside>",
            f"note {n}",
        )
        for n in range(20)
    ]
    extractor = train_extractor(
        create_small_dataframe(
            spark, [*pages, (None, None)], "html string, text string"
        )
    )
    assert extract_texts(
        spark, extractor, [f"<article><p>{FIRST}</article><aside><p>last note</aside>"]
    ) == ["last note"]


def test_viterbi_and_crf_loss_match_brute_force():
    rng = np.random.default_rng(1)
    chain = crf.Chain(
        [["a"], ["a", "b"], ["c"], ["b"], ["c", "a"]],
        [False, True, False, True, True],
        [1, 1, 0, 0, 1],
    )
    for params in rng.normal(size=(20, 11)):
        model = crf.Crf(
            dict(zip("abc", params.tolist())), params[3:].reshape(2, 2, 2).tolist()
        )
        scores = {
            labels: sum(
                label * model.weights[name]
                for label, names in zip(labels, chain.features)
                for name in names
            )
            + sum(
                model.transitions[tied][a][b]
                for tied, a, b in zip(chain.tied[1:], labels, labels[1:])
            )
            for labels in itertools.product((0, 1), repeat=5)
        }
        loss_fn = crf.ChainLoss([chain, chain])
        loss, gradient = loss_fn(params)
        assert tuple(model.decode(chain.features, chain.tied)) == max(
            scores, key=scores.get
        )
        assert loss == pytest.approx(
            2
            * (np.logaddexp.reduce(list(scores.values())) - scores[tuple(chain.labels)])
        )
        assert gradient == pytest.approx(
            [(loss_fn(params + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(11)],
            abs=1e-4,
        )
