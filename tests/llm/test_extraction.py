"""Tests for main text extraction. All pages are synthetic."""

import random

import numpy as np
import pytest

from stayspark.llm import jobs
from stayspark.llm.extraction.blocks import parse_page
from stayspark.llm.extraction.examples import SyntheticPageGenerator
from stayspark.llm.extraction.labeller import Inputs, ForwardPass, init_weights
from stayspark.llm.extraction.main_text import extract_main_text, train_extractor
from stayspark.llm.hashing import RollingHasher
from tests.comparison import sample_data_dir
from tests.llm import brute_force
from tests.llm.corpus import generate_text, collect_records, read_sample_column, table
from tests.rows import collect_as_dict

PARAGRAPHS = [
    generate_text(random.Random(seed), 45).capitalize() + "." for seed in range(6)
]
FIRST, SECOND, THIRD, TEASER, REMARK, ANSWER = PARAGRAPHS
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About")
)

LAYOUTS = {
    "semantic tags": f"""<body><header><h1>Site</h1><p>{TEASER}</p></header><nav><ul>{LINKS}</ul>
        </nav><main><article><header><h1>The title</h1></header><p>{FIRST}<p>{SECOND}</p>
        <aside><p>{TEASER}</p></aside><h2>More</h2><p>{THIRD}</p></article>
        <section id="comments"><article><p>{REMARK}</p></article><form><label>Name</label>
        <button>Send</button></form></section></main><footer><p>{ANSWER}</p></footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-banner">{TEASER}</div>
        <div id="mainMenu"><ul>{LINKS}</ul></div><div class="entry-content"><h1>The title</h1>
        <p>{FIRST}</p><div class="ad-slot">{ANSWER}</div><p>{SECOND}</p><h2>More</h2><p>{THIRD}</p>
        </div><div class="sidebar"><p>{TEASER}</p></div><div class="comment"><p>{REMARK}</p></div>
        <div class="site-footer">{ANSWER}</div>""",
    "no hints": f"""<body><div><ul>{LINKS}</ul></div><div><h1>The title</h1><p>{FIRST}</p>
        <p>{SECOND}</p><h2>More</h2><p>{THIRD}</p></div><div><ul>{LINKS}</ul></div>
        <div>© 2024 All rights reserved.</div>""",
}
# HTML templates that place boilerplate in or around an article.
BOILERPLATE_LAYOUTS = {
    "unnamed box after": '<article>{story}</article><div class="c7"><p>{other}<p>{other}</div>',
    "unnamed box before": '<div class="x1"><p>{other}</p></div><article>{story}</article>',
    "site header": "<header><h1>{other}</h1><p>{other}</p></header><article>{story}</article>",
    "inline advert": '<article>{story}<ins class="adsbygoogle">{other}</ins></article>',
    "custom element": "<article>{story}<cookie-notice><p>{other}</p></cookie-notice></article>",
    "inner form": "<article>{story}<form><label>{other}</label><button>Go</button></form>",
    "outer form": "<form><article>{story}</article><aside><p>{other}</p></aside></form>",
}


@pytest.fixture(scope="module")
def weights(spark):
    return train_extractor(table(spark, "pages", []))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a \n\t b<b>c</b> <i>d</i></p><p>e<br>f", ["a bc d", "e f"]),
        (
            "<p>&amp;lt; &#233;&#xE9; &copy &nosuch; 1 < 2 > 0",
            ["&lt; éé © &nosuch; 1 < 2 > 0"],
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><title>t</title><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p title=\"a > b\">a<img alt='>'>b</P></div></b><UL><LI>c<li>d",
            ["ab", "c", "d"],
        ),
        (
            'a<div hidden>b</div><p style="display: none">c</p><svg><text>d</text></svg>',
            ["a"],
        ),
        ("a<p>b<script>never closed", ["a", "b"]),
        ('a<p class="never closed', ["a"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("", []),
        (
            '<div> <span class="ad">a</span>b</div><share-bar>c</share-bar>d',
            ["a", "b", "c", "d"],
        ),
        (
            '<pre><span class="comment">a</span>b</pre><div>c<i class="ad">d</i>e',
            ["ab", "cde"],
        ),
    ],
    ids=range(11),
)
def test_parses_page_into_visible_text_blocks(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: array.astype(float) for name, array in init_weights(rng).items()}
    generator = SyntheticPageGenerator([], seed=1)
    inputs = Inputs.of([generator.draw()[0] for _ in range(3)], RollingHasher())
    direction = rng.normal(size=len(inputs.dense))
    for name, gradient in ForwardPass(weights, inputs).gradients(direction).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            ForwardPass(weights | {name: weights[name] + delta}, inputs)
            for delta in (perturbation, -perturbation)
        )
        central_difference = (plus.logits - minus.logits) @ direction / 2
        assert central_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(spark, weights, layout):
    pages = table(spark, "pages", [(1, "u", LAYOUTS[layout])])
    (page,) = collect_records(extract_main_text(pages, weights))
    assert page["text"].split("\n") == ["The title", FIRST, SECOND, "More", THIRD]


@pytest.mark.parametrize("surroundings", BOILERPLATE_LAYOUTS)
def test_excludes_boilerplate_regardless_of_length(spark, weights, surroundings):
    article_html = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    template = f"<body><nav><ul>{LINKS}</ul></nav>{BOILERPLATE_LAYOUTS[surroundings]}<footer>{ANSWER}"
    boilerplate_texts = [".", "a", TEASER[:40], TEASER, f"{TEASER} {REMARK}"]
    pages = table(
        spark,
        "pages",
        [
            (1, "u", template.format(story=article_html, other=text))
            for text in boilerplate_texts
        ],
    )
    texts = {row["text"] for row in collect_records(extract_main_text(pages, weights))}
    assert texts == {f"The title\n{FIRST}\n{SECOND}"}


def test_excludes_long_comment_thread(spark, weights):
    html = f'<article><p>{FIRST}</article><div id="comments">' + f"<p>{REMARK}" * 500
    (page,) = collect_records(
        extract_main_text(table(spark, "pages", [(1, "u", html)]), weights)
    )
    assert page["text"] == FIRST


def test_block_score_depends_on_context(spark, weights):
    block = f"<div><p>{FIRST}</p></div>"
    pages = [
        (1, None, block * 3),
        (2, None, f"<article><p>{SECOND}</p></article>{block}"),
    ]
    blocks = [parse_page(html).blocks for _, _, html in pages]
    logits = ForwardPass(weights, Inputs.of(blocks, RollingHasher())).logits
    assert logits[2] > max(logits[4], 0)


def test_block_accuracy_on_held_out_layouts(weights):
    generator = SyntheticPageGenerator(
        generate_text(random.Random(9), 3000, "de").split(), seed=99
    )
    pages, labels = zip(*(generator.draw() for _ in range(300)))
    logits = ForwardPass(weights, Inputs.of(pages, RollingHasher())).logits
    assert ((logits > 0) == np.concatenate(labels)).mean() > 0.99


def test_sample_page_extraction_matches_reference(spark):
    html_by_page = read_sample_column("sf0.1", "pages", "html")
    texts = collect_as_dict(
        jobs.page_texts(spark, sample_data_dir("sf0.1")), "page_id", "text"
    )
    assert texts == {
        page_id: brute_force.article(html) for page_id, html in html_by_page.items()
    }


def test_handles_edge_case_pages(spark, weights):
    short_page = (3, None, "<article><p>Ünï 😀 text.</p></article>")
    long_page = (4, "u", "<article>" + f"<p>{FIRST}" * 5000)
    pages = table(
        spark,
        "pages",
        [(None, "u", None), (1, "u", ""), short_page, short_page, long_page],
    )
    extracted = collect_records(extract_main_text(pages, weights), "page_id")
    assert [(page["page_id"], page["n_chars"]) for page in extracted] == [
        *((None, 0), (1, 0), (3, 11), (3, 11)),
        (4, 5000 * (len(FIRST) + 1) - 1),
    ]
    assert extract_main_text(pages.limit(0), weights).count() == 0
