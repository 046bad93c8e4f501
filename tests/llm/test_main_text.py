import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import text
from tests.support import collect_sorted_rows
from yardbook.llm.html_blocks import parse_page
from yardbook.llm.lstm import BiLstmTagger
from yardbook.llm.main_text import learn_from_pages, with_main_text
from yardbook.llm.tables import read_pages

# A synthetic article and the page layouts that embed it.
BLOCKS = [
    "Rain stops play",
    "The second round was halted at noon, when water began to stand on the greens.",
    "Nobody minded.",
    "Officials hope to resume at seven tomorrow, and the cut will follow in the afternoon.",
]
ARTICLE = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>".format(*BLOCKS)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Scores</a></ul>'
USER_COMMENT = (
    "I was there all day and I think that they could easily have played on for an hour."
)
LAYOUTS = [
    ARTICLE,
    f"<header><h1>Golf Daily</h1>{LINKS}</header><main>{ARTICLE}</main><aside><p>{USER_COMMENT}</aside>",
    f'<body><div id="menu">{LINKS}</div><div class="cookie-notice">We use cookies here.</div>'
    f'<div class="post-content">{ARTICLE}<div class="ad">Buy clubs today.</div></div>'
    f'<div id="comments"><div class="comment"><p>{USER_COMMENT}</div></div>'
    '<div class="siteFooter">Made with care in Ulbrevick.</div>',
    f'<nav>{LINKS}</nav><article>{ARTICLE}<section class="comments"><p>{USER_COMMENT}</p></section>'
    "</article><form><label>Get our letter</label><input><button>Send</button></form>"
    "<footer><p>&copy; Golf Daily</p></footer>",
    f'<div class="x1">{LINKS}</div><div class="x2">{ARTICLE}</div><div class="x3">{LINKS}</div>',
]

# Pages whose content wrappers have boilerplate-like names, or with boilerplate inside the article.
MISLEADING_LAYOUTS = [
    f'<body class="header-fixed comments-open"><nav>{LINKS}</nav><div class="post">{ARTICLE}</div>',
    f'<nav>{LINKS}</nav><div class="with-sidebar"><article class="tag-cookies">{ARTICLE}</article>'
    f'<div class="sidebar"><p>{USER_COMMENT}</div></div>',
    f'<form><div class="nav">{LINKS}</div><div class="content">{ARTICLE}</div>'
    f'<div class="footer">{USER_COMMENT}</div></form>',
    f'<table><tr><td class="menu">{LINKS}<td>{ARTICLE}<tr><td class="footer">{USER_COMMENT}</table>',
    f'<article class="overflow-hidden">{ARTICLE}<p hidden>{USER_COMMENT}</p>'
    f'<div style="display: none">{USER_COMMENT}</div><span class="sponsored">{USER_COMMENT}</span></article>',
    f"<article>{ARTICLE}<select><option>Round two</select><svg><text>Par</text></svg></article>",
    f"<div>{LINKS}</div><article>{ARTICLE}</article><div><h3>Readers say</h3><p>{USER_COMMENT}</div>",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return learn_from_pages(read_pages(spark, sample_dir).filter("page_id % 2 = 0"))


def extract_texts(spark, labeller, pages):
    pages_df = spark.createDataFrame(
        list(enumerate(pages)), "page_id int, html string"
    ).coalesce(2)
    result_df = with_main_text(pages_df.withColumn("text", lit(0)), labeller)
    rows = collect_sorted_rows(result_df, "page_id", "text", "n_chars")
    assert all(len(content) == n_chars for _, content, n_chars in rows)
    return [content for _, content, _ in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("a<b>b</b>c<br>d\n\t e<p>f", ["abc d e", "f"]),
        ("<p>&lt;b&gt; &amp;amp; &#x1F600;&nbsp;1 < 2", ["<b> &amp; 😀 1 < 2"]),
        (
            '<SCRIPT>x="</p><p>y"</script ><style>p{}</style><!-- <p>z -->a<title>t</title>',
            ["a"],
        ),
        ('<p title="a > b">c</div></span>d<p', ["c", "d"]),
        (
            'a<span class="ad">b<span>c</span></span>d<span>e</span>',
            ["a", "b", "c", "de"],
        ),
        ('a<span title="not hidden at all" class="hidden-print">b</span>', ["ab"]),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
        pytest.param("<div>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"], id="deep"),
        pytest.param("a" + "<a " * 100_000, ["a"], id="unclosed"),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert parse_page(page).texts == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmTagger(5, 4, 3, rng)
    lengths = np.array([3, 0, 5, 1])
    features = rng.normal(0, 10, (9, 5))
    labels = rng.random(9) < 0.5

    def compute_loss():
        logits = network.logits(network.embed(features), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, gradient in zip(
        network.parameters, network.gradients(features, lengths, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss, original = compute_loss(), param[index]
            param[index] += 1e-5
            numerical_grad = (compute_loss() - base_loss) / (
                float(param[index]) - float(original)
            )
            param[index] = original
            assert gradient[index] == pytest.approx(numerical_grad, rel=1e-2, abs=1e-4)


def test_block_context_does_not_cross_page_boundaries():
    rng = np.random.default_rng(0)
    network = BiLstmTagger(5, 4, 3, rng)
    embeddings = rng.normal(size=(7, 4))
    base_logits = network.logits(embeddings, np.array([5, 2]))
    embeddings[2] += 1
    changed = network.logits(embeddings, np.array([5, 2])) != base_logits
    assert changed.tolist() == [True] * 5 + [False] * 2


def test_extracts_articles_from_held_out_pages(spark, sample_dir, labeller):
    pages_df = with_main_text(
        read_pages(spark, sample_dir).filter("page_id % 2 = 1"), labeller
    )
    for page in pages_df.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_extracts_articles_from_layouts_absent_from_sample(spark, labeller):
    assert extract_texts(spark, labeller, LAYOUTS) == [" ".join(BLOCKS)] * len(LAYOUTS)


def test_extracts_articles_from_misleading_layouts(spark, labeller):
    expected = [" ".join(BLOCKS)] * len(MISLEADING_LAYOUTS)
    assert extract_texts(spark, labeller, MISLEADING_LAYOUTS) == expected


def test_boilerplate_only_pages_produce_empty_text(spark, labeller):
    pages = [
        f"<footer><p>{USER_COMMENT}</footer>",
        f"<form><label>{USER_COMMENT}</label><button>Send</button>",
    ]
    assert extract_texts(spark, labeller, pages) == ["", ""]


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [text(seed, 1 + seed % 40) for seed in range(10_000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Bye</footer>"
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{LINKS}</nav>",
        USER_COMMENT,
        USER_COMMENT,
        "<p>Hi</p>",
        long_page,
    ]
    expected = ["", "", "", "", USER_COMMENT, USER_COMMENT, "Hi", " ".join(paragraphs)]
    assert extract_texts(spark, labeller, pages) == expected


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert with_main_text(pages_df, learn_from_pages(pages_df, layouts=20)).count() == 0
