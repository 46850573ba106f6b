"""Tests for HTML text extraction, using synthetic pages, some of them intentionally malformed."""

import html
import random
import re

import numpy as np
import pytest

from spoorwatch.llm import html_extraction
from spoorwatch.llm.html_extraction import extract_main_text, compute_page_support
from spoorwatch.llm.queries import main_texts
from tests.costs import shuffled
from tests.llm.corpora import generate_text, load_sample_rows

SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = (
    "Like what you read? Sign up for our weekly letter and never miss a story."
)


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], SCHEMA
    )
    return [
        row.text for row in sorted(extract_main_text(pages_df, **options).collect())
    ]


@pytest.mark.parametrize("length", [1, 3, 6])
def test_page_support_matches_brute_force(length):
    rng = random.Random(length)
    page_tokens = [
        (*rng.choices([0, 1], k=rng.randrange(30)), 2 + page_id)
        for page_id in range(12)
    ]
    page_ngrams = [
        [tokens[n : n + length] for n in range(len(tokens))] for tokens in page_tokens
    ]
    expected = []
    for ngrams in page_ngrams:
        counts = [sum(ngram in other for other in page_ngrams) for ngram in ngrams]
        expected += [
            max(counts[max(n - length + 1, 0) : n + 1]) for n in range(len(ngrams))
        ]
    page_ids = np.repeat(range(12), list(map(len, page_tokens)))
    assert (
        list(compute_page_support(np.concatenate(page_tokens), page_ids, length))
        == expected
    )


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 40_000], ids=["whole_host", "host_in_parts"]
)
@pytest.mark.parametrize("wrapper", ["div", "article"])
def test_removes_repeated_boilerplate_without_markup_hints(spark, wrapper, part_bytes):
    rng = random.Random(0)
    adverts = [generate_text(rng, 12) for _ in range(2)]
    articles = [
        [generate_text(rng, 5), generate_text(rng, 60), f"end{n}"] for n in range(150)
    ]
    articles.append(articles[0])
    pages = [
        (
            f"https://Example.org/{n}",
            f"<div>Home</div><div>World news</div><div>Sport</div><div>{adverts[n % 2]}</div>"
            f"<{wrapper}><h2>{title}</h2><p>{body}<p>{BOILERPLATE_TEXT}<p>{ending}</{wrapper}>"
            f"<div>Copyright Example Press, all rights reserved</div><!-- {n} -->",
        )
        for n, (title, body, ending) in enumerate(articles)
    ]
    pages.append(("https://elsewhere.org/", f"<p>{BOILERPLATE_TEXT}"))
    expected = [*map(" ".join, articles), BOILERPLATE_TEXT]
    assert extract_texts(spark, pages, part_bytes=part_bytes) == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 6000, 700])
def test_detects_boilerplate_per_host_regardless_of_partition_size(spark, part_bytes):
    rng = random.Random(2)
    advert = generate_text(rng, 12)
    duplicate_body = generate_text(rng, 50)
    notice = generate_text(rng, 30)
    cases = []
    for n in range(40):
        body = generate_text(rng, 60)
        article = generate_text(rng, 600 if n < 3 else 8)
        cases.append(("rare", f"<div>{advert}</div>" * (n < 3) + f"<p>{body}", body))
        # Without the three long articles, this host's pages would look like copies of the notice.
        cases.append(("uneven", f"<article><p>{notice}<h2>{article}", article))
    cases += [
        (
            "editions",
            f"<article><p>{duplicate_body}<p>no {n}",
            f"{duplicate_body} no {n}",
        )
        for n in range(20)
    ]
    # Duplicate pages count once across partitions, and pages from other hosts are not counted.
    cases += [
        (
            "rare",
            f"<p>{duplicate_body}<div>{BOILERPLATE_TEXT}",
            f"{duplicate_body} {BOILERPLATE_TEXT}",
        )
    ] * 20
    cases += [("rare", f"<div>{advert}</div><p>{notice}", notice)] * 20
    cases += [("editions", f"<div>{advert}</div><p>{notice}", f"{advert} {notice}")]
    cases += [("blank", None, ""), ("blank", "", ""), ("blank", "hi", "hi")] * 4
    pages = [(f"http://{host}/", page) for host, page, _ in cases]
    assert extract_texts(spark, pages, part_bytes=part_bytes) == [
        text for *_, text in cases
    ]


def test_preserves_infrequent_quotes_and_near_duplicate_articles(spark):
    rng = random.Random(1)
    quote = generate_text(rng, 20)
    duplicate_body = generate_text(rng, 50)
    bodies = [("a", [generate_text(rng, 40), *[quote] * (n < 4)]) for n in range(10)]
    bodies += [("b", [duplicate_body, f"edition {n}"]) for n in range(10)]
    pages = [
        (f"http://{host}/", "<article><p>" + "<p>".join(body)) for host, body in bodies
    ]
    assert extract_texts(spark, pages) == [" ".join(body) for _, body in bodies]


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 4000], ids=["whole_host", "host_in_parts"]
)
def test_removes_boilerplate_inside_main_tag_but_keeps_duplicate_articles(
    spark, part_bytes
):
    rng = random.Random(3)
    adverts = [generate_text(rng, 12) for _ in range(2)]
    articles = [generate_text(rng, 60) for _ in range(20)]
    articles += articles[:1] * 2
    pages = [
        (
            "http://a/",
            f"<main><div>{adverts[n % 2]}</div><p>{article}</main><!-- {n} -->",
        )
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, part_bytes=part_bytes) == articles


@pytest.mark.parametrize("fan_out", [1024, 2], ids=["one_hop", "two_hops"])
def test_partitioned_host_shuffles_fewer_bytes_than_input_size(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(html_extraction, "FAN_OUT", fan_out)
    rng = random.Random(4)
    advert = generate_text(rng, 12)
    quote = generate_text(rng, 12)
    articles = [generate_text(rng, 300) for _ in range(2000)]
    # Text on ten of these pages counts as boilerplate, unless the page's own article appears on
    # more than half as many pages.
    articles[:5], articles[20:26] = articles[:1] * 5, articles[20:21] * 6
    snippets = (
        [advert] * 10 + [quote] * 9 + [""] + [BOILERPLATE_TEXT] * 10 + [""] * 1970
    )
    pages = [
        ("http://a/", f"<div>{snippet}</div><p>{article}<!-- {n} -->")
        for n, (snippet, article) in enumerate(zip(snippets, articles))
    ]
    for n in (*range(10, 19), *range(20, 26)):
        articles[n] = f"{snippets[n]} {articles[n]}"
    with shuffled(spark) as shuffle_metrics:
        assert extract_texts(spark, pages, part_bytes=1 << 20) == articles
    assert shuffle_metrics["bytes"] < sum(len(page) for _, page in pages)


def test_handles_markup_edge_cases(spark):
    cases = {
        None: "",
        "": "",
        "plain  text < 3": "plain text < 3",
        "<title>t</title><script>a='</p><p>x'</script><STYLE>p{}</STYLE>b<!-- <p>c -->d": "bd",
        "<p>a&amp;b &lt;i&gt; &#x1F600;&nbsp;\n c<b>d</b>e<br>f</i></p>g": "a&b <i> 😀 cde f g",
        "<p title='a>b'>c<p class='top-ad'>buy<p>d<span hidden>e</span>": "c d",
        "<nav>a</nav><form>b</form><div class='has-sidebar'>c<aside>d</aside></div>": "c",
        "<ul><li><a href=/>Home</a><li><a href=/x>More</a></ul>See <a>this</a> too": "See this too",
        "x<article><header><h1>a</h1>by me</header>b<footer>c</footer></article>y": "a b",
        "<main>a<div id=comments><article>first!</article></div></main>b": "a",
        "<div>menu</div><article></article>": "",
        "<div>" * 50_000 + "deep" + "</span>" * 50_000: "deep",
        "<p>" + "long " * 200_000 + "<a b='" * 20_000: ("long " * 200_000).strip(),
        "&#" + "9" * 5000 + ";": "�",
    }
    pages = [
        (None if n % 2 else f"http://host{n}/", page) for n, page in enumerate(cases)
    ]
    assert extract_texts(spark, pages) == list(cases.values())


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [(None, "http://a/", f"<p>{BOILERPLATE_TEXT} 😀", 1, 2)] * 7
    pages_df = spark.createDataFrame(rows, f"{SCHEMA}, host int, text int")
    expected = (
        None,
        "http://a/",
        1,
        f"{BOILERPLATE_TEXT} 😀",
        len(BOILERPLATE_TEXT) + 2,
        0,
        0,
    )
    assert extract_main_text(pages_df).collect() == [expected] * 7
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, data_root):
    actual = main_texts(spark, str(data_root / "sf0.1")).collect()
    articles = {
        page_id: re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        for page_id, page in load_sample_rows(
            data_root, "pages", "page_id", "html", scale="sf0.1"
        )
    }
    expected = {
        page_id: " ".join(html.unescape(text).split())
        for page_id, text in articles.items()
    }
    assert [row.page_id for row in actual if row.text != expected[row.page_id]] == []
    assert len(actual) == len(expected)
    assert sum(row.n_repeated_chars for row in actual) > sum(
        row.n_marked_chars for row in actual
    )
