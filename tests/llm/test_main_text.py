"""Tests for main text extraction. All pages and hosts are synthetic."""

import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from boxtally.llm import corpus
from boxtally.llm.main_text import BoilerplateConfig, extract_main_text
from boxtally.llm.markup import parse_blocks
from boxtally.llm.suffix_arrays import (
    find_substrings,
    build_suffix_array,
    build_token_stream,
)
from tests.compare import collect_sorted
from tests.llm.corpora import make_df, random_words

COLUMNS = "page_id bigint, url string, html string"


def extract(spark, pages, **config):
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    return extract_main_text(make_df(spark, COLUMNS, rows), BoilerplateConfig(**config))


def collect_texts(df):
    return [text for _, text in collect_sorted(df, "page_id", "text")]


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.text("ab", max_size=12), max_size=5),
    strategies.integers(1, 6),
)
def test_suffix_array_and_page_counts_match_brute_force(pages, length):
    stream = "".join(pages)
    tokens = np.array(list(map(ord, stream)))
    page_ids = np.repeat(range(len(pages)), list(map(len, pages)))
    expected_order = sorted(
        range(len(stream)), key=lambda start: stream[start : start + length]
    )
    assert build_suffix_array(tokens, length)[0].tolist() == expected_order
    expected = []
    for page in pages:
        page_counts = [
            sum(page[i : i + length] in other for other in pages)
            for i in range(len(page) - length + 1)
        ]
        expected += [
            max(page_counts[max(0, i - length + 1) : i + 1], default=0)
            for i in range(len(page))
        ]
    substrings = find_substrings(tokens, page_ids, length)
    assert substrings.spreads(substrings.page_counts()).tolist() == expected


def test_substrings_fully_cover_repeated_blocks_and_long_repeats(chance):
    for size in range(6, 80):
        shared, *unique = (
            " ".join(random_words(chance, length)) for length in (size, 9, 10, 11, 12)
        )
        stream = build_token_stream(
            [
                parse_blocks(f"<p>{unique[i]}<p>{shared}<p>{unique[i + 1]}")
                for i in (0, 2)
            ],
            8,
        )
        substrings = stream.substrings()
        assert (
            stream.block_spreads(substrings.spreads(substrings.page_counts()))[
                1
            ].tolist()
            == [1, 2, 1] * 2
        )

        stream = build_token_stream(
            [parse_blocks(f"<p>{unique[i]} {shared} {unique[i + 1]}") for i in (0, 2)],
            8,
        )
        substrings = stream.substrings()
        page_counts = substrings.spreads(substrings.page_counts())[stream.block_of == 0]
        assert set(page_counts[:9]) == set(page_counts[-10:]) == {1} and set(
            page_counts[9:-10]
        ) == {2 if size >= 8 else 1}


@pytest.mark.parametrize("shard_pages", [256, 3])
def test_removes_boilerplate_with_varying_prefix_and_suffix(spark, chance, shard_pages):
    lines, articles = (
        [" ".join(random_words(chance, size)) for _ in range(60)] for size in (8, 40)
    )
    bylines = [
        " ".join([*random_words(chance, 3), lines[i // 2], *random_words(chance, 3)])
        for i in range(60)
    ]
    pages = [
        f"<div>{byline}</div><p>{article}</p>"
        for byline, article in zip(bylines, articles, strict=True)
    ]
    assert collect_texts(extract(spark, pages, shard_pages=shard_pages)) == articles


@pytest.mark.parametrize("shard_pages", [256, 24])
def test_detects_boilerplate_by_repetition_without_semantic_markup(
    spark, chance, shard_pages
):
    notice, promo, quote = (" ".join(random_words(chance, 15)) for _ in range(3))
    articles = [
        [" ".join(random_words(chance, 30)) for _ in range(3)] for _ in range(90)
    ]
    for i in range(0, 90, 9):
        articles[i].insert(i % 4, quote)
    articles += [articles[1]] * 40
    pages = [
        f"<div>Home</div><div>News</div><div>{notice}</div><div><p>{first}</p><div>{promo}</div>"
        f"<p>{'<p>'.join(rest)}</div><div>© 2024 by the owner</div>"
        for first, *rest in articles
    ]
    extracted = extract(spark, pages, shard_pages=shard_pages)
    assert collect_texts(extracted) == ["\n\n".join(article) for article in articles]
    assert collect_sorted(extracted.select("n_repeated", "n_marked").distinct()) == [
        (5, 0)
    ]


def test_removes_rotating_ads_and_keeps_duplicate_articles(spark, chance):
    ads, articles = (
        [" ".join(random_words(chance, size)) for _ in range(count)]
        for size, count in ((12, 20), (40, 90))
    )
    articles += articles[:10]
    pages = [
        f"<div>{ads[i % 20]}</div><p>{article}</p>"
        for i, article in enumerate(articles)
    ]
    assert collect_texts(extract(spark, pages)) == articles


@pytest.mark.parametrize("shard_pages", [1000, 3])
def test_detects_two_page_boilerplate_and_counts_duplicates_once_across_shards(
    spark, chance, shard_pages
):
    asides, articles = (
        [" ".join(random_words(chance, size)) for _ in range(80)] for size in (12, 40)
    )
    pages = [f"<div>{asides[i // 2]}</div><p>{articles[i]}</p>" for i in range(79)]
    pages += [
        f"<div>{asides[39]}</div><p>{articles[79]}</p><!-- copy {i} -->"
        for i in range(40)
    ]
    assert (
        collect_texts(extract(spark, pages, shard_pages=shard_pages))
        == articles + [articles[79]] * 39
    )


def test_pages_are_parsed_and_shuffled_once(spark):
    extracted = extract(spark, [f"<p>page {i % 5}" for i in range(20)], shard_pages=4)
    extracted.collect()
    plan = (
        extracted._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        len(re.findall(r"MapInArrow run\(page_id#\d+L, url#\d+, host#\d+, text#", plan))
        == 1
    )


def test_near_duplicate_articles_are_not_treated_as_boilerplate(spark, chance):
    body = " ".join(random_words(chance, 200))
    pages = [
        f"<nav>Home</nav><article><h1>Edition {i}</h1><p>{body}</p></article>"
        for i in range(20)
    ]
    assert collect_texts(extract(spark, pages)) == [
        f"Edition {i}\n\n{body}" for i in range(20)
    ]


@pytest.mark.parametrize("element", ["main", "article"])
def test_removes_boilerplate_inside_content_elements_but_keeps_quotes_and_duplicates(
    spark, chance, element
):
    def random_text(size):
        return " ".join(random_words(chance, size))

    rows, expected = [], []
    for host, n_pages, n_sections in (("large", 40, 5), ("small", 8, 2)):
        boilerplate = [[random_text(12) for _ in range(3)] for _ in range(n_sections)]
        shared_quote = random_text(15)
        articles = [
            [
                f"Part {i}",
                random_text(40),
                random_text(15),
                random_text(15),
                random_text(10),
                random_text(40),
            ]
            for i in range(n_pages)
        ]
        articles[0][2:4] = articles[1][2:4] = [shared_quote, random_text(15)]
        articles[3] = articles[2]
        for i, article in enumerate(articles):
            (title, first, quote, blockquote, item, last), (ad, notice, link) = (
                article,
                boilerplate[i % n_sections],
            )
            html = f"""<{element}><header><h1>{title}</h1></header><p>{first}<div>{ad}</div><p>{quote}
                <blockquote>{blockquote}</blockquote><ol><li>{item}</ol><p>{last}<p class="x">{notice}
                <ul><li><a href="/">{link}</a></ul></{element}>"""
            rows.append((len(rows), f"https://{host}.example/{i}", html))
            expected.append("\n\n".join(article))
    actual = collect_sorted(
        extract_main_text(make_df(spark, COLUMNS, rows)),
        "page_id",
        "text",
        "n_repeated",
        "n_marked",
    )
    assert actual == [(page_id, text, 3, 0) for page_id, text in enumerate(expected)]


def test_removes_common_notice_in_main_with_same_markup_as_body(spark, chance):
    notice, *articles = (
        " ".join(random_words(chance, size)) for size in (12, 40, 40, 40, 40)
    )
    assert (
        collect_texts(
            extract(
                spark, [f"<main><p>{notice}<p>{article}</main>" for article in articles]
            )
        )
        == articles
    )


def test_detects_boilerplate_from_markup_on_single_page(spark):
    page = """<html><head><title>T</title><script>if (a < b) x = "</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookie-notice">We use cookies</div><div>Stray teaser</div>
        <article><header><h1>Fish &amp; chips</h1></header><p>One <b>bold</b>er\n line<br>more &#233;&lt;p&gt;
        <div class="ad-slot">Buy</div><ul><li>First<li><a href="/a>b">Second</a></ul><!-- <p>old</p> -->
        <form><p>Your name<input></form><p hidden>Unseen</p><aside>See also</aside>
        <section id="comments"><article><p>Nice post</p></article></section></article><footer>Bye</footer>"""
    assert collect_texts(extract(spark, [page])) == [
        "Fish & chips\n\nOne bolder line more é<p>\n\nFirst\n\nSecond"
    ]


def test_extracts_wrapped_articles_and_ignores_comment_sections(spark):
    pages = [
        "<form><p>Search</p><div class='content-sidebar'><article><p>Wrapped</article></div></form>",
        "<main><div class='post-header'><h1>Title</h1><p>By me</div><p>Body</main>",
        "<div><a href='/'>Home</a></div><p>Undeclared<div class='comments'><article><h1>Re</h1></article></div>",
    ]
    assert collect_texts(extract(spark, pages)) == [
        "Wrapped",
        "Title\n\nBody",
        "Undeclared",
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "plain < text"),
        (3, "::", "plain < text"),
        (None, "a", "<p"),
    ]
    rows += [(4, "http://deep.example", "<div>" * 20_000 + long_text)]
    assert collect_sorted(
        extract_main_text(make_df(spark, COLUMNS, rows)), "page_id", "text"
    ) == [
        *[(None, ""), (1, ""), (2, "")],
        *[(3, "plain < text"), (3, "plain < text"), (4, long_text.strip())],
    ]
    assert collect_texts(extract(spark, [None, ""] * 5, shard_pages=2)) == [""] * 10
    assert collect_texts(extract(spark, [])) == []


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from(
            "<|>|</|/>|p|b|li|td|svg|script|=|\"|'|<!--|-->|&#|9|;| ".split("|")
        )
    )
)
def test_parse_blocks_handles_malformed_html(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    extracted = corpus.page_texts(spark, data_dir / "sf0.1").cache()
    assert collect_sorted(extracted, "page_id", "url", "text", "n_chars") == sorted(
        expected
    )
    assert (
        extracted.selectExpr("sum(n_repeated) / sum(n_repeated + n_marked)").first()[0]
        > 0.4
    )
    extracted.unpersist()
