"""Test main-text extraction from HTML. All pages and hosts here are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from adloom.llm import jobs
from adloom.llm.extraction import (
    ExtractionSettings,
    extract_main_text,
    extract_host_texts,
)
from adloom.llm.html_blocks import parse_blocks
from adloom.llm.suffix_array import compute_repeat_support, build_suffix_array
from adloom.session import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_prose, sentence, read_table_rows

EXTRACTION_CASES = {
    "": "",
    "plain  text": "plain text",
    "<p>a &amp;amp; b&#33; &eacute;<b>c</b>d\n e<p>f<br>g": "a &amp; b! écd e\nf\ng",
    "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- c --><p>a": "a",
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f": "a",
    "<div class='cookie-notice'>c</div><p>a<span class=ad>x</span>b<p hidden>h<p>c": "ab\nc",
    "<body class=menu><div class='page has-sidebar'><p>a</div><div id=comments><p>c": "a",
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul><p>See <a>this</a> now": "See this now",
    "<p>x</p><article><header><h1>t</h1></header><p><b>a<br><p>b</article>y": "t\na\nb",
    "<article>a<div class=comments><article>c</article></div></article>": "a",
    "<form><main><p>a</p><button>b</button></main><p>c</form>": "a",
    "</div></p><p>a</i><![bad[ x ]]><p>b<p unclosed='": "a\nb",
    "<div>" * 5000 + "deep": "deep",
}


@pytest.mark.parametrize("page", EXTRACTION_CASES, ids=range(len(EXTRACTION_CASES)))
def test_extracts_single_page_using_markup(page):
    ((text, *_),) = extract_host_texts(
        [tuple(parse_blocks(page))], ExtractionSettings()
    )
    assert text == EXTRACTION_CASES[page]


@pytest.mark.parametrize("depth", [1, 2, 3, 6, 100])
def test_suffix_array_and_repeat_support_match_brute_force(depth):
    rng = random.Random(depth)
    streams = [rng.choices(range(3), k=rng.randint(1, 40)) for _ in range(9)] + [
        [0] * 12
    ] * 2
    tokens = [token for stream in streams for token in stream]
    suffix_order, _ = build_suffix_array(np.array(tokens), depth)
    assert suffix_order.tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos : pos + depth]
    )

    def count_streams_containing(ngram):
        return sum(
            any(s[pos : pos + depth] == ngram for pos in range(len(s))) for s in streams
        )

    def compute_expected(stream, pos):
        starts = range(max(pos - depth + 1, 0), min(pos, len(stream) - depth) + 1)
        return max(
            (
                count_streams_containing(stream[start : start + depth])
                for start in starts
            ),
            default=1,
        )

    stream_ids = np.repeat(range(len(streams)), list(map(len, streams)))
    actual = compute_repeat_support(np.array(tokens), stream_ids, depth)
    assert actual.tolist() == [
        compute_expected(s, pos) for s in streams for pos in range(len(s))
    ]


def test_detects_boilerplate_by_repetition_without_semantic_markup(spark):
    rng = random.Random(13)
    header = sentence(rng)
    footer = sentence(rng, 20)
    call_to_action = sentence(rng)

    def make_page(
        page_id,
        host,
        text,
        template="<div>{top}</div>{body}<div>{bottom} {number}</div>",
    ):
        body = "".join(f"<div>{line}</div>" for line in text.split("\n"))
        markup = template.format(top=header, body=body, bottom=footer, number=page_id)
        return page_id, f"https://{host}/{page_id}", markup, text

    pages = [
        make_page(page_id, "Large.example:80", generate_prose(rng))
        for page_id in range(60)
    ]
    pages += [
        make_page(page_id, "small.example", generate_prose(rng)) for page_id in (60, 61)
    ]
    # Text that is boilerplate only on another host is kept, as is an article shared by two pages.
    pages += [
        make_page(62, "lone.example", header, "{body}"),
        make_page(63, "large.example", pages[0][-1]),
    ]
    article_template = f"<article>{{body}}<p>{call_to_action}</p></article>"
    pages += [
        make_page(page_id, "marked.example", generate_prose(rng), article_template)
        for page_id in range(70, 76)
    ]
    pages += [pages[60]] * 3 + [
        (None, None, None, ""),
        (80, None, "<p>No host", "No host"),
    ]
    pages_df = create_literal_df(
        spark, [row[:3] for row in pages], "page_id bigint, url string, html string"
    )
    actual_df = extract_main_text(pages_df, ExtractionSettings(group_pages=30))
    assert_rows_equal(
        actual_df.select("page_id", "url", "text"),
        [(*row[:2], row[3]) for row in pages],
    )


def test_duplicate_pages_do_not_affect_boilerplate_detection(spark):
    rng = random.Random(25)
    header = sentence(rng)
    texts = [generate_prose(rng) for _ in range(20)]
    rows = [
        (page_id, "https://a.example/", f"<p>{header}<p>{text}")
        for page_id, text in enumerate(texts)
    ]
    rows += [rows[0]] * 3000
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    expected = [(page_id, texts[page_id].replace("\n", " ")) for page_id, _, _ in rows]
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)


@pytest.mark.parametrize(
    "sizes", [{"group_bytes": 200}, {"group_pages": 7}, {"group_pages": 70}]
)
def test_grouped_extraction_matches_single_suffix_array_per_host(spark, sizes):
    rng, rows, expected = random.Random(26), [], []
    for host, template in (
        ("plain.example", "{}"),
        ("marked.example", "<article>{}</article>"),
    ):
        bodies = [[sentence(rng)] if page_id > 5 else [] for page_id in range(200)]
        for n_pages in (2, 9, 19, 20, 21, 100, 155, 159, 160, 161, 200):
            line = sentence(rng)
            for body in rng.sample(bodies, n_pages):
                body.append(line)
        html_pages = [template.format("<p>".join(["", *body])) for body in bodies] + [
            "",
            "<p>Hi",
        ]
        html_pages += [
            f"{html_pages[9]}<!-- {copy_index} -->" for copy_index in range(40)
        ]
        parsed_pages = [tuple(parse_blocks(markup)) for markup in html_pages]
        distinct_pages = list(set(parsed_pages))
        result_by_page = dict(
            zip(
                distinct_pages,
                extract_host_texts(distinct_pages, ExtractionSettings()),
                strict=True,
            )
        )
        rows += [(page_id, host, markup) for page_id, markup in enumerate(html_pages)]
        expected += [
            (page_id, host, *result_by_page[page])
            for page_id, page in enumerate(parsed_pages)
        ]
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    assert_rows_equal(
        extract_main_text(pages_df, ExtractionSettings(**sizes)), expected
    )


def test_extracts_exact_article_text_from_realistic_pages(spark, medium_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_table_rows(medium_dir, "pages", "page_id", "html")
    actual_df = jobs.page_main_text(spark, medium_dir).select(
        "page_id", "text", "n_chars"
    )
    assert_rows_equal(
        actual_df,
        [
            (page_id, extract_article(markup), len(extract_article(markup)))
            for page_id, markup in pages
        ],
    )
