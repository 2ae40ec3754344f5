import html
import re
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, generate_text
from tests.support import plan_of
from tillhouse.llm import queries
from tillhouse.llm.page_differencing import lcs_mask, extract_main_text
from tillhouse.llm.page_lines import FURNITURE, parse_page_lines

# All pages in this file are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string, html string"


def run_extraction(spark, pages):
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    rows_by_id = collect_by_id(
        extract_main_text(pages_df.withColumns({"text": F.lit(1), "lines": F.lit(2)})),
        "page_id",
    )
    assert all(row.lines == 2 for row in rows_by_id.values())
    return [rows_by_id[page_id] for page_id in range(len(rows_by_id))]


def make_non_semantic_html(section, body):
    return f"<div>Home</div><div>All about {section}</div><p>{body}</p><div>Imprint of {section}</div>"


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_lcs_mask_selects_longest_common_subsequence(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for row, column in np.ndindex(len(left), len(right)):
        diagonal = lengths[row, column] + (left[row] == right[column])
        lengths[row + 1, column + 1] = max(
            diagonal, lengths[row, column + 1], lengths[row + 1, column]
        )
    subsequence = np.array(left, int)[
        lcs_mask(np.array(left, int), np.array(right, int))
    ]
    right_iter = iter(right)
    assert len(subsequence) == lengths[-1, -1] and all(
        value in right_iter for value in subsequence
    )


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>un<b>brok</b>en\n &amp;&#32;caf&eacute;<br>next<p>a < b",
            ["unbroken & café", "next", "a < b"],
        ),
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><a href='>'>x</a>",
            ["x"],
        ),
        (
            "<header>h</header><nav><ul><li>m</nav>one<div class='top ad'><p>buy</div>two<form>f</form>",
            ["one", "two"],
        ),
        (
            "<article><header>title</header><section id=comments><article>c</article></section></article>",
            ["title"],
        ),
        (
            "<form>f<main><div class=has-sidebar>body<aside>side</aside></div></main></form>",
            ["body"],
        ),
        (
            "<p class=notice>n<p>kept<span class=ad>buy</span> too<div class",
            ["kept", "too"],
        ),
    ],
)
def test_parses_html_into_content_lines(markup, lines):
    assert [
        line.text for line in parse_page_lines(markup) if line.zone != FURNITURE
    ] == lines


def test_removes_non_semantic_boilerplate_using_nearest_page(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    paths = [
        (section, f"{section}/{number}")
        for section in ("news", "shop", "sport")
        for number in range(7, 27)
    ]
    pages = [
        (
            f"https://A.example/{path}?x=/y#z",
            make_non_semantic_html(section, generate_text(path, 30)),
        )
        for section, path in paths
    ]
    for (_, path), row in zip(paths, run_extraction(spark, pages), strict=True):
        max_prefix_length = max(
            len(commonprefix([path, other_path]))
            for _, other_path in paths
            if other_path != path
        )
        assert (row.text, row.n_shared_lines) == (generate_text(path, 30), 3)
        assert (
            len(commonprefix([path, row.neighbour.removeprefix("a.example/")]))
            == max_prefix_length
        )


def test_neighbour_selection_skips_all_mirror_pages(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    story_text = generate_text("story", 60)
    other_text = generate_text("other", 60)
    mirror_pages, expected = [], []
    for host, path in [("a.example", "first"), ("b.example", "very-last")]:
        mirror_pages += [
            (
                f"http://{host}/story/{n}",
                make_non_semantic_html("news", f"{story_text}<p>v{n // 2}"),
            )
            for n in range(40)
        ]
        expected += [(f"{story_text} v{n // 2}", f"{host}/{path}") for n in range(40)]
    other_pages = [
        (url, make_non_semantic_html("news", other_text))
        for url in ("http://a.example/first", "http://b.example/very-last")
    ]
    actual = run_extraction(spark, mirror_pages + other_pages)
    assert [(row.text, row.neighbour) for row in actual[:-2]] == expected
    assert [row.text for row in actual[-2:]] == [other_text, other_text]


def test_removes_boilerplate_from_short_articles_and_preserves_text_on_mirror_only_hosts(
    spark,
):
    menu = "".join(f"<li>Section {number}</li>" for number in range(300))
    terms = f"<p>{generate_text('terms', 400)}</p>"
    short_texts = [generate_text(seed, 12) for seed in range(3)]
    long_texts = [generate_text(seed, 300) for seed in range(3, 5)]
    cases = [
        *[
            (f"http://a.example/{n}", f"{menu}<p>{text}", text)
            for n, text in enumerate(short_texts)
        ],
        *[
            (f"http://b.example/{n}", f"{terms}<p>{text}", text)
            for n, text in enumerate([*short_texts, *long_texts])
        ],
        *[
            (
                f"http://c.example/{n}",
                f"{long_texts[0]}<p>v{n}",
                f"{long_texts[0]} v{n}",
            )
            for n in range(3)
        ],
    ]
    assert [
        row.text for row in run_extraction(spark, [case[:2] for case in cases])
    ] == [text for _, _, text in cases]


def test_keeps_shared_paragraphs_and_removes_shared_widgets_in_articles(spark):
    article_template = "<div>{0} out</div><article><h1>{0}</h1><div>Print this</div><p>Quoted by both.</p></article>"
    actual = run_extraction(
        spark,
        [
            (f"http://a.example/{name}", article_template.format(name))
            for name in ("first", "second")
        ],
    )
    assert [row.text for row in actual] == [
        "first Quoted by both.",
        "second Quoted by both.",
    ]


def test_lines_with_crc32_collision_are_not_treated_as_shared(spark):
    # These two words have the same CRC-32.
    words = ["plumless", "buckeroo"]
    actual = run_extraction(
        spark,
        [
            (f"http://a.example/{word}", f"Home<p>{word}<p>more on {word}")
            for word in words
        ],
    )
    assert [row.text for row in actual] == [f"{word} more on {word}" for word in words]


def test_html_is_not_shuffled_and_skewed_url_is_salted(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    url = F.concat(
        F.lit("http://a.example/"),
        F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(1),
    ).alias("url")
    pages_df = spark.range(60_000).select(
        F.col("id").alias("page_id"), url, F.expr("'Home<p>' || id AS html")
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    extracted_df = queries.page_main_text(spark, tmp_path)
    extracted_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("html#" in columns for columns in shuffle_inputs)
    assert "_salt_" in plan_of(extracted_df)
    assert (
        extracted_df.where(F.col("text") == F.col("page_id").cast("string")).count()
        == 60_000
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"line {number}" for number in range(60_000)]
    cases = [
        (None, "<p>no url 😀</p>", "no url 😀"),
        ("", "plain", "plain"),
        ("http://a.example/1", None, ""),
        ("http://a.example/2", "", ""),
        *[("http://b.example/same", "<p>twice</p>", "twice")] * 2,
        ("http://b.example/mirror", "<p>twice</p>", "twice"),
        (
            "http://c.example/long",
            "<p>".join(["top", *long_page_lines, "end"]),
            " ".join(long_page_lines),
        ),
        ("http://c.example/short", "top<p>its own line<p>end", "its own line"),
    ]
    actual = run_extraction(spark, [case[:2] for case in cases])
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for _, _, text in cases
    ]
    assert run_extraction(spark, []) == []


def test_main_text_job_extracts_full_articles(spark, larger_dir):
    actual = collect_by_id(queries.page_main_text(spark, larger_dir), "page_id")
    for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        assert actual[page["page_id"]].text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
