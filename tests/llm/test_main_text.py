"""Test main-text extraction on synthetic HTML pages, some of them deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from crestline.llm.html_blocks import Outline
from crestline.llm.main_text import (
    extract_main_text,
    outline_pages,
    select_consensus_paths,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import collect_by_id, generate_text

BOILERPLATE_HTML = (
    "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><!-- <p>old</p> -->"
    "<div class='cookieBanner'>We use cookies to make this site better for all of you.</div>"
    "<aside><div>About this site and its authors</div></aside><script>x('</p>')</script>"
)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    f"{BOILERPLATE_HTML}<article></article><footer><div>Imprint</div></footer>": "",
    f"<title>T</title><style>p{{}}</style>{BOILERPLATE_HTML}<ARTICLE><header><h1><a href=x>A &amp; B</a>"
    "</h1></header><p><b>One\n\t two<br>th<i>re</i>e<br><p>Caf&eacute; &#x1F600; &lt;p&gt;"
    "<span class=ad>Buy</span><div class='ad-slot'>Buy now</div><ul><li>Item<li><a href=y>More</a>"
    "</ul><p hidden>No</p><form><p>Sign up</p><button>Go</button></form><p>End"
    f"<section id=comments><article><p>{generate_text(80)}</p></article></section>": (
        "A & B\n\nOne two three\n\nCafé 😀 <p>\n\nItem\n\nEnd"
    ),
    "<body class='has-sidebar'><form><div class=menu><a href=/>Home</a></div>"
    "<div id=content><p>Inside a page-wide form.<table><tr><td>a<td>b</table></div></form>": (
        "Inside a page-wide form.\n\na\n\nb"
    ),
    "<div>" * 5000 + "<p>Deep</p>": "Deep",
    "<main>" + "<p>Again</p>" * 30_000: "\n\n".join(["Again"] * 30_000),
}


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_templated_page(page_id: int, article_text: str, sidebar_text: str) -> str:
    return (
        f"{BOILERPLATE_HTML}<div class=page><div class='x-{page_id} y'><p>{article_text}</p></div></div>"
        f"<div class=extra><div><div><p>{sidebar_text}</p></div></div></div>"
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("p div li td tr a b nav svg script !-- ![x[ ?".split())),
    st.data(),
)
def test_outline_parses_arbitrary_markup(tags, data):
    tag_templates = st.sampled_from(
        ["<{}>", "</{}>", "<{}/>", "<{} class>x", "<{} hidden>", "&#0;<{}"]
    )
    outline = Outline("".join(data.draw(tag_templates).format(tag) for tag in tags))
    assert all(
        0 <= container.first <= container.end <= len(outline.blocks)
        for container in outline.containers
    )


def test_extracts_text_without_host_consensus(spark):
    urls = [None, "no host", *(f"https://h{i}.example/" for i in range(9))]
    rows = [
        (page_id, *page) for page_id, page in enumerate(zip(urls, SINGLE_PAGE_CASES))
    ]
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [actual[page_id]["text"] for page_id in sorted(actual)] == list(
        SINGLE_PAGE_CASES.values()
    )
    assert not any(row["by_consensus"] for row in actual.values())


def test_host_consensus_overrides_page_heuristic(spark):
    sidebar_text = generate_text(23, 0)
    rows = [
        (
            n,
            "http://me@News.example:80/",
            make_templated_page(n, generate_text(200, n), sidebar_text),
        )
        for n in range(9)
    ]
    rows.append(
        (
            10,
            "https://news.example/short",
            make_templated_page(10, "Brief.", sidebar_text),
        )
    )
    rows.append(
        (
            11,
            "https://other.example/short",
            make_templated_page(11, "Brief.", sidebar_text),
        )
    )
    rows.append(
        (12, "https://news.example/unusual", "<article>Another template</article>")
    )
    actual = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [
        (actual[n]["text"], actual[n]["by_consensus"]) for n in (1, 10, 11, 12)
    ] == [
        (" ".join(generate_text(200, 1).split()), True),
        ("Brief.", True),
        (sidebar_text, False),
        ("Another template", False),
    ]
    consensus_df = select_consensus_paths(outline_pages(pages(spark, rows)))
    assert collect_sorted_tuples(consensus_df, "host", "spelled") == [
        ("news.example", ["/div.page/div.x-#"])
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, monkeypatch):
    monkeypatch.setattr("crestline.operators.skew.MAX_BROADCAST_ROWS", 0)
    pages_df = pages(
        spark, [(1, "//h/", "<p>a"), (1, "//h/", "<p>a"), (None, "//h/", "<p>b")]
    )
    conflicting_df = pages_df.withColumns(
        {name: lit(1) for name in ("text", "host", "path", "vote")}
    )
    assert collect_sorted_tuples(
        extract_main_text(conflicting_df), "page_id", "text"
    ) == [(None, "b"), (1, "a"), (1, "a")]
    assert extract_main_text(pages(spark, [])).isEmpty()
