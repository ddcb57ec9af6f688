"""Tests for main text extraction from irregular HTML and for per-host consensus paths."""

from itertools import product

from pyspark.sql.functions import lit

from flatledger.llm.main_text import find_consensus_paths, extract_main_text
from tests.llm.texts import generate_text, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test pages.
BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head>
<body class="sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home<li>News</ul></nav>
<div id="cookieNotice">We use cookies</div><div class="layout has-sidebar"><main><article>
<h1>Fish &amp; chips</h1><p>Caf&eacute; <b>bo</b>ld\n  <a href=x>link</a>.<br>Next<p>&#x1F600; &lt;3
<div class="ad-slot">Buy</div><script>write("</p></article>")</script><!-- <p>hidden</p> -->
<form><label>Mail</label><input>Join</form><p hidden>No</p><ul><li>One<li>Two</ul>
<table><tr><td>A<td>B</table><section id="comments"><article>{generate_text(1, 300)}</article></section>
</article></main><aside>{generate_text(2, 300)}</aside></div><footer>Imprint</footer>"""
CASES = {
    BOILERPLATE_HTML: "Fish & chips Café bold link. Next 😀 <3 One Two A B",
    None: "",
    "": "",
    "bare  text": "bare text",
    "<nav>Only a menu</nav><footer>and a footer</footer>": "",
    "<article><h1>Title</h1><div class=body><p>A much longer text</div></article>": (
        "Title A much longer text"
    ),
    "<form><div class=menu>Menu</div><div><h1>Wrapped</h1><p>whole</div></form>": "Wrapped whole",
    "</div></p><div><p><b>open<p>tags</i></div><![odd]><!x": "open tags",
    f"<div class=a><a>{generate_text(3, 50)}</a></div><div class=b>Few words</div>": "Few words",
    "<article><a href=x>All of it a link</a></article>": "All of it a link",
    "<div>" * 20_000 + "deep": "deep",
    f"<article><p>{generate_text(4, 100_000)}": generate_text(4, 100_000),
}


def make_blog_page(page_number, article, comments):
    return (
        f'<div class="w"><div class="c{page_number} s"><p>{article}</div>'
        f'<div class="t"><p>{comments}</div></div>'
    )


def test_extracts_main_text_without_host_consensus(spark):
    rows = [(page_id, None, html) for page_id, html in enumerate(CASES)]
    rows += [rows[3], (None, "no address", "bare  text")]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"host": lit(1), "text": lit(2)}
    )
    expected = [
        (page_id, url, CASES[html], len(CASES[html])) for page_id, url, html in rows
    ]
    assert collect_sorted_rows(
        extract_main_text(pages_df.coalesce(2)).drop("path")
    ) == sorted(expected, key=repr)


def test_host_consensus_overrides_long_comments_and_supports_two_layouts(either):
    outlier = make_blog_page(99, "Short note.", generate_text("thread", 400))
    htmls = [
        make_blog_page(page_id, generate_text(page_id, 200), "Nice!")
        for page_id in range(8)
    ]
    htmls += [
        f"<section><p>{generate_text(page_id, 200)}</section><p>Bye"
        for page_id in (8, 9)
    ] + [outlier]
    rows = [
        (page_id, f"https://WWW.blog.example:80/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (11, "http://me@blog.example?x", outlier),
        (12, "http://alone.example/", outlier),
    ]
    pages_df = either.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)

    paths_df = find_consensus_paths(pages_df)
    assert collect_sorted_rows(paths_df, "host", "path", "support") == [
        ("blog.example", "body>div.w>div.c#.s", 8 / 11),
        ("blog.example", "body>section", 2 / 3),
    ]
    texts = dict(
        collect_sorted_rows(extract_main_text(pages_df, paths_df), "page_id", "text")
    )
    assert texts == {page_id: generate_text(page_id, 200) for page_id in range(10)} | {
        10: "Short note.",
        11: "Short note.",
        12: generate_text("thread", 400),
    }


def test_applies_consensus_per_layout_including_duplicate_and_null_ids(cramped):
    rows, expected = [], []
    for layout in ("".join(pair) for pair in product("uvwxyzqjk", repeat=2)):
        for article, comments in [
            (generate_text(1, 40), "Yes"),
            (generate_text(2, 40), "No"),
            ("Hi", generate_text(3, 90)),
        ]:
            html = make_blog_page(1, article, comments).replace('"w"', f'"{layout}"')
            rows.append((len(rows), "http://many.example/", html))
            expected.append((len(expected), article, len(article)))
    rows += [*rows[:3], (None, *rows[2][1:])]
    expected += [*expected[:3], (None, "Hi", 2)]
    articles_df = extract_main_text(
        cramped.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    )
    assert collect_sorted_rows(articles_df, "page_id", "text", "n_chars") == sorted(
        expected, key=repr
    )
