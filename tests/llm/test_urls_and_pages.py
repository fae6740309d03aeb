"""Url rules and page texts."""

from __future__ import annotations

import pytest

from scanlane.llm.jobs import run_page_text
from scanlane.llm.page_text import blocks, extract_text, main_part, parse
from scanlane.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/art", "block"),
    ("net", "/es/art", "allow"),
    ("a.net", "/", "allow"),
]


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str]:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].replace("?", "#").split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [
        (len(h + p), action == "block", h + p, action)
        for h, p, action in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_url_rules(spark, adaptive):
    """Also without any rule, whether or not Spark replans once it knows that a side is empty."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        check_url_rules(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def check_url_rules(spark):
    urls = [
        None, "", "no scheme.com/en/", "http://example.com/en/1", "https://WWW.Example.com/en/x?y=http://b", "http://m.example.com/en/",
        "http://example.com", "http://example.com/en", "http://badexample.com/en/", "http://a.net/es/article/2", "http://b.net/es/art#x",
        "http://b.net/es/ar", "http://net/es/art", "http://com/", "http://x.com/" + "a/" * 3000, "ftp://ü.com/é\n/x", "http://.com/", "http:///en/",
    ]
    rows = [(i, url, "mine") for i, url in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(row.url), row.url
    assert judge_urls(pages.where("page_id < 0"), rules).count() == 0
    assert {row.verdict for row in judge_urls(pages, rules.where("host = 'x'"), "block").collect()} == {"block"}


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just  text &lt;b&gt; &amp;amp;", "just text <b> &amp;"),
        ("<p>a<p>b<br>c\n d", "a\n\nb c d"),
        ("<ul><li>a<li><b>b</b>c</ul><!-- no > no -->d", "a\n\nbc\n\nd"),
        ("<script>var t='</p>';</script><style>p{}</style><p title='a > b'>x", "x"),
        ("<nav>menu</nav><article><h1>T</h1><p>one<div class='ad'>buy</div><p>two</article><footer>f</footer>", "T\n\none\n\ntwo"),
        ("<body class='no-sidebar'><div id=comments>c</div><div class=\"shadow\">kept</div>", "kept"),
        ("<div class='content with-sidebar'><p>Story text</p></div><div class='site-sidebar'>s</div>", "Story text"),
        ("<div id=commentList>c</div><p class='comments-closed adverb'>kept</p><div class='main AD-box'>a</div>", "kept"),
        ("<main><form>f</form><section><header>h</header>x</section></main>", "x"),
        ("<div>" * 5000 + "deep", "deep"),
        ("a < b <", "a < b <"),
        ("<article>a</article><p>no</p><article>b</article>", "a\n\nb"),
    ],
)
def test_page_blocks(html, text):
    assert "\n\n".join(blocks(main_part(parse(html))[0], set())) == text


def test_site_templates_are_deleted(spark):
    box = "<div class='x'><p>Read more of our stories</p></div>"
    rows = [(i, f"http://a.org/{i}", f"{box}<p>Story {i}</p>") for i in range(20)]
    rows += [(100 + i, f"http://b.org/{i}", f"{box}<p>Other {i}</p>") for i in range(3)]
    rows += [(200 + i, f"http://c.org/{i}", f"<article>{box}<p>The same paragraph</p>{i}</article>") for i in range(20)]
    rows += [(300, None, None), (301, None, ""), (0, "http://a.org/0", rows[0][2])]
    pages = spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id int, url string, html string, text string, templates int")
    texts = extract_text(pages).collect()
    assert len(texts) == len(rows)
    for row in texts:
        i = row.page_id
        more = "Read more of our stories\n\n"
        wanted = f"Story {i}" if i < 100 else f"{more}Other {i - 100}" if i < 200 else f"The same paragraph\n\n{i - 200}" if i < 300 else ""
        assert row.text == wanted
    assert extract_text(pages.where("page_id < 0")).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    """A third of the pages of each host are copies of one page, and tables share common values."""
    menu = "<div><a href='/'>Home</a> <a href='/n'>News</a></div>"
    story = "<h1>Storm</h1><p>It rained.</p><ul><li>wind</li><li>hail</li></ul>"
    rows = []
    for i in range(90):
        own = story if i % 3 == 0 else f"<p>Story {i} of <b>Paris</b></p><table><tr><td>Size<td>{i}<tr><td>Stock<td>Yes</table>"
        rows.append((i, f"http://a.org/{i}", f"<title>{i}</title><body>{menu}{own}"))
        rows.append((100 + i, f"http://b.org/{i}", f"<nav>{i}</nav><article><div>{own}</div></article>"))
    for row in extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect():
        i = row.page_id % 100
        assert row.text.split("\n\n") == (["Storm", "It rained.", "wind", "hail"] if i % 3 == 0 else [f"Story {i} of Paris", "Size", str(i), "Stock", "Yes"])


def test_notices_inside_articles_are_deleted(spark, tmp_path):
    """A plain paragraph goes if it recurs at the same place of different articles, and stays if it is elsewhere in each."""
    rows = []
    for i in range(40):
        own = [f"<p>Part {n} of story {i}</p>" for n in range(42)]
        own[i + 1] = "<p>Nobody spoke.</p>"
        body = "<p>Read us daily.</p>" + "".join(own[: 42 - i % 2]) + "<p>Write to the <b>editor</b>.</p>"
        rows.append((i, f"http://a.org/{i}", f"<article><h1>Story {i}</h1>{body}</article>"))
    spark.createDataFrame(rows, "page_id int, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for row in run_page_text(spark, str(tmp_path)).collect():
        left = row.text.split("\n\n")
        assert left[0] == f"Story {row.page_id}" and len(left) == 43 - row.page_id % 2
        assert "Nobody spoke." in left and "Read us daily." not in left and "Write to the editor." not in left


def test_articles_keep_their_headings_and_items(spark):
    """Recipes of a site share headings and ingredients; only the paragraph that asks for readers is a notice."""
    rows = []
    for i in range(40):
        ingredients = "".join(f"<li>{x}</li>" for x in ("salt", f"{i} eggs", "flour")[: 2 + i % 2])
        steps = f"<div><h2>Method</h2></div><p>Stir {i} times.</p><p>Subscribe to our letter.</p>"
        rows.append((i, f"http://a.org/{i}", f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><ul>{ingredients}</ul>{steps}</article>"))
        rows.append((100 + i, f"http://b.org/{i}", f"<div><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs</p></div><div><p>Subscribe to our letter.</p></div>"))
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    for row in extract_text(pages, notices=True).collect():
        i = row.page_id % 100
        items = ["salt", f"{i} eggs", "flour"][: 2 + i % 2]
        wanted = [f"Cake {i}", "Ingredients", *items, "Method", f"Stir {i} times."] if row.page_id < 100 else [f"Cake {i}", "Ingredients", f"{i} eggs"]
        assert row.text.split("\n\n") == wanted
