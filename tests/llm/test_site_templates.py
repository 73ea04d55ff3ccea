"""Test that site boilerplate is removed and article text is preserved. All pages are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stallkeeper.llm import queries, site_templates
from stallkeeper.llm.site_templates import extract_main_text
from tests.llm.corpus import collect_by_id, make_df

SINGLE_PAGES = {
    None: "",
    "": "",
    "<script>var end = '</p>';</script><style>p {}</style><!-- note -->": "",
    "bare &amp;amp; &lt;b&gt;\n text&#33;": "bare &amp; <b> text!",
    "<head><title>T</title><body><h1> A </h1><p><b>one<br>two<p>thr<i>ee</i></b> four": "A\none two\nthree four",
    "<div>before<p>inside</p>after</div></span></p>": "before\ninside\nafter",
    "<ul><li class=ad>buy<li>a<ul><li>b</ul><li>c</ul><table><tr><td class=menu>m<td>d<tr><td>e": "a\nb\nc\nd\ne",
    "<header>h</header><nav><p>n</nav><p>kept<form>f<select><option>o</select></form><aside>a</aside><footer>f": "kept",
    "<div class='cookie-notice'>c</div><div class='has-sidebar'>kept</div><div id=comments><article>r": "kept",
    "<p>teaser</p><article><header><h1>Title</h1>by someone</header><p>a <span class=ad>x</span>b": "Title\na b",
    "<p>shown<span hidden>not</span></p><svg><text>no</text></svg><p>too": "shown\ntoo",
    "<div class='page sidebar-left'><article><p>Story.</article><div class=sidebar>Side matter": "Story.",
    "<form><div class=sticky-header><nav>Home</nav><article><p>Story.": "Story.",
    "<div class=sidebar><article>Teaser</article></div><p>The longer story.": "The longer story.",
    "<article><section id=related-work><p>A</section><h2 id=market-share>B</h2><p class=share-bar>x": "A\nB",
    "<p>See the <a class=related-link>annual report</a> now.": "See the annual report now.",
    "<div>x" * 20_000: "\n".join("x" * 20_000),
}


def extract(spark, pages):
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(page_id, *page) for page_id, page in enumerate(pages)],
    )
    return collect_by_id(
        extract_main_text(pages_df), "text", "n_template_blocks", key="page_id"
    )


def test_uses_only_markup_rules_for_pages_without_host(spark):
    assert extract(spark, [(None, page) for page in SINGLE_PAGES]) == [
        (text, 0) for text in SINGLE_PAGES.values()
    ]


def test_removes_unmarked_subtrees_only_on_host_where_they_recur(
    spark, large_data_plans
):
    def make_page(n):
        menu = f"<div id=m{n}><ul><li><a href='/?s={n}'>Home</a><li>Shop</ul></div>"
        return f"{menu}<div><p>Story {n}.</p><p>Follow us!</p></div>"

    pages = [
        (f"https://{'BIG' if n % 2 else 'big'}.test/{n}", make_page(n))
        for n in range(6)
    ]
    actual = extract(spark, [*pages, ("https://other.test/", make_page(6))])
    assert actual == [
        *((f"Story {n}.", 3) for n in range(6)),
        ("Home\nShop\nStory 6.\nFollow us!", 0),
    ]


def make_page_with_rotating_advert(story, page_index):
    return f"<h1>On {story}</h1><div><p>Story {story}.</p></div><div>Try our offer number {page_index % 60} today</div>"


@pytest.mark.parametrize(
    "hashes_in_a_row", [60, 59], ids=["handed over whole", "joined"]
)
def test_removes_rotating_unmarked_blocks_on_large_hosts(
    spark, large_data_plans, monkeypatch, hashes_in_a_row
):
    monkeypatch.setattr(site_templates, "_MOST_HASHES_IN_A_ROW", hashes_in_a_row)
    large_host_pages = [
        ("https://large.test/", make_page_with_rotating_advert(n, n))
        for n in range(600)
    ]
    small_host_pages = [
        ("https://other.test/", make_page_with_rotating_advert(n, 0)) for n in range(3)
    ]
    assert extract(spark, large_host_pages + small_host_pages) == [
        *((f"On {n}\nStory {n}.", 1) for n in range(600)),
        *((f"On {n}\nStory {n}.\nTry our offer number 0 today", 0) for n in range(3)),
    ]


def test_preserves_article_in_duplicates_differing_only_in_rotating_blocks(spark):
    stories = [*range(240), *["copied"] * 8]
    actual = extract(
        spark,
        [
            ("https://large.test/", make_page_with_rotating_advert(story, n))
            for n, story in enumerate(stories)
        ],
    )
    assert actual == [(f"On {story}\nStory {story}.", 1) for story in stories]


def make_link_list(page_index, count=3):
    return "".join(
        f"<li><a href='/{page_index}/{i}'>Post {page_index}.{i}</a> »"
        for i in range(count)
    )


def test_removes_varying_unmarked_links_at_recurring_dom_position(spark):
    def make_page(n):
        latest_posts = f"<div class=box{n}><h3>Day {n}</h3><ul>{make_link_list(n, 3 + 9 * n)}</ul></div>"
        return f"<div>{latest_posts}<h1>Title {n}</h1><p>See <a href=/>story {n}</a></p></div>"

    actual = extract(spark, [("https://site.test/", make_page(n)) for n in range(5)])
    assert actual == [(f"Title {n}\nSee story {n}", 4 + 9 * n) for n in range(5)]


def test_preserves_links_inside_articles_or_on_only_some_pages(spark):
    marked = [
        (
            "https://a.test/",
            f"<article><p>Story {n}.</p><ul>{make_link_list(n)}</ul></article>",
        )
        for n in range(5)
    ]
    unmarked = [
        ("https://b.test/", f"<p>Story {n}.</p><ul>{make_link_list(n) * (n < 5)}</ul>")
        for n in range(10)
    ]
    with_links = [
        (f"Story {n}.\nPost {n}.0 »\nPost {n}.1 »\nPost {n}.2 »", 0) for n in range(5)
    ]
    assert extract(spark, marked + unmarked) == [
        *with_links,
        *with_links,
        *((f"Story {n}.", 0) for n in range(5, 10)),
    ]


def test_duplicate_pages_and_common_quotes_are_not_templates(spark):
    duplicates = ["<div><p>The same story.</p></div>"] * 30
    quoting_pages = [
        f"<article><p>Story {n}.</p>{'<p>A saying.</p>' * (n < 6)}<div>Share</div></article>"
        for n in range(12)
    ]
    actual = extract(
        spark, [("https://site.test/", page) for page in duplicates + quoting_pages]
    )
    assert actual == [("The same story.", 0)] * 30 + [
        (f"Story {n}." + "\nA saying." * (n < 6), 1) for n in range(12)
    ]


def test_preserves_recurring_items_headings_and_phrases_within_main_content(spark):
    def make_recipe(n):
        return f"<h1>Dish {n}</h1><ul><li>{n} eggs{'<li>1 tsp salt' * (n < 4)}</ul>"

    def make_article(n):
        return f"<article><h2>Ingredients</h2><p>{n} eggs.<p>Stir.<div>Advert</div><p>Bake {n} min.<p>Follow us!"

    pages = [("https://a.test/", make_recipe(n)) for n in range(400)] + [
        ("https://b.test/", make_article(n)) for n in range(4)
    ]
    assert extract(spark, pages) == [
        *((f"Dish {n}\n{n} eggs" + "\n1 tsp salt" * (n < 4), 0) for n in range(400)),
        *((f"Ingredients\n{n} eggs.\nStir.\nBake {n} min.", 2) for n in range(4)),
    ]


def test_removes_short_slots_outside_article_but_preserves_parts_of_long_text(spark):
    def make_page(n):
        continuation = f"<div><div>{'Long ' * 70}{n}</div><div>Short {n}</div></div>"
        return f"<div>Offer {n}</div><div><h1>Title {n}</h1><p>Lead {n}</p><div>Caption {n}</div></div>{continuation}"

    expected = [
        (f"Title {n}\nLead {n}\nCaption {n}\n{'Long ' * 70}{n}\nShort {n}", 1)
        for n in range(5)
    ]
    assert (
        extract(spark, [("https://site.test/", make_page(n)) for n in range(5)])
        == expected
    )


def plain_text(markup):
    blocks = re.split("</?(?:p|h1|div|li)>", markup)
    return "\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<.*?>", "", b)).split()) for b in blocks),
        )
    )


def inner_html(tag, page):
    return re.search(f"(?s)<{tag}[^>]*>(.*?)</{tag}>", page)[1]


@pytest.fixture(scope="module")
def sample_pages(data_dir):
    pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet").sort_by("page_id")
    return list(zip(pages["url"].to_pylist(), pages["html"].to_pylist(), strict=True))


def test_extracts_exact_article_from_every_sample_page(spark, data_dir, sample_pages):
    extracted = collect_by_id(
        queries.page_main_text(spark, str(data_dir / "sf0.1")),
        "text",
        "n_chars",
        key="page_id",
    )
    assert extracted == [
        (text := plain_text(inner_html("article", page)), len(text))
        for _, page in sample_pages
    ]


def test_template_detection_extracts_sample_articles_without_semantic_markup(
    spark, sample_pages
):
    unmarked_pages = [
        (url, re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page))
        for url, page in sample_pages
    ]
    articles = [plain_text(inner_html("article", page)) for _, page in sample_pages]
    actual = [
        text
        for text, _ in extract(
            spark, unmarked_pages + [(None, page) for _, page in unmarked_pages]
        )
    ]
    assert actual[: len(articles)] == articles
    assert not any(map(str.__eq__, actual[len(articles) :], articles))


def test_removes_subtrees_only_when_shared_by_at_least_four_articles_per_host(
    spark, sample_pages
):
    parts = [
        (url.split("/")[2], inner_html("div", page), inner_html("article", page))
        for url, page in sample_pages
    ]
    distinct_pages = {
        (host, plain_text(advert), plain_text(story)) for host, advert, story in parts
    }
    counts = Counter(page[:2] for page in distinct_pages)
    expected = [int(counts[host, plain_text(advert)] >= 4) for host, advert, _ in parts]
    actual = extract(
        spark,
        [
            (f"https://{host}/", f"<div>{advert}</div>{story}")
            for host, advert, story in parts
        ],
    )
    assert [n_removed for _, n_removed in actual] == expected and sum(expected) > 100
