"""Main texts of web pages. All pages here are made up for the tests."""

import random
from functools import lru_cache

from ledgerline.llm import page_text
from ledgerline.llm.page_text import common_lines, main_texts, page_lines, place_of

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, rows):
    pages = spark.createDataFrame([(i, u, h, "clash") for i, u, h in rows], SCHEMA)
    return sorted(((r.page_id, r.text) for r in main_texts(pages).collect()), key=str)


def test_common_lines_match_plain_recursion():
    rng = random.Random(4)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))

        @lru_cache(None)
        def best(i, j):
            if i == len(a) or j == len(b):
                return 0
            return max(best(i + 1, j), best(i, j + 1), 1 + best(i + 1, j + 1) if a[i] == b[j] else 0)

        found = common_lines(a, b)
        assert len(found) == best(0, 0) and found == sorted(set(found))
        rest = iter(b)
        assert all(a[i] in rest for i in found)  # a subsequence of b


def test_very_long_pages_align_in_little_memory():
    a = [i % 1000 for i in range(30_000)]
    assert len(common_lines(a, a[5:])) == len(a) - 5


def test_unmarked_pages_lose_the_lines_of_their_template(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BLOCK", 3)  # neighbours in different blocks
    rng = random.Random(1)

    def page(n):
        story = [f"Story {n} line {k} {rng.random()}" for k in range(1 + n % 4)]
        body = "".join(f"<p>{t}</p>" for t in story)
        return (f"<title>Page {n}</title><div>Home</div><div>World | Sport</div>{body}<div>All rights reserved</div>",
                "\n".join(story))

    made = {n: page(n) for n in range(40)}
    rows = [(n, f"https://news.example.org/{n // 10}/{n}.html?x={n}", html) for n, (html, _) in made.items()]
    rows.append((99, "https://news.example.org/1/15?copy", made[15][0]))  # versions of one article aren't compared
    expected = {n: text for n, (_, text) in made.items()} | {99: made[15][1]}
    assert dict(texts(spark, rows)) == expected


def test_markup_decides_first(spark):
    html = """<!DOCTYPE html><title>T</title><script>var a = "<p>no</p>";</script><form><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice"><div>We use cookies</div></div><div class=ad>Buy</div>
      <article class="has-sidebar"><header><h1>Head&amp;line</h1></header><p class="ad">Advert<p>One <b>two</b><br>\n three &lt;3
      <p>Shared<aside>Aside</aside><div hidden>Hidden</div>tail</article>
      <section id=comments><article>A reader writes</article></section></form><footer>&copy; me</footer>"""
    want = "Head&line\nOne two three <3\nShared\ntail"
    other = "<title>U</title><article><p>Shared</p></article>"
    rows = [(1, "http://a.example/1", html), (2, "http://a.example/2", other)]
    assert texts(spark, rows) == [(1, want), (2, "Shared")]


def test_articles_repeated_by_neighbouring_pages_are_the_templates(spark):
    teaser = "<article class=card><h2>Most read</h2><p>A story from last week</p></article>"

    def page(n):
        return f"<title>Page {n}</title>{teaser}<article><p>Quoted</p><p>Own line {n}</p></article>{teaser}"

    rows = [(n, f"http://a.example/{n}", page(n)) for n in range(5)]
    rows.append((9, "http://b.example/9", page(9)))  # without neighbours nothing tells the articles apart
    card = "Most read\nA story from last week"
    assert texts(spark, rows) == [(n, f"Quoted\nOwn line {n}") for n in range(5)] + [(9, f"{card}\nQuoted\nOwn line 9\n{card}")]


def test_odd_rows(spark):
    cut = "<article><p>Cut &am"
    long = "<article>" + "<p>word " * 50_000 + "</article>"
    rows = [(1, None, None), (2, "no url", ""), (None, "//h/x", "<p>text"), (4, "//h/x", cut), (4, "//h/x", cut),
            (5, "//h/y", "<nav>only a menu</nav>"), (6, "//h/z", long)]
    assert texts(spark, rows) == sorted([(1, ""), (2, ""), (None, "text"), (4, "Cut &am"), (4, "Cut &am"), (5, ""),
                                         (6, "\n".join(["word"] * 50_000))], key=str)
    assert texts(spark, []) == []


def test_paths_sort_by_number():
    urls = ["http://H.example/a/10#x", "http://h.example/a/9?y", "http://h.example/a/100/"]
    assert [u[-4:] for u in sorted(urls, key=place_of)] == ["/9?y", "10#x", "100/"]
    assert place_of(urls[0])[0] == "h.example" and place_of("mailto:x") == (None, "")


def test_unclosed_menu_does_not_swallow_the_article():
    lines, title = page_lines("<h1>A</h1><nav><a>Menu</a><main><p>Text</p></main>")
    assert lines == [("A", page_text.BODY), ("Menu", page_text.SKIPPED), ("Text", page_text.MAIN)] and title == "A"
