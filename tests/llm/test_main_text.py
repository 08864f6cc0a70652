"""Main text of made-up pages, held-out ones and broken ones."""

import time

from reachlens.llm import main_text
from reachlens.llm.dom import parse
from reachlens.llm.page_samples import Sampler


def test_held_out_pages():
    sampler, right = Sampler(99), 0
    pages = [sampler.page() for _ in range(200)]
    for source, got in zip(pages, main_text.trained_extractor().extract([p.replace(' role="in"', "").replace(' role="out"', "") for p in pages])):
        page = parse(source)
        inside = main_text._labels(page)
        right += got == " ".join("".join(t for e, t in page.texts if e < 0 or inside[e]).split())
    assert right >= 0.9 * len(pages)


def test_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p>One <b>bo</b>ld\n  text<br>here<p>Two<div class='comments'><p>I disagree</p></div></article>"
    page = f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy now</div>{article}<footer>(c)</footer></body></html>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", page[: page.index("<footer")]), (5, "u", "<nav><a>x</a></nav><" + "<div>" * 20_000),
            (6, "u", "No elements &amp; no\nmarkup"),
            (7, "u", "<main><article><header><h1>Big news</h1></header><p>It rained, and it went on for a while.</p><section id=comments><p>Nice post</p></section><footer>Share</footer></article></main>")]
    out = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Title & more One bold text here Two"
    assert out[1] == out[4] == want and out[2] == out[3] == ""
    assert out[6] == "No elements & no markup" and out[7] == "Big news It rained, and it went on for a while."


def test_hidden_elements_end_where_they_should():
    def text(source):
        return " ".join("".join(t for _, t in parse(source).texts).split())

    assert text("<p>a <svg width='1'/> b</p><p>c</p>") == "a b c"
    assert text("<div>a<select><option>no</div><p>b</p><div><object data=x>no</div>c") == "a b c"
    assert text("<p>a <svg><style/><g><text>no</text></g></svg> b<SCRIPT>'</p>'</Script > c</p>") == "a b c"
    assert text("İİİİİİİİİİ<script>no</script>a<script>no</SCRIPT>b") == "İİİİİİİİİİ a b"
    assert text("<p>a<object><p>no</p></object> b</p><script>cut off") == "a b"


def test_quotes_in_tags():
    def text(source):
        return " ".join("".join(t for _, t in parse(source).texts).split())

    assert text("<p title=it's>one</p><p>it's two</p><p>three</p>") == "one it's two three"
    assert text("""<p title="a > b" class = 'c>d'>one</p><p "x>two</p><a href=a"b>three</a>""") == "one two three"
    assert text('<p title="never ends>one</p><p>two</p>') == "one two"
    assert text("a < b<p>one<!-- no <p>no</p>") == "a < b one"


def test_broken_pages_take_linear_time():
    begin = time.process_time()
    for piece in ("<a", "<a ", '<a ="', "<a b='>", "<!", "<!--", "<a =", "</a"):
        parse("<p>x</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 16


def test_end_tags_behind_many_open_elements():
    page = parse("<div>" + "<font>x" * 500 + "</div><p>after</p>")
    assert page.tags[-1] == "p" and page.parents[-1] == 0


def test_articles_directly_in_the_body():
    sampler, right = Sampler(5), 0
    for _ in range(100):
        parts = [("h1", sampler.words(3, 8)), *(("p", sampler.words(15, 90)) for _ in range(sampler.random.randint(2, 8)))]
        menu = "".join(f"<li><a href='#'>{sampler.words(1, 2)}</a></li>" for _ in range(5))
        source = f"<html><body><nav><ul>{menu}</ul></nav>{''.join(f'<{tag}>{text}</{tag}>' for tag, text in parts)}<footer>{sampler.words(3, 9)}</footer></body></html>"
        right += main_text.trained_extractor().extract([source]) == [" ".join(text for _, text in parts)]
    assert right >= 90
