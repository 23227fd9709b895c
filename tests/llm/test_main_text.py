"""Main text of web pages; all pages here are made up for the tests."""

import html
import random
import re
import time

import pytest

from tripline.llm.main_text import main_text, with_main_text

STORY = ["The river rose two feet in a single night, and the mill had to close.",
         "Yes.", "Nobody had seen <b>water</b> that high since the old bridge was built &amp; paid for.",
         "The baker opened at six&nbsp;as\n always, <a href='/b'>boat</a> or no boat."]
TEXT = ("The river rose two feet in a single night, and the mill had to close. Yes. Nobody had seen water that high "
        "since the old bridge was built & paid for. The baker opened at six as always, boat or no boat.")
BODY = "".join(f"<p>{p}</p>" for p in STORY)
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(9)) + "</ul>"
AROUND = ["<header><h1>The Daily Page</h1></header>", f"<nav>{MENU}</nav>", f"<div>{MENU}</div>",
          "<div class='cookie-notice'>We use cookies to make this page better for all of our readers.</div>",
          "<aside>Ten things about rivers that you did not know and will not believe.</aside>",
          "<div class=\"ad\">Buy two boats and get the third one free, this week only.</div>",
          "<form><label>Your e-mail</label><input name=m><button>Send me news</button></form>",
          "<script>if (a < b) { show('</p>'); }</script>", "<style>p { margin: 0 }</style>", "<!-- <p>old</p> -->",
          "<footer>&copy; The Daily Page, all rights reserved, printed on recycled electrons.</footer>",
          "<section id='comments'><article><p>I was there, and the water was not that high at all.</p></article></section>"]


@pytest.mark.parametrize("story", ["<article>%s</article>", "<main>%s</main>", "<div class='story'>%s</div>",
                                   "<div><div>%s</div></div>", "<article><section>%s</section></article>"])
def test_story_among_everything_else(story):
    for seed in range(12):
        parts = random.Random(seed).sample(AROUND, 8)
        page = f"<html><head><title>River</title></head><body>{''.join(parts[:4])}{story % BODY}{''.join(parts[4:])}"
        assert main_text(page) == TEXT


def test_unclosed_elements_and_things_inside_the_article():
    page = ("<article><header><h1>High water</h1></header><p><b>One.<br><p>Two <i>and</i>a half<div class=share>Share it"
            "</div><ul><li>Three<li>Four</ul><table><tr><td>5<td>6<tr><td>7</table><div class='comments'>First!</div>")
    assert main_text(page) == "High water One. Two anda half Three Four 5 6 7"


def test_pages_without_text():
    for page in (None, "", "   ", "<html><body><nav>Home</nav></body></html>", "<p></p>", "<"):
        assert main_text(page) in ("", "<")
    assert main_text("no markup at  all") == "no markup at all"


def test_time_grows_with_length():
    for part in ("<b>word<br>", "<div>word", "</i>word<p>", "word " * 3, "<ul><li>word"):
        started = time.monotonic()
        assert main_text("<article>" + part * 50_000).count("word") >= 50_000
        assert time.monotonic() - started < 20


def test_every_row_and_column_stays(spark):
    rows = [(1, None, "a"), (1, f"<article>{BODY}</article>", "b"), (2, "", None), (None, "<p>x</p>", "b")]
    pages = spark.createDataFrame(rows * 2, "page_id bigint, html string, main_text string")
    result = with_main_text(pages)
    expected = [(*r, main_text(r[1])) for r in rows * 2]
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, expected))
    assert with_main_text(pages.limit(0)).count() == 0
    assert result.columns == [*pages.columns, "main_text_"]


def test_given_pages(spark, sf0001):
    for row in with_main_text(spark.read.parquet(f"{sf0001}/pages.parquet")).collect():
        article = re.search("<article>(.*?)</article>", row["html"], re.S)[1]
        plain = html.unescape(re.sub("<[a-z/][^<>]*>", " ", re.sub("</?b>", "", article)))
        assert row["main_text"] == " ".join(plain.split())
