"""Main text of small pages made up here, with known articles."""

from __future__ import annotations

import pytest

from reachwise.llm.html_text import extracted_text, main_text

LONG = "The house on the hill was built for a family that came from the coast, and it has stood there in the wind for more than a hundred years."
MORE = "It is said that the doors are never locked, as there is nothing in the rooms but the light and the sound of the sea in the winter."
GERMAN = "Das Haus auf dem Hügel wurde für eine Familie gebaut, die von der Küste kam, und es steht dort seit mehr als hundert Jahren im Wind."
MENU = '<ul><li><a href="/a">Home and away</a></li><li><a href="/b">News of the day</a></li></ul>'
AROUND = {
    "menu": f"<nav>{MENU}</nav>",
    "menu without a name": MENU,
    "header": f"<header><h1>The Site of the Coast</h1><p>{MORE}</p></header>",
    "footer": f"<footer>&copy; 2024 The Site &middot; {MORE}</footer>",
    "sidebar": f"<aside><h2>About the site</h2><p>{MORE}</p></aside>",
    "named sidebar": f'<div id="leftSidebar"><p>{MORE}</p></div>',
    "notice": f'<div class="cookie-notice">{MORE} <button>Yes, I do</button></div>',
    "advert": f'<div class="x ad"><div><p>{MORE}</p></div></div>',
    "form": f'<form action="/s"><p>{MORE}</p><label>Your name</label><input name="q"><select><option>one</select></form>',
    "script": '<script>if (a < b) document.write("<p>the of and</p>");</script><style>p { margin: 0 }</style>',
    "comments": f'<section id="comments"><h2>Comments</h2><article class="comment"><p>{MORE}</p></article></section>',
    "markup": "<!-- the <p>of</p> and --><template><p>the and of</p></template><svg><title>of the</title></svg>",
}


@pytest.mark.parametrize("name", AROUND)
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_what_surrounds_the_article_is_left_out(name, tag):
    article = f"<{tag}><h1>A house</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p>The end.</p></{tag}>"
    want = f"A house\n\n{LONG}\n\nShort.\n\n{LONG}\n\nThe end."
    for page in (f"{AROUND[name]}{article}", f"{article}{AROUND[name]}"):
        assert main_text(f"<!DOCTYPE html><html><head><title>A house</title></head><body>{page}</body></html>") == want


def test_text_is_decoded_and_white_space_joined():
    html = f"<p>{LONG}</p><p>  A&amp;B\n\t&lt;b&gt; &eacute;&#233;&nbsp; x<br>y<br/><b>bo</b>ld 1 < 2 </p><ul><li>one<li>two</ul><p>{LONG}"
    assert main_text(html) == f"{LONG}\n\nA&B <b> éé x y bold 1 < 2\n\none\n\ntwo\n\n{LONG}"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("no markup", "no markup"), ("<article><p>Tiny</p></article>", "Tiny"),
    (f"<p>{GERMAN}</p>", GERMAN), ("<p>" + "слово и дело " * 20 + "</p>", ("слово и дело " * 20).strip()),
    (f"<article><p>{LONG}</p><p>Cut off &am", f"{LONG}\n\nCut off &am"), (f"<article><p>{LONG}</p><div clas", LONG), (f"<p>{LONG}</p><!-- open", LONG),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_rows_stay_as_they_are(spark):
    long = "<p>" + f"{LONG} " * 5000 + "</p>"
    pages = [(1, "u", f"<p>{LONG}</p>", 3), (1, "u", f"<p>{LONG}</p>", 3), (None, None, None, None), (2, "é", "<article>é€😀</article>", 1), (3, "l", long, 1)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, text int")
    got = sorted(map(tuple, extracted_text(table).collect()), key=str)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(None, None, "", 0), (2, "é", "é€😀", 3), (3, "l", (f"{LONG} " * 5000).strip(), 5000 * (len(LONG) + 1) - 1)], key=str)
    assert extracted_text(table.limit(0)).count() == 0
