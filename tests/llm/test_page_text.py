"""Main texts of small pages. All pages are made up for the tests."""

from __future__ import annotations

import time
import pytest

from vaultflow.llm.page_text import main_text

LONG = "The baker mixes flour, water and salt, waits for an hour, and then folds the dough by hand. " * 4
PARAGRAPH = LONG.strip()
ADVERT = "Buy our new oven today, and get a second one for free! It is large, fast, quiet and very cheap."
FOOTER = "Written, printed and published by the bakers' society. All rights reserved, in all countries."
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Shop</a></ul>"


def test_short_article_without_its_surroundings():
    around = f"<nav>{MENU}</nav><div class=ad>{ADVERT}</div>%s<footer>{FOOTER}</footer>"
    assert main_text(around % "<article><h1>Bread.</h1><p>Bread.</p></article>") == "Bread.\nBread."
    assert main_text(around % "<article>Bread</article>") == "Bread"
    assert main_text(around % "<article></article>") == ""


def test_lists_and_tables_of_a_page_of_divs():
    items = "<ul><li>200 g flour<li>salt</ul><table><tr><td>Oven<td>220<tr><td>Time<td>40</table>"
    text = ["Bread", PARAGRAPH, "200 g flour", "salt", "Oven", "220", "Time", "40", PARAGRAPH]
    inner = f"<h1>Bread</h1><p>{PARAGRAPH}</p>{items}<p>{PARAGRAPH}</p>"
    around = f"<body><div class=menu>{MENU}</div>%s<div class=footer>{FOOTER}</div></body>"
    assert main_text(around % f"<div>{inner}</div>").split("\n") == text
    assert main_text(around % inner).split("\n") == text
    apart = f"<div><div class=text><p>{PARAGRAPH}</p></div>{items}</div>"
    assert main_text(around % apart).split("\n") == text[1:-1]


def test_story_in_a_div_beside_teasers_in_articles():
    teasers = "".join(f"<article><h3><a href=/{i}>Cake {i}</a></h3><p>A cake with {i} eggs.</p></article>" for i in range(5))
    story = f"<div class=story><h1>Bread</h1><p>{PARAGRAPH}</p><p>Eat it warm.</p></div>"
    want = f"Bread\n{PARAGRAPH}\nEat it warm."
    assert main_text(f"<body>{story}{teasers}</body>") == want
    assert main_text(f"<body><main>{story}<div class=more>{teasers}</div></main></body>") == want
    assert main_text(f"<body>{teasers}</body>").count("eggs") == 5


def test_names_of_elements_around_the_article():
    line = "<div>A line of text that stands elsewhere.</div>"
    article = f"<article><p>{PARAGRAPH}</p></article>"
    for name in ("content with-sidebar", "content sidebar"):
        assert main_text(f"<body><div class='{name}'>{article}</div>{line}</body>").startswith(PARAGRAPH)
        assert PARAGRAPH in main_text(f"<body><div class='{name}'><p>{PARAGRAPH}</p></div>{line}</body>")
    for name in ("no-sidebar", "sidebar"):
        page = f"<body class={name}><div class=ad>{ADVERT}</div>{article}<footer>{FOOTER}</footer></body>"
        assert main_text(page) == PARAGRAPH
    assert main_text(f"<form id=page><nav>{MENU}</nav><p>{PARAGRAPH}</p></form>") == PARAGRAPH


def test_pages_without_a_main_text():
    assert main_text("") == main_text(f"<nav>{MENU}</nav>") == main_text(MENU) == ""
    assert main_text("Only text &amp; no tags") == "Only text & no tags"

POST = "The ferry leaves at noon. It carries mail, salt and two goats; nobody else boards today."
REMARK = "I took that ferry once, and it was late. " * 12


@pytest.mark.parametrize(
    "page",
    [
        # Made-up pages whose comments are longer than the story.
        f'<body><div class="story"><p>{POST}</p></div><div class="comments"><p>{REMARK}</p></div></body>',
        f'<main><article><p>{POST}</p></article><section class="comments-area"><article>{REMARK}</article><article>{REMARK}</article></section></main>',
        f'<body><article><p>{POST}</p></article><article class="comment">{REMARK}</article></body>',
        f'<body><div><p>{POST}</p></div><div class="comments-section"><p>{REMARK}</p></div><div class="footer-bottom">{REMARK}</div></body>',
        f'<body class="sidebar-open"><div id="sidebar-left">{REMARK}</div><div class="with-sidebar"><p>{POST}</p></div><div class="cookie-bar">{REMARK}</div></body>',
        f'<div class="widget-area"><article><p>{POST}</p></article></div>',
        f'<form action="/all"><div><p>{POST}</p></div></form>',
    ],
)
def test_comments_and_sidebars_go_whatever_their_length(page):
    assert main_text(page) == POST


def test_broken_pages_take_time_in_line_with_their_length():
    for part in ("<div>", "<div>a", '<a "', "<p class='"):
        start = time.process_time()
        main_text(part * 20_000)
        assert time.process_time() - start < 15
