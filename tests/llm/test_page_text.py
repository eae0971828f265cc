"""Articles in markup that looks like boilerplate."""

import pytest

from courtline.llm.page_text import Page, extract_text

TEXT = "A long enough sentence of the article."


@pytest.mark.parametrize("attributes", [
    'style="overflow: hidden"', 'title="The hidden valley"', "data-x='a role=menu'", 'class="elementor-widget-container"',
    'class="content has-sidebar"', 'class="widget"', 'id="login"'])
def test_articles_are_not_taken_for_boilerplate(attributes):
    page = Page(f"<body><nav>Menu</nav><div {attributes}><p>{TEXT}</p></div><div class=ad>Buy</div></body>")
    assert page.text([page.best()]) == TEXT


@pytest.mark.parametrize("element", [
    "div hidden", "div aria-hidden=true", "div role='navigation'", 'div class="x site-footer"', "div id=cookie-notice",
    "div class='comment-list'", "section class=ad-2"])
def test_boilerplate_beside_an_article_goes(element):
    page = Page(f"<body><article><p>Short.</p></article><{element}>{TEXT}</{element.split()[0]}></body>")
    assert page.text([]) == "Short."


def test_form_around_the_page_is_read():
    assert Page(f"<body><form id=aspnetForm><div class=widget><p>{TEXT}</p></div><div class=ad>Buy</div></form></body>").text([]) == TEXT


BODY = f"<div class=body><p>{TEXT * 20}</p></div>"


@pytest.mark.parametrize("html,text", [
    (f"<article><h1>Title</h1><p>Lead.</p>{BODY}<section>Notes.</section></article>", f"Title Lead. {TEXT * 20} Notes."),
    (f"<div class=post><h1><a href=/1>Title</a></h1>{BODY}</div><div><a href=/2>Next</a></div>", f"Title {TEXT * 20}"),
    (f"<main><h1>Title</h1><article>{BODY}<p><a href=/3>Source</a></p></article></main><p>Imprint", f"Title {TEXT * 20} Source"),
])
def test_nothing_of_an_article_is_lost(html, text):
    page = Page(f"<html><body>{html}</body></html>")
    inner = next(c[0] for c in page.containers if c[0].endswith("div.body"))
    assert page.text([page.best()]) == text
    assert page.text([inner, page.best()]) == text  # also where the host's other pages have all text in the inner container


@pytest.mark.parametrize("name", ["comments-section", "user-comments", "sidebar-left", "site-notice-top", "cookie-notice"])
def test_names_joined_to_places_mark_boilerplate(name):
    assert Page(f"<body><div class=post><p>{TEXT}</p></div><div class={name}><p>Other words.</p></div></body>").text([]) == TEXT


def test_what_a_host_repeats_is_left_out(spark):
    """Invented pages without an article element; one host's template has class names that say nothing."""
    def page(i, post, legal="Legal words of the Invented Company."):
        return (f"<body><div class=x1><p>{post}</p></div><div class=zz>{legal}</div>"
                f"<div class=cookie-notice>{'We keep what you do here. ' * 20}</div></body>")

    pages = [(i, f"https://a.example/{i}", page(i, f"Post {i} is short.")) for i in range(5)]
    pages += [(10, "https://b.example/1", page(10, "Alone.")), (11, None, page(11, "Nowhere."))]
    pages += [(20 + i, f"https://c.example/{i}", f"<body><div class=x1><p>{TEXT}</p></div></body>") for i in range(4)]  # copies
    table = spark.createDataFrame([(*p, 1, 2) for p in pages], "page_id long, url string, html string, _host int, _paths int")
    got = {r["page_id"]: r["text"] for r in extract_text(table).collect()}
    assert [got[i] for i in range(5)] == [f"Post {i} is short." for i in range(5)]
    assert got[10] == "Alone. Legal words of the Invented Company."  # one page alone can't tell
    assert got[11] == "Nowhere. Legal words of the Invented Company."
    assert {got[20 + i] for i in range(4)} == {TEXT}
