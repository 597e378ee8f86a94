"""Main text where attributes and class words mislead, and pages that are broken on purpose."""

import time

import pytest

from staffline.llm.templates import main_text


@pytest.mark.parametrize(
    "page",
    [
        '<div style="overflow:hidden"><p>Story</p></div>',
        '<p title="The hidden truth">Story</p>',
        '<div data-id="banner">Story</div>',
        '<body><div class="content has-sidebar"><p>Story</p><div class="sidebar">Menu</div></div></body>',
        '<div class="elementor-widget"><p>Story</p></div>',
        '<div data-x=\'id="menu"\'>Story</div>',
        '<div hidden>No</div><div aria-hidden=true>No</div><div id=menu>No</div><p>Story</p>',
    ],
)
def test_the_story_stays(page):
    assert main_text(page, set()) == "Story"


def test_comments_longer_than_the_article_go():
    assert main_text(f"<div><p>A short story</p><div class='comments'>{'I disagree. ' * 20}</div></div>", set()) == "A short story"


@pytest.mark.parametrize("page", ["<" + "a" * 300_000, "<a " * 100_000, "<a b='" * 50_000, "<p>x" * 50_000, "<!--" * 100_000, "<b c=\"d' " * 50_000])
def test_broken_pages_take_no_time(page):
    before = time.perf_counter()
    main_text(page, set())
    assert time.perf_counter() - before < 3
