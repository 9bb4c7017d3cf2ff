"""Main texts of unusual and damaged pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from shelfrank.llm import pages

ARTICLE = "one two three four five six seven eight nine ten"


@pytest.mark.parametrize("page", [
    f'<div class="content-sidebar"><p>{ARTICLE}</p></div>',
    f'<div class="post has-comments"><p>{ARTICLE}</p></div><div class="comment-list">nice post</div>',
    f'<section id="related-work"><p>{ARTICLE}</p></section><div class="related-posts">more</div>',
    f'<div class="cookie-banner">we use cookies</div><p>{ARTICLE}</p><div id="site-footer">about</div>',
    f'<p title = "a > b">{ARTICLE}</p>',
])
def test_only_whole_names_mark_what_is_no_article(page):
    assert pages.main_text(page, {}) == ARTICLE


def test_an_apostrophe_in_a_plain_value_ends_nothing():
    assert pages.main_text("<p title=it's>first</p><p>second</p><p title=it's>third</p>", {}) == "first second third"


@pytest.mark.parametrize("part", ["<a ", "<b></i>", '<a href="x', "<a b='", "</p", "<!", "<script></script ", "<!--", "<", "<p>"])
def test_a_damaged_page_takes_time_in_proportion_to_its_length(part):
    start = time.process_time()
    assert pages.main_text(part * (400_000 // len(part)), {}).replace("<", "") == ""
    assert time.process_time() - start < 5
