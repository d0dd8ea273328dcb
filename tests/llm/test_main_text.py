"""Pages invented for the test whose markup hides the article from simple rules."""

import time

import pytest

from aisle.llm.main_text import main_text

PARAGRAPHS = [f"Paragraph {i} tells at some length what happened on day {i}, and why it mattered to all." for i in range(6)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'


@pytest.mark.parametrize("attributes", [
    'id="hidden-history"', 'title="the hidden truth"', 'class="hidden md:block"', 'data-x="a hidden b" title="display: none"'])
def test_the_word_hidden_hides_nothing(attributes):
    assert main_text(f"{MENU}<article {attributes}>{BODY}</article>") == "\n".join(PARAGRAPHS)
    assert main_text(f"{MENU}<article><div {attributes}>{BODY}</div></article>") == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize("attributes", ["hidden", 'class="x" hidden=""', "aria-hidden='true'", 'style="color:red; DISPLAY : none"'])
def test_hidden_elements_are_left_out(attributes):
    assert main_text(f"<article>{BODY}<div {attributes}><p>{PARAGRAPHS[0]}</p></div></article>") == "\n".join(PARAGRAPHS)


def test_links_between_paragraphs():
    rows = "".join(f'<p>{text}</p><div><a href="/{i}">Read more</a></div>' for i, text in enumerate(PARAGRAPHS))
    assert main_text(f"{MENU}<div>{rows}</div>") == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize("count", [1, 6, 60, 300])
def test_comments_however_many(count):
    comments = "".join(f"<div><p>Reader {i} thinks that this is a fine story, and says so at length.</p></div>" for i in range(count))
    page = f'{MENU}<div class="text">{BODY}</div><div id="comments">{comments}</div>'
    assert main_text(page) == "\n".join(PARAGRAPHS)
    assert main_text(f'<div class="layout comments-open">{BODY}</div>') == "\n".join(PARAGRAPHS)


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    assert main_text(f"<article>{BODY}<p>The law says that {formula} holds.</p></article>").endswith(
        "\nThe law says that E=m holds.")


@pytest.mark.parametrize("piece", ["<p ", "<p", '<p class="', "<p class='x ", "<!x ", "<p =", '<a href="x"" ', "<div>a", "<script "])
def test_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    text = main_text(f"<article>{BODY}</article>{piece * 100_000}")
    assert time.process_time() - start < 20
    assert text.startswith("\n".join(PARAGRAPHS))
