"""Test that extraction keeps the full article and removes boilerplate identified by markup or by repetition."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.html_tree import TEXT, parse
from cartlake.llm.main_text import extract_article
from cartlake.llm.queries import page_main_text
from cartlake.llm.wrappers import Wrapper
from tests.helpers import rows_of

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = ["<p>a</p>", "<h2>b</h2>", "<ul>", "</ul>", "<li>c", "d"]
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header>"
    "<main><article><header><h1>{title}</h1>by {short}</header>"
    "{body}<aside>{short}</aside><footer>{short}</footer></article><section id=comments>{comments}</section></main>"
    "<form><p>{long}<input></form><footer>{legal}</footer>",
    "named": "<div class='page has-sidebar'><div id=topNav>{menu}</div><div class=cookie-notice>{legal}</div>"
    "<div class='post post-{number}'><div class=post-header><h1>{title}</h1>by {short}</div>"
    "<div class=ad>{short}</div><div class=entry>{body}</div></div>"
    "<div class=sidebar><p>{long}</div><div class=comment-list>{comments}</div></div>",
    "obscure": "<div class=qa>{menu}</div><div class=qb><p>{legal}</div><div class=qc><h1>{title}</h1>{body}"
    "<div class=qd>Share this story</div><ul class=qe>{menu}</ul><div class=qf>{comments}</div></div>"
    "<div class=qg>{short}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{lines}</div><div><p>{legal}</p></div>",
    "unsigned": "<div class=qa>{menu}</div><div class=qb><h1>{title}</h1>{body}<div class=qc>{unsigned}</div></div>",
    "threaded": "<div class=qa>{menu}</div><article><h1>{title}</h1>{body}<ol>{threaded}</ol></article>",
    "subtitled": "<div class=qa><h1>Site</h1>{menu}</div><div class=qb><h2>{title}</h2><div class=qc>{body}</div></div>"
    "<div class=qd>{legal}</div>",
    "table": "<form><table><tr><td colspan=2>{legal}<tr><td class=l>{menu}"
    "<td class=m><h1>{title}</h1>{body}<td class=r>{short}</table></form>",
}


def learn_site_wrapper(*pages: str) -> Wrapper:
    wrapper = Wrapper()
    for page in pages:
        wrapper.add_page(parse(page))
    return wrapper


def test_wrapper_infers_slots_and_optional_and_repeated_nodes():
    wrapper = learn_site_wrapper(
        "<h1>Hi</h1><dl><dt>apples<dd>1",
        "<h1>Hi</h1><p>Sale<dl><dt>cherries<dd>2<dt>figs<dd>3",
    )
    assert (
        str(wrapper)
        == "<body><h1>#constant</h1>(<p>#slot</p>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></body>"
    )


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=8), min_size=2, max_size=5
    )
)
@settings(deadline=None, database=None)
def test_merged_wrapper_matches_all_input_pages(page_fragments):
    def serialize(node) -> str:
        return (
            "#"
            if node.label == TEXT
            else f"<{node.label}>{''.join(map(serialize, node.children))}</{node.label}>"
        )

    pages = ["".join(fragments) for fragments in page_fragments]
    merged = learn_site_wrapper(*pages[::2])
    merged.merge(learn_site_wrapper(*pages[1::2]))
    pattern = re.sub("#slot|#constant", "#", str(merged))
    assert "|" not in pattern and all(
        re.fullmatch(pattern, serialize(parse(page))) for page in pages
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n&amp;&#x20;<b>b</b>c &lt;p&gt;&#233;<p>1 < 2<br>d",
            "a & bc <p>é\n1 < 2\nd",
        ),
        (
            "<title>t</title><SCRIPT>'</p>'</SCRIPT><!-- <p>x --><P title='a>b'>y<style>p{}</style></P>",
            "y",
        ),
        (
            "<article><p>a<span hidden>b</span><svg><text>c</text></svg><div style='display: none'><p>d</div>",
            "a",
        ),
        (
            "<article><h1>t</h1><p><a href=x>link</a><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            "t\nlink\na\nb\nc\nd",
        ),
        (
            "<article><h1>title</h1><p>some text<ul><li>a<ul><li>b</ul><li><p>c</ul>",
            "title\nsome text\na\nb\nc",
        ),
        (
            "<div class=a><h2>elsewhere</h2></div><div class=b><p>the whole text</div>",
            "the whole text",
        ),
        (
            "<article><div class=a><p>some text"
            + "<div class=b><pre>x</pre></div>" * 2,
            "some text\nx\nx",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_from_single_page(page, text):
    assert extract_article(parse(page), learn_site_wrapper(page)) == text


@pytest.mark.parametrize("depth", [0, 97, 98, 99, 100, 5000])
def test_respects_boilerplate_markup_and_end_tags_at_any_depth(depth):
    page = "<div>" * depth + (
        "<nav><p>menu</nav><form><article><h1>title</h1><p>first<div class=ad><div>buy</div>now</div>"
        f"<div hidden>{'<div>' * 200}{'</div>' * 200}unseen</div><p>second</article></form>"
        "<div class=comments><p>a remark</div><footer>legal</footer>"
    )
    assert (
        extract_article(parse(page), learn_site_wrapper(page)) == "title\nfirst\nsecond"
    )
