import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmart.llm.html_text import article_text, extract_main_text

# All page content is synthetic test data.
FIRST_PARAGRAPH = (
    "The river rose overnight, flooding the lower fields, the mill and the old road."
)
SECOND_PARAGRAPH = "By noon, the water had begun to fall, and the ferry, much delayed, was running again."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{i}">Another long headline, number {i}, to follow</a>'
    for i in range(20)
)
BOILERPLATE_HTML = [
    "<header><h1>The Daily Site</h1></header>",
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<div><ul>{LINKS}</ul></div>",
    f"<aside>{BODY * 3}</aside>",
    f'<div id="comments">{BODY * 5}</div>',
    '<div class="cookie-notice"><p>We use cookies, as all do, to count, to sell, and so on.</div>',
    "<form><p>Your name, your address, and your number<input><button>Send</button></form>",
    '<script>if (a < b) write("</p><p>a, b, c, d")</script><style>p > a {}</style><!-- <p>x -->',
    '<p style="display: none">Hidden, very, very hidden</p>',
    "<footer>&copy; Someone</footer>",
]


@pytest.mark.parametrize("container", ["article", "main", "div", "td"])
@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
def test_removes_boilerplate(container, furniture):
    page = f"<html><title>T</title><body>{furniture}<{container}>{BODY}</{container}>{furniture}"
    assert article_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_sibling_content_blocks_in_order():
    page = f"<div><h1>Flood</h1><div>{BODY * 4}</div><div>Print</div><div>{BODY}</div></div>"
    assert article_text(page).split("\n") == [
        "Flood",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5,
    ]


def test_keeps_short_and_nested_blocks_inside_article():
    page = f"""<article><h1>Flood</h1><section>{BODY}</section><div class="ad">Buy</div>
        <section><h2>Next</h2><ul><li>one<li>two</ul>
        <table><tr><td>a<td>b</table></section></article>"""
    assert article_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Next",
        "one",
        "two",
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&nbsp;&amp;\n\t b &lt;p&gt; &#233;&#x41; &amp;amp;",
            "a & b <p> éA &amp;",
        ),
        ("<P><B>un<i>closed<br><p title='a>b'>1 < 2", "unclosed\n1 < 2"),
        (
            '<p>see <a href="/x">this</a> page<span class="ad">x<span>y</span>z</span>.',
            "see this page.",
        ),
        (f'<form><div class="content">{FIRST_PARAGRAPH}</div></form>', FIRST_PARAGRAPH),
        (f'<div class="has-sidebar"><p>{FIRST_PARAGRAPH}</div>', FIRST_PARAGRAPH),
        ("plain text", "plain text"),
        (f"<ul>{LINKS}</ul>", ""),
        ("<p>cut<script>never closed", "cut"),
    ],
)
def test_decodes_entities_and_tolerates_malformed_markup(page, text):
    assert article_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "<p>", "</p>", "<li>", "<a href", "<nav>", '="', "x ", "&"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = article_text("".join(fragments))
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_handles_null_long_and_deeply_nested_pages(spark):
    pages = [
        None,
        "",
        f"<article>{BODY * 20_000}</article>",
        "<div>" * 50_000 + FIRST_PARAGRAPH,
    ]
    pages_df = spark.createDataFrame(list(enumerate(pages)), "text long, html string")
    texts = [
        text
        for _, text in sorted(
            pages_df.select("text", extract_main_text("html")).collect()
        )
    ]
    assert texts == [
        "",
        "",
        "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
    ]
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
