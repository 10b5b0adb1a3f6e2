"""Test main text extraction on synthetic HTML pages."""

from collections import Counter

import pytest

from reelcast.llm.html_blocks import split_blocks
from reelcast.llm.html_extraction import extract_main_text
from tests.llm.corpus import to_multiset, make_documents

SCHEMA = "page_id long, html string"


def make_paragraph(topic):
    return " ".join(
        [
            f"This is a part of the story about {topic}, and it is long enough to be taken for prose."
        ]
        * 2
    )


ONE = make_paragraph("rivers")
TWO = make_paragraph("hills")
OTHER = make_paragraph("something else")
LINKS = "<ul><li><a href=/a>Home</a><li><a href='/b>c'>News of the day</a></ul>"
KEYWORDS = "cheap watches shoes bags tickets flights hotels loans pills games music videos phones"

PAGES = {
    "declared article": (
        f"""<title>x</title><header><h1>Site</h1></header><div>{OTHER}</div><article><header><h1>Title</h1></header>
        <p>{ONE}<div class="adSlot">{OTHER}</div><p>Yes.<p>{KEYWORDS}<h3>See also</h3>{LINKS}
        <section id="reader-comments"><article><p>{OTHER}</article></section></article><footer>{OTHER}</footer>""",
        ["Title", ONE, "Yes.", KEYWORDS],
    ),
    "nothing declared": (
        f"""<div>Menu</div>{LINKS}<div>{KEYWORDS}</div><div><h2>Title</h2></div><div><p>{ONE}</p><p>Between.</p>
        <p>{TWO}</p><p>The end.</p></div><div><p>Follow us</p>{LINKS}</div><div>&copy; 2024</div>""",
        ["Title", ONE, "Between.", TWO, "The end."],
    ),
    "short block between bad ones": (
        f"<p>{ONE}</p>{LINKS}<p>Between.</p>{LINKS}<p>{TWO}</p>",
        [ONE, TWO],
    ),
    "teaser beside the text": (
        f"<div class='has-sidebar'><p>{ONE}</div><article><h3>Next</h3>Soon.</article>",
        [ONE],
    ),
    "short article": (
        "<nav>Menu</nav><main><p>Closed today.</main>",
        ["Closed today."],
    ),
    "furniture only": (
        f"<aside>{ONE}</aside><form><p>{ONE}</form><p hidden>{ONE}<div role=alert>{ONE}</div>",
        [],
    ),
    "page in a form": (
        f"<form><div class=sidebar-left><h1>Title</h1><p>{ONE}<div class=comments>{OTHER}</div></div>Send</form>",
        ["Title", ONE],
    ),
    "comments and teasers as unnamed articles": (
        f"""<main><p>{OTHER}<article><h1>Title</h1><p>{ONE}<article><p>{OTHER}</article><p>{TWO}</article>
        <article><h2>Next</h2><p>{OTHER}</article></main>""",
        ["Title", ONE, TWO],
    ),
    "title above its articles": (
        f"<main><h1>Title</h1><article><p>{ONE}</article><article><p>{TWO}</article></main>",
        ["Title", ONE, TWO],
    ),
    "comments under a heading": (
        f"<h1>Title</h1><p>{ONE}<h2>2 Comments</h2><h4>Ann</h4><p>{OTHER}<h4>Bo</h4><p>{OTHER}<h2>More</h2><p>{TWO}",
        ["Title", ONE, "More", TWO],
    ),
    "an article about comments": (
        f"<aside><h2>Comments</h2></aside><h1>Comments</h1><p>{ONE}",
        ["Comments", ONE],
    ),
    "header of a post": (
        f"""<div class=site-header><h1>Site</h1></div><div class=post-header><h1>Title</h1></div><p>{ONE}
        <p style="VISIBILITY: hidden">{OTHER}<div role=dialog>{OTHER}</div>""",
        ["Title", ONE],
    ),
    "very long": ("<article>" + f"<div><p>{ONE}" * 5000, [ONE] * 5000),
    "null": (None, []),
    "empty": ("", []),
}


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a <b>b<br><p>c&amp;d&#x41;&nbsp;\n e</i>", ["a b", "c&dA e"]),
        (
            "<script>x='</p>'</script><!-- <p>no --><style>p{}</style>1 < 2 &lt;b&gt;",
            ["1 < 2 <b>"],
        ),
        (
            "in<em>side</em><svg/><button>Go</button><table><tr><td>a<td>b</table>",
            ["inside", "a", "b"],
        ),
        ("text<a href='cut off", ["text"]),
        ("text<!-- never closed <p>more", ["text"]),
        pytest.param("<a b='" * 20_000 + "<" * 20_000, [], id="endless tag"),
        pytest.param(
            f"&#{'1' * 5000};&#{'0' * 5000}65;&#128512;", ["�A😀"], id="endless numbers"
        ),
        ("\N{BYTE ORDER MARK}<p>one", ["one"]),
        ("one</br>two</p>three", ["one two", "three"]),
        (
            "<font><p>one</font> two</p><span hidden><p>no</span>three",
            ["one two", "three"],
        ),
    ],
)
def test_split_blocks_handles_malformed_html(html, texts):
    assert [block.text for block in split_blocks(html)] == texts


def test_extracts_main_text(spark):
    pages = make_documents(
        spark,
        [(name, html) for name, (html, _) in PAGES.items()],
        "name string, html string",
    )
    actual = dict(extract_main_text(pages).select("name", "text").collect())
    assert actual == {name: "\n".join(lines) for name, (_, lines) in PAGES.items()}


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    pages = make_documents(spark, [(None, ONE, "stale")] * 2, f"{SCHEMA}, text string")
    assert to_multiset(extract_main_text(pages), "page_id", "text", "page") == Counter(
        {(None, ONE, "my page"): 2}
    )


def test_empty_table(spark):
    assert extract_main_text(make_documents(spark, [], SCHEMA)).isEmpty()
