"""Web pages: main text by host consensus, and archives written and read back."""

import hashlib
from base64 import b32encode

import pytest

from ordermart.llm import warc
from ordermart.llm.html_text import best_path, extract_text, parse, text_under
from ordermart.llm.store import new_folder

PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">Cookies!</div>
<div class="post post-{n}"><h1>Title &amp; more</h1><p>First   words of<br>article {n}.<p>Second <b>bold</b> text, long enough to count.<script>x("</p>")</script>
<div class="comments"><p>{comment}</p></div></div><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    rows = [(i, "https://A.example/x", PAGE.format(n=i, comment="Nice! " * 40)) for i in range(5)] + [(8, None, None), (9, "bad url", ""), (10, "http://b.example", "plain &lt;text")]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title & more\nFirst words of article 3.\nSecond bold text, long enough to count."
    assert (got[8], got[9], got[10]) == ("", "", "plain <text")


PROSE = "<p>The first of the paragraphs.</p><p>Another, as long as that.</p>"
READ = "The first of the paragraphs.\nAnother, as long as that."


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (f'<div class="content-sidebar-wrap">{PROSE}<div class="sidebar">Archive of the year</div></div>', READ),
        (f'<div class="page has-banner"><div class="banner">Sale!</div>{PROSE}</div>', READ),
        (f'<form id="page-form"><nav>Home</nav>{PROSE}</form>', READ),
        (f'<div class="banner"><article>{PROSE}</article></div><p>&copy; us</p>', READ),
        (f'<div class="wrap"><div class="intro">{PROSE}</div><div class="rest">{PROSE}{PROSE}</div></div><div class="ad">Buy</div>', "\n".join([READ] * 3)),
        (f'<div class="story"><h1>Head</h1><div class="text">{PROSE}</div><div id="post-comments">{PROSE * 5}</div></div>', f"Head\n{READ}"),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be.</p>", "Let x=2 be."),
        ("<table><tr><td>one<td>two<tr><td>three</table>", "one\ntwo\nthree"),
        ('<div class="ad">Nothing but an advert</div><article></article>', ""),
        ("<div>" * 50_000 + "deep" + "</div>" * 50_000, "deep"),
        ("<b>" * 50_000 + "deep" + "<p>y</b>" * 5_000, "\n".join(["deep"] + ["y"] * 5_000)),
    ],
)
def test_the_article_is_whole_in_common_layouts(source, text):
    page = parse(source)
    assert text_under(page, best_path(page)[0]) == text


def test_the_vote_of_a_host_overrules_a_name(spark):
    # On the last page the article is shorter than the text beside it.
    long, short = f'<div class="main-widget">{PROSE * 3}</div><div class="rest">Beside it</div>', f'<div class="main-widget">Short</div><div class="rest">{PROSE}</div>'
    rows = [(i, "http://a.example", long) for i in range(3)] + [(3, "http://a.example", short)]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "\n".join([READ] * 3)), 3: "Short"}


def test_no_pages_and_other_columns(spark):
    schema = "page_id long, url string, html string, host string, path string, row string"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    row = (1, "http://a.example", PROSE, "h", None, "r")
    assert tuple(extract_text(spark.createDataFrame([row, row], schema)).first()) == (*row, READ)


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ü b", "same é"), (2, None, "same é"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e\r\nX: y", "x" * 100_000), (None, "http://f", "lost")]
    folder = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = {r.record_id.rpartition(":")[2]: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {"1": ("revisit", "urn:page:2"), "2": ("response", None), "3": ("revisit", "urn:page:4"), "4": ("response", None), "5": ("response", None)}
    for i, _, html in rows[:5]:
        data, r = (html or "").encode(), got[str(i)]
        assert (r.payload_bytes, r.payload_digest, r.valid) == (len(data), b32encode(hashlib.sha1(data).digest()).decode(), True)
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data


def test_a_truncated_archive_is_an_error():
    data = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert next(warc.read_records(data))["payload"] == b"payload"
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(data[:-5]))
