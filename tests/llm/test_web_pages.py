"""Main text of made-up pages of several templates, and the alignment of their lines."""

import random

import pytest

from loanbook.llm.web_pages import common_lines, extract_text, page_lines

SCHEMA = "page_id long, url string, html string, text string"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def texts(markup):
    return [text for text, _ in page_lines(markup)]


@pytest.mark.parametrize("markup, expected", [
    (None, []), ("", []), ("only text", ["only text"]), ("a < b &amp; c &lt;d&gt; &#233;&nbsp;x", ["a < b & c <d> é x"]),
    (page("<nav>Menu</nav><article><h1>T\n i</h1><p><b>One<br>two<p>Three <i>f</i>our</article><footer>F</footer>"), ["T i", "One two", "Three four"]),
    (page("<header>Site</header><main><p>Text</p><form>Name <input></form></main>"), ["Text"]),
    (page("<article><header><h1>Title</h1></header><p>A</p><aside>B</aside><div class='comments'><p>C</p></div></article>"), ["Title", "A"]),
    (page("<div class=ad>Buy</div><p class='ad'>Buy<p>Text<!-- <p>no</p> --><script>var t='</p><p>x';</script>"), ["Text"]),
    (page("<div class='has-sidebar'><div id=sidebar>S</div><article><p>Text</p></article></div>"), ["Text"]),
    (page("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article><article class=comment>C</article>"), ["one", "two", "a", "b"]),
    (page("<p title='a > b'>In</p><p hidden>Out</p><div role=banner>Out</div><script>unclosed <p>gone"), ["In"]),
])
def test_lines_of_a_page(markup, expected):
    assert texts(markup) == expected


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.choice("abcd" + own) for _ in range(rng.randrange(14))] for own in "xy")
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        found, rest = common_lines(a, b), iter(b)
        assert len(found) == lengths[-1][-1] and found == sorted(set(found)) and all(a[i] in rest for i in found)
    assert len(common_lines(["same"] * 20_000 + ["a"], ["b"] + ["same"] * 20_000)) == 20_000


@pytest.mark.parametrize("buckets", [1, 7])
def test_lines_of_a_template_without_names_go(spark, buckets):
    """Invented pages of one host whose markup names nothing, copies of one page, a lone page, and articles that share a paragraph."""
    plain = lambda own: page(f"<div>Home | News</div><div>{own}</div><div>All rights reserved</div>")
    rows = [(i, f"http://a.example/news/{i:03}?x={i}", plain(f"The story of number {i}, which is a long one. " * 3), "x") for i in range(40)]
    rows += [(100 + i, f"http://b.example/{i}", plain("One and the same story again. " * 9), "x") for i in range(5)]
    rows += [(200, "http://c.example/", plain("Alone"), "x"), (201, None, None, "x"), (None, "http://[", "<p>odd", "x"), (None, "http://[", "<p>odd", "x")]
    rows += [(300 + i, f"http://d.example/{i}", page(f"<article><p>Own {i}</p><p>Licence</p></article>"), "x") for i in range(3)]
    got = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(5), buckets=buckets)
    assert got.columns == ["page_id", "url", "text"]
    found = sorted((r.page_id or -1, r.text) for r in got.collect())
    copy = "\n\n".join(["Home | News", ("One and the same story again. " * 9).strip(), "All rights reserved"])
    want = [(i or -1, (f"The story of number {i}, which is a long one. " * 3).strip()) for i in range(40)] + [(100 + i, copy) for i in range(5)]
    want += [(200, "Home | News\n\nAlone\n\nAll rights reserved"), (201, ""), (-1, "odd"), (-1, "odd")] + [(300 + i, f"Own {i}\n\nLicence") for i in range(3)]
    assert found == sorted(want)


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
