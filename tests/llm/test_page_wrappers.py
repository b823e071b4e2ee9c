import json

from carespark.llm import page_wrappers

PAGES = "page_id long, url string, html string, text string, host string"

# Made-up pages of one site; the notice, the figure and the comments are not on all of them.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{x:"</p>"}}</style></head><body>
<nav><ul><li><a href="/">Home</a><li><a href='/x>y'>More</a></ul></nav>{notice}
<article class="post"><header><h1>Title &amp; {n}</h1></header>{body}</article>
<div id="comments"><p>Nice!</p></div><footer>&copy; site</footer><script>if (a<b) "</p>"</script></body></html>"""


def page(n, notice="", paragraphs=3):
    body = "".join(f"<p>Some <b>bold</b>ness\n {n}.{k}<br>next &lt;p&gt; <a href=x>link</a>" for k in range(paragraphs))
    expected = [f"Title & {n}", *(f"Some boldness {n}.{k} next <p> link" for k in range(paragraphs))]
    return PAGE.format(n=n, notice=notice, body=body), "\n\n".join(expected)


def test_articles_are_extracted_whole(spark):
    pages = [page(n, '<div class="cookie-notice">We use cookies</div>' * (n % 2), 1 + n % 5) for n in range(40)]
    rows = [(n, f"https://a.example/{n}", html, "clash", "") for n, (html, _) in enumerate(pages)]
    plain = '<body><div class="menu"><a href=x>Menu</a></div><div><a href=x>Only a link</a></div><div>No article<p>here</div>'
    rows += [(100, "http://b.example", plain, "", ""), (101, None, None, "", ""), (102, "nonsense", "", "", ""), (103, "http://a.example", "just < text", None, None)]
    long = "<article>" + "<p>word &amp; word</p>" * 20_000
    rows += [(104, "http://c.example", long, "", ""), (None, "http://A.example/", pages[0][0], "", "")] + rows[:2]
    found = page_wrappers.extract(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    expected = {n: text for n, (_, text) in enumerate(pages)} | {None: pages[0][1]}
    expected |= {100: "No article\n\nhere", 101: "", 102: "", 103: "just < text", 104: "\n\n".join(["word & word"] * 20_000)}
    for r in found:
        assert (r.text, r.n_chars) == (expected[r.page_id], len(expected[r.page_id]))
    assert page_wrappers.extract(spark.createDataFrame([], PAGES)).collect() == []


def test_text_that_pages_share_is_no_article(spark):
    # Made-up pages without a marked article: a category, a menu, a notice on some pages, a closing line.
    rows, expected = [], {}
    for n in range(24):
        own = [f"Topic {n % 3}", *(f"Paragraph {n}.{k}" for k in range(1 + n % 4))]
        notice = "<div>We close early today</div>" * (n % 3 == 0)
        body = "".join(f"<div>{t}</div>" for t in own[1:])
        html = f"<body><h2>{own[0]}</h2><ul><li>Start<li>Contact us</ul>{notice}{body}<p>Made with care</p>"
        rows.append((n, f"https://plain.example/{n}", html, "", ""))
        expected[n] = "\n\n".join(own)
    rows.append((24, "https://alone.example", "<body><p>Made with care</p>", "", ""))
    expected[24] = "Made with care"
    found = page_wrappers.extract(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == expected


def test_wrappers_have_repeated_and_optional_parts():
    one = json.loads(page_wrappers.outline("<ul><li>a<li>b<li>c</ul><p>x"))
    two = json.loads(page_wrappers.outline("<ul><li>a</ul><table><tr><td>1</table><p>x"))
    item = ["()", 0, [["li", 0, [["#", 0, []]]]]]
    assert one == [["ul", 0, [item]], ["p", 0, [["#", 0, []]]]]
    both = page_wrappers.align(one, two)
    assert [(n[0], n[1]) for n in both] == [("ul", 0), ("table", 1), ("p", 0)] and both[0][2] == [item]
    terms = json.loads(page_wrappers.outline("<dl><dt>a<dd>b<dt>c<dd>d</dl>"))
    assert [page_wrappers.key(n) for n in terms[0][2]] == ["(dt dd)"]
