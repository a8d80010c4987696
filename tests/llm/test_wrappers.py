"""Wrappers and main texts: pages of several forms whose article is known."""

import random
import time

from pitchside.llm.wrappers import Wrapper, extract, main_texts, page_wrapper, regions, tokens

# All pages are made up for the test.


def wrapper_of(*pages):
    first, *rest = (page_wrapper(tokens(p))[0] for p in pages)
    for other in rest:
        first = first.align(other)
    return first


def test_mismatches_become_groups_options_and_slots():
    w = wrapper_of("<ul><li>a<li>b</ul><p>one</p>", "<ul><li>a</ul><p>two</p><p>three</p><hr>", "<ul><li>x<li>y<li>z</ul><p>four")
    assert w.items == ["ul", "(li #)+", "/ul", "(p #)+", "hr"]
    assert w.optional == [False] * 4 + [True]
    same = wrapper_of("<h1>Site</h1><div>a</div>", "<h1>Site</h1><div>b</div>")
    assert same.texts[same.items.index("#")] == "Site" and same.texts[4] is None


def page(body, title="T"):
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t='<p>x</p>';</script></head><body>"
            f"<nav><ul><li><a href='/a'>Home</a></li><li>More</li></ul></nav><!-- ad --><div class='ad'>Buy</div>{body}<footer>&copy; us</footer></body></html>")


def test_articles_with_clutter(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for i in range(120):
        blocks = [" ".join(rng.choice(["ä", "b &", "<c>", "d"]) for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(1, 6))]
        safe = [b.replace("&", "&amp;").replace("<", "&lt;").replace(" ", rng.choice([" ", "\n\t ", "<b> </b>"])) for b in blocks]
        inner = f"<h1>{safe[0]}</h1>" + "".join(f"<p>{b}" + rng.choice(["", "</p>", "<br>"]) for b in safe[1:])
        clutter = rng.choice(["", "<aside>See also</aside>", "<div class='comments'><p>First!</p></div>", "<form>Mail <input></form>"])
        tag = "article" if i % 4 else "div"
        rows.append((i, f"http://h{i % 4}.org/{i}", page(f"<{tag}>{inner}{clutter}</{tag}>" + ("" if i % 4 else "<div>Always here</div>"))))
        expected[i] = "\n\n".join(blocks)
    rows += [(200, None, None), (201, "http://h1.org", ""), (202, "http://h1.org", "<p>cut &am"), (203, "http://new.org/", "<article>x" * 3000)]
    expected |= {200: "", 201: "", 202: "cut &am", 203: "\n\n".join("x" * 3000)}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r for r in main_texts(pages).collect()}
    assert {i: r.text for i, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert main_texts(pages.limit(0)).count() == 0


def texts_of(spark, *htmls):
    rows = [(i, "http://h.org/", html) for i, html in enumerate(htmls)]
    found = main_texts(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(2)).collect()
    return [r.text for r in sorted(found)]


def test_only_texts_that_distinct_pages_share_are_boilerplate(spark):
    bodies = [f"<div><h1>t{i}</h1><p>a{i}</p></div>" for i in range(12)]
    plain = [f"t{i}\n\na{i}" for i in range(12)]
    quoted = bodies[0].replace("</div>", "<blockquote>q</blockquote></div>")
    assert texts_of(spark, quoted, *bodies[1:]) == [plain[0] + "\n\nq", *plain[1:]]
    assert texts_of(spark, *(f"<nav>{i}</nav>{bodies[0]}" for i in range(12))) == [plain[0]] * 12
    assert texts_of(spark, *(b + "<pre>always</pre>" for b in bodies)) == plain


def test_pages_with_and_without_an_article_on_one_host(spark):
    table = "<table><tr><td>c<td>d</table>"
    pages = ["<article><h1>t</h1><p>a<p>b</article>", f"<div>{table}</div>", f"<article>{table}</article>"]
    expected = ["t\n\na\n\nb", "c\n\nd", "c\n\nd"]
    assert texts_of(spark, *pages[:2]) == expected[:2]
    assert texts_of(spark, *pages) == expected


def test_unseen_form_is_read_by_its_own_marks():
    assert extract(page("<main><p>a</p><table><tr><td>b</table></main>"), Wrapper(["#"], [None]), {}) == "a\n\nb"


def test_comment_articles_go_and_parts_of_the_article_stay(spark):
    article = ("<article><div class='post-header'><h1>t</h1></div><section id='search-history'><p>a</p></section>"
               "<div class='header'><p>b</p></div><div class='reader-comments'><p>c</p></div></article>")
    comments = "<article class='comment'><p>d</p></article><article class=comment><p>e</p></article><div class='site-footer'>f</div>"
    assert texts_of(spark, article + comments) == ["t\n\na\n\nb"]
    assert texts_of(spark, "<div class='page-header'>g</div><div class='post-header'><h1>t</h1></div><p>a</p>") == ["t\n\na"]


def test_deep_pages_take_linear_time():
    started = time.process_time()
    assert len(regions(["div"] * 50_000 + ["/div"] * 50_000)) == 100_000
    assert time.process_time() - started < 2
