from collections import Counter

from corpora import sentences
from meterflow.llm.html_extraction import deduce_templates, extract_main_text, read_pages

SCHEMA = "page_id long, url string, html string"


def page(body, host="a.example"):
    return f"http://{host}/x", f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def texts(spark, pages):
    rows = [(k, *p) for k, p in enumerate(pages)]
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_article_without_what_surrounds_it(spark):
    aside = (
        "<nav><a href=/>Home</a></nav><header>Site</header><div class='cookie-notice'>We use cookies</div><aside>Side</aside>"
        "<form><label>Name</label><input></form><!-- x --><script>var t='</p><p>no'; if (a<b) c()</script>"
    )
    article = (
        "<article><h1>Caf&eacute; &amp; Co</h1><p>One <b>bold\n\t two<br>three<p>Next&nbsp;one &lt;tag&gt;<ul><li>a<li>b</ul>"
        "<div class='ad'>Buy</div><div class=comments><p>Nice!</div><p>End</article>"
    )
    got = texts(spark, [page(aside + article + "<footer>&copy; all</footer>"), ("u", None), (None, ""), ("u", "plain &am text"), page("<article>cut <p>off &amp")])
    assert got == {
        0: "Café & Co\nOne bold two three\nNext one <tag>\na\nb\nEnd", 1: "", 2: "", 3: "plain &am text", 4: "cut\noff &",
    }


def test_template_is_deduced_where_no_element_names_the_article(spark):
    pages, wanted = [], []
    for k in range(12):
        own = sentences(k, 3 + k % 3)
        links = "".join(f"<li>{w}</li>" for w in ("Start", "Topics", "Contact"))
        body = "".join(f"<p>{x}</p>" for x in own)
        pages.append(page(f"<div><ul>{links}</ul></div><div><p>Welcome to our site</p>{body}<p>All rights reserved</p></div><div><span>{k}</span></div>"))
        wanted.append("\n".join(own))
    got = texts(spark, pages)
    assert [got[k] for k in range(12)] == wanted


def test_text_beside_article_cards_and_fixed_text_in_articles(spark):
    pages, wanted = [], []
    for k in range(12):
        own, cards = sentences(k, 5), "".join(f"<article class=card><p>Read {k} {j}</p></article>" for j in range(3))
        listed = f"<ul><li>{own[3]}<li>{own[4]}</ul>"
        pages.append(page(f"<div class='text post-{k}'><p>{own[0]}<p>{own[1]}<p>{own[2]}{listed}</div>{cards}", "cards.example"))
        pages.append(page(f"<article class=post-{k}><p>{own[0]}<p>{own[1]}</article>", "posts.example"))
        pages.append(page(f"<article><p>{own[0]}<p>Tell your friends<p>{own[1]}</article>", "fixed.example"))
        wanted += ["\n".join(own), *["\n".join(own[:2])] * 2]
    got = texts(spark, pages)
    assert [got[k] for k in range(36)] == wanted


def test_elements_with_a_class_per_page_are_one_in_the_template(spark):
    rows = [(k, "u", "h", page(f"<div class=post-{k}><p>{' '.join(sentences(k, 3))}</div>")[1]) for k in range(40)]
    template = deduce_templates(read_pages(spark.createDataFrame(rows, "id long, url string, host string, html string"))).first().template
    sizes = {t.chars for t in template}
    assert len(template) == 4 and sizes == {sum(len(" ".join(sentences(k, 3))) for k in range(40))}  # page, html, body, div


def test_whole_articles_without_a_template(spark):
    a, b, c, d = sentences(1, 4)
    got = texts(spark, [
        page(f"<div><p>{a}<ul><li>{b}<li>{c}</ul><p>{d}</div>", "one.example"),
        page(f"<div><p>{a}</p></div><div><p>{b}</p></div>", "two.example"),
        page(f"<article><header><h1>{a}</h1></header><section class=search-methods><p>{b}</section><div class=site-footer>Us</div></article>", "three.example"),
    ])
    assert got == {0: f"{a}\n{b}\n{c}\n{d}", 1: f"{a}\n{b}", 2: f"{a}\n{b}"}


def test_shared_heading_stays_with_its_text(spark):
    pages, wanted = [], []
    for k in range(12):
        own = sentences(k, 4)
        pages.append(page(f"<div>Our site</div><div><h1>{own[0]}</h1><h2>Summary</h2><p>{own[1]}<p>{own[2]}<h2>Write to us</h2></div>"))
        wanted.append("\n".join([own[0], "Summary", *own[1:3]]))
    got = texts(spark, pages)
    assert [got[k] for k in range(12)] == wanted


def test_frequent_texts_outside_valid_classes_stay(spark):
    """One sentence is on most pages by itself, another on all pages but in changing places; a third is part of the template."""
    pages, wanted = [], []
    for k in range(12):
        own = sentences(k, 4)
        parts = [f"<section><p>{own[0]}</p></section>", f"<section><p>{own[1]}</p></section>"]
        lines = [own[0], own[1]]
        parts.insert(k % 3, "<p>It moves about</p>")
        lines.insert(k % 3, "It moves about")
        if k % 4:
            parts.append("<p>Often said</p>")
            lines.append("Often said")
        pages.append(page(f"<article>{''.join(parts)}<p>Always last</p></article>"))
        wanted.append("\n".join(lines))
    got = texts(spark, pages)
    assert [got[k] for k in range(12)] == wanted


def test_copies_do_not_turn_an_article_into_a_template(spark):
    body = "<nav>Menu</nav><article><p>The same article everywhere</p></article>"
    got = texts(spark, [page(body)] * 9 + [page(body.replace("everywhere", str(k))) for k in range(6)])
    assert Counter(got.values())["The same article everywhere"] == 9
    assert got[9] == "The same article 0"


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
