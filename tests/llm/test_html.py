"""Tests for wrapper induction and article extraction. All sites and pages are synthetic."""

import random
from collections import Counter
from functools import reduce
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.html import wrappers
from eventlens.llm.html.articles import extract_article_text
from eventlens.llm.html.extraction import extract_main_text
from eventlens.llm.html.markup import parse
from tests.llm.corpus import count_values, generate_text, with_conflicting_columns

# Each layout holds (page, paragraph, comment) templates. Only the first uses semantic markup.
LAYOUTS = {
    "semantic": (
        "<head><title>{title}</title><script>var p='</p>'</script></head><header><h1>Site</h1>"
        "</header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}<div class"
        "='ad-slot'>{advert}</div><form><p>Join us</p></form></article><section id=comments>"
        "{comments}</section></main><aside><p>{advert}</p></aside><footer>{advert}</footer>",
        "<p>{}",
        "<article><p>{}</p></article>",
    ),
    "opaque": (
        "<div class=k1>{menu}</div><div class=k2>We keep small files on your device, all the time."
        "</div><div class=k3><h1 class=k4>{title}</h1><div class=k5>{body}<p class=k6>Tell your "
        "friends about us</p><ul>{menu}</ul></div></div><div class=k7>{comments}</div>"
        "<div class=k8>{advert}</div>",
        "<p class=k9>{}</p>",
        "<div class=k10><b>Reader</b><p>{}</p></div>",
    ),
    "bare": (
        "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>"
        "<div>All rights are kept by the makers of this site.</div>",
        "<div>{}</div>",
        "<div><i>Reader</i><br>{}</div>",
    ),
    "tables": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}</table></form>",
        "<font size=2>{}</font><br><br>",
        "",
    ),
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    page, paragraph, comment = LAYOUTS[layout]
    title, *body = [
        f"{generate_text(rng, rng.randint(3, 60))} <&>"
        for _ in range(rng.randint(2, 9))
    ]
    html = page.format(
        title=escape(title),
        body="\n".join(
            paragraph.format(escape(text).replace(" ", " \n\t", 1)) for text in body
        ),
        menu="".join(
            f"<li><a href='/'>{generate_text(rng, 2)}</a></li>"
            for _ in range(rng.randint(2, 6))
        ),
        advert=generate_text(rng, 30),
        comments="".join(
            comment.format(generate_text(rng, 40)) for _ in range(rng.randrange(6))
        ),
    )
    return html, "\n".join([title, *body])


def learn_wrapper(*pages: str) -> wrappers.Pattern:
    return reduce(
        wrappers.merge, (wrappers.build_wrapper(parse(html)) for html in pages)
    )


def test_mismatches_become_optional_items_and_repeated_groups():
    wrapper = learn_wrapper(
        "<h1>A</h1><dl><dt>a<dd>b</dl><div>end</div>",
        "<h1>B</h1><p class=note>n</p><dl><dt>c<dd>d<dt>e<dd>f</dl><div>end</div>",
        "<h1>C</h1><dl><dt>g<dd>h</dl><div>end</div>",
    )
    assert str(wrapper) == (
        "<h1>#text</h1>(<p.note>#text</p>)?<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl>"
        "<div>#text</div>"
    )
    title, *_, footer = wrappers.from_json(wrappers.to_json(wrapper)).children
    assert footer.children[0].is_template("end")
    assert not title.children[0].is_template("A")


def test_sibling_divs_become_repeated_group_only_when_counts_differ():
    two_divs = "<div>a</div><div>b</div>"
    assert str(learn_wrapper(two_divs, two_divs)) == "<div>#text</div><div>#text</div>"
    assert str(learn_wrapper("<div>a</div>", two_divs)) == "(<div>#text</div>)+"


def test_multi_page_wrapper_finds_short_article_missed_by_single_page_wrapper():
    layout = "<div class=a>{}</div><div class=b>{}</div>"
    pages = [layout.format(f"story {n} " * 40, f"offer {n}") for n in range(5)]
    short_page = layout.format("Brief.", "a rather long offer")
    assert (
        extract_article_text(parse(short_page), learn_wrapper(short_page))
        == "a rather long offer"
    )
    assert (
        extract_article_text(parse(short_page), learn_wrapper(*pages, short_page))
        == "Brief."
    )


def test_wrapper_size_is_bounded_with_page_specific_class_names():
    pages = (
        "".join(f"<p class=p{n}x{m}>t</p>" for m in range(n % 90)) for n in range(300)
    )
    assert len(str(learn_wrapper(*pages))) < 3000


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text", "plain text"),
        ("<p>a &lt;b&gt; &amp;amp; &#233;&nbsp;x < y", "a <b> &amp; é x < y"),
        (
            "<P TITLE='a>b'>un<B>bro</B>ken <a href=x>link</a> in it</P>",
            "unbroken link in it",
        ),
        (
            "<p>a<!-- <p>no -->b<button>Buy</button><span hidden>c</span></p><script>d",
            "ab",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d</table></article>",
            "a\nb\nc\nd",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        ("<div class='with-sidebar'><p>kept</p></div>", "kept"),
        ("<div>" * 5000 + "deep<div class=ad>no</div>down", "deep\ndown"),
        ("<p>cut" + "<a " * 50_000, "cut"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_article_text(parse(html), learn_wrapper(html)) == text


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <svg> </svg> <nav> <article> </article> <h1> <br> x <".split()
TAG_SOUP = st.lists(
    st.sampled_from([*HTML_FRAGMENTS, "<a href=x>", "<div class=a>", "<td>"]),
    max_size=40,
)


@given(st.lists(TAG_SOUP.map("".join), min_size=1, max_size=5))
@settings(deadline=None, database=None, max_examples=300)
def test_tag_soup_yields_trimmed_non_empty_lines(pages):
    wrapper = learn_wrapper(*pages)
    for html in pages:
        lines = extract_article_text(parse(html), wrapper).splitlines()
        assert all(line == line.strip() != "" for line in lines)


def test_extracts_complete_articles_across_sites(spark):
    rng = random.Random(12)
    cases = [
        (f"https://{layout}.example/{n}", *generate_page(rng, layout))
        for layout in LAYOUTS
        for n in range(40)
    ]
    cases += [
        ("http://mixed.example", *generate_page(rng, layout))
        for layout in [*LAYOUTS] * 10
    ]
    cases += [("http://copies.example/a", *generate_page(rng, "tables"))] * 5
    long_article = [generate_text(rng, 10) for _ in range(5000)]
    cases += [
        ("http://long.example", "<p>".join(long_article), "\n".join(long_article))
    ]
    cases += [
        (None, *generate_page(rng, "semantic")),
        ("not a url", "<p>alone", "alone"),
    ]
    cases += [
        ("https://bare.example/none", None, ""),
        ("https://bare.example/empty", "", ""),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)]
    rows += rows[1:3]

    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, text string"
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    expected = Counter((page_id, url, text) for page_id, url, _, text in rows)
    assert count_values(extracted_df, "page_id", "url", "text") == expected
