"""Tests for wrapper induction and article extraction. All pages are synthetic."""

from collections import Counter

import pytest
import xxhash

from hexbeat.llm import extraction
from hexbeat.llm.corpus import SCHEMAS
from hexbeat.llm.markup import parse_page
from hexbeat.llm.wrappers import Term
from tests.builders import make_df
from tests.llm.samples import generate_text, with_conflicting_columns, words


def learn_wrapper(*pages):
    wrapper, *others = (Term.of(parse_page(page)[0]) for page in pages)
    for other in others:
        wrapper.absorb(other)
    return wrapper


def make_article(number):
    lines = [
        generate_text(5, number),
        *(generate_text(40, 1000 * (i + 1) + number) for i in range(2 + number % 4)),
    ]
    return f"<h1>{lines[0]}</h1>" + "".join(
        f"<p>{line}" for line in lines[1:]
    ), "\n".join(lines)


def make_link_list(number):
    return (
        "<ul>"
        + "".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in words(3 + number % 3, -number)
        )
        + "</ul>"
    )


def marked_page(number):
    return (
        f"<header><h1>Site {number}</h1></header><nav>{make_link_list(number)}</nav><div class='has-sidebar'><main>"
        f"{make_article(number)[0]}<div class='ad-slot'>{generate_text(9, -number)}</div><form>Join {number}</form>"
        f"<section id=comments><article><p>{generate_text(300, -number)}</article></section></main>"
        f"<aside>{generate_text(50, -number)}</aside></div><div class=cookieNotice>{number}</div><footer>{number}</footer>"
    )


def unmarked_page(number):
    promo_html = f"<div class=q>{generate_text(6, -number)}</div>" * (number % 2)
    return (
        f"<div>{make_link_list(number)}</div>{promo_html}<div>{make_article(number)[0]}<p>Read us daily.</p><div>{make_link_list(number + 1)}</div>"
        f"</div><div><p>{generate_text(400, 5000)}</p></div><div>Printed on day {number}</div>"
    )


def test_generalises_mismatches_to_optional_groups_repeats_and_slots():
    wrapper = learn_wrapper(
        "<h2>Books</h2><dl><dt>a<dd>b</dl><p>one",
        "<h2>Books</h2><h3>Sale</h3><dl><dt>c<dd>d<dt>e<dd>f<dd>g</dl><p>two<p>three",
        "<h2>Books</h2><dl><dt>h<dd>i</dl>",
    )
    assert (
        str(wrapper)
        == "page(h2(#text) h3(#text)? dl((dt(#text) dd(#text)+)+) p(#text)*)"
    )
    assert [term.literal_chars for term in wrapper.walk() if term.literals] == [
        len("Sale"),
        len("Books"),
    ]
    assert str(Term.loads(wrapper.dumps())) == str(wrapper)


def test_aligns_common_labels_among_hundreds_of_siblings():
    pages = [
        "".join(
            f"<div id={prefix}{number}x></div><p>Read us daily.</p>"
            for number in range(100)
        )
        for prefix in "ab"
    ]
    assert [term.pages for term in learn_wrapper(*pages).walk() if term.literals] == [
        2
    ] * 100


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>x --><P>a <B>b</B>c\n\t d",
            "a bc d",
        ),
        ("&lt;b&gt; &amp;amp; &#233;&#x1F600; &copy &nope;", "<b> &amp; é😀 © &nope;"),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<p>1 < 2<p title='>'>x<br>y", "1 < 2\nx\ny"),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e",
            "T\na\nb\nc\nd\ne",
        ),
        (
            "<form><h1>T</h1><p>all of it</p></form></div></p><p hidden>x",
            "T\nall of it",
        ),
        (
            "<main><section id=a><p>a</section><section id=b><p>much longer</section></main>x",
            "a\nmuch longer",
        ),
        (
            "<article><h1>T</h1><p>a</article><div><p>a much longer remark by a reader</div>",
            "T\na",
        ),
        (
            "<article><p>teaser</article><div><h1>T</h1><p>the story as told</div>",
            "T\nthe story as told",
        ),
        ("<nav>only a menu</nav>", ""),
        ("just text <a href='cut", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(12),
)
def test_extracts_text_without_wrapper(markup, text):
    assert extraction.extract_article_text(markup, None) == text


@pytest.mark.parametrize("depth", [0, 57, 58, 59, 60, 5000])
@pytest.mark.parametrize(
    "markup",
    [
        "<nav>menu</nav><h1>T</h1><p>the story</p><div class=comments><p>first</div><footer>small print</footer>",
        "<form><nav>menu</nav><h1>T</h1><p>the story</p></form>",
        "<div class=has-sidebar><main><header><h1>T</h1></header><p>the story<aside>more</aside></main>rest</div>",
        "<h1>T</h1><p>the story</p>" + "<nav>menu" * 5000,
        "<form>" * 5000 + "<h1>T</h1><p>the story</p><nav>menu</nav>",
    ],
    ids=range(5),
)
def test_removes_boilerplate_at_any_nesting_depth(markup, depth):
    assert (
        extraction.extract_article_text("<div>" * depth + markup, None)
        == "T\nthe story"
    )


@pytest.mark.parametrize("max_terms", [2000, 1])
def test_extracts_articles_with_and_without_semantic_markup(
    sharded, monkeypatch, max_terms
):
    monkeypatch.setattr(extraction, "MAX_WRAPPER_TERMS", max_terms)
    rows = [
        (n, f"x://{make_page.__name__}/{n}", make_page(n))
        for n in range(1, 30)
        for make_page in (marked_page, unmarked_page)
    ]
    for row in extraction.extract_articles(
        make_df(sharded, SCHEMAS["pages"], rows).repartition(3)
    ).collect():
        assert row.text == make_article(row.page_id)[1], row.url


def make_slugged_page(number):
    link_divs = "".join(
        f"<div id=s{number}x{i}x><a href=/>more</a></div>" for i in range(100)
    )
    return f"<section>{make_article(number)[0]}</section>" + "".join(
        f"<div class={css_class}>{link_divs}</div>" for css_class in "abcdef"
    )


@pytest.mark.parametrize("session", ["spark", "sharded"])
def test_learns_template_seen_after_wrapper_reaches_size_limit(request, session):
    def make_late_page(number):
        return f"{unmarked_page(number)}<div id=t{number}x></div>"

    def get_bucket(page):
        return (
            xxhash.xxh3_64_intdigest(str(learn_wrapper(page)).encode()) >> 1
        ) % extraction.LOTS_PER_HOST

    early_rows = [
        (n, "x://a", make_slugged_page(n))
        for n in range(1, 16)
        if get_bucket(make_slugged_page(n)) < 32
    ]
    late_rows = [
        (n, "x://a", make_late_page(n))
        for n in range(20, 70)
        if get_bucket(make_late_page(n)) >= 32
    ]
    assert (
        len(list(learn_wrapper(*(page for *_, page in early_rows)).walk()))
        > extraction.MAX_WRAPPER_TERMS
    )
    rows = (
        early_rows + late_rows + [(n, "x://b", unmarked_page(n)) for n in range(70, 90)]
    )
    pages_df = make_df(
        request.getfixturevalue(session), SCHEMAS["pages"], [*rows, (0, "x://a", None)]
    ).repartition(3)
    actual = extraction.extract_articles(pages_df).select("page_id", "text").collect()
    assert sorted(actual) == [(0, ""), *((n, make_article(n)[1]) for n, *_ in rows)]


def test_layout_wrappers_count_all_host_pages_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(extraction, "MAX_WRAPPER_TERMS", 1)
    rows = [
        (n, "x://a", unmarked_page(n) if n % 3 else marked_page(n)) for n in range(21)
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], rows)
    wrappers = set(extraction.infer_wrappers(pages_df).collect())
    assert wrappers == set(extraction.infer_wrappers(pages_df.repartition(7)).collect())
    terms = [
        term
        for row in wrappers
        if row.layout is not None
        for term in Term.loads(row.wrapper).walk()
    ]
    assert {
        term.pages
        for term in terms
        if term.literal_chars == len(generate_text(400, 5000))
    } == {14}


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (n, "x://a", unmarked_page(n) if n % 3 else marked_page(n)) for n in range(20)
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], rows)
    assert (
        extraction.infer_wrappers(pages_df).collect()
        == extraction.infer_wrappers(pages_df.repartition(7)).collect()
    )


def test_handles_edge_case_rows(spark):
    article_html, article_text = make_article(1)
    paragraphs = [generate_text(20, number) for number in range(5000)]
    cases = [
        (None, None, ""),
        ("no url", "", ""),
        ("x://long", "<p>".join(["", *paragraphs]), "\n".join(paragraphs)),
    ]
    cases += [
        (
            "x://copies",
            f"<article>{article_html}</article><div>{number % 3}</div>",
            article_text,
        )
        for number in range(5)
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], [(None, *case[:2]) for case in cases])
    pages_df = with_conflicting_columns(pages_df, "host", "wrapper", "Text")
    result_df = extraction.extract_articles(pages_df)
    assert result_df.columns == [*pages_df.columns[:-1], "text"]
    assert Counter(
        (row.url, row.html, row.text) for row in result_df.collect()
    ) == Counter(cases)
