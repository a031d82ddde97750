"""Test wrapper induction and article extraction on synthetic sites."""

import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql.functions import lit

from ledgerflow.llm import extraction, queries
from ledgerflow.llm.extraction import extract_articles, infer_wrappers
from ledgerflow.llm.main_text import find_article_blocks
from ledgerflow.llm.markup import parse_html
from ledgerflow.llm.wrapper_parts import assemble_wrapper, count_paths, split
from ledgerflow.llm.wrappers import expression, from_json, generalise, to_json, walk
from tests.compare import collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Layout placeholders: SAY expands to a new random sentence and LINKS to a list of links. Markup in
# (( )) appears on some pages only, and markup in [[ ]] is repeated zero to five times.
LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1></header><nav>LINKS</nav>
        ((<div id="cookieNotice">SAY</div>))<main><article><header><h1>TITLE</h1></header>BODY
        <footer>SAY</footer></article><section class="comments">[[<article><p>SAY</article>]]
        <form>SAY<textarea>SAY</textarea></form></section></main><aside><p>SAY</aside>""",
    "obscure": """<div class="c1">LINKS</div>((<div class="c2">SAY</div>))<div class="c3">
        <div class="c4"><h1>TITLE</h1>BODY</div><div class="c5"><p>SAY</p>LINKS</div></div>
        <div class="c6"><h3>Readers say</h3>[[<div class="c7"><b>SAY</b><p>SAY SAY</p></div>]]</div>
        <div class="c8">All rights reserved.</div>""",
    "nameless": """<div>LINKS</div>((<div>SAY</div>))<div><h1>TITLE</h1>BODY</div>
        <div>[[<div><div>SAY</div><p>SAY</p></div>]]</div><div>All rights reserved. SAY</div>""",
    "table": """<table><tr><td colspan=2>Welcome to our site<tr><td>LINKS<td><h2>TITLE</h2>BODY
        <tr><td>SAY</table>""",
    "framed": """<form id="page"><div class="with-sidebar"><h1>TITLE</h1><div class="text">BODY
        <div class="c1">Tell a friend about this page.</div><div class="c2">LINKS</div></div>
        <div class="sidebar">SAY</div></div></form>""",
    "inline": """<div class="c1">LINKS</div><div class="c2"><h1>TITLE</h1>BODY
        [[<div class="c3"><div class="c4">SAY</div><div class="c5">SAY</div></div>]]</div>""",
    "embedded": """<article><h1>TITLE</h1><ins class="adsbygoogle"><div>SAY</div></ins>BODY
        <span hidden>SAY</span><video>SAY</video><span class="share">SAY</span></article>""",
    "custom": """<site-header>SAY</site-header><div><h1>TITLE</h1>BODY<amp-ad>SAY</amp-ad></div>
        <cookie-banner>SAY</cookie-banner>""",
    "loose": """<div>LINKS</div>((<div>SAY</div>))<h1>TITLE</h1>BODY<div>Imprint. SAY</div>""",
    "blog": """<div class="has-sidebar"><article class="category-social tag-cookies comments-open">
        <h2>TITLE</h2>BODY</article><div class="sidebar">SAY</div></div>""",
    "headed": """<header><h2>SAY</h2></header><div class="c3ad7f">
        <div class="page-header"><h1>TITLE</h1></div>BODY</div><footer>SAY</footer>""",
    "apart": """<div class="c1">LINKS</div><div class="c2"><h1>TITLE</h1></div>
        <div class="c3">SAY</div><div class="c4">BODY</div><div class="c5">SAY</div>""",
    "accessible": """<div role="main"><h2>TITLE</h2><div role="dialog">SAY</div>BODY
        <div aria-hidden="true">SAY</div><div role="search">SAY</div></div>
        <div class="c1">[[<p>SAY SAY SAY</p>]]</div>""",
    "glued": """<div id="content"><h1>TITLE</h1>BODY<div class="commentlist">[[<p>SAY</p>]]</div>
        <div class="adbox">SAY</div><div id="pagefooter">SAY</div></div>""",
}


def generate_page(layout, seed):
    """Return a random HTML page in the given layout and its expected article text."""
    rng = random.Random(seed)

    def random_sentence(*_):
        return (
            " ".join(rng.choices(["sea", "boat", "net", "café", "salt", "wind"], k=12))
            + "."
        )

    def random_links(_):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/?a>b">{random_sentence()[:20]}</a>' for _ in range(4)
            )
            + "</ul>"
        )

    blocks, body = [random_sentence()], ""
    templates = ["<p>{}</p>"] * 4
    templates += ["<h2>{}</h2>", "<ul><li>{}<li>{}</ul>", "<blockquote>{}</blockquote>"]
    for template in ["<p>{}</p>"] * 2 + rng.choices(templates, k=rng.randrange(8)):
        texts = [
            f"{random_sentence()} R&D <b> {random_sentence()}"
            for _ in range(template.count("{}"))
        ]
        fragments = (
            html.escape(text).replace("net", '<a href="/">n<i>e</i>t</a>\n ')
            for text in texts
        )
        body += template.format(*fragments).replace("\n .", ".")
        body += f'<div class="ad-slot">{random_sentence()}</div>' * (rng.random() < 0.2)
        blocks += texts
    page = re.sub(r"\(\((.*?)\)\)", lambda match: match[1] * rng.randrange(2), layout)
    page = re.sub(r"\[\[(.*?)]]", lambda match: match[1] * rng.randrange(6), page)
    page = re.sub("LINKS", random_links, re.sub("SAY", random_sentence, page))
    head = (
        "<title>x</title><style>p{}</style><script>a('</p>')</script><!-- <p>no</p> -->"
    )
    return head + page.replace("TITLE", blocks[0]).replace("BODY", body), "\n".join(
        blocks
    )


def induce_page_wrapper(pages):
    return reduce(
        generalise, (parse_html(page, number_blocks=False)[0] for page in pages)
    )


def read(page, wrapper=None):
    term, blocks = parse_html(page)
    aligned = generalise(wrapper, term) if wrapper else term
    return "\n".join(blocks[index] for index in find_article_blocks(aligned))


def make_single_host_pages(table, html_pages):
    return table(
        PAGES_SCHEMA,
        [(n, f"https://a.example/{n}", page) for n, page in enumerate(html_pages)],
    )


def run_extraction(table, html_pages, **options):
    """Extract article text from the pages of a single host, in input order."""
    pages_df = make_single_host_pages(table, html_pages)
    articles_df = extract_articles(pages_df, infer_wrappers(pages_df, **options))
    return [text for _, text in collect_rows(articles_df, "page_id", "text")]


def guide(number, has_own_blocks=False):
    """Return a page with a boilerplate notice inside its article, and the expected article text."""
    extra_blocks = (
        '<blockquote>Be brief.</blockquote><h2 id="install">Install</h2><pre>make</pre>'
    )
    page = f"""<article><h1>Guide {number}</h1><p>Step {number}</p>{extra_blocks * has_own_blocks}
        <div class="c1">Tell a friend about this page.</div></article>"""
    return (
        page,
        f"Guide {number}\nStep {number}"
        + "\nBe brief.\nInstall\nmake" * has_own_blocks,
    )


def test_mismatches_become_slots_optionals_and_repeated_groups():
    format_row = "<div class=k>{0}</div><div class=v>{0}</div>".format
    pages = [
        f"<nav>Home</nav>{format_row(1)}<footer>a</footer>",
        f"<nav>Home</nav><aside>New</aside>{format_row(2)}{format_row(3)}<footer>b</footer>",
        f"<nav>Home</nav>{format_row(4)}{format_row(5)}{format_row(6)}<footer>c</footer>",
    ]
    assert expression(induce_page_wrapper(pages)) == (
        "<body><nav>FIXED</nav> (<aside>FIXED</aside>)? "
        "((<div.k>SLOT</div>)? (<div.v>SLOT</div>)?)+ <footer>SLOT</footer></body>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_original_article_from_each_layout(layout):
    pages, articles = zip(*(generate_page(LAYOUTS[layout], seed) for seed in range(40)))
    wrapper = induce_page_wrapper(pages)
    assert [read(page, wrapper) for page in pages] == list(articles)


def test_pruned_wrapper_preserves_text_in_rare_markup(table):
    pages = [
        f"<article><p>{n} a</p><div class=k{n}>{n} b</div></article>" for n in range(30)
    ]
    wrapper = from_json(
        infer_wrappers(make_single_host_pages(table, pages), max_terms=10)
        .first()
        .wrapper
    )
    assert len(list(walk(wrapper))) <= 10
    assert read(pages[7], wrapper) == "7 a\n7 b"


def test_wrapper_size_limits_do_not_change_extracted_articles(table, monkeypatch):
    samples = [
        generate_page(
            f'<div class="t{layout_id}">{LAYOUTS["framed"]}</div>',
            100 * layout_id + seed,
        )
        for layout_id, n_pages in enumerate([30, 8, 8, 3])
        for seed in range(n_pages)
    ]
    random.Random(0).shuffle(samples)
    pages = [
        page.replace("<p>", f"<p class=k{n}>", 1) for n, (page, _) in enumerate(samples)
    ]
    baseline = run_extraction(table, pages, max_terms=10**9)
    monkeypatch.setattr(extraction, "MAX_WRAPPER_BYTES", 0)
    assert (
        run_extraction(table, pages, max_terms=5)
        == baseline
        == [article for _, article in samples]
    )


def test_removes_boilerplate_from_every_layout_of_a_large_host(table):
    samples = [guide(n) for n in range(1800)]
    layout_ids = random.Random(0).sample(range(600), counts=[3] * 600, k=1800)
    pages = [
        f"<div class=t{layout_id}>{page}</div>"
        for layout_id, (page, _) in zip(layout_ids, samples)
    ]
    assert run_extraction(table, pages + pages[:2]) == [
        article for _, article in samples + samples[:2]
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_needs_only_wrapper_parts_matching_page_paths(layout):
    pages, articles = zip(*(generate_page(LAYOUTS[layout], seed) for seed in range(40)))
    wrapper = induce_page_wrapper(pages)
    parts = split(wrapper)
    assert to_json(assemble_wrapper(parts.values())) == to_json(wrapper)
    page_wrappers = (
        assemble_wrapper(parts[path] for path in count_paths(parse_html(page)[0]))
        for page in pages
    )
    assert list(map(read, pages, page_wrappers)) == list(articles)


def test_wrapper_from_duplicate_pages_preserves_article():
    page, article = generate_page(LAYOUTS["obscure"], seed=1)
    assert read(page, induce_page_wrapper([page] * 9)) == article


@pytest.mark.parametrize("copies", [2, 200])
def test_duplicated_article_keeps_its_unique_blocks(table, copies):
    pages, articles = zip(
        *map(guide, range(50)), *[guide(50, has_own_blocks=True)] * copies
    )
    assert run_extraction(table, pages) == list(articles)


@pytest.mark.parametrize(("sharing", "total"), [(2, 3), (2, 50), (10, 50)])
def test_blocks_shared_by_few_articles_are_not_boilerplate(sharing, total):
    pages, articles = zip(*(guide(n, has_own_blocks=n < sharing) for n in range(total)))
    wrapper = induce_page_wrapper(pages)
    assert [read(page, wrapper) for page in pages] == list(articles)


@pytest.mark.parametrize(
    ("page", "article"),
    [
        ("", ""),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("1 < 2 &amp;&nbsp;&#x1F382; &unknown;", "1 < 2 & 🎂 &unknown;"),
        ("<P>one<BR>two</div></b><p hidden>no<p>three<a href='", "one\ntwo\nthree"),
        ("<p>one<script>cut off <p>two", "one"),
        ("<p>one <span class=ad>no <span>no</span> no</span> two", "one two"),
        ("<p>one <span class=ad>no<p>two <img class=ad> three", "one\ntwo three"),
        ("<span class=ad>no<article><p>one</article>", "one"),
        ("<pre><span class=comment># one</span> two</pre>", "# one two"),
        pytest.param(f"&#{'9' * 5000};", "\ufffd", id="number"),
        pytest.param("<div>" * 5000 + "deep" + "</div>" * 5000, "deep", id="deep"),
        pytest.param("<p>x" * 50_000, "\n".join("x" * 50_000), id="long"),
        pytest.param("<p>x" + "<a " * 100_000, "x", id="unclosed"),
    ],
)
def test_handles_malformed_html(page, article):
    assert read(page) == read(page, induce_page_wrapper([page])) == article


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_host_wrappers_are_merged_across_partitions(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    samples = [
        (f"https://{name.upper()}.example:8080/{seed}", *generate_page(layout, seed))
        for seed in range(20)
        for name, layout in LAYOUTS.items()
    ]
    samples += [
        samples[0],
        (None, "<p>alone", "alone"),
        ("no url", None, ""),
        (samples[0][0], None, ""),
    ]
    pages_df = table(
        PAGES_SCHEMA,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)],
    )
    pages_df = pages_df.repartition(5).withColumns(
        dict.fromkeys(["host", "text"], lit("extra"))
    )
    wrappers_df = infer_wrappers(pages_df, fan_in=2)
    page_counts = {
        host: from_json(wrapper).pages for host, wrapper in wrappers_df.collect()
    }
    assert page_counts == {f"{name}.example": 20 for name in LAYOUTS} | {
        "semantic.example": 21
    }
    actual = collect_rows(
        extract_articles(pages_df, wrappers_df), "page_id", "text", "host"
    )
    assert actual == [
        (page_id, article, "extra") for page_id, (*_, article) in enumerate(samples)
    ]


def test_empty_table(table):
    assert extract_articles(
        table(PAGES_SCHEMA), infer_wrappers(table(PAGES_SCHEMA))
    ).isEmpty()


def test_page_articles_returns_article_element_text(spark, medium_dir, generated):
    expected = []
    for page in generated("pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_rows(queries.page_articles(spark, medium_dir)) == sorted(expected)
