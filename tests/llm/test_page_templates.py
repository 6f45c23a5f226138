"""Tests for main text extraction. All sites and pages in this file are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadgate.llm import frames
from loadgate.llm.html_outline import parse_outline
from loadgate.llm.page_templates import extract_main_text, main_text_query
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support.frames import read_table_rows, collect_sorted_tuples


def run_extraction(spark, rows, **options):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    return collect_sorted_tuples(
        extract_main_text(with_conflicting_columns(pages_df), **options), "page_id text"
    )


def make_non_semantic_pages(n_pages):
    """Yield (HTML, article text) pairs with no semantic markup to identify the article."""
    generator = TextGenerator()
    boilerplate = generator.line(400)
    for index in range(n_pages):
        title, body = generator.line(4), [generator.line(40) for _ in range(index % 5)]
        paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in body)
        comments = (
            f"<div><b>{generator.line(2)}</b><p>{generator.line(30)}</p></div>"
            * (index % 4)
        )
        yield (
            f"<body><div><a href=/>Home</a> <a href=/a>{generator.line(2)}</a></div>"
            f"<div><p>{boilerplate}</p></div><div>{generator.line(15)}</div>"
            f"<div><h1>{title}</h1><h4>Read this</h4>{paragraphs}<p>Follow us!</p></div>"
            f"<div>{comments}</div><div>All rights reserved.</div></body>",
            " ".join([title, *body]),
        )


@pytest.mark.parametrize("broadcast_values", [10**6, -1])
def test_template_finds_articles_missed_by_single_page_extraction(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "_BROADCAST_VALUES", broadcast_values)
    site = list(make_non_semantic_pages(300))
    rows = [
        (i, f"https://News.example:80/{i}", page) for i, (page, _) in enumerate(site)
    ]
    standalone_row = (300, "https://other.example/", site[1][0])
    *actual, (_, text_without_template) = run_extraction(spark, [*rows, standalone_row])
    assert actual == [(i, article) for i, (_, article) in enumerate(site)]
    assert text_without_template != site[1][1]


def make_pages_from_template(n_pages, template, seed):
    """Yield (HTML, article text) pairs from `template`, with boilerplate longer than any article."""
    generator = TextGenerator(seed)
    boilerplate = f"<p>{generator.line(300)}</p>"
    for _ in range(n_pages):
        title = generator.line(4)
        body = generator.line(60)
        article = f"<h1>{title}</h1><p>{body}</p>"
        yield template.format(
            article=article, about=boilerplate, teaser=generator.line()
        ), f"{title} {body}"


def assert_articles_found(spark, *sites):
    pages = [(host, *page) for host, site in enumerate(sites) for page in site]
    rows = [
        (i, f"https://{host}.example/{i}", page)
        for i, (host, page, _) in enumerate(pages)
    ]
    assert run_extraction(spark, rows) == [
        (i, article) for i, (*_, article) in enumerate(pages)
    ]


def test_learns_separate_template_per_host_layout(spark):
    def build_div_layout(*parts):
        return "<body>" + "".join(
            f"<div>{part}</div>" for part in (*parts, "All rights reserved.")
        )

    class_layout = "<body><div class=left>{about}</div><div class=right>{article}</div>"
    article_first = build_div_layout("{teaser}", "{article}", "{teaser}", "{about}", "")
    article_last = build_div_layout("{teaser}", "{about}", "{teaser}", "{article}", "")
    generator = TextGenerator(6)
    shared_header_pages = []
    boilerplate = f"<div>{generator.line(300)}</div>"
    for page_type in ["stub"] * 20 + ["story"] * 8 + ["post"] * 6:
        title, body = generator.line(4), (
            [] if page_type == "stub" else [generator.line(60)]
        )
        body_html = "".join(
            f"<div class={page_type}>{paragraph}</div>" for paragraph in body
        )
        shared_header_pages.append(
            (
                f"<div id=top><h1>{title}</div>{boilerplate}{body_html}",
                " ".join([title, *body]),
            )
        )
    assert_articles_found(
        spark,
        [
            *make_non_semantic_pages(300),
            *make_pages_from_template(3, class_layout, 1),
            *make_pages_from_template(8, article_first, 2),
        ],
        [
            *make_pages_from_template(30, article_last, 3),
            *make_pages_from_template(20, article_first, 4),
            *make_pages_from_template(20, article_last, 5),
        ],
        shared_header_pages,
    )


def test_drops_boilerplate_present_on_few_pages_of_a_layout(spark):
    site = list(make_non_semantic_pages(200))
    site[:4] = [
        (page.replace("<h4>", "<h5>Updated</h5><h4>"), text) for page, text in site[:4]
    ]
    assert_articles_found(spark, site)


def test_optional_elements_and_near_duplicates_do_not_split_layout(spark):
    generator = TextGenerator(1)
    site = list(make_non_semantic_pages(100))
    site[1] = site[1][0].replace("</body>", "<div class=poll>Vote</div>"), site[1][1]
    site[2] = site[2][0].replace("<div>All rights reserved.</div>", ""), site[2][1]
    for start, extra_html in ((10, "<div>{}</div>"), (20, "<article>{}</article>")):
        for i in range(start, start + 4):
            site[i] = (
                site[i][0].replace("</body>", extra_html.format(generator.line(3))),
                site[i][1],
            )
    page, text = site.pop(3)
    page = page.replace("<p>Follow", "<h2>The end</h2><p>Follow")
    site += [
        (page.replace("Home", generator.line(3)), f"{text} The end") for _ in range(4)
    ]
    assert_articles_found(spark, site, list(make_non_semantic_pages(12)))


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    generator = TextGenerator()
    articles = [["One story", "told at many addresses."]] * 8
    hosts = ["copies"] * 8 + ["common"] * 20 + ["unordered"] * 12
    articles += [
        [generator.line(), *["A line in most articles."][: i % 3]] for i in range(20)
    ]
    articles += [
        [generator.line(), *generator.random.sample("abcd", 4)] for _ in range(12)
    ]
    rows = [
        (
            i,
            f"http://{host}.test/{i}",
            f"<div class=ad>{i}</div><article><p>{'<p>'.join(blocks)}",
        )
        for i, (host, blocks) in enumerate(zip(hosts, articles))
    ]
    assert run_extraction(spark, rows) == [
        (i, " ".join(blocks)) for i, blocks in enumerate(articles)
    ]


def test_single_page_extraction_handles_edge_cases_and_long_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain &amp; simple": "plain & simple",
        "<p>a &lt;b&gt; &#x1F9EC; 1 < 2\n\t x<br>y<b>z</b><p>next": "a <b> 🧬 1 < 2 x yz next",
        '<script>"</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}': "yes",
        "<header>no</header><main><p>yes</main><aside>no no no</aside><footer>no</footer>": "yes",
        "<article><header><h1>Title</h1>by me</header><p>text<form>no</form>": "Title text",
        "<article>text<section id=comments><article>no no no</article></section>": "text",
        "<form id=page><nav>no</nav><main><p>yes</main></form>": "yes",
        "<div class='has-sidebar'><p>a <span class=ad>no <span>no</span> no</span>b</div>": "a b",
        "<div><section>one long part</section><section>two</section></div>": "one long part two",
        "<div><div>first one</div><div>second</div></div><p hidden>no no no no": "first one second",
        "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a b c d",
        "<table><tr><td>no<td><p>the fullest layout cell</table>": "the fullest layout cell",
        "<h1><a href=/>Site</a></h1><h1>Title</h1><div><p>body of it</div>": "Title body of it",
        "<article><p>text <a href=/>link</a><ul><li><a href=/a>More</a></ul>": "text link",
        "<article>" + "<p><b>word " * 50_000: " ".join(["word"] * 50_000),
        "<div>" * 20_000 + "deep": "deep",
    }
    urls = [None, "", "not a url"]
    rows = [(i, urls[i % 3], page) for i, page in enumerate(cases)]
    actual = run_extraction(spark, [(None, None, "x"), (None, None, "x"), *rows])
    assert actual == [(None, "x"), (None, "x"), *enumerate(cases.values())]


@given(
    st.lists(
        st.sampled_from([*"<>='\"& apx", *"</ <!-- div nav h1 article main".split()])
    )
)
def test_malformed_html_produces_valid_outline(fragments):
    containers, blocks = parse_outline("".join(fragments))
    assert {block.container for block in blocks} <= {
        container.token for container in containers
    }


def test_handles_empty_input(spark):
    assert run_extraction(spark, []) == []


def test_extracts_articles_from_stored_pages(spark, data_root):
    def build_expected_row(row):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return row["page_id"], row["url"], text, len(text)

    for data_dir in (str(data_root / "sf0.01"), str(data_root / "sf0.1")):
        rows = read_table_rows(data_dir, "pages")
        assert collect_sorted_tuples(main_text_query(spark, data_dir)) == sorted(
            map(build_expected_row, rows)
        )
