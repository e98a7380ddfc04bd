"""Tests for wrapper induction and article extraction on synthetic pages."""

import re
from collections import Counter
from html import unescape
from itertools import islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelcast.llm import html_extraction
from gavelcast.llm.html_extraction import extract_main_text, infer_wrappers
from gavelcast.llm.page_patterns import find_article_blocks, parse_page_pattern
from gavelcast.llm.queries import main_texts
from gavelcast.llm.wrappers import Term, generalise, match_wrapper
from gavelcast.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns

HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<h1>",
    "<td>",
    "<a href=",
    "<!--",
    "<svg>",
    "<script>",
    *'"<x&',
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def induce_wrapper(*pages: str) -> Term:
    wrapper, *patterns = (parse_page_pattern(html)[0] for html in pages)
    for pattern in patterns:
        generalise(wrapper, pattern)
    return wrapper


def extract_article_text(html: str) -> str:
    pattern, blocks = parse_page_pattern(html)
    return "\n\n".join(blocks[index] for index in find_article_blocks(pattern))


def make_class_names(count: int) -> list[str]:
    return list(map("".join, islice(product("bcdfghjklm", repeat=4), count)))


def make_site_rows(host: str, n_pages: int) -> list[tuple]:
    """Build structurally distinct pages ending in the host's boilerplate, each with its expected article text."""
    boilerplate = f"<center>{host} {generate_text(0, 20)}</center>"
    articles = (
        (n, name, generate_text(n, 30))
        for n, name in enumerate(make_class_names(n_pages), 1)
    )
    return [
        (
            n,
            f"//{host}/{n}",
            f"<div><p class={name}>{text}</p>{boilerplate}</div>",
            text,
        )
        for n, name, text in articles
    ]


def test_mismatches_become_slots_repeated_groups_and_optional_groups():
    page_a = "<div>Books</div><dl><dt>A<dd>1</dl>"
    page_b = "<div>Books</div><p>Sale</p><dl><dt>B<dd>2<dt>C<dd>3</dl>"
    expected = (
        "<page><div>#CONSTANT</>(<p>#CONSTANT</>)?<dl>(<dt>#SLOT</><dd>#SLOT</>)+</></>"
    )
    assert (
        str(induce_wrapper(page_a, page_b))
        == str(induce_wrapper(page_b, page_a))
        == expected
    )
    assert str(Term.from_json(induce_wrapper(page_a, page_b).to_json())) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "pre"]), max_size=9),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_as_regex_matches_all_input_pages(tag_sequences):
    wrapper = induce_wrapper(
        *("".join(f"<{tag}>text</{tag}>" for tag in tags) for tags in tag_sequences)
    )
    regex = re.sub("#SLOT|#CONSTANT", "", str(wrapper))
    assert "|" not in regex
    assert all(
        re.fullmatch(regex, f"<page>{''.join(f'<{tag}></>' for tag in tags)}</>")
        for tags in tag_sequences
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=2,
        max_size=3,
    )
)
def test_matching_malformed_html_preserves_all_blocks(pages):
    pattern, blocks = parse_page_pattern(pages[0])
    match_wrapper(pattern, Term.from_json(induce_wrapper(*pages[1:]).to_json()))
    assert sorted(block for term in pattern.walk() for block in term.blocks) == list(
        range(len(blocks))
    )
    assert set(find_article_blocks(pattern)) <= set(range(len(blocks)))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a &amp;lt; b<br>c\n <b>d</b>e<p title='>'>&#233;&nbsp;1 < 2",
            "a &lt; b c de\n\né 1 < 2",
        ),
        (
            "<title>T</title><script>s='</p>'</script><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        (
            "<header><h1>Site</h1></header><nav>menu</nav><p>yes</p><aside>no</aside><footer>no</footer>",
            "yes",
        ),
        (
            "<p>a <button>Like</button><span class=ad><span>buy</span> now</span>b<form><p>Sign up</form>",
            "a b",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<div class=shareBar>x</div></article><div>other</div>",
            "T\n\na",
        ),
        (
            "<main><p>a</p></main><div id=comments><article><p>a much longer comment</article></div>",
            "a",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>a<p>b<div class=sidebar>no</div></div></form>",
            "T\n\na\n\nb",
        ),
        (
            "<h1>T</h1><p>intro<ul><li>a<li>b</ul><ul class=x><li><a href=/>link</a></ul>",
            "T\n\nintro\n\na\n\nb",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>ok<a " + "<a " * 100_000, "ok"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_from_single_page(html, expected):
    assert extract_article_text(html) == expected


def test_learns_host_template_without_semantic_markup(spark, as_if_large):
    def make_blocks(n: int) -> list[str]:
        return [
            f"Title {n}",
            *(generate_text(10 * n + k, 20) for k in range(1 + n % 4)),
        ]

    def make_page(n: int) -> str:
        title, *paragraphs = make_blocks(n)
        body = "".join(
            f"<pre>{text}</pre>" if n % 3 == k else f"<p>{text}</p>"
            for k, text in enumerate(paragraphs)
        )
        return f"<div class=a>Hello {n}</div><div class=b><h2>{title}</h2>{body}<center>{boilerplate}</center></div>"

    boilerplate = generate_text(0, 40)
    long_text = generate_text(1, 100_000)
    hosts = "site.example", "Site.example:80"
    rows = [
        (n, f"https://{hosts[n % 2]}/{n}", make_page(n), "\n\n".join(make_blocks(n)))
        for n in range(1, 30)
    ]
    rows += [(40, "http://copies.example/", "<h1>Same</h1><p>page", "Same\n\npage")] * 9
    rows += [
        (41, None, f"<p>{long_text}", long_text),
        (None, "no address", "plain", "plain"),
    ]
    rows += [(42, rows[0][1], None, ""), (43, "", "", "")]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    assert Counter(extract_main_text(pages_df).collect()) == Counter(
        (*row[:2], row[3]) for row in rows
    )
    assert boilerplate in extract_article_text(make_page(1))
    assert_same_rows(infer_wrappers(pages_df.repartition(7)), infer_wrappers(pages_df))


def test_wrapper_covers_all_pages_when_one_has_thousands_of_terms(spark):
    rows, block_counts = [], {"long.example": 1100, "longer.example": 4100}
    for host, n_blocks in block_counts.items():
        names = make_class_names(n_blocks)
        html = "".join(f"<p class={name}>{name}</p>" for name in names)
        rows += [
            *make_site_rows(host, 60),
            (0, f"//{host}/index", html, "\n\n".join(names)),
        ]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    wrappers_df = infer_wrappers(pages_df)
    roots = {host: Term.from_json(wrapper) for host, wrapper in wrappers_df.collect()}
    assert {host: root.pages for host, root in roots.items()} == dict.fromkeys(
        block_counts, 61
    )
    assert all(
        len(list(roots[host].walk())) > 2 * n_blocks
        for host, n_blocks in block_counts.items()
    )
    assert Counter(extract_main_text(pages_df, wrappers_df).collect()) == Counter(
        (*row[:2], row[3]) for row in rows
    )


def test_wrappers_sent_once_per_group_produce_same_articles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(html_extraction, "CARRIED_CHARS", 1000)
    monkeypatch.setattr(html_extraction, "GROUP_PAGES", 4)
    rows = [
        *make_site_rows("a.example", 30),
        *make_site_rows("b.example", 40),
        *make_site_rows("small.example", 5),
    ]
    rows += [rows[0], (None, "//a.example/", None, ""), (99, None, "plain", "plain")]
    articles_df = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    assert Counter(articles_df.collect()) == Counter((*row[:2], row[3]) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(unescape(node).split()) for node in text_nodes))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(main_texts(spark, sample_dir).collect()) == sorted(expected)
