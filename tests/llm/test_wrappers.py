"""Tests for main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm.corpus import random_text, with_conflicting_columns
from uptake.execution import create_small_df
from uptake.llm.queries import page_texts
from uptake.llm.tree_matching import Shape, Slot, match
from uptake.llm.wrappers import extract_main_text, extract_cohort_texts

PAGES_SCHEMA = "page_id long, url string, html string"
# No tag, class or id identifies the content in these layouts, so extraction must compare pages.
NON_SEMANTIC_LAYOUTS = [
    "<div>Daily Tales</div><div><h1>{title}</h1>{body}<p>Tell your friends.</p></div><p>Since 1999",
    "<table><tr><td class=a>{rotating}<td class=b><h2>{title}</h2>{body}<td class=c>Rain</table>",
    "<div id=x><div class=k1><a href=/1>{link}</a> <a href=/2>Home</a></div>"
    "<div class=m><div class=t><h1>{title}</h1></div><div class=u>{body}</div>"
    "<div class=v>We store crumbs on your device.</div></div><div class=z>{rotating}</div></div>",
]
SEMANTIC_LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{link}</nav><main class='has-sidebar'><article>"
    "<header><h1>{title}</h1></header><div class='ad-slot'>{link}</div>{body}"
    "<form><label>Mail</label><input></form><footer>{link}</footer></article>"
    "<section id=comments><article><p>{comment}</p></article></section></main>"
    "<aside>{link}</aside>",
    "<form><div class=topMenu>{link}</div><div class=post><h1>{title}</h1>{body}</div>"
    "<ol class=comment-list><li>{comment}</ol><p hidden>{link}</p></form>",
]
FRAGMENTS = [*'<>/&![x "', *re.findall("<[^>]*>", SEMANTIC_LAYOUTS[0])]
TREES = st.recursive(
    st.just(()),
    lambda trees: st.lists(st.tuples(st.sampled_from("ab"), trees)).map(tuple),
    max_leaves=12,
)


def generate_site_pages(layout, n_pages, rng):
    rotating_texts = [random_text(rng, 12) for _ in range(3)]
    for _ in range(n_pages):
        title, paragraphs = random_text(rng, 5), [
            random_text(rng, 40) for _ in range(rng.randint(2, 5))
        ]
        page = layout.format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            rotating=rng.choice(rotating_texts),
            link=random_text(rng, 3),
            comment=random_text(rng, 300),
        )
        yield page, " ".join([title, *paragraphs])


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in rows_of(pq.read_table(f"{sample_dir}/pages.parquet")):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows_of(page_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize("n_pages", [4, 30])
@pytest.mark.parametrize("layout", NON_SEMANTIC_LAYOUTS + SEMANTIC_LAYOUTS)
def test_removes_boilerplate_and_keeps_varying_content(layout, n_pages):
    pages, texts = zip(*generate_site_pages(layout, n_pages, random.Random(1)))
    assert extract_cohort_texts(pages) == list(texts)


@pytest.mark.parametrize(
    "notice", ["<p>Tell your friends.</p>", "<div>We store crumbs.</div>"]
)
def test_removes_boilerplate_from_full_cohort_with_unique_heading_ids(notice):
    layout = NON_SEMANTIC_LAYOUTS[0].replace("<p>Tell your friends.</p>", notice)
    pages, texts = zip(*generate_site_pages(layout, 64, random.Random(5)))
    slugs = ["-".join(text.split()[:5]) for text in texts]
    pages = [
        page.replace("<h1>", f"<h1 id={slug}>") for page, slug in zip(pages, slugs)
    ]
    assert extract_cohort_texts(pages) == list(texts)


@pytest.mark.parametrize("n_pages", [4, 30])
@pytest.mark.parametrize(
    "layout",
    [
        NON_SEMANTIC_LAYOUTS[2].replace("h1", "h2"),
        NON_SEMANTIC_LAYOUTS[2].replace(
            "<h1>{title}</h1>", "<div class=lead><p>{title}</p></div>"
        ),
        "<div class=lead><p>{title}</div><div class=m><div class=u>{body}</div>"
        "<div class=z>{rotating}</div></div><div class=k><ul><li><a href=/1>{link}</a></ul></div>",
    ],
)
def test_wrapped_lead_or_headline_is_extracted_with_article(layout, n_pages):
    pages, texts = zip(*generate_site_pages(layout, n_pages, random.Random(6)))
    assert extract_cohort_texts(pages) == list(texts)


def test_preserves_order_of_wrapped_paragraphs_around_body():
    body = random_text(random.Random(7), 200)
    page = (
        "<div class=s><h2>a</h2></div><div class=t>b</div><div class=m><div class=u><p>c</div>"
        f"<div class=v><p>{body}</div><div class=w><p>d</div></div><div class=x><p>e</div>"
    )
    assert extract_cohort_texts([page]) == [f"a b c {body} d e"]


@pytest.mark.parametrize("layout", SEMANTIC_LAYOUTS)
def test_single_page_extraction_uses_semantic_markup(layout):
    [(page, text)] = generate_site_pages(layout, 1, random.Random(2))
    assert extract_cohort_texts([page]) == [text]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    (page, text), *other_pages = generate_site_pages(
        NON_SEMANTIC_LAYOUTS[0], 4, random.Random(3)
    )
    word = f" {text.split()[-2]} "
    near_duplicates = [
        (page.replace(word, f" {n} "), text.replace(word, f" {n} ")) for n in range(40)
    ]
    pages, texts = zip(*other_pages, *near_duplicates, *[(page, text)] * 20)
    assert extract_cohort_texts(pages) == list(texts)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p>a<b>b</b>c<br>d&amp;&#233;&nbsp;e&lt;p&gt;<p>f</div>g",
            "abc d&é e<p> f g",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>x",
            "x",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<article><ul><li>a<li><a href=x>b</a></ul><svg><text>c</svg>d</article>",
            "a b d",
        ),
        ("<header>Site</header><div><header><h1>a</h1></header><p>b</div>", "a b"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
        ("<![if x]><![odd[ y ]]><p>z", "z"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<h2>a</h2><p>b</p>" * 5_000, "a b " * 4_999 + "a b"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_deeply_nested_and_long_pages(page, text):
    assert extract_cohort_texts([page, f"{page} "]) == [text, text]


@pytest.mark.parametrize("depth", [0, 100, 5_000])
@pytest.mark.parametrize(
    "layout",
    [
        "{down}<nav>menu</nav><div>teaser</div><article><p>a</p><div class=ad>buy</div><p>b"
        "</article><div class=comments>first</div><footer>end</footer>",
        "<div class=comments>{down}first{up}second</div><p>a b",
        "<article><p>a</p><div><span hidden><div>{bold}</div>unseen</span>b</div></article>",
    ],
)
def test_semantic_markup_and_end_tags_apply_at_any_depth(layout, depth):
    page = layout.format(down="<div>" * depth, up="</div>" * depth, bold="<b>" * depth)
    assert extract_cohort_texts([page, f"<div>{page}"]) == ["a b", "a b"]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS))))
def test_arbitrary_markup_yields_whitespace_normalized_text(pages):
    texts = extract_cohort_texts(["".join(page) for page in pages])
    assert [" ".join(text.split()) for text in texts] == texts


@given(TREES, TREES)
def test_tree_matching_size_equals_recursive_definition(left, right):
    @cache
    def max_matches(a, b):
        if not a or not b:
            return 0
        paired = (
            1 + max_matches(a[0][1], b[0][1]) + max_matches(a[1:], b[1:])
            if a[0][0] == b[0][0]
            else 0
        )
        return max(paired, max_matches(a[1:], b), max_matches(a, b[1:]))

    def build_slot(label, children):
        return Slot(label, [build_slot(*child) for child in children])

    def build_shape(label, children):
        return Shape(label, [], [build_shape(*child) for child in children])

    assert match(build_slot("r", left), build_shape("r", right))[0] == 1 + max_matches(
        left, right
    )


def test_siblings_are_matched_at_any_offset():
    labels = [str(number) for number in range(300)]
    slot = Slot("r", [Slot(label) for label in labels])
    shape = Shape(
        "r", [], [Shape(label, [], []) for label in labels[100:] + labels[:100]]
    )
    assert match(slot, shape) == (201, {i: (i + 100, {}) for i in range(200)})


def test_handles_multiple_hosts_cohorts_and_edge_case_rows(spark):
    rng = random.Random(4)
    cases = [
        (page_id, f"HTTPS://user@Big.example.org:8080/{page_id}", page, text)
        for page_id, (page, text) in enumerate(
            generate_site_pages(NON_SEMANTIC_LAYOUTS[0], 90, rng)
        )
    ]
    cases += [(100, "http://other.example.org", "<p>Since 1999", "Since 1999")] * 2
    cases += [(101, None, "<p>a", "a"), (102, "", None, ""), (103, "::", "", "")]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    texts_df = extract_main_text(
        pages_df.withColumn("text", pages_df.url), cohort_pages=30
    )
    assert rows_of(texts_df.select("page_id", "text", "host")) == [
        (c[0], c[3], "host") for c in cases
    ]
    assert extract_main_text(create_small_df(spark, [], PAGES_SCHEMA)).collect() == []
