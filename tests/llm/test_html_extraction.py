import math
from statistics import fmean, pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.llm import html_extraction
from podium.llm.html_extraction import (
    gaussian_smoothing,
    main_text,
    upper_cluster,
    with_main_text,
)
from podium.llm.html_lines import parse_lines
from podium.llm.html_ratios import BARE_TAGS, LINK_TAGS, compute_page_features
from podium.sources.tables import literal_table
from tests.llm.corpora import sort_rows, with_extra_columns

# All pages and user comments in this module are synthetic.
ONE = "The river rose all night. " * 12 + "Rain."
TWO = "Nobody left the town. " * 9 + "Sun."
ARTICLE_HTML = f"<p>{ONE}</p><h2>Later</h2><p>Short.</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Flood {ONE} Later Short. {TWO} End."
MENU_HTML = "<ul>" + "<li><a href='/'>Section name</a></li>" * 6 + "</ul>"
ADVERT_TEXT = "Buy our boots, they are the driest in the land. " * 2
USER_COMMENT_HTML = f"<div class='c'><b><a href='/u'>reader</a></b><p>{'I was there too. ' * 9}</p></div>"

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>a="</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU_HTML}</nav><div class="ad">{ADVERT_TEXT * 9}</div>
        <main><article><header><h1>Flood</h1><span>Share</span></header>{ARTICLE_HTML}
        <aside>{ADVERT_TEXT}</aside><footer>Tags</footer></article>
        <section id="comments"><article>{USER_COMMENT_HTML * 9}</article></section></main>
        <form>{ADVERT_TEXT}</form><footer>&copy; Site</footer>""",
    "named": f"""<body class="comments-open"><div class="page sidebar-left"><div id="topMenu">{MENU_HTML}
        </div><div class="cookie-notice">{ADVERT_TEXT}</div><h1>Flood</h1><div class="story">{ARTICLE_HTML}
        <div class="share">Share this</div><p hidden>Secret</p></div>
        <div class="userComments">{USER_COMMENT_HTML * 9}</div></div>""",
    "unnamed": f"""<div class="a">{MENU_HTML}</div><div class="b">{ADVERT_TEXT}</div><div class="w">
        <div class="x"><h1>Flood</h1>{ARTICLE_HTML}{MENU_HTML}</div><div class="y"><h3>Views</h3>{USER_COMMENT_HTML * 9}
        </div><div class="z"><p>{ADVERT_TEXT}</p>{MENU_HTML}</div></div><div>All rights reserved.</div>""",
    "divisions": f"""<div>{MENU_HTML}</div><div><div>Flood</div>{ARTICLE_HTML.replace("p>", "div>")}</div>
        <div><p>About us</p>{MENU_HTML}</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><b>Flood</b><br>{ONE}<br><br>Later<br>Short.<br>{TWO}
        <br>End.<tr><td>All rights reserved.</table>""",
    "wrapped": f"""<main><div class="layout sidebar-right"><article><h1>Flood</h1>{ARTICLE_HTML}</article>
        <aside><article>{ADVERT_TEXT * 20}</article></aside></div></main><div>{ADVERT_TEXT * 50}</div>""",
    "titled": f"""<title>Flood</title><div>{MENU_HTML}</div><div><h2>Flood</h2>{ARTICLE_HTML}</div>
        <div>{f"<p>{ADVERT_TEXT * 3}</p>" * 8}</div>""",
    "boxes": f"""<div class="box">{MENU_HTML}<p>{ADVERT_TEXT}</p></div><div class="box"><div>Log in</div>
        <h1>Flood</h1>{ARTICLE_HTML}<div>Print</div></div><div class="box"><p>Imprint</p></div>""",
    "split": f"""<form><h1>Flood</h1><div class="t"><p>{ONE}</p><h2>Later</h2></div><div>{ADVERT_TEXT}
        </div><div class="t"><p>Short.</p><p>{TWO}</p><p>End.</p></div>{MENU_HTML}</form>""",
    "thread inside": f"<div><h1>Flood</h1>{ARTICLE_HTML}<h3>12 Comments</h3>{USER_COMMENT_HTML * 12}</div>",
    "thread beside": f"""<div><h2>Flood</h2>{ARTICLE_HTML}</div><div><h3>Leave a reply</h3>
        <ol>{f"<li><b>reader</b><p>{ADVERT_TEXT * 9}</p>" * 3}</ol></div>""",
    "inner articles": f"""<article><h1>Flood</h1>{ARTICLE_HTML}
        {f"<article>{USER_COMMENT_HTML}</article>" * 9}</article>""",
    "labelled": f"""<article><h1>Flood</h1>{ARTICLE_HTML}<div aria-label="Comments">{USER_COMMENT_HTML}</div>
        <div itemprop="comment">{USER_COMMENT_HTML}</div></article>""",
    "captioned advert": f"""<article><p>Advertisement</p><h1>Flood</h1>
        <div><span>Sponsored</span><p>{ADVERT_TEXT}</p></div>{ARTICLE_HTML}</article>""",
    "open anchor": f"{MENU_HTML}<div><a name=top><h1>Flood</h1>{ARTICLE_HTML}</div>",
    "lead and body": f"""<main><h1>Flood</h1><div class="a"><p>{ONE}</p></div><div class="b">
        <h2>Later</h2><p>Short.</p><p>{TWO}</p><p>End.</p></div><div>{MENU_HTML}</div></main>""",
    "doubled article": f"<article><h1>Flood</h1><article>{ARTICLE_HTML}</article></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p><b>a&amp;b<br><p>c<i>d</i> \n<a href=x>e</a> &#233;&lt;",
            "a&b cd e é<",
        ),
        (f"<div class=ad>{ADVERT_TEXT}</div><article><h1>A</h1><p>B</article>", "A B"),
        (
            f"{MENU_HTML}<p>Hi</p>{MENU_HTML}<p>{ONE}</p><p>{TWO}</p>{MENU_HTML}<p>Imprint</p>",
            f"{ONE} {TWO}",
        ),
        ("just text", "just text"),
        (f"<nav>{MENU_HTML}</nav><footer>{ADVERT_TEXT}</footer>", ""),
        ("<![odd[x]]><p>a&#" + "9" * 5000 + ";", "a�"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            f"<article><p>{ONE}<p><a href=x>See why.</a><p><a href=y>More",
            f"{ONE} See why.",
        ),
        (
            f"<article><h2>Comments</h2><p>{ONE}<ul><li>a<li>b</ul></article>",
            f"Comments {ONE} a b",
        ),
    ],
    ids=[
        "markup",
        "short",
        "flat",
        "bare",
        "no article",
        "broken",
        "nested",
        "links",
        "chapter",
    ],
)
def test_extraction_edge_cases(html, text):
    assert main_text(html) == text


SENTENCE = "The council met on Monday."
MARKUP_HEAVY_ADVERT = (
    "<div>" + "<span><img src=x><b>Deal</b> <i>now</i></span><br>" * 6 + "</div>"
)


@pytest.mark.parametrize(
    "inner, text",
    [
        (
            f'<section id="social-policy"><h2>Aid</h2><p>{SENTENCE}</section>',
            f"Aid {SENTENCE}",
        ),
        (f'<section id="search"><p>{SENTENCE}</section>', SENTENCE),
        (
            f'<div class="binary-search"><p>{SENTENCE} {SENTENCE}</div>',
            f"{SENTENCE} {SENTENCE}",
        ),
        (
            '<p>See the <a class="related-link" href=x>map</a> for more.',
            "See the map for more.",
        ),
        (
            f"<article><h2>Noon</h2><p>{SENTENCE}</article>" * 2,
            f"Noon {SENTENCE} Noon {SENTENCE}",
        ),
        ("<ul><li>Sand<li><a href=x>Bags</a><li>Rope</ul>", "Sand Bags Rope"),
        ("<ul><li><a href=x>The report</a></ul>", "The report"),
        ("<table><tr><td>1<td>2<tr><td>3</table>", "1 2 3"),
        ("<div><pre>" + "<span>x</span> " * 20 + "</pre></div>", " ".join("x" * 20)),
        (MARKUP_HEAVY_ADVERT, ""),
        (f'<div class="kommentare">{USER_COMMENT_HTML * 5}</div>', ""),
        (
            f'<div class="ad-slot"><p>{ADVERT_TEXT}</div><p class="notice">{SENTENCE}',
            "",
        ),
    ],
)
@pytest.mark.parametrize(
    "tag", ['article class="tone-comment"', 'div class="post comments-open"']
)
def test_classifies_article_content_by_tag_ratio_not_single_keywords(tag, inner, text):
    page = f"<div>{MENU_HTML}</div><{tag}><h1>Flood</h1>{ARTICLE_HTML}{inner}</{tag.split()[0]}><div>Imprint"
    assert main_text(page) == f"{ARTICLE_TEXT} {text}".strip()
    assert main_text(page.replace("h1>", "h2>")) == f"{ARTICLE_TEXT} {text}".strip()


@pytest.mark.parametrize("count", range(1, 7))
def test_classifies_text_under_ad_label_by_density_regardless_of_line_count(count):
    for paragraph, expected_paragraphs in ((ONE, [ONE] * count), (SENTENCE, [])):
        ad_html = f"<div><p>Advertisement</p>{f'<p>{paragraph}</p>' * count}</div>"
        assert main_text(f"<article><h1>Flood</h1>{ARTICLE_HTML}{ad_html}") == " ".join(
            [ARTICLE_TEXT, *expected_paragraphs]
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_fails_when_cluster_labels_are_inverted(monkeypatch, layout):
    monkeypatch.setattr(
        html_extraction, "upper_cluster", lambda values: ~upper_cluster(values)
    )
    assert main_text(LAYOUTS[layout]) != ARTICLE_TEXT


def test_user_comments_are_misclassified_without_smoothing():
    assert "I was there too" in main_text(LAYOUTS["inner articles"], sigma=0)


def test_computes_text_to_tag_ratio_per_line():
    html = "<div><p>Four <b>w</b>ords in it</p><p><a href=x>More</a></p></div><div>Alone</div>"
    features = compute_page_features(*parse_lines(html))
    assert features.tags.tolist() == [3, 2 + LINK_TAGS, 1 + BARE_TAGS]
    assert features.ratios.tolist() == [16 / 3, 0, 5 / (1 + BARE_TAGS)]
    assert features.regions.tolist() == [0, 0, 1]


@pytest.mark.parametrize("seed", range(20))
def test_smoothing_and_clustering_match_brute_force_reference(seed):
    rng = np.random.default_rng(seed)
    ratios = rng.exponential(9, 40)
    tags = rng.integers(1, 9, 40)
    regions, expected = rng.integers(0, 4, 40), []
    for line in range(40):
        region_lines = [other for other in range(40) if regions[other] == regions[line]]
        distances = {
            other: abs(region_lines.index(other) - region_lines.index(line))
            for other in region_lines
        }
        weights = {
            n: tags[n] * math.exp(-(distance**2) / 8)
            for n, distance in distances.items()
            if distance <= 6
        }
        expected.append(fmean([ratios[n] for n in weights], weights.values()))
    assert gaussian_smoothing(ratios, tags, regions, 2.0) == pytest.approx(expected)

    sorted_ratios = sorted(ratios)
    splits = [(sorted_ratios[:index], sorted_ratios[index:]) for index in range(1, 40)]
    _, upper = min(
        splits,
        key=lambda split: sum(len(cluster) * pvariance(cluster) for cluster in split),
    )
    assert upper_cluster(ratios).tolist() == [
        r in upper or r >= fmean(upper) / 2 for r in ratios
    ]


TAGS = "div p a h1 li td section article nav main body script".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "x",
    ONE,
    "<",
    "&",
    "<!",
] * 3


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_with_main_text_handles_null_empty_duplicate_and_large_inputs(spark):
    large_html = f"<p>{ONE}</p>" * 5000
    rows = [(1, None, ""), (None, "", ""), (2, "<p>a", "a"), (2, "<p>a", "a")]
    rows.append((3, large_html, " ".join([ONE] * 5000)))
    pages_df = literal_table(
        spark, [row[:2] for row in rows], "page_id long, html string"
    )
    assert sort_rows(
        with_main_text(with_extra_columns(pages_df, "text")).collect()
    ) == sort_rows(rows)
    assert with_main_text(pages_df.limit(0)).isEmpty()
