"""Tests for HTML parsing, tree matching and main-text extraction on synthetic sites."""

import json
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from xxhash import xxh3_64_intdigest

from cohortflow.llm.page_trees import parse
from cohortflow.llm.tree_matching import align
from cohortflow.llm.wrapper_induction import (
    InductionThresholds,
    _extract_page_text,
    extract_main_text,
    induce_wrappers,
)
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, values

# Page templates that wrap a headline and paragraphs. The last four have no semantic tags or class names.
SITE_TEMPLATES = {
    "news": """<header><h1>Daily Example</h1><nav>{menu}</nav></header><div class="cookie-bar">{other}</div>
        <main><article><header><h1>{title}</h1><p>By someone</p></header>{body}<div class="ad-slot">{other}</div>
        </article><section id="comments"><article><p>{long}</p></article></section></main><footer>{other}</footer>""",
    "portal": """<form><div class="page has-sidebar"><div class="sidebar"><p>{long}</p></div>
        <div class="post"><div class="head"><h1>{title}</h1></div><div class="text">{body}</div></div></div></form>""",
    "plain": """<div>{menu}</div>{banner}<div><h2>{title}</h2>{body}<p>Tell your friends about us.</p>
        <div><p>{offer}</p></div></div><div><p>{legal}</p></div>""",
    "grid": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<ul><li>{menu}</ul><td>{other}<tr><td>{legal}</table>""",
    "columns": """<div class="row"><div class="col-8"><h1>{title}</h1>{body}</div>
        <div class="col-4"><p>{other}</p></div></div><div class="row">{other}</div>""",
    "coded": """<div class="x1">{other}</div><div class="q"><h1>{title}</h1>{sections}</div>
        <div class="z"><div class="r"><p>{other}</p></div><div class="r"><p>{other} too</p></div></div>""",
}


def make_page(site, page_num):
    title = random_text(page_num, 4)
    paragraphs = [random_text(100 * page_num + i, 25) for i in range(2 + page_num % 4)]
    html = SITE_TEMPLATES[site].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        sections="".join(f'<div class="s"><p>{text}</p></div>' for text in paragraphs),
        menu=" | ".join(
            f'<a href="/{word}">{word}</a>'
            for word in random_text(-page_num, 6).split()
        ),
        banner=f"<div>{random_text(page_num + 50, 5)}</div>" * (page_num % 3 == 0),
        other=random_text(page_num + 60, 9),
        long=random_text(page_num + 70, 200),
        offer=random_text(page_num % 2 + 80, 8),
        legal=random_text(0, 150),
    )
    return (
        f"https://{site}.example.org/{page_num}",
        f"<title>{site}</title>{html}",
        " ".join([title, *paragraphs]),
    )


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id", "url", "html")


def find_extraction_mismatches(spark, cases):
    """Return the URLs of the (url, html, text) cases whose extracted text differs from the expected text."""
    pages_df = make_pages_df(
        spark, [(key, url, html) for key, (url, html, _) in enumerate(cases)]
    )
    text_by_id = dict(
        values(
            extract_main_text(pages_df, induce_wrappers(pages_df)), "page_id", "text"
        )
    )
    return [url for key, (url, _, text) in enumerate(cases) if text_by_id[key] != text]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a &amp;\n\t b&nbsp;&#233; &lt;i&gt;<p>un<b>brok</i>en<br>line",
            ["a & b é <i>", "unbroken line"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="endless references"
        ),
        ("1 < 2 <3 </nothing></div>stray", ["1 < 2 <3", "stray"]),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            ["one", "two", "a", "b"],
        ),
        (
            '<p>seen <span style="display: none">unseen</span> again<button>Go</button>',
            ["seen", "again"],
        ),
        ("<p>cut off<script>var a", ["cut off"]),
        ('<p>cut off<a href="', ["cut off"]),
    ],
)
def test_parse_strips_markup_and_preserves_text(html, blocks):
    assert [block.text for block in parse(html).blocks] == blocks


def extract_without_wrapper(html):
    return _extract_page_text(html, defaultdict(lambda: None))[0]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ('<div class="css-1ad3x">kept</div><div id="top_ad300">advert</div>', ["kept"]),
        (
            '<pre>x <span class="comment"># why</span></pre><span class="ad">Buy</span>',
            ["x # why"],
        ),
        (
            '<div role="alert">Closed today</div><p>open<p aria-hidden="true">icon',
            ["open"],
        ),
        (
            '<nav>menu</nav><div class="ad">Buy</div><article></article><footer>legal</footer>',
            [],
        ),
    ],
)
def test_labeled_boilerplate_is_removed_only_after_content_detection(html, blocks):
    assert extract_without_wrapper(html) == " ".join(blocks) and len(
        parse(html).blocks
    ) > len(blocks)


def test_wide_page_alignment_uses_bounded_memory():
    def make_wide_layout(seed):
        return parse(
            "".join(
                f"<div><div id={word}>x</div></div>"
                for word in random_text(seed, 2000, 10**9).split()
            )
        ).layout

    tracemalloc.start()
    match_count = sum(
        slot >= 0 for slot in align(make_wide_layout(1), make_wide_layout(2))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert match_count == 2001 and peak_bytes < 20 << 20


def test_tree_matching_size_equals_brute_force_maximum():
    def make_random_tree(rng, depth):
        return [
            rng.choice("ab"),
            *(
                make_random_tree(rng, depth - 1)
                for _ in range(rng.randrange(4) if depth else 0)
            ),
        ]

    def count_max_matches(left, right):
        pairings = (
            zip(left_children, right_children)
            for size in range(min(len(left), len(right)))
            for left_children in combinations(left[1:], size)
            for right_children in combinations(right[1:], size)
        )
        return (
            1
            + max(sum(count_max_matches(*pair) for pair in pairs) for pairs in pairings)
            if left[0] == right[0]
            else 0
        )

    for seed in range(60):
        rng = random.Random(seed)
        left, right = (["body", *make_random_tree(rng, 3)[1:]] for _ in range(2))
        matched_slots = [
            slot for slot in align(json.dumps(left), json.dumps(right)) if slot >= 0
        ]
        assert len(matched_slots) == count_max_matches(
            left, right
        ) and matched_slots == sorted(set(matched_slots))


def test_wrappers_extract_articles_from_unseen_pages(spark):
    cases = {
        (site, page_num): make_page(site, page_num)
        for site in SITE_TEMPLATES
        for page_num in range(1, 15)
    }
    pages_df = make_pages_df(
        spark,
        [(page_num, url, html) for (_, page_num), (url, html, _) in cases.items()],
    )
    wrappers_df = induce_wrappers(pages_df.where("page_id <= 8"))
    extracted_df = extract_main_text(pages_df, wrappers_df).select(
        "url", "text", "n_chars", "wrapped"
    )
    assert_same_rows(
        collect_rows(extracted_df),
        [(url, text, len(text), True) for url, _, text in cases.values()],
    )

    no_wrapper_df = extract_main_text(
        pages_df.where("url = 'https://plain.example.org/4'"), wrappers_df.limit(0)
    )
    assert values(no_wrapper_df, "text", "wrapped") == [
        (
            f"{cases['plain', 4][2]} Tell your friends about us. {random_text(80, 8)}",
            False,
        )
    ]


def test_removes_unlabeled_boilerplate_and_preserves_full_article(spark):
    templates = [
        '<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<section class="k"><h3>Your views</h3>{thread}</section></article>',
        '<div class="b"><h1>{0}</h1><p>{1}<p>{2}<p>{3}<ol><li><div>Someone</div><p>{other}</ol></div>',
        '<div class="b"><h1>{0}</h1><p>{1}<div class="z"><div>Advertisement</div><p>{other}</div><p>{2}<p>{3}</div>',
        '<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div><h3>Read next</h3><h4><a href="/">{other}</a></h4></div>',
        '<div class="w"><h1>{0}</h1><div class="l">{1}</div><div class="t"><p>{2}<p>{3}</div><div>{thread}</div></div>',
        '<div class="b"><div class="t">{0}</div><div class="p">{1}</div><div class="p">{2}</div><div class="p">{3}',
        "<div>{other}</div><h1>{0}</h1><p>{1}<div><p>{2}</div><p>{3}<div>{other}</div>",
        '<article><h1>{0}</h1><p>{1}<p>{2}<div class="more"><div><p>{3}</div></div></article>',
        '<article><p>{0} {1}<p>{2}<div class="part"><div class="t">{word}</div><p>{rest}</div></article>',
        "<article><section><p>{0} {1}<p>{2}</section><section><div>Advertisement</div><p>{3}</section></article>",
    ]
    cases = []
    for (site, template), page_num in product(enumerate(templates), range(1, 9)):
        parts = [
            random_text(page_num, 4),
            *(random_text(100 * page_num + i, 25) for i in range(3)),
        ]
        comments = (
            f"<div class=c><b>{random_text(i, 2)}</b><p>{random_text(999 * page_num + i, 30)}</div>"
            for i in range(page_num)
        )
        word, rest = parts[3].split(" ", 1)
        html = template.format(
            *parts,
            word=word,
            rest=rest,
            other=random_text(page_num + 60, 9),
            thread="".join(comments),
        )
        # The last two pages of each template each get their own single-page host.
        cases.append(
            (
                len(cases),
                f"http://site{site}-{max(page_num, 6)}.example",
                html,
                " ".join(parts),
            )
        )
    pages_df = make_pages_df(spark, [case[:3] for case in cases])
    extracted_df = extract_main_text(pages_df, induce_wrappers(pages_df))
    assert values(extracted_df, "page_id", "text") == [
        (key, text) for key, _, _, text in cases
    ]


def test_preserves_text_for_edge_case_pages_and_hosts(spark):
    url, html, text = make_page("news", 3)
    paragraphs = [random_text(seed, 10) for seed in range(20_000)]
    cases = [(key, url, html, text) for key in (1, 1, 2, 3, None)]
    cases += [(4, None, html, text), (5, "not a url", "just 🧪 text", "just 🧪 text")]
    cases += [(6, url, None, ""), (7, url, "", "")]
    cases += [
        (
            8,
            url,
            "<div><p>Another layout on the same host.</p></div>",
            "Another layout on the same host.",
        ),
        (9, "http://deep.example", "<div>" * 20_000 + "bottom", "bottom"),
        (
            10,
            "http://long.example",
            "<main>" + "".join(f"<section><p>{p}</section>" for p in paragraphs),
            " ".join(paragraphs),
        ),
    ]
    cases += [(key, *make_page("plain", key)) for key in range(30, 38)]
    cases.append(
        (
            38,
            make_page("plain", 38)[0],
            f"<div><h2>Note</h2><p>Short.</div><section>{paragraphs[0]}",
            paragraphs[0],
        )
    )
    # Sibling blocks with identical markup, where the first appears on only some pages.
    for key in range(40, 46):
        blocks = [random_text(key, 5)] * (key % 2) + [
            random_text(key, 60),
            random_text(-key, 5),
        ][: 1 + key % 3]
        cases.append(
            (
                key,
                "http://boxes.example",
                "".join(f"<div><p>{block}</div>" for block in blocks),
                random_text(key, 60),
            )
        )
    # Revisions of one article: their shared paragraphs must not be treated as boilerplate.
    for key in range(20, 24):
        lines = [*paragraphs[:5], f"Update {key}."]
        cases.append(
            (
                key,
                "http://versions.example",
                "<article><p>" + "<p>".join(lines),
                " ".join(lines),
            )
        )
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[:3] for case in cases]), "host", "template", "text"
    )
    extracted_df = extract_main_text(pages_df, induce_wrappers(pages_df)).drop(
        "wrapped"
    )
    assert_same_rows(
        collect_rows(extracted_df),
        [(key, url, text, len(text)) for key, url, _, text in cases],
    )


def test_selects_short_article_over_long_unlabeled_comment_thread(spark):
    # The articles and comments are synthetic test data.
    thread_templates = {
        "boxes": ("{}", "<div class=r><p>{}</p></div>"),
        "list": ("<ol>{}</ol>", "<li><div class=r><p>{}</p></div></li>"),
        "rows": ("<table>{}</table>", "<tr><td>{}</td></tr>"),
    }
    cases = []
    for (site, (thread_template, comment_template)), (page_num, count) in product(
        thread_templates.items(), enumerate([60, 400, 700, 9, 2, 0, 300])
    ):
        title, article = random_text(page_num, 4), random_text(page_num + 20, 80)
        comments = "".join(
            comment_template.format(random_text(1000 * (page_num + 1) + i, 40))
            for i in range(count)
        )
        html = f"<div class=q><h1>{title}</h1><p>{article}</div><div class=z>{thread_template.format(comments)}</div>"
        cases += [
            (url, html, f"{title} {article}")
            for url in (f"http://{site}.example/{count}", f"{site} {count}")
        ]
    assert find_extraction_mismatches(spark, cases) == []


def test_extracts_article_despite_misleading_markup_and_many_comments_or_constant_lines(
    spark,
):
    templates = [
        '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article></div>{boxes}',
        '<div class="content-sidebar-wrap"><div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div></div><div class=z>{bare}</div>',
        "<form><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>{boxes}</form>",
        '<article class="post topic-social-media"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>{boxes}',
        '<article><h1>{0}</h1><section id="related-work"><p>{1}</section><section id="social-impact"><p>{2}'
        ' <span class="share-price">{3}</span></section><section class="user-comments">{bare}</section></article>',
        "<article><header><div><h1>{0}</h1></div></header><p>{1}<p>{2}<p>{3}{constant}</article>",
        "<article><h1>{0}</h1><p>{1}<table><tr><td><a href=/>{2}</a><td>{3}</table></article>",
        "<div class=q><h1>{0}</h1><p>{1}<ul><li><a href=/>{2}</a></ul><p>{3}</div><div class=z>{bare}</div>",
        "<div class=w><h1>{0}</h1><div class=t><p>{1}<p>{2}<p>{3}</div><div class=z>{bare}</div></div>",
        "<div class=h><h1>{0}</h1></div><main><p>{1}<p>{2}<p>{3}<div><article><p>{2} {0}</article></div></main>",
    ]
    cases = []
    for (site, template), count, page_num in product(
        enumerate(templates), (3, 4, 9, 300), range(1, 6)
    ):
        parts = [
            random_text(100 * page_num + i, word_count)
            for i, word_count in enumerate((4, 200, 20, 3))
        ]
        comments = [random_text(1000 * page_num + i, 40) for i in range(count)]
        html = template.format(
            *parts,
            bare="".join(f"<p>{text}" for text in comments),
            boxes="".join(f"<div class=r><p>{text}</div>" for text in comments),
            constant="".join(f"<p>{random_text(i + 9000, 20)}" for i in range(count)),
        )
        cases.append(
            (f"http://site{site}-{count}.example/{page_num}", html, " ".join(parts))
        )
    assert find_extraction_mismatches(spark, cases) == []


def test_wrapper_constants_match_reference_implementation(spark):
    cases = [
        make_page(site, page_num)
        for site in SITE_TEMPLATES
        for page_num in range(1, 11)
    ]
    wrappers_df = induce_wrappers(
        make_pages_df(spark, [(0, url, html) for url, html, _ in cases])
    )
    for host, template, constants in collect_rows(
        wrappers_df.select("host", "template", "constants")
    ):
        pages = [parse(html) for url, html, _ in cases if host in url]
        layout_counts = Counter(page.layout for page in pages)
        assert layout_counts[template] == max(layout_counts.values())
        texts_by_position = defaultdict(set)
        for page_num, (_, layout, positions, blocks) in enumerate(pages):
            for slot, text, _ in blocks:
                texts_by_position[
                    align(layout, template)[positions[slot][0]], positions[slot][1]
                ].add((page_num, text))
        expected = {
            (*position, xxh3_64_intdigest(text.encode()) >> 1)
            for position, texts in texts_by_position.items()
            for text, count in Counter(text for _, text in texts).items()
            if position[0] >= 0
            and count >= max(3, 0.8 * len({page_num for page_num, _ in texts}))
        }
        assert {tuple(constant.values()) for constant in constants} == expected


def test_later_siblings_with_same_markup_are_classified_independently(spark):
    cases = []
    for page_num in range(1, 9):
        parts = [
            random_text(100 * page_num + i, 90 if i == 15 else 12) for i in range(20)
        ]
        rows = "".join(
            f"<div class=row><div class=cell><p>{part}</div></div>" for part in parts
        )
        cases.append((f"http://rows.example/{page_num}", rows, parts[15]))
        boilerplate, offer = [random_text(i, 12) for i in range(5)], random_text(
            page_num % 2 + 80, 8
        )
        sections = "".join(
            f"<div class=s><p>{part}</div>" for part in [*parts, *boilerplate, offer]
        )
        cases.append(
            (
                f"http://sections.example/{page_num}",
                f"<article>{sections}</article>",
                " ".join(parts),
            )
        )
    assert find_extraction_mismatches(spark, cases) == []


def test_removes_boilerplate_from_rare_wide_pages_without_growing_host_wrapper(spark):
    boilerplate = [random_text(i + 9000, 6) for i in range(1500)]
    cases = []
    for page_num in range(1, 81):
        parts = [
            random_text(100 * page_num + i, 12)
            for i in range(12 if page_num <= 4 else 3 + page_num % 7)
        ]
        sections = "".join(
            f"<div class=s><p>{part}</div>"
            for part in parts + boilerplate * (page_num <= 4)
        )
        cases.append(
            (
                page_num,
                f"http://wide.example/{page_num}",
                f"<article>{sections}</article>",
                " ".join(parts),
            )
        )
    cases += [cases[0], (None, *cases[1][1:]), (81, cases[0][1], None, "")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[:3] for case in cases]), "row", "slot", "wanted"
    )

    for common_share, expected_host_constants, expected_rare_rows in (
        (0.1, 0, len(boilerplate)),
        (0, len(boilerplate), 0),
    ):
        wrappers_df = induce_wrappers(
            pages_df, InductionThresholds(common_share=common_share)
        )
        assert values(
            wrappers_df.where("slot IS NULL").selectExpr("size(constants)")
        ) == [(expected_host_constants,)]
        assert wrappers_df.where("slot IS NOT NULL").count() == expected_rare_rows
        extracted_df = extract_main_text(pages_df, wrappers_df).select(
            "page_id", "text"
        )
        assert_same_rows(
            collect_rows(extracted_df), [(key, text) for key, _, _, text in cases]
        )


def test_extracted_text_is_unchanged_when_all_positions_are_rare(spark):
    cases = [
        make_page(site, page_num)
        for site in SITE_TEMPLATES
        for page_num in range(1, 11)
    ]
    pages_df = make_pages_df(spark, [(0, url, html) for url, html, _ in cases])
    wrappers_df = induce_wrappers(pages_df, InductionThresholds(common_share=2))
    assert wrappers_df.where(
        "slot IS NULL AND size(constants) + size(rotating) > 0"
    ).isEmpty()
    extracted_df = extract_main_text(pages_df, wrappers_df).select("url", "text")
    assert_same_rows(
        collect_rows(extracted_df), [(url, text) for url, _, text in cases]
    )


@pytest.mark.parametrize("depth", [99, 100, 150, 20_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    html = '<nav>menu</nav><p>kept</p><div class="comments"><p>remark</div><footer><p>legal</footer><p>also kept'
    assert extract_without_wrapper("<div>" * depth + html) == "kept also kept"


def test_deep_nesting_does_not_affect_extraction(spark):
    cases = []
    for site, page_num in product(("news", "portal", "coded"), range(1, 7)):
        url, html, text = make_page(site, page_num)
        cases.append((url, "<div>" * 3000 + html, text))
    # A synthetic thread with unclosed tags, so each comment is nested inside the previous one.
    thread = "".join(f"<div class=r><p>{random_text(i, 10)}" for i in range(20_000))
    html = (
        f"<div class=q><h1>Title</h1><p>{random_text(1, 80)}</div><div class=z>{thread}"
    )
    cases.append(("http://unclosed.example", html, f"Title {random_text(1, 80)}"))
    assert find_extraction_mismatches(spark, cases) == []


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(
        make_pages_df(spark, []), induce_wrappers(make_pages_df(spark, []))
    ).isEmpty()
