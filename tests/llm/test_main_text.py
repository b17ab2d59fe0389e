import html
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.html_blocks import BlockRole, extract_text_blocks
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.queries import page_texts
from shelfcast.llm.suffix_array import count_sharing_streams, build_suffix_array
from tests.llm.support import apply_random_edits, random_text, read_stored_rows
from tests.support import data_dir, create_df, sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extract_texts(spark, pages, **options):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, markup) for page_id, (url, markup) in enumerate(pages)],
    )
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_extracts_articles_and_detects_repeated_menus_in_stored_pages(spark, scale):
    expected, menu_counts = [], Counter()
    for page_id, url, markup in read_stored_rows(
        scale, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
        menu_counts[
            url.split("/")[2], re.search("<nav>.*</nav>", markup, re.DOTALL)[0]
        ] += 1
    actual = collect_sorted_rows(page_texts(spark, data_dir(scale)))
    assert [row[:4] for row in actual] == sorted(expected)
    repeated_items = sum(
        count * menu.count("<li>")
        for (_, menu), count in menu_counts.items()
        if count > 1
    )
    assert sum(repeated_blocks for *_, repeated_blocks in actual) >= repeated_items > 0


@pytest.mark.parametrize("part_bytes", [1 << 22, 60_000])
def test_removes_template_by_repetition_and_keeps_duplicate_articles(
    spark, many_partitions, part_bytes
):
    rng, pages, articles = random.Random(10), [], []
    quote = random_text(rng, 60)
    for host, num_pages in (("a.example", 200), ("b.example", 12)):
        header = random_text(rng, 12)
        footer = random_text(rng, 90)
        ads = [random_text(rng, 9) for _ in range(3)]
        for i in range(num_pages):
            article = [random_text(rng, rng.randint(15, 80)) for _ in range(3)] + [
                quote
            ] * (i % 3 == 0)
            articles.append(articles[-1] if i % 10 == 1 else article)
            markup = (
                f"<div>Home</div><div>{header}</div><center>{ads[i % 3]}</center>"
                f"<div><p>{'<p>'.join(articles[-1])}</div><div>Page {i} {footer}</div>"
            )
            pages.append((f"https://{host}/{i}", markup))
    assert extract_texts(spark, pages, part_bytes=part_bytes) == [
        "\n\n".join(article) for article in articles
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"part_pages": 10_000},
        {},
        {"part_pages": 20},
        {"part_bytes": 30_000},
        {"part_pages": 5, "fan_out": 5},
    ],
)
def test_removes_ads_shared_by_two_pages_regardless_of_partitioning(
    spark, many_partitions, options
):
    # Synthetic pages and ads.
    rng = random.Random(13)
    ads = [random_text(rng, 12) for _ in range(250)]
    articles = [random_text(rng, 60) for _ in range(500)]
    pages = [
        (
            f"https://a.example/{i}",
            f"<center>{ads[i // 2]}</center><div><p>{article}</div>",
        )
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages, **options) == articles


def test_partitioned_hosts_match_unpartitioned_results(spark, many_partitions):
    # Synthetic pages: duplicates with identical and different markup, empty and very short pages, and cross-host ads.
    rng, pages = random.Random(14), []
    ads = [random_text(rng, 10) for _ in range(25)]
    sign_off = random_text(rng, 12)
    for host, num_pages in (
        ("a.example", 45),
        ("b.example", 6),
        ("c.example", 2),
        ("", 4),
    ):
        pages += [(f"//{host}/", markup) for markup in (None, "<p>Hello", "<p>Hello")]
        for i in range(num_pages):
            ad = f"<center>{rng.choice(ads)}</center>" * (i % 4 > 0)
            markup = f"<div>Home</div>{ad}<div><p>{random_text(rng, 40)}<p>{sign_off}</div><pre>{random_text(rng, 9)}</pre>"
            copies = (
                [markup, markup, f"<section>{markup}</section>"]
                if i % 5 == 0
                else [markup]
            )
            pages += [(f"//{host}/{i}", copy) for copy in copies]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    expected = collect_sorted_rows(extract_main_text(pages_df))
    assert sum(repeated_blocks for *_, repeated_blocks in expected) > 60
    for part_pages in (1, 7):
        assert (
            collect_sorted_rows(extract_main_text(pages_df, part_pages=part_pages))
            == expected
        )
    assert (
        collect_sorted_rows(extract_main_text(pages_df, part_pages=1, fan_out=2))
        == expected
    )


def test_keeps_article_when_all_pages_of_a_host_are_near_duplicates(spark):
    rng = random.Random(11)
    first = random_text(rng, 80)
    second = random_text(rng, 80)
    versions = [apply_random_edits(rng, first, 1) for _ in range(20)]
    pages = [
        (
            "//m.example/x",
            f"<div>Our site</div><article><h1>Title</h1><p>{text}<p>{second}",
        )
        for text in versions
    ]
    assert extract_texts(spark, pages) == [
        f"Title\n\n{text}\n\n{second}" for text in versions
    ]


def test_removes_boilerplate_from_a_single_page_using_markup(spark):
    # Synthetic page.
    markup = """<!DOCTYPE html><head><title>Tab</title><style>p {}</style><script>x = "</p><p>no";</script>
        <body class="menu-open"><header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <div class="wrap has-sidebar"><ul><li><a href="/a?b>c">News</a><li><a href=/b/>Sport</a></ul>
        <article><header><h1>Fish &amp; chips</h1><p>By someone</p></header>
          <p>One <b>bo</b>ld&nbsp;\n line<br>goes on<br><br>1 < 2 &lt;b&gt;<!-- <p>no -->
          <div class="inline-ad">Buy</div><p hidden>Secret<p>Last <span class="share">Share</span></p>
          <form><label>Mail</label></form><section id="comments"><article><p>First!</article></section>
        </article><aside>More</aside><div>Unmarked extra</div></div><footer>&copy; Site</footer>"""
    (text,) = extract_texts(spark, [("http://c.example", markup)])
    assert text.split("\n\n") == [
        "Fish & chips",
        "One bold line goes on",
        "1 < 2 <b>",
        "Last",
    ]


def test_locates_article_by_title_when_article_element_is_missing(spark):
    first, second, comment = (random_text(random.Random(seed), 40) for seed in range(3))
    comments = f'<div class="x"><div><p>{comment}</p></div></div>'
    layouts = [
        f"<body><div><h1>Title</h1><p>{first}<p>{second}</div>{comments}</body>",
        f'<main><div><div class="post-header"><h1>Title</h1>Today</div><p>{first}<p>{second}</div>{comments}',
        f'<article class="comments-open"><h1 id="share-prices">Title</h1><p>{first}<p>{second}</article>{comments}',
    ]
    assert (
        extract_texts(spark, [(None, markup) for markup in layouts])
        == [f"Title\n\n{first}\n\n{second}"] * 3
    )


# Synthetic layouts whose wrappers or sections look like boilerplate.
LAYOUTS = [
    "<article>{title}{first}{rest}</article>",
    "<form><nav>Home</nav><article>{title}{first}{rest}<form><label>Mail</label></form></article></form>",
    "<form><div>{first}{rest}</div></form>",
    '<div class="content-sidebar-wrap"><article>{first}{rest}</article><aside>{other}</aside></div>',
    '<div class="page sticky-header"><header>Site</header><article>{title}{first}{rest}</article></div>',
    '<main><div class="sticky-header"><article>{title}{first}{rest}</article></div></main>',
    '<div class="ad-free sidebar"><article>{title}{first}{rest}</article></div>',
    "<header>Site<article>{title}{first}{rest}</article>",
    '<article>{title}{first}<section id="side-effects">{rest}</section></article>',
    '<article>{title}{first}<div id="side-effects"><div id="rare-side-effects">{rest}</div></div></article>',
    '<article>{title}{first}<div class="inline-ad">{other}{other}</div>{rest}</article>',
    '<div>{first}{rest}</div><div class="related-posts"><article><p>Read about other things</article></div>',
]


def test_keeps_articles_with_boilerplate_like_markup_and_removes_comments(spark):
    rng, pages, articles = random.Random(22), [], []
    for i, layout in enumerate(LAYOUTS):
        for url in [f"//site{i}.example/"] * 30 + [f"//alone{i}.example/", None]:
            title, first, second, third, other, comment = random_text(rng, 5), *(
                random_text(rng, 40) for _ in range(5)
            )
            markup = layout.format(
                title=f"<h1>{title}</h1>",
                first=f"<p>{first}",
                rest=f"<p>{second}<p>{third}",
                other=f"<p>{other}",
            )
            pages.append(
                (
                    url,
                    f'{markup}<ol class="comment-list"><li><article><p>{comment * 9}</article></ol>',
                )
            )
            articles.append(
                "\n\n".join([title] * ("{title}" in layout) + [first, second, third])
            )
    assert extract_texts(spark, pages) == articles


def test_host_statistics_confirm_or_override_boilerplate_hints(spark):
    # Synthetic pages without an <article> element.
    rng, pages, articles = random.Random(23), [], []
    signup_box = (
        f'<div class="signup-box"><h3>Letters</h3><p>{random_text(rng, 40)}</div>'
    )
    for i in range(12):
        first = random_text(rng, 120)
        second = random_text(rng, 60)
        markup = f'<div><p>{first}</div><div id="share-prices"><p>{second}</div>{signup_box * (i % 4 == 0)}'
        pages.append(("//a.example/", markup))
        articles.append(f"{first}\n\n{second}")
    assert extract_texts(spark, [*pages, ("//alone.example/", markup)]) == [
        *articles,
        first,
    ]


def test_removes_unmarked_inline_ads_on_small_and_large_hosts(spark):
    # Synthetic pages and ads.
    rng, pages, articles = random.Random(24), [], []
    for num_with_ad, num_pages in ((5, 5), (19, 19), (20, 20), (80, 100), (300, 500)):
        for style, ad_template in enumerate(
            ("<p>{}<p>", "<br>{}<p>", "<p>{} ", "<div>{}</div><p>")
        ):
            ad = " ".join(f"buy{word}" for word in random_text(rng, 12).split())
            for i in range(num_pages):
                first = random_text(rng, 30)
                second = random_text(rng, 30)
                separator = ad_template.format(ad) if i < num_with_ad else "<p>"
                pages.append(
                    (
                        f"//h{num_pages}-{style}.example/",
                        f"<article><p>{first}{separator}{second}</article>",
                    )
                )
                articles.append(f"{first}\n\n{second}")
    assert extract_texts(spark, pages) == articles


def reference_main_texts(markups: list[str]) -> list[str]:
    """Extract the main text of one host's pages by brute force, using an index of all their token 8-grams."""
    pages = {markup: extract_text_blocks(markup) for markup in markups}
    ngram_pages = defaultdict(set)
    streams = {}
    for markup, blocks in pages.items():
        streams[markup] = [
            token
            for block in blocks
            for token in [block.slot] * 2 + block.text.split() + [block.slot] * 2
        ]
        for i in range(len(streams[markup]) - 7):
            ngram_pages[tuple(streams[markup][i : i + 8])].add(markup)
    doc_freqs = {}
    repeat_flags = defaultdict(list)
    slot_scores = Counter()
    slot_pages = defaultdict(set)
    for markup, tokens in streams.items():
        ngram_freqs = [
            len(ngram_pages[tuple(tokens[i : i + 8])]) for i in range(len(tokens))
        ]
        word_freqs = (
            max(1, *ngram_freqs[max(i - 7, 0) : i + 1])
            for i, token in enumerate(tokens)
            if isinstance(token, str)
        )
        doc_freqs[markup] = [
            [next(word_freqs) for _ in block.text.split()] for block in pages[markup]
        ]
        for block, counts in zip(pages[markup], doc_freqs[markup], strict=True):
            repeat_flags[block.slot].append(is_covered(counts, 2))
            slot_scores[block.slot] += sum(
                Fraction(block.role > 0, count) for count in counts
            )
            slot_pages[block.slot].add(markup)
    freq_threshold = len(pages) / 2 + len(pages) ** 0.5
    article_slot = max(sorted(slot_scores), key=slot_scores.get)

    def extract_page_text(markup: str) -> str:
        block_counts = list(zip(pages[markup], doc_freqs[markup], strict=True))
        has_unique_text = any(
            block.slot == article_slot and not is_covered(counts, 2)
            for block, counts in block_counts
        )
        remaining = []
        for block, counts in block_counts:
            in_template = 2 * len(slot_pages[block.slot]) >= len(pages)
            is_repetitive = np.mean(repeat_flags[block.slot]) >= 0.7
            is_suspect = block.hinted and not (
                in_template and not is_repetitive and len(slot_pages[block.slot]) > 1
            )
            is_rotating = (
                is_covered(counts, 2)
                and (in_template or is_suspect)
                and (is_repetitive or has_unique_text)
            )
            if (
                block.role
                and not is_suspect
                and (block.slot == article_slot or block.role >= BlockRole.MAIN)
            ):
                runs = groupby(
                    zip(block.text.split(), counts, strict=True),
                    lambda pair: pair[1] >= freq_threshold,
                )
                runs = [
                    (is_frequent, [word for word, _ in run])
                    for is_frequent, run in runs
                ]
                kept_words = [
                    word
                    for is_frequent, run in runs
                    if not is_frequent or len(run) < 4
                    for word in run
                ]
                drop_block = (
                    is_covered(counts, freq_threshold)
                    and sum(count < freq_threshold for count in counts) < 8
                )
                remaining.append((block, [] if drop_block else kept_words))
            elif (
                block.role > is_suspect
                and not is_rotating
                and not is_covered(counts, freq_threshold)
            ):
                remaining.append((block, None))
        word_counts = [
            (len(words), len(block.text.split()))
            for block, words in remaining
            if words is not None
        ]
        is_near_duplicate = sum(n_kept for n_kept, _ in word_counts) < 0.2 * sum(
            n_words for _, n_words in word_counts
        )
        texts = [
            (
                block.role,
                block.text if words is None or is_near_duplicate else " ".join(words),
            )
            for block, words in remaining
        ]
        n_bytes = {
            min_role: sum(
                len(text.encode()) for role, text in texts if role >= min_role
            )
            for min_role in BlockRole
        }
        min_role = max(
            role
            for role in BlockRole
            if n_bytes[role] >= 0.2 * n_bytes[BlockRole.UNMARKED]
        )
        return "\n\n".join(text for role, text in texts if text and role >= min_role)

    return list(map(extract_page_text, markups))


def is_covered(counts: list[int], pages: float) -> bool:
    return sum(count >= pages for count in counts) >= 0.6 * len(counts)


def test_random_hosts_match_brute_force(spark, many_partitions):
    rng, hosts = random.Random(25), []
    wrappers = ["<p>{}</p>"] * 4 + [
        "<center>{}</center>",
        "<nav>{}</nav>",
        '<div id="side-note"><p>Note<p>{}</div>',
    ]
    for num_pages in (1, 2, 3, 4, 6, 9, 15, 25, 40) * 3:
        slots = [
            (
                rng.choice(wrappers),
                random_text(rng, rng.choice([2, 5, 12, 60])),
                rng.random() * 1.3,
            )
            for _ in range(6)
        ]
        layout, markups = (
            rng.choice(["{}{}{}{}{}{}", "{}<article>{}{}{}{}</article>{}"]),
            [],
        )
        for _ in range(num_pages):
            blocks = []
            for wrapper, boilerplate, prob in slots:
                padding = [
                    random_text(rng, rng.choice([0, 0, 0, 1, 20])) for _ in range(2)
                ]
                blocks.append(
                    wrapper.format(
                        f" {boilerplate if rng.random() < prob else random_text(rng, 30)} ".join(
                            padding
                        )
                    )
                )
            markups += [layout.format(*blocks)] * rng.choice([1, 1, 3])
        hosts.append(markups)
    pages = [
        (f"//h{i}.example/", markup)
        for i, markups in enumerate(hosts)
        for markup in markups
    ]
    expected = [text for markups in hosts for text in reference_main_texts(markups)]
    assert extract_texts(spark, pages, part_pages=6) == expected
    markup_only_texts = extract_texts(spark, [(None, markup) for _, markup in pages])
    assert (
        sum(
            baseline != text
            for baseline, text in zip(markup_only_texts, expected, strict=True)
        )
        > len(pages) / 2
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(12), 200_000)
    cases = [
        (1, "http://d.example/1", None, ""),
        (2, "http://d.example/2", "", ""),
        (3, None, "plain text", "plain text"),
        (None, "", "<p>no id <a href='", "no id"),
        *[(4, "http://e.example", "<p>the same page again</p>", "the same page again")]
        * 5,
        (
            5,
            "HTTP://user@F.example:80",
            "<div>" * 5000 + long_text + "</span>" * 5000,
            long_text,
        ),
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases]).withColumns(
        dict.fromkeys(["host", "text"], F.lit(0))
    )
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in cases)
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df).select("page_id", "url", "text")
        )
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <li> <td> <tr> </div> <div> <a> </a> <nav> <br> <b < > " = x <!--'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        text == text.strip() != "" and role in list(BlockRole)
        for text, _, role, _ in extract_text_blocks("".join(fragments))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=14), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_and_shared_run_counts_match_brute_force(streams, min_run):
    tokens = [
        token
        for stream_id, stream in enumerate(streams)
        for token in [*stream, -1 - stream_id]
    ]
    stream_ids = [
        stream_id
        for stream_id, stream in enumerate(streams)
        for _ in range(len(stream) + 1)
    ]
    order, _ = build_suffix_array(np.array(tokens), depth=len(tokens))
    assert order.tolist() == sorted(range(len(tokens)), key=lambda i: tokens[i:])

    runs = [tokens[i : i + min_run] for i in range(len(tokens))]
    stream_counts = [
        len({stream_id for stream_id, other in zip(stream_ids, runs) if other == run})
        for run in runs
    ]
    expected = [
        max(stream_counts[max(i - min_run + 1, 0) : i + 1]) for i in range(len(tokens))
    ]
    assert (
        count_sharing_streams(np.array(tokens), np.array(stream_ids), min_run).tolist()
        == expected
    )
