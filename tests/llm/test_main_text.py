import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.dom import parse_pages
from starmart.llm.main_text import extract_main_text, label_by_markup, train_extractor
from starmart.llm.page_features import extract_node_features
from starmart.llm.queries import read_corpus_table
from starmart.llm.tree_field import TreeMarkovField
from tests.llm.support import generate_text, collect_dicts
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "html string, main_text string"


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return (html, main_text) for a page with no semantic containers and user comments as long as its paragraphs."""
    rng = random.Random(seed)

    def generate_lines(max_lines: int) -> list[str]:
        return [
            generate_text(rng.getrandbits(32), rng.choice([2, 30, 60]))
            for _ in range(rng.randint(2, max_lines))
        ]

    headline = generate_text(seed, 5)
    paragraphs = [generate_text(-seed, 40), *generate_lines(8)]
    menu = "".join(
        f"<a href='/{word}'>{word}</a> " for word in generate_text(seed + 1, 6).split()
    )
    comments = "".join(
        f"<div><a href='/user'>ki</a><p>{line}</div>" for line in generate_lines(6)
    )
    body = f"<div>{menu}</div><div><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</div><div>{comments}</div>"
    return (
        f"<div>{generate_text(seed + 2, 30)}</div>{body}<div>{generate_text(seed + 3, 15)}</div>",
        "\n".join([headline, *paragraphs]),
    )


def extract_text_blocks(page: str) -> list[str]:
    return list(filter(None, parse_pages([page]).texts))


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*map(unmarked_page, range(60)), (None, "a"), ("b", None), ("", "")],
        )
    )


@settings(max_examples=60)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.floats(-4, 4), st.floats(-4, 4)),
        min_size=1,
        max_size=7,
    )
)
def test_message_passing_matches_brute_force_enumeration(nodes):
    parent = np.array(
        [choice % (node + 1) for node, (choice, _, _) in enumerate(nodes)]
    )
    depth = np.zeros(len(nodes), int)
    for node, parent_node in enumerate(parent):
        depth[node] = depth[parent_node] + (parent_node != node)
    _, unary, pairwise = np.array(nodes).T
    labels = np.array(list(product([0, 1], repeat=len(nodes))))
    pairs = labels * labels[:, parent] * (depth > 0)
    weights = np.exp(labels @ unary + pairs @ pairwise)

    node_marginals, edge_marginals, log_partition = TreeMarkovField(
        parent, depth
    ).infer(unary, pairwise)
    assert node_marginals == pytest.approx(weights @ labels / weights.sum())
    assert edge_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P> a\n\t<b>b</b>c&nbsp;&amp;lt; &#x41;&#0066; </P>", ["a bc &lt; AB"]),
        (
            "<p><b>open<br><p>next<li>one<li>two</ul>three",
            ["open", "next", "one", "two", "three"],
        ),
        (
            "<title>t</title><script>a = '</p><p>b'</script><style>p {}</style><!-- <p>c --><?x?>d",
            ["d"],
        ),
        (
            "<div title='a > b'>1 < 2</div><div hidden>x</div><span style='display: none'>y</span>z",
            ["1 < 2", "z"],
        ),
        (
            "<form><select><option>a</select><button>b</button><textarea><p>c</textarea></form><svg/>d",
            ["d"],
        ),
        ("before<div>inside</div>after<a href='x", ["before", "inside", "after"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        (
            "\ufeff<!--><a name=top><b><div><p>one</b> <a href=x>block</a></div>",
            ["one block"],
        ),
        ("<span hidden><span>a</span>b</span>c", ["c"]),
        ("x" + "<a " * 100_000, ["x"]),
    ],
    ids=range(10),
)
def test_parser_extracts_visible_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                re.findall(
                    "<.*?>|.", "<p></p><div></div><h1><td><tr><li><a href></a><x "
                )
            )
        )
    )
)
def test_malformed_html_parses_to_valid_forest(pages):
    forest = parse_pages(["", *map("".join, pages)])
    node_ids = np.arange(len(forest.kind))
    has_parent = forest.depth > 0
    assert (forest.depth == forest.depth[forest.parent] + has_parent).all()
    assert ((forest.parent < node_ids) == has_parent).all() and (
        forest.end <= forest.end[forest.parent]
    ).all()
    features = extract_node_features(forest)
    assert (
        0
        <= features.own.min()
        <= features.own.max()
        < features.tie.min()
        <= features.tie.max()
        < features.n_weights
    )


def test_keeps_short_lines_and_drops_long_comments_on_held_out_pages(spark, model):
    rows = collect_dicts(
        extract_main_text(
            make_df(spark, LABELLED_SCHEMA, map(unmarked_page, range(100, 200))), model
        )
    )
    assert np.mean([row["text"] == row["main_text"] for row in rows]) >= 0.98


def test_handles_edge_case_pages(spark, model):
    page, text = unmarked_page(500)
    extra_paragraphs = [generate_text(n, 30) for n in range(3_000)]
    pages = [
        (None, ""),
        ("", ""),
        ("<html><script>1</script>", ""),
        (page, text),
        (page, text),
        (
            page.replace("</h1>", "<p>".join(["</h1>", *extra_paragraphs])),
            text.replace("\n", "\n".join(["", *extra_paragraphs, ""]), 1),
        ),
        ("<div>" * 5_000, ""),
    ]
    rows = collect_dicts(
        extract_main_text(
            make_df(spark, LABELLED_SCHEMA, pages).selectExpr(
                "*", "0 AS text", "0 AS other"
            ),
            model,
        )
    )
    assert len(rows) == len(pages)
    assert all(
        row["text"] == row["main_text"]
        and 0.5 <= row["confidence"] <= 1
        and row["other"] == 0
        for row in rows
    )
    assert extract_main_text(make_df(spark, LABELLED_SCHEMA, []), model).collect() == []


def test_model_trained_on_empty_input_keeps_all_blocks(spark):
    model = train_extractor(
        label_by_markup(make_df(spark, "page_id long, html string", []))
    )
    assert collect_sorted(
        extract_main_text(make_df(spark, "html string", [("<nav>a</nav>b",)]), model),
        "text",
    ) == [("a\nb",)]


def test_model_trained_on_markup_labels_generalizes_to_all_sample_pages(
    spark, sample_dir
):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    labelled_df = label_by_markup(pages_df, max_pages=60)
    assert 30 < labelled_df.count() <= 60
    for row in collect_dicts(extract_main_text(pages_df, train_extractor(labelled_df))):
        parts = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        assert row["text"] == "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
