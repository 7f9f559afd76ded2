"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a host. Tokens that a template emits
together have equal vectors and form an equivalence class. The frequent classes that are ordered
and properly nested make up the template; all other text fills its slots. The main text is the slot
content under the template element that contains most of the host's variable prose.

Vectors are compared by a sum of hashes, which supports partial aggregation in Spark, so no task
has to hold all of a host's pages, however large the host is.
"""

import json
from bisect import bisect_left
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.llm.batches import (
    make_arrow_udf,
    python_values,
    temp_column_name,
    clean_text,
)
from kinscope.llm.markup import CONTAINERS, HEADINGS, Node, parse_page
from kinscope.llm.urls import url_host
from kinscope.operators.lookup import lookup_join, with_group_aggregates
from kinscope.storage.scratch import scratch_table

# Minimum support for a class, as a page count and as a fraction of its host's pages. The fraction caps
# a template at five times the token count of an average page.
MIN_PAGES = 3
MIN_PAGE_FRACTION = 0.2
# A child contains the main text if it has at least this fraction of its parent's slot prose.
MAIN_CONTENT_FRACTION = 0.6

_TOKENS_TYPE = pa.list_(
    pa.struct(
        [
            *(
                (name, pa.int64())
                for name in ("token", "occurrences", "place", "prose")
            ),
            ("markup", pa.bool_()),
        ]
    )
)


def _group_by_token(nodes: list[Node]) -> dict[int, list[Node]]:
    occurrences = defaultdict(list)
    for node in nodes:
        occurrences[node.token].append(node)
    return occurrences


def _page_tokens(sources: pa.Array) -> pa.Array:
    def get_token_stats(html: str) -> list[tuple]:
        return [
            (
                token,
                len(nodes),
                nodes[0].place,
                sum(node.prose for node in nodes),
                bool(nodes[0].tag),
            )
            for token, nodes in _group_by_token(parse_page(html)).items()
        ]

    return pa.array(map(get_token_stats, python_values(sources)), _TOKENS_TYPE)


def infer_templates(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return each ``host`` with its frequent equivalence ``classes`` that contain markup, outermost first.

    A class lists its tokens in document order, each with its mean ``prose``. Hosts with fewer than
    ``MIN_PAGES`` pages have no template, and pages without a host are ignored.
    """
    tokens_udf = make_arrow_udf(pages.sparkSession, _page_tokens, _TOKENS_TYPE)
    frequent_tokens_df = scratch_table(
        pages.select(
            url_host(clean_text(url_column)).alias("host"),
            clean_text(html_column).alias("html"),
        )
        .where("host != ''")
        .select(
            "host", F.xxhash64("html").alias("page"), tokens_udf("html").alias("tokens")
        )
        .selectExpr("host", "page", "inline(tokens)")
        .groupBy("host", "token", "markup")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("try_sum(hash(page, occurrences)) AS vector"),
            *(F.sum(name).alias(name) for name in ("occurrences", "place", "prose")),
        )
        .where(F.col("pages") >= MIN_PAGES)
    )
    return (
        with_group_aggregates(frequent_tokens_df, "host", host_pages="max(pages)")
        .where(F.col("pages") >= MIN_PAGE_FRACTION * F.col("host_pages"))
        .groupBy("host", "pages", "occurrences", "vector")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, token, prose div occurrences AS prose))) AS members"
            ),
            F.expr("bool_or(markup) AS has_markup"),
        )
        .where("has_markup")
        .withColumn(
            "members", F.transform("members", lambda member: member.dropFields("place"))
        )
        .groupBy("host")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-pages, occurrences, members))).members AS classes"
            )
        )
    )


def _template_nodes(
    occurrences: dict[int, list[Node]], classes: list[list[dict]]
) -> dict[Node, int]:
    """Map each node of the classes that are valid on this page to its token's mean prose length.

    A valid class is ordered (its tokens repeat on the page in class order) and nested (each
    repetition lies between two adjacent nodes of the enclosing classes).
    """
    template: dict[Node, int] = {}
    boundaries: list[int] = []
    for members in classes:
        member_nodes = [occurrences.get(member["token"], ()) for member in members]
        repetitions = list(zip(*member_nodes))
        positions = [node.place for repetition in repetitions for node in repetition]
        is_ordered = len(positions) == sum(
            map(len, member_nodes)
        ) and positions == sorted(positions)
        is_nested = (
            bisect_left(boundaries, run[0].place)
            == bisect_left(boundaries, run[-1].place)
            for run in repetitions
        )
        if is_ordered and all(is_nested):
            template |= {
                node: member["prose"]
                for member, nodes in zip(members, member_nodes)
                for node in nodes
            }
            boundaries = sorted(boundaries + positions)
    return template


def _visible_nodes(nodes: list[Node], root: Node) -> list[Node]:
    """Return ``root`` and its descendants in document order, skipping boilerplate subtrees."""
    subtree = {root: None}
    for node in nodes[root.place + 1 :]:
        if node.parent in subtree and not node.furniture:
            subtree[node] = None
    return list(subtree)


def _static_text_nodes(visible: list[Node], template: dict[Node, int]) -> set[Node]:
    """Return the template's static text nodes.

    The result is empty if they would cover most text and all headings, as happens with duplicate pages.
    """
    static_nodes = {node for node in template if node.text}
    slots = [node for node in visible if node.text and node not in static_nodes]
    is_mostly_variable = 2 * sum(node.prose for node in slots) > visible[0].prose
    return (
        static_nodes
        if is_mostly_variable or any(node.parent.tag in HEADINGS for node in slots)
        else set()
    )


def _find_main_element(
    visible: list[Node],
    occurrences: dict[int, list[Node]],
    template: dict[Node, int],
    static_nodes: set[Node],
) -> Node:
    """Descend the tree until an article is reached or no single container holds most of the slot prose.

    Template elements are weighted by their host-wide mean, so a page with a short article is
    extracted like the host's other pages. All other elements are weighted by their prose on this page.
    """
    children = defaultdict(list)
    static_prose = defaultdict(int)
    for node in reversed(visible[1:]):
        static_prose[node] += node.prose * (node in static_nodes)
        static_prose[node.parent] += static_prose[node]
        if node.prose > static_prose[node]:
            children[node.parent].append(node)
    element = visible[0]
    while element.tag != "article" and children[element]:
        weights = {
            child: max(template.get(child, child.prose) - static_prose[child], 1)
            for child in children[element]
        }
        landmarks = [child for child in weights if child.tag in ("main", "article")]
        best = max(landmarks or weights, key=weights.get)
        has_direct_text = element.tag not in ("html", "body") and any(
            child.tag in ("p", "") for child in weights
        )
        is_dominant = weights[best] >= MAIN_CONTENT_FRACTION * sum(weights.values())
        is_standalone = best.tag == "article" or len(occurrences[best.token]) == 1
        if len(landmarks) != 1 and (
            has_direct_text
            or not (is_dominant and is_standalone and best.tag in CONTAINERS)
        ):
            break
        element = best
    return element


def main_text(html: str, classes: list[list[dict]]) -> str:
    """Return the slot text of a page's main element, prepending the title if it lies outside that element."""
    nodes = parse_page(html)
    occurrences = _group_by_token(nodes)
    visible = _visible_nodes(nodes, nodes[0])
    template = _template_nodes(occurrences, classes)
    static_nodes = _static_text_nodes(visible, template)
    main = _find_main_element(visible, occurrences, template, static_nodes)
    blocks = [
        node
        for node in _visible_nodes(nodes, main)
        if node.text and node not in static_nodes
    ]
    if not any(block.parent.tag == "h1" for block in blocks):
        visible_set = set(visible)
        preceding = (
            node for node in nodes[1 : main.place] if node.text and node not in template
        )
        titles = [node for node in preceding if node.parent.tag == "h1"]
        blocks[:0] = [
            title
            for title in titles
            if title in visible_set or title.parent in template
        ][-1:]
    return "\n".join(block.text for block in blocks)


def _main_texts(sources: pa.Array, templates: pa.Array) -> pa.Array:
    encoded = templates.fill_null("[]").dictionary_encode()
    classes = list(map(json.loads, python_values(encoded.dictionary)))
    pages = zip(python_values(sources), encoded.indices.to_numpy())
    return pa.array(
        [main_text(html, classes[index]) for html, index in pages], pa.string()
    )


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add a ``text`` column with the page's main content, without boilerplate or markup, one line per block.

    ``templates`` may come from an earlier crawl; by default they are inferred from ``pages``. Pages with
    no host template or a null URL are extracted using only their own prose. Null or empty HTML yields an
    empty string, and if no element holds most of the prose, all slots are kept. All rows are preserved,
    including duplicates, and an existing ``text`` column is overwritten.
    """
    if templates is None:
        templates = infer_templates(pages, url_column, html_column)
    host_column = temp_column_name()
    template_column = temp_column_name()
    lookup_df = templates.select(
        F.col("host").alias(host_column), F.to_json("classes").alias(template_column)
    )
    joined_df = lookup_join(
        pages.withColumn(host_column, url_host(clean_text(url_column))),
        lookup_df,
        host_column,
        "left",
    )
    extract_udf = make_arrow_udf(pages.sparkSession, _main_texts, pa.string())
    return joined_df.withColumn(
        "text", extract_udf(clean_text(html_column), template_column)
    ).drop(host_column, template_column)
