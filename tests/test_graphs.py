"""Tests comparing graph algorithms with pure Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from feedtide.operators.graph import connected_components, find_roots, page_rank
from feedtide.plans.conversations import country_by_contacts, mention_rank
from tests.building import make_df
from tests.by_hand import get_author_id, resolve_country, get_mention_ids
from tests.comparing import collect_rows
from tests.odd_feed import odd_tables


def extract_mention_edges(posts):
    mentions = {
        (get_author_id(row), target) for row in posts for target in get_mention_ids(row)
    }
    return {
        (author, target) for author, target in mentions if author not in (None, target)
    }


def assert_ranks_match_reference(ranks_df, nodes, edges, iterations):
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    expected = [
        (node, in_degree[node], pytest.approx(scores[node], rel=1e-11))
        for node in sorted(nodes)
    ]
    assert collect_rows(ranks_df) == expected


def get_most_common_country(countries):
    return min(Counter(countries).items(), key=lambda item: (-item[1], item[0]))[0]


def test_mention_rank_matches_twenty_page_rank_iterations(spark, odd_dir):
    posts = odd_tables()["posts"]
    accounts = {
        account
        for row in posts
        for account in (get_author_id(row), *get_mention_ids(row))
    } - {None}
    assert_ranks_match_reference(
        mention_rank(spark, odd_dir), accounts, extract_mention_edges(posts), 20
    )


def test_page_rank_with_split_high_degree_nodes(cramped_spark):
    edges = (
        {(0, neighbor) for neighbor in range(1, 30)}
        | {(neighbor, 0) for neighbor in range(20, 50)}
        | {(5, 6), (6, 5)}
    )
    ranks_df = page_rank(
        make_df(cramped_spark, [(99,), (0,)], "node long"),
        make_df(cramped_spark, edges, "source long, target long"),
        3,
    )
    assert_ranks_match_reference(ranks_df, {99, *range(50)}, edges, 3)


def test_country_labels_propagate_through_contacts(either_spark, odd_dir):
    posts = [row for row in odd_tables()["posts"] if get_author_id(row) is not None]
    author_countries = {get_author_id(row): [] for row in posts}
    for row in posts:
        country, basis = resolve_country(row["author"]["Location"])
        if basis != "none":
            author_countries[get_author_id(row)].append(country)
    contacts = defaultdict(set)
    for author, neighbor in extract_mention_edges(posts):
        if neighbor in author_countries:
            contacts[author].add(neighbor)
            contacts[neighbor].add(author)

    labels = {
        author: (get_most_common_country(countries), 0)
        for author, countries in author_countries.items()
        if countries
    }
    for step in range(1, len(author_countries)):
        votes = {
            author: [
                labels[neighbor][0] for neighbor in contacts[author] & labels.keys()
            ]
            for author in author_countries
        }
        labels = {
            author: (get_most_common_country(countries), step)
            for author, countries in votes.items()
            if countries
        } | labels
    expected = sorted(
        (author, *labels.get(author, ("Unknown", None))) for author in author_countries
    )
    assert {None, 0, 1, 2} <= {step for *_, step in expected}
    assert collect_rows(country_by_contacts(either_spark, odd_dir)) == expected


def test_find_roots_handles_deep_and_wide_trees(either_spark):
    chain_edges = [(node, node - 1) for node in range(1, 300)]
    star_edges = [(node, 1000) for node in range(1001, 1200)]
    roots_df = find_roots(
        make_df(either_spark, chain_edges + star_edges, "node long, parent long")
    )
    assert collect_rows(roots_df) == [(node, 0, node) for node, _ in chain_edges] + [
        (node, 1000, 1) for node, _ in star_edges
    ]


def test_connected_components_labels_shuffled_paths_by_min_node_id(spark):
    nodes = Random(6).sample(range(90), 90)
    paths = [nodes[:70], nodes[70:88], nodes[88:]]
    edges = [tuple(sorted(edge)) for path in paths for edge in zip(path, path[1:])]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert collect_rows(
        connected_components(make_df(spark, edges, "low long, high long"))
    ) == sorted(expected)
