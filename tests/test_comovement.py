"""Validate similar series pairs and comovement groups against brute-force pairwise comparison."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from serieslake.operators.components import connected_components
from serieslake.operators.neighbours import SimilaritySearch
from serieslake.queries import modelling
from tests.profiles import Profiles, make_profiles_df, load_profiles, standardise
from tests.rows import collect_sorted_tuples

# Small blocks split skewed buckets into many tiles; the low miss rate makes the search exhaustive.
TILED = SimilaritySearch(0.98, miss_rate=1e-9, bucket_size=16, block_size=40)
SEARCHES = [TILED, replace(TILED, max_broadcast_buckets=0)]


def compute_exact_pairs(profiles: Profiles) -> dict[tuple[str, str], float]:
    codes = sorted(profiles)
    correlations = np.corrcoef([profiles[code] for code in codes])
    pair_indices = np.argwhere(np.triu(correlations >= 0.98, 1))
    return {(codes[a], codes[b]): correlations[a, b] for a, b in pair_indices}


def label_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def crowded() -> Profiles:
    """Generate unrelated profiles, many exact and near duplicates, a loose cluster and a long chain."""
    rng = np.random.RandomState(3)
    duplicate_base, centroid, basis_x, basis_y = rng.normal(size=(4, 24))
    changes = [*rng.normal(size=(150, 24))]
    changes += [
        duplicate_base + index % 2 * rng.normal(0, 0.02, 24) for index in range(150)
    ]
    changes += [centroid + rng.normal(0, 0.17, 24) for _ in range(90)]
    changes += [
        math.cos(step / 8) * basis_x + math.sin(step / 8) * basis_y
        for step in range(30)
    ]
    codes = rng.permutation(len(changes))
    return {str(code): standardise(change) for code, change in zip(codes, changes)}


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_similar_pairs_and_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = load_profiles(data_dir)
    expected = compute_exact_pairs(profiles)
    pairs = collect_sorted_tuples(modelling.similar_series(spark, data_dir))
    assert len(pairs) == len(expected) > 0
    assert {(a, b): correlation for a, b, correlation in pairs} == pytest.approx(
        expected, abs=1e-9
    )
    roots = label_connected_components(profiles, expected)
    sizes = Counter(roots.values())
    expected_groups = sorted((code, root, sizes[root]) for code, root in roots.items())
    assert (
        collect_sorted_tuples(modelling.comovement_groups(spark, data_dir))
        == expected_groups
    )


@pytest.mark.parametrize("search", SEARCHES)
def test_skewed_buckets_produce_each_pair_exactly_once(spark, crowded, search):
    pairs = collect_sorted_tuples(
        search.pairs(make_profiles_df(spark, crowded)), "series_a", "series_b"
    )
    assert pairs == sorted(compute_exact_pairs(crowded))


@pytest.mark.parametrize("search", SEARCHES)
def test_links_preserve_connected_components_with_fewer_edges(spark, crowded, search):
    links = set(collect_sorted_tuples(search.links(make_profiles_df(spark, crowded))))
    pairs = compute_exact_pairs(crowded)
    assert label_connected_components(crowded, links) == label_connected_components(
        crowded, pairs
    )
    assert len(links) < len(pairs) / 2


def test_recall_is_high_near_similarity_threshold(spark):
    rng, profiles = np.random.RandomState(5), {}
    for index in range(1500):
        base, noise = (standardise(changes) for changes in rng.normal(size=(2, 24)))
        orthogonal = standardise(noise - base * (base @ noise) / 24)
        profiles[f"{index}a"] = base
        profiles[f"{index}b"] = 0.9801 * base + math.sqrt(1 - 0.9801**2) * orthogonal
    assert (
        1490
        <= SimilaritySearch(0.98).pairs(make_profiles_df(spark, profiles)).count()
        <= 1500
    )


def test_cost_per_profile_grows_slowly_with_profile_count():
    assert SimilaritySearch(0.98).shape(1_000) == (3, 5)
    assert SimilaritySearch(0.98).shape(1_000_000_000) == (23, 28)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    shuffled = rng.sample(range(200, 400), 200)
    edges = [(node, node + 1) for node in range(100)] + list(
        zip(shuffled, shuffled[1:])
    )
    edges += [(450, leaf) for leaf in range(400, 500)]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = [
        item
        for item in label_connected_components(range(800), edges).items()
        if item[0] != item[1]
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected
