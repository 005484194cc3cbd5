"""Tests comparing the network jobs with brute-force implementations over explicit edges."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from math import comb
from random import Random

import pytest

from cinetally.network import queries, related
from cinetally.network.blocks import seat_blocks
from cinetally.network.communities import detect_communities
from cinetally.network.core import find_k_core
from cinetally.network.distances import estimated_reach
from cinetally.network.graph import Network
from cinetally.network.influence import page_rank
from cinetally.network.links import Links
from cinetally.network.related import find_related_titles
from cinetally.network.triangles import clustering_coefficients
from cinetally.operators import joins
from cinetally.sources.catalog import read_current_catalog
from cinetally.storage import workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    with_line_numbers,
    collect_rows,
    settings,
    count_shuffled_rows,
    table_rows,
    write_data_folder,
)


@dataclass
class Graph:
    """Reference graph for a data folder: crews and adjacency lists weighted by shared titles."""

    data_dir: str
    crews: list[set[str]]
    links: dict[str, Counter]

    @classmethod
    def of(cls, data_dir: str) -> "Graph":
        latest_crews = {
            tconst: {*(directors or []), *(writers or [])} - {"", "\\N"}
            for _, tconst, directors, writers in sorted(
                table_rows("title_crew", data_dir)
            )
        }
        crews = list(latest_crews.values())
        links = defaultdict(Counter)
        for crew in crews:
            for person in crew:
                links[person].update(crew - {person})
        return cls(data_dir, crews, dict(links))

    def distances(self, source: str, limit: float = float("inf")) -> dict[str, int]:
        visited, frontier, distance = {}, {source}, 0
        while frontier and distance <= limit:
            visited |= dict.fromkeys(frontier, distance)
            frontier = {
                neighbor for node in frontier for neighbor in self.links[node]
            } - visited.keys()
            distance += 1
        return visited


def write_crew_folder(folder, crews) -> str:
    rows = [
        (f"tt{i}", None, [f"nm{person}" for person in crew])
        for i, crew in enumerate(crews)
    ]
    return write_data_folder(folder, title_crew=with_line_numbers(rows))


def build_network(spark, data_dir) -> Network:
    return Network.from_crew(read_current_catalog(spark, data_dir).crew)


@pytest.fixture(params=["tiny_data", "awkward_data", "empty_data"])
def graph(request) -> Graph:
    return Graph.of(request.getfixturevalue(request.param))


@pytest.fixture
def busy_teams(spark, tmp_path) -> Network:
    """Build a network of ten teams of twelve, where each person belongs to about forty crews."""
    random = Random(1)
    teams = [range(start, start + 12) for start in range(0, 120, 12)]
    crews = [random.sample(team, 4) for team in teams for _ in range(150)]
    return build_network(spark, write_crew_folder(tmp_path, crews))


@pytest.fixture
def traffic(spark, monkeypatch):
    """Yield a function that runs a job with broadcast joins disabled and counts shuffled rows."""
    write_table = workspace.write_table
    staged_counts = []

    def count_and_write(df, path):
        staged_counts.append(count_shuffled_rows(df))
        return write_table(df, path)

    def measure_shuffle(job, *args) -> int:
        staged_counts.clear()
        return count_shuffled_rows(job(*args)) + sum(staged_counts)

    monkeypatch.setattr(workspace, "write_table", count_and_write)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield measure_shuffle


def expected_components(graph):
    reachable = {person: graph.distances(person) for person in graph.links}
    return [
        (person, min(component), len(component))
        for person, component in reachable.items()
    ]


def expected_distances(graph):
    title_counts = Counter(person for crew in graph.crews for person in crew)
    source = min(
        title_counts, key=lambda person: (-title_counts[person], person), default=None
    )
    hops = graph.distances(source) if source else {}

    def get_parent(person):
        parents = [
            neighbor
            for neighbor in graph.links[person]
            if hops[neighbor] == hops[person] - 1
        ]
        return min(parents, default=None)

    return [
        (node, hops.get(node), get_parent(node) if node in hops else None)
        for node in graph.links
    ]


def expected_k_core(graph, k):
    core = set(graph.links)
    while to_remove := {
        node for node in core if len(core & graph.links[node].keys()) < k
    }:
        core -= to_remove
    return [
        (node, len(core & graph.links[node].keys()), len(graph.links[node]))
        for node in core
    ]


def test_components(spark, graph):
    assert_same_rows(
        queries.crew_components(spark, graph.data_dir), expected_components(graph)
    )


def test_distances(spark, graph):
    assert_same_rows(
        queries.crew_distances(spark, graph.data_dir), expected_distances(graph)
    )


def test_components_and_distances_converge_on_long_path(spark, tmp_path):
    people = Random(1).sample(range(1000), 36)
    crews = [*zip(people, people[1:]), people[:1], people[:1], [5000], [5001, 5002]]
    graph = Graph.of(write_crew_folder(tmp_path, crews))
    assert_same_rows(
        queries.crew_components(spark, graph.data_dir), expected_components(graph)
    )
    assert_same_rows(
        queries.crew_distances(spark, graph.data_dir), expected_distances(graph)
    )


def test_k_core(spark, graph):
    assert_same_rows(
        queries.crew_core(spark, graph.data_dir), expected_k_core(graph, 6)
    )


@pytest.mark.parametrize("minimum", [2, 12, 1000])
def test_k_core_with_custom_min_degree(spark, awkward_data, minimum):
    core = find_k_core(build_network(spark, awkward_data), minimum)
    assert_same_rows(core, expected_k_core(Graph.of(awkward_data), minimum))


def test_page_rank(spark, graph):
    adjacency = {person: links for person, links in graph.links.items() if links}
    ranks = {person: 1 / len(adjacency) for person in adjacency}
    for _ in range(20):
        contribs = {
            person: ranks[person] / links.total() for person, links in adjacency.items()
        }
        ranks = {
            person: 0.15 / len(adjacency)
            + 0.85 * sum(contribs[src] * links[src] for src in links)
            for person, links in adjacency.items()
        }
    assert_same_rows(queries.crew_influence(spark, graph.data_dir), list(ranks.items()))


def test_page_rank_iteration_shuffle_scales_with_people_not_memberships(
    busy_teams, traffic
):
    rows_per_iteration = traffic(page_rank, busy_teams, 3) - traffic(
        page_rank, busy_teams, 2
    )
    assert 0 < rows_per_iteration <= 6 * busy_teams.people.count()


def test_crews_of_high_degree_person_are_balanced_across_blocks(spark, tmp_path):
    network = build_network(
        spark, write_crew_folder(tmp_path, [("star", guest) for guest in range(4000)])
    )
    with seat_blocks(network, block_seats=1000) as blocks:
        sizes = [
            size for _, size in collect_rows(blocks.seats.groupBy("block").count())
        ]
    assert sum(sizes) == 8000 and max(sizes) < 1250
    assert (
        not blocks.seats.storageLevel.useMemory
        and not blocks.routes.storageLevel.useMemory
    )


def test_approx_reach(spark, graph):
    rows = collect_rows(queries.approx_crew_reach(spark, graph.data_dir))
    assert sorted(person for person, _ in rows) == sorted(graph.links)
    for person, reach in rows:
        assert reach == pytest.approx(len(graph.distances(person, limit=3)), rel=0.15)


def test_sketches_shuffled_per_hop_scale_with_people_not_crews(busy_teams, traffic):
    rows_per_hop = traffic(estimated_reach, busy_teams, 3) - traffic(
        estimated_reach, busy_teams, 2
    )
    assert 0 < rows_per_hop <= 6 * busy_teams.people.count()


@pytest.mark.parametrize("small_crew", [1, 2, 3, 100])
def test_triangles_do_not_depend_on_crew_size_threshold(
    spark, awkward_data, small_crew
):
    network = build_network(spark, awkward_data)
    result = clustering_coefficients(network, Links.from_network(network, small_crew))
    assert_matches_sql(result, queries.crew_triangles, awkward_data)


@pytest.mark.parametrize(("head", "busy"), [(2, 1000), (2, 0), (2, 8), (3, 6)])
def test_related_titles_do_not_depend_on_how_crews_are_split(
    spark, awkward_data, head, busy
):
    crew = read_current_catalog(spark, awkward_data).crew
    result = find_related_titles(crew, head_size=head, busy_crews=busy)
    assert_matches_sql(result, queries.related_titles, awkward_data)


def test_triangle_count_does_not_materialize_edges_of_huge_crew(spark, tmp_path):
    degree = 99_999
    data_dir = write_crew_folder(tmp_path, [range(degree + 1)])
    result = queries.crew_triangles(spark, data_dir).drop("nconst").distinct()
    assert collect_rows(result) == [(degree, degree * (degree - 1) // 2, 1.0)]


def test_overlapping_large_crews_avoid_pairwise_expansion(spark, tmp_path):
    other_crews = [
        [member, *(f"{member}-{n}" for n in range(8))] for member in range(600)
    ]
    network = build_network(
        spark, write_crew_folder(tmp_path, [range(600), *other_crews])
    )
    links = Links.from_network(network)
    assert links.touching.count() == 2 * 600
    counts = (
        clustering_coefficients(network, links)
        .groupBy("collaborators", "triangles")
        .count()
    )
    assert_same_rows(
        counts, [(607, comb(599, 2) + comb(8, 2), 600), (8, comb(8, 2), 4800)]
    )


@pytest.mark.parametrize("sizes", [[8], [3, 8, 10, 11, 14]])
def test_related_titles_with_only_high_degree_people(
    spark, tmp_path, monkeypatch, sizes
):
    if max(sizes) <= related.MAX_NARROW_TEAM_SIZE:
        monkeypatch.delattr(
            related, "tiled_join"
        )  # Crews this small must skip the pairwise join.
    random = Random(1)
    crews = [random.sample(range(40), random.choice(sizes)) for _ in range(700)]
    data_dir = write_crew_folder(tmp_path, crews)
    result = find_related_titles(
        read_current_catalog(spark, data_dir).crew, busy_crews=50
    )
    assert_matches_sql(result, queries.related_titles, data_dir)


@pytest.mark.parametrize(("staff", "similarity"), [("AB", 2 / 4), ("ABCDEFGH", 8 / 10)])
def test_titles_with_shared_staff_avoid_pairwise_expansion(
    spark, tmp_path, staff, similarity
):
    data_dir = write_crew_folder(tmp_path, [(*staff, guest) for guest in range(60_000)])
    result = queries.related_titles(spark, data_dir).filter("tconst = 'tt777'")
    ranking = enumerate(["tt0", "tt1", "tt10", "tt100", "tt1000"], 1)
    assert_same_rows(
        result, [("tt777", *entry, len(staff), similarity) for entry in ranking]
    )


def test_at_least_two_thirds_of_community_edge_weight_is_internal(spark, graph):
    rows = collect_rows(queries.crew_communities(spark, graph.data_dir))
    assert sorted(person for person, _, _ in rows) == sorted(graph.links)
    members = defaultdict(set)
    for person, community, size in rows:
        members[community, size].add(person)
    for (community, size), people in members.items():
        assert (community, size) == (min(people), len(people))
        overlaps = [
            (len(crew & people), len(crew)) for crew in graph.crews if len(crew) > 1
        ]
        internal_weight = sum(
            count * (count - 1) / (crew_size - 1) for count, crew_size in overlaps
        )
        assert internal_weight >= 2 / 3 * sum(count for count, _ in overlaps) - 1e-3


def test_community_detection_separates_teams_joined_by_single_edge(spark, tmp_path):
    random = Random(1)
    teams = [list(range(start, start + 6)) for start in range(10, 70, 6)]
    crews = [[team[0], *random.sample(team, 3)] for team in teams for _ in range(12)]
    crews += [(team[1], next_team[2]) for team, next_team in zip(teams, teams[1:])]
    result = detect_communities(
        build_network(spark, write_crew_folder(tmp_path, crews))
    )
    assert_same_rows(
        result,
        [(f"nm{person}", f"nm{team[0]}", 6) for team in teams for person in team],
    )
