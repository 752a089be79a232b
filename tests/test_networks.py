import random

from rosterlake.operators.networks import connected_components
from tests.helpers import make_df


def components(edges):
    nodes_by_component = {}
    for node, component in connected_components(
        make_df(edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert all(label in nodes for label, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


def test_long_chain_star_and_loop_stay_apart():
    chain = random.Random(3).sample(range(200), 200)
    edges = list(zip(chain, chain[1:])) + [(1000, leaf) for leaf in range(1001, 1100)]
    edges += [
        (2000, 2001),
        (2001, 2000),
        (2001, 2002),
        (2002, 2000),
        (3000, 3000),
        (None, 5),
    ]
    assert components(edges) == [
        [*range(200)],
        [*range(1000, 1100)],
        [2000, 2001, 2002],
    ]


def test_components_spanning_multiple_arrow_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    test_long_chain_star_and_loop_stay_apart()


def test_empty_graph_has_no_components():
    assert components([]) == []
