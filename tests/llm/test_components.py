import random

from pulselake.llm.components import LINK_SCHEMA, find_component_roots
from pulselake.sources.workspace import scratch_tables
from tests.llm.corpus import reference_connected_components, many_small_tasks


def test_finds_roots_of_chains_stars_and_self_loops_across_partitions(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (7, 7),
        (999, 999),
    ]
    edges += [
        (rng.randrange(600, 990), rng.randrange(600, 990)) for _ in range(200)
    ] * 2
    with many_small_tasks(spark), scratch_tables(spark) as store:
        roots = sorted(
            map(
                tuple,
                find_component_roots(
                    spark.createDataFrame(edges, LINK_SCHEMA), store
                ).collect(),
            )
        )
    assert roots == [
        (node, root)
        for node, root in enumerate(reference_connected_components(1000, edges))
        if node != root
    ]
