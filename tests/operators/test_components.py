import random
from itertools import pairwise

from pyspark.sql.functions import lit

from tests.support import collect_rows
from yardbook.operators.components import link_by, with_component


def test_component_id_is_min_node_for_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 200)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, (200, 200)], "one long, other long"
    )
    actual = dict(
        collect_rows(with_component(spark.range(202), "id", edges_df, "component"))
    )
    assert actual == {node: node // 100 * 100 for node in range(201)} | {201: 201}


def test_link_by_emits_one_edge_per_node_not_per_pair(spark):
    members_df = spark.range(1, 501).withColumn("club", lit("same"))
    assert sorted(collect_rows(link_by(members_df, "id", "club"))) == [
        (n, 1) for n in range(1, 501)
    ]
