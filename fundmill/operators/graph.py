"""Graph operators on edge lists with the columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundmill.files.scratch import materialize
from fundmill.operators.joins import many_to_many_join, skew_join
from fundmill.operators.sets import union_all
from fundmill.session import get_shuffle_partitions

_EDGES_PER_BUNDLE = 32


def _initial_hops(
    edges: DataFrame, starts: DataFrame | None, *extra_exprs: str
) -> DataFrame:
    hops = edges.selectExpr(
        "src AS origin", "dst AS reached", "array(label) AS labels", *extra_exprs
    )
    return hops if starts is None else skew_join(hops, starts, "origin", "left_semi")


def find_paths(
    edges: DataFrame, max_hops: int, starts: DataFrame | None = None, *, revisit: bool
) -> DataFrame:
    """Return all directed paths of up to ``max_hops`` edges as ``origin``, ``reached`` and the edge ``labels``.

    Paths start at every node, or only at the ``origin`` nodes in ``starts``. Unless ``revisit`` is set, no
    path visits a node twice. Each node's outgoing edges are hashed into small buckets (``bundle``), and a path
    is replicated to every bucket before the join. A high-degree node thus appears as skew in the join's input,
    which adaptive query execution (AQE) can split.
    """
    edges = (edges if revisit else edges.where("src <> dst")).select(
        "src", "dst", "label"
    )
    bucket_counts = edges.groupBy("src").agg(
        expr(f"int(ceil(count(1) / {_EDGES_PER_BUNDLE})) AS bundles")
    )
    bucketed_edges = skew_join(edges, bucket_counts, "src").selectExpr(
        *edges.columns, "1 + pmod(hash(dst, label), bundles) AS bundle"
    )
    edges = materialize(
        skew_join(bucketed_edges, bucket_counts.toDF("dst", "onward"), "dst", "left"),
        "edges",
    ).read()

    paths = _initial_hops(edges, starts, "array(src, dst) AS visited", "onward")
    paths = paths.repartition(
        get_shuffle_partitions(edges.sparkSession), "origin", "reached"
    )
    outgoing_edges = edges.withColumnRenamed("src", "reached")
    visit_condition = f"{revisit} OR NOT array_contains(visited, dst)"
    for _ in range(max_hops - 1):
        # Bucket 0 has no edges. It retains the current path, with a null `onward` so it is not extended again.
        replicated_paths = paths.selectExpr(
            "* EXCEPT (onward)", "explode(sequence(0, coalesce(onward, 0))) AS bundle"
        )
        paths = (
            skew_join(
                replicated_paths,
                outgoing_edges,
                ["reached", "bundle"],
                "left",
                visit_condition,
            )
            .where("bundle = 0 OR dst IS NOT NULL")
            .selectExpr(
                *("origin", "coalesce(dst, reached) AS reached"),
                "if(bundle = 0, labels, concat(labels, array(label))) AS labels",
                *("concat(visited, array(dst)) AS visited", "onward"),
            )
        )
    return paths.drop("visited", "onward")


def find_shortest_paths(
    edges: DataFrame, max_hops: int, starts: DataFrame | None = None
) -> DataFrame:
    """Return one shortest path of up to ``max_hops`` edges per connected pair, with the schema of :func:`find_paths`.

    Runs a multi-source breadth-first search. Only one path per pair is extended, so the cost scales with
    the number of pairs rather than paths. Ties go to the lexicographically smallest labels.
    """
    unique_edges = (
        edges.where("src <> dst").groupBy("src", "dst").agg(expr("min(label) AS label"))
    )
    unique_edges = materialize(unique_edges, "links").read()
    paths_by_depth = [_initial_hops(unique_edges, starts)]
    for _ in range(max_hops - 1):
        frontier = materialize(
            many_to_many_join(
                paths_by_depth[-1],
                unique_edges.withColumnRenamed("src", "reached"),
                ["reached"],
                also="dst <> origin",
            )
            .selectExpr(
                "origin", "dst AS reached", "concat(labels, array(label)) AS labels"
            )
            .groupBy("origin", "reached")
            .agg(expr("min(labels) AS labels"))
            .join(union_all(paths_by_depth), ["origin", "reached"], "left_anti"),
            "frontier",
        )
        if not frontier.row_count:
            break
        paths_by_depth.append(frontier.read())
    return union_all(paths_by_depth)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with a representative of its undirected ``component``.

    Uses iterative graph contraction: each node maps to the lowest-hash node among itself and its
    neighbours, followed by one round of pointer jumping. Reseeding the hash in every iteration shrinks
    even a chain by a constant factor, so the iteration count is logarithmic and each handles a smaller
    graph. Fully contracted components drop out, and the mappings are then composed from last to first.
    """
    mappings = []
    remaining_edges = materialize(
        edges.where("src <> dst").select("src", "dst"), "edges"
    )
    while remaining_edges.row_count or not mappings:
        representatives = materialize(
            _assign_representatives(remaining_edges.read(), seed=len(mappings)),
            "leaders",
        ).read()
        mappings.append(representatives)
        contracted_edges = remaining_edges.read()
        for endpoint in ("src", "dst"):
            endpoint_mapping = representatives.selectExpr(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            contracted_edges = skew_join(contracted_edges, endpoint_mapping, endpoint)
        contracted_edges = contracted_edges.where("new_src <> new_dst").selectExpr(
            "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
        )
        remaining_edges = materialize(contracted_edges.distinct(), "edges")

    components = mappings.pop()
    while mappings:
        components = _compose_mappings(mappings.pop(), components)
    return components


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node: str) -> str:
        return f"struct(xxhash64({node}, '{seed}') AS rank, {node} AS member)"

    min_neighbours = (
        edges.selectExpr(
            "explode(array(src, dst)) AS node",
            f"least({rank_expr('src')}, {rank_expr('dst')}) AS best",
        )
        # The explicit filter keeps both sides of the self-join below identical, so Spark reuses the shuffle.
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(expr("min(best).member AS component"))
    )
    return _compose_mappings(min_neighbours, min_neighbours)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Map each node through ``first`` and then ``second``, keeping the first result if ``second`` has no entry."""
    lookup_df = second.selectExpr("node AS component", "component AS onward")
    return skew_join(first, lookup_df, "component", "left").selectExpr(
        "node", "coalesce(onward, component) AS component"
    )
