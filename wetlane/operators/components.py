"""Connected components of a graph stored as an edge table.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) until no edges remain: each node is merged into its lowest-ranked neighbour
under a random ordering. This removes a constant fraction of the nodes for any graph shape, so long chains
need only a logarithmic number of iterations, and a high-degree node costs only a pre-aggregated `min`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count
from wetlane.operators.joins import salted_join
from wetlane.sources.workspace import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the smallest node in that component.

    `edges` has endpoint columns `a` and `b` of any orderable type. Isolated nodes are omitted.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    while not edges.isEmpty():
        # Use each seed twice: one iteration finds a star's lowest-ranked leaf, and the next merges the other leaves.
        mappings.append(
            mapping := _choose_representatives(edges, seed=len(mappings) // 2)
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")

    labels = mappings.pop().drop("count")
    for mapping in reversed(mappings):
        labels = _relabel(mapping.drop("count"), "component", labels)
    labels = write_scratch_table(labels, "components")
    by_component = labels.groupBy(F.col("component").alias("node"))
    return _relabel(
        labels,
        "component",
        by_component.agg(F.min("node").alias("component"), row_count("count")),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    normalized_df = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return write_scratch_table(normalized_df.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours, with its degree as `count`.

    Seed 0 uses the natural node order, which suits the common case of groups linked to their smallest member.
    """
    ranks = [
        f"struct({f'xxhash64({seed}, {endpoint})' if seed else 0} AS rank, {endpoint} AS node)"
        for endpoint in "ab"
    ]
    candidates_df = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(ranks)}) AS offer"
    )
    representatives_df = candidates_df.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), row_count("count")
    )
    return write_scratch_table(representatives_df, "merges")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels. Unlabelled nodes are left unchanged."""
    counts = (
        labels.selectExpr(f"node AS {column}", "count")
        if "count" in labels.columns
        else None
    )
    lookup_df = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled_df = salted_join(
        df, lookup_df, [column], counts=counts, spread_by=df.columns
    )
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
