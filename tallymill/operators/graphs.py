"""Connected components, computed in a number of iterations logarithmic in the component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit

from tallymill.runtime import materialize


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Resolve (``node``, ``parent``) rows to (``node``, ``root``). Roots have no row of their own.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own,
    halving the remaining depth. Nodes that have reached their root are not looked up again.
    """
    state = materialize(
        parents.select("node", col("parent").alias("root"), lit(True).alias("moved"))
    )
    while not state.filter("moved").isEmpty():
        ancestors = state.select(col("node").alias("root"), col("root").alias("higher"))
        updated = (
            state.filter("moved")
            .join(ancestors, "root", "left")
            .select(
                "node",
                coalesce("higher", "root").alias("root"),
                isnotnull("higher").alias("moved"),
            )
        )
        state = materialize(updated.unionByName(state.filter("not moved")))
    return state.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Roots have no row of their own. Each iteration attaches every node to its smallest neighbour
    and contracts the resulting trees to their roots, until no edges remain.
    """
    edges = _canonicalize_edges(edges)
    components = edges.select(col("b").alias("node"), col("a").alias("root")).limit(0)
    while not edges.isEmpty():
        roots = find_forest_roots(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        components = _replace_with_roots(components, "root", roots).unionByName(roots)
        edges = _canonicalize_edges(
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the smaller node in ``a`` and deduplicate the edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    ordered = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_new"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
