"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from crestline.operators.skew import with_group_total
from crestline.storage import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its connected component.

    ``links`` holds undirected edges ``(node, other)`` of any orderable type. Roots get no row.
    """
    canonical_edge = _make_edge(greatest("node", "other"), least("node", "other"))
    links = _materialize_edges(links.select(inline(array(canonical_edge))))
    while not _is_star_forest(links):
        links = _materialize_edges(_small_star(_materialize_edges(_large_star(links))))
    return links.withColumnRenamed("other", "root")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(links))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "least").alias("other"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(links).select(
        source.alias("node"), col("least").alias("other")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbourhoods = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return neighbourhoods.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_total(links, ["node"], F.min, col("other"), "least")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    node, other = col("node"), col("other")
    return links.select(inline(array(_make_edge(node, other), _make_edge(other, node))))


def _make_edge(node: Column, other: Column) -> Column:
    return struct(node.alias("node"), other.alias("other"))


def _materialize_edges(links: DataFrame) -> DataFrame:
    return materialize(links.filter(col("node") != col("other")).distinct())
