"""Resolve a DataFrame's data sources from its analyzed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tablesweep.sources.filesystem import Folder

# Leaf nodes that read no storage. A referenced CTE's definition appears elsewhere in the plan.
_SOURCELESS_PLAN_NODES = (
    "Range",
    "LocalRelation",
    "OneRowRelation",
    "CTERelationRef",
    "UnionLoopRef",
)


def get_source_folders(df: DataFrame) -> list[Folder | None]:
    """Return the root folder of each source of ``df``, or None where the location is unknown.

    Resolves through views, subqueries and cached plans without listing any folder.
    """
    plan = df._jdf.queryExecution().analyzed()
    return [
        root and Folder(df.sparkSession, root)
        for query in (plan, *_iter_scala_seq(plan.subqueriesAll()))
        for leaf in _iter_scala_seq(query.collectLeaves())
        for root in _get_root_paths(leaf)
    ]


def _get_root_paths(leaf: JavaObject) -> list[str | None]:
    if leaf.nodeName() in _SOURCELESS_PLAN_NODES:
        return []
    relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
    if relation.getClass().getSimpleName() != "HadoopFsRelation":
        return [None]
    return [
        path.toString() for path in _iter_scala_seq(relation.location().rootPaths())
    ]


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()
