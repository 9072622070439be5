"""Nesting children under parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_children(children: DataFrame, by: str, field: str,
                  columns: Sequence[str]) -> DataFrame:
    """One row per ``by`` value: ``n_<field>`` and the array of child structs.

    The aggregation is partial (map-side) for the count; the array itself
    must hold all of one parent's children, so one parent's children must
    fit in one task, which is the size of the document being built.
    """
    return (children.groupBy(by)
            .agg(F.count(F.lit(1)).alias(f"n_{field}"),
                 F.collect_list(F.struct(*columns)).alias(field)))


def attach_children(parents: DataFrame, groups: DataFrame, parent_key: str,
                    group_key: str) -> DataFrame:
    """Inner equi-join of parents and their child groups.

    Parents without children and children without a parent drop out; a
    NULL key matches nothing.  Spark picks broadcast or sort-merge by size.
    """
    joined = parents.join(groups, parents[parent_key] == groups[group_key], "inner")
    return joined.drop(groups[group_key])
