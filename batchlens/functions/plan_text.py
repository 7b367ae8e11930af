"""Reading physical plan texts of SQL executions, as logged in ``physicalPlanDescription``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physical join operators reported by the plan audit.
JOIN_OPERATORS = ("BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin", "BroadcastNestedLoopJoin", "CartesianProduct")

# An operator is the first word of a plan line after tree drawing (' ', ':', '|', '+-') and any
# whole-stage-codegen prefix: '*(n)' in the default plan text, a bare '*' in the formatted one.
_OPERATOR = r"^[\s:|+\-]*(?:\*(?:\(\d+\))?\s*)?(\S*)"


def physical_plan(plan: Column) -> Column:
    """The text after ``== Physical Plan ==``, leading white space removed."""
    return F.regexp_replace(F.substring_index(plan, "== Physical Plan ==", -1), r"^\s+", "")


def final_tree(physical: Column) -> Column:
    """The final (or current) tree of an adaptive plan text; the whole text for a non-adaptive plan."""
    marked = F.regexp_extract(physical, r"== (?:Final|Current) Plan ==([\s\S]*)", 1)
    has_marker = physical.rlike(r"== (Final|Current) Plan ==")
    tree = F.when(has_marker, marked).otherwise(physical)
    return F.substring_index(tree, "== Initial Plan ==", 1)


def operators(tree: Column) -> Column:
    """Array of the operator name of every line of a plan tree."""
    return F.transform(F.split(tree, "\n"), lambda line: F.regexp_extract(line, _OPERATOR, 1))


def plan_summary(plan: Column) -> Column:
    """Struct (is_final, join_types, join_count, shuffle_count) of a logged plan description.

    ``join_types`` is the sorted distinct list of join operators in the final tree, ``join_count``
    the number of lines with a join operator, ``shuffle_count`` the lines whose operator is exactly
    ``Exchange``; ``is_final`` tells whether the text starts ``AdaptiveSparkPlan isFinalPlan=true``.
    """
    physical = physical_plan(plan)
    ops = operators(final_tree(physical))
    joins = F.filter(ops, lambda o: o.isin(*JOIN_OPERATORS))
    return F.struct(
        physical.startswith("AdaptiveSparkPlan isFinalPlan=true").alias("is_final"),
        F.array_sort(F.array_distinct(joins)).alias("join_types"),
        F.size(joins).alias("join_count"),
        F.size(F.filter(ops, lambda o: o == F.lit("Exchange"))).alias("shuffle_count"),
    )
