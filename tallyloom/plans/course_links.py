"""Overlap and connected components of courses that share teachers.

``course_teachers_df`` has one row per ``course`` and ``teacher`` pair with at least one visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graphs import find_connected_components, count_shared_members
from tallyloom.operators.keys import with_key_aggregate
from tallyloom.operators.reuse import checkpoint


def compute_course_overlaps(course_teachers_df: DataFrame) -> DataFrame:
    """Return course pairs that share teachers, with the Jaccard ``overlap`` of their teachers."""
    # Attach each course's teacher count up front to avoid a join on the much larger set of pairs.
    with_size_df = with_key_aggregate(
        course_teachers_df, ["course"], {"size": F.count("*")}, "teacher"
    )
    memberships_df = checkpoint(
        with_size_df.select(F.struct("course", "size").alias("sized_course"), "teacher")
    )
    shared_count = F.col("shared")
    return count_shared_members(
        memberships_df, group="sized_course", member="teacher"
    ).select(
        F.col("one.course").alias("course_a"),
        F.col("other.course").alias("course_b"),
        shared_count.alias("shared_teachers"),
        (shared_count / (F.col("one.size") + F.col("other.size") - shared_count)).alias(
            "overlap"
        ),
    )


def group_connected_courses(course_teachers_df: DataFrame) -> DataFrame:
    """Group courses into connected components linked by shared teachers.

    A component is identified by its minimum course. Each course has an edge only to the minimum
    course of each of its teachers, which gives the same components as linking every pair.
    """
    with_anchor_df = with_key_aggregate(
        course_teachers_df, ["teacher"], {"anchor": F.min("course")}, "course"
    )
    edges_df = checkpoint(with_anchor_df.groupBy("course", "anchor").count())
    components_df = find_connected_components(edges_df.select("course", "anchor")).toDF(
        "course", "root"
    )

    # Count each teacher only under their minimum course, and therefore once per component.
    teacher_count = F.when(
        F.col("course") == F.col("anchor"), F.col("count")
    ).otherwise(0)
    courses_df = (
        edges_df.groupBy("course")
        .agg(F.sum(teacher_count).alias("teachers"))
        .join(components_df, "course", "left")
        .select(
            "course", F.coalesce("root", "course").alias("group_course"), "teachers"
        )
    )
    group_sizes = {"n_courses": F.count("*"), "n_teachers": F.sum("teachers")}
    return with_key_aggregate(courses_df, ["group_course"], group_sizes, "course").drop(
        "teachers"
    )
