"""Name frequency reports and fuzzy duplicate detection for student records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spelling import min_within_one_edit
from tallyhouse.plans.staging import checkpoint, stage

# The error of a sketch with m counters is at most 3.5 / m of the total row count.
COUNTERS_PER_SURNAME = 10
# Number of tasks that merge the per-partition sketches before the final single-task merge.
SKETCH_MERGE_PARTITIONS = 256


def shared_surname_count(student: DataFrame) -> DataFrame:
    """Return one row with the number of students (not surnames) who share their exact surname with another student."""
    shared_surnames = student.groupBy("surname").count().filter("count > 1")
    return shared_surnames.selectExpr(
        "coalesce(sum(count), 0) AS students_with_duplicates"
    )


def full_namesakes(student: DataFrame) -> DataFrame:
    """Return exact full names shared by two or more students, most frequent first. Null patronymics group together."""
    name_cols = ["surname", "first_name", "patronymic"]
    name_counts = student.groupBy(name_cols).agg(F.expr("count(*) AS count_students"))
    return name_counts.filter("count_students > 1").orderBy(
        F.desc("count_students"), *name_cols
    )


def find_common_surnames(student: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return surnames held by at least one in ``one_in`` students, with approximate counts.

    Frequent-items sketches are built in a single scan, so the long tail of rare surnames is never shuffled. Counts are
    never underestimated, and any overestimate is less than half the threshold: there are no false negatives, but
    surnames slightly below the threshold may be included.
    """
    num_counters = COUNTERS_PER_SURNAME * one_in
    sketches = student.groupBy(
        F.expr(f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS}")
    ).agg(
        F.expr("count(*) AS students"),
        F.expr(f"approx_top_k_accumulate(surname, {num_counters}) AS sketch"),
    )
    # Group by an always-true key, because combining sketches in a global aggregation fails on an empty table.
    merged = sketches.groupBy(F.expr("students > 0")).agg(
        F.expr("sum(students) AS students"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "students", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(f"count * {one_in} >= students")
        .selectExpr("item AS surname", "count AS approx_students")
    )


def cluster_duplicate_students(student: DataFrame) -> DataFrame:
    """Return clusters of two or more likely duplicate records; ``cluster_id`` is the cluster's lowest student id.

    Names are trimmed and lowercased before comparison. Two records match if they have the same direction, first name
    and patronymic, and their surnames are within edit distance 1. Clusters are connected components of the match graph.

    Records with identical names are aggregated first, so exact duplicates become a single graph node.
    """
    blocking_keys = ["id_direction", "first_name", "patronymic"]
    normalized = student.filter("id_direction IS NOT NULL").selectExpr(
        "id_student",
        "id_direction",
        "lower(trim(first_name)) AS first_name",
        "lower(trim(coalesce(patronymic, ''))) AS patronymic",
        "lower(trim(surname)) AS surname",
    )
    nodes = checkpoint(
        normalized.groupBy(*blocking_keys, "surname").agg(
            F.expr("min(id_student) AS node"), F.expr("count(*) AS records")
        )
    )
    edges = min_within_one_edit(
        nodes,
        "surname",
        f"struct(node, xxhash64({', '.join(blocking_keys)}) AS part)",
        blocking_keys,
    )
    components = connected_components(
        edges.selectExpr("value.part", "value.node AS high", "lowest.node AS low")
    )

    labelled = stage(
        nodes.join(components, "node", "left")
        .filter("records > 1 OR component IS NOT NULL")
        .selectExpr(
            *blocking_keys,
            "surname",
            "records",
            "coalesce(component, node) AS cluster_id",
        )
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.expr("sum(records) AS cluster_size")
    )
    clustered = lookup_join(labelled, cluster_sizes, "cluster_id")
    members = lookup_join(
        normalized, clustered, [*blocking_keys, "surname"], bounded_by=labelled
    )
    return members.select("id_student", "cluster_id", "cluster_size")
