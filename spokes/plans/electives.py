"""Elective allocation and subject change history for the university's registration.

The allocation job serves students by GPA (highest first, unknown GPA last,
then smaller student id) and gives each its best-ranked subject with a seat
left of the subject's remaining seats. It writes three tables as one version:
the allotments, the unallotted students and the seats left per subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.operators.allocation import allocate
from spokes.operators.running import running
from spokes.session import checkpointed
from spokes.sources import read_table
from spokes.sources.snapshots import SnapshotStore, inputs_state, job_root
from spokes.sources.tables import table_path

# GPA priority level: a higher GPA gets a smaller level; unknown GPAs come last.
_NO_GPA_LEVEL = 1.0e9


#: Raise it when a rule below changes: results made by another rule are not reused.
RULES_VERSION = 1


def _made_from(spark: SparkSession, data_dir: str, *tables: str) -> dict:
    """What a result depends on; it is reused while this stays the same."""
    return {"inputs": inputs_state(spark, *[table_path(data_dir, t) for t in tables]), "rules": RULES_VERSION}


def gpa_level(gpa: F.Column) -> F.Column:
    return F.when(gpa.isNull(), F.lit(_NO_GPA_LEVEL)).otherwise(-gpa)


def allocation_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Run (or reuse) the allocation job and return its committed tables."""
    store = SnapshotStore(
        spark,
        job_root(spark, "elective_allocation", table_path(data_dir, "student_choices"), table_path(data_dir, "subjects")),
    )
    names = ["allotments", "unallotted", "seats"]
    made_from = _made_from(spark, data_dir, "student_choices", "subjects")
    version = store.latest_made_from(made_from)
    if version is None:
        rows = read_table(spark, data_dir, "student_choices")
        subjects = read_table(spark, data_dir, "subjects")
        students = rows.groupBy("student_id").agg(F.max("gpa").alias("gpa"))
        choices = (
            rows.filter(F.col("subject_id").isNotNull())
            .select("student_id", "subject_id", "preference")
            .dropDuplicates(["student_id", "subject_id"])
            .join(students, "student_id")
            .select(
                F.col("student_id").alias("student"),
                F.col("subject_id").alias("item"),
                # A choice without a rank is the least preferred.
                F.coalesce(F.col("preference"), F.lit(2**31 - 1)).alias("rank"),
                gpa_level(F.col("gpa")).alias("level"),
            )
        )
        capacity = subjects.select(F.col("subject_id").alias("item"), F.col("remaining_seats").alias("seats"))
        allotted = allocate(choices, capacity).select(
            F.col("student").alias("student_id"), F.col("item").alias("subject_id")
        )
        unallotted = students.select("student_id").join(allotted, "student_id", "left_anti")
        counts = allotted.groupBy("subject_id").agg(F.count(F.lit(1)).alias("allotted"))
        seats = subjects.join(counts, "subject_id", "left").select(
            "subject_id",
            "max_seats",
            F.coalesce("allotted", F.lit(0)).cast("bigint").alias("allotted"),
            F.greatest(F.col("remaining_seats") - F.coalesce("allotted", F.lit(0)), F.lit(0)).cast("int").alias("seats_left"),
        )
        version = (store.latest() or 0) + 1
        store.commit(version, {"allotments": allotted, "unallotted": unallotted, "seats": seats}, made_from)
    return {n: store.read(version, n) for n in names}


def elective_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per allotted student: student_id, subject_id."""
    return allocation_tables(spark, data_dir)["allotments"].select("student_id", "subject_id")


def unallotted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose choices were all full, or who made none."""
    return allocation_tables(spark, data_dir)["unallotted"].select("student_id")


def subject_seats_after_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats allotted and left per subject."""
    return allocation_tables(spark, data_dir)["seats"].select("subject_id", "max_seats", "allotted", "seats_left")


def apply_change_requests(allotments: DataFrame, requests: DataFrame) -> DataFrame:
    """History after change requests: every earlier choice invalid, one valid row per student.

    Per student, the allotment (no request id) comes first and requests follow
    in request id order. A request for the subject already held does nothing,
    and the subject held before any element is always the previous element's
    subject, so an element takes effect exactly when its subject differs from
    the previous element's. The last effective element is the valid row.
    """
    items = allotments.select("student_id", F.lit(None).cast("bigint").alias("request_id"), "subject_id").unionByName(
        requests.select("student_id", "request_id", "subject_id")
    )
    w = Window.partitionBy("student_id").orderBy(F.col("request_id").asc_nulls_first())
    effective = items.withColumn("_prev", F.lag("subject_id").over(w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("subject_id"))
    )
    last = Window.partitionBy("student_id").orderBy(F.col("request_id").desc_nulls_last())
    return effective.select(
        "student_id", "request_id", "subject_id", (F.row_number().over(last) == 1).alias("is_valid")
    )


def subject_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply subject change requests to the allotments and write the history table.

    The history is a pure function of the allotments and the requests, so a
    rerun after a stop rewrites the same table and applies no request twice.
    """
    allotments = elective_allocation(spark, data_dir)
    requests = read_table(spark, data_dir, "subject_requests")
    store = SnapshotStore(
        spark,
        job_root(
            spark, "subject_change_history",
            table_path(data_dir, "student_choices"), table_path(data_dir, "subjects"),
            table_path(data_dir, "subject_requests"),
        ),
    )
    made_from = _made_from(spark, data_dir, "student_choices", "subjects", "subject_requests")
    version = store.latest_made_from(made_from)
    if version is None:
        version = (store.latest() or 0) + 1
        store.commit(version, {"history": apply_change_requests(allotments, requests)}, made_from)
    return store.read(version, "history").select("student_id", "request_id", "subject_id", "is_valid")


def swap_electives(allotments: DataFrame, requests: DataFrame) -> DataFrame:
    """Pairs of students who hold what the other wants: student_id, from_subject, to_subject, partner_id.

    A student wants the subject of their last request. For every two subjects, those on either side queue by that
    request, and equal places swap. Places are counted over ranges, so a popular subject's queue has no task to itself.
    """
    wanted = requests.groupBy("student_id").agg(F.max(F.struct("request_id", "subject_id")).alias("last")).select(
        "student_id", F.col("last.subject_id").alias("to_subject"), F.col("last.request_id").alias("request_id")
    )
    held = allotments.select("student_id", F.col("subject_id").alias("from_subject"))
    queue = held.join(wanted, "student_id").filter("from_subject != to_subject").withColumn("one", F.lit(1))
    placed = running(queue, ["from_subject", "to_subject"], ["request_id"], sums={"place": "one"})
    others = placed.select(
        F.col("student_id").alias("partner_id"), F.col("from_subject").alias("to_subject"), F.col("to_subject").alias("from_subject"), "place"
    )
    return placed.join(others, ["from_subject", "to_subject", "place"]).select("student_id", "from_subject", "to_subject", "partner_id")


def elective_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let students swap electives with each other, and write the allotments after all swaps."""
    inputs = ["student_choices", "subjects", "subject_requests"]
    store = SnapshotStore(spark, job_root(spark, "elective_swaps", *[table_path(data_dir, t) for t in inputs]))
    made_from = _made_from(spark, data_dir, *inputs)
    version = store.latest_made_from(made_from)
    if version is None:
        allotments = elective_allocation(spark, data_dir)
        swaps = checkpointed(swap_electives(allotments, read_table(spark, data_dir, "subject_requests")))
        now = allotments.join(swaps.select("student_id", "to_subject"), "student_id", "left").select(
            "student_id", F.coalesce("to_subject", "subject_id").alias("subject_id")
        )
        version = (store.latest() or 0) + 1
        store.commit(version, {"swaps": swaps, "allotments": now}, made_from)
    return store.read(version, "swaps")
