"""Elective allocation and change history against one-at-a-time models."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from spokes.plans import electives


def serial_allocation(data_dir: str) -> dict[int, str]:
    """Serve students one at a time by (gpa desc, nulls last, id) -- the plain cursor loop."""
    choices = duckdb.sql(f"SELECT * FROM '{data_dir}/student_choices.parquet'").df()
    subjects = duckdb.sql(f"SELECT * FROM '{data_dir}/subjects.parquet'").df()
    seats = dict(zip(subjects.subject_id, subjects.remaining_seats))
    students = choices.groupby("student_id").gpa.max().reset_index()
    students["level"] = students.gpa.fillna(-1e18)
    students = students.sort_values(["level", "student_id"], ascending=[False, True])
    ranked = choices.dropna(subset=["subject_id"]).drop_duplicates(["student_id", "subject_id"])
    ranked = ranked.sort_values(["preference", "subject_id"])
    by_student = {k: list(g.subject_id) for k, g in ranked.groupby("student_id")}
    result = {}
    for student in students.student_id:
        for subject in by_student.get(student, []):
            if seats.get(subject, 0) > 0:
                seats[subject] -= 1
                result[int(student)] = subject
                break
    return result


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_allocation_equals_serial_order(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    got = {r.student_id: r.subject_id for r in electives.elective_allocation(spark, data_dir).collect()}
    assert got == serial_allocation(data_dir)
    unallotted = {r.student_id for r in electives.unallotted_students(spark, data_dir).collect()}
    everyone = {r[0] for r in duckdb.sql(f"SELECT DISTINCT student_id FROM '{data_dir}/student_choices.parquet'").fetchall()}
    assert unallotted == everyone - set(got)
    seats = electives.subject_seats_after_allocation(spark, data_dir).toPandas()
    counts = pd.Series(list(got.values())).value_counts()
    for row in seats.itertuples():
        assert row.allotted == counts.get(row.subject_id, 0)
        assert row.seats_left >= 0


def test_weaker_first_choice_loses_to_stronger_second_choice(spark):
    # Made-up registration: A (gpa 9) wants X then Y; B (gpa 8) wants Y; one seat each.
    choices = spark.createDataFrame(
        [(1, "X", 1, -9.0), (1, "Y", 2, -9.0), (2, "Y", 1, -8.0), (3, "X", 1, -9.5)],
        "student long, item string, rank int, level double",
    )
    capacity = spark.createDataFrame([("X", 1), ("Y", 1)], "item string, seats int")
    from spokes.operators.allocation import allocate

    got = {r.student: r.item for r in allocate(choices, capacity).collect()}
    # Student 3 (gpa 9.5) takes X, so student 1 falls back to Y and student 2 gets nothing.
    assert got == {3: "X", 1: "Y"}


def serial_history(allotments: dict[int, str], requests: list[tuple[int, int, str]]) -> set[tuple]:
    rows = [[s, None, sub, True] for s, sub in allotments.items()]
    for request_id, student, subject in sorted(requests):
        valid = [r for r in rows if r[0] == student and r[3]]
        if any(r[2] == subject for r in valid):
            continue
        for r in valid:
            r[3] = False
        rows.append([student, request_id, subject, True])
    return {tuple(r) for r in rows}


def test_change_history_equals_serial_model(spark, sf_dir):
    history = {tuple(r) for r in electives.subject_change_history(spark, sf_dir).collect()}
    allot = serial_allocation(sf_dir)
    reqs = duckdb.sql(f"SELECT request_id, student_id, subject_id FROM '{sf_dir}/subject_requests.parquet'").fetchall()
    assert history == serial_history(allot, reqs)
    valid = [r for r in history if r[3]]
    assert len(valid) == len({r[0] for r in history})


def test_change_rules_on_made_up_requests(spark):
    allot = spark.createDataFrame([(1, "A"), (2, "B")], "student_id long, subject_id string")
    # Made-up requests: a no-op, a change, a return to an old subject, an unknown student.
    reqs = spark.createDataFrame(
        [(10, 1, "A"), (11, 1, "C"), (12, 1, "A"), (13, 9, "Z"), (14, 9, "Z")],
        "request_id long, student_id long, subject_id string",
    )
    got = {tuple(r) for r in electives.apply_change_requests(allot, reqs).collect()}
    assert got == {
        (1, None, "A", False), (1, 11, "C", False), (1, 12, "A", True),
        (2, None, "B", True), (9, 13, "Z", True),
    }


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_swaps_equal_queues_served_in_turn(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    held = {r.student_id: r.subject_id for r in electives.elective_allocation(spark, data_dir).collect()}
    wanted = dict(duckdb.sql(f"SELECT student_id, subject_id FROM '{data_dir}/subject_requests.parquet' ORDER BY request_id").fetchall())
    asked = [r[0] for r in duckdb.sql(f"SELECT student_id FROM '{data_dir}/subject_requests.parquet' GROUP BY 1 ORDER BY max(request_id)").fetchall()]
    waiting, want = {}, {}
    for student in asked:
        have, like = held.get(student), wanted[student]
        if have is None or like is None or have == like:
            continue
        if other := waiting.get((like, have)):
            partner = other.pop(0)
            want[student], want[partner] = (have, like, partner), (like, have, student)
        else:
            waiting.setdefault((have, like), []).append(student)
    got = {r.student_id: tuple(r)[1:] for r in electives.elective_swaps(spark, data_dir).collect()}
    assert got == want and (want or which == "odd")


def test_popular_subject_swaps_in_order(spark):
    # Made-up students: those with even ids hold "a" and want "b"; two of the others hold "b" and want "a".
    held = spark.createDataFrame([(n, "b" if n in (1, 3) else "a") for n in (1, 3, *range(2, 60, 2))], "student_id long, subject_id string")
    asks = [(200 - n, n, "a" if n in (1, 3) else "b") for n in (1, 3, *range(2, 60, 2))] + [(5, 58, "z")]
    got = electives.swap_electives(held, spark.createDataFrame(asks, "request_id long, student_id long, subject_id string")).collect()
    assert {(r.student_id, r.partner_id) for r in got} == {(3, 58), (58, 3), (1, 56), (56, 1)}
