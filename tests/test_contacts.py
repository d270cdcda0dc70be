"""Groups of persons against a plain union of sets."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spokes.plans import contacts
from spokes.sources import read_table


def plain_groups(persons):
    top = {person: person for person, *_ in persons}

    def find(person):
        while top[person] != person:
            person = top[person]
        return person

    seen = {}
    for person, email, phone in persons:
        email, phone = (email or "").strip(" ").lower(), re.sub("[^0-9]", "", phone or "")
        for contact in [("e", email)] * (email.count("@") == 1 and email[0] != "@" != email[-1]) + [("p", phone)] * bool(phone):
            a, b = find(person), find(seen.setdefault(contact, person))
            top[max(a, b)] = min(a, b)
    groups = {person: find(person) for person in top}
    sizes = Counter(groups.values())
    return {person: (group, sizes[group]) for person, group in groups.items()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_groups_equal_plain_sets(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    persons = [tuple(r) for r in read_table(spark, folder, "persons").select("business_entity_id", "email_address", "phone_number").collect()]
    got = {r.business_entity_id: (r.group_id, r.group_size) for r in contacts.person_contact_groups(spark, folder).collect()}
    assert got == plain_groups(persons)


def test_long_chains_and_a_shared_number(spark):
    # Made-up persons: a chain in which each shares an address or a number with the next, and a crowd with one number.
    order = random.Random(4).sample(range(1, 200), 199)
    chain = [(person, f"{k // 2}@x", f"555-{(k + 1) // 2}") for k, person in enumerate(order)]
    rows = chain + [(1000 + k, "no address", "(1) 2") for k in range(300)] + [(2000, None, None), (2001, "@", "none")]
    frame = spark.createDataFrame(rows, "business_entity_id long, email_address string, phone_number string")
    got = {r.person: r.smallest for r in contacts.smallest_reachable(contacts.contact_links(frame)).collect()}
    want = plain_groups(rows)
    assert got == {person: group for person, (group, size) in want.items() if size > 1} and want[order[-1]] == (1, 199)


def test_persons_are_not_sent_whole_through_the_driver(spark, sf_dir):
    persons = read_table(spark, sf_dir, "persons")
    for frame in (contacts.contact_links(persons), contacts.person_contact_groups(spark, sf_dir)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan
