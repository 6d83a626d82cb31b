"""Registrations of one person under different spellings, against comparing all pairs."""

from __future__ import annotations

import random

from tallyframe.plans.people import match_people


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_people_equal_all_pairs(spark):
    # Names made up for the test, from few letters, so that many are one edit apart.
    pick = random.Random(4)
    rows = [(i, "".join(pick.choices("aBé ", k=pick.randint(0, 7))), f"200{pick.randint(0, 3)}-01-01") for i in range(-60, 90)]
    rows += [(100, "Ann", None), (101, "Ann", None), (102, None, "2001-01-01"), (103, None, "2001-01-01")]
    person = {row[0]: row[0] for row in rows}
    names = {i: (" ".join(name.lower().split()), day) for i, name, day in rows if name is not None and day}
    changed = True
    while changed:
        changed = False
        for a, (name, day) in names.items():
            for b, (other, other_day) in names.items():
                if day == other_day and person[a] < person[b] and one_edit_apart(name, other):
                    person[b], changed = person[a], True
    citizens = spark.createDataFrame(rows, "id bigint, full_name string, birth_date string")
    got = {r.id: (r.person_id, r.registrations) for r in match_people(citizens).collect()}
    sizes = list(person.values())
    assert got == {i: (root, sizes.count(root)) for i, root in person.items()}
    assert len(set(sizes)) > 20
