"""Ids of one person, against a comparison of all ids.  All people here are made up."""

import random
from collections import Counter

import pytest

from viewlens.operators import identity
from viewlens.operators.components import connected_components
from viewlens.operators.identity import duplicate_people, linked_people
from viewlens.plans import jobs
from viewlens.session import saved

MASTER = "user_id long, name string, email string, social_handle string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(before + (x != y), row[j + 1] + 1, row[j] + 1)
    return row[-1]


def plain(rows):
    people = {i: [v.lower() if v is not None else None for v in (name, email, handle)] for i, name, email, handle in rows if i is not None and name is not None}
    links = {i: {} for i in people}
    for i, (name, *values) in people.items():
        for j, (other, *others) in people.items():
            same = [a is not None and a == b for a, b in zip(values, others, strict=True)]
            if i != j and any(same) and abs(len(name) - len(other)) < 2 and edits(name, other) < 2:
                links[i][j] = same
    person = {i: i for i in people}
    for i in sorted(links):
        for j in links[i]:
            if person[i] != person[j]:
                low, high = sorted((person[i], person[j]))
                person = {k: low if p == high else p for k, p in person.items()}
    sizes = Counter(person.values())
    result = set()
    for i, own in links.items():
        if own:
            evidence = "email" if not any(h for _, h in own.values()) else "handle" if not any(e for e, _ in own.values()) else "both"
            result.add((i, person[i], sizes[person[i]], len(own), evidence))
    return result


def found(master):
    links, totals = linked_people(master)
    rows = duplicate_people(links, totals).collect()
    assert len(rows) == len({r.user_id for r in rows})
    return {tuple(r) for r in rows}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_linked_ids_equal_a_comparison_of_all(spark):
    rng = random.Random(2)
    names = ["Ann", "Anne", "ann", "Nan", "Jo", "o", "", "Zoë", "Zoe", "ZOË", "Thabo", "Tabo", "Thabi", "Maximilian", "Maxmilian", None]
    pick = lambda kind, n: rng.choice([None, f"{kind}{rng.randrange(n)}", f"{kind.upper()}{rng.randrange(n)}", f"{kind}{rng.randrange(9 * n)}"])
    rows = [(i * 5 % 997, rng.choice(names), pick("mail", 60), pick("@h", 60)) for i in range(400)]
    # One address that very many ids share.
    rows += [(1000 + i, rng.choice(names), "shared@x", pick("@s", 30)) for i in range(150)] + [(None, "Ann", "mail1", None)]
    expected = plain(rows)
    assert found(spark.createDataFrame(rows, MASTER)) == expected
    assert len({r[4] for r in expected}) == 3 and len(expected) > 200


def test_planted_duplicates_are_found_and_others_left_alone(spark):
    rng = random.Random(3)
    rows, planted = [], set()
    for i in range(600):
        name = "".join(rng.choices("abcdefghij", k=rng.randrange(4, 9)))
        rows.append((2 * i, name, f"{i}@x", f"@{i}"))
        if i % 3 == 0:  # the same person once more, with a slip in the name and one value kept
            at = rng.randrange(len(name))
            slip = rng.choice([name[:at] + name[at + 1 :], name[:at] + "z" + name[at:], name[:at] + "z" + name[at + 1 :]])
            rows.append((2 * i + 1, slip, *rng.choice([(f"{i}@X", None), (None, f"@{i}"), (f"{i}@x", "@new")])))
            planted |= {2 * i, 2 * i + 1}
        elif i % 3 == 1:  # a relative who shares the address
            rows.append((2 * i + 1, "".join(rng.choices("klmnop", k=6)), f"{i}@x", None))
    assert {r[0] for r in found(spark.createDataFrame(rows, MASTER))} == planted


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_subscribers(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    master = saved(jobs.subscriber_master_job(spark, root), "master")
    rows = master.select("user_id", "name", "email", "social_handle").collect()
    assert {tuple(r) for r in jobs.duplicate_people_job(spark, root).collect()} == plain([tuple(r) for r in rows])


def test_only_values_with_several_names_are_compared(spark, monkeypatch):
    compared, close_names = [], identity._close_names
    monkeypatch.setattr(identity, "_close_names", lambda groups: compared.extend(r.name for r in groups.collect()) or close_names(groups))
    people = [(1, "Anna", "a@x.test", "@a"), (2, "Ana", "a@x.test", "@b"), (3, "Bea", "b@x.test", "@c"), (4, "Bea", "b@x.test", "@d")]  # made up for the test
    links, _ = identity.linked_people(spark.createDataFrame(people, "user_id long, name string, email string, social_handle string"))
    assert sorted(compared) == ["ana", "anna"]
    assert sorted((r.user_id, r.linked_id) for r in links.collect()) in ([(2, 1), (4, 3)], [(1, 2), (4, 3)])
