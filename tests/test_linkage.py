"""Record linkage against a brute-force rendering on made-up patient records."""

from __future__ import annotations

from itertools import combinations

from cohortlens.operators import linkage as L

# Made-up records: chains through regnum and pin, NULLs, and a pin that differs only by a lost zero.
PATIENTS = [
    (1, 100, "01234567890"), (2, 100, None), (3, None, "01234567890"), (4, 200, "1234567890"),
    (5, 300, "55555555555"), (6, 301, "55555555555"), (7, 301, None), (8, None, None),
    (9, 400, "77777777777"), (10, 400, "77777777777"), (11, None, "88888888888"),
]


def _df(spark):
    return spark.createDataFrame(PATIENTS, "patientid bigint, regnum bigint, pin string")


def brute_pairs():
    out = {}
    for (a, ra, pa), (b, rb, pb) in combinations(sorted(PATIENTS), 2):
        keys = [k for k, x, y in (("regnum", ra, rb), ("pin", pa, pb)) if x is not None and x == y]
        if keys:
            out[(a, b)] = "both" if len(keys) == 2 else keys[0]
    return out


def brute_groups():
    parent = {p: p for p, _, _ in PATIENTS}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b) in brute_pairs():
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {p: find(p) for p in parent}


def test_duplicate_pairs(spark):
    got = {(r[0], r[1]): r[2] for r in L.duplicate_registrations(_df(spark)).collect()}
    assert got == brute_pairs()


def test_identity_groups(spark):
    got = {r["patientid"]: r["group_id"] for r in L.identity_groups(_df(spark)).collect()}
    assert got == brute_groups()


def test_identity_groups_do_not_depend_on_order(spark):
    shuffled = spark.createDataFrame(list(reversed(PATIENTS)), "patientid bigint, regnum bigint, pin string")
    got = {r["patientid"]: r["group_id"] for r in L.identity_groups(shuffled.repartition(3)).collect()}
    assert got == brute_groups()
