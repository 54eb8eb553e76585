"""Groups of persons and identity numbers, against merging them one link at a time."""

from __future__ import annotations

import random

from cellgate.plans.batch_gate import clean_baseinfo_rows
from cellgate.plans.person_identity import identity_conflicts, person_identity_conflicts


def merged(links):
    groups = []
    for link in sorted(set(links)):
        touched = [g for g in groups if any(link[0] == p or link[1] == c for p, c in g)]
        groups = [g for g in groups if g not in touched] + [set().union({link}, *touched)]
    return {min(p for p, _ in g): (sorted({p for p, _ in g}), sorted({c for _, c in g}), len(g)) for g in groups if len(g) > 1}


def rows(df):
    found = df.collect()
    assert len({r.group_id for r in found}) == len(found)
    return {r.group_id: (r.personids, r.idcards, r.links) for r in found}


def test_conflicts_of_the_tables(spark, odd):
    snapshot = spark.read.parquet(f"{odd}/person_snapshot.parquet").select("personid", "idcard").collect()
    sent = clean_baseinfo_rows(spark, odd).select("personid", "idcard").collect()
    blank = "".join(map(chr, range(33)))
    links = [(p, c) for p, c in snapshot + sent if p is not None and c is not None and c.strip(blank)]
    assert rows(person_identity_conflicts(spark, odd)) == merged(links) != {}


def test_chains_and_shared_numbers(spark):
    chain = [(i, f"c{i + d}") for i in range(40) for d in (0, 1)]
    shared = [(1000 + i, "same") for i in range(300)]
    draw = random.Random(5)
    loose = [(draw.randrange(5000, 5400), f"é{draw.randrange(400)}") for _ in range(300)]
    links = [*chain, *shared, *loose, (9000, "alone")]
    assert rows(identity_conflicts(spark.createDataFrame(sorted(set(links)), "personid bigint, idcard string"))) == merged(links)


def test_no_links(spark):
    assert identity_conflicts(spark.createDataFrame([], "personid bigint, idcard string")).collect() == []
