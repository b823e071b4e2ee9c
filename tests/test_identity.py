import random

from carespark.operators.identity import connected_groups, link_registrations


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_groups_equal_those_of_union_find(spark):
    rng = random.Random(5)
    order = rng.sample(range(300), 300)
    links = list(zip(order, order[1:]))  # one long chain in random order
    links += [(k, k + 1) for k in range(1000, 1400)]  # one in ascending order
    links += [(5000, k) for k in range(4000, 4100)]  # a star
    links += [(rng.randrange(6000, 6400), rng.randrange(6000, 6400)) for _ in range(250)] + links[:5] + [(7, 7)]
    found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert found == union_find(nodes, links)


REGISTRATIONS = "record_id string, birthdate date, first string, last string, ssn string"


def test_registrations_match_by_number_or_name_and_chain(spark):
    # Invented people.
    rows = [
        ("a", "1990-01-01", "Ann", "Lee", "1"), ("b", "1990-01-01", " ANN ", "lee", None), ("c", "1990-01-01", "Ann", "Leeson", "1"),
        ("d", "1990-01-01", "ann", "leeson", None), ("e", "1991-01-01", "Ann", "Lee", "1"), ("f", "1990-01-01", None, "Lee", None),
        ("g", "1990-01-01", None, "Lee", None), ("h", None, "Ann", "Lee", "1"), ("i", "1990-01-01", "AnnLee", "", None),
    ]
    frame = spark.createDataFrame(rows, "record_id string, birthdate string, first string, last string, ssn string")
    found = {r.record_id: (r.person_id, r.registrations) for r in link_registrations(frame.withColumn("birthdate", frame.birthdate.cast("date"))).collect()}
    assert found == {**{k: ("a", 4) for k in "abcd"}, **{k: (k, 1) for k in "efghi"}}
    assert link_registrations(spark.createDataFrame([], REGISTRATIONS)).collect() == []


def test_a_very_common_name_makes_no_pairs(spark):
    rows = spark.range(20_000).selectExpr("lpad(id, 6, '0') record_id", "DATE'2000-01-01' birthdate", "'Sam' first", "'Poe' last", "CAST(NULL AS STRING) ssn")
    found = link_registrations(rows).groupBy("person_id", "registrations").count().collect()
    assert [tuple(r) for r in found] == [("000000", 20_000, 20_000)]
