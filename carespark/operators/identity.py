"""Record linkage: registrations that belong to one person.

Registrations match on a birth date together with an identity number or a full name, and
matches chain: whoever is linked through others is the same person. Registrations that
share a key are all tied to the first of them instead of to each other, so a very common
name makes as many links as it has registrations. The links then form a graph, which is
contracted until no links are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.sources.tables import written


def _followed(parents: DataFrame) -> DataFrame:
    """``parents`` (node, parent) with each parent replaced by the last one of its chain.

    Every round doubles the steps taken, so a chain of a million takes twenty.
    """
    while True:
        above = parents.where("node <> parent").select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        further = written(parents.join(above, "parent", "left").select("node", "parent", "next"), "parents")
        parents = further.select("node", F.coalesce("next", "parent").alias("parent"))
        if further.where("next IS NOT NULL").isEmpty():
            return parents


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for all nodes of ``links`` (a, b).

    Each round merges every node into its smallest neighbour and keeps only the links
    between merged groups. Minima are combined before the shuffle, so no node's links are
    ever gathered.
    """
    links = written(links.where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.min("other").alias("other"))
        parents = _followed(written(least.select("node", F.least("node", "other").alias("parent")), "parents"))
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            merged = parents.select(F.col("node").alias("root"), "parent")
            roots = roots.join(merged, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        roots = written(roots, "roots")
        one, other = (parents.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_parent")) for c in "ab")
        merged = links.join(one, "a").join(other, "b").where("a_parent <> b_parent")
        links = written(merged.select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")).distinct(), "links")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def link_registrations(registrations: DataFrame) -> DataFrame:
    """The person of each of ``registrations`` (record_id, birthdate, first, last, ssn).

    Two registrations match if their birth dates are equal and either their identity
    numbers are, or first and last name are, ignoring case and surrounding spaces. NULL
    equals nothing. A person's id is their smallest record id. One row per registration:
    record_id, person_id and the number of registrations of that person.
    """
    name = lambda c: F.lower(F.trim(F.col(c)))
    keys = F.array(
        F.when(F.col("ssn").isNotNull(), F.struct("birthdate", F.col("ssn").alias("one"), F.lit(None).cast("string").alias("two"))),
        F.when(
            F.col("first").isNotNull() & F.col("last").isNotNull(),
            F.struct("birthdate", name("first").alias("one"), name("last").alias("two")),
        ),
    )
    keyed = (
        registrations.where("birthdate IS NOT NULL")
        .select("record_id", F.explode(keys).alias("key"))
        .where("key IS NOT NULL")
        .select("record_id", F.to_json("key").alias("key"))
    )
    first = keyed.groupBy("key").agg(F.min("record_id").alias("first"), F.max("record_id").alias("last")).where("first <> last")
    groups = connected_groups(keyed.join(first, "key").select(F.col("first").alias("a"), F.col("record_id").alias("b")))
    found = (
        registrations.select("record_id")
        .join(groups.withColumnRenamed("node", "record_id"), "record_id", "left")
        .select("record_id", F.coalesce("root", "record_id").alias("person_id"))
    )
    sizes = found.groupBy("person_id").agg(F.count("*").alias("registrations"))
    return found.join(sizes, "person_id").select("record_id", "person_id", "registrations")
