"""Connected components of a distributed graph, and the people they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reachline.functions import accepted_key, email_norm, phone_delivery
from reachline.functions.contacts import phone_digits
from reachline.sources.files import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``edges`` has two bigint columns ``a`` and ``b``; the result has ``node``
    and ``component`` for every node of an edge between different nodes.

    Large-star and small-star steps alternate: first every node ties its larger
    neighbours to the smallest node it sees, then its smaller ones. A group thus
    becomes a star around its smallest node in about log(diameter) rounds. Each
    step is an aggregate and a join, never a list of a node's neighbours, so a
    hub of any degree is spread over tasks. Each round is written to the shared
    folder.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    while not only_stars(links):
        either = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = either.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = either.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionAll(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v"), F.col("v")).distinct())


def only_stars(links: DataFrame) -> bool:
    """Whether every node ``u`` has one smaller neighbour ``v``, which has none."""
    ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("centre")).unionAll(
        links.select(F.col("v"), F.lit(0), F.lit(1)))
    found = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("centre").alias("centre"))
    return found.where("up > 1 or (up = 1 and centre = 1)").isEmpty()


def resolve_identities(records: DataFrame) -> DataFrame:
    """The person behind each source record: records that share a customer id, an
    email or a phone number belong together, over any number of steps.

    Records with the same three keys are first reduced to their smallest id. Every
    key value then links its records to the smallest of them, so a value shared by
    many records gives as many links, not one per pair."""
    email, phone = email_norm("email"), phone_delivery("phone")
    keys = F.struct(accepted_key("customer_id").alias("customer"), F.when(email.contains("@"), email).alias("email"),
                    F.when(F.length(phone_digits("phone")) >= 10, phone).alias("phone"))
    rows = stored(records.select("record_id", keys.alias("keys")).distinct(), "identity-keys")
    alike = rows.groupBy("keys").agg(F.min("record_id").alias("first_id"))
    values = alike.select("first_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"keys.{k}").alias("value")) for k in ("customer", "email", "phone")
    ])).alias("key")).where("key.value is not null")
    hubs = values.groupBy("key").agg(F.min("first_id").alias("hub"))
    groups = connected_components(values.join(hubs, "key").select(F.col("first_id").alias("a"), F.col("hub").alias("b")))
    # Records without any key are alike in having none; each is a person of its own.
    keyless = F.coalesce(F.col("keys.customer"), F.col("keys.email"), F.col("keys.phone")).isNull()
    people = alike.join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("keys").alias("_keys"), F.coalesce("component", "first_id").alias("person"))
    found = stored(rows.join(people, F.col("keys").eqNullSafe(F.col("_keys"))).select(
        "record_id", F.col("keys.customer").alias("customer"),
        F.when(keyless, F.col("record_id")).otherwise(F.col("person")).alias("person_id")), "identities")
    sizes = found.groupBy("person_id").agg(F.count_distinct("record_id").alias("person_records"),
                                           F.count_distinct("customer").alias("person_customer_ids"))
    return found.select("record_id", "person_id").distinct().join(sizes, "person_id").select(
        "record_id", "person_id", "person_records", "person_customer_ids")
