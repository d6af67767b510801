"""Profile building from source customer records: merge, attributes,
identities, audit events, file import cleaning, contact keys and type 2
address history.

Records are keyed by the stripped source customer id (``external_id``);
NULL, empty and '0' keys are rejected. "Latest" always means the greatest
(updated_at, record_id), so results never depend on storage order, and
copies of a record (same record_id) change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reachline.functions import (
    accepted_key, blank_to_null, collapse_spaces, email_norm, is_blank, parse_date_any,
    phone_delivery, phone_digits, strip, title_case,
)
from reachline.operators.common import earliest, ts

CONTACT_FIELDS = ["email", "phone", "first_name", "last_name"]


def accepted_records(records: DataFrame, key_col: str = "customer_id") -> DataFrame:
    """Records with an acceptable key, with ``external_id`` added."""
    return records.withColumn("external_id", accepted_key(key_col)).where(F.col("external_id").isNotNull())


def rejected_records(records: DataFrame, key_col: str = "customer_id") -> DataFrame:
    """Records whose key is NULL, blank or zero, with the reason."""
    k = strip(key_col)
    reason = (F.when(F.col(key_col).isNull(), "null_key").when(k == "", "blank_key")
              .when(k == "0", "zero_key"))
    return records.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def _order() -> list[Column]:
    return [F.col("updated_at"), F.col("record_id")]


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def profile_record_log(records: DataFrame) -> DataFrame:
    """The accepted records reduced to what profiles need, one row per record_id."""
    return accepted_records(records).select("external_id", "record_id", "updated_at", *CONTACT_FIELDS)


def profiles_from_log(log: DataFrame, as_of) -> DataFrame:
    """One profile per external_id: per field the last non-empty value wins.

    A single aggregation keyed on external_id, combined map-side; copies of a
    record leave every column unchanged (``records`` counts distinct ids)."""
    order = F.struct(*_order())
    aggs = [F.max_by(F.col(c), F.when(_nonempty(c), order)).alias(c) for c in CONTACT_FIELDS]
    return log.groupBy("external_id").agg(
        *aggs,
        F.min("updated_at").alias("first_record_at"),
        F.max("updated_at").alias("last_record_at"),
        F.count_distinct("record_id").alias("records"),
    ).withColumn("last_synced_at", ts(as_of))


PROFILE_COLUMNS = ["external_id", "email", "phone", "first_name", "last_name", "first_record_at",
                   "last_record_at", "records", "last_synced_at"]


def upsert_profiles(records: DataFrame, as_of) -> DataFrame:
    """Profiles built from scratch from a batch of source records."""
    return profiles_from_log(profile_record_log(records), as_of).select(*PROFILE_COLUMNS)


def merge_profiles(current_profiles: DataFrame | None, current_log: DataFrame | None,
                   new_records: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a new batch into stored profiles.

    Returns (new record log, new profiles, counts). Only keys touched by
    records not seen before are recomputed, from their full record log, so
    replaying a batch, or receiving an old record late, gives exactly the
    profiles a single batch merge would. Counts: one row with created and
    updated profile numbers."""
    incoming = profile_record_log(new_records).dropDuplicates(["record_id"])
    if current_log is not None:
        incoming = incoming.join(current_log.select("record_id"), "record_id", "left_anti")
    log = incoming if current_log is None else current_log.unionByName(incoming)
    touched = incoming.select("external_id").distinct()
    fresh = profiles_from_log(log.join(touched, "external_id", "left_semi"), as_of).select(*PROFILE_COLUMNS)
    if current_profiles is None:
        profiles = fresh
        created = touched
        updated = touched.limit(0)
    else:
        kept = current_profiles.join(touched, "external_id", "left_anti").select(*PROFILE_COLUMNS)
        profiles = kept.unionByName(fresh)
        created = touched.join(current_profiles.select("external_id"), "external_id", "left_anti")
        updated = touched.join(current_profiles.select("external_id"), "external_id", "left_semi")
    counts = created.agg(F.count(F.lit(1)).alias("created")).crossJoin(
        updated.agg(F.count(F.lit(1)).alias("updated")))
    return log, profiles, counts


# Source fields stored as attributes (everything but the core contact fields).
ATTRIBUTE_FIELDS = ["gender", "dob", "signup_date", "address", "city", "state", "country", "latitude",
                    "longitude", "is_subscribed", "lifetime_value", "source"]


def _attribute_type(dtype: str) -> str:
    if dtype == "boolean":
        return "boolean"
    if dtype in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        return "number"
    if dtype.startswith("map") or dtype.startswith("struct") or dtype.startswith("array"):
        return "json"
    return "string"


def _attribute_text(name: str, dtype: str) -> Column:
    """Attribute value text: JSON for nested values, shortest round-trip
    decimal text for doubles, plain text otherwise."""
    from reachline.operators.reshape import double_text
    if _attribute_type(dtype) == "json":
        return F.to_json(F.col(name))
    if dtype in ("double", "float"):
        return double_text(name)
    return F.col(name).cast("string")


def upsert_attributes(records: DataFrame, source_id: int = 1, fields=ATTRIBUTE_FIELDS) -> DataFrame:
    """Every non-core field as a typed (name, value) attribute per customer.

    Fields are unpivoted into rows, then one aggregation keyed on (customer,
    field) keeps the last non-NULL value and the time of the row that gave it.
    Only the field's number is shuffled; its name and type are added afterwards.
    Types follow the source column type: numbers, booleans, JSON for nested
    values, text otherwise."""
    acc = accepted_records(records)
    types = {f.name: f.dataType.simpleString() for f in acc.schema.fields}
    present = [f for f in fields if f in types]
    texts = F.array(*[_attribute_text(f, types[f]) for f in present])
    long = acc.select("external_id", *_order(), F.posexplode(texts).alias("field", "value")) \
        .where(F.col("value").isNotNull())
    of_field = lambda words: F.get(F.array(*[F.lit(w) for w in words]), F.col("field"))
    return long.groupBy("external_id", "field").agg(F.max(F.struct(*_order(), "value")).alias("last")).select(
        "external_id", of_field(present).alias("attribute_name"), F.col("last.value").alias("attribute_value"),
        of_field(_attribute_type(types[f]) for f in present).alias("attribute_type"),
        F.lit(source_id).cast("int").alias("source_connection_id"), F.col("last.updated_at").alias("updated_at"))


def merge_attributes(current: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Stored attributes with newly read ones merged in: the latest value wins,
    and the source that first gave an attribute is kept."""
    if current is None:
        return fresh
    both = current.withColumn("_new", F.lit(0)).unionByName(fresh.withColumn("_new", F.lit(1)))
    last = F.struct("updated_at", "_new")
    return both.groupBy("external_id", "attribute_name").agg(
        F.max_by("attribute_value", last).alias("attribute_value"),
        F.max_by("attribute_type", last).alias("attribute_type"),
        F.min_by("source_connection_id", "_new").alias("source_connection_id"),
        F.max("updated_at").alias("updated_at")).select(fresh.columns)


def link_identities(records: DataFrame) -> DataFrame:
    """One identity per (customer, source system); the source of the
    customer's first record is primary; source_count is repeated per row."""
    acc = accepted_records(records).withColumn(
        "source", F.coalesce(F.lower(blank_to_null("source")), F.lit("unknown")))
    per_key = acc.groupBy("external_id").agg(
        earliest(F.col("source"), *_order()).alias("first_source"),
        F.array_distinct(F.collect_set("source")).alias("sources"))
    return per_key.select(
        "external_id", F.explode("sources").alias("source"), "first_source",
        F.size("sources").alias("n")).select(
        "external_id", "source", F.col("external_id").alias("identity_value"),
        (F.col("source") == F.col("first_source")).alias("is_primary"),
        F.greatest(F.col("n"), F.lit(1)).cast("int").alias("source_count"))


def customers_by_source(identities: DataFrame, source: str) -> DataFrame:
    return identities.where(F.col("source") == source.strip().lower()) \
        .select("external_id", "source_count").distinct()


def sync_audit_events(records: DataFrame, source: str, run_id: str) -> DataFrame:
    """One 'synced_from_source' event per accepted record: 'created' for the
    first record of its key, 'updated' for the rest."""
    acc = accepted_records(records).dropDuplicates(["record_id"])
    firsts = acc.groupBy("external_id").agg(earliest(F.col("record_id"), *_order()).alias("first_id"))
    return acc.join(firsts, "external_id").select(
        "record_id", "external_id", F.lit("synced_from_source").alias("event_type"),
        F.when(F.col("record_id") == F.col("first_id"), "created").otherwise("updated").alias("action"),
        F.lit(source).alias("source"), F.lit(run_id).alias("run_id"),
        F.col("updated_at").alias("occurred_at"))


def normalize_contacts(records: DataFrame) -> DataFrame:
    """Join keys and delivery forms of email and phone per record."""
    return records.select(
        "record_id", email_norm("email").alias("email_norm"), phone_digits("phone").alias("phone_digits"),
        phone_delivery("phone").alias("phone_delivery")).dropDuplicates(["record_id"])


# Fields kept as attributes by the file import, counted when non-blank.
KEPT_FIELDS = ["gender", "dob", "signup_date", "address", "city", "state", "country", "source"]


def clean_customers(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """One clean profile per key from a raw customer file: the row with the
    smallest ``order_col`` per key; names title-cased, email normalised,
    signup date parsed by the first fitting layout."""
    acc = accepted_records(records)
    first = acc.groupBy("external_id").agg(
        F.min_by(F.struct(*[c for c in acc.columns if c != "external_id"]), F.col(order_col)).alias("r"))
    r = lambda c: F.col(f"r.{c}")
    kept = sum((F.when(~is_blank(r(c)), 1).otherwise(0) for c in KEPT_FIELDS), F.lit(0))
    return first.select(
        "external_id",
        F.coalesce(title_case(collapse_spaces(r("first_name"))), F.lit("")).alias("first_name"),
        F.coalesce(title_case(collapse_spaces(r("last_name"))), F.lit("")).alias("last_name"),
        email_norm(r("email")).alias("email"),
        blank_to_null(r("phone")).alias("phone"),
        parse_date_any(r("signup_date")).alias("signup_date"),
        kept.cast("int").alias("kept_attributes"),
    )


def kept_attribute_rows(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """The import's kept fields as (external_id, name, value) rows, non-blank only."""
    acc = accepted_records(records)
    first = acc.groupBy("external_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in KEPT_FIELDS]), F.col(order_col)).alias("r"))
    rows = first.select("external_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute_name"), strip(F.col(f"r.{c}")).alias("attribute_value"))
        for c in KEPT_FIELDS])).alias("a"))
    return rows.select("external_id", "a.attribute_name", "a.attribute_value") \
        .where(F.col("attribute_value").isNotNull() & (F.col("attribute_value") != ""))


# ---------------------------------------------------------------------------
# Type 2 history
# ---------------------------------------------------------------------------

OPEN_END = "9999-12-31 00:00:00"
ADDRESS_COLUMNS = ["address", "city", "state", "country"]


def scd2_history(records: DataFrame, key: str = "customer_id", tracked=ADDRESS_COLUMNS,
                 partitions: int | None = None) -> DataFrame:
    """Type 2 history from a change log: a new version whenever a tracked
    column differs (NULL equal to NULL) from the key's previous record.

    Copies of a record carry identical values and open nothing. Versions are
    half-open [effective_from, effective_to); the last ends at 9999-12-31.
    Neighbouring records and versions are found on a range-partitioned sort
    (``operators.ordered``), so a key with a large share of the records is
    spread over many tasks instead of one window partition."""
    from reachline.operators.ordered import running_count, with_neighbors
    order = ["updated_at", "record_id"]
    acc = accepted_records(records, key).select(
        F.col("external_id").alias(key), "record_id", "updated_at", *tracked)
    nb = with_neighbors(acc, [key], order, list(tracked), partitions)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
        same = eq if same is None else (same & eq)
    versioned = running_count(nb, [key], order, ~F.col("_has_prev") | ~same, "version")
    versions = versioned.groupBy(key, "version").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in tracked],
        F.min("updated_at").alias("effective_from"))
    linked = with_neighbors(versions.withColumn("version", F.col("version").cast("int")), [key], ["version"],
                            ["effective_from"], partitions)
    return linked.select(
        key, "version", *tracked, "effective_from",
        F.when(F.col("_has_next"), F.col("_next_effective_from")).otherwise(ts(OPEN_END)).alias("effective_to"),
        (~F.col("_has_next")).alias("is_current"))


def scd2_current(history: DataFrame) -> DataFrame:
    """Open versions (sentinel end or flagged current), marked current."""
    is_open = (F.col("effective_to") == ts(OPEN_END)) | F.coalesce(F.col("is_current"), F.lit(False))
    return history.where(is_open).drop("effective_to").withColumn("is_current", F.lit(True))


def scd2_merge(history: DataFrame, snapshot: DataFrame, as_of, key: str = "customer_id",
               tracked=ADDRESS_COLUMNS) -> DataFrame:
    """Merge one snapshot (one row per key) into a stored history.

    A key whose tracked values changed gets its open version closed at
    ``as_of`` (a time, or a column of the snapshot) and a new open version;
    unchanged keys and keys absent from the snapshot keep their open version;
    new keys start at version 1. Only open versions are joined, once."""
    end = ts(OPEN_END)
    is_open = F.col("effective_to") == end
    cols = [key, "version", *tracked, "effective_from", "effective_to", "is_current"]
    snap = snapshot.select(key, ts(as_of).alias("_at"), F.lit(True).alias("_in_snap"),
                           *[F.col(c).alias(f"_n_{c}") for c in tracked])
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    has_old = F.col("version").isNotNull()
    in_snap = F.coalesce(F.col("_in_snap"), F.lit(False))
    changed = has_old & in_snap & ~same
    old = F.struct("version", *tracked, "effective_from", F.when(changed, F.col("_at")).otherwise(end).alias("effective_to"),
                   (~changed).alias("is_current"))
    new = F.struct((F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version"),
                   *[F.col(f"_n_{c}").alias(c) for c in tracked], F.col("_at").alias("effective_from"),
                   end.alias("effective_to"), F.lit(True).alias("is_current"))
    versions = history.where(is_open).join(snap, key, "full_outer").select(key, F.explode(F.array_compact(F.array(
        F.when(has_old, old), F.when(in_snap & (~has_old | changed), new)))).alias("v")).select(key, "v.*")
    return history.where(~is_open).select(*cols).unionByName(versions)


def latest_addresses(records: DataFrame, key: str = "customer_id", tracked=ADDRESS_COLUMNS) -> DataFrame:
    """A snapshot for ``scd2_merge``: each customer's latest tracked values and when they were set."""
    latest = F.max_by(F.struct("updated_at", *tracked), F.struct(*_order()))
    return accepted_records(records, key).groupBy(F.col("external_id").alias(key)).agg(latest.alias("r")).select(key, "r.*")


def merge_identities(current: DataFrame | None, records: DataFrame, source_id: int) -> DataFrame:
    """Stored identities (one per customer and source connection) with those that
    ``records`` bring; the connection that created a customer stays the primary one."""
    fresh = accepted_records(records).select("external_id").distinct()
    known = F.lit(None).cast("boolean")
    if current is not None:
        per_customer = current.groupBy("external_id").agg(F.max(F.col("source_connection_id") == source_id).alias("_known"))
        fresh, known = fresh.join(per_customer, "external_id", "left"), F.col("_known")
    new = fresh.where(~F.coalesce(known, F.lit(False))).select(
        "external_id", F.lit(source_id).cast("int").alias("source_connection_id"), known.isNull().alias("is_primary"))
    return new if current is None else current.unionByName(new)
