"""Profile, identity, history and rule-audience jobs over source customer records."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from reachline.functions import strip, to_double_loose
from reachline.operators import audiences as A
from reachline.operators import customers as C
from reachline.operators import gold as G
from reachline.operators import names as N
from reachline.operators import profiles as P
from reachline.operators.common import ts
from reachline.operators.graph import resolve_identities
from reachline.plans.gold import AS_OF, gold
from reachline.session import new_work_dir
from reachline.sources.files import stored
from reachline.sources.incremental import scan_incremental
from reachline.sources.tables import tables
from reachline.sources.versions import read_current, write_version

#: Records from here on come as a second run, merged into what earlier ones left.
MERGE_FROM = "2024-07-01 00:00:00"


def profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles merged from all source records (lazy)."""
    return P.upsert_profiles(tables(spark, root)("customer_records"), AS_OF)


def attributes(spark: SparkSession, root: str) -> DataFrame:
    """Typed attribute rows from all source records (lazy)."""
    return P.upsert_attributes(tables(spark, root)("customer_records"), source_id=1)


def merge_into_store(spark: SparkSession, records: DataFrame, store: str, as_of=AS_OF) -> dict:
    """Merge records into the profile store at ``store`` and write new versions
    of its record log and profiles, plus the created/updated counts."""
    log = read_current(spark, f"{store}/record_log")
    current = read_current(spark, f"{store}/profiles")
    new_log, new_profiles, counts = P.merge_profiles(current, log, records, as_of)
    # Materialise the new log first: the profiles are computed from it, and the
    # old version stays readable until the pointer moves.
    log_path = write_version(new_log, f"{store}/record_log")
    new_log = spark.read.parquet(log_path)
    touched = records.transform(P.profile_record_log).select("external_id").distinct()
    fresh = P.profiles_from_log(new_log.join(touched, "external_id", "left_semi"), as_of) \
        .select(*P.PROFILE_COLUMNS)
    if current is not None:
        fresh = current.join(touched, "external_id", "left_anti").unionByName(fresh)
    counts_path = f"{store}/merge_counts"
    counts.write.mode("append").parquet(counts_path)
    prof_path = write_version(fresh, f"{store}/profiles")
    return {"profiles": prof_path, "record_log": log_path, "counts": counts_path}


def upsert_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Merge every source record into an empty profile store; return the new version."""
    out = merge_into_store(spark, tables(spark, root)("customer_records"), new_work_dir(spark, "profiles"))
    return spark.read.parquet(out["profiles"])


def upsert_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every non-core source field as a typed attribute per customer, the latest value winning."""
    return attributes(spark, root)


def link_identities(spark: SparkSession, root: str) -> DataFrame:
    """One identity per customer and source system, with the creating source marked."""
    return P.link_identities(tables(spark, root)("customer_records"))


def customers_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Customers with an identity from the point-of-sale system."""
    return P.customers_by_source(P.link_identities(tables(spark, root)("customer_records")), "pos")


def sync_audit_events(spark: SparkSession, root: str) -> DataFrame:
    """One created/updated audit event per accepted source record."""
    return P.sync_audit_events(tables(spark, root)("customer_records"), source="crm", run_id="sync-1")


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Email and phone join keys and the phone delivery form per record."""
    return P.normalize_contacts(tables(spark, root)("customer_records"))


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 address history per customer, stored as a table version that later snapshots merge into."""
    history = P.scd2_history(tables(spark, root)("customer_records"))
    path = write_version(history, f"{new_work_dir(spark, 'address_history')}/history")
    return spark.read.parquet(path)


def merge_address_snapshot(spark: SparkSession, history_base: str, snapshot: DataFrame, as_of) -> str:
    """Merge one address snapshot (one row per customer) into the stored
    history at ``history_base``: changed open versions close at ``as_of`` and
    new ones open; absent customers stay open. Written as a new version."""
    current = read_current(spark, history_base)
    merged = P.scd2_merge(current, snapshot, as_of)
    return write_version(merged, history_base)


def scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    """Address history up to July 2024 with the addresses set since then merged in."""
    records = tables(spark, root)("customer_records")
    store = f"{new_work_dir(spark, 'address_history')}/history"
    write_version(P.scd2_history(records.where(F.col("updated_at") < ts(MERGE_FROM))), store)
    snapshot = P.latest_addresses(records.where(F.col("updated_at") >= ts(MERGE_FROM)))
    return spark.read.parquet(merge_address_snapshot(spark, store, snapshot, F.col("updated_at")))


def merge_source_run(spark: SparkSession, records: DataFrame, store: str, source_id: int, as_of=AS_OF) -> None:
    """Merge what one sync run from a source connection brought into the stored
    profiles, attributes and identities, and report what was new."""
    merge_into_store(spark, records, store, as_of)
    known = read_current(spark, f"{store}/attributes")
    before = known.count() if known is not None else 0
    merged = write_version(P.merge_attributes(known, P.upsert_attributes(records, source_id)), f"{store}/attributes")
    write_version(P.merge_identities(read_current(spark, f"{store}/identities"), records, source_id), f"{store}/identities")
    spark.createDataFrame([(source_id, spark.read.parquet(merged).count() - before)],
                          "source_connection_id int, attributes_added bigint").write.mode("append").parquet(
        f"{store}/attribute_counts")


def profile_store_merge(spark: SparkSession, root: str) -> DataFrame:
    """Customers after a sync run from one source and a later one from another: who
    created each profile, and which source gave each attribute first."""
    records = tables(spark, root)("customer_records")
    store = new_work_dir(spark, "profile_store")
    merge_source_run(spark, records.where(F.col("updated_at") < ts(MERGE_FROM)), store, 1)
    merge_source_run(spark, records.where(F.col("updated_at") >= ts(MERGE_FROM)), store, 2)
    return stored_customers(spark, store)


def stored_customers(spark: SparkSession, store: str) -> DataFrame:
    """One row per stored profile with its sources and attributes."""
    sources = read_current(spark, f"{store}/identities").groupBy("external_id").agg(
        F.count("*").cast("int").alias("source_count"),
        F.max(F.when(F.col("is_primary"), F.col("source_connection_id"))).alias("created_by"))
    fields = F.struct("attribute_name", "attribute_value", "attribute_type", "source_connection_id")
    held = read_current(spark, f"{store}/attributes").groupBy("external_id").agg(
        F.sort_array(F.collect_list(fields)).alias("attributes"))
    empty = F.array().cast(held.schema["attributes"].dataType)
    return read_current(spark, f"{store}/profiles").join(sources, "external_id").join(held, "external_id", "left").select(
        "external_id", "email", "phone", "first_name", "last_name", "source_count", "created_by",
        F.coalesce("attributes", empty).alias("attributes"))


def identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every source record, found through shared ids, emails and phones."""
    return resolve_identities(tables(spark, root)("customer_records"))


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """The open address version per customer."""
    return P.scd2_current(P.scd2_history(tables(spark, root)("customer_records")))


def customer_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Hub customers joined one-to-one to current address, contact
    preferences and recency measures; only the requested satellites."""
    layer = gold(spark, root)
    hub = G.customer_keys(layer.t("customer_records"))
    # A customer's open address version is its latest record's address.
    addr = P.latest_addresses(layer.t("customer_records")).select(F.col("customer_id").alias("_k"), "city", "country")
    out = hub.withColumn("_k", F.col("customer_id").cast("string")).join(addr, "_k", "left").drop("_k")
    out = out.join(layer.preferences().select("customer_id", "preferred_channel"), "customer_id", "left")
    out = out.join(layer.rfm().select("customer_id", "revenue_last_52_weeks"), "customer_id", "left")
    return out.select("customer_id", "city", "country", "preferred_channel", "revenue_last_52_weeks")


def incremental_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records changed after 2025-01-01 with the next checkpoint."""
    return scan_incremental(tables(spark, root)("customer_records"), "updated_at",
                            checkpoint="2025-01-01 00:00:00", force_full=False)


#: What an import expects of its inputs; a file that does not fit fails when it is read.
IMPORT_SCHEMAS = {
    "customer_records": "record_id bigint, customer_id string, first_name string, last_name string, email string, phone string, "
                        "gender string, dob string, signup_date string, address string, city string, state string, country string, "
                        "source string, updated_at timestamp",
    "support_tickets": "ticket_id string, customer_id string, sentiment string, ticket_created string",
    "shop_orders": "order_id bigint, customer_id bigint, created_at timestamp, processed_at timestamp, cancelled_at timestamp, "
                   "test boolean, financial_status string, total_price double, total_price_usd double",
    "web_events": "event_id string, customer_id bigint, event_type string, occurred_at timestamp",
}


def customer_file_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the raw customer file: clean profiles, quarantined rows, kept
    attributes, order and ticket attributes, a unified event table and a
    load report with the rows of each input that were read, belong to a known customer, or
    do not; all written under one folder."""
    folder = tables(spark, root)
    t = lambda name: spark.read.schema(IMPORT_SCHEMAS[name]).parquet(folder.path(name))
    out_dir = new_work_dir(spark, "customer_import")
    records = t("customer_records")
    clean = P.clean_customers(records)
    clean.write.parquet(f"{out_dir}/profiles")
    P.rejected_records(records).write.parquet(f"{out_dir}/quarantine")
    P.kept_attribute_rows(records).write.parquet(f"{out_dir}/kept_attributes")
    stored = spark.read.parquet(f"{out_dir}/profiles")
    known = C.known_customer_ids(stored)
    totals = C.customer_order_totals(known, t("shop_orders"))
    support = C.support_summary(t("support_tickets"))
    order_attrs = totals.select(F.col("customer_id").cast("string").alias("external_id"), F.explode(F.array(
        F.struct(F.lit("lifetime_value").alias("attribute_name"),
                 F.col("lifetime_value").cast("string").alias("attribute_value")),
        F.struct(F.lit("order_count").alias("attribute_name"),
                 F.col("order_count").cast("string").alias("attribute_value")))).alias("a"))
    ticket_attrs = support.join(stored.select(F.col("external_id").alias("customer_key")), "customer_key",
                                "left_semi").select(F.col("customer_key").alias("external_id"), F.explode(F.array(
        F.struct(F.lit("ticket_count").alias("attribute_name"),
                 F.col("tickets").cast("string").alias("attribute_value")),
        F.struct(F.lit("top_sentiment").alias("attribute_name"),
                 F.col("top_sentiment").alias("attribute_value")))).alias("a"))
    order_attrs.select("external_id", "a.*").unionByName(ticket_attrs.select("external_id", "a.*")) \
        .write.parquet(f"{out_dir}/derived_attributes")
    C.unify_events(known, t("shop_orders"), t("support_tickets"), t("web_events")) \
        .write.parquet(f"{out_dir}/events")
    known_keys = stored.select(F.col("external_id").alias("_key"))
    reports = [records.select(F.lit("customer_records").alias("input"), P.accepted_key("customer_id").isNotNull().alias("loaded"))]
    for name in ("shop_orders", "support_tickets", "web_events"):
        key = strip(F.col("customer_id").cast("string")).alias("_key")
        reports.append(t(name).select(key).join(known_keys.withColumn("_known", F.lit(True)), "_key", "left").select(
            F.lit(name).alias("input"), F.col("_known").isNotNull().alias("loaded")))
    reduce(DataFrame.unionByName, reports).groupBy("input").agg(
        F.count("*").alias("rows_read"), F.count_if("loaded").alias("rows_loaded"),
        F.count_if(~F.col("loaded")).alias("rows_rejected")).write.parquet(f"{out_dir}/load_report")
    return stored


# ---------------------------------------------------------------------------
# Flat rules and rule audiences
# ---------------------------------------------------------------------------

def rule_equality(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose last name is exactly 'Fenwick'."""
    p = profiles(spark, root)
    return p.where(A.strictly_true(A.rule_predicate(F.col("last_name"), "equals", "Fenwick"))).select("external_id")


def rule_text(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose email ends with '@example.net', ignoring case."""
    p = profiles(spark, root)
    return p.where(A.strictly_true(A.rule_predicate(F.col("email"), "ends_with", "@example.net"))) \
        .select("external_id")


def rule_list(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose first name is in a comma-separated list."""
    p = profiles(spark, root)
    return p.where(A.strictly_true(A.rule_predicate(F.col("first_name"), "in_list", "Zoë, Søren ,Keiko"))) \
        .select("external_id")


def rule_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with 52-week revenue between 200 and 1,000."""
    r = gold(spark, root).rfm()
    return r.where(A.strictly_true(A.rule_predicate(F.col("revenue_last_52_weeks"), "between", 200, 1000))) \
        .select("customer_id", "revenue_last_52_weeks")


def rule_date(spark: SparkSession, root: str) -> DataFrame:
    """Buyers whose last order is within 90 days of the as-of date."""
    r = gold(spark, root).rfm()
    return r.where(A.strictly_true(A.rule_predicate(F.col("last_order_date"), "last_n_days", 90, as_of=AS_OF))) \
        .select("customer_id", "last_order_date")


def rule_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose subscription attribute reads as true."""
    a = attributes(spark, root).where(F.col("attribute_name") == "is_subscribed")
    return a.where(A.strictly_true(A.rule_predicate(F.col("attribute_value"), "is_true"))) \
        .select("external_id", "attribute_value")


def rule_empty(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose date-of-birth attribute is present but empty."""
    a = attributes(spark, root).where(F.col("attribute_name") == "dob")
    return a.where(A.strictly_true(A.rule_predicate(F.col("attribute_value"), "is_empty"))).select("external_id")


def audience_rules(spark: SparkSession, root: str) -> DataFrame:
    """Profile rule on email AND attribute rules on lifetime value and country."""
    rules = [
        {"field": "email", "operator": "ends_with", "value": "@example.org"},
        {"field": "lifetime_value", "operator": "greater_than", "value": 100, "numeric": True},
        {"field": "country", "operator": "not_equals", "value": "US"},
    ]
    return A.audience_rules(profiles(spark, root), attributes(spark, root), rules, "AND").select("external_id")


def audience_attribute_match(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a silver loyalty row and a total-orders row of at least 5."""
    rules = [
        {"field": "loyalty_tier", "operator": "equals", "value": "silver"},
        {"field": "total_orders", "operator": "greater_than_or_equals", "value": 5, "numeric": True},
    ]
    return A.attribute_match(tables(spark, root)("customer_attributes"), rules, key="customer_id")


def rule_view(profiles: DataFrame) -> DataFrame:
    """Profiles with the columns that saved rules can name."""
    return profiles.withColumns({"first_seen_at": F.col("first_record_at"), "last_seen_at": F.col("last_record_at")})


def loose_number(value: F.Column) -> F.Column:
    """Text with thousands separators as a double; NULL if unreadable or NaN."""
    v = to_double_loose(value.cast("string"))
    return F.when(~F.isnan(v), v)


def rule_memberships(spark: SparkSession, root: str) -> tuple[DataFrame, dict[int, str]]:
    """Members of every active saved rule audience, and the audiences that failed.

    Audience definitions are a small configuration table."""
    defs = tables(spark, root)("audience_defs").where(
        "status = 'active' and source_type = 'legacy' and filter_config is not null").select("segment_id", "filter_config")
    return A.rule_audiences(rule_view(profiles(spark, root)), attributes(spark, root),
                            {int(r["segment_id"]): r["filter_config"] for r in defs.collect()}, AS_OF,
                            numeric_names=("lifetime_value", "latitude", "longitude"), number=loose_number)


def store_memberships(members: DataFrame, audiences: DataFrame, broken: dict[int, str], as_of) -> DataFrame:
    """Write membership rows and a report with each audience's member count, or the
    error that made it fail; return the stored members."""
    spark = members.sparkSession
    work = new_work_dir(spark, "memberships")
    members.write.parquet(f"{work}/members")
    stored = spark.read.parquet(f"{work}/members")
    errors = spark.createDataFrame(sorted(broken.items()), "segment_id int, error string")
    counts = stored.groupBy("segment_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    audiences.select(F.col("segment_id").cast("int").alias("segment_id")).join(counts, "segment_id", "left").join(
        errors, "segment_id", "left").select(
        "segment_id", F.when(F.col("error").isNull(), F.coalesce("estimated_count", F.lit(0))).alias("estimated_count"),
        "error", ts(as_of).alias("refreshed_at")).write.parquet(f"{work}/report")
    return stored


def audience_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Members of every active saved rule audience, with a stored report of their numbers."""
    members, broken = rule_memberships(spark, root)
    evaluated = tables(spark, root)("audience_defs").where(
        "status = 'active' and source_type = 'legacy' and filter_config is not null")
    return store_memberships(members, evaluated, broken, AS_OF)


#: Saved audiences over profile fields and attributes, as users write them; the last one
#: names an operator that does not exist.
RULE_AUDIENCES = {
    1: {"filters": [{"field": "lifetime_value", "operator": "is_not_empty"},
                    {"field": "country", "operator": "in_list", "value": "US, CA"}]},
    2: {"filters": [{"field": "lifetime_value", "operator": "between", "value": 100, "value2": 500}]},
    3: {"logic": "OR", "filters": [{"field": "city", "operator": "starts_with", "value": "ta"},
                                   {"field": "city", "operator": "not_contains", "value": "e"}]},
    4: {"filters": [{"field": "is_subscribed", "operator": "is_false"}, {"field": "phone", "operator": "is_not_empty"}]},
    5: {"filters": [{"field": "last_seen_at", "operator": "last_n_days", "value": 90}]},
    6: {"filters": [{"field": "source", "operator": "not_in_list", "value": "pos, import_csv"}]},
    7: {"filters": [{"field": "gender", "operator": "sounds_like", "value": "f"}]},
}


def saved_rule_audiences(spark: SparkSession, root: str) -> DataFrame:
    """Members of seven saved audiences with rules on any field; the broken one has none
    and stands in the stored report with its error."""
    members, broken = A.rule_audiences(rule_view(profiles(spark, root)), attributes(spark, root),
                                       {k: json.dumps(v) for k, v in RULE_AUDIENCES.items()}, AS_OF)
    audiences = spark.createDataFrame([(k,) for k in RULE_AUDIENCES], "segment_id int")
    return store_memberships(members, audiences, broken, AS_OF).select(F.col("segment_id").alias("audience"), "external_id")


def pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """Profiles without contacts and with a salted hash instead of the id."""
    return C.pseudonymize(profiles(spark, root), salt="pepper-2025")


def customer_search(spark: SparkSession, root: str) -> DataFrame:
    """Second page of profiles matching 'fenwick', with the total match count."""
    p = profiles(spark, root)
    out = C.customer_search(p, "fenwick", ["external_id", "email", "phone", "first_name", "last_name"],
                            [F.col("last_record_at").desc_nulls_last(), F.col("external_id").asc()],
                            page=2, page_size=50)
    return out.select("external_id", "email", "first_name", "last_name", "last_record_at",
                      F.col("position").cast("int"), "total")


def customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value and order count per known customer, also stored as number attributes."""
    known = C.known_customer_ids(profiles(spark, root))
    totals = C.customer_order_totals(known, tables(spark, root)("shop_orders"))
    work = new_work_dir(spark, "order_totals")
    totals.write.parquet(f"{work}/totals")
    stored = spark.read.parquet(f"{work}/totals")
    stored.select("customer_id", F.explode(F.array(
        F.struct(F.lit("lifetime_value").alias("attribute_name"),
                 F.format_string("%.2f", "lifetime_value").alias("attribute_value")),
        F.struct(F.lit("order_count").alias("attribute_name"),
                 F.col("order_count").cast("string").alias("attribute_value")))).alias("a")) \
        .select("customer_id", "a.*", F.lit("number").alias("attribute_type")) \
        .write.parquet(f"{work}/attributes")
    return stored


def support_summary(spark: SparkSession, root: str) -> DataFrame:
    """Ticket count and most common sentiment per customer key."""
    return C.support_summary(tables(spark, root)("support_tickets"))


def unify_events(spark: SparkSession, root: str) -> DataFrame:
    """One event timeline of orders, tickets and clicks for known customers."""
    t = tables(spark, root)
    known = C.known_customer_ids(profiles(spark, root))
    return C.unify_events(known, t("shop_orders"), t("support_tickets"), t("web_events"))


def customer_store_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each customer's location to each store they bought from."""
    t = tables(spark, root)
    return C.customer_store_distance(t("customer_records"), t("shop_orders"), t("stores"))


def nearest_store(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's nearest store that is open."""
    t = tables(spark, root)
    places = C.latest_places(t("customer_records").where(C.valid_place())).select("customer_id", "loc.*")
    day = F.to_date(ts(AS_OF))
    is_open = (F.col("opened_on") <= day) & (F.col("closed_on").isNull() | (F.col("closed_on") > day))
    return C.nearest_store(places, t("stores").where(is_open & C.valid_place()))


def customer_detail(spark: SparkSession, root: str) -> DataFrame:
    """One nested detail record per customer."""
    t = tables(spark, root)
    return C.customer_detail(profiles(spark, root), t("customer_attributes"),
                             P.link_identities(t("customer_records")), t("web_events"), event_limit=50)


def redact_text(spark: SparkSession, root: str) -> DataFrame:
    """Support ticket notes with emails and known customer names masked."""
    t = tables(spark, root)
    out = C.redact_text(t("support_tickets"), "ticket_id", "notes", C.known_name_tokens(t("customer_records")))
    return out


def unknown_name_redaction(spark: SparkSession, root: str) -> DataFrame:
    """Ticket notes with emails and all people's names masked, though only customers up to
    the letter L are known by name. What was learned is stored, with recall and precision
    on the names that were not known."""
    t = tables(spark, root)
    early = F.upper(F.substring(F.trim("last_name"), 1, 1)).between("A", "L")
    records = t("customer_records")
    tickets = t("support_tickets")
    texts = stored(N.with_known_names(tickets, "ticket_id", "notes", C.known_name_tokens(records.where(early))), "notes")
    tagger = N.learn_names(texts, "ticket_id")
    work = new_work_dir(spark, "names")
    tagger.save(spark, f"{work}/tagger.json")
    found = stored(texts.select("ticket_id", "text", N.mask_names(F.col("text"), F.col("names"), tagger).alias("m")), "masked")
    # Words of names that were not known, and how many of them are left; ordinary words that are gone.
    later = C.known_name_tokens(records.where(~early)).select(F.lower("name").alias("word")).distinct()
    words = lambda c: F.split(F.lower(F.regexp_replace(c, "<[A-Z_]+>", " ")), r"[^\p{L}\p{M}'’-]+")
    told = found.select("ticket_id", F.explode(F.array_distinct(words("text"))).alias("word"), words("m.text").alias("rest")).where(
        "word <> ''").withColumn("gone", ~F.array_contains("rest", F.col("word")))
    known = C.known_name_tokens(records.where(early)).select(F.lower("name").alias("word")).distinct()
    held_out = told.join(known, "word", "left_anti").join(later.withColumn("name", F.lit(True)), "word", "left")
    both = F.count_if(F.col("name") & F.col("gone"))
    held_out.agg((both / F.count_if("name")).alias("recall"), (both / F.count_if("gone")).alias("precision")).write.parquet(f"{work}/report")
    return found.select("ticket_id", F.col("m.text").alias("redacted_notes"), "m.persons")
