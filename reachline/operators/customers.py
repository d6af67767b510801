"""Customer-level jobs over profiles, attributes, tickets and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reachline.functions import parse_date_any, strip, whole_positive_int
from reachline.operators.common import broadcast_if_small


def pseudonymize(df: DataFrame, salt: str, drop_cols=("email", "phone"), id_col: str = "external_id",
                 anon_col: str = "anon_id") -> DataFrame:
    """Drop contact columns and replace the id with 'anon_' and the first 12
    hex digits of SHA-256 of 'salt:id'; a NULL id stays NULL."""
    anon = F.when(F.col(id_col).isNotNull(),
                  F.concat(F.lit("anon_"),
                           F.substring(F.sha2(F.concat(F.lit(salt + ":"), F.col(id_col).cast("string")), 256), 1, 12)))
    rest = [c for c in df.columns if c not in set(drop_cols) | {id_col}]
    return df.select(anon.alias(anon_col), *rest)


def customer_search(profiles: DataFrame, search: str, columns: list[str], order: list[Column],
                    page: int = 1, page_size: int = 50) -> DataFrame:
    """Case-insensitive literal substring search, sorted and paged, with the
    total match count on every row. The page is a bounded top-k of
    ``page * page_size`` rows; the count is one global aggregate."""
    needle = search.lower()
    hit = None
    for c in columns:
        h = F.coalesce(F.lower(F.col(c).cast("string")).contains(needle), F.lit(False))
        hit = h if hit is None else (hit | h)
    matches = profiles.where(hit)
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    top = matches.orderBy(*order).limit(page * page_size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("position") > (page - 1) * page_size).crossJoin(total)


def customer_order_totals(known_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and lifetime value (NULL or NaN amounts count 0 but still
    count as orders), rounded half up to 2 places, per known customer."""
    amount = F.coalesce(F.nanvl(F.col("total_price_usd"), F.lit(0.0)), F.lit(0.0))
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(amount).alias("_ltv"))
    return per.join(known_ids, "customer_id", "left_semi").select(
        "customer_id", "order_count", F.round("_ltv", 2).alias("lifetime_value"))


def support_summary(tickets: DataFrame, key_col: str = "customer_id") -> DataFrame:
    """Ticket count and most common non-empty sentiment per customer key.

    Grouping by (key, sentiment) first keeps the per-key work to a handful of
    sentiment rows; the winner is the most tickets, ties to the sentiment
    whose first ticket id is smallest."""
    k = strip(key_col)
    staged = tickets.select(k.alias("customer_key"), "ticket_id", "sentiment") \
        .where(F.col("customer_key").isNotNull() & (F.col("customer_key") != ""))
    per_sent = staged.groupBy("customer_key", "sentiment").agg(
        F.count_distinct("ticket_id").alias("n"), F.min("ticket_id").alias("first_ticket"))
    valid = F.col("sentiment").isNotNull() & (F.col("sentiment") != "")
    best = F.min(F.when(valid, F.struct((-F.col("n")).alias("neg_n"), F.col("first_ticket"), F.col("sentiment"))))
    out = per_sent.groupBy("customer_key").agg(F.sum("n").alias("tickets"), best.alias("b"))
    return out.select("customer_key", F.col("tickets").cast("bigint"), F.col("b.sentiment").alias("top_sentiment"))


def known_customer_ids(profiles: DataFrame, id_col: str = "external_id") -> DataFrame:
    """Profile ids that are whole positive numbers, as bigint ``customer_id``."""
    return profiles.select(whole_positive_int(id_col).alias("customer_id")) \
        .where(F.col("customer_id").isNotNull()).distinct()


def unify_events(known: DataFrame, orders: DataFrame, tickets: DataFrame, clicks: DataFrame,
                 order_cap: int = 10, click_cap: int = 5) -> DataFrame:
    """One event timeline for known customers: their first ``order_cap``
    orders, every support ticket, and their first ``click_cap`` clicks.

    The per-customer caps are row_number windows with a limit, which Spark
    plans as a partial top-k before the shuffle, so a customer with many
    orders or clicks sends at most the cap per task. The caps come before the
    join with known customers for that reason."""
    o = orders
    wo = Window.partitionBy("customer_id").orderBy("created_at", "order_id")
    o = o.withColumn("_n", F.row_number().over(wo)).where(F.col("_n") <= order_cap).join(
        known, "customer_id", "left_semi").select(
        "customer_id", F.lit("order_placed").alias("event_type"), F.lit("commerce").alias("event_category"),
        F.col("order_id").cast("string").alias("source_id"), F.col("created_at").alias("occurred_at"))
    known_text = known.select(F.col("customer_id"), F.col("customer_id").cast("string").alias("_k"))
    t = tickets.select(strip("customer_id").alias("_k"), "ticket_id", "ticket_created") \
        .dropDuplicates(["ticket_id"]).join(known_text, "_k").select(
        "customer_id", F.lit("support_ticket").alias("event_type"), F.lit("support").alias("event_category"),
        F.col("ticket_id").alias("source_id"),
        F.to_timestamp(parse_date_any("ticket_created")).alias("occurred_at"))
    c = clicks.where(F.lower(F.col("event_type")) == "click") \
        .groupBy("customer_id", "event_id").agg(F.min("occurred_at").alias("occurred_at"))
    wc = Window.partitionBy("customer_id").orderBy("occurred_at", "event_id")
    c = c.withColumn("_n", F.row_number().over(wc)).where(F.col("_n") <= click_cap).join(
        known, "customer_id", "left_semi").select(
        "customer_id", F.lit("web_click").alias("event_type"), F.lit("engagement").alias("event_category"),
        F.col("event_id").alias("source_id"), "occurred_at")
    return o.unionByName(t).unionByName(c)


EARTH_RADIUS_MI = 3961.0
KM_PER_MI = 1.60934


def haversine_mi(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles (radius 3,961 miles)."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))


def latest_places(records: DataFrame) -> DataFrame:
    """``loc``, the coordinates of each customer's newest record."""
    return records.select(whole_positive_int("customer_id").alias("customer_id"), "latitude", "longitude", "updated_at", "record_id") \
        .where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("updated_at", "record_id")).alias("loc"))


def customer_store_distance(records: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Distance from each customer's latest known location to each store they
    bought from. Stores are a small dimension, broadcast when small."""
    loc = latest_places(records.where("latitude is not null and longitude is not null"))
    pairs = orders.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id", "store_id").distinct()
    st = broadcast_if_small(stores.select("store_id", F.col("latitude").alias("s_lat"),
                                          F.col("longitude").alias("s_lon")))
    d = haversine_mi(F.col("loc.latitude"), F.col("loc.longitude"), F.col("s_lat"), F.col("s_lon"))
    return pairs.join(st, "store_id").join(loc, "customer_id").select(
        "customer_id", "store_id", d.alias("distance_mi"), (d * KM_PER_MI).alias("distance_km"))


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
EMAIL_TOKEN = "<EMAIL_ADDRESS>"
PERSON_TOKEN = "<PERSON>"


def known_name_tokens(records: DataFrame) -> DataFrame:
    """Distinct first and last name words of known customers."""
    names = records.select(F.explode(F.array(strip("first_name"), strip("last_name"))).alias("n"))
    return names.select(F.explode(F.split(F.col("n"), r"\s+")).alias("name")).where("name <> ''").distinct()


def redact_text(df: DataFrame, key: str, text_col: str, names: DataFrame) -> DataFrame:
    """Replace email addresses and known person names in free text with
    placeholders, and count both.

    Words of each text are joined against the name list (a shuffle join, or
    a broadcast when the list's size estimate is small); the matched names of
    one text become one pattern applied to that text only. Case is ignored,
    except for names of one letter, which would match ordinary words."""
    folded = F.when(F.length("name") > 1, F.lower("name")).otherwise(F.col("name"))
    names = names.select(folded.alias("name")).distinct()
    texts = df.select(key, text_col).dropDuplicates([key])
    no_email = F.regexp_replace(F.col(text_col), EMAIL_PATTERN, EMAIL_TOKEN)
    staged = texts.select(key, text_col, no_email.alias("_t"),
                          F.coalesce(F.regexp_count(F.col(text_col), F.lit(EMAIL_PATTERN)), F.lit(0))
                          .alias("emails_found"))
    tokens = staged.select(key, F.explode(F.array_distinct(F.split("_t", r"[^\p{L}\p{M}'-]+"))).alias("name")).select(key, folded.alias("name")).distinct()
    hits = tokens.join(broadcast_if_small(names), "name").groupBy(key).agg(
        F.array_sort(F.collect_set("name")).alias("_names"))
    quoted = F.transform("_names", lambda n: F.concat(
        F.when(F.length(n) > 1, r"(?iu:\Q").otherwise(r"(?:\Q"), n, F.lit(r"\E)")))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}'-])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![\p{L}\p{M}'-])"))
    j = staged.join(hits, key, "left")
    has = F.col("_names").isNotNull()
    redacted = F.when(has, F.regexp_replace(F.col("_t"), pattern, PERSON_TOKEN)).otherwise(F.col("_t"))
    return j.select(key, redacted.alias("redacted_text"), F.col("emails_found").cast("bigint"),
                    F.coalesce(F.when(has, F.regexp_count(F.col("_t"), pattern)), F.lit(0)).cast("bigint")
                    .alias("names_found"))


def customer_detail(profiles: DataFrame, attributes: DataFrame, identities: DataFrame, events: DataFrame,
                    event_limit: int = 50) -> DataFrame:
    """One nested record per customer: profile, latest value per attribute,
    identities and the newest events with their source names.

    Every nested list is bounded: one entry per attribute name, per source
    system, and at most ``event_limit`` events (a per-task top-k)."""
    p = profiles.withColumn("customer_id", whole_positive_int("external_id"))
    attrs = attributes.groupBy("customer_id", "attribute_name").agg(
        F.max_by(F.struct("attribute_value", "attribute_type", "source_connection_id", "updated_at"),
                 F.struct("updated_at", "id")).alias("a")) \
        .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(
            "attribute_name", "a.attribute_value", "a.attribute_type", "a.source_connection_id", "a.updated_at")))
            .alias("attributes"))
    ltv_names = ["lifetime_value", "ltv"]
    picks = attributes.where(F.col("attribute_name").isin(*ltv_names, "home_city")).groupBy("customer_id").agg(
        *[F.max_by(F.when(F.col("attribute_name") == n, F.col("attribute_value")),
                   F.when(F.col("attribute_name") == n, F.struct("updated_at", "id"))).alias(f"_{n}")
          for n in [*ltv_names, "home_city"]])
    ltv = F.coalesce(*[strip(F.col(f"_{n}")).try_cast("double") for n in ltv_names])
    ltv = F.when(~F.isnan(ltv) & (F.abs(ltv) != float("inf")), ltv)
    ids = identities.groupBy("external_id").agg(F.array_sort(F.collect_list(F.struct(
        "source", "identity_value", "is_primary"))).alias("identities"))
    w = Window.partitionBy("customer_id").orderBy(F.col("occurred_at").desc(), F.col("event_id").desc())
    known_events = events.where(F.col("customer_id").isNotNull())
    if "received_at" in events.columns:
        from reachline.operators.web import first_received
        known_events = first_received(known_events)
    else:
        known_events = known_events.dropDuplicates(["event_id"])
    ev = known_events \
        .withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= event_limit) \
        .groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(
            F.col("_n").alias("position"), "event_id", "event_type", "page_url",
            F.col("source").alias("source_name"), "occurred_at"))).alias("events"))
    name = F.trim(F.concat_ws(" ", "first_name", "last_name"))
    return p.join(attrs, "customer_id", "left").join(picks, "customer_id", "left") \
        .join(ids, "external_id", "left").join(ev, "customer_id", "left").select(
        "customer_id", "external_id", F.when(name != "", name).otherwise("Unknown").alias("display_name"),
        "email", "phone", ltv.alias("lifetime_value"), F.col("_home_city").alias("home_city"),
        F.coalesce("attributes", F.array()).alias("attributes"),
        F.coalesce("identities", F.array()).alias("identities"),
        F.coalesce("events", F.array()).alias("events"))


def valid_place(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Whether a row has coordinates on the globe; NaN is none."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def nearest_store(places: DataFrame, stores: DataFrame, degrees: int = 5) -> DataFrame:
    """The nearest store of each customer: ``customer_id``, ``store_id``, ``distance_km``; of equally near ones
    the smallest id. ``places`` and ``stores`` have an id, ``latitude`` and ``longitude``, all valid.

    Customers are grouped into cells of a grid. A store can be the nearest for somebody in a cell
    only if its distance from the centre exceeds that of the centre's own nearest store by no more
    than twice the cell's radius. So each customer is compared with the few stores of its cell. As
    these are distances on the globe, the date line and the poles need no care."""
    cell = lambda c, top: F.least(F.floor(F.col(c) / degrees), F.lit(top // degrees - 1)).cast("int")
    rows = places.withColumns({"cy": cell("latitude", 90), "cx": cell("longitude", 180)})
    middle = lambda c: (F.col(c) + 0.5) * degrees
    # No point of a cell is farther from its centre than half its height and half its width at its widest.
    radius = haversine_mi(F.lit(0.0), F.lit(0.0), F.lit(degrees / 2), F.lit(0.0)) * 2 + 1e-6
    near = rows.select("cy", "cx").distinct().crossJoin(broadcast_if_small(stores.select(
        "store_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")))).withColumn(
        "away", haversine_mi(middle("cy"), middle("cx"), F.col("s_lat"), F.col("s_lon")))
    closest = near.groupBy("cy", "cx").agg(F.min("away").alias("closest"))
    choices = near.join(closest, ["cy", "cx"]).where(F.col("away") <= F.col("closest") + 2 * radius).groupBy("cy", "cx").agg(
        F.collect_list(F.struct("store_id", "s_lat", "s_lon")).alias("choices"))
    best = F.array_min(F.transform("choices", lambda s: F.struct(
        (haversine_mi(F.col("latitude"), F.col("longitude"), s["s_lat"], s["s_lon"]) * KM_PER_MI).alias("distance_km"),
        s["store_id"].alias("store_id"))))
    return rows.join(choices, ["cy", "cx"]).select("customer_id", best.alias("best")).select(
        "customer_id", "best.store_id", "best.distance_km")
