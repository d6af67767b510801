"""Audience selection: semantic-view filters, flat rules, and the audience
reports built on them (preview, funnel, waterfall, extract, top-n).

A definition becomes a single Column predicate, so an audience is one
``filter`` that Catalyst pushes as far down as the data allows. Reports that
need several counts compute them in one aggregation pass over the view.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import NumericType

from reachline.functions import strip
from reachline.operators.common import ts

VIEW_OPERATORS = ("equals", "notEquals", "gt", "gte", "lt", "lte", "set", "notSet",
                  "contains", "notContains", "startsWith", "endsWith",
                  "beforeDate", "afterDate", "inDateRange")


def _literal_for(df: DataFrame | None, member: str, value):
    """Cast a filter value to the member column's own type when the type is known."""
    if df is None:
        return F.lit(value)
    dtype = df.schema[member].dataType.simpleString()
    if dtype == "boolean" and isinstance(value, str):
        return F.lit(value.strip().lower() == "true")
    if isinstance(df.schema[member].dataType, NumericType) and isinstance(value, str):
        return F.lit(Decimal(value))  # As written: "2.5" is no whole number, and text without a number fails here.
    return F.lit(value).cast(dtype)


def _like_literal(text: str) -> str:
    """Escape LIKE wildcards so the value matches only itself."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def view_filter(member: str, op: str, values=None, df: DataFrame | None = None) -> Column:
    """Predicate for one semantic-view filter.

    ``notEquals`` and ``notContains`` keep NULLs; every other operator is
    false on NULL. Text operators ignore case and treat values literally.
    ``beforeDate``/``afterDate`` exclude the named day; ``inDateRange``
    includes both whole end days."""
    col = F.col(member)
    vals = [] if values is None else (list(values) if isinstance(values, (list, tuple)) else [values])
    if op == "equals":
        return col.isin(*[_literal_for(df, member, v) for v in vals])
    if op == "notEquals":
        return col.isNull() | ~col.isin(*[_literal_for(df, member, v) for v in vals])
    if op in ("gt", "gte", "lt", "lte"):
        v = _literal_for(df, member, vals[0])
        return {"gt": col > v, "gte": col >= v, "lt": col < v, "lte": col <= v}[op]
    if op == "set":
        return col.isNotNull()
    if op == "notSet":
        return col.isNull()
    if op in ("contains", "notContains", "startsWith", "endsWith"):
        low = F.lower(col.cast("string"))
        pats = {"contains": "%{}%", "notContains": "%{}%", "startsWith": "{}%", "endsWith": "%{}"}[op]
        hits = [low.like(pats.format(_like_literal(str(v).lower()))) for v in vals]
        any_hit = reduce(lambda a, b: a | b, hits)
        return (col.isNull() | ~any_hit) if op == "notContains" else any_hit
    if op in ("beforeDate", "afterDate", "inDateRange"):
        t = col.cast("timestamp")
        if op == "beforeDate":
            return t < ts(_iso_day(vals[0]))
        if op == "afterDate":
            return t >= ts(_iso_day(vals[0])) + F.expr("INTERVAL 1 DAY")
        lo, hi = vals[0], vals[1]
        return (t >= ts(_iso_day(lo))) & (t < ts(_iso_day(hi)) + F.expr("INTERVAL 1 DAY"))
    raise ValueError(f"unknown view operator {op!r}")


def _iso_day(v) -> str:
    if isinstance(v, (dt.date, dt.datetime)):
        return v.strftime("%Y-%m-%d")
    return dt.date.fromisoformat(str(v)[:10]).isoformat()  # Text without a date fails here, not in the running job.


def fold_filters(predicates: list[Column], connectors: list[str] | None = None) -> Column:
    """Combine predicates left to right with no precedence: ``a OR b AND c`` is
    ``(a OR b) AND c``. A missing connector means AND; no predicates select all."""
    if not predicates:
        return F.lit(True)
    connectors = list(connectors or [])
    out = predicates[0]
    for i, p in enumerate(predicates[1:]):
        conn = (connectors[i] if i < len(connectors) and connectors[i] else "AND").upper()
        if conn not in ("AND", "OR"):
            raise ValueError(f"unknown connector {conn!r}")
        out = (out | p) if conn == "OR" else (out & p)
    return out


def definition_predicate(filters: list[dict], connectors=None, df: DataFrame | None = None) -> Column:
    """A list of ``{member, operator, values}`` filters (with optional nested
    ``{"and": [...]}`` / ``{"or": [...]}`` groups) as one predicate."""
    preds = []
    for f in filters:
        if "and" in f:
            preds.append(definition_predicate(f["and"], ["AND"] * len(f["and"]), df))
        elif "or" in f:
            preds.append(definition_predicate(f["or"], ["OR"] * len(f["or"]), df))
        else:
            preds.append(view_filter(f["member"], f["operator"], f.get("values"), df))
    return fold_filters(preds, connectors)


def strictly_true(p: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(p, F.lit(False))


def audience_waterfall(df: DataFrame, stages: list[tuple[str, Column]], remainder: str | None = "other",
                       key: str = "customer_id", stage_col: str = "stage") -> DataFrame:
    """Each row goes to the first stage whose condition is true (NULL is not
    true); one scan, no shuffle. Without a remainder, unmatched rows drop."""
    expr = None
    for name, cond in stages:
        expr = (F.when(strictly_true(cond), F.lit(name)) if expr is None
                else expr.when(strictly_true(cond), F.lit(name)))
    if remainder is not None:
        expr = expr.otherwise(F.lit(remainder))
    out = df.select(key, expr.alias(stage_col))
    return out if remainder is not None else out.where(F.col(stage_col).isNotNull())


def audience_funnel(df: DataFrame, predicates: list[Column], connectors=None) -> DataFrame:
    """Audience size after each prefix of the conditions, in one aggregation.

    Step k counts rows meeting the fold of conditions 1..k."""
    connectors = list(connectors or [])
    prefixes = [fold_filters(predicates[:k], connectors[:k - 1]) for k in range(1, len(predicates) + 1)]
    counts = df.agg(*[F.count(F.when(strictly_true(p), True)).alias(f"s{k}")
                      for k, p in enumerate(prefixes, 1)])
    stack = ", ".join(f"{k}, s{k}" for k in range(1, len(prefixes) + 1))
    return counts.selectExpr(f"stack({len(prefixes)}, {stack}) as (step, audience_size)") \
                 .select(F.col("step").cast("int"), F.col("audience_size").cast("bigint"))


def audience_preview(df: DataFrame, predicate: Column, key: str = "customer_id",
                     sample_size: int = 5, columns: list[str] | None = None) -> DataFrame:
    """Exact audience size (any extraction limit ignored) beside the first
    ``sample_size`` members by key. The count is one global aggregate and the
    sample a bounded top-k, so neither collects the audience."""
    members = df.where(strictly_true(predicate))
    size = members.agg(F.count(F.lit(1)).alias("audience_size"))
    sample = members.select(*(columns or [key])).orderBy(F.col(key).asc_nulls_last()).limit(sample_size)
    return sample.crossJoin(size)


def audience_extract(df: DataFrame, predicate: Column, dimensions: list[str], key: str = "customer_id",
                     contacts: list[str] = ("email",), prefix: str | None = None,
                     order: list[Column] | None = None, limit: int | None = None) -> DataFrame:
    """Member rows with the chosen dimensions, the key and contact columns added
    for publishing, and any view prefix stripped from the names."""
    cols = [key] + [c for c in contacts if c in df.columns and c != key]
    cols += [d for d in dimensions if d not in cols]
    out = df.where(strictly_true(predicate)).select(*cols)
    if key not in dimensions and len(cols) != len(set(cols)):
        out = out.distinct()
    if order is not None:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    if prefix:
        out = out.toDF(*[c[len(prefix):] if c.startswith(prefix) else c for c in out.columns])
    return out


def audience_top_n(df: DataFrame, predicate: Column, order: list[Column], limit: int,
                   columns: list[str], position_col: str = "position") -> DataFrame:
    """The first ``limit`` members in ``order`` with their 1-based place.

    The sort is a bounded top-k (each task keeps ``limit`` rows), so only the
    winners reach the final merge; numbering runs over those few rows."""
    top = df.where(strictly_true(predicate)).select(*columns).orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn(position_col, F.row_number().over(w))


# ---------------------------------------------------------------------------
# Flat rules over profiles and attribute rows
# ---------------------------------------------------------------------------

RULE_OPERATORS = (
    "equals", "not_equals", "contains", "not_contains", "starts_with", "ends_with",
    "in_list", "not_in_list", "greater_than", "greater_than_or_equals", "less_than",
    "less_than_or_equals", "between", "before", "after", "last_n_days", "next_n_days",
    "is_true", "is_false", "is_empty", "is_not_empty",
)

TRUE_SPELLINGS = ("true", "True", "1", "yes", "Yes")
FALSE_SPELLINGS = ("false", "False", "0", "no", "No")


def _number(c: Column) -> Column:
    v = strip(c.cast("string")).try_cast("double")
    return F.when(~F.isnan(v), v)


def rule_predicate(col: Column, op: str, value=None, value2=None, *, numeric: bool = False,
                   as_of=None, bounded: bool = False, date: bool = False,
                   number: Callable[[Column], Column] = _number) -> Column:
    """Predicate for one flat rule on a column.

    Text operators ignore case and keep ``%``/``_`` as LIKE wildcards;
    equality is case-sensitive text unless ``numeric``. With ``date``,
    equality means "on that day" and ``between`` is an inclusive range of
    days. ``number`` reads the column as a double. NULL matches nothing but ``is_empty``.
    Unfit values raise an error when the rule is built."""
    if op not in RULE_OPERATORS:
        raise ValueError(f"unknown rule operator {op!r}")
    if value is None and not op.startswith("is_"):
        raise ValueError(f"{op} needs a value")
    if date and op in ("equals", "not_equals", "between"):
        d = col.try_cast("date")
        if op == "between":
            return d.between(F.to_date(F.lit(_iso_day(value))), F.to_date(F.lit(_iso_day(value2))))
        hit = d == F.to_date(F.lit(_iso_day(value)))
        return hit if op == "equals" else ~hit
    text = col.cast("string")
    if op in ("equals", "not_equals"):
        if numeric:
            v = float(value)
            hit = number(col) == F.lit(v)
        else:
            hit = text == F.lit(str(value))
        return hit if op == "equals" else ~hit
    if op in ("contains", "not_contains", "starts_with", "ends_with"):
        pat = {"contains": "%{}%", "not_contains": "%{}%", "starts_with": "{}%", "ends_with": "%{}"}[op]
        hit = text.ilike(pat.format(str(value)))
        return ~hit if op == "not_contains" else hit
    if op in ("in_list", "not_in_list"):
        items = [s.strip() for s in value.split(",")] if isinstance(value, str) else [str(v) for v in value]
        hit = text.isin(*items)
        return hit if op == "in_list" else ~hit
    if op in ("greater_than", "greater_than_or_equals", "less_than", "less_than_or_equals", "between"):
        n = number(col)
        if op == "between":
            return n.between(F.lit(float(value)), F.lit(float(value2)))
        v = F.lit(float(value))
        return {"greater_than": n > v, "greater_than_or_equals": n >= v,
                "less_than": n < v, "less_than_or_equals": n <= v}[op]
    if op in ("before", "after", "last_n_days", "next_n_days"):
        t = col.try_cast("timestamp")
        if op in ("before", "after"):
            bound = ts(dt.datetime.fromisoformat(str(value)))
            return t < bound if op == "before" else t > bound
        now = ts(as_of)
        n = int(value)
        if op == "last_n_days":
            p = t >= now - F.expr(f"INTERVAL {n} DAYS")
            return (p & (t <= now)) if bounded else p
        p = t <= now + F.expr(f"INTERVAL {n} DAYS")
        return (p & (t >= now)) if bounded else p
    if op == "is_true":
        return text.isin(*TRUE_SPELLINGS)
    if op == "is_false":
        return text.isin(*FALSE_SPELLINGS)
    if op == "is_empty":
        return col.isNull() | (text == "")
    return col.isNotNull() & (text != "")


def attribute_match(attributes: DataFrame, rules: list[dict], key: str = "customer_id",
                    name_col: str = "attribute_name", value_col: str = "attribute_value",
                    numeric_names=(), combine: str = "AND") -> DataFrame:
    """Keys with, for each rule, at least one attribute row of that exact name
    whose value passes. All rules are evaluated in one aggregation over the
    attribute rows (partial aggregation first), not one semi-join per rule.

    A key with no row of a rule's name fails that rule whatever its operator."""
    flags = []
    for i, r in enumerate(rules):
        numeric = r.get("numeric", r["field"] in numeric_names)
        p = rule_predicate(F.col(value_col), r["operator"], r.get("value"), r.get("value2"),
                           numeric=numeric, as_of=r.get("as_of"))
        flags.append(F.max(strictly_true((F.col(name_col) == r["field"]) & p)).alias(f"r{i}"))
    names = [r["field"] for r in rules]
    per_key = attributes.where(F.col(name_col).isin(*names)).groupBy(key).agg(*flags)
    cond = fold_filters([F.col(f"r{i}") for i in range(len(rules))], [combine] * (len(rules) - 1))
    return per_key.where(strictly_true(cond)).select(key)


# Profile fields read directly from the profile row; any other rule field is
# looked up in the attribute rows.
CORE_FIELDS = ("external_id", "email", "phone", "first_name", "last_name", "created_at", "last_seen_at")


def audience_rules(profiles: DataFrame, attributes: DataFrame | None, rules: list[dict], logic: str = "AND",
                   key: str = "external_id", core_fields=CORE_FIELDS, numeric_names=(), as_of=None) -> DataFrame:
    """Profiles matching a flat rule list combined with one AND or OR.

    Rules on core fields test the profile row; other rules test attribute
    rows, where a customer passes when one row of that exact name passes (a
    customer without such a row fails, whatever the operator). Attribute
    rules are evaluated for all customers in one aggregation and joined once.
    No rules select every profile."""
    if not rules:
        return profiles
    logic = logic.upper()
    preds, attr_rules = [], []
    for r in rules:
        if r["field"] in core_fields and r["field"] in profiles.columns:
            preds.append(rule_predicate(F.col(r["field"]), r["operator"], r.get("value"), r.get("value2"),
                                        numeric=r.get("numeric", False), as_of=as_of))
        else:
            attr_rules.append(r)
    out = profiles
    if attr_rules:
        if attributes is None:
            raise ValueError("attribute rules need attribute rows")
        flags = []
        for i, r in enumerate(attr_rules):
            numeric = r.get("numeric", r["field"] in numeric_names)
            p = rule_predicate(F.col("attribute_value"), r["operator"], r.get("value"), r.get("value2"),
                               numeric=numeric, as_of=as_of)
            flags.append(F.max(strictly_true((F.col("attribute_name") == r["field"]) & p)).alias(f"_a{i}"))
        names = [r["field"] for r in attr_rules]
        per_key = attributes.where(F.col("attribute_name").isin(*names)).groupBy(key).agg(*flags)
        out = out.join(per_key, key, "left")
        preds += [F.coalesce(F.col(f"_a{i}"), F.lit(False)) for i in range(len(attr_rules))]
    cond = fold_filters(preds, [logic] * (len(preds) - 1))
    return out.where(strictly_true(cond)).select(*profiles.columns)


def rule_audiences(profiles: DataFrame, attributes: DataFrame, saved: dict[int, str], as_of, *, key: str = "external_id",
                   numeric_names=(), number: Callable[[Column], Column] = _number) -> tuple[DataFrame, dict[int, str]]:
    """Membership rows of many saved rule audiences, and why some could not be evaluated.

    Each definition is JSON text with ``logic`` (AND or OR) and ``filters`` of ``field``,
    ``operator``, ``value`` and ``value2``. A field that ``profiles`` has as a column is tested
    there. Any other is the name of an attribute, of which one row must pass; a customer
    without such a row fails, whatever the operator. A definition that is broken in any way
    only costs its own audience.

    The attributes that the rules name are gathered once per customer, so all audiences
    share one shuffle and one scan."""
    parsed, broken = {}, {}
    for segment, text in saved.items():
        try:
            spec = json.loads(text)
            parsed[segment] = (spec.get("logic") or "AND", [(f["field"], f) for f in spec.get("filters") or []])
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            broken[segment] = f"{type(error).__name__}: {error}"[:500]
    names = sorted({str(field) for _, rules in parsed.values() for field, _ in rules} - set(profiles.columns))
    place = {name: f"_attribute_{i}" for i, name in enumerate(names)}
    view = profiles
    if names:
        held = [F.collect_set(F.when(F.col("attribute_name") == name, F.struct("attribute_value"))).alias(place[name])
                for name in names]
        view = profiles.join(attributes.where(F.col("attribute_name").isin(*names)).groupBy(key).agg(*held), key, "left")

    def rule(field: str, spec: dict) -> Column:
        test = lambda c: strictly_true(rule_predicate(c, spec["operator"], spec.get("value"), spec.get("value2"),
                                                      numeric=field in numeric_names, as_of=as_of, number=number))
        return F.exists(place[field], lambda row: test(row["attribute_value"])) if field in place else test(F.col(field))

    predicates = {}
    for segment, (logic, rules) in parsed.items():
        try:
            predicate = fold_filters([rule(*r) for r in rules], [logic] * (len(rules) - 1))
            view.select(predicate)  # What does not fit the columns is found here, not in the running job.
            predicates[segment] = predicate
        except Exception as error:
            broken[segment] = f"{type(error).__name__}: {error}"[:500]
    return evaluate_audiences(view, predicates, key, as_of), broken


def evaluate_audiences(view: DataFrame, audiences: dict[int, Column], key: str, as_of,
                       segment_col: str = "segment_id") -> DataFrame:
    """Membership rows (segment, key, computed_at) of many audiences from one
    scan of the view: each row carries the ids of the audiences it matches,
    exploded into rows."""
    hits = [F.when(strictly_true(p), F.lit(int(seg))) for seg, p in audiences.items()]
    if not hits:
        return view.sparkSession.createDataFrame([], f"{segment_col} int, {key} string, computed_at timestamp")
    out = view.select(key, F.explode(F.array_compact(F.array(*hits))).alias(segment_col))
    return out.select(F.col(segment_col).cast("int"), key, ts(as_of).alias("computed_at"))
