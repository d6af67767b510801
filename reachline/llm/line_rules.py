"""Cleaning web text line by line, then judging the document by what is left.

Each line with a word is tested by three rules: punctuation (mostly symbols or
exclamation marks), navigation (a row of menu items) and boilerplate (notices that
many pages carry). Notices are learned from the texts: the same line stands as a
small part in many documents that otherwise differ, whatever its language. Lines
that fail are removed; a document that loses too much text, or fails the basic
counts, is rejected. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachline.llm.common import stored, words

SYMBOLS = r"[#*$%&|<>]"
#: Separators between menu items, how many make a line a menu, and how many words
#: its items have on average at most.
MENU, MENU_ITEMS, ITEM_WORDS = r" [|>»·•] ", 3, 4
#: A line of at least ``NOTICE_CHARS`` characters is a notice if ``NOTICE_TEXTS`` different texts hold
#: it, ``NOTICE_APART`` of them differ in two other lines (the longest and one picked by hash), and
#: it makes up at most ``NOTICE_SHARE`` of their characters on average. Copies of a text share most
#: lines too, but rarely differ in both of these.
NOTICE_CHARS, NOTICE_TEXTS, NOTICE_APART, NOTICE_SHARE = 12, 10, 0.65, 0.33

#: Up to this many notices travel with the tasks; more are joined to the texts that hold them.
FEW_NOTICES = 50_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(in_order: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones
    together, so the work grows as n log n with the length of the text."""
    windows = bind(F.transform(in_order, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))

    def covered(pairs: Column) -> Column:
        found = bind(pairs["h"], lambda h: F.filter(
            pairs, lambda p, j: (F.get(h, j - 1) == p["h"]) | (F.get(h, j + 1) == p["h"])))
        return bind(found["i"], lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    return bind(windows, lambda all_: F.when(F.size(F.array_distinct(all_)) == F.size(all_), 0).otherwise(bind(
        F.sort_array(F.transform(all_, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered))).cast("long")


def text_counts(text: Column) -> Column:
    """``struct`` of a text's basic counts; all are zero for null."""
    text = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def is_menu(line: Column) -> Column:
    """Whether a line is a row of short items. Long texts on one line may hold some
    separators too, but far apart."""
    signs, parts = F.regexp_count(line, F.lit(MENU)), F.regexp_count(line, F.lit(r"[^ \t-\r]+"))
    return (signs >= MENU_ITEMS) & (parts - signs <= (signs + 1) * ITEM_WORDS)


def line_fails(line: Column, max_symbols: float = 0.1) -> Column:
    """Whether a line breaks the punctuation or navigation rule."""
    noise = F.regexp_count(line, F.lit(r"[#*$%&|<>{}^~=]|!!"))
    return (noise > F.length(line) * max_symbols) | is_menu(line)


def plain(text: Column) -> Column:
    """A text in lower case with all years alike: what notices are compared by."""
    return F.lower(F.regexp_replace(text, "(19|20)[0-9]{2}(?![0-9])", "0"))


def line_keys(text: Column) -> Column:
    """A hash of each line of a text, by which notices are told."""
    return F.transform(F.split(plain(text), "\n"), lambda x: F.xxhash64(F.trim(x)))


def notices(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The keys of all lines that are notices in ``docs`` (``line``), and which texts hold each
    line of some length (``text_key``, a hash of the text, and ``line``)."""
    text = F.col(text_col)
    keys = F.transform(F.split(plain(text), "\n"), lambda x: F.struct(F.length(x).alias("n"), F.xxhash64(F.trim(x)).alias("key")))
    rows = docs.where(text.contains("\n")).select(F.xxhash64(text).alias("text_key"), F.length(text).alias("size"), keys.alias("keys"))
    rows = rows.select("text_key", "size", F.slice(F.sort_array("keys", asc=False), 1, 2)["key"].alias("longest"),
                       F.slice(F.sort_array(F.col("keys.key")), 1, 2).alias("picked"),
                       F.explode(F.filter("keys", lambda x: x["n"] >= NOTICE_CHARS)).alias("x"))
    other = lambda two: F.when(F.col(two)[0] == F.col("x.key"), F.col(two)[1]).otherwise(F.col(two)[0]).alias(two)
    rows = rows.select("text_key", other("longest"), other("picked"), F.col("x.key").alias("line"),
                       (F.col("x.n") / F.col("size")).cast("float").alias("share"))
    rows = stored(rows, "lines")
    often = rows.groupBy("line").count().where(F.col("count") >= NOTICE_TEXTS).select("line")
    known = stored(rows.join(often, "line", "left_semi").groupBy("line").agg(
        F.approx_count_distinct("text_key").alias("texts"),
        F.least(F.approx_count_distinct("longest"), F.approx_count_distinct("picked")).alias("apart"),
        F.avg("share").alias("share")).where(
        (F.col("texts") >= NOTICE_TEXTS) & (F.col("apart") >= NOTICE_APART * F.col("texts")) & (F.col("share") <= NOTICE_SHARE)).select(
        "line"), "notices")
    return known, rows.select("text_key", "line")


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the basic counts, ``base_failed`` (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated windows),
    ``clean_text``, and ``kept``: not failed, and the removed lines held at most
    ``max_lost`` of the characters. Null texts count as empty and are rejected.
    What is a notice depends on all of ``docs``. Other columns are left out."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    known, held = notices(rows, "_text")
    few = [r["line"] for r in known.limit(FEW_NOTICES + 1).collect()]
    if len(few) <= FEW_NOTICES:
        is_notice = F.transform(line_keys(F.col("_text")), lambda key: key.isin(few))
    else:
        own = held.join(known, "line", "left_semi").groupBy("text_key").agg(F.collect_set("line").alias("notices"))
        rows = rows.join(own, F.xxhash64("_text") == F.col("text_key"), "left")
        is_notice = F.transform(line_keys(F.col("_text")), lambda key: F.coalesce(F.array_contains("notices", key), F.lit(False)))
    good = bind(is_notice, lambda out: F.filter(F.split("_text", "\n"), lambda line, i: ~F.get(out, i) & ~line_fails(line)))
    found = rows.select(F.col("_id").alias(id_col), "_text", text_counts(F.col("_text")).alias("c"),
                        F.array_join(good, "\n").alias("clean_text"))
    failed = (F.col("c.n_words") < min_words) | (F.col("c.n_repeat_words") > max_repeated * F.col("c.n_words"))
    left = F.length("clean_text") >= (1 - max_lost) * F.length("_text")
    return found.select(id_col, "c.*", failed.alias("base_failed"), (~failed & F.coalesce(left, F.lit(False))).alias("kept"),
                        "clean_text")
