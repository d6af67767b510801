"""Names in free text: learned from texts with known names, found in others."""

import os
import re

from pyspark.sql import functions as F

from reachline.operators import names as N
from reachline.plans import profiles

FIRST, KNOWN = ["Ana", "Bo", "Chidi", "Dora", "Emil"], ["Ashdown", "Bright", "Castell", "Dunmore", "Ellery"]
# Invented notes of a help desk.
NOTES = ["Spoke to {} about the late parcel.", "Refund for {} was approved today.", "The parcel was sent to {} by mistake, we apologised.",
         "Caller {} asked for a refund.", "Late parcel. {} called twice about it."]


def tagger():
    return N.fit_tagger([(note.format(f"{a} {b}"), frozenset([a.lower(), b.lower()])) for note in NOTES for a in FIRST for b in KNOWN])


def test_unknown_names_are_masked_and_other_words_stay():
    t = tagger()
    for name in ("Quentin Zimmer", "Siobhán O'Neill", "Wim van der Meer", "ROSA PARR"):
        for note in NOTES:
            assert t.mask(note.format(name)) == (note.format("<PERSON>"), 1), name
    for plain in ("", "The parcel was late.", "Refund approved today, parcel sent by mistake.", "Closed."):
        assert t.mask(plain) == (plain, 0)


def test_given_names_are_always_masked(spark, tmp_path):
    t = tagger()
    assert t.mask("weird note: Parcel", frozenset(["parcel"])) == ("weird note: <PERSON>", 1)
    t.save(spark, f"{tmp_path}/tagger.json")
    assert N.load_tagger(spark, f"{tmp_path}/tagger.json") == t
    df = spark.createDataFrame([(1, None, None), (2, "Spoke to Uma Vries about it.", ["uma"])], "id int, t string, n array<string>")
    rows = df.select("id", N.mask_names(F.col("t"), F.col("n"), t).alias("m")).orderBy("id").select("m.*").collect()
    assert [tuple(r) for r in rows] == [(None, 0), ("Spoke to <PERSON> about it.", 1)]


def test_names_beyond_l_are_masked_in_tickets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    notes = {r.ticket_id: r.notes for r in spark.read.parquet(f"{root}/support_tickets.parquet").collect()}
    rows = profiles.unknown_name_redaction(spark, root).collect()
    assert len(rows) == len(notes)
    for r in rows:
        text = notes[r.ticket_id]
        if text and text.startswith("Customer "):
            want = re.sub("^Customer .*? wrote from [^ ]+", "Customer <PERSON> wrote from <EMAIL_ADDRESS>", text)
            assert r.redacted_notes == want and r.persons == 1
        else:
            assert r.redacted_notes == text and r.persons == 0
