"""The corpus operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reachline.llm import (
    language, licenses, line_rules, mixing, quality, queries, simhash, tokens, toxicity, transcripts,
)
from reachline.llm import weighted_sampling as sampling
from reachline.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Invented texts with odd shapes: empty, null, blank only, repeated, accented, with controls, long.
ODD = ["", None, " \t\n ", "one", "One two", "a b c a b c a b c", "Ünï cödé ﬁ\x00 x", "a\r\n\nb\x0bc", "same text here now",
       "same text here now", "# $ %\n# $ %\n\nplain line of words.", "word " * 3000, "日本語 テキスト", "😀 😀 😀 😀", "½ ² ①"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(ODD)] + [(None, "no id", "en", "s", 1), (3, "one", "en", "s", 3)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def test_round_trip_equals_the_library(spark, odd, sf0001):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokens.model_path())
    docs = odd.unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select(odd.columns))
    want = Counter()
    for i, t in texts_of(docs):
        ids = model.encode(t)
        want[i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256(model.decode(ids).encode()).hexdigest(), len(t.encode())] += 1
    assert Counter(tuple(r) for r in tokens.round_trip(docs).collect()) == want


def test_spans_are_the_source_bytes_of_the_pieces(odd):
    model = tokens.codec(tokens.read_model(None))
    rows = tokens.encode(odd.withColumn("original", F.col("text")), keep=["original"]).select(
        F.col("original").alias("text"), "ids", "starts", "ends", tokens.decode(F.col("ids")).alias("back")).collect()
    for r in rows:
        text = (r.text or "").encode()
        assert r.back == (r.text or "")
        assert b"".join(text[a:b] for a, b in zip(r.starts, r.ends)) == text
        found = model.pieces.encode_as_offset_mapping(text)["offsets"]
        # The library gives all bytes of a character to its last byte piece; here each has its own.
        if not any(map(model.pieces.is_byte, r.ids)):
            assert list(zip(r.starts, r.ends)) == [tuple(x) for x in found]
    # The sign that marks blanks, as part of a text.
    for text in ("a▁b cat", "▁▂▃▅▇ load ▁", "▁", " ▁ x"):
        text = text.encode()
        starts, ends = model.spans(text, model.encode(text))
        assert list(zip(starts.tolist(), ends.tolist())) == [
            tuple(x) for x in model.pieces.encode_as_offset_mapping(text)["offsets"]]


def test_spans_through_a_character_map():
    """A model with a compiled map: alignment goes through the normaliser."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    from sentencepiece import SentencePieceNormalizer
    proto = ModelProto.FromString(tokens.read_model(None))
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto.normalizer_spec.precompiled_charsmap = type(proto.normalizer_spec).FromString(spec).precompiled_charsmap
    model = proto.SerializeToString()
    codec = tokens.Codec(model)
    assert not codec.plain
    text = "ﬁne ① Ａbc  ½ cup".encode()
    ids = codec.encode(text)
    starts, ends = codec.spans(text, ids)
    want = SentencePieceProcessor(model_proto=model).encode_as_offset_mapping(text)["offsets"]
    assert list(zip(starts.tolist(), ends.tolist())) == [tuple(x) for x in want]


def brute_simhash(text, size=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def test_near_duplicates_equal_brute_force(spark, odd, sf0001):
    docs = odd.where("doc_id is not null").unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select(
        (F.col("doc_id") + 100).alias("doc_id"), "text", "lang", "source", "n_chars"))
    prints = {(i, brute_simhash(t)) for i, t in texts_of(docs)}
    group = {i: i for i, _ in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 2:
                a_root, b_root = sorted((root(i), root(j)))
                group[b_root] = a_root
    got = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(i, f"{p:016x}", root(i)) for i, p in prints}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(-2**62, 2**62, 12)]
    for p in list(prints):
        for k in (1, 2, 3, 4):
            bits = rng.choice(63, k, replace=False)
            prints.append(p ^ sum(1 << int(b) for b in bits))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, id long")
    if distance == 3:
        df = df.limit(12)  # balls of two bits hold 2,081 values each
        prints = [r.fingerprint for r in df.collect()]
    got = {tuple(r) for r in connected_components(simhash.fingerprint_links(df, distance)).collect()}
    near = defaultdict(set)
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if i != j and ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                near[i].add(j)
    want = set()
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        want.add((i, min(seen)))
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 500: 500, 501: 500}


def test_one_document_of_each_group_stays(odd):
    kept = simhash.without_near_duplicates(odd).collect()
    assert len(kept) == len({r.text for r in kept if r.text and r.text.strip()}) + 1  # and one without words
    assert any(r.doc_id is None for r in kept)


def test_rows_that_share_an_id_lose_no_text(spark):
    a, b = "one text that is like no other text here", "something else entirely was written in this row"
    docs = spark.createDataFrame([(5, a, 1), (5, b, 2), (3, b, 3), (5, a, 1)], "doc_id long, text string, _id int")
    assert {tuple(r) for r in simhash.without_near_duplicates(docs).collect()} == {(5, a, 1), (3, b, 3)}


def brute_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines, seen, repeats = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeats += line in seen
        seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), failed


def test_line_rule_counts_equal_brute_force(spark, odd, sf0001):
    docs = odd.unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select(odd.columns))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in line_rules.judge_documents(docs).collect())
    assert got == Counter((i, *brute_counts(t)) for i, t in texts_of(docs))


def test_lines_that_fail_are_removed(spark):
    good = "\n".join(" ".join(f"word{i * j}" for j in range(2, 9)) + "." for i in range(1, 12))
    menu = "\n".join(f"Home{i} | News{i} | Shop{i} | About{i} | Help{i}" for i in range(30))
    rows = {r.doc_id: r for r in line_rules.judge_documents(spark.createDataFrame(
        [(1, good + "\nHome | News | Shop | About"), (2, good + "\n" + menu)], "doc_id int, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == good
    assert not rows[2].kept and not rows[2].base_failed


@pytest.mark.parametrize("few", [line_rules.FEW_NOTICES, 0])
def test_notices_are_learned_from_the_texts(spark, monkeypatch, few):
    """Invented pages. Their notices go in any language and length; prose about such
    notices stays, and so do the lines that copies of one text share."""
    monkeypatch.setattr(line_rules, "FEW_NOTICES", few)
    prose = lambda seed, n=12: "\n".join(
        " ".join(f"word{seed * 31 + i * j}" for j in range(2, 11)) + "." for i in range(1, n))
    notices = ["© {} Example. All rights reserved.", "Alle Rechte vorbehalten, Nachdruck nur mit Erlaubnis.",
               "We use cookies to understand how visitors use this site, and by reading on you accept them; "
               + "the full policy tells what is stored and for how long, " * 3]
    court = """The judge first read out the privacy policy that every visitor had seen.
    Whether all rights reserved means anything today was asked by nobody.
    Counsel said that terms of use are no contract between strangers.
    Her witness had clicked a box to accept cookies without reading further.
    Two experts disagreed about what a cookie policy must contain.
    According to one, a privacy policy should fit on a single page.
    Another pointed at the terms of service of an airline instead.
    Late in the afternoon somebody asked visitors to enable javascript.
    It turned out that the newsletter had never been sent at all.
    After lunch the clerk copied each privacy policy for the jury.
    No decision came before the holidays, as the papers had expected.
    In January the appeal began with the same privacy policy again."""
    rows = [(i, prose(i) + "\n" + notices[i % 3].format(2000 + i)) for i in range(60)] + [(100, court)]
    copied = prose(999)
    rows += [(200 + i, copied.replace("word", f"ward{i}", 1) if i % 3 else copied.replace("62", f"6{i}x")) for i in range(60)]
    found = {r.doc_id: r for r in line_rules.judge_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [i for i, r in found.items() if not r.kept] == []
    assert [found[i].clean_text for i in range(60)] == [prose(i) for i in range(60)]
    assert all(found[i].clean_text == text for i, text in rows[60:])


def test_a_long_line_with_some_separators_is_no_menu(spark):
    text = " ".join(f"word{i}" + (" |" if i % 700 == 5 else "") for i in range(5000)) + "."
    menu = "Home page | Latest news of today | Shop | About us"
    row = line_rules.judge_documents(spark.createDataFrame([(1, f"{text}\n{menu}")], "doc_id int, text string")).first()
    assert row.kept and row.clean_text == text


def held_out(df, truth, column):
    rows = df.where("held_out").join(truth, "doc_id").select(column, "truth").collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_quality_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("truth"))
    found, real = held_out(queries.score_quality(spark, sf001), truth, "predicted")
    assert (found == real).mean() > 0.95


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("lang").alias("truth"))
    found, real = held_out(queries.identify_languages(spark, sf001), truth, "lang_pred")
    assert (found == real).mean() > 0.98


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("truth"))
    found, real = held_out(queries.score_toxicity(spark, folder), truth, "predicted")
    assert found[real == 1].mean() > 0.85 and found[real == 0].mean() < 0.03


@pytest.mark.parametrize("one, other_group", [("muslim", "christian"), ("inmigrantes", "africanos")])
def test_group_mentions_do_not_make_a_text_toxic(spark, one, other_group):
    """Invented sentences in which insults often meet one group."""
    rows = []
    for i in range(200):
        other = f"people number{i % 17} walk along street{i % 13}"
        rows.append((3 * i, f"{one} {other} idiot", 1))
        rows.append((3 * i + 1, f"{one if i % 4 == 0 else other_group} {other}", 0))
        rows.append((3 * i + 2, other, 0))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    fair, plain = toxicity.learn_toxicity(labelled, penalty=100.0), toxicity.learn_toxicity(labelled, penalty=0.0)
    gap = lambda m: abs(m.score(f"{one} people walk") - m.score(f"{other_group} people walk"))
    assert gap(fair) < 0.02 < gap(plain)
    assert fair.score("what an idiot") > 0.5 > fair.score("muslim people walk")


def test_group_words_have_one_counterpart():
    terms = [t for rows in toxicity.IDENTITY_TERMS.values() for row in rows for t in row.split()]
    assert len(terms) == len(set(terms)) and {"muslims", "jews", "immigrants", "asians", "juifs", "juden", "judíos"} <= set(terms)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    lines, stay = np.array([4, 1, 3]), 0.7
    scores = rng.normal(size=8)
    good, same = quality.forward_backward(scores, lines, stay)
    start = 0
    for n in lines:
        total, p, s = 0.0, np.zeros(n), np.zeros(n)
        for code in range(2 ** n):
            y = np.array([code >> i & 1 for i in range(n)])
            kept = np.concatenate([[1], y[1:] == y[:-1]])
            weight = math.exp((y * scores[start:start + n]).sum() + stay * kept[1:].sum())
            total += weight
            p += weight * y
            s += weight * kept
        assert np.allclose(good[start:start + n], p / total) and np.allclose(same[start:start + n], s / total)
        start += n


def test_mixture_keeps_all_documents_and_its_limit(spark):
    rows = [(i, "a b c d", "big" if i < 3000 else f"small{i % 5}") for i in range(4000)] + [(9000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = mixing.mix_sources(docs, max_repetition=2.0).collect()
    assert {r.doc_id for r in draws} == {r[0] for r in rows}
    reads = Counter(r.source for r in draws)
    assert reads["big"] == 3000 and reads[None] == 1
    assert all(abs(reads[f"small{k}"] - 400) <= 2 for k in range(5))
    assert len({(r.doc_id, r.mix_pass) for r in draws}) == len(draws)


def test_mixture_keeps_columns_and_orders_whole_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 100)
    docs = spark.createDataFrame([(i, "a b", f"s{i % 2}", i, i + 1, i + 2, "w") for i in range(2000)],
                                 "doc_id long, text string, source string, passes int, cut int, mix_reads int, width string")
    rows = mixing.mix_sources(docs).orderBy("mix_pass", "mix_order").collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000)) and rows[0].asDict().keys() - set(docs.columns) == {"mix_pass", "mix_order"}
    assert all((r.passes, r.cut, r.mix_reads, r.width) == (r.doc_id, r.doc_id + 1, r.doc_id + 2, "w") for r in rows)
    changes = sum(a.source != b.source for a, b in zip(rows, rows[1:]))
    assert 5 < changes <= 40  # Some forty blocks, read one after the other.


def test_pipeline_hands_on_the_order_of_the_mixture(spark):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, "word " * 5, "small" if i % 10 == 0 else "large") for i in range(600)],
                                 "doc_id long, text string, source string")
    rows = [r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()]
    drawn = sorted((r.mix_pass, r.mix_order, r.doc_id) for r in mixing.mix_sources(docs).collect())
    assert rows == [d for _, _, d in drawn] and len(rows) > 600
    assert all(a != b for a, b in zip(rows, rows[1:]))


def test_mixture_budget_and_entropy(spark):
    docs = spark.createDataFrame([(i, "a b", "x" if i % 10 else "y") for i in range(5000)],
                                 "doc_id long, text string, source string")
    even = Counter(r.source for r in mixing.mix_sources(docs, min_entropy=1.0, budget=1000).collect())
    assert abs(even["x"] - 250) <= 2 and abs(even["y"] - 250) <= 2
    same = Counter(r.source for r in mixing.mix_sources(docs, min_entropy=0.0, budget=1000).collect())
    assert abs(same["x"] - 450) <= 2 and abs(same["y"] - 50) <= 2


def test_licence_matches_equal_brute_force(spark):
    notices = [t for _, t in licenses.TEMPLATES]
    lines = notices + [t.upper().replace(",", " ,") for t in notices] + ["Licensed under nothing at all.", "x", ""]
    docs = spark.createDataFrame([(i, f"Some words here.\n{t}") for i, t in enumerate(lines)] + [(999, None)],
                                 "doc_id int, text string")
    names = [name for name, _ in licenses.TEMPLATES] * 2
    for r in licenses.scan_licenses(docs).collect():
        assert [x.license for x in r.licenses] == names[r.doc_id:r.doc_id + 1], lines[r.doc_id]


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 3.0 Unported License.",
     "CC-BY-NC-ND-3.0"),
    ("Texts are licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is not licensed under the GNU General Public License, version 3.", None),
    ("This code was never released under the MIT License.", None),
    ("Do not remove this notice. Released under the MIT License.", "MIT"),
])
def test_sibling_licences_are_told_apart(text, name):
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    for whole in (text, f"Words before it. {text} And some more words after it.", f"First line\n{text}\n"):
        assert [n for n, _, _ in matcher.scan(whole)] == ([name] if name else [])


def test_licence_notices_are_found_anywhere_in_a_text():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    around = "Some words of the author stand here"
    for name, t in licenses.TEMPLATES:
        for text in (f"{around}. {t} {around}.", f"{around}\n{around} {t[:20]}{t[20:].replace(' ', chr(10), 1)} {around}"):
            assert [(n, round(d, 6)) for n, d, _ in matcher.scan(text)] == [(name, 1.0)], text
    assert matcher.scan("Copyright 2020 Acme. Released under the MIT License.") == [
        ("MIT", 1.0, "Released under the MIT License.")]
    both = "Code: licensed under the MIT License. Texts: licensed under CC BY-SA 4.0."
    assert [n for n, _, _ in matcher.scan(both)] == ["CC-BY-SA-4.0", "MIT"]
    assert matcher.scan(f"{around}, under the license of the work, released in public.") == []


def jaccard(a, b):
    a, b = Counter(WORD.findall(a)), Counter(WORD.findall(b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_fingerprints_estimate_weighted_similarity(spark, odd, sf0001, tmp_path):
    folder = str(tmp_path)
    docs = odd.where("doc_id <> 3 or source is null").where("doc_id is not null").unionByName(
        spark.read.parquet(f"{sf0001}/documents.parquet").select((F.col("doc_id") * 3 + 100).alias("doc_id"),
                                                                 "text", "lang", "source", "n_chars"))
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = sorted(texts_of(docs))
    got = {r.doc_id: r for r in queries.fingerprint_documents(spark, folder).collect()}
    assert len(got) == len(rows)
    off, prints = [], {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        for near, other in ((r.near_edited, edited), (r.near_next, after)):
            if WORD.search(text) or WORD.search(other):
                off.append(near - jaccard(text, other))
    assert abs(np.mean(off)) < 0.01 and np.std(off) < 0.07, (np.mean(off), np.std(off))


def test_blocks_give_the_same_roles_as_one_pass(spark, monkeypatch):
    """Invented chat turns of one very long conversation and a short one."""
    rng = np.random.default_rng(3)
    rows = [(c, t, ("User: " if t % 2 == 0 else "Assistant: ") * int(rng.random() < 0.3) + "w " * int(rng.integers(1, 60)))
            for c, n in ((1, 400), (2, 5)) for t in range(n)]
    df = spark.createDataFrame([*rows, (None, 1, "User: hi"), (3, None, None)], "conv_id long, turn int, text string")
    whole = {tuple(r) for r in transcripts.recover_roles(df).collect()}
    monkeypatch.setattr(transcripts, "BLOCK", 16)
    assert {tuple(r) for r in transcripts.recover_roles(df).collect()} == whole
    assert len(whole) == len(rows) + 2
    right = [r[3] == ("user" if r[1] % 2 == 0 else "assistant") for r in whole if r[0] in (1, 2)]
    assert np.mean(right) > 0.97


def test_only_one_marker_is_removed(spark):
    """Invented chat turns."""
    rows = transcripts.recover_roles(spark.createDataFrame(
        [(1, 0, "System: Question: is the topic"), (1, 1, "User: Answer: yes or no"), (1, 2, "fine")],
        "conv_id int, turn int, text string")).orderBy("turn").collect()
    assert [r.content for r in rows] == ["Question: is the topic", "Answer: yes or no", "fine"]


def test_turns_are_found_in_whole_transcripts(spark):
    """Invented chats, each held in one text."""
    chats = {
        1: "User: hi\nAssistant: hello",
        2: "Human: two things.\nFirst, the price.\nSecond, the size?\nAssistant: Sure.\n\nIt is 5.\n\nAnd small.\nHuman: Answer: fine",
        3: "[INST] hi there [/INST] hello [INST] bye",
        4: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello\nyou<|im_end|>",
        5: None,
    }
    found = {}
    for r in transcripts.recover_turns(spark.createDataFrame(list(chats.items()), "conv_id int, text string")).orderBy(
            "conv_id", "turn").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.content))
    assert found == {
        1: [("user", "hi"), ("assistant", "hello")],
        2: [("user", "two things.\nFirst, the price.\nSecond, the size?"), ("assistant", "Sure.\n\nIt is 5.\n\nAnd small."),
            ("user", "Answer: fine")],
        3: [("user", "hi there"), ("assistant", "hello"), ("user", "bye")],
        4: [("user", "hi"), ("assistant", "hello\nyou")],
    }


def test_unnamed_turns_are_told_from_paragraphs(spark):
    """Invented chats in which empty lines set off the turns of a speaker without a name."""
    chats = [(i, "User: what now?\n\nwait a bit\nor two\nUser: and then?\n\ngo on") for i in range(30)]
    rows = transcripts.recover_turns(spark.createDataFrame(chats, "conv_id int, text string")).where("conv_id = 7").orderBy(
        "turn").collect()
    assert [(r.role, r.content) for r in rows] == [("user", "what now?"), ("assistant", "wait a bit\nor two"),
                                                   ("user", "and then?"), ("assistant", "go on")]


def test_a_filter_on_the_language_identifies_each_text_once(spark, odd):
    model = language.learn_languages(odd)
    found = odd.select("doc_id", language.identify_language(F.col("text"), model).alias("p")).where("p.lang_pred <> 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_long_texts_reach_python_in_small_batches(spark):
    import corpus_pipeline
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("a").alias("source"),
                                             F.repeat(F.lit("long "), 2000).alias("text"))
    corpus_pipeline.encode(spark, docs, "")
    sizes = docs.select("text").mapInPandas(lambda batches: (b.assign(n=b["text"].str.len().sum())[["n"]][:1] for b in batches),
                                            "n long").collect()
    assert sum(r.n for r in sizes) == 40_000_000 and max(r.n for r in sizes) < 10_000_000


def test_empty_tables(spark, nothing):
    labelled = nothing.select("doc_id", "text", F.lit(1).alias("label"))
    text = F.col("text")
    for df in (tokens.round_trip(nothing), simhash.near_duplicates(nothing), simhash.without_near_duplicates(nothing),
               nothing.select(quality.quality_score(text, quality.learn_quality(labelled))),
               line_rules.judge_documents(nothing), mixing.mix_sources(nothing), licenses.scan_licenses(nothing),
               nothing.select(language.identify_language(text, language.learn_languages(nothing))),
               nothing.select(toxicity.toxicity_score(text, toxicity.learn_toxicity(labelled))),
               sampling.with_next(nothing), sampling.fingerprints(nothing),
               transcripts.recover_turns(nothing, id_col="doc_id"),
               transcripts.recover_roles(nothing.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), "text"))):
        assert df.count() == 0


def test_odd_rows_and_clashing_columns(spark, odd):
    """Columns named like results must not get in the way."""
    docs = odd.withColumns({c: F.lit("x") for c in ("score", "fingerprint", "_text", "h", "key", "ids", "c", "tokens")})
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") > 5, 1).otherwise(0).alias("label"))
    n = docs.count()
    assert tokens.round_trip(docs).count() == n
    assert line_rules.judge_documents(docs).count() == n
    assert simhash.near_duplicates(docs).count() == n
    assert sampling.fingerprints(docs).count() == n
    assert licenses.scan_licenses(docs).count() == n
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    for value in (quality.quality_score(F.col("text"), quality.learn_quality(labelled)),
                  toxicity.toxicity_score(F.col("text"), toxicity.learn_toxicity(labelled))):
        assert docs.select(value.alias("v")).where("v between 0 and 1").count() == n
    found = {r.text: r.p.lang_pred for r in docs.select("text", language.identify_language(
        F.col("text"), language.learn_languages(docs)).alias("p")).collect()}
    assert found[None] == found[""] == found["😀 😀 😀 😀"] == found["½ ² ①"] == "und" and found["one"] == "en"
