"""Each corpus job against a plain-Python version or an exact round trip, on small rows with odd cases.

All texts, chats, pages and vectors here are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innkeep.llm import chat_format, embedding_links, language_id, license_scan, packing, quality_rules
from innkeep.llm import repeated_passages, shingle_join, source_mix, web_archives
from innkeep.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string, source string, n_chars long, size long, hash string, kept string"


def _prose(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) + ("." if rng.random() < 0.15 else "") for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows."""
    rng = random.Random(5)
    passage = _prose(rng, 70) + "."
    texts = [None, "", " \n\t ", "eins", "Zwei Wörter", "#$%& " * 30, "x " * 3000, _prose(rng, 6000)]
    for _ in range(25):
        t = _prose(rng, rng.randint(5, 200))
        words = t.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [t, t.upper(), " ".join(words), f"{_prose(rng, 30)}. {passage} {_prose(rng, 20)}"]
    out = [(i, t, rng.choice(["de", "en", None]), rng.choice(["a", "b", None]), len(t or ""), 1, "h", "k") for i, t in enumerate(texts)]
    return out + [out[8], out[9], (None, texts[8], None, None, 0, 1, "h", "k")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def test_statistics_and_learned_rules(spark, docs, none, rows):
    got = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    for i, text, *_ in rows[:-1]:
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        many = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 2000 else set(windows[:1]) if i == 6 else set()
        covered = {k + j for k, w in enumerate(windows) if w in many for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered)), i
        assert got[i].n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    rng = np.random.default_rng(1)
    values = {k: rng.random(600) for k in ("symbol_share", "mean_word")}
    bad = values["symbol_share"] > 0.7
    (rule,) = quality_rules.learn_rules(values, bad)
    assert (rule.holds(values) == bad).mean() > 0.98 and "symbol_share >=" in str(rule)
    labels = spark.createDataFrame([(1, None), (None, 0), (99999, 0)], "doc_id long, quality int")
    assert quality_rules.fit_rules(docs, labels) == []
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns
    assert quality_rules.keep_good_documents(none, labels).count() == 0


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, none, rows, words, percent):
    def shingles(text):
        found = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    part = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    got = shingle_join.similar_documents(docs, words, percent).where("doc_id IS NOT NULL").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((i, len(s), part[i]) for i, s in sets)
    kept = shingle_join.keep_one_of_each_group(docs, words, percent)
    assert {r.doc_id for r in kept.collect()} == {None, *part.values()} and kept.columns == docs.columns
    assert shingle_join.similar_documents(none).count() == 0


def test_shared_passage_stays_once(docs, none, rows):
    out = repeated_passages.remove_repeated_passages(docs.where("doc_id >= 8 AND text LIKE '%.%'"))
    passage = WORD.findall(rows[11][1])[31:100]
    held = [r.doc_id for r in out.collect() if " ".join(passage[10:60]) in (r.text or "")]
    assert held == [11]
    assert out.columns == docs.columns and all(r.n_chars == len(r.text) for r in out.collect())
    alone = docs.where("doc_id < 8")
    assert sorted(map(str, repeated_passages.remove_repeated_passages(alone).select("doc_id", "text").collect())) == sorted(
        map(str, alone.select("doc_id", "text").where("doc_id != 6").collect() + repeated_passages.remove_repeated_passages(
            alone.where("doc_id = 6")).select("doc_id", "text").collect()))
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_passages_of_50_words_in_mid_sentence(spark):
    rng = random.Random(8)

    def plain(words):
        return _prose(rng, words, "abcdefghijklmnop").replace(".", "")

    shared = [plain(50) for _ in range(60)]
    texts = [f"{plain(rng.randint(3, 30))} {passage} {plain(rng.randint(3, 30))}" for _ in range(2) for passage in shared]
    out = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    left = {r.doc_id: r.text for r in out.select("doc_id", "text").collect()}
    assert all(left[i] == texts[i] and passage not in left[i + 60] for i, passage in enumerate(shared))
    copies = spark.createDataFrame([(k, i, texts[i]) for i in range(60) for k in (i, i + 60)], "doc_id long, n_chars long, text string")
    assert sorted(r.doc_id for r in repeated_passages.remove_repeated_passages(copies).collect()) == list(range(60))


def test_mix_comes_near_its_targets(docs, none):
    plan = source_mix.mix_plan(docs).toPandas()
    assert len(plan) == docs.count() and (plan.taken <= 3 * plan["size"]).all()
    by = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert abs(by.target.sum() - plan["size"].sum()) < 1e-6 * plan["size"].sum()
    assert ((by.taken - by.target).abs() <= by.largest).all() and (by.target <= 3 * by.index + 1e-6).all()
    mixed = source_mix.mixed_documents(docs)
    words = F.regexp_count("text", F.lit(source_mix.WORD))
    assert mixed.columns == docs.columns and mixed.agg(F.sum(words)).first()[0] == plan.taken.sum()
    assert source_mix.mix_plan(none).count() == 0


def test_sources_that_tie_share_all_words(spark):
    for sizes in ([10, 20], [600] * 6, [0, 0, 30], [10, 20, 30, 1000]):
        sources = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        targets = [r.target for r in source_mix.source_targets(sources).orderBy("source").collect()]
        assert abs(sum(targets) - sum(sizes)) < 1e-6 * sum(sizes), (sizes, targets)
        assert all(t <= 3 * n + 1e-6 for t, n in zip(targets, sizes))


def test_packed_ids_read_back(docs, none, rows):
    folder = os.environ["TOKENIZER_DIR"]
    packed = packing.packed_documents(docs, folder, capacity=256, with_ids=True).cache()
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.05 * sum(map(len, sequences.values())) / 256 + 1
    encode, found = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), {}
    for r in packed.collect():
        ids = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        found.setdefault(r.doc_id, {})[r.start] = ids
    for i, text, *_ in rows:
        assert sum((found[i][k] for k in sorted(found[i])), []) == encode.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.packed_documents(none, folder).count() == 0


def test_links_of_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:20], 4, 0) + 0.25 * rng.standard_normal((80, 16))
    every = np.concatenate([base, near, near[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(every)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: r for r in embedding_links.link_embeddings(table).collect()}
    unit = every.astype(float) / np.linalg.norm(every.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    mine = np.array([got[i].n_links for i in range(len(every))])
    assert (mine <= links).all() and mine.sum() >= 0.9 * links.sum() > 0
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert embedding_links.link_embeddings(table.where("false")).count() == 0


def test_license_notices(spark, docs, none):
    texts = ["Licensed under the Apache License, Version 2.0.", "a the of " * 500 + "RELEASED under the\nMIT license!", "no license at all",
             "Licensed under the old Apache License Version 2.0", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.find_notices(table).collect()}
    assert got == {(0, "Apache-2.0"), (1, "MIT"), (3, "Apache-2.0")}
    assert license_scan.align([1, 2, 9, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert license_scan.find_notices(none).count() == license_scan.find_notices(docs).count() == 0


def test_every_place_of_a_notice(spark):
    texts = ["The foo library is released under the MIT License. The bar library is released under the MIT License. The end",
             "Released under the MIT License. " * 5, "Licensed under the Apache License, Version 2.0, or released under the MIT license",
             "Released under the Foo License"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.find_notices(table).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "MIT")] * 2 + [(1, "MIT")] * 5 + [(2, "Apache-2.0"), (2, "MIT")]
    assert all(texts[r.doc_id][r.start: r.start + r.length].lower() == "released under the mit license" for r in found if r.license == "MIT")


def test_license_texts_and_headers(spark):
    known = dict(license_scan.license_notices())
    gpl = ("This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by"
           "\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    texts = {f"Copyright 2020 A. Body\n\n{known[name]}\nmore": name for name in (
        "MIT", "MIT-0", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0")}
    texts |= {gpl.format("", 2): "GPL-2.0", gpl.format("", 3): "GPL-3.0", gpl.format("Lesser ", "2.1"): "LGPL-2.1", gpl.format("Affero ", 3): "AGPL-3.0",
              "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0", "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0"}
    found = license_scan.find_notices(spark.createDataFrame([(name, text) for text, name in texts.items()], "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name in texts.values())


def test_snapshots_of_chats_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "end")]
    logged = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for t in range(n)]
    logged += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "lost")]
    log = spark.createDataFrame(logged, "conv_id long, turn long, role string, text string")
    kept = chat_format.maximal_conversations(log)
    assert sorted(kept.collect()) == [(2, 4, 2), (5, 1, 1)]
    text = {r.conv_id: r.text for r in chat_format.render(log, kept).collect()}
    assert text[5] == "<|im_start|>user\nother<|im_end|>" and text[2].count("<|im_end|>") == 4
    assert chat_format.maximal_conversations(log.where("false")).count() == 0


def test_held_out_languages(spark, none):
    rng = random.Random(2)
    words = {k: ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(60)] for k, letters in (("aa", "abcdeilo"), ("bb", "mnoprste"))}
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k, "s", 0, 1, "h", "k") for i in range(80) for k in ("aa", "bb")]
    table = spark.createDataFrame(rows, DOC)
    known = language_id.learn_languages(table, F.col("doc_id") < 40)
    judged = language_id.identify_languages(table.where("doc_id >= 40"), known).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) and all(0 <= r.score <= 1 for r in judged)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ж")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd, known).orderBy("doc_id").collect()] == [True] * 3 + [False]
    assert {r.lang_pred for r in language_id.identify_languages(odd, {}).collect()} == {"und"}
    assert language_id.identify_languages(none, known).count() == 0


def test_converted_archives_read_back(spark):
    pages = [b"a" * 2000, b"a" * 2000, b"short", b"short", b"", "ž\r\n\r\nWARC/1.1\r\n".encode() * 200]
    blocks = [b"HTTP/1.1 200 OK\r\nRank: %d\r\n\r\n" % i + p for i, p in enumerate(pages)] + [b"192.0.2.1"]
    about = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = f"filedesc://t.arc 0.0.0.0 20260101 text/plain {len(about)}\n{about}".encode()
    records = [head, *(b"http://example.com/a b/%d 192.0.2.1 2026010203 text/html %d\n" % (i, len(b)) + b for i, b in enumerate(blocks))]
    arc, warc = scratch_path(spark, "arc"), scratch_path(spark, "warc")
    web_archives.write_records(spark.createDataFrame([(bytearray(r),) for r in records], "record binary").coalesce(1), arc, "\n")
    web_archives.convert_archives(spark, arc, warc, rank_header="Rank")
    got = {r.url: r for r in web_archives.read_archives(spark, warc, with_payload=True).collect()}
    at = [got[f"http://example.com/a b/{i}"] for i in range(7)]
    assert [r.record_type for r in at] == ["revisit", *["response"] * 5, "resource"]
    assert at[0].refers_to == at[1].record_id and at[0].payload_digest == at[1].payload_digest
    assert [bytes(r.payload) for r in at[1:6]] == pages[1:] and at[1].time == "2026-01-02T03:00:00Z"
