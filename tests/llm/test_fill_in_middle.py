"""Texts cut for infilling, against a plain loop over their units. All texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from innkeep.llm.fill_in_middle import Cutter, chunk_ends, fill_in_middle, original_text, place

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def _texts():
    rng = random.Random(3)
    words = ["the", "Haus", "über", "日本", "x1", "\n", "a-b", "😀", "naïve", "."]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(120)]
    shared = " ".join(rng.choices(words, k=4000))
    return [None, "", "a", "é", "a<P>b", "<M>", "x" * 200_000, "é" * 90_000, shared, f"head {shared} tail", *prose, *prose[:5]]


def _by_loop(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    h = [int(hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    head, middle, tail = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h[3] % 100 < 20:
        return n, "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return n, "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


def test_cuts_equal_a_loop_and_texts_come_back(spark):
    rows = [(i, t, "other") for i, t in enumerate(_texts())] + [(None, "no id here", None), (7, "a second text of one id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    got = fill_in_middle(docs).withColumn("back", original_text("output", "form")).collect()
    assert {"plain", "psm", "spm"} == {r.form for r in got}
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = sorted(((i, *_by_loop(i, t), t or "") for i, t, _ in rows), key=key)
    assert sorted(map(tuple, got), key=key) == want
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_unit_is_found_and_shared_chunks_are_summarised_once():
    text = ("ab é, " * 3000 + "日" * 40_000).encode()
    data = np.frombuffer(text, np.uint8)
    cutter = Cutter(size=3)
    layout = cutter.layout(data)
    at = [m.start() for m in UNIT.finditer(text.decode())]
    for k in (0, 1, 2, 17, len(at) - 1, *range(5, len(at), 997)):
        assert place(data, layout, k)[1] == at[k]
    assert place(data, layout, len(at)) == (len(text), len(text.decode())) and len(cutter.known) <= 3
    rng = np.random.default_rng(1)
    body = rng.integers(97, 123, 60_000).astype(np.uint8)
    moved = np.concatenate([rng.integers(97, 123, 777).astype(np.uint8), body])
    ends = set((chunk_ends(moved) - 777).tolist())
    assert len(set(chunk_ends(body).tolist()) - ends) <= 1 < len(ends)
