"""Personal data against a plain loop over the rules, and added spans against planted ones. All data is made up for the test."""

import random
import re

from innkeep.llm.personal_data import estimate_votes, personal_data


def _luhn(digits):
    doubled = [int(c) * (2 if k % 2 else 1) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def _digits(m):
    return re.sub("[^0-9]", "", m)


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
]


def _by_loop(text):
    found = [[(m.start(), k, m.end()) for m in re.finditer(p, text or "") if ok(m.group())] for k, (_, p, ok) in enumerate(RULES)]
    return (*map(len, found), ",".join(f"{RULES[k][0]}:{a}:{b}" for a, k, b in sorted(sum(found, []))))


def _card(rng):
    body = "".join(rng.choices("0123456789", k=15))
    return next(body + d for d in "0123456789" if _luhn(body + d))


def _rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 9)))
    odd = [None, "", "a@b", "a@b.c.d_x@y.zz", "..@x.y", "a@b@c.de", "1.2.3.4.5.6.7.8", "0.00.000.0255", "256.1.1.1", "+1", "+1 2",
           "é😀 m@x.org 😀 +49 (30) 123-4567 é", "4111 1111 1111 1111  4111-1111-1111-1111", "0" * 50_000, "a" * 50_000, "+1" * 9000,
           "1 " * 20_000, "m@x.org " * 3000, "a@b" + ".c" * 20_000]
    rows, planted = [(i, t) for i, t in enumerate(odd)], {}
    for i in range(len(odd), 600):
        parts = [word() for _ in range(rng.randint(5, 40))]
        kind = rng.choice(["none", "key", "password", "run", "long"])
        phone, card = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", _card(rng)
        secret = "".join(rng.choices("0123456789abcdef", k=30)) + "7a"
        said = {"none": "", "key": "AKIA" + "".join(rng.choices("ABCDEFGH2345", k=15)) + "7", "password": f"password={secret}",
                "run": f"{phone} {card}", "long": "".join(rng.choices("0123456789", k=16)) + " items"}[kind]
        text = " ".join([*parts[:3], said, *parts[3:]])
        if kind in ("key", "password", "run"):
            value = said.split("=")[-1]
            at = text.index(value)
            planted[i] = {(at, at + len(phone)), (at + len(phone) + 1, at + len(value))} if kind == "run" else {(at, at + len(value))}
        rows.append((i, text))
    return rows + [(None, "x@y.org"), (3, "again m@x.org")], planted


def test_rules_equal_a_loop_and_added_spans_are_the_planted_ones(spark):
    rows, planted = _rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_email int").repartition(3)
    got = personal_data(docs).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr((i, *_by_loop(t))) for i, t in rows)
    hits = extra = 0
    for r in got:
        assert set(r.base.split(",")) <= set(r.spans.split(",")) | {""}
        added = {tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith(("number", "secret"))}
        hits += len(added & planted.get(r.doc_id, set()))
        extra += len(added - planted.get(r.doc_id, set()))
    assert hits >= 0.95 * sum(map(len, planted.values())) and extra <= 0.05 * hits
    assert personal_data(docs.limit(0)).count() == 0


def test_estimated_reliabilities_follow_the_votes():
    """Two labelers that agree and one that votes at random: its votes decide nothing."""
    counts = {(s, s, r): 100 for s in (1, -1) for r in (1, -1)} | {(1, -1, 1): 2, (-1, 1, -1): 2}
    sure = estimate_votes(counts)
    assert min(sure[1, 1, 1], sure[1, 1, -1]) > 0.95 and max(sure[-1, -1, 1], sure[-1, -1, -1]) < 0.05
    assert estimate_votes({}) == {}
