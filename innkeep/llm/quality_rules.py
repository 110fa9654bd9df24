"""Keep or reject documents by a learned list of readable threshold rules.

The rules come from sequential covering: a rule grows by adding the threshold test that
gains most information about low-quality documents, is pruned on held-back rows, and the
documents it covers are set aside before the next rule grows. The result is an ordered
list of conjunctions such as ``symbol_share >= 0.07 AND mean_word >= 5.1``, turned into
one ``CASE WHEN`` expression that Spark evaluates on every document.

Odd input: a null or empty text has no words and fails the base checks; labels that are
null or name no document are not learned from; without labelled low-quality documents
there are no rules and the base checks decide alone. Repeated rows are judged one by one.
Columns of the input that share a name with a statistic are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from innkeep.llm.blocks import blocks, mix, runs

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks",
              "n_digits")


def _share(part: str, whole: str) -> str:
    return f"{part} / greatest({whole}, 1)"


#: What rules may test, as SQL over the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word": _share("word_chars", "n_words"),
    "symbol_share": _share("n_symbols", "word_chars"),
    "upper_share": _share("n_upper", "word_chars"),
    "mark_share": _share("n_marks", "word_chars"),
    "digit_share": _share("n_digits", "word_chars"),
    "repeat_share": _share("n_repeat_words", "n_words"),
    "dup_line_share": _share("n_dup_lines", "n_lines"),
    "line_words": _share("n_words", "n_lines"),
}


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs again anywhere, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = earlier[order[1:]] = same
    again[order[:-1]] |= same
    return again, earlier


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = []
    for b in blocks(texts):
        start, end, text = b.words()
        per_text = lambda items: np.bincount(items, minlength=b.size)
        inside = np.zeros(len(b.data) + 1, np.int8)
        inside[start] += 1
        np.subtract.at(inside, end, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

        windows, at = runs(b.spans(start, end), text, WINDOW)
        again, _ = _repeated(mix(windows + mix(text[at])))
        edges = lambda items: np.bincount(items, minlength=len(start) + 1)
        covered = np.cumsum(edges(at[again]) - edges(at[again] + WINDOW))[:-1] > 0

        # A line opens at the start of its text or after a line break.
        breaks = np.flatnonzero(b.data == 10)
        line_text = np.concatenate([np.arange(b.size), b.text_of(breaks)])
        line_start = np.concatenate([b.offsets[:-1], breaks + 1])
        order = np.lexsort((line_start, line_text))
        line_text, line_start = line_text[order], line_start[order]
        last = np.append(line_text[1:] != line_text[:-1], True)
        line_end = np.where(last, b.offsets[line_text + 1], np.append(line_start[1:] - 1, 0))
        full = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
        line_text, line_start, line_end = line_text[full], line_start[full], line_end[full]
        _, earlier = _repeated(mix(b.spans(line_start, line_end) + mix(line_text)))

        parts.append({
            "n_words": per_text(text),
            "word_chars": b.count(inside & ((b.data & 0xC0) != 0x80)),
            "n_symbols": b.count(np.isin(b.data, np.frombuffer(SYMBOLS, np.uint8))),
            "n_dup_lines": per_text(line_text[earlier]),
            "n_repeat_words": per_text(text[covered]),
            "n_lines": per_text(line_text),
            "n_upper": b.count((b.data >= 65) & (b.data <= 90)),
            "n_marks": b.count((b.data == 33) | (b.data == 63)),
            "n_digits": b.count((b.data >= 48) & (b.data <= 57)),
        })
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in STATISTICS}


def text_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the word, line and character statistics of each whole text."""
    kept = [c for c in docs.columns if c not in STATISTICS and (keep_text or c != text)]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    schema = ", ".join([schema] * bool(kept) + [f"{s} long" for s in STATISTICS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _statistics(batch.column(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(found[s], pa.int64()) for s in STATISTICS],
                [*kept, *STATISTICS])

    return docs.select(*{*kept, text}).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Rule:
    """Tests that must all hold: (feature, ``<=`` or ``>=``, threshold)."""

    tests: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " AND ".join(f"{f} {op} {t:g}" for f, op, t in self.tests)

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(rows.values()))), bool)
        for feature, op, t in self.tests:
            out &= rows[feature] <= t if op == "<=" else rows[feature] >= t
        return out

    def column(self) -> Column:
        return F.expr(" AND ".join(f"({FEATURES[f]}) {op} {t!r}D" for f, op, t in self.tests))


def _gain(p: np.ndarray, n: np.ndarray, p0: int, n0: int) -> np.ndarray:
    """Information gained about the low-quality rows still covered."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(p > 0, p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), -np.inf)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, max_tests: int) -> list[tuple[str, str, float]]:
    tests: list[tuple[str, str, float]] = []
    inside = np.ones(len(bad), bool)
    while len(tests) < max_tests and (n0 := int((inside & ~bad).sum())) and (p0 := int((inside & bad).sum())):
        best = (1e-9, None)
        for feature, values in rows.items():
            v, y = values[inside], bad[inside]
            order = np.argsort(v, kind="stable")
            v, y = v[order], y[order]
            ends = np.flatnonzero(np.append(v[1:] != v[:-1], False))
            if not len(ends):
                continue
            p, n = np.cumsum(y)[ends], np.cumsum(~y)[ends]
            middle = (v[ends] + v[ends + 1]) / 2
            for op, gains in (("<=", _gain(p, n, p0, n0)), (">=", _gain(p0 - p, n0 - n, p0, n0))):
                k = int(np.argmax(gains))
                if gains[k] > best[0]:
                    best = (gains[k], (feature, op, float(np.float32(middle[k]))))
        if best[1] is None:
            break
        tests.append(best[1])
        inside &= Rule((best[1],)).holds(rows)
    return tests


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_covered: int = 5,
                max_rules: int = 12, max_tests: int = 4) -> list[Rule]:
    """An ordered list of rules for the rows marked ``bad``, by sequential covering.

    Every third row is held back for pruning: tests are dropped from the end of a grown rule
    while that does not lower its worth there. A rule is accepted if ``min_precision`` of all
    rows it covers are bad; learning ends with the first rule that is not.
    """
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    pick = lambda where: {k: v[where] for k, v in rows.items()}
    while len(rules) < max_rules and (left & bad & ~held).sum() >= min_covered:
        tests = _grow(pick(left & ~held), bad[left & ~held], max_tests)
        if not tests:
            break
        check, y = pick(left & held), bad[left & held]

        def worth(size: int) -> float:
            hit = Rule(tuple(tests[:size])).holds(check)
            return (int((hit & y).sum()) - int((hit & ~y).sum())) / max(1, int(hit.sum()))

        rule = Rule(tuple(tests[: max(range(1, len(tests) + 1), key=lambda k: (worth(k), -k))]))
        hit = rule.holds(rows) & left
        if (hit & bad).sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Learn rules from the documents that ``labels(doc_id, quality)`` marks 0 (low) or 1.

    At most ``max_labelled`` labels, those with the lowest hash of their id, are learned from,
    so the fit has the same size and result whatever the corpus holds.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled))
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), keep_text=False)
    found = sample.selectExpr("doc_id", "quality", *(f"{e} AS f_{k}" for k, e in FEATURES.items())).toPandas()
    found = found.sort_values(["doc_id", *(f"f_{k}" for k in FEATURES)], kind="stable")
    return learn_rules({k: found[f"f_{k}"].to_numpy(float) for k in FEATURES}, found["quality"].to_numpy() == 0, **options)


def judge(statistics: DataFrame, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add base_failed, the number of the first rule that holds (``rule``, null if none), and kept."""
    first = F.lit(None).cast("int")
    for k, rule in reversed([*enumerate(rules)]):
        first = F.when(rule.column(), k).otherwise(first)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (statistics.withColumns({"base_failed": failed, "rule": first})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def document_verdicts(spark, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels beside them."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge(text_statistics(docs.select("doc_id", "text"), keep_text=False), fit_rules(docs, labels))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base checks and that no learned rule rejects, with their own columns."""
    inner = docs.select(F.struct(*docs.columns).alias("row"), "text")
    judged = judge(text_statistics(inner, keep_text=False), fit_rules(docs, labels))
    return judged.where("kept").select("row.*")
