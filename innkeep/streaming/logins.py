"""Sign-in lock-outs as a stream.

Raw attempts are labelled in (created_at, id) order per lower-cased e-mail:
``locked`` when at least 5 earlier attempts labelled ``invalid`` fall in the
trailing 15 minutes (old edge exclusive), else ``ok`` or ``invalid`` from the
credential result. Locked attempts are never logged, so they never count as
failures later, and a success does not reset the count. That fold depends on
earlier labels, so it runs per account in ``applyInPandasWithState``.

Every attempt is labelled as it arrives. One that arrives after newer ones changes what those should have been,
so the state keeps an account's attempts of the last day: they are labelled anew, and labels that
change are written again. The newest label of an attempt counts, which makes the result the same for any
split into micro-batches. An attempt more than a day late is labelled by the failures still known.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from innkeep.sources.archive import latest_rows, write_batch
from innkeep.streaming.common import run_to_end, table_stream

WINDOW_US = 15 * 60 * 1_000_000
LIMIT = 5
KEEP_US = 24 * 3_600 * 1_000_000

OUT_SCHEMA = "id long, email_key string, label string"
STATE_SCHEMA = "known string"  # JSON: the columns of the attempts kept, and the failures before them


def label_attempts(times_us, successes, ids, fails: list[int]) -> tuple[list[str], list[int]]:
    """Label attempts (already in (time, id) order) given earlier failure times; returns labels and all failures, sorted."""
    labels = []
    fails = sorted(fails)
    for t, ok in zip(times_us, successes):
        recent = bisect_right(fails, t) - bisect_right(fails, t - WINDOW_US)
        if recent >= LIMIT:
            labels.append("locked")
        elif ok:
            labels.append("ok")
        else:
            labels.append("invalid")
            insort(fails, t)
    return labels, fails


def relabel(known: pd.DataFrame, new: pd.DataFrame, fails: list[int]) -> tuple[pd.DataFrame, pd.DataFrame, list[int]]:
    """Put ``new`` attempts (t_us, id, success) among the ``known`` ones, which have labels, and label them all.

    fails: failures before the known attempts. Returns the attempts whose label is new or has changed, those to
    keep, and the failures before the kept ones that still matter.
    """
    new = new[~new["id"].isin(known["id"])].drop_duplicates("id")
    both = pd.concat([known, new.assign(label="")], ignore_index=True).sort_values(["t_us", "id"], ignore_index=True)
    before = both["label"]
    labels, _ = label_attempts(both["t_us"].tolist(), both["success"].tolist(), both["id"].tolist(), fails)
    both = both.assign(label=labels)
    keep = both["t_us"] > both["t_us"].max() - KEEP_US
    edge = int(both.loc[keep, "t_us"].min()) - WINDOW_US
    old = fails + both.loc[~keep & (both["label"] == "invalid"), "t_us"].tolist()
    return both[both["label"] != before], both[keep], [t for t in old if t > edge]


def _fold(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    columns = ["t_us", "id", "success", "label"]
    *held, fails = json.loads(state.get[0]) if state.exists else ([], [], [], [], [])
    known = pd.DataFrame(dict(zip(columns, held)))
    changed, kept, fails = relabel(known, pd.concat(list(pdfs), ignore_index=True)[columns[:3]], fails)
    state.update((json.dumps([*(kept[c].tolist() for c in columns), fails]),))
    yield pd.DataFrame({"id": changed["id"].astype("int64"), "email_key": key[0], "label": changed["label"]})


def lockout_labels(attempts: DataFrame) -> DataFrame:
    """Label a stream of attempts per account; an attempt comes again when its label changes."""
    df = attempts.select(F.lower("email").alias("email_key"), "id", F.unix_micros("created_at").alias("t_us"), "success")
    return df.groupBy("email_key").applyInPandasWithState(
        _fold, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def stream_login_lockouts(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Run the lock-out stream over the sign-in log files; return the newest label of each attempt."""
    labels = lockout_labels(table_stream(spark, folder, "login_attempt", max_files))
    q = (labels.writeStream.outputMode("update").foreachBatch(lambda rows, batch: write_batch(rows, f"{work}/labels", batch))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return latest_rows(spark, f"{work}/labels", OUT_SCHEMA)
