"""Joins with the guest table never send it whole to every executor, however small its files are."""

import datetime as dt

from innkeep.operators import customers as cu
from innkeep.sources.schemas import SCHEMAS

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def sent_whole(df, column):
    """Whether a side with ``column`` is broadcast in the plan of ``df``."""
    below = df._jdf.queryExecution().sparkPlan().toString().split("\n")
    joins = [line for line in below if "BroadcastHashJoin" in line]
    return any(f"[{column}#" in line for line in joins)


def test_guests_are_merged(spark, tmp_path):
    """The guest and the contact are made up for the test."""
    def stored(table, *found):
        spark.createDataFrame([[r.get(f.name) for f in SCHEMAS[table]] for r in found], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}")
        return spark.read.schema(SCHEMAS[table]).parquet(f"{tmp_path}/{table}")

    guest = stored("guest", {"guest_id": "g1", "name": "A", "email": "A@example.org", "created_at": AT})
    contacts = spark.createDataFrame([(1, "a@example.org", "B", None, None, AT)],
                                     "seq long, email string, name string, phone string, erp_customer_id string, received_at timestamp")
    upserted = cu.upsert_guest_contacts(contacts, guest)
    changed = cu.upserted_guests(guest, upserted, contacts)
    assert [(r.guest_id, r.email, r.name) for r in changed.collect()] == [("g1", "A@example.org", "B")]
    assert not sent_whole(upserted, "email_key") and not sent_whole(changed, "guest_id")
