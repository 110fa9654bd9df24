"""Guest records: merging duplicates, upserting contacts from requests, registering accounts.

Guests are matched by the lower-cased e-mail with no trimming (a leading space
keeps a row apart); among several rows of one e-mail the oldest (created_at,
then guest_id) counts. Per-key choices are grouped aggregates (``min_by``,
``max_by``), which combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import stored


def guest_key_for(email_key) -> F.Column:
    """A stable UUID-shaped id for a guest created from an e-mail key."""
    h = F.sha2(F.concat(F.lit("guest:"), email_key), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def oldest_guest_per_email(guest: DataFrame) -> DataFrame:
    """email_key with the oldest guest row's id and its stored fields."""
    return (guest.groupBy(F.lower("email").alias("email_key"))
            .agg(F.min_by(F.struct("guest_id", "email", "name", "phone", "erp_customer_id", "password_hash"),
                          F.struct("created_at", "guest_id")).alias("g"))
            .select("email_key", F.col("g.*")))


def merge_duplicate_guests(guest: DataFrame) -> DataFrame:
    """guest_id → kept_guest_id: the oldest row per lower-cased e-mail is kept."""
    kept = oldest_guest_per_email(guest).select("email_key", F.col("guest_id").alias("kept_guest_id"))
    return (guest.select("guest_id", F.lower("email").alias("email_key"))
            .join(kept, "email_key").select("guest_id", "kept_guest_id"))


def moved_bookings(reservation: DataFrame, mapping: DataFrame) -> DataFrame:
    """The bookings of dropped guests, under the guest that is kept."""
    moved = mapping.where("guest_id != kept_guest_id").distinct()
    return reservation.join(moved, "guest_id").withColumn("guest_id", F.col("kept_guest_id")).select(*reservation.columns)


def upsert_guest_contacts(contacts: DataFrame, guest: DataFrame) -> DataFrame:
    """Merge contacts (seq, email, name, phone, erp_customer_id) into guests by lower-cased e-mail.

    Per touched key: the last contact's name; the last non-null contact phone,
    else the stored one; the stored ERP id if set, else the first non-null
    contact value; the stored e-mail spelling, or the first contact's for a
    new guest. New guests get an id derived from the key.
    """
    c = (contacts.withColumn("email_key", F.lower("email"))
         .groupBy("email_key")
         .agg(F.max_by("name", "seq").alias("c_name"),
              F.max_by("phone", F.when(F.col("phone").isNotNull(), F.col("seq"))).alias("c_phone"),
              F.min_by("erp_customer_id", F.when(F.col("erp_customer_id").isNotNull(), F.col("seq")))
              .alias("c_erp"),
              F.min_by("email", "seq").alias("c_email")))
    old = oldest_guest_per_email(guest)
    j = c.join(stored(old), "email_key", "left")
    return j.select("email_key",
                    F.coalesce("guest_id", guest_key_for(F.col("email_key"))).alias("guest_id"),
                    F.coalesce("email", "c_email").alias("email"),
                    F.col("c_name").alias("name"),
                    F.coalesce("c_phone", "phone").alias("phone"),
                    F.coalesce("erp_customer_id", "c_erp").alias("erp_customer_id"))


def upserted_guests(guest: DataFrame, upserted: DataFrame, contacts: DataFrame) -> DataFrame:
    """The guest rows that an upsert changes or adds.

    A new guest is created at the time (``received_at``) of its first contact.
    """
    first = contacts.groupBy(F.lower("email").alias("email_key")).agg(F.min("received_at").alias("met_at"))
    old = guest.select("guest_id", "password_hash", "last_login_at", "created_at")
    return (upserted.join(first, "email_key").join(stored(old), "guest_id", "left")
            .withColumn("created_at", F.coalesce("created_at", "met_at")).select(*guest.columns))


def bookings_with_guests(bookings: DataFrame, contacts: DataFrame, guest: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """New bookings (with the e-mail they were made under) given their guests, and the guest rows that this changes or adds."""
    upserted = upsert_guest_contacts(contacts, guest)
    ids = upserted.select("email_key", "guest_id")
    keyed = bookings.withColumn("email_key", F.lower("email")).join(ids, "email_key").select(*columns)
    return {"reservation": keyed, "guest": upserted_guests(guest, upserted, contacts)}


def register_guest_accounts(registrations: DataFrame, guest: DataFrame) -> DataFrame:
    """Outcome per registration (seq, valid, name, email, phone, password_hash), in seq order.

    The first valid registration of an e-mail upgrades a guest row without a
    password (keeping its id and bookings) or creates a new guest; any other
    registration of an e-mail that has, or has just been given, an account is
    refused as ``exists``.
    """
    valid = registrations.where(F.col("valid")).withColumn("email_key", F.lower("email"))
    first = valid.groupBy("email_key").agg(F.min("seq").alias("_first"))
    match = oldest_guest_per_email(guest).select("email_key", F.col("guest_id").alias("_gid"),
                                                F.col("password_hash").alias("_pw"))
    j = valid.join(first, "email_key").join(stored(match), "email_key", "left")
    is_first = F.col("seq") == F.col("_first")
    outcome = (F.when(F.col("_gid").isNotNull() & F.col("_pw").isNotNull(), "exists")
               .when(is_first & F.col("_gid").isNotNull(), "upgraded")
               .when(is_first, "created")
               .otherwise("exists"))
    gid = F.coalesce(F.col("_gid"), guest_key_for(F.col("email_key")))
    decided = j.select("seq", outcome.alias("outcome"), gid.alias("guest_id"), "email_key", "name", "email",
                       "phone", "password_hash", "received_at")
    invalid = registrations.where(~F.col("valid")).select(
        "seq", F.lit("invalid").alias("outcome"), F.lit(None).cast("string").alias("guest_id"),
        F.lit(None).cast("string").alias("email_key"), "name", "email", "phone", "password_hash", "received_at")
    return decided.unionByName(invalid)


def registered_guests(guest: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The guest rows that registrations change or add: password, name and, if given, phone."""
    done = outcomes.where(F.col("outcome").isin("upgraded", "created"))
    old = guest.select("guest_id", "erp_customer_id", F.col("email").alias("_email"), F.col("phone").alias("_phone"),
                       "last_login_at", "created_at")
    return done.join(stored(old), "guest_id", "left").withColumns({
        "email": F.coalesce("_email", "email"), "phone": F.coalesce("phone", "_phone"),
        "created_at": F.coalesce("created_at", "received_at")}).select(*guest.columns)
