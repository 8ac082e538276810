"""Diners as persons: double registrations merged, with what each person ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def persons(diners: DataFrame) -> DataFrame:
    """``personId`` of every diner ``id``: the lowest id registered with the same e-mail.

    Case and surrounding white space make no difference.  Without an e-mail a diner is
    a person alone.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    known = diners.select("id", F.when(email != "", email).alias("email"))
    first = known.where("email IS NOT NULL").groupBy("email").agg(F.min("id").alias("first"))
    return known.join(first, "email", "left").select("id", F.coalesce("first", "id").alias("personId"))


def diner_report(orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Accounts, orders, revenue and last order per person, also of persons who never
    ordered; orders of unknown diners have a row with a null ``personId``.

    Orders are added up per diner before they meet the diners, so orders without a
    diner, or of a very busy one, do not pile up in a task.
    """
    per_diner = orders.groupBy(F.col("userId").alias("id")).agg(
        F.count("*").alias("placed"), F.sum("price").alias("paid"), F.max("ts").alias("last"))
    members = persons(diners).withColumn("account", F.lit(1))
    return (members.join(per_diner, "id", "full").groupBy("personId")
            .agg(F.count("account").alias("accounts"), F.coalesce(F.sum("placed"), F.lit(0)).alias("orders"),
                 F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue"), F.max("last").alias("lastOrder")))
