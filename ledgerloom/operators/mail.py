"""Leave requests from inbound mail: sender matching, date extraction, rejects with reasons.

The text work is per row with built-in string functions (no Python), and the sender is
matched to employees by an equi join on the normalised address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_email, email_address

REQUEST_DOMAINS = ("@staff.example", "@login.example")
SUBJECT_WORD = "leave"
DATE_PATTERN = r"(?<![0-9])([0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"


def first_delivery(messages: DataFrame) -> DataFrame:
    """One row per message_id: the earliest received copy (repeats and redeliveries dropped)."""
    return messages.groupBy("message_id").agg(
        F.min_by(F.struct("received_at", "id", "email_from", "subject", "body"), F.struct("received_at", "id")).alias("m")
    ).select("message_id", "m.*")


def no_allocation_type(leaves: DataFrame) -> str | None:
    """The first leave type (by code) that needs no allocation."""
    return leaves.filter(~F.col("requires_allocation")).agg(F.min("type_code").alias("t")).first()["t"]


def parse_requests(messages: DataFrame, employees: DataFrame) -> DataFrame:
    """All candidate requests with their parsed fields and a ``reason`` (NULL when accepted).
    ``messages`` must hold one row per message_id."""
    sender = email_address(F.col("email_from"))
    from_staff = F.lit(False)
    for domain in REQUEST_DOMAINS:
        from_staff = from_staff | F.col("_sender").endswith(domain)
    is_request = F.lower(F.col("subject")).contains(SUBJECT_WORD) & from_staff
    m = messages.withColumn("_sender", sender).filter(F.coalesce(is_request, F.lit(False)))
    addresses = employees.select(
        F.explode(F.array_distinct(F.array(clean_email(F.col("work_email")), clean_email(F.col("user_email"))))).alias("_sender"),
        F.col("id").alias("employee_id"),
    ).filter(F.col("_sender").isNotNull())
    owner = addresses.groupBy("_sender").agg(F.min("employee_id").alias("employee_id"))
    text = F.regexp_replace(F.col("body"), r"<[^>]*>", "")
    found = F.regexp_extract_all(text, F.lit(DATE_PATTERN), 1)
    first = F.try_element_at(found, F.lit(1))
    second = F.when(F.size(found) >= 2, F.try_element_at(found, F.lit(2))).otherwise(first)
    parsed = (
        m.join(owner, "_sender", "left")
        .withColumn("_n", F.size(found))
        .withColumn("date_from", F.to_date(F.try_to_timestamp(first, F.lit("dd/MM/yyyy"))))
        .withColumn("date_to", F.to_date(F.try_to_timestamp(second, F.lit("dd/MM/yyyy"))))
    )
    reason = (
        F.when(F.col("employee_id").isNull(), F.lit("unknown_sender"))
        .when(F.col("_n") == 0, F.lit("no_date"))
        .when(F.col("date_from").isNull() | F.col("date_to").isNull(), F.lit("impossible_date"))
        .when(F.col("date_to") < F.col("date_from"), F.lit("dates_reversed"))
    )
    return parsed.withColumn("reason", reason).select(
        "message_id", "employee_id", "date_from", "date_to",
        (F.datediff("date_to", "date_from") + 1).cast("int").alias("days"),
        F.trim(F.col("subject")).alias("name"), "reason",
    )


def split_requests(parsed: DataFrame, type_code: str | None) -> tuple[DataFrame, DataFrame]:
    """(accepted leave requests of type ``type_code``, rejected messages with a reason)."""
    accepted = parsed.filter(F.col("reason").isNull()).select(
        "message_id", "employee_id", "date_from", "date_to", "days", "name", F.lit(type_code).cast("string").alias("type_code")
    )
    rejected = parsed.filter(F.col("reason").isNotNull()).select("message_id", "reason")
    return accepted, rejected


def leave_requests_from_mail(messages: DataFrame, employees: DataFrame, type_code: str | None) -> tuple[DataFrame, DataFrame]:
    """(accepted leave requests, rejected messages with a reason)."""
    return split_requests(parse_requests(first_delivery(messages), employees), type_code)
