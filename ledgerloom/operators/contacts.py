"""Contacts: name parts, contact numbers, default addresses, search, labels and vCards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .core import format_number, sequence_numbers
from .graph import top_ancestors

_WS = r"\s+"


def _clean(col: Column) -> Column:
    """Trimmed of surrounding white space; empty text reads as NULL."""
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def normalize_names(partners: DataFrame) -> DataFrame:
    """Person contacts: full name from set name parts, or parts split from the full name
    (first word is the first name, the rest the last name; a single word is a last name)."""
    p = partners.filter(~F.col("is_company")).select(
        F.col("id").alias("partner_id"),
        _clean(F.col("firstname")).alias("f"),
        _clean(F.col("middlename")).alias("m"),
        _clean(F.col("lastname")).alias("l"),
        _clean(F.col("name")).alias("n"),
    )
    has_parts = F.col("f").isNotNull() | F.col("m").isNotNull() | F.col("l").isNotNull()
    words = F.split(F.col("n"), _WS)
    one = F.size(words) == 1
    first = F.when(F.col("n").isNull(), None).when(one, None).otherwise(F.element_at(words, 1))
    last = F.when(F.col("n").isNull(), None).when(one, F.element_at(words, 1)).otherwise(
        F.array_join(F.slice(words, 2, F.size(words)), " ")
    )
    joined = F.concat_ws(" ", "f", "m", "l")
    return p.select(
        "partner_id",
        F.when(has_parts, F.col("f")).otherwise(first).alias("firstname"),
        F.when(has_parts, F.col("m")).alias("middlename"),
        F.when(has_parts, F.col("l")).otherwise(last).alias("lastname"),
        F.when(has_parts, joined).when(F.col("n").isNotNull(), F.array_join(words, " ")).alias("full_name"),
    )


def contact_numbers(partners: DataFrame, padding: int = 5) -> DataFrame:
    """Top-level contacts without a number get the next ones after the largest existing
    number, by id; contacts inherit their top ancestor's number; duplicates among top-level
    numbers are flagged."""
    top = partners.filter(F.col("parent_id").isNull())
    last = top.select(F.max(F.col("contact_number").try_cast("bigint")).alias("n0")).first()["n0"]
    start = int(last) if last is not None else 0
    todo = top.filter(F.col("contact_number").isNull()).select(F.col("id").alias("partner_id"))
    numbered = sequence_numbers(todo, ["partner_id"]).select(
        "partner_id", format_number("", F.col("seq") + F.lit(start), padding).alias("_new")
    )
    top_numbers = (
        top.select(F.col("id").alias("partner_id"), "contact_number")
        .join(numbered, "partner_id", "left")
        .select("partner_id", F.coalesce("contact_number", "_new").alias("number"))
    )
    shared = top_numbers.groupBy("number").agg(F.count("*").alias("_n"))
    top_flags = top_numbers.join(shared, "number", "left").select(
        "partner_id", "number", (F.coalesce(F.col("_n"), F.lit(1)) > 1).alias("dup")
    )
    tops = top_ancestors(partners)
    resolved = tops.join(top_flags.withColumnRenamed("partner_id", "top_id").drop("dup"), "top_id", "left")
    return resolved.join(top_flags.select("partner_id", "dup"), resolved["node_id"] == F.col("partner_id"), "left").select(
        F.col("node_id").alias("partner_id"),
        F.col("number").alias("contact_number"),
        F.coalesce(F.col("dup"), F.lit(False)).alias("duplicate"),
    )


def resolve_addresses(partners: DataFrame) -> DataFrame:
    """Invoice and delivery address per top-level partner: its lowest-id child of that type,
    else the partner itself."""
    kids = partners.filter(F.col("parent_id").isNotNull() & F.col("type").isin("invoice", "delivery")).groupBy("parent_id").agg(
        F.min(F.when(F.col("type") == "invoice", F.col("id"))).alias("_inv"),
        F.min(F.when(F.col("type") == "delivery", F.col("id"))).alias("_del"),
    )
    top = partners.filter(F.col("parent_id").isNull()).select(F.col("id").alias("partner_id"))
    return top.join(kids, top["partner_id"] == kids["parent_id"], "left").select(
        "partner_id", F.coalesce("_inv", "partner_id").alias("invoice_id"), F.coalesce("_del", "partner_id").alias("delivery_id")
    )


SEARCH_FIELDS = ("name", "email", "ref", "vat", "contact_number")


def search_contacts(partners: DataFrame, term: str) -> DataFrame:
    """Contacts whose name, email, reference, VAT or number contains ``term`` in any case."""
    needle = F.lit(term.lower())
    hit = F.lit(False)
    for f in SEARCH_FIELDS:
        hit = hit | F.coalesce(F.lower(F.col(f)).contains(needle), F.lit(False))
    return partners.filter(hit).select(F.col("id").alias("partner_id"), "name")


# Default honorific prefix by gender, used when a contact has none of its own.
DEFAULT_HONORIFICS = {"male": "Mr.", "female": "Ms."}


def contact_labels(partners: DataFrame, honorifics: DataFrame | None = None, numbered: bool = True) -> DataFrame:
    """Display labels of named persons with honorific prefixes and suffixes in sequence order,
    optionally as ``[number] label``. ``honorifics`` rows: partner_id, sequence, prefix, suffix;
    without it the gender default applies."""
    people = partners.filter(~F.col("is_company") & F.col("name").isNotNull())
    if honorifics is None:
        titles = F.create_map(*[x for k, v in DEFAULT_HONORIFICS.items() for x in (F.lit(k), F.lit(v))])
        pre = titles[F.lower(F.col("gender"))]
        suf = F.lit(None).cast("string")
        base = people.select("id", "name", "contact_number", pre.alias("prefixes"), suf.alias("suffixes"))
    else:
        per = honorifics.groupBy("partner_id").agg(F.array_sort(F.collect_list(F.struct("sequence", "prefix", "suffix"))).alias("h"))
        base = people.join(per, people["id"] == per["partner_id"], "left").select(
            "id", "name", "contact_number",
            F.array_join(F.transform("h", lambda x: x["prefix"]), " ").alias("prefixes"),
            F.array_join(F.transform("h", lambda x: x["suffix"]), " ").alias("suffixes"),
        )
    label = F.concat_ws(" ", F.nullif(F.col("prefixes"), F.lit("")), F.trim("name"), F.nullif(F.col("suffixes"), F.lit("")))
    if numbered:
        label = F.when(F.col("contact_number").isNotNull(), F.concat(F.lit("["), F.col("contact_number"), F.lit("] "), label)).otherwise(label)
    return base.select(F.col("id").alias("partner_id"), label.alias("label"))


def _vescape(col: Column) -> Column:
    """vCard text escaping: backslash, comma, semicolon and line breaks."""
    c = F.regexp_replace(col, r"\\", r"\\\\")
    c = F.regexp_replace(c, ",", r"\\,")
    c = F.regexp_replace(c, ";", r"\\;")
    return F.regexp_replace(c, r"\r\n|\r|\n", r"\\n")


def _prop(name: str, value: Column) -> Column:
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(name + ":"), value))


def stable_uid(id_col: Column, namespace: str = "ledgerloom-contact") -> Column:
    """A UUID-shaped identifier derived from the id, stable across exports."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), id_col.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def export_vcards(partners: DataFrame, names: DataFrame) -> DataFrame:
    """One vCard 3.0 text per contact. ``names`` gives split name parts (see ``normalize_names``)."""
    parents = partners.select(F.col("id").alias("_pid"), F.col("name").alias("_org"))
    split = names.select(
        F.col("partner_id").alias("id"), F.col("firstname").alias("_first"), F.col("middlename").alias("_middle"), F.col("lastname").alias("_last")
    )
    p = partners.join(split, "id", "left").join(
        parents, F.col("parent_id") == F.col("_pid"), "left"
    )
    n_value = F.concat_ws(
        ";", _vescape(F.coalesce("_last", F.when(F.col("is_company"), F.trim("name")), F.lit(""))),
        _vescape(F.coalesce("_first", F.lit(""))), _vescape(F.coalesce("_middle", F.lit(""))), F.lit(""), F.lit(""),
    )
    gender = F.upper(F.substring(F.col("gender"), 1, 1))
    lines = F.array(
        F.lit("BEGIN:VCARD"),
        F.lit("VERSION:3.0"),
        _prop("FN", _vescape(F.trim("name"))),
        F.concat(F.lit("N:"), n_value),
        _prop("KIND", F.when(F.col("is_company"), F.lit("org")).otherwise(F.lit("individual"))),
        _prop("ORG", _vescape(F.col("_org"))),
        _prop("ROLE", _vescape(F.col("function"))),
        _prop("EMAIL;TYPE=home", _vescape(F.trim("email"))),
        _prop("TEL;TYPE=home", _vescape(F.col("phone"))),
        _prop("LANG", F.col("lang")),
        _prop("TZ", F.col("tz")),
        _prop("GENDER", gender),
        _prop("BDAY", F.date_format("birthdate", "yyyy-MM-dd")),
        _prop("CATEGORIES", F.array_join(F.transform("category_ids", lambda c: c.cast("string")), ",")),
        _prop("NOTE", _vescape(F.col("comment"))),
        F.concat(F.lit("UID:urn:uuid:"), stable_uid(F.col("id"))),
        _prop("REV", F.date_format("write_date", "yyyyMMdd'T'HHmmss'Z'")),
        F.lit("END:VCARD"),
    )
    return p.select(F.col("id").alias("partner_id"), F.array_join(F.filter(lines, lambda x: x.isNotNull()), "\r\n").alias("vcard"))
