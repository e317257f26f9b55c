"""Contact jobs with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import contacts as ops
from ..sources.tables import Tables

SEARCH_TERM = "apex"


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full names from parts, and parts from full names, for person contacts."""
    return ops.normalize_names(Tables(spark, base_dir).partners)


def contact_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact numbers for top-level contacts, inherited by their contacts, with duplicate flags."""
    return ops.contact_numbers(Tables(spark, base_dir).partners)


def resolve_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice and delivery address per top-level partner."""
    return ops.resolve_addresses(Tables(spark, base_dir).partners)


def search_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts matching the search term in name, email, reference, VAT or number."""
    return ops.search_contacts(Tables(spark, base_dir).partners, SEARCH_TERM)


def contact_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered display labels with honorifics."""
    return ops.contact_labels(Tables(spark, base_dir).partners)


def export_vcards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vCard per contact."""
    partners = Tables(spark, base_dir).partners
    return ops.export_vcards(partners, ops.normalize_names(partners))


NORMALIZE_NAMES_SQL = r"""
WITH p AS (
    SELECT id AS partner_id,
           nullif(regexp_replace(firstname, '^\s+|\s+$', '', 'g'), '') AS f,
           nullif(regexp_replace(middlename, '^\s+|\s+$', '', 'g'), '') AS m,
           nullif(regexp_replace(lastname, '^\s+|\s+$', '', 'g'), '') AS l,
           nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS n
    FROM partners WHERE NOT is_company
),
w AS (SELECT *, regexp_split_to_array(n, '\s+') AS words FROM p)
SELECT partner_id,
       CASE WHEN f IS NOT NULL OR m IS NOT NULL OR l IS NOT NULL THEN f WHEN len(words) > 1 THEN words[1] END AS firstname,
       CASE WHEN f IS NOT NULL OR m IS NOT NULL OR l IS NOT NULL THEN m END AS middlename,
       CASE WHEN f IS NOT NULL OR m IS NOT NULL OR l IS NOT NULL THEN l
            WHEN len(words) = 1 THEN words[1] WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') END AS lastname,
       CASE WHEN f IS NOT NULL OR m IS NOT NULL OR l IS NOT NULL THEN concat_ws(' ', f, m, l)
            WHEN n IS NOT NULL THEN array_to_string(words, ' ') END AS full_name
FROM w
"""

RESOLVE_ADDRESSES_SQL = """
SELECT p.id AS partner_id,
       coalesce((SELECT min(c.id) FROM partners c WHERE c.parent_id = p.id AND c.type = 'invoice'), p.id) AS invoice_id,
       coalesce((SELECT min(c.id) FROM partners c WHERE c.parent_id = p.id AND c.type = 'delivery'), p.id) AS delivery_id
FROM partners p WHERE p.parent_id IS NULL
"""

SEARCH_CONTACTS_SQL = """
SELECT id AS partner_id, name FROM partners
WHERE coalesce(contains(lower(name), 'apex'), false) OR coalesce(contains(lower(email), 'apex'), false)
   OR coalesce(contains(lower(ref), 'apex'), false) OR coalesce(contains(lower(vat), 'apex'), false)
   OR coalesce(contains(lower(contact_number), 'apex'), false)
"""

CONTACT_NUMBERS_SQL = """
WITH RECURSIVE top AS (SELECT * FROM partners WHERE parent_id IS NULL),
n0 AS (SELECT coalesce(max(TRY_CAST(contact_number AS BIGINT)), 0) AS n0 FROM top),
new AS (
    SELECT t.id, row_number() OVER (ORDER BY t.id) + n0.n0 AS k FROM top t, n0 WHERE t.contact_number IS NULL
),
tn AS (
    SELECT t.id, coalesce(t.contact_number,
        CASE WHEN length(CAST(new.k AS VARCHAR)) >= 5 THEN CAST(new.k AS VARCHAR) ELSE lpad(CAST(new.k AS VARCHAR), 5, '0') END) AS number
    FROM top t LEFT JOIN new ON new.id = t.id
),
walk(node, cur, path) AS (
    SELECT id, parent_id, [id] FROM partners WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT w.node, p.parent_id, list_append(w.path, w.cur)
    FROM walk w JOIN partners p ON p.id = w.cur
    WHERE p.parent_id IS NOT NULL AND NOT list_contains(list_append(w.path, w.cur), p.parent_id)
),
ends AS (
    SELECT node, arg_max(cur, len(path)) AS last FROM walk GROUP BY node
),
child AS (
    SELECT e.node AS partner_id, tn.number
    FROM ends e LEFT JOIN partners p ON p.id = e.last LEFT JOIN tn ON tn.id = e.last AND p.parent_id IS NULL
),
dups AS (SELECT number FROM tn GROUP BY number HAVING count(*) > 1)
SELECT tn.id AS partner_id, tn.number AS contact_number, tn.number IN (SELECT number FROM dups) AS duplicate FROM tn
UNION ALL
SELECT partner_id, number, false FROM child
"""
