"""Contacts, audits, graph jobs and sketches: DuckDB SQL, exact counts and rank checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import contacts as cops
from ledgerloom.operators import graph
from ledgerloom.plans import contacts as cj
from ledgerloom.plans import quality as qj

from .conftest import assert_matches_sql, duck

CASES = [
    ("normalize_names", cj.normalize_names, cj.NORMALIZE_NAMES_SQL),
    ("contact_numbers", cj.contact_numbers, cj.CONTACT_NUMBERS_SQL),
    ("resolve_addresses", cj.resolve_addresses, cj.RESOLVE_ADDRESSES_SQL),
    ("search_contacts", cj.search_contacts, cj.SEARCH_CONTACTS_SQL),
    ("audit_finance", qj.audit_finance, qj.AUDIT_FINANCE_SQL),
    ("audit_hr", qj.audit_hr, qj.AUDIT_HR_SQL),
    ("manager_closure", qj.manager_closure, qj.MANAGER_CLOSURE_SQL),
    ("reconciliation_groups", qj.reconciliation_groups, qj.RECONCILIATION_GROUPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_name_split_example(spark):
    df = spark.createDataFrame(
        [(1, False, "  Ana   Maria Ruiz ", None, None, None), (2, False, "Solo", None, None, None), (3, False, None, " Jo ", "", "Lee")],
        "id bigint, is_company boolean, name string, firstname string, middlename string, lastname string",
    )
    rows = {r.partner_id: r for r in cops.normalize_names(df).collect()}
    assert (rows[1].firstname, rows[1].middlename, rows[1].lastname, rows[1].full_name) == ("Ana", None, "Maria Ruiz", "Ana Maria Ruiz")
    assert (rows[2].firstname, rows[2].lastname) == (None, "Solo")
    assert (rows[3].firstname, rows[3].middlename, rows[3].full_name) == ("Jo", None, "Jo Lee")


def test_components_of_a_long_chain(spark):
    """A path of 200 nodes in shuffled order collapses into one group labelled by its smallest id."""
    import random

    edges = [(i, i + 1) for i in range(1, 200)]
    random.Random(7).shuffle(edges)
    labels = graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert labels.select("label").distinct().collect()[0].label == 1
    assert labels.count() == 200


def test_partner_estimates_within_tolerance(spark, sf_dir):
    est = {(r.company_id, str(r.month)): r.partners_estimate for r in qj.approx_active_partners(spark, sf_dir).collect()}
    exact = duck(sf_dir).sql(
        """SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS m, count(DISTINCT partner_id) AS n
           FROM move_lines WHERE state = 'posted' AND display_type IS DISTINCT FROM 'line_section' GROUP BY 1, 2"""
    ).fetchall()
    assert len(exact) == len(est)
    for company, month, n in exact:
        got = est[(company, str(month))]
        if n < 100:
            assert got == n
        else:
            assert abs(got - n) <= 0.05 * n


def test_delay_quantiles_rank_within_one_percent(spark, sf_dir):
    got = {(r.company_id, str(r.month)): (r.p50, r.p90) for r in qj.payment_delay_quantiles(spark, sf_dir).collect()}
    delays = duck(sf_dir).sql(
        """WITH l AS (SELECT DISTINCT ON (m.id) m.* FROM move_lines m JOIN accounts a ON a.id = m.account_id
                      WHERE m.state = 'posted' AND m.display_type IS DISTINCT FROM 'line_section'
                        AND a.account_type = 'asset_receivable' AND m.move_type = 'out_invoice'),
                s AS (SELECT DISTINCT ON (id) * FROM partial_reconciles)
           SELECT l.company_id, CAST(date_trunc('month', l.date) AS DATE), list(CAST(s.max_date - l.date AS INTEGER))
           FROM s JOIN l ON l.id = s.debit_move_id GROUP BY 1, 2"""
    ).fetchall()
    assert len(delays) == len(got)
    for company, month, values in delays:
        values = sorted(values)
        n = len(values)
        for q, v in zip((0.5, 0.9), got[(company, str(month))]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_free_form_contact_jobs(spark, sf_dir):
    cards = cj.export_vcards(spark, sf_dir)
    assert cards.count() == spark.read.parquet(f"{sf_dir}/partners.parquet").count()
    assert cards.filter(~F.col("vcard").startswith("BEGIN:VCARD")).count() == 0
    assert cj.contact_labels(spark, sf_dir).count() > 0
