"""Salary structures and rules kept in tables: the standard rules give the standard lines, and cases worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerloom.operators import payroll
from ledgerloom.operators.rule_book import rule_book_lines
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.tables import Tables

from .conftest import rows_of

FIELDS = ("id", "code", "name", "sequence", "category", "parent_rule_id", "condition_type", "condition", "range_min", "range_max", "amount_type", "amount", "base", "quantity")


def rule(key: int, code: str, sequence: int, category: str, base: str, **other) -> tuple:
    row = dict.fromkeys(FIELDS) | {"condition_type": "none", "amount_type": "expression"}
    row |= {"id": key, "code": code, "name": code, "sequence": sequence, "category": category, "base": base} | other
    return tuple(row[f] for f in FIELDS)


def lines(spark, slips, structures, rules, categories=()):
    tables = {"salary_structures": structures, "salary_rules": rules, "salary_categories": categories}
    return rule_book_lines(slips, *(spark.createDataFrame(list(rows), SCHEMAS[name]) for name, rows in tables.items()))


@pytest.fixture(scope="module")
def slips(spark):
    """Slip 1 is of structure A, 2 of B, 3 of none that is known, 4 cancelled."""
    rows = [(n, 10 + n, state, code, D(wage), [("LO", D(5)), ("LO", D(6))]) for n, state, code, wage in [(1, "done", "A", 100), (2, "draft", "B", 1000), (3, "done", "X", 1), (4, "cancel", "A", 1)]]
    return spark.createDataFrame(rows, "slip_id long, contract_id long, state string, struct_code string, wage decimal(18,2), inputs array<struct<code:string,amount:decimal(18,2)>>")


def totals(df) -> dict:
    return {(r.slip_id, r.code): r.total for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_standard_rules_kept_in_tables(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    pairs = payroll.slip_contracts(t.payslips, t.contracts).filter("struct_code IN ('BASE', 'ME', 'MEGG')")
    rules, own = [], {s: [] for s in payroll.STRUCTURE_PARENTS}
    for key, r in enumerate(payroll.DEFAULT_RULES, 1):
        condition = {"condition_type": "expression", "condition": r.condition.replace(" IS NOT NULL", " <> 0")} if r.condition else {}
        rules.append(rule(key, r.code, r.sequence, r.category, r.amount, **condition))
        own[next(s for s in own if s in (r.structures or own))].append(key)
    found = lines(spark, pairs, [(s, parent, own[s]) for s, parent in payroll.STRUCTURE_PARENTS.items()], rules)
    expected = payroll.payslip_lines(pairs).filter("code NOT IN ('LO', 'SAR') OR total <> 0")
    assert rows_of(found.select(*expected.columns)) == rows_of(expected)


def test_inherited_child_and_restated_rules(spark, slips):
    rules = [
        rule(1, "BASIC", 1, "PAY", "wage"),
        rule(2, "BONUS", 5, "EXTRA", "10"),
        rule(3, "BONUS", 6, "EXTRA", None, amount_type="fixed", amount=D("2.5"), quantity="3"),
        rule(4, "TAX", 20, "DED", "cat_PAY", amount_type="percentage", amount=D("-10"), condition_type="range", condition="wage", range_min=D(500), range_max=D(1000)),
        rule(5, "TAX_PART", 2, "DED", "rule_TAX / 3", parent_rule_id=4),
        rule(6, "NET", 90, "NET", "cat_PAY + cat_DED - inp_LO - inp_NONE"),
        rule(7, "UNUSED", 1, "PAY", "1 / 0"),
        rule(8, "NOTHING", 1, "PAY", "NULL"),
    ]
    found = totals(lines(spark, slips, [("A", None, [1, 2, 4, 6, 8]), ("B", "A", [3])], rules, [("PAY", None), ("EXTRA", "PAY")]))
    assert found == {
        (1, "BASIC"): D(100), (1, "BONUS"): D(10), (1, "NET"): D(99),
        (2, "BASIC"): D(1000), (2, "BONUS"): D("7.5"), (2, "TAX"): D("-100.75"), (2, "TAX_PART"): D("-33.58"), (2, "NET"): D("862.17"),
    }


@pytest.mark.parametrize("structures,rules,message", [
    ([("A", "B", [1]), ("B", "A", [])], [rule(1, "X", 1, "C", "1")], "structure . is above itself"),
    ([("A", None, [1])], [rule(1, "X", 1, "C", "1", parent_rule_id=2), rule(2, "Y", 1, "C", "1", parent_rule_id=1)], "salary rule . is above itself"),
    ([("A", None, [1, 2])], [rule(1, "X", 1, "C", "rule_Y"), rule(2, "Y", 2, "C", "rule_X")], "read each other: (X -> Y -> X|Y -> X -> Y)"),
    ([("A", None, [1])], [rule(1, "X", 1, "C", "rule_Z")], "X reads Z"),
])
def test_circles_and_unknown_rules_are_named(spark, slips, structures, rules, message):
    with pytest.raises(ValueError, match=message):
        lines(spark, slips, structures, rules)


def test_no_rules_and_no_slips(spark, slips):
    some = [rule(1, "X", 1, "C", "wage")]
    assert lines(spark, slips.limit(0), [("A", None, [1])], some).count() == 0
    assert lines(spark, slips, [("A", None, None)], some).count() == 0
