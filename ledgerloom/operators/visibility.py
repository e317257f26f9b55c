"""Row visibility for a viewer: company scoping and payslip access.

A data filter that reproduces what a user of the source application sees; it is not a
security boundary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Viewer:
    employee_id: int | None
    companies: tuple[int, ...]
    managed_departments: tuple[int, ...] = field(default_factory=tuple)
    payroll_manager: bool = False


def company_closure(parents: dict[int, int | None], allowed: Iterable[int]) -> list[int]:
    """The allowed companies and all their descendants (a small configuration tree)."""
    out, todo = set(), list(allowed)
    while todo:
        c = todo.pop()
        if c in out:
            continue
        out.add(c)
        todo.extend(k for k, p in parents.items() if p == c)
    return sorted(out)


def visible_by_company(rows: DataFrame, viewer: Viewer, parents: dict[int, int | None], company_col: str = "company_id") -> DataFrame:
    """Rows with no company, or of an allowed company or one of its descendants."""
    allowed = company_closure(parents, viewer.companies)
    return rows.filter(F.col(company_col).isNull() | F.col(company_col).isin(allowed))


def visible_payslips(payslips: DataFrame, employees: DataFrame, viewer: Viewer, parents: dict[int, int | None]) -> DataFrame:
    """Payslips the viewer may see: all for payroll managers; otherwise their own, those of
    employees without a department, and those in departments they manage - within their
    companies."""
    emp = employees.select(F.col("id").alias("employee_id"), "department_id", "company_id")
    slips = payslips.join(emp, "employee_id", "left")
    scoped = visible_by_company(slips, viewer, parents)
    if viewer.payroll_manager:
        return scoped
    cond = F.col("department_id").isNull() | F.col("department_id").isin(list(viewer.managed_departments))
    if viewer.employee_id is not None:
        cond = cond | (F.col("employee_id") == viewer.employee_id)
    return scoped.filter(cond)
