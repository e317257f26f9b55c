"""Payslip lines from salary structures and rules that users keep in tables.

A structure has its own rules and those of the structures it extends, and a rule brings its child
rules along. Rules name their conditions and amounts as Spark SQL over the slip's contract. They
may read ``rule_<CODE>`` (another rule's total), ``cat_<CATEGORY>`` (what the category and those
below it hold so far, in order of sequence) and ``inp_<CODE>`` (the slip's input); each is 0 where
there is none.

The tables are settings, so they are resolved before any slip is read. What rules read of each
other parts them into levels, and all rules of a level are computed in one projection, for the
slips of all structures together.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .payroll import input_sum

READ = re.compile(r"\b(rule|cat|inp)_(\w+)")
TOTAL = "DECIMAL(18, 2)"
LINES = "array<struct<rule_id:bigint,code:string,name:string,category:string,sequence:int,total:decimal(18,2)>>"


def _upwards(parents: dict, what: str) -> dict:
    """Each key with all that is above it, itself first."""
    found = {}
    for key in parents:
        path, at = [key], parents[key]
        while at is not None and at in parents:
            if at in path:
                raise ValueError(f"{what} {at} is above itself")
            path.append(at)
            at = parents[at]
        found[key] = path
    return found


class _Book:
    """The rules in use, in order, with the structures they apply to and the SQL of their totals."""

    def __init__(self, structures: Iterable[Row], rules: Iterable[Row], categories: Iterable[Row]):
        structures, listed = {s.code: s for s in structures}, {r.id: r for r in rules}
        above = _upwards({code: s.parent_code for code, s in structures.items()}, "structure")
        rules_above = _upwards({key: r.parent_rule_id for key, r in listed.items()}, "salary rule")
        self.category_of = _upwards({c.code: c.parent_code for c in categories}, "category")
        self.structures: dict[int, list[str]] = {}
        for key in listed:
            own = [code for code in structures if any(set(rules_above[key]) & set(structures[s].rule_ids or ()) for s in above[code])]
            if own:
                self.structures[key] = own
        self.rules = sorted((listed[key] for key in self.structures), key=lambda r: (r.sequence, r.id))
        self.codes = {r.code for r in listed.values()}
        self.place = {r.id: at for at, r in enumerate(self.rules)}
        self.inputs: set[str] = set()

    def namesakes(self, rule: Row, before: int) -> list[Row]:
        """Later rules of the same code before a place; where one applies, it replaces ``rule``."""
        return [r for r in self.rules[self.place[rule.id] + 1 : before] if r.code == rule.code]

    def counted(self, rule: Row, before: int) -> str:
        """SQL for whether the rule's total counts at a place."""
        return " AND ".join(f"_t{r.id} IS {'NOT ' * (r is rule)}NULL" for r in [rule, *self.namesakes(rule, before)])

    def read_by(self, rule: Row, kind: str, name: str) -> list[Row]:
        """The rules whose totals ``rule`` reads under a name."""
        earlier = self.rules[: self.place[rule.id]]
        if kind == "cat":
            return [r for r in earlier if name in self.category_of.get(r.category, [r.category])]
        if name not in self.codes:
            raise ValueError(f"salary rule {rule.code} reads {name}, which no rule has as its code")
        return [r for r in (earlier if name == rule.code else self.rules) if r.code == name]

    def needs(self, rule: Row) -> set[int]:
        """Rules that must be computed before ``rule``."""
        text = f"{rule.condition} {rule.base} {rule.quantity}"
        read = {r.id for kind, name in READ.findall(text) if kind != "inp" for r in self.read_by(rule, kind, name)}
        late = {r.id for kind, name in READ.findall(text) if kind == "cat" for q in self.read_by(rule, kind, name) for r in self.namesakes(q, self.place[rule.id])}
        return read | late | ({rule.parent_rule_id} & set(self.place))

    def levels(self) -> list[list[Row]]:
        """Rules by level; each reads only rules of earlier ones."""
        order, found = TopologicalSorter({r.id: self.needs(r) for r in self.rules}), []
        try:
            order.prepare()
        except CycleError as error:
            raise ValueError("salary rules read each other: " + " -> ".join(self.rules[self.place[key]].code for key in error.args[1])) from error
        while order.is_active():
            ready = order.get_ready()
            found.append([self.rules[at] for at in sorted(self.place[key] for key in ready)])
            order.done(*ready)
        return found

    def sql(self, rule: Row, text: str) -> str:
        """An expression of ``rule`` with the names it reads replaced by their values."""

        def value(match: re.Match) -> str:
            kind, name = match.groups()
            if kind == "inp":
                self.inputs.add(name)
                return f"coalesce(_inp_{name}, 0)"
            read = self.read_by(rule, kind, name)
            if kind == "rule":
                return "coalesce(" + ", ".join([f"_t{r.id}" for r in reversed(read)] + ["0"]) + ")"
            return "(" + " + ".join([f"CASE WHEN {self.counted(r, self.place[rule.id])} THEN _t{r.id} ELSE 0 END" for r in read] or ["0"]) + ")"

        return f"({READ.sub(value, text)})"

    def total(self, rule: Row) -> Column:
        """The rule's total in cents; NULL where it does not apply."""
        applies = F.col("struct_code").isin(self.structures[rule.id])
        if rule.parent_rule_id in self.place:
            applies &= F.expr(f"_t{rule.parent_rule_id} IS NOT NULL") | ~F.col("struct_code").isin(self.structures[rule.parent_rule_id])
        if rule.condition_type == "range":
            applies &= F.expr(self.sql(rule, rule.condition)).between(rule.range_min, rule.range_max)
        elif rule.condition_type == "expression":
            applies &= F.expr(self.sql(rule, rule.condition))
        quantity = F.expr(self.sql(rule, rule.quantity or "1"))
        if rule.amount_type == "fixed":
            amount = quantity * F.lit(rule.amount)
        elif rule.amount_type == "percentage":
            amount = quantity * F.expr(self.sql(rule, rule.base)) * F.lit(rule.amount) / 100
        else:
            amount = quantity * F.expr(self.sql(rule, rule.base))
        return F.when(applies, F.round(amount, 2).cast(TOTAL)).alias(f"_t{rule.id}")


def rule_book_lines(slip_contracts: DataFrame, structures: DataFrame, rules: DataFrame, categories: DataFrame) -> DataFrame:
    """One line per slip, contract and code, for the rules that apply.

    A child rule applies only where its parent does. Of several applying rules with one code, the
    last in order replaces the others, so a structure can restate a rule that it inherits. A rule
    whose amount is NULL does not apply. Circles, of structures, rules or what rules read, raise a
    ``ValueError`` that names them. Cancelled slips have no lines."""
    book = _Book(structures.collect(), rules.collect(), categories.collect())
    steps = [[book.total(rule) for rule in level] for level in book.levels()]
    slips = slip_contracts.filter("state <> 'cancel'")
    slips = slips.withColumns({f"_inp_{code}": input_sum(code) for code in sorted(book.inputs)})
    for totals in steps:
        slips = slips.select("*", *totals)
    lines = [
        F.when(
            F.expr(book.counted(r, len(book.rules))),
            F.struct(
                F.lit(r.id).alias("rule_id"), F.lit(r.code).alias("code"), F.lit(r.name).alias("name"), F.lit(r.category).alias("category"),
                F.lit(r.sequence).alias("sequence"), F.col(f"_t{r.id}").alias("total"),
            ),
        )
        for r in book.rules
    ]
    return slips.select("slip_id", "contract_id", F.inline(F.array_compact(F.array(*lines).cast(LINES))))
