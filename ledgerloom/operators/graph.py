"""Graph jobs over business links: settlement clusters and management chains.

Both are iterative: each round is one join and one aggregation over the whole edge
set, the driver only checks whether anything changed, and every round's state is
checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money_sum
from ..session import checkpoint_root
from .core import distinct_settlements


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) of every node of an undirected edge list (a, b).

    Min-label propagation with pointer jumping: each round a node takes the smallest
    label among itself and its neighbours, then the label of its label. The number of
    rounds grows with the logarithm of the longest chain, not with its length.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    nodes = both.select(F.col("src").alias("node")).unionByName(edges.select(F.col("a").alias("node"))).distinct()
    labels = nodes.withColumn("label", F.col("node")).checkpoint()
    while True:
        hooked = (
            both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "nl"), "dst")
            .groupBy("src")
            .agg(F.min("nl").alias("m"))
        )
        step = labels.join(hooked, labels["node"] == hooked["src"], "left").select(
            "node", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label")
        )
        jumped = (
            step.alias("x")
            .join(step.alias("y"), F.col("x.label") == F.col("y.node"), "left")
            .select(F.col("x.node").alias("node"), F.col("x.old").alias("old"), F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"))
            .checkpoint()
        )
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    return labels


def reconciliation_groups(partial_reconciles: DataFrame) -> DataFrame:
    """Settlement clusters: lines linked directly or through chains of partial settlements."""
    s = distinct_settlements(partial_reconciles, ["debit_move_id", "credit_move_id", "amount"])
    labels = connected_components(s.select(F.col("debit_move_id").alias("a"), F.col("credit_move_id").alias("b")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_lines"))
    amounts = (
        s.join(labels.withColumnRenamed("node", "debit_move_id"), "debit_move_id")
        .groupBy("label")
        .agg(money_sum("amount").alias("group_amount"))
    )
    return labels.join(sizes, "label").join(amounts, "label", "left").select(
        F.col("node").alias("line_id"), F.col("label").alias("group_id"), "group_lines", "group_amount"
    )


def ancestor_closure(rows: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Every ancestor of every row by following ``parent_col``: (node_id, ancestor_id, depth,
    in_cycle). A walk stops at a NULL parent, at a parent that is not a row (which still
    gets its own link), or before an id already on its path. ``in_cycle`` marks nodes
    whose walk returns to themselves."""
    checkpoint_root(rows.sparkSession)
    parent = rows.select(F.col(id_col).alias("pid"), F.col(parent_col).alias("pparent")).dropDuplicates(["pid"])
    frontier = (
        rows.filter(F.col(parent_col).isNotNull() & (F.col(parent_col) != F.col(id_col)))
        .select(
            F.col(id_col).alias("node_id"),
            F.col(parent_col).alias("ancestor_id"),
            F.lit(1).alias("depth"),
            F.array(F.col(id_col)).alias("path"),
        )
        .checkpoint()
    )
    found = [frontier.select("node_id", "ancestor_id", "depth")]
    cycles = []
    while True:
        step = frontier.join(parent, frontier["ancestor_id"] == parent["pid"]).filter(F.col("pparent").isNotNull())
        cycles.append(step.filter(F.col("pparent") == F.col("node_id")).select("node_id"))
        nxt = step.filter(~F.array_contains(F.array_append("path", F.col("ancestor_id")), F.col("pparent"))).select(
            "node_id",
            F.col("pparent").alias("ancestor_id"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("ancestor_id")).alias("path"),
        ).checkpoint()
        if nxt.limit(1).count() == 0:
            break
        found.append(nxt.select("node_id", "ancestor_id", "depth"))
        frontier = nxt
    links = found[0]
    for f in found[1:]:
        links = links.unionByName(f)
    cyc = cycles[0]
    for c in cycles[1:]:
        cyc = cyc.unionByName(c)
    cyc = cyc.distinct().withColumn("in_cycle", F.lit(True))
    return links.join(cyc, "node_id", "left").select(
        "node_id", "ancestor_id", F.col("depth").cast("int"), F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")
    )


def manager_closure(employees: DataFrame) -> DataFrame:
    """Every manager above each employee with the depth of the link and a cycle flag."""
    closure = ancestor_closure(employees)
    return closure.select(F.col("node_id").alias("employee_id"), "ancestor_id", "depth", "in_cycle")


def _upward(rows: DataFrame, id_col: str, parent_col: str, **columns: Column) -> DataFrame:
    """``node``, its parent as ``jump`` (NULL at the top or if there is no such row) and ``columns``."""
    known = rows.select(F.col(id_col).alias("jump"))
    nodes = rows.select(F.col(id_col).alias("node"), F.col(parent_col).alias("_parent"), *(value.alias(name) for name, value in columns.items()))
    found = nodes.join(known.distinct(), F.col("_parent") == F.col("jump"), "left")
    return found.select("node", "jump", *columns)


def to_the_top(state: DataFrame, merge: dict[str, Callable[[Column, Column], Column]], below: str | None = None) -> DataFrame:
    """Follow ``jump`` from every ``node`` to the top, in steps that double each round, so rounds
    grow with the logarithm of the depth.

    ``merge`` says for each column how a node's own value, gathered so far, takes in that of the
    node it has reached. ``below`` names a column whose values are summed over all nodes below
    instead. Nodes that never reach a top, as they are in or below a circle, keep a ``jump``."""
    checkpoint_root(state.sparkSession)
    state, before = state.checkpoint(), None
    while True:
        left = state.filter("jump IS NOT NULL").count()
        if left in (0, before):  # each round some node arrives, as long as any can
            return state
        reached = state.select(F.col("node").alias("jump"), F.col("jump").alias("_next"), *(F.col(c).alias(f"_{c}") for c in merge))
        values = (F.when(F.col("jump").isNotNull(), f(F.col(c), F.col(f"_{c}"))).otherwise(F.col(c)).alias(c) for c, f in merge.items())
        further = state.join(reached, "jump", "left").select("node", F.col("_next").alias("jump"), *values, *([below] if below else []))
        if below:
            more = state.filter("jump IS NOT NULL").groupBy(F.col("jump").alias("node")).agg(F.sum(below).alias("_more"))
            further = further.join(more, "node", "left").withColumn(below, F.col(below) + F.coalesce("_more", F.lit(0))).drop("_more")
        state, before = further.checkpoint(), left


def circle_members(rows: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Ids of rows that come back to themselves when parents are followed."""
    caught = to_the_top(_upward(rows, id_col, parent_col), {}).filter("jump IS NOT NULL")
    before = None
    while True:
        # What is reached shrinks to the circles themselves, and then no further.
        members = caught.select(F.col("jump").alias("node")).distinct()
        size = members.count()
        if size in (0, before):
            return members.select(F.col("node").alias(id_col))
        reached = caught.select(F.col("node").alias("jump"), F.col("jump").alias("_next"))
        caught, before = caught.join(reached, "jump").select("node", F.col("_next").alias("jump")).checkpoint(), size


def top_ancestors(rows: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """(node_id, top_id) for every row: the topmost existing ancestor reached by following
    parents; NULL when the walk ends at a missing parent or in a cycle. Top-level rows map
    to themselves."""
    reached = lambda own, above: above
    start = _upward(rows.dropDuplicates([id_col]), id_col, parent_col, top=F.col(id_col), whole=F.col(parent_col).isNull())
    found = to_the_top(start, {"top": reached, "whole": reached})
    return found.select(F.col("node").alias("node_id"), F.when(F.col("jump").isNull() & F.col("whole"), F.col("top")).alias("top_id"))


def org_chart(employees: DataFrame, block_bits: int = 16) -> DataFrame:
    """The company tree in print order: level, position, number of people below, and the path of
    names from the top. Employees in or below a circle of managers have none of them.

    An employee stands behind the manager and behind everyone below the manager's other people
    with smaller ids. These distances, summed on the way to the top, give the position. People of
    one manager are counted in blocks of ids, so a large team is spread over tasks."""
    people = employees.dropDuplicates(["id"])
    start = _upward(people, "id", "parent_id", manager=F.col("parent_id"), level=F.lit(0).cast("int"), size=F.lit(1).cast("bigint"))
    parents = start.select("node", F.col("jump").alias("manager")).checkpoint()
    start = start.drop("manager").withColumn("level", F.col("jump").isNotNull().cast("int"))
    sized = to_the_top(start, {"level": lambda own, above: own + above}, below="size")
    tree = sized.filter("jump IS NULL").select("node", "level", "size").join(parents, "node")

    tree = tree.withColumn("block", F.shiftright("node", block_bits)).checkpoint()
    blocks = tree.groupBy("manager", "block").agg(F.sum("size").alias("_size"))
    earlier = lambda *group: Window.partitionBy("manager", *group).orderBy("block" if not group else "node").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select("manager", "block", (F.sum("_size").over(earlier()) - F.col("_size")).alias("_before"))
    placed = tree.withColumn("_own", F.sum("size").over(earlier("block")) - F.col("size")).alias("t").join(
        blocks.alias("b"), F.expr("t.manager <=> b.manager AND t.block = b.block")
    )
    steps = placed.select("node", F.col("t.manager").alias("jump"), (F.col("_before") + F.col("_own") + 1).alias("position"))
    steps = steps.join(people.select(F.col("id").alias("node"), F.coalesce("name", F.lit("")).alias("path")), "node")
    chart = to_the_top(steps, {"position": lambda own, above: own + above, "path": lambda own, above: F.concat_ws(" / ", above, own)})
    found = chart.join(tree.select("node", "level", (F.col("size") - 1).alias("reports")), "node")
    return people.select(F.col("id").alias("node")).join(found, "node", "left").select(F.col("node").alias("employee_id"), "level", "position", "reports", "path")
