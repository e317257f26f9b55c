"""The trie of conversations that share their first turns, for conversations rebuilt from the
head of another one and their own rest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: A sequence of turns t1..tn has the product (n, sum of ti * BASE**i) modulo each of these primes.
#: Products combine: (n, a) and (m, b) give (n + m, a + BASE**n * b), so heads and rests of
#: conversations are put together without their turns.
PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1103515245
SALTS = 64
BLOCK_BITS = 16  # ids of one node are packed in blocks of this many bits of the id


def _power(exponent: Column, prime: int) -> Column:
    """BASE**``exponent`` modulo ``prime``, from the exponent's bits."""
    bit = lambda k: F.shiftright(exponent, k).bitwiseAND(F.lit(1)) == 1
    factors = (F.when(bit(k), F.lit(pow(BASE, 1 << k, prime)).cast("long")).otherwise(F.lit(1).cast("long")) for k in range(31))
    return reduce(lambda out, factor: out * factor % prime, factors)


def _each(make) -> Column:
    """One value for each prime."""
    return F.array(*(make(k, prime) for k, prime in enumerate(PRIMES)))


def _placed(turns: DataFrame, seed: int) -> DataFrame:
    """Turns with their place in the conversation, its number of turns, and the product up to them.

    Turns are sorted into ranges; places and products come from within a range and are combined
    with those of earlier ranges, so a conversation may be spread over many tasks."""
    within = Window.partitionBy("part", "conv_id").orderBy(F.asc_nulls_first("turn"), "digest").rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.withColumn("at", F.count("*").over(within))
    value = lambda k, prime: F.pmod(F.xxhash64("digest", F.lit(seed), F.lit(k)), F.lit(prime)) * _power(F.col("at"), prime) % prime
    rows = rows.withColumn("value", _each(value)).withColumn("run", _each(lambda k, prime: F.sum(F.col("value")[k]).over(within) % prime))
    parts = rows.groupBy("part", "conv_id").agg(F.count("*").alias("size"), _each(lambda k, prime: F.sum(F.col("value")[k]) % prime).alias("total"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.select("*", (F.sum("size").over(earlier) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("conv_id")).alias("turns"))
    parts = parts.withColumn("shift", _each(lambda k, prime: _power(F.col("before"), prime)))
    parts = parts.withColumn("total", _each(lambda k, prime: F.col("total")[k] * F.col("shift")[k] % prime))
    ahead = _each(lambda k, prime: (F.sum(F.col("total")[k]).over(earlier) - F.col("total")[k]) % prime)
    parts = parts.select("part", "conv_id", "before", "turns", "shift", ahead.alias("ahead"))
    product = _each(lambda k, prime: (F.col("ahead")[k] + F.col("run")[k] * F.col("shift")[k]) % prime)
    return rows.join(parts, ["part", "conv_id"]).select("part", "conv_id", (F.col("at") + F.col("before")).alias("place"), "turns", "digest", "words", product.alias("product"))


def _prefixes(placed: DataFrame, base: Column, head: Column, longest: int) -> DataFrame:
    """Each rebuilt conversation's prefixes, the empty one included: depth, product, digest and
    words of the last turn, where that turn is stored, and whether the conversation ends there."""
    first = F.when(F.col("place") <= longest, F.struct("place", "product", "digest", "words"))
    whole = placed.groupBy("conv_id").agg(F.max("turns").alias("turns"), F.sort_array(F.collect_list(first)).alias("first"))
    whole = saved(whole.select("*", base.alias("base"), F.least(head, F.lit(longest)).cast("int").alias("head")))
    bases = whole.select(F.col("conv_id").alias("base"), F.col("first").alias("taken"))
    plan = whole.join(bases, "base", "left").withColumn("taken", F.slice(F.coalesce("taken", F.array().cast(whole.schema["first"].dataType)), F.lit(1), F.col("head")))
    none = F.array(*(F.lit(0).cast("long") for _ in PRIMES))
    last = lambda steps, count: F.when(count > 0, F.try_element_at(steps, count)["product"]).otherwise(none)
    start = F.size("taken")
    plan = saved(
        plan.select(
            "conv_id", "base", "head", "taken", start.alias("start"), last(F.col("taken"), start).alias("ahead"), last(F.col("first"), F.col("head")).alias("left_out"),
            (start + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
        )
    )
    root = F.struct(F.lit(0).cast("long").alias("place"), none.alias("product"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("words"))
    heads = plan.select("conv_id", "length", F.col("base").alias("turn_conv_id"), F.explode(F.concat(F.array(root), "taken")).alias("turn"))
    heads = heads.select("conv_id", "length", F.col("turn.place").alias("depth"), "turn.*", "turn_conv_id")
    # The rest's product moves from behind its own first turns to behind those taken over.
    back = lambda prime: F.array(*(F.lit(pow(BASE, -k, prime)) for k in range(longest + 1)))[F.col("head") - F.col("start")]
    joined = _each(lambda k, prime: (F.col("ahead")[k] + F.pmod(F.col("product")[k] - F.col("left_out")[k], F.lit(prime)) * back(prime)) % prime)
    parts = placed.select("part", "conv_id").distinct().join(plan.drop("taken", "base"), "conv_id")
    own = placed.join(parts, ["part", "conv_id"]).filter("place > head")
    own = own.select("conv_id", "length", (F.col("place") - F.col("head") + F.col("start")).alias("depth"), "place", joined.alias("product"), "digest", "words", F.col("conv_id").alias("turn_conv_id"))
    return heads.unionByName(own).select("*", (F.col("depth") == F.col("length")).alias("ends"), F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).alias("salt")).drop("length")


def _digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in order. Blocks of ids are joined where they lie; only the
    digest itself, which cannot be shared out, runs over a node's blocks one after another."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = members.groupBy("owner", "depth", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("owner", "depth", "ids"))):
                if (owner, depth) == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (owner, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield _table(done)
        yield _table([(*node, digest.hexdigest())] if node else [])

    ordered = blocks.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "block")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest: int = 3) -> DataFrame:
    """The nodes of the trie that the rebuilt conversations make.

    Conversations are ordered by turn, NULL first, and rows with one turn number by role and text. Each is rebuilt
    from the first ``head`` turns (``longest`` at most) of the conversation ``base``, both expressions of conv_id,
    and its own turns after as many. A node is a sequence of turns that conversations start with; the
    root has none. It returns, for each node,

    - conv_id, the smallest that starts with it, depth, and parent_conv_id (root: NULL),
    - n_convs, n_children, and n_leaves, the childless nodes at or below it,
    - saved_tokens: words that need no second pass when shared turns are read once, at or below it,
    - ends_sha256: digest of the sorted conv_ids that end there, joined by commas,
    - turn_conv_id and turn_place: where its last turn is stored (root: place 0).

    NULL role and text are empty ones. Repeated rows are turns of their own, rows without conv_id take no part,
    and no rows give no nodes. Other columns are not read. Nodes are found by products of hashes; should
    two different last turns ever share one, all products are made anew with other hashes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    listed = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", turn.alias("digest"), words.alias("words"))
    listed = saved(listed.orderBy("conv_id", F.asc_nulls_first("turn"), "digest").withColumn("part", F.spark_partition_id()))

    node, seed, clash = Window.partitionBy("depth", "product"), 0, True
    while clash:
        prefixes = saved(_prefixes(saved(_placed(listed, seed)), base, head, longest))
        salted = prefixes.groupBy("depth", "product", "salt").agg(
            F.min("conv_id").alias("least"), F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"),
            F.max("words").alias("words"), F.max("ends").alias("ends"), F.min(F.struct("turn_conv_id", "place")).alias("stored"),
        )
        salted = salted.withColumns({"owner": F.min("least").over(node), "n_convs": F.sum("n").over(node), "low": F.min("low").over(node), "high": F.max("high").over(node)})
        salted = saved(salted)
        clash, seed = not salted.filter("low <> high").isEmpty(), seed + 1

    # Prefixes that more than one conversation has. Salts keep a common one from being a single key.
    groups = salted.filter("n_convs > 1").select("depth", "product", "salt", "owner")
    shared = saved(prefixes.join(groups, ["depth", "product", "salt"]).select("conv_id", "depth", "owner", "ends"))
    nodes = salted.filter("least = owner").select(F.col("owner").alias("conv_id"), "depth", "n_convs", "words", "ends", "stored")
    above = shared.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("above"))
    parent = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
    nodes = saved(nodes.join(above, ["conv_id", "depth"], "left").withColumn("parent_conv_id", parent).drop("above"))
    below = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    below = below.agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = saved(nodes.join(below, ["conv_id", "depth"], "left").fillna(0, ["n_children", "single"]))

    # Below a prefix of one conversation lies one leaf and nothing to save, so sums run over shared
    # ones only: after each round they reach twice as far down.
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).alias("n_leaves")
    sums = nodes.filter("n_convs > 1").select("conv_id", "depth", leaves, ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest, step = sums.agg(F.max("depth")).first()[0] or 0, 1
    while step <= deepest:
        up = sums.withColumn("depth", F.col("depth") - step).join(shared.select("conv_id", "depth", "owner"), ["conv_id", "depth"])
        up = up.groupBy(F.col("owner").alias("conv_id"), "depth").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        sums = sums.join(up, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
        sums = saved(sums.select("conv_id", "depth", (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens")))
        step *= 2

    alone = F.when((F.col("n_convs") == 1) & F.col("ends"), F.col("conv_id").cast("string")).otherwise("")
    found = nodes.join(sums, ["conv_id", "depth"], "left").join(_digests(shared.filter("ends")), ["conv_id", "depth"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(alone, 256)).alias("ends_sha256"), F.col("stored.turn_conv_id").alias("turn_conv_id"), F.col("stored.place").alias("turn_place"),
    )
