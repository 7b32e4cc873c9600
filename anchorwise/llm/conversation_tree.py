"""The tree of conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share the nodes of those turns.  Sums over
subtrees come from an Euler tour: every node has an arc that enters it and one that leaves
it, the arcs form one long list, and the list is ranked by contracting it in rounds.  A
subtree's sum is then the difference of the running sums at its node's two arcs.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorwise.llm.storage import stored
from anchorwise.session import new_work_dir

BLOCK = 1000  # turns of a conversation, or children of a node, that one sort holds
SUMS = ("leaves", "saved")


def _digest(*columns: Column | str) -> list[Column]:
    """128 bits of hash."""
    return [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]


def _steps(turns: DataFrame) -> DataFrame:
    """For every turn: conv_id, depth, chars, the hash x, y of all turns up to it and px, py of those before it.

    A turn's own hash covers its place, so the hash of a beginning is the exclusive or of its
    turns' hashes.  Long conversations are numbered and hashed in blocks of turn numbers.
    """
    a, b = _digest(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62))
    rows = turns.select("conv_id", "turn", a.alias("a"), b.alias("b"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"), block.alias("block"))
    inside = Window.partitionBy("conv_id", "block")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("place", F.row_number().over(inside.orderBy("turn", "a", "b")))
    starts = numbered.groupBy("conv_id", "block").agg(F.count("*").alias("n")).select("conv_id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = _digest("depth", "a", "b")
    placed = (numbered.join(starts, ["conv_id", "block"]).withColumn("depth", F.col("start") + F.col("place"))
              .select("conv_id", "block", "depth", "chars", own[0].alias("a"), own[1].alias("b")))
    upto = inside.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.select("*", F.bit_xor("a").over(upto).alias("x"), F.bit_xor("b").over(upto).alias("y"))
    earlier = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y")).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(n).over(before), F.lit(0).cast("long")).alias(f"{n}0") for n in ("x", "y")])
    x, y = (F.col(n).bitwiseXOR(F.col(f"{n}0")) for n in ("x", "y"))
    return (hashed.join(earlier, ["conv_id", "block"])
            .select("conv_id", "depth", "chars", x.alias("x"), y.alias("y"), x.bitwiseXOR(F.col("a")).alias("px"), y.bitwiseXOR(F.col("b")).alias("py")))


def _siblings(nodes: DataFrame) -> DataFrame:
    """For every node but the root: conv_id, depth, parent, the next child of its parent, and whether it is the first.

    The order of children doesn't matter.  Those of a node with many are dealt into blocks by
    hash; each block is linked by itself, then its last child to the next block's first.
    """
    child = nodes.where("depth > 0").select(
        "conv_id", "depth", "parent", F.pmod(F.xxhash64("conv_id"), F.ceil(F.col("siblings") / BLOCK)).alias("block"))
    row = Window.partitionBy("parent", "depth", "block").orderBy("conv_id")
    linked = child.select("*", F.lead("conv_id").over(row).alias("next"), (F.row_number().over(row) == 1).alias("head"))
    line = Window.partitionBy("parent", "depth").orderBy("block")
    heads = child.groupBy("parent", "depth", "block").agg(F.min("conv_id").alias("top")).select(
        "parent", "depth", "block", F.lead("top").over(line).alias("follows"), (F.row_number().over(line) == 1).alias("opens"))
    return linked.join(heads, ["parent", "depth", "block"]).select(
        "conv_id", "depth", "parent", F.coalesce("next", "follows").alias("next"), (F.col("head") & F.col("opens")).alias("first"))


def _arc(conv: str, depth: Column | str, leaves: bool) -> Column:
    return F.struct(F.col(conv).alias("conv_id"), (F.col(depth) if isinstance(depth, str) else depth).cast("long").alias("depth"), F.lit(leaves).alias("leaves"))


def _tour(nodes: DataFrame, siblings: DataFrame) -> DataFrame:
    """The arcs as a linked list: arc, next (null for the last), and what each adds to the sums."""
    first = siblings.where("first").select(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("conv_id").alias("child"))
    nothing = F.lit(0).cast("long")
    down = nodes.join(first, ["conv_id", "depth"], "left").select(
        _arc("conv_id", "depth", False).alias("arc"),
        F.when(F.col("child").isNull(), _arc("conv_id", "depth", True)).otherwise(_arc("child", F.col("depth") + 1, False)).alias("next"),
        F.col("child").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    up = siblings.select(
        _arc("conv_id", "depth", True).alias("arc"),
        F.when(F.col("next").isNull(), _arc("parent", F.col("depth") - 1, True)).otherwise(_arc("next", "depth", False)).alias("next"),
        nothing.alias("leaves"), nothing.alias("saved"))
    end = nodes.where("depth = 0").select(_arc("conv_id", "depth", True).alias("arc"), F.lit(None).cast(down.schema["next"].dataType).alias("next"),
                                          nothing.alias("leaves"), nothing.alias("saved"))
    return down.unionByName(up).unionByName(end)


def _walk(batches):
    """Running sums along a short list that one task can hold."""
    rows = pd.concat([b.to_pandas() for b in batches] or [pd.DataFrame(columns=["arc", "next", *SUMS])])
    after, sums = {}, {}
    for arc, follows, *own in rows[["arc", "next", *SUMS]].itertuples(index=False):
        after[tuple(arc.values())] = follows and tuple(follows.values())
        sums[tuple(arc.values())] = own
    at, total = next(iter(after.keys() - set(after.values())), None), [0, 0]
    out = []
    while at:
        out.append({"arc": dict(zip(("conv_id", "depth", "leaves"), at, strict=True)), **dict(zip(SUMS, total, strict=True))})
        total = [int(t + s) for t, s in zip(total, sums[at], strict=True)]
        at = after[at]
    kind = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("leaves", pa.bool_())])
    yield pa.RecordBatch.from_pylist(out, pa.schema([("arc", kind), *[(s, pa.int64()) for s in SUMS]]))


def rank_list(arcs: DataFrame, *, base: int = 10_000) -> DataFrame:
    """Running sums before each arc of a linked list: arc, leaves, saved.

    In every round all arcs toss a coin; one with heads takes in its successor with tails, so
    about a quarter go.  When at most ``base`` remain, one task walks them.  Then the rounds
    are undone: an arc's sums are those of the arc that took it in, plus what lay between.
    """
    spark, current, merged, number = arcs.sparkSession, stored(arcs, "tour"), [], 0
    while current.count() > base:
        number += 1

        def heads(arc: str, toss: int = number) -> Column:
            return F.pmod(F.xxhash64(F.lit(toss), arc), F.lit(2)) == 0

        takes = heads("arc") & F.col("next").isNotNull() & ~heads("next")
        takers = current.where(takes).select(F.col("next").alias("arc"), F.struct("arc", *SUMS).alias("by"))
        alone = current.where(heads("arc") & ~takes).withColumn("by", F.lit(None).cast(takers.schema["by"].dataType))
        after = stored(current.where(~heads("arc")).join(takers, "arc", "left").unionByName(alone), "round")
        merged.append(after.where("by is not null").select("arc", "by"))
        current = after.select(F.coalesce("by.arc", "arc").alias("arc"), "next", *[
            (F.coalesce(f"by.{s}", F.lit(0)) + F.col(s)).alias(s) for s in SUMS])
    kind = arcs.schema["arc"].dataType.simpleString()
    shape, path = f"arc {kind}, leaves long, saved long", new_work_dir(spark, "ranks")
    current.coalesce(1).mapInArrow(_walk, shape).write.parquet(f"{path}/round={number}")
    for gone in reversed(merged):
        number -= 1
        known = spark.read.schema(shape).parquet(path).select(F.col("arc").alias("taker"), *[F.col(s).alias(f"{s}0") for s in SUMS])
        back = gone.join(known, F.col("by.arc") == F.col("taker"))
        back.select("arc", *[(F.col(f"{s}0") + F.col(f"by.{s}")).alias(s) for s in SUMS]).write.parquet(f"{path}/round={number}")
    return spark.read.schema(shape).parquet(path).select("arc", *SUMS)


def _hash_lists(batches):
    """SHA-256 of the ids of each node, which come in order and may span batches."""
    at, digest = None, None
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True)
        done = []
        for node, parts in groupby(rows, key=lambda r: r[:2]):
            if node != at:
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest, comma = node, hashlib.sha256(), ""
            for *_, ids in parts:
                digest.update(f"{comma}{ids}".encode())
                comma = ","
        yield _hashes(done)
    yield _hashes([(*at, digest.hexdigest())] if at else [])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), r, strict=True)) for r in rows],
                                      pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; a null turn comes first, null roles and texts
    count as empty, and rows with one turn number are ordered by a hash of role and text.
    ``conversations`` lists all conv_id, for those without any turn; repeats and nulls in it
    don't count, and neither do turns without a conv_id.  Other columns are ignored.  Without
    conversations there is no row.

    A node is named by the smallest conversation that starts with it and its depth.  It has
    parent_conv_id, n_convs (conversations that start with it), n_children, and over its
    subtree n_leaves and saved_tokens (characters that need not be stored again), and
    ends_sha256 of the ids that end at it.
    """
    turns = turns.where("conv_id is not null")
    steps = stored(_steps(turns), "steps")
    named = steps.select("conv_id") if conversations is None else steps.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id is not null"))
    ids = stored(named.distinct(), "conversations")
    nothing = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        nothing.alias("depth"), nothing.alias("x"), nothing.alias("y"), "conv_id", "n_convs", nothing.alias("chars"), nothing.alias("px"), nothing.alias("py"))
    below = steps.groupBy(F.col("depth").cast("long").alias("depth"), "x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("chars", "px", "py")])
    found = stored(root.unionByName(below), "nodes")
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))
    above = found.join(children, ["depth", "x", "y"], "left")
    parents = above.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"),
                           F.col("conv_id").alias("parent"), F.col("n_children").alias("siblings"))
    nodes = stored(above.join(parents, ["depth", "px", "py"], "left"), "nodes")

    sums = rank_list(_tour(nodes, stored(_siblings(nodes), "siblings"))).select(
        "arc.conv_id", "arc.depth", F.when(F.col("arc.leaves"), 1).otherwise(-1).alias("sign"), *SUMS)
    inside = sums.groupBy("conv_id", "depth").agg(*[F.sum(F.col("sign") * F.col(s)).alias(s) for s in SUMS])

    last = ids.join(steps.groupBy("conv_id").agg(F.max_by(F.struct("depth", "x", "y"), "depth").alias("last")), "conv_id", "left").select(
        F.col("conv_id").alias("id"), *[F.coalesce(f"last.{c}", nothing).cast("long").alias(c) for c in ("depth", "x", "y")])
    some = last.join(found.select("depth", "x", "y", "conv_id"), ["depth", "x", "y"]).groupBy(
        "conv_id", "depth", F.shiftright("id", 12).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    ends = (some.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
            .mapInArrow(_hash_lists, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(inside, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", nothing).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
