"""The trie of conversations that begin alike, with totals of every subtree.

Each distinct sequence of first turns is a node, and its parent is the sequence without the last turn.
Totals are summed up by centroid decomposition: a component of the forest is split at a node that leaves
no part with more than half of it. What hangs below this centre is summed up once and added to all nodes
from the centre to the component's top. Then the parts are split in turn, so however deep the trie is, the
rounds grow with the logarithm of its size. Large components are split by joins, all of them at once; small
ones are dealt out and split within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import shared_dir, ship_package

# Turns of one conversation that a window holds at a time.
CHUNK_TURNS = 10_000
# Turns up to which a component is split within one task.
PART_TURNS = 100_000
# Conversation ids that are joined to one string at a time.
ENDS_TOGETHER = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256"]
_VALUES = ["leaves", "saved"]


def _up_to(key: list[str], order: list) -> Window:
    return Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def number_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `position` from 1, `role` and `text` of all turns in order.

    Turns are sorted by `turn`, those without one first; equal ones by role, then text. A NULL role or
    text becomes empty, and rows without `conv_id` are left out. A long conversation is numbered in
    chunks, each from where the one before ends.
    """
    kept = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-1 << 62)).alias("chunk"))
    sizes = kept.groupBy("conv_id", "chunk").agg(F.count("*").alias("size"))
    before = sizes.select("conv_id", "chunk", (F.sum("size").over(_up_to(["conv_id"], ["chunk"])) - F.col("size"))
                          .alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text"))
    return kept.join(before, ["conv_id", "chunk"]).select(
        "conv_id", (F.col("before") + within).alias("position"), "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """For each turn its node and the node's parent, and the length of its conversation.

    A node is named by two hashes of 64 bits, each the exclusive or of the hashes of its turns with
    their positions.
    """
    hashes = {"a": F.xxhash64("position", "role", "text"), "b": F.xxhash64(F.lit(1), "role", "text", "position")}
    marked = turns.select("conv_id", "position", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
                          F.floor((F.col("position") - 1) / CHUNK_TURNS).alias("chunk"),
                          *[h.alias(f"own_{n}") for n, h in hashes.items()])
    chunks = marked.groupBy("conv_id", "chunk").agg(
        F.max("position").alias("last"), *[F.bit_xor(f"own_{n}").alias(f"all_{n}") for n in hashes])
    so_far = _up_to(["conv_id"], ["chunk"])
    chunks = chunks.select(
        "conv_id", "chunk", F.max("last").over(Window.partitionBy("conv_id")).alias("length"),
        *[F.bit_xor(f"all_{n}").over(so_far).bitwiseXOR(F.col(f"all_{n}")).alias(f"before_{n}") for n in hashes])
    within = _up_to(["conv_id", "chunk"], ["position"])
    joined = marked.join(chunks, ["conv_id", "chunk"]).select(
        "*", *[F.bit_xor(f"own_{n}").over(within).bitwiseXOR(F.col(f"before_{n}")).alias(n) for n in hashes])
    parent = F.struct(*[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(n) for n in hashes])
    return joined.select("conv_id", F.col("position").alias("depth"), F.struct(*hashes).alias("node"),
                         parent.alias("parent"), "length", "words")


def split_within_task(parents: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Totals of every node's subtree by centroid decomposition.

    Parents stand before their children, and a top's parent is -1.
    """
    parents, width = list(parents), len(values[0]) if values else 0
    totals = [[0] * width for _ in parents]
    part, parts = [], {}
    for i, parent in enumerate(parents):
        part.append(i if parent < 0 else part[parent])
        parts.setdefault(part[i], []).append(i)
    waiting = list(parts.values())
    size = [0] * len(parents)
    while waiting:
        nodes = waiting.pop()
        for i in nodes:
            size[i] = 1
        centre = nodes[0]
        for i in reversed(nodes):
            if 2 * size[i] >= len(nodes):
                centre = i
                break
            size[parents[i]] += size[i]
        # The deepest node with half of the component below it; whatever hangs on it comes apart.
        parts, gain = {}, list(values[centre])
        for i in nodes:
            if i == centre:
                continue
            parent = parents[i]
            if parent == centre:
                part[i], parents[i] = i, -1
            else:
                part[i] = part[parent] if parent >= 0 else i
            parts.setdefault(part[i], []).append(i)
        for top, own in parts.items():
            if top != nodes[0]:
                for i in own:
                    gain = [g + v for g, v in zip(gain, values[i], strict=True)]
        i = centre
        while i >= 0:
            totals[i] = [t + g for t, g in zip(totals[i], gain, strict=True)]
            i = parents[i]
        waiting += parts.values()
    return totals


def _split_table(table: pa.Table) -> pa.Table:
    table = table.sort_by("depth")
    nodes = list(zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True))
    place = {node: i for i, node in enumerate(nodes)}
    part = list(zip(table["part_a"].to_pylist(), table["part_b"].to_pylist(), strict=True))
    parents = [-1 if node == top else place[parent] for node, top, parent in zip(
        nodes, part, zip(table["parent_a"].to_pylist(), table["parent_b"].to_pylist(), strict=True), strict=True)]
    totals = split_within_task(parents, list(zip(*[table[v].to_pylist() for v in _VALUES], strict=True)))
    return pa.table({"a": table["a"], "b": table["b"], **{
        v: pa.array([t[i] for t in totals], pa.int64()) for i, v in enumerate(_VALUES)}})


def _split_large(parts: DataFrame, paths: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits each part in `large` at its centre; returns all parts and what each node gains."""
    half = parts.join(large, "part").where(F.col("below") * 2 >= F.col("size"))
    centre = F.max_by(F.struct("node", "conv_id", "depth", "below"), F.struct("depth", "node"))
    centres = half.groupBy("part").agg(centre.alias("centre"), F.min("depth").alias("top_depth")).checkpoint()
    # Conversations that go on below a centre, and the node where each does so.
    beyond = paths.join(centres.select("part", F.col("centre.node").alias("parent"), F.col("centre.depth").alias("at")),
                        "parent").select("part", "conv_id", "at", F.col("node").alias("next_part"))
    marked = parts.join(beyond, ["part", "conv_id"], "left").withColumn(
        "next_part", F.when(F.col("depth") > F.col("at"), F.col("next_part"))).drop("at")
    centre_nodes = centres.select(F.col("centre.node").alias("node"), F.lit(True).alias("is_centre"))
    marked = marked.join(centre_nodes, "node", "left").checkpoint()
    gains = marked.where(F.col("next_part").isNotNull() | F.col("is_centre")).groupBy("part").agg(
        *[F.sum(v).alias(v) for v in _VALUES])
    upward = paths.select("conv_id", "depth", "node").join(
        centres.select("part", F.col("centre.conv_id").alias("conv_id"), F.col("centre.depth").alias("at"),
                       F.col("centre.below").alias("gone"), "top_depth"), "conv_id").where(
        F.col("depth").between(F.col("top_depth"), F.col("at")))
    gained = upward.join(gains, "part").select("node", "gone", *_VALUES).checkpoint()
    rest = marked.where(F.col("is_centre").isNull()).join(gained.select("node", "gone"), "node", "left")
    return rest.select(
        "node", "parent", "conv_id", "depth", F.coalesce("next_part", "part").alias("part"),
        (F.col("below") - F.when(F.col("next_part").isNull(), F.coalesce("gone", F.lit(0))).otherwise(0)).alias("below"),
        *_VALUES).checkpoint(), gained.select("node", *_VALUES)


def _subtree_totals(nodes: DataFrame, paths: DataFrame, part_turns: int) -> DataFrame:
    """`node` and the sums of `leaves` and `saved` over its subtree."""
    tops = paths.where("depth = 1").select("conv_id", F.col("node").alias("part"))
    parts = nodes.join(tops, "conv_id").select("node", "parent", "conv_id", "depth", "part", "below", *_VALUES)
    parts, totals = parts.checkpoint(), None
    while True:
        # A component's top has all of it below itself.
        large = parts.groupBy("part").agg(F.max("below").alias("size")).where(F.col("size") > part_turns)
        if large.isEmpty():
            break
        parts, gained = _split_large(parts, paths, large)
        totals = gained if totals is None else totals.union(gained)
    tasks = -(-parts.count() // part_turns)
    spark = parts.sparkSession
    deals = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    flat = parts.select(F.pmod(F.xxhash64("part"), F.lit(deals)).alias("deal"), "depth", "node.*", F.col("part.a").alias("part_a"),
                        F.col("part.b").alias("part_b"), F.col("parent.a").alias("parent_a"),
                        F.col("parent.b").alias("parent_b"), *_VALUES)
    rolled = flat.groupBy("deal").applyInArrow(_split_table, "a long, b long, leaves long, saved long").select(
        F.struct("a", "b").alias("node"), *_VALUES)
    if totals is None:
        return rolled
    return rolled.union(totals).groupBy("node").agg(*[F.sum(v).alias(v) for v in _VALUES])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the strings of each node one after another; a node's rows come together and in order."""
    held, digest = None, None
    for batch in batches:
        for a, b, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if held == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if held:
                yield _digest_row(held, digest)
            held, digest = (a, b), hashlib.sha256(ids.encode())
    if held:
        yield _digest_row(held, digest)


def _digest_row(node: tuple[int, int], digest) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})


def _ends(ends: DataFrame) -> DataFrame:
    """`node` and the digest of the ids of the conversations that end there."""
    together = ends.groupBy("node", F.floor(F.col("conv_id") / ENDS_TOGETHER).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (together.select("node.*", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
            .select("a", "b", "ids").mapInArrow(_digest_ends, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    `turns` has `conv_id` (long), `position` (1, 2, ... without gaps), `role` and `text`, as `number_turns`
    gives them; other columns are ignored. A row with a NULL position only says that its conversation
    exists, which may have no turns. Rows without `conv_id` are left out; NULL roles and texts are empty.

    `conv_id` is the smallest conversation that begins so, `depth` the number of turns, and
    `parent_conv_id` names the node without the last turn (NULL for the root). `n_convs` counts the
    conversations, `n_children` the ways they go on and `n_leaves` the nodes of the subtree without any.
    `saved_tokens` are the words of shared last turns in the subtree that need not be stored once more for
    each further conversation. `ends_sha256` is the digest of the ids of conversations that end there.
    """
    ship_package(turns.sparkSession)
    shared_dir(turns.sparkSession)
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("position").cast("long"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    paths = _paths(turns.where(F.col("position").isNotNull())).checkpoint()
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    last = paths.where(F.col("depth") == F.col("length")).select("conv_id", "node")
    ends = turns.select("conv_id", root.alias("node"), F.lit(0).alias("depth")).distinct().join(
        last.withColumnRenamed("node", "last"), "conv_id", "left").select(
        "conv_id", F.coalesce("last", "node").alias("node")).checkpoint()

    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    none = F.lit(0).cast("long")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", none)).select(
        "*", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).checkpoint()
    rolled = nodes.drop(*_VALUES).join(_subtree_totals(nodes, paths, part_turns), "node").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", *_VALUES)

    # The root's own figures and the sums over its children, brought into one row.
    own = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    below = rolled.where("depth = 1").agg(F.count("*").alias("n_children"), *[F.sum(v).alias(v) for v in _VALUES])
    both = own.unionByName(below, allowMissingColumns=True)
    root_row = both.agg(*[F.max(c).alias(c) for c in both.columns]).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), "conv_id",
        none.alias("depth"), "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("leaves"),
        F.coalesce("saved", none).alias("saved"))
    every = rolled.union(root_row).checkpoint()
    named = every.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return every.join(named, "parent", "left").join(_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
