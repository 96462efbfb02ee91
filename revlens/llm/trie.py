"""The trie of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share nodes. The trie may be very
deep, so it isn't built turn by turn. As in a van Emde Boas layout, sequences
are cut at half their depth: the cut prefixes get names, the turns above the
cut form one upper trie, and those below form one lower trie for each cut
prefix. All these tries are cut again at the same time, so a depth of a million
turns takes some fifteen steps, until they are at most ``HEIGHT`` turns high
and are built directly.

Totals come back the same way. Every node's own numbers belong to one
conversation that passes it; they are first summed inside the small tries, and
then each lower trie's total is grafted onto the upper trie above it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.stored import stored

# Tries of at most this many turns are built without another cut.
HEIGHT = 32
ROOT = ""


@dataclass(frozen=True)
class PrefixTrie:
    """nodes: one row per distinct prefix: node (its name), parent (null for
    the root), depth, conv_id and parent_conv_id (the least conversation that
    begins with it, or with its parent), n_convs, n_children, n_leaves and
    saved (see ``prefix_trie``).

    ends: conv_id and node, the prefix that is the whole conversation.
    turns: conv_id, depth, node, role and text of every turn."""

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def _positions(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role, text in the order of ``turn``. Rows
    are sorted over all tasks, so a very long conversation is spread."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    # The stored table fixes one choice of range bounds for both uses below.
    dealt = stored(turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "trie-turns")
    held = dealt.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = held.select("conv_id", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    local = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order[1:]))
    return dealt.withColumn("nth", local).join(bases, ["conv_id", "part"]).select(
        "conv_id", (F.col("nth") - 1 + F.col("base")).alias("position"), "role", "text")


def _name(*parts: Column | str) -> Column:
    return F.md5(F.concat_ws(":", *parts))


def _halves(blocks: DataFrame, value: Column) -> DataFrame:
    """Pairs of neighbouring blocks (conv_id, block) as rows (conv_id, block,
    ``upper``, ``lower``): their values above and below the cut."""
    lower = F.col("block") % 2 == 1
    return blocks.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(
        F.max(F.when(~lower, value)).alias("upper"), F.max(F.when(lower, value)).alias("lower"))


def _prefix_names(blocks: DataFrame, cuts: int) -> DataFrame:
    """conv_id, block, above, through: the names of everything before each
    block and of everything up to its end, from the blocks' own contents
    (conv_id, block, content)."""
    levels = [blocks.select("conv_id", "block", F.col("content").alias("value"))]
    for _ in range(cuts):
        pairs = _halves(levels[-1], F.col("value"))
        levels.append(pairs.select("conv_id", "block", _name("upper", F.coalesce("lower", F.lit(ROOT))).alias("value"), "upper"))
    named = levels[-1].select("conv_id", "block", F.lit(ROOT).alias("above"), _name(F.lit("all"), "value").alias("through"))
    for k in range(cuts, 0, -1):
        cut = named.join(levels[k].select("conv_id", "block", "upper"), ["conv_id", "block"]).select(
            "conv_id", F.col("block").alias("pair"), "above", "through", _name("above", "upper").alias("cut"))
        upper = F.col("block") % 2 == 0
        # The upper half ends at the cut prefix; the lower half hangs below it.
        named = stored(levels[k - 1].select("conv_id", "block", F.shiftright("block", 1).alias("pair")).join(cut, ["conv_id", "pair"]).select(
            "conv_id", "block", F.when(upper, F.col("above")).otherwise(F.col("cut")).alias("above"),
            F.when(upper, F.col("cut")).otherwise(F.col("through")).alias("through")), "trie-cuts")
    return named


def _totals_below(blocks: DataFrame, cuts: int) -> DataFrame:
    """conv_id, block, leaves_below, saved_below: the sums over all later
    blocks of a conversation, from each block's own (leaves, saved)."""
    levels = [blocks.select("conv_id", "block", F.struct("leaves", "saved").alias("value"))]

    def both(a: str, b: str) -> Column:
        return F.struct(*((F.coalesce(F.col(a)[c], F.lit(0)) + F.coalesce(F.col(b)[c], F.lit(0))).alias(c) for c in ("leaves", "saved")))

    for _ in range(cuts):
        pairs = _halves(levels[-1], F.col("value"))
        levels.append(pairs.select("conv_id", "block", both("upper", "lower").alias("value"), "lower"))
    nothing = F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    below = levels[-1].select("conv_id", "block", nothing.alias("below"))
    for k in range(cuts, 0, -1):
        graft = below.join(levels[k].select("conv_id", "block", "lower"), ["conv_id", "block"]).select(
            "conv_id", F.col("block").alias("pair"), "below", both("below", "lower").alias("grafted"))
        below = levels[k - 1].select("conv_id", "block", F.shiftright("block", 1).alias("pair")).join(graft, ["conv_id", "pair"]).select(
            "conv_id", "block", F.when(F.col("block") % 2 == 0, F.col("grafted")).otherwise(F.col("below")).alias("below"))
        below = stored(below, "trie-totals")
    return below.select("conv_id", "block", F.col("below.leaves").alias("leaves_below"), F.col("below.saved").alias("saved_below"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all prefixes of conversations (conv_id, turn, role, text).

    n_convs counts the conversations that begin with a node's turns, n_children
    its continuations by one turn, n_leaves the nodes without children in its
    subtree, itself included. ``saved`` sums, over the subtree, what storing
    each turn once saves: the characters of a node's last text for every
    conversation but one.

    Turns are ordered by ``turn``, nulls first, and ties by role and text, so
    repeated rows are turns of their own. A null role or text is an empty one.
    Rows without a conv_id take no part. ``conversations`` (conv_id) may name
    further conversations, which have no turns and end at the root. An empty
    table gives no nodes; other columns play no part.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    block = F.shiftright("position", HEIGHT.bit_length() - 1)
    placed = stored(_positions(turns).withColumn("block", block), "trie-positions")
    longest = placed.agg(F.max("block")).first()[0] or 0
    cuts = int(longest).bit_length()

    # Hashes of single turns; the role's length keeps it apart from the text.
    keys = placed.select("conv_id", "block", "position", F.char_length("text").cast("long").alias("chars"),
                         _name(F.char_length("role").cast("string"), "role", "text").alias("key"))
    contents = keys.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct("position", "key", "chars"))).alias("items"))
    contents = stored(contents.withColumn("content", F.md5(F.array_join("items.key", ""))), "trie-blocks")
    named = contents.join(_prefix_names(contents, cuts), ["conv_id", "block"])
    # Inside a small trie a prefix is named by what lies above it and its own turns.
    steps = F.transform("items", lambda x, i: F.struct(
        (x["position"] + 1).alias("depth"), x["chars"].alias("chars"),
        _name("above", F.array_join(F.slice("items.key", 1, i + 1), "")).alias("node")))
    steps = F.transform(steps, lambda x, i: x.withField("node", F.when(
        i == HEIGHT - 1, F.col("through")).otherwise(x["node"])))
    path = stored(named.withColumn("steps", steps).withColumn("parents", F.concat(F.array("above"), "steps.node")).select(
        "conv_id", "block", F.explode(F.transform("steps", lambda x, i: x.withField("parent", F.get("parents", i)))).alias("step")).select(
        "conv_id", "block", "step.*"), "trie-path")

    everyone = placed.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    ends = everyone.distinct().join(path.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")), "conv_id", "left").select(
        "conv_id", F.coalesce("last.node", F.lit(ROOT)).alias("node"))
    ends = stored(ends, "trie-ends")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("chars"), "conv_id", "n_convs")
    nodes = stored(path.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs")).unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie-children")

    # A node's own numbers lie on the path of its least conversation.
    own = nodes.where("depth > 0").select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    along = path.select("conv_id", "block", "depth", "node").join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    inside = along.groupBy("conv_id", "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    rest = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    below = along.select("conv_id", "block", "node", F.sum("leaves").over(rest).alias("leaves"), F.sum("saved").over(rest).alias("saved")).join(
        _totals_below(stored(inside, "trie-sums"), cuts), ["conv_id", "block"])
    totals = below.groupBy("node").agg(F.sum(F.col("leaves") + F.col("leaves_below")).alias("n_leaves"), F.sum(F.col("saved") + F.col("saved_below")).alias("saved"))
    whole = own.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved")).select(F.lit(ROOT).alias("node"), "n_leaves", "saved")
    totals = totals.unionByName(whole)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # A root without turns is itself the only childless node.
    full = nodes.join(totals, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", F.lit(0)).cast("long").alias("saved"))
    spoken = placed.select("conv_id", (F.col("position") + 1).alias("depth"), "role", "text").join(
        path.select("conv_id", "depth", "node"), ["conv_id", "depth"])
    return PrefixTrie(full, ends, spoken)
