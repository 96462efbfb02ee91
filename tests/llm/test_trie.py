import random
from collections import Counter, defaultdict

from revlens.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long, block int"


def expected(conversations):
    """(least member, depth) ... of every prefix, from the sequences themselves."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return sorted((len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p]) for p, m in members.items())


def found(built):
    return sorted((r["depth"], r["conv_id"], -1 if r["parent"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"])
                  for r in built.nodes.collect())


def test_totals_match_the_sequences(spark):
    # Made-up turns. Depths around the height of a small trie, and far beyond it.
    rng = random.Random(6)
    stem = [(rng.choice(["user", ""]), "x" * rng.randrange(3)) for _ in range(200)]
    conversations = {c: stem[:rng.choice([1, 31, 32, 33, 63, 64, 65, 150, 200])] + [("user", f"{c % 5}")] * rng.randrange(3) for c in range(60)}
    conversations |= {60 + c: list(conversations[c]) for c in range(5)} | {90: stem[:64], 91: stem[:64] + stem[:64]}
    rows = [(c, t, r or None, x or None, "n", 7, 7) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "without a conversation", "n", 7, 7)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    built = trie.prefix_trie(table)
    assert found(built) == expected(conversations)
    node_of = {r["conv_id"]: r["node"] for r in built.ends.collect()}
    for a in conversations:
        assert [b for b in conversations if node_of[b] == node_of[a]] == [b for b in conversations if conversations[b] == conversations[a]]
    last = built.turns.join(built.ends, ["conv_id", "node"]).where("conv_id = 91").first()
    assert (last["depth"], last["role"], last["text"]) == (128, *stem[63])


def test_order_of_turns_and_conversations_without_any(spark):
    # Made-up turns: null turns come first, ties follow role and text, and repeated rows stay.
    rows = [(1, 2, "b", "two"), (1, None, "a", "one"), (1, 2, "a", "two"), (1, 2, "a", "two"), (2, 1, "a", "one"), (2, 5, "a", "two")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    more = spark.createDataFrame([(0,), (2,)], "conv_id long")
    one, two = ("a", "one"), ("a", "two")
    assert found(trie.prefix_trie(table, more)) == expected({0: [], 1: [one, two, two, ("b", "two")], 2: [one, two]})
    assert found(trie.prefix_trie(table.limit(0), more)) == [(0, 0, -1, 2, 0, 1, 0)]
    assert found(trie.prefix_trie(table.limit(0))) == []
