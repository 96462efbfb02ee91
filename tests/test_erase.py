from revlens.plans import erase


def test_members_leave_all_tables_at_once(spark, scratch):
    # Invented members.
    tables = {
        "users": spark.createDataFrame([("a", "Ann", ["b"]), ("b", "Ben", ["c", "a", None, "c", "a"]), ("c", "Cy", ["a"]), ("d", "Di", None), ("d", "Di", []), ("A", "Al", ["d"])],
                                       "user_id string, name string, friends array<string>"),
        "review": spark.createDataFrame([("r1", "a"), ("r1", None), ("r2", "b"), ("r2", "b"), ("r3", None)], "review_id string, user_id string"),
        "tip": spark.createDataFrame([("a", "x"), (None, "x"), ("b", "x")], "user_id string, text string"),
        "review_texts": spark.createDataFrame([("t1", "a"), ("t2", "A")], "review_id string, user_id string"),
    }
    requests = spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "user_id string")
    counts = {r["table"]: tuple(r)[1:] for r in erase.erase_members(tables, requests, f"{scratch}/stored").collect()}
    assert counts == {"users": (6, 1, 2, 5), "review": (5, 2, 0, 3), "tip": (3, 1, 0, 2), "review_texts": (2, 1, 0, 1)}
    left = erase.stored_tables(spark, f"{scratch}/stored")
    assert sorted((r["user_id"], r["friends"]) for r in left["users"].collect() if r["user_id"] != "d") == [
        ("A", ["d"]), ("b", ["c", None, "c"]), ("c", [])]
    assert sorted(r["review_id"] for r in left["review"].collect()) == ["r2", "r2", "r3"]
    again = erase.erase_members(left, requests, f"{scratch}/stored").collect()
    assert all(r["removed"] == r["changed"] == 0 for r in again)
