"""Routine access audit on hand-built calls and grants (roles and calls are made up for the test)."""

from __future__ import annotations

from tablework.operators import access


def test_routine_needs_every_access_of_its_statements(spark):
    calls = spark.createDataFrame([("owner", "insert_user"), ("owner", "insert_user"), ("support", "insert_user"),
                                   ("owner", "drop_everything")], "role string, routine string")
    grants = access.grant_table(spark, (("owner", "users", "ALL"), ("owner", "user_wallet", "INSERT"),
                                        ("support", "users", "ALL")))
    got = {(r["role"], r["routine"]): (r["calls"], r["allowed"], list(r["missing"]))
           for r in access.routine_access_audit(calls, access.routine_access_table(spark), grants).collect()}
    assert got == {
        ("owner", "insert_user"): (2, True, []),
        ("support", "insert_user"): (1, False, ["INSERT on user_wallet"]),
        ("owner", "drop_everything"): (1, False, []),  # no declared accesses: denied by default
    }
