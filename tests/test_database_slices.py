"""Slice predicates of the JDBC reader cover every row exactly once.

The predicates are evaluated by DuckDB (standing in for the database's SQL) over
the laboratory table, with made-up negative and NULL keys added.
"""

from __future__ import annotations

import duckdb
import pytest

from cohortlens.sources import database as DB


@pytest.mark.parametrize("slices", [{"visitid": 16, "investigationid": 4}, {"visitid": 1}, {"visitid": 7}, {}])
def test_slices_partition_rows(tables_dir, slices):
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW t AS
        SELECT visitid, investigationid FROM read_parquet('{tables_dir}/visitstandard.parquet')
        UNION ALL SELECT * FROM (VALUES (-5, 234), (NULL, 376), (-16, NULL), (NULL, NULL), (-5, 234)) v(a, b)""")
    total = con.sql("SELECT count(*) FROM t").fetchall()[0][0]
    preds = DB.slice_predicates(slices)
    parts = [con.sql(f"SELECT count(*) FROM t WHERE {p}").fetchall()[0][0] for p in preds]
    covered = con.sql("SELECT count(*) FROM t WHERE " + " OR ".join(f"({p})" for p in preds)).fetchall()[0][0]
    assert sum(parts) == total and covered == total


def test_credentials_stay_in_properties():
    props = DB.connection_properties("made-up-user", "made-up-password", driver="org.example.Driver")
    assert props == {"user": "made-up-user", "password": "made-up-password", "fetchsize": "10000",
                     "driver": "org.example.Driver"}
