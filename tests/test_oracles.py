"""Spark jobs against the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from stemma.plans import jobs
from stemma.plans.oracles import ORACLE_SQL

TABLES = ("sheet_rows", "csv_exports", "source_archives")

JOBS = {
    "sheet_table": jobs.sheet_table,
    "union_registries": jobs.union_registries,
    "drop_key_parts": jobs.drop_key_parts,
    "coded_reference": jobs.coded_reference_job,
    "study_reference": jobs.study_reference_job,
    "target_filter": jobs.target_filter,
    "row_id": jobs.row_id,
    "recency_sort": jobs.recency_sort,
    "parse_serial": jobs.parse_serial_job,
    "recency_sort_numeric": jobs.recency_sort_numeric,
    "chain_tips": jobs.chain_tips,
    "parent_links": jobs.parent_links,
    "children_by_parent": jobs.children_by_parent,
    "duplicate_references": jobs.duplicate_references,
    "latest_version_per_product": jobs.latest_version_per_product,
    "archive_catalog": jobs.archive_catalog,
    "ancestor_walk": jobs.ancestor_walk,
    "root_first_chains": jobs.root_first_chains,
    "chain_numbers": jobs.chain_numbers,
    "chain_label": jobs.chain_label_job,
    "prepare_lineage": jobs.prepare_lineage,
    "distinct_roots": jobs.distinct_roots,
    "lineage_depth_histogram": jobs.lineage_depth_histogram,
    "new_versions": jobs.new_versions,
    "commit_defaults": jobs.commit_defaults,
    "commit_message": jobs.commit_message_job,
    "author_email": jobs.author_email_job,
    "initial_commit": jobs.initial_commit,
    "commit_defaults_normalized": jobs.commit_defaults_normalized,
    "lineage_rejects": jobs.lineage_rejects,
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, which, name):
    folder = sample_dir if which == "sample" else odd_dir
    columns, want = _duck(folder, ORACLE_SQL[name])
    got = JOBS[name](spark, folder).select(*columns).collect()
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want_rows = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert got_rows == want_rows
