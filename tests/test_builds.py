"""Published builds, deliveries, streams and CSV round trips against one-shot jobs."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import read_rows

from stemma.plans import jobs
from stemma.plans.builds import deliver_workbooks, published_runs, read_published
from stemma.plans.prepare import REGISTRY_COLUMNS, plan_lineage
from stemma.sources.tables import SHEET_ROWS, read_table, table_path
from stemma.streaming.ingest import (
    publish_registry,
    read_archive_digests,
    read_ingested_registry,
    start_archive_digests,
    start_registry_ingest,
    stream_table,
)


def _sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def sample_plan(spark, sample_dir):
    return plan_lineage(read_table(spark, sample_dir, "sheet_rows"))


def test_refresh_equals_one_build(spark, sample_dir, sample_plan):
    columns = sample_plan.chains.columns
    got = jobs.refresh_with_new_exports(spark, sample_dir)
    assert _sorted_rows(got, columns) == _sorted_rows(sample_plan.chains, columns)


def test_second_run_replaces_the_first(spark, sample_dir, sample_plan):
    out, fewer = tempfile.mkdtemp(prefix="chains-"), tempfile.mkdtemp(prefix="fewer-")
    rows = read_table(spark, sample_dir, SHEET_ROWS).where("file like '%/study/%'")
    rows.write.parquet(table_path(fewer, SHEET_ROWS))
    columns = sample_plan.chains.columns
    first = _sorted_rows(jobs.chain_sink(spark, sample_dir, out), columns)
    second = _sorted_rows(jobs.chain_sink(spark, fewer, out), columns)
    assert first == _sorted_rows(sample_plan.chains, columns)
    assert second == _sorted_rows(plan_lineage(rows).chains, columns)
    assert 0 < len(second) < len(first)


def test_another_target_takes_the_place_of_the_first(spark, sample_dir):
    out = tempfile.mkdtemp(prefix="targets-")
    for _ in range(2):  # publishing the same again changes nothing
        got = jobs.republish_for_target(spark, sample_dir, out)
        want = plan_lineage(read_table(spark, sample_dir, SHEET_ROWS), pattern="OTHER")
        assert _sorted_rows(got, got.columns) == _sorted_rows(want.chains, got.columns) != []
        for table in ("registry", "relation", "roots", "rejects"):
            assert read_published(spark, out, table).count() == getattr(want, table).count()
        assert len(os.listdir(os.path.join(out, "runs"))) == 1
        stored = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "runs", "*", "registry"))
        assert {r["target"] for r in stored.select("target").distinct().collect()} == {"OTHER"}


def test_runs_of_other_processes_stay(spark, sample_dir):
    out = tempfile.mkdtemp(prefix="others-")
    older = os.path.join(out, "runs", "0-older")
    os.makedirs(older)
    os.makedirs(os.path.join(out, "published"))
    open(os.path.join(out, "published", "0-older"), "w").close()
    jobs.chain_sink(spark, sample_dir, out)
    assert os.path.isdir(older) and len(published_runs(spark, out)) == 2


def test_repeated_delivery_lands_once(spark, sample_dir, sample_plan):
    rows = read_table(spark, sample_dir, "sheet_rows")
    out = tempfile.mkdtemp(prefix="deliveries-")
    deliver_workbooks(spark, rows, out, "all")
    deliver_workbooks(spark, rows, out, "all")
    registry = read_published(spark, out, "registry")
    assert registry.count() == sample_plan.registry.count()


def _split_files(rows: list[dict], schema: pa.Schema, folder: str, parts: int) -> list[str]:
    """Write ``rows`` as ``parts`` Parquet files, header rows (row 5) in the last one."""
    header = [r for r in rows if r["row_no"] == 5]
    data = [r for r in rows if r["row_no"] != 5]
    data.sort(key=lambda r: hashlib.md5(f"{r['file']}/{r['sheet_no']}/{r['row_no']}".encode()).hexdigest())
    chunks = [data[i::parts - 1] for i in range(parts - 1)] + [header]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), path)
    return paths


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sample_dir, sample_plan):
    schema = pq.read_schema(os.path.join(sample_dir, "sheet_rows.parquet"))
    rows = read_rows(sample_dir, "sheet_rows")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    inbox = tempfile.mkdtemp(prefix="stream-inbox-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    paths = _split_files(rows, schema, staging, 5)

    # First run sees only the first two files, then stops.
    for p in paths[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    start_registry_ingest(stream_table(spark, inbox, 1), out).awaitTermination()
    # The rest arrive (header rows last); the restarted stream resumes.
    for p in paths[2:]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    start_registry_ingest(stream_table(spark, inbox, 1), out).awaitTermination()

    publish_registry(spark, out)
    assert len(published_runs(spark, out)) == 1  # one build for all batches
    got = read_ingested_registry(spark, out)
    want = sample_plan.registry.select(*REGISTRY_COLUMNS)
    assert _sorted_rows(got, REGISTRY_COLUMNS) == _sorted_rows(want, REGISTRY_COLUMNS)


def _blob_id(data: bytes) -> str:
    return hashlib.sha1(b"blob %d\x00" % len(data) + data).hexdigest()


def _brute_digests(rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        if ".zip" not in r["path"].lower():
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                seen, members = set(), []
                for info in z.infolist():
                    data = z.read(info)
                    if info.filename in seen:
                        continue
                    seen.add(info.filename)
                    if not info.filename.endswith("/"):
                        members.append((r["path"], info.filename, len(data), _blob_id(data)))
                out.extend(members)
        except Exception:
            continue
    return sorted(out)


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_stream_archive_digests(spark, sample_dir, odd_dir, which):
    folder = sample_dir if which == "sample" else odd_dir
    out = tempfile.mkdtemp(prefix="digests-")
    files = stream_table(spark, os.path.join(folder, "source_archives.parquet"), 1)
    start_archive_digests(files, out).awaitTermination()
    # A second start over the same input adds nothing.
    files = stream_table(spark, os.path.join(folder, "source_archives.parquet"), 1)
    start_archive_digests(files, out).awaitTermination()
    got = _sorted_rows(read_archive_digests(spark, out), ["archive", "entry_path", "size", "blob_id"])
    assert got == _brute_digests(read_rows(folder, "source_archives"))


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_csv_sink_round_trip_is_exact(spark, sample_dir, odd_dir, which):
    folder = sample_dir if which == "sample" else odd_dir
    want = jobs.sheet_table(spark, folder)
    got = jobs.csv_sink(spark, folder)
    columns = want.columns
    assert _sorted_rows(got.select(*columns), columns) == _sorted_rows(want, columns)


def test_staged_workbooks_count_data_rows(spark, sample_dir):
    rows = read_rows(sample_dir, "sheet_rows")
    want = {}
    for r in rows:
        if r["sheet_no"] == 0:
            want.setdefault(r["file"], [None, 0])
            if r["row_no"] == 5:
                want[r["file"]][0] = list(r["cells"][:18])
            elif r["row_no"] > 5:
                want[r["file"]][1] += 1
    got = {r["file"]: [list(r["header"]), r["data_rows"]] for r in jobs.stage_workbooks_csv(spark, sample_dir).collect()}
    assert got == want
