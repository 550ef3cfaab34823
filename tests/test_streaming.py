"""Streaming pages in any order, with copies and a restart, ends with the
same tables as the batch load."""

import datetime
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from flowmetrics.plans import landing as ld
from flowmetrics.plans.store import TrackerStore
from flowmetrics.schemas import ISSUES, PAGES
from flowmetrics.sources.registry import project_worklist
from flowmetrics.sources.tables import read_table
from flowmetrics.streaming.pages import PageStreamLoader, run_to_end

from .helpers import rows_of
from .test_ingestion_fixture import ISSUE


def _write_pages_newest_first(root, folder, start, stop):
    """Land page files one by one, newest fetch first, two pages twice."""
    table = pq.read_table(os.path.join(root, "issue_pages.parquet"))
    order = pc.sort_indices(table, sort_keys=[("fetched_at", "descending"),
                                              ("server_id", "ascending"),
                                              ("project", "ascending"),
                                              ("startAt", "ascending")])
    rows = [table.take([i]) for i in order.to_pylist()]
    rows = rows + rows[:2]
    for i, row in enumerate(rows[start:stop], start):
        pq.write_table(row, os.path.join(folder, f"page-{i:04d}.parquet"))
    return len(rows)


def test_stream_equals_batch_load(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    servers, projects = read_table(spark, root, "tracker_servers"), read_table(
        spark, root, "tracker_projects")
    pages, issues, changes = (read_table(spark, root, n)
                              for n in ("issue_pages", "issue_rows", "change_rows"))
    store = TrackerStore(spark, str(tmp_path / "store"))
    store.create(issues=issues, changes=changes, tables=("issues", "changes"))
    loader = PageStreamLoader(spark, project_worklist(servers, projects), store,
                              str(tmp_path / "work"))
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    total = _write_pages_newest_first(root, incoming, 0, 5)
    run_to_end(loader, incoming, max_files_per_trigger=2)
    # Stop, more pages land (older fetches among them), restart on the same checkpoint.
    _write_pages_newest_first(root, incoming, 5, total)
    run_to_end(loader, incoming, max_files_per_trigger=40, last_pages=True)

    landing = ld.land(servers, projects, pages)
    assert rows_of(store.read("issues").collect()) == rows_of(
        ld.load_issue_snapshot(issues, landing).collect())
    assert rows_of(store.read("changes").collect()) == rows_of(
        ld.load_change_log(changes, landing).collect())


def _page(spark, start, key, hour):
    """One page of a fetch of two, with one issue; made up for the test."""
    changes = {"histories": []}
    issue = ISSUE | {"key": key, "changelog": changes}
    return spark.createDataFrame([(1, "AP", datetime.datetime(2024, 7, 1, hour), start, 1, 2, [issue])], PAGES)


def test_only_a_complete_fetch_replaces_a_project(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    now = datetime.datetime(2024, 3, 1)
    store.create(issues=spark.createDataFrame([(1, "AP", "AP-1", "Done", "ana", "Text", now, now)], ISSUES),
                 tables=("issues",))
    worklist = spark.createDataFrame([(1, "AP")], "server_id long, project string")
    loader = PageStreamLoader(spark, worklist, store, str(tmp_path / "work"), tables=("issues",))

    def keys():
        return sorted(r.issue_key for r in store.read("issues").collect())

    loader.process_batch(_page(spark, 0, "AP-2", 3), 0)
    assert keys() == ["AP-1"]
    for _ in range(2):  # a replayed batch changes nothing
        loader.process_batch(_page(spark, 1, "AP-3", 3), 1)
        assert keys() == ["AP-2", "AP-3"]
    older = _page(spark, 0, "AP-8", 2).union(_page(spark, 1, "AP-9", 2))
    loader.process_batch(older.union(_page(spark, 0, "AP-2", 3)), 2)
    assert keys() == ["AP-2", "AP-3"]
    loader.process_batch(_page(spark, 1, "AP-4", 5), 3)
    assert keys() == ["AP-2", "AP-3"]
    loader.load_waiting(loader.last_batch_id())
    assert keys() == ["AP-4"]
    loader.process_batch(_page(spark, 0, "AP-5", 5), 4)
    assert keys() == ["AP-4", "AP-5"]
