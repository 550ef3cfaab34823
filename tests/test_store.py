"""Replacing projects in the partitioned store: only loaded projects change,
an emptied project is cleared, and running again changes nothing.

Rows are made up for the test."""

import datetime

from flowmetrics.operators.quality import mended_changes
from flowmetrics.plans.repair import repair_change_log
from flowmetrics.plans.store import TrackerStore
from flowmetrics.schemas import CHANGES, ISSUES

from .helpers import rows_of

T0 = datetime.datetime(2024, 3, 1, 9, 0, 0)


def _issue(server_id, project, key, status="To Do"):
    return (server_id, project, key, status, "ana", f"Work on {key}", T0, T0)


def test_replace_projects(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    stored = [_issue(1, "AP", "AP-1"), _issue(1, "AP", "AP-1"), _issue(1, "CORE", "CORE-1"),
              _issue(1, "CORE ", "CORE-2"), _issue(2, "007", "007-1"), _issue(2, "a/b=c", "X-1")]
    store.create(issues=spark.createDataFrame(stored, ISSUES), tables=("issues",))
    fresh = spark.createDataFrame([_issue(1, "AP", "AP-2", "Done")], ISSUES)
    loaded = spark.createDataFrame([(1, "AP"), (2, "007"), (2, "a/b=c")],
                                   "server_id bigint, project string")
    expected = rows_of([_issue(1, "CORE", "CORE-1"), _issue(1, "CORE ", "CORE-2"),
                        _issue(1, "AP", "AP-2", "Done")])
    for _ in range(2):
        store.replace_projects("issues", fresh, loaded)
        got = store.read("issues")
        assert got.columns == ISSUES.fieldNames()
        assert dict(got.dtypes)["project"] == "string"
        assert rows_of(got.collect()) == expected


def test_create_keeps_existing_tables(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    store.create(issues=spark.createDataFrame([_issue(1, "AP", "AP-1")], ISSUES),
                 tables=("issues",))
    store.create(issues=spark.createDataFrame([_issue(9, "ZZ", "ZZ-1")], ISSUES),
                 tables=("issues", "metrics"))
    assert [r.issue_key for r in store.read("issues").collect()] == ["AP-1"]
    assert store.read("metrics").count() == 0


def test_stopped_first_write_is_made_again(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    seed = spark.createDataFrame([_issue(1, "AP", "AP-1"), _issue(2, "ZZ", "ZZ-1")], ISSUES)
    # What a stopped write leaves: some rows, but no entry among the finished loads.
    seed.limit(1).write.parquet(f"{store.path('issues')}/rows/load=0")
    assert not store.exists("issues")
    store.create(issues=seed, tables=("issues",))
    assert rows_of(store.read("issues").collect()) == rows_of(seed.collect())


def test_reset_forgets_stored_rows(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    store.create(issues=spark.createDataFrame([_issue(1, "AP", "AP-1")], ISSUES))
    store.reset()
    assert store.read("issues").count() == 0
    assert store.read("issues").schema == ISSUES


def test_seed_copies_only_projects_that_stay(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    seed = spark.createDataFrame([_issue(1, "AP", "AP-1"), _issue(2, "ZZ", "ZZ-1")], ISSUES)
    fresh = spark.createDataFrame([_issue(1, "AP", "AP-2")], ISSUES)
    loaded = spark.createDataFrame([(1, "AP")], "server_id bigint, project string")
    store.replace_projects("issues", fresh, loaded, seed)
    assert sorted(r.issue_key for r in store.read("issues").collect()) == ["AP-2", "ZZ-1"]
    assert spark.read.parquet(f"{store.path('issues')}/rows").count() == 2


def _scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_reads_take_as_many_scans_after_many_loads(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    store.create(issues=spark.createDataFrame([_issue(1, f"P{n}", f"P{n}-1") for n in range(5)], ISSUES), tables=("issues",))

    def replace(n):
        project = spark.createDataFrame([(1, f"P{n % 3}")], "server_id bigint, project string")
        store.replace_projects("issues", spark.createDataFrame([_issue(1, f"P{n % 3}", f"P{n % 3}-{n}")], ISSUES), project)

    for n in range(2):
        replace(n)
    scans = _scans(store.read("issues"))
    for n in range(2, 30):
        replace(n)
    assert _scans(store.read("issues")) == scans == 2
    current = ["P0-27", "P1-28", "P2-29", "P3-1", "P4-1"]
    assert sorted(r.issue_key for r in store.read("issues").collect()) == current
    store.compact("issues")
    assert _scans(store.read("issues")) == 1
    assert sorted(r.issue_key for r in store.read("issues").collect()) == current


def test_store_is_compacted_after_some_loads(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"), most_loads=2)
    project = spark.createDataFrame([(1, "AP")], "server_id bigint, project string")
    store.create(tables=("issues",))
    for n in range(4):
        store.replace_projects("issues", spark.createDataFrame([_issue(1, "AP", f"AP-{n}")], ISSUES), project)
    assert store.first_live_load("issues") == 3
    assert [r.issue_key for r in store.read("issues").collect()] == ["AP-3"]


def test_rejected_rows_are_kept_apart(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(*_issue(1, "AP", "AP-1"), []), (*_issue(1, "AP", "AP-2"), ["bad_time"])],
                                 f"{spark.createDataFrame([], ISSUES)._jdf.schema().toDDL()}, reasons array<string>")
    seed = spark.createDataFrame([_issue(1, "AP", "AP-9"), _issue(1, "ZZ", "ZZ-1")], ISSUES)
    project = spark.createDataFrame([(1, "AP")], "server_id bigint, project string")
    for _ in range(2):
        store.replace_projects("issues", rows, project, seed)
        assert sorted(r.issue_key for r in store.read("issues").collect()) == ["AP-1", "ZZ-1"]
        assert [(r.issue_key, r.reasons) for r in store.rejected("issues").collect()] == [("AP-2", ["bad_time"])]


def _change(project, key, change_id=1, author="ana"):
    return (1, project, change_id, author, key, T0, "STATUS", "To Do", "To Do", "Done", "Done")


def test_mended_change_log(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    changes = [_change("PAY", "PAY-1"), _change("PAY", "PAY-1"), _change("Pay Portal", "PAY-1"), _change("PAY", "PAY-1", 2, None),
               _change("PAY", "PAY-2"), _change("PAY", "PAY-9"), _change("PAY", "PAY-9"), _change("pay", "PAY-9")]
    store.create(changes=spark.createDataFrame(changes, CHANGES), tables=("changes",))
    issues = spark.createDataFrame([_issue(1, "Pay Portal", "PAY-1"), _issue(1, "Pay Portal", "PAY-1"), _issue(1, "PAY", "PAY-2"),
                                    _issue(1, "Old", "PAY-2"), _issue(2, "PAY", "PAY-9")], ISSUES)
    for _ in range(2):
        assert rows_of(repair_change_log(store, issues).collect()) == rows_of([
            _change("Pay Portal", "PAY-1"), _change("Pay Portal", "PAY-1", 2, None), _change("PAY", "PAY-2"), _change("Old", "PAY-2")])
        assert rows_of(store.read("orphans").collect()) == rows_of([_change("PAY", "PAY-9"), _change("pay", "PAY-9")])


def test_changes_without_an_issue_key_are_orphans(spark, tmp_path):
    store = TrackerStore(spark, str(tmp_path / "store"))
    changes = [_change("PAY", "PAY-1"), _change("PAY", None), _change("PAY", None)]
    store.create(changes=spark.createDataFrame(changes, CHANGES), tables=("changes",))
    issues = spark.createDataFrame([_issue(1, "PAY", "PAY-1"), _issue(1, "PAY", None)], ISSUES)
    assert rows_of(repair_change_log(store, issues).collect()) == rows_of([_change("PAY", "PAY-1")])
    assert rows_of(store.read("orphans").collect()) == rows_of([_change("PAY", None)])


def test_change_log_is_shuffled_once_to_mend_it(spark, tmp_path):
    spark.createDataFrame([_change("PAY", "PAY-1")], CHANGES).write.parquet(f"{tmp_path}/changes")
    spark.createDataFrame([_issue(1, "PAY", "PAY-1")], ISSUES).write.parquet(f"{tmp_path}/issues")
    changes, issues = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("changes", "issues"))
    plan = mended_changes(changes, issues.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # one of the changes, two of the issues' names
