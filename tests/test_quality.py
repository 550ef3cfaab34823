"""Removing repeated rows from the change log.  Rows are made up for the test."""

import datetime

import pytest

from flowmetrics.operators.quality import distinct_change_rows
from flowmetrics.schemas import CHANGES

from .helpers import rows_of

T0 = datetime.datetime(2024, 3, 1, 9, 0, 0)
CHANGE = dict(zip(CHANGES.fieldNames(), (1, "PAY", 7, "ana", "PAY-1", T0, "STATUS", "To Do", "To Do", "3", "Done"), strict=True))


def _change(**other):
    return tuple((CHANGE | other).values())


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_equal_changes_are_kept_once(spark, copies):
    rows = [_change(), _change(to_text="done"), _change(to_text="Done "), _change(to_text=None), _change(author=None),
            _change(changed_at=None), _change(project="pay"), _change(change_id=8),
            _change(change_id=None), _change(change_id=None, to_text=None), _change(project=None, issue_key="PAY"),
            _change(project="PAY", issue_key=None), tuple([None] * len(CHANGE))]
    got = distinct_change_rows(spark.createDataFrame(rows * copies, CHANGES))
    assert got.schema == CHANGES
    assert rows_of(got.collect()) == rows_of(rows if copies else [])
