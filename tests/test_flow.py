"""Status counts per day, sprint outcomes and reopen rates on hand-built rows.

All rows are made up for the test."""

import datetime
import random

from flowmetrics.operators import flow
from flowmetrics.schemas import CHANGES, ISSUES, SERVERS

from .helpers import rows_of


def at(day, hour=9):
    return datetime.datetime(2024, 3, day, hour)


def _change(key, day, field, old, new, change_id=1, hour=9):
    return (1, key.rsplit("-", 1)[0], change_id, "ana", key, at(day, hour), field, old, old, new, new)


def _tables(spark, issues, changes):
    servers = [(1, "Zeta", "ACTIVE", None, None, None), (2, "ZETA ", "RETIRED", None, None, None)]
    issues = [(s, "AP", key, status, "ana", "Text", created, created) for s, key, status, created in issues]
    return (spark.createDataFrame(issues, ISSUES), spark.createDataFrame(changes, CHANGES),
            spark.createDataFrame(servers, SERVERS))


def test_cumulative_flow(spark):
    move = _change("AP-1", 3, "Status", "to do ", "In Progress")
    tables = _tables(
        spark,
        [(1, "AP-1", "done", at(1)), (1, "AP-1", "Done ", at(2)), (2, "AP-1", "To Do", at(4)),
         (3, "AP-7", "To Do", at(1)), (1, "AP-9", "To Do", at(20))],
        [move, move, _change("AP-1", 4, "STATUS", "In Progress", "Done", 2),
         _change("AP-1", 2, "PHASE", "Done", "Blocked"), _change("AP-5", 2, "STATUS", "To Do", "Done")])
    got = flow.cumulative_flow(*tables, "2024-03-05 12:00:00").collect()
    day = [datetime.date(2024, 3, d) for d in range(6)[1:]]
    assert rows_of(got) == rows_of([
        ("ZETA ", day[0], "TO DO", 1), ("ZETA ", day[1], "TO DO", 1), ("ZETA ", day[2], "IN PROGRESS", 1),
        ("ZETA ", day[3], "DONE", 1), ("ZETA ", day[3], "TO DO", 1),
        ("ZETA ", day[4], "DONE", 1), ("ZETA ", day[4], "TO DO", 1)])


def test_reopen_rate(spark):
    tables = _tables(
        spark, [(1, f"AP-{n}", "Done", at(1)) for n in (1, 2, 3)],
        [_change("AP-1", 5, "STATUS", "In Progress", "Done"), _change("AP-1", 6, "STATUS", "Done", "in progress"),
         _change("AP-2", 5, "STATUS", "In Progress", "Done"), _change("AP-2", 4, "STATUS", "Done", "In Progress"),
         _change("AP-3", 1, "STATUS", "In Progress", "Done"), _change("AP-4", 5, "STATUS", "In Progress", "Done")])
    got = flow.reopen_rate_per_customer(*tables, "2024-03-07 12:00:00", days_back=3).collect()
    assert rows_of(got) == [("ZETA ", 2, 1, 0.5)]


def test_sprint_outcomes(spark):
    done = ("STATUS", "In Progress", "Done")
    changes = [
        # Completed in S1, then moved on: not carried over.
        _change("A-B-1", 1, "SPRINT", "", "S1"), _change("A-B-1", 2, *done), _change("A-B-1", 3, "SPRINT", "S1", "S2"),
        # Carried over from S1 to S2, completed there; written twice.
        _change("A-B-2", 1, "sprint", "", "s1 "), _change("A-B-2", 3, "SPRINT", "S1", "S2"),
        _change("A-B-2", 3, "SPRINT", "S1", "S2"), _change("A-B-2", 3, *done),
        # Taken out of its sprint before completion.
        _change("A-B-3", 1, "SPRINT", "None", "S1"), _change("A-B-3", 2, "SPRINT", "S1", "None"),
        _change("A-B-3", 3, *done),
        # Two sprints at one moment: the completion counts for both.
        _change("C-1", 1, "SPRINT", "", "S1"), _change("C-1", 1, "SPRINT", "", "S2", 2), _change("C-1", 2, *done)]
    got = flow.sprint_outcomes(spark.createDataFrame(changes, CHANGES)).collect()
    assert rows_of(got) == rows_of([
        (1, "A-B", "S1", 3, 1, 1), (1, "A-B", "S2", 2, 1, 0), (1, "C", "S1", 1, 1, 0), (1, "C", "S2", 1, 1, 0)])


def _random_log(pick):
    """Issues of few keys on three servers, with repeated and contradictory changes."""
    def when():
        return datetime.datetime(2024, 3, 1) + datetime.timedelta(hours=pick.randrange(24 * 60))

    states = ["To Do", "In Progress", "done ", "In Review"]
    issues = [(pick.choice([1, 2, 3]), f"AP-{pick.randrange(25)}", pick.choice(states), when()) for _ in range(40)]
    changes = []
    for n in range(150):
        field = pick.choice(["STATUS", "Status ", "PHASE", "SUMMARY"])
        changes.append((pick.choice([1, 2]), "AP", n % 100, "ana", f"AP-{pick.randrange(25)}", when(), field,
                        "", pick.choice(states), "", pick.choice(states)))
    return issues, changes + changes[:20]


def _by_issue(issues, changes):
    """Each issue with a registered server: creation, status, its STATUS changes and the times of all its changes."""
    def status(text):
        return text.rstrip(" ").upper()

    for key in sorted({i[:2] for i in issues if i[0] < 3}):
        rows = [i for i in issues if i[:2] == key]
        own = [c for c in changes if (c[0], c[4]) == key]
        moves = {(c[2], c[5], status(c[8]), status(c[10])) for c in own if status(c[6]) == "STATUS"}
        yield key, min(r[3] for r in rows), min(status(r[2]) for r in rows), moves, [c[5] for c in own]


def test_time_in_status(spark):
    issues, changes = _random_log(random.Random(3))
    now, want = datetime.datetime(2024, 4, 15, 12), {}
    for key, created, status, moves, _ in _by_issue(issues, changes):
        if created <= now:
            times = {status: now - created}
            for _, at_time, old, new in moves:
                passed = min(max(at_time, created), now) - created
                times[old] = times.get(old, now - now) + passed
                times[new] = times.get(new, now - now) - passed
            for name, time in times.items():
                want.setdefault(name, []).append(time.total_seconds() / 86400)
    got = flow.time_in_status(*_tables(spark, issues, changes), now).collect()
    assert {(r.customer, r.status, r.issues, round(r.total_days, 6), round(r.avg_days, 6)) for r in got} == {
        ("ZETA ", name, len(t), round(sum(t), 6), round(sum(t) / len(t), 6)) for name, t in want.items()}


def test_hygiene_history(spark):
    issues, changes = _random_log(random.Random(4))
    now, want = datetime.datetime(2024, 4, 20, 12), {}
    for weeks in range(12):
        time, counts = now - datetime.timedelta(weeks=weeks), [0, 0, 0, 0]

        def age(moment):
            return (time.date() - moment.date()).days

        for (_, key), created, status, moves, touched in _by_issue(issues, changes):
            if created <= time:
                def stands(name):
                    return (status == name) + sum((m[2] == name) - (m[3] == name) for m in moves if m[1] > time) > 0

                wip = stands("IN PROGRESS")
                counts[0] += wip
                counts[1] += wip and age(created) >= 5
                counts[2] += (wip or stands("TO DO")) and all(age(t) >= 14 for t in [created, *touched] if t <= time)
                counts[3] += any(c[4] == key and c[5] <= time and age(c[5]) <= 14 and c[8] == "done " and c[10] == "In Progress"
                                 for c in changes)
                want[time] = counts
    got = flow.hygiene_history(*_tables(spark, issues, changes), now).collect()
    assert rows_of(got) == rows_of(("ZETA ", time, *counts) for time, counts in want.items())
