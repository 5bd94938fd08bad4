"""Jobs that look for patterns over time and between records, against brute-force versions on small rows."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from martkit.jobs import analysis
from martkit.plans import history as H
from martkit.plans import ratings as RT
from martkit.plans import tickets as TK
from martkit.sources import schemas as SC
from tests.support import source_frame

T0 = dt.datetime(2023, 5, 1)


def day(n):
    return T0 + dt.timedelta(days=n)


def test_a_new_last_version_changes_no_feedback(spark):
    dice = random.Random(3)
    accounts = [dict(id=f"a{i % 9}", type=f"t{i}", name="n", _loader_synced=day(dice.randrange(40)), last_modified_date=day(0))
                for i in range(40)]
    feedback = spark.createDataFrame(
        [(i, None if i % 11 == 0 else f"a{dice.randrange(11)}", None if i % 13 == 0 else day(dice.randrange(50)).date()) for i in range(200)],
        "feedback_row_id long, customer_id string, feedback_date date")

    def details(rows):
        return sorted(map(tuple, H.feedback_account_versions(feedback, source_frame(spark, SC.ACCOUNTS, rows)).collect()), key=str)

    before = details(accounts)
    assert len(before) == 200
    assert details(accounts + [dict(id="a1", type="new", name="n", _loader_synced=day(60), last_modified_date=day(60))]) == before


def test_every_past_report_can_be_reproduced(spark):
    """For any account, valid time and known time, at most one row covers both: that of the right version."""
    dice = random.Random(4)
    rows = [dict(id=f"a{dice.randrange(6)}", type=f"t{i}", name="n", _loader_synced=day(dice.randrange(8)),
                 last_modified_date=day(dice.randrange(8))) for i in range(70)]
    found = H.accounts_two_time_history(source_frame(spark, SC.ACCOUNTS, rows + rows[:5])).collect()
    for account, valid, known in itertools.product({r["id"] for r in rows}, range(-1, 10), range(-1, 10)):
        covers = [r for r in found if r.account_id == account and r.valid_from <= day(valid) and (r.valid_to is None or day(valid) < r.valid_to)
                  and r.known_from <= day(known) and (r.known_to is None or day(known) < r.known_to)]
        right = [r for r in rows if r["id"] == account and r["last_modified_date"] <= day(valid) and r["_loader_synced"] <= day(known)]
        if not right:
            assert covers == []
            continue
        last = max((r["last_modified_date"], r["_loader_synced"]) for r in right)
        assert len(covers) == 1
        assert covers[0].account_type in {r["type"] for r in right if (r["last_modified_date"], r["_loader_synced"]) == last}


def test_without_open_tickets_survival_is_the_plain_share(spark):
    ages = [0, 0, -3, 2, 5, 5, 9]
    issues = spark.createDataFrame([("High", a, True) for a in ages] + [("Low", 4, False)],
                                   "priority_label string, days_to_resolve int, is_resolved boolean")
    found = {(r.priority_label, r.days): r.share_open for r in TK.resolution_survival(issues).collect()}
    assert set(found) == {("High", d) for d in (0, 2, 5, 9)}
    for (_, days), share in found.items():
        assert share == pytest.approx(sum(max(a, 0) > days for a in ages) / len(ages))


def dense_rank(links):
    people = sorted({p for a, b, _ in links for p in (a, b)})
    n, at = len(people), {p: i for i, p in enumerate(people)}
    move = np.zeros((n, n))
    for a, b, w in links:
        move[at[b], at[a]] += w
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_flow_rank_equals_the_exact_solution(spark):
    dice = random.Random(5)
    links = {(f"p{dice.randrange(12)}", f"p{dice.randrange(30)}"): dice.randrange(1, 9) for _ in range(60)}
    links = [(a, b, w) for (a, b), w in links.items() if a != b]
    found = {r.person: r.flow_rank for r in TK.flow_rank(spark.createDataFrame(links, "sender string, receiver string, links long")).collect()}
    exact = dense_rank(links)
    assert set(found) == set(exact) and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[p] - exact[p]) <= 1e-4 * exact[p] for p in exact)


def test_ticket_links_follow_sub_tasks_and_allow_circles(spark):
    issues = spark.createDataFrame(
        [(1, 2, "ann", "bob"), (2, 1, "ann", "cy"), (3, 1, None, "bob"), (4, 99, "bob", "bob"), (5, 1, "ann", None)],
        "issue_id long, parent_issue_id long, reporter string, assignee string")
    found = {(r.sender, r.receiver): r.links for r in TK.ticket_links(issues).collect()}
    assert found == {("ann", "bob"): 1, ("ann", "cy"): 1, ("cy", "bob"): 1, ("bob", "cy"): 1}
    assert TK.flow_rank(TK.ticket_links(issues.where("false"))).collect() == []


def exhaustive_cut(days):
    ratings = [r for d in days for r in d]
    penalty = 2 * np.var(ratings) * math.log(len(days))
    cuts = []
    for marks in itertools.product([False, True], repeat=len(days) - 1):
        starts = [0] + [i + 1 for i, m in enumerate(marks) if m]
        parts = [sum(days[a:b], []) for a, b in zip(starts, starts[1:] + [len(days)])]
        cuts.append((round(sum(np.var(p) * len(p) + penalty for p in parts), 8), len(parts), starts))
    return min(cuts)


def test_periods_equal_an_exhaustive_search():
    dice = random.Random(6)
    for trial in range(60):
        level = [dice.choice([1, 3, 5]) for _ in range(3)]
        days = [[min(5, max(1, level[i * 3 // 9] + dice.randrange(-1, 2))) for _ in range(dice.randrange(1, 6))]
                for i in range(dice.randrange(1, 10))]
        if trial % 10 == 0:
            days = [[4] * len(d) for d in days]
        sums = [np.array([f(d) for d in days]) for f in (len, sum, lambda d: sum(r * r for r in d))]
        cost, periods, starts = exhaustive_cut(days)
        found = RT.best_periods(*sums)
        shifted = [np.array([f(d) for d in days]) for f in (len, lambda d: sum(r + 1 for r in d), lambda d: sum((r + 1) ** 2 for r in d))]
        assert found == RT.best_periods(*shifted)
        parts = [sum(days[a:b], []) for a, b in zip(found, found[1:] + [len(days)])]
        ratings = [r for d in days for r in d]
        assert len(found) == periods
        assert sum(np.var(p) * len(p) for p in parts) + len(parts) * 2 * np.var(ratings) * math.log(len(days)) == pytest.approx(cost, abs=1e-6)


def follows(series, sequence):
    last = None
    for product in sequence:
        later = [d for d, p in series if p == product and (last is None or d > last)]
        if not later:
            return False
        last = min(later)
    return True


def test_sequences_equal_brute_force(spark):
    dice = random.Random(8)
    rows = [(f"c{dice.randrange(15)}", dice.choice(["A", "B", "C", "D"]), day(dice.randrange(6)).date()) for _ in range(70)]
    frame = spark.createDataFrame(rows + rows[:9] + [("lone", "Z", T0.date()), (None, "A", T0.date())],
                                  "customer_id string, product_id string, feedback_date date")
    series = {}
    for c, p, d in rows + [("lone", "Z", T0.date())]:
        series.setdefault(c, set()).add((d, p))
    expected = {}
    for steps in range(2, 7):
        for sequence in itertools.product("ABCD", repeat=steps):
            n = sum(follows(s, sequence) for s in series.values())
            if n >= 2 and n / len(series) >= 0.3:
                expected[" > ".join(sequence)] = (steps, n, n / len(series))
    found = {r.products: (r.steps, r.customers, r.share) for r in RT.product_rating_sequences(frame, 0.3).collect()}
    assert found == expected and found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_cover_all_dated_ratings(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    periods = analysis.rating_change_points(spark, source).agg({"ratings": "sum"}).first()[0]
    rows = analysis._feedback(spark, source).where("product_id is not null and rating is not null and feedback_date is not null")
    assert periods == rows.count()
