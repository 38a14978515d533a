"""Month-end costs and restated closings against a day-by-day ledger walk in plain Python."""

import datetime as dt
from collections import defaultdict
from math import isclose

import pytest

from comarca.plans import closing
from comarca.sources.tables import read_table

EXITS = {601, 603}


def walk(moves, entries):
    """{key: [(day, cost, units)]} of the ledger rows, applied day by day."""
    days, out = defaultdict(lambda: defaultdict(list)), {}
    for m in moves:
        days[m.warehouse_id, m.product_code][m.posted_at.date()].append(m)
    for key, by_day in days.items():
        cost = units = 0.0
        seen, states = [], []
        for day in sorted(by_day):
            rows = by_day[day]
            seen += [(m.posted_at, m.unit_price or 0.0) for m in rows if m.move_class in entries]
            quantity = lambda m: m.quantity or 0.0
            bought = sum(quantity(m) for m in rows if m.move_class == 200)
            paid = sum(quantity(m) * (m.unit_price or 0.0) for m in rows if m.move_class == 200)
            moved = sum(quantity(m) for m in rows if m.move_class != 200)
            start = cost or (min(seen)[1] if seen else 0.0)
            price = paid / bought if bought else 0.0
            after = units + bought + moved
            cost = (start * units + price * bought + start * moved) / after if after > 0 else 0.0
            units = after
            states.append((day, cost, units))
        out[key] = states
    return out


def tables(spark, base):
    moves, classes = read_table(spark, base, "stock_moves").collect(), read_table(spark, base, "move_classes").collect()
    return moves, {c.move_class for c in classes if c.kind == "E"} - EXITS


def close(a, b):
    return isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def month_ends(first, last):
    month = first.replace(day=1)
    while month <= last:
        month = (month + dt.timedelta(days=32)).replace(day=1)
        yield month - dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_month_ends(spark, folder, request):
    base = request.getfixturevalue(folder)
    moves, entries = tables(spark, base)
    end = max(m.posted_at for m in moves).date()
    want = {}
    for key, states in walk(moves, entries).items():
        for month_end in month_ends(states[0][0], end):
            want[month_end, *key] = [s for s in states if s[0] <= month_end][-1]
    got = closing.average_cost_by_month_end(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        day, cost, units = want[r.month_end, r.warehouse_id, r.product_code]
        assert r.snapshot_day == day and close(r.average_cost, cost) and close(r.units, units) and close(r.value, units * cost)


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_restated_closing(spark, folder, request):
    base = request.getfixturevalue(folder)
    moves, entries = tables(spark, base)
    day = max(moves, key=lambda m: m.loaded_at - m.posted_at).posted_at.date()
    ran = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
    known = [m for m in moves if m.posted_at.date() <= day]
    late = defaultdict(list)
    for m in known:
        if m.loaded_at > ran:
            late[m.warehouse_id, m.product_code].append(m)
    before, after = walk([m for m in known if m.loaded_at <= ran], entries), walk(known, entries)
    got = closing.closing_cost_restatement(spark, base, day, ran).collect()
    assert {(r.warehouse_id, r.product_code) for r in got} == set(late) and len(got) == len(late) > 0
    for r in got:
        key = r.warehouse_id, r.product_code
        assert r.late_rows == len(late[key]) and r.first_late_day == min(m.posted_at for m in late[key]).date()
        for (_, cost, units), have in ((before.get(key, [(0, 0.0, 0.0)])[-1], r[4:6]), (after[key][-1], r[6:8])):
            assert close(have[0], units) and close(have[1], cost)
    assert closing.closing_cost_restatement(spark, base, day, dt.datetime(2100, 1, 1)).count() == 0
