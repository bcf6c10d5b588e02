"""Returns and the sales they undo: the as-of join against brute force, and the reports against reference SQL."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from oracle import assert_same, duckdb_frame
from tillroll import queries as q
from tillroll.operators.asof import latest_until
from tillroll.plans import returns as ret
from tillroll.sources.tables import read_raw_lines


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(q.match_returns, ret.MATCH_RETURNS_SQL)], ids=["match_returns"])
def test_matches_reference_sql(spark, data_root, table_set, query, sql):
    base = f"{data_root}/{table_set}"
    assert_same(query(spark, base).toPandas(), duckdb_frame(base, sql))


def test_latest_until_equals_brute_force(spark):
    rng = random.Random(4)

    def moment():
        return rng.choice([None, *[dt.datetime(2024, 1, 1 + rng.randrange(4), rng.randrange(3)) for _ in range(12)]])

    def key():
        return rng.choice(["a", "a", "a", "b", None])

    asked = [(key(), rng.choice([1, 2]), moment(), n) for n in range(200)]
    events = [(key(), rng.choice([1, 2]), moment(), rng.choice(["x", "y", "Z"])) for _ in range(60)]

    def latest(k, l, at):
        found = [(t, tie) for a, b, t, tie in events if None not in (k, at, a, t) and (a, b) == (k, l) and t <= at]
        return max(found, default=None)

    got = latest_until(spark.createDataFrame(asked, "k string, l int, t timestamp_ntz, n int"),
                       spark.createDataFrame(events, "k string, l int, t timestamp_ntz, tie string"), ["k", "l"], "t", ["tie"], "event")
    assert got.columns == ["k", "l", "t", "n", "event"]
    assert sorted((r.n, r.event and tuple(r.event)) for r in got.collect()) == [(n, latest(k, l, t)) for k, l, t, n in asked]


def _stacked(moves):
    """Units cancelled by sale and left unmatched by return, one unit at a time.  Moves: (key, at, is_return, invoice, price, units)."""
    cancelled, unmatched, stacks = Counter(), Counter(), defaultdict(list)
    for key, at, is_return, invoice, price, units in sorted(moves):
        for _ in range(units):
            if not is_return:
                stacks[key].append((key, at, invoice, price))
            elif stacks[key]:
                cancelled[stacks[key].pop()] += 1
            else:
                unmatched[key, at] += 1
    return cancelled, unmatched


def test_each_unit_is_returned_once_latest_first(spark):
    rng = random.Random(9)
    moves = []
    for _ in range(400):
        at = dt.datetime(2024, 1, 1 + rng.randrange(5), rng.randrange(4))
        sale = rng.random() < 0.55
        moves.append(((rng.randrange(3), rng.choice("ab")), at, not sale, rng.choice("xyZ") if sale else "", rng.randrange(1, 4) if sale else 0,
                      rng.randrange(1, 6)))
    columns = "customer_id long, stock_code string, at timestamp_ntz, units int"
    sales = spark.createDataFrame([(*k, at, n, i, p) for k, at, back, i, p, n in moves if not back], columns + ", invoice_no string, unit_price int")
    returned = spark.createDataFrame([(*k, at, n) for k, at, back, _, _, n in moves if back], columns)
    cancelled, unmatched = _stacked(moves)
    got = ret.cancelled_units(sales, returned).collect()
    assert {((r.customer_id, r.stock_code), r.at, r.invoice_no, r.unit_price): r.cancelled for r in got if r.cancelled} == cancelled
    assert {((r.customer_id, r.stock_code), r.at): r.unmatched for r in got if r.unmatched} == unmatched


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_revenue_after_returns_equals_a_stack_of_units(spark, data_root, table_set):
    base = f"{data_root}/{table_set}"
    sales = duckdb_frame(base, ret.RETURNS_AND_SALES_SQL + "SELECT * FROM sales")
    returned = duckdb_frame(base, ret.RETURNS_AND_SALES_SQL + "SELECT * FROM returned")
    sold = {(r.customer_id, r.stock_code) for r in returned.itertuples() if r.stock_code is not None}
    moves = [((r.customer_id, r.stock_code), r.invoice_date, False, r.invoice_no, r.unit_price, r.quantity)
             for r in sales.itertuples() if (r.customer_id, r.stock_code) in sold]
    moves += [((r.customer_id, str(r.stock_code)), r.returned_at, True, "", 0, r.units) for r in returned.itertuples()]
    cancelled, unmatched = _stacked(moves)
    months = defaultdict(lambda: [0, 0, 0])
    for r in sales.itertuples():
        months[f"{r.invoice_date:%Y-%m}"][0] += round(r.quantity * r.unit_price * 100)
    for (_, at, _, price), units in cancelled.items():
        months[f"{at:%Y-%m}"][1] += round(units * price * 100)
    for r in returned.itertuples():
        months[f"{r.returned_at:%Y-%m}"][2] += 0
    for (_, at), units in unmatched.items():
        months[f"{at:%Y-%m}"][2] += units
    got = q.revenue_after_returns(spark, base).collect()
    assert {r.month: [int(r.revenue * 100), int(r.returned * 100), r.unmatched_units] for r in got} == months
    assert all(r.net == r.revenue - r.returned and r.returned <= r.revenue for r in got)


def test_sales_and_returns_leave_descriptions_behind(spark, sf001):
    lines = ret.sold_or_cancelled_lines(read_raw_lines(spark, sf001))
    assert not {"description", "country", "stockcode", "price"} & set(lines.columns)
    assert lines.where("clean_description <> 'Unknown' or clean_country is not null").isEmpty()
    assert lines.where("reason <> 'cancelled'").isEmpty()
