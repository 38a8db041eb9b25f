"""Reports as known at the time, waits for the next order, and names a typing slip apart, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from grocerlens.functions.text import fold_text
from grocerlens.operators.as_known import ORDERS_AS_KNOWN_SQL, orders_as_known
from grocerlens.operators.category_sequences import category_sequences
from grocerlens.operators.name_matches import customer_name_matches
from grocerlens.operators.order_waits import time_to_next_order
from grocerlens.sources.tables import CHANGE_EVENTS, LOADED_ORDERS, read_corrections, read_orders

from .conftest import as_rows, duck_over
from .helpers import orders


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_orders_as_known(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = orders_as_known(read_orders(spark, path), read_corrections(spark, path))
    assert as_rows(found.collect()) == as_rows(duck_over(path).execute(ORDERS_AS_KNOWN_SQL).fetchall())


def test_nothing_is_known_without_orders(spark):
    assert orders_as_known(spark.createDataFrame([], LOADED_ORDERS), spark.createDataFrame([], CHANGE_EVENTS)).count() == 0


def plain_waits(rows) -> dict[tuple, tuple]:
    days = defaultdict(set)
    for name, day in rows:
        if day and fold_text(name):
            days[fold_text(name)].add(day)
    latest = max(d for held in days.values() for d in held)
    waits = defaultdict(list)
    for held in days.values():
        ordered = [*sorted(held), None]
        for at, (day, following) in enumerate(zip(ordered, ordered[1:]), 1):
            waits[min(at, 11)].append(((following or latest) - day).days if following is None else (following - day).days)
            waits[min(at, 11), "ended"].append(following is not None)
    found = {}
    for number in range(1, 12):
        pairs, away = list(zip(waits[number], waits[number, "ended"])), 1.0
        for length in sorted({n for n, ended in pairs if ended}):
            waiting = sum(n >= length for n, _ in pairs)
            ended = sum(e and n == length for n, e in pairs)
            away *= 1 - ended / waiting
            found[number, length] = (waiting, ended, pytest.approx(1 - away))
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_time_to_next_order(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    found = time_to_next_order(df).collect()
    expected = plain_waits(df.select("customer_name", "order_date").collect())
    assert {(r.order_number, r.days): (r.waiting, r.ended, r.returned_share) for r in found} == expected
    assert len(found) == len(expected)


def test_customers_who_ordered_lately_are_still_waited_for(spark):
    # Made-up customers: Ann comes back after 10 days, Bob after 30, Cy ordered 20 days ago, Di on the last day.
    days = {"Ann": ["2019-01-01", "2019-01-11"], " ANN": ["2019-01-01"], "Bob": ["2019-01-01", "2019-01-31"], "Cy": ["2019-01-11"], "Di": ["2019-01-31"]}
    df = orders(spark, [{"customer_name": n, "order_date": d} for n, held in days.items() for d in held])
    found = [tuple(r) for r in time_to_next_order(df).orderBy("order_number", "days").collect()]
    assert found == [(1, 10, 3, 1, pytest.approx(1 / 3)), (1, 30, 1, 1, 1.0)]


def one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    wrong = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


def plain_matches(names) -> set[tuple]:
    counts = Counter(key for name in names if (key := fold_text(name)))
    return {(a, b, counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if abs(len(a) - len(b)) < 2 and one_slip(a, b)}


def test_names_one_slip_apart(spark):
    rng = random.Random(3)
    short = ["".join(rng.choice("ab é𝒳") for _ in range(rng.randrange(6))) for _ in range(300)]
    names = [*short, "Anna", "ANA ", "Anan", "nAna", "x", "yy", None, "", "\x00a", "a\x00", "a", "İo", "io"]
    found = [tuple(r) for r in customer_name_matches(orders(spark, [{"customer_name": n} for n in names])).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_matches(names)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_customer_name_matches(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    found = [tuple(r) for r in customer_name_matches(df).collect()]
    expected = plain_matches([r.customer_name for r in df.select("customer_name").collect()])
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_category_sequences(spark, request, folder):
    df = read_orders(spark, request.getfixturevalue(folder))
    held = defaultdict(lambda: defaultdict(set))
    for name, category, day in df.select("customer_name", "category", "order_date").collect():
        if day and fold_text(name) and fold_text(category):
            held[fold_text(name)][day].add(fold_text(category))
    steps, customers, first, following, total = Counter(), defaultdict(set), Counter(), Counter(), 0
    for name, days in held.items():
        ordered = [days[d] for d in sorted(days)]
        for earlier, later in zip(ordered, ordered[1:]):
            total += 1
            first.update(earlier)
            following.update(later)
            for pair in ((a, b) for a in earlier for b in later):
                steps[pair] += 1
                customers[pair].add(name)
    found = category_sequences(df).collect()
    assert {(r.first_category, r.next_category): (r.steps, r.customers) for r in found} == {p: (n, len(customers[p])) for p, n in steps.items()}
    for r in found:
        share = r.steps / first[r.first_category]
        assert (r.next_share, r.lift) == pytest.approx((share, share * total / following[r.next_category]))
