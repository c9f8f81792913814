"""Carts agree with their reference SQL and with a replay of each user's events."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest

from silverline.plans import carts
from tests.sqlcheck import assert_same

START = dt.datetime(2024, 1, 1)
WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_same(carts.cart_outcomes(spark, source), source, carts.CART_OUTCOMES_SQL)


def replay(events):
    """The carts of made-up events, event by event."""
    end, found, users = max(ts for _, _, ts in events), [], collections.defaultdict(list)
    for user, event, ts in events:
        if event in carts.CART_EVENTS:
            users[user].append((ts, carts.CART_EVENTS.index(event)))
    for user, own in users.items():
        cart = None
        for ts, kind in sorted(own):
            if cart and ts - cart[2] > WEEK:
                found.append((*cart, "abandoned"))
                cart = None
            if cart is None and kind == 0:
                cart = [user, ts, ts, 0, 0]
            if cart:
                cart[2] = ts
                cart[3] += kind == 0
                cart[4] += kind == 1
                if kind == 2:
                    found.append((*cart, "bought"))
                    cart = None
        if cart:
            found.append((*cart, "abandoned" if end - cart[2] > WEEK else "open"))
    return sorted(found)


def test_equals_a_replay_of_every_event(spark):
    draw = random.Random(3)  # made-up events, with many at the same time or exactly a week apart
    pauses = [0, 0, 1, 1800, 3600, 86400, 7 * 86400, 7 * 86400 + 1, 12 * 86400]
    events = []
    for user in range(150):
        ts = START + dt.timedelta(days=draw.randrange(60))
        for _ in range(draw.randrange(40)):
            ts += dt.timedelta(seconds=draw.choice(pauses[: draw.choice([3, 9])]))
            events.append((user, draw.choice([*carts.CART_EVENTS, "view"]), ts))
    draw.shuffle(events)
    found = carts.follow_carts(spark.createDataFrame(events, "user_id long, event string, ts timestamp_ntz"))
    rows = sorted(tuple(row) for row in found.collect())
    assert rows == replay(events)
    assert {row[-1] for row in rows} == {"bought", "abandoned", "open"}


def test_no_events_give_no_carts(spark):
    assert carts.follow_carts(spark.createDataFrame([], "user_id long, event string, ts timestamp_ntz")).isEmpty()
