"""Trading jobs against unit-by-unit and order-by-order restatements."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pandas as pd
import pytest

from orderlens.operators import trading
from orderlens.sources import tables
from tests import brute
from tests.conftest import data_root

LIVE = "order_id long, region_id int, system_id int, type_id int, bid int, price decimal(18,2), volume int"


def _brute_hauls(orders):
    sides = defaultdict(lambda: defaultdict(list))
    for _, region, system, item, bid, price, volume in orders:
        if None not in (region, system, item, price, volume) and bid in (0, 1):
            sides[region, item][system, bid] += [price] * volume
    hauls = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for (region, _), side in sides.items():
        for (a, sell), asks in side.items():
            for (b, buy), offers in side.items():
                if a != b and sell == 0 and buy == 1:
                    deals = [(x, y) for x, y in zip(sorted(asks), sorted(offers, reverse=True)) if y > x]
                    if deals:
                        haul = hauls[region, a, b]
                        haul[0] += 1
                        haul[1] += len(deals)
                        haul[2] += sum(x for x, _ in deals)
                        haul[3] += sum(y - x for x, y in deals)
    return {(*k, *v) for k, v in hauls.items()}


def test_haul_route_profit(spark):
    pick = random.Random(2)  # made-up orders, some with missing values
    maybe = lambda v: None if pick.random() < 0.03 else v
    orders = [(i, maybe(pick.randint(1, 2)), maybe(pick.randint(1, 6)), maybe(pick.randint(1, 4)), maybe(pick.choice([0, 0, 1, 1, 2])),
               maybe(Decimal(pick.randint(90, 130)) / 10), maybe(pick.choice([0, 1, 3, 10]))) for i in range(600)]
    found = trading.haul_route_profit(spark.createDataFrame(orders, LIVE))
    assert {tuple(r) for r in found.collect()} == _brute_hauls(orders)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def book(request):
    path = data_root() / request.param
    pdf = pd.read_parquet(path / "order_lines.parquet")
    return str(path), brute.classify(pdf)


def test_stock_cover_days(spark, book):
    folder, classified = book
    seen = brute.sightings(classified).sort_values(["taken_at", "dump_file", "line_no"])
    start = seen["taken_at"].max() - dt.timedelta(days=7)
    stock, sold, known = defaultdict(int), defaultdict(int), set()
    for _, order in seen.groupby("order_id", sort=False):
        rows = list(order.itertuples())
        for before, row in zip(rows, rows[1:]):
            if row.bid == 0 and row.taken_at > start:
                sold[row.type_id, row.region_id] += max(0, before.volume - row.volume)
        if rows[-1].bid == 0:
            known.add((rows[-1].type_id, rows[-1].region_id))
            stock[rows[-1].type_id, rows[-1].region_id] += rows[-1].volume
    known |= {k for k, v in sold.items() if v > 0}
    want = {(*k, stock[k], sold[k], stock[k] * 7 / sold[k] if sold[k] else None) for k in known}
    assert {tuple(r) for r in trading.stock_cover_days(tables.order_lines(spark, folder)).collect()} == want


def test_instant_sale_prices(spark, book):
    folder, classified = book
    newest = brute.sightings(classified).sort_values(["taken_at", "dump_file", "line_no"]).drop_duplicates("order_id", keep="last")
    gates = defaultdict(set)
    for a, b in pd.read_parquet(f"{folder}/gate_catalogue.parquet")[["from_system", "to_system"]].dropna().astype(int).itertuples(index=False):
        gates[a].add(b)
        gates[b].add(a)
    far = {}

    def jumps(start):
        if start not in far:
            far[start], queue = {start: 0}, deque([start])
            while queue:
                here = queue.popleft()
                for other in gates[here]:
                    if other not in far[start]:
                        far[start][other] = far[start][here] + 1
                        queue.append(other)
        return far[start]

    buyers = defaultdict(list)
    rows = []
    for row in newest[newest["volume"] > 0].itertuples():
        fields = brute.split_csv(row.line)
        rows.append((row, fields[12].strip().lower() if len(fields) > 12 else ""))
    for row, reach in rows:
        if row.bid == 1:
            buyers[row.type_id, row.region_id].append((row, reach))
    want = set()
    for sell, _ in rows:
        if sell.bid == 0:
            offers = [(-buy.price, buy.order_id) for buy, reach in buyers[sell.type_id, sell.region_id]
                      if reach == "region" or (reach == "station" and buy.station_id == sell.station_id)
                      or (reach == "solarsystem" and buy.system_id == sell.system_id)
                      or (reach.isdecimal() and jumps(buy.system_id).get(sell.system_id, 10**9) <= int(reach))]
            if offers:
                price, buyer = min(offers)
                want.add((sell.order_id, sell.type_id, sell.system_id, sell.station_id, sell.price, buyer, -price))
    found = trading.instant_sale_prices(tables.order_lines(spark, folder), tables.read_table(spark, folder, "gate_catalogue"))
    assert {tuple(r) for r in found.collect()} == want and want
