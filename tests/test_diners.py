"""Persons and lost orders on small made-up rows with hand-computed results."""

import datetime as dt

from hearth.operators.diners import diner_report, persons
from hearth.plans import orders

from feeds import folder, order, record, status


def test_registrations_with_one_mail_are_one_person(spark):
    # Made-up addresses.
    diners = spark.createDataFrame(
        [(3, "Ann@example.org "), (2, "\tann@EXAMPLE.org"), (4, "änn@example.org"), (5, None), (6, None), (7, " "), (8, "")],
        "id long, email string")
    assert {r.id: r.personId for r in persons(diners).collect()} == {3: 2, 2: 2, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8}
    early, late = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 2, 11)
    placed = spark.createDataFrame([(2, 1.5, late), (3, None, early), (3, 2.0, early), (None, 4.0, late), (99, 8.0, early), (5, None, early)],
                                   "userId long, price double, ts timestamp")
    assert {tuple(r) for r in diner_report(placed, diners).collect()} == {
        (2, 2, 3, 3.5, late), (4, 1, 0, 0.0, None), (5, 1, 1, 0.0, early), (6, 1, 0, 0.0, None), (7, 1, 0, 0.0, None),
        (8, 1, 0, 0.0, None), (None, 0, 2, 12.0, late)}


def test_lost_orders_name_what_is_known(spark):
    def at(time):
        return f"2026-03-02T{time}+00:00"

    def told(rows):
        return [record(row["id"], row, i, "2026-03-02T12:00:00Z") for i, row in enumerate(rows)]
    # "b" arrived twice, both times with an unreadable time; "c" never arrived.
    src = folder(order_feed=told([order("a", at("10:00:00")), order("b", "junk"), order("b", "junk")]),
                 status_feed=told([status("a", at("10:01:00"), "BEING_PREPARED"), status("b", at("10:09:00"), "BEING_COOKED"),
                                   status("b", at("10:05:00"), "BEING_PREPARED")]),
                 dispatch_feed=told([{"id": "b", "updatedAt": at("10:20:00"), "courierId": 1, "branchId": 4},
                                     {"id": "b", "updatedAt": at("10:10:00"), "courierId": 1, "branchId": 3}]),
                 ping_feed=told([{"id": "c", "updatedAt": at("10:30:00"), "deliveryLat": "1", "deliveryLon": "1", "status": "IN_TRANSIT"}]))
    day = dt.datetime(2026, 3, 2)
    assert {tuple(r) for r in orders.lost_orders(spark, src).collect()} == {
        ("b", 2, day.replace(hour=10, minute=5), day.replace(hour=10, minute=20), "BEING_COOKED", 4),
        ("c", 0, day.replace(hour=10, minute=30), day.replace(hour=10, minute=30), None, None)}
