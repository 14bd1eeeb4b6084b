"""The rejection trend and the reservation history on rows made up for the test."""

import datetime as dt

from starfeed.operators import history, reports


def day(n: int) -> dt.date:
    return dt.date(2026, 3, 1) + dt.timedelta(days=n)


def test_rejection_trend_counts_calendar_days(spark):
    sent = {0: (4, 2), 6: (2, 0), 7: (2, 1), 20: (1, 1)}  # day: elements, rejected
    rows = [(day(n), "opentable", i >= bad) for n, (all_, bad) in sent.items() for i in range(all_)]
    rows.append((day(0), "resy", True))
    trend = reports.rejection_trend(spark.createDataFrame(
        rows, "feed_date date, source_platform string, valid boolean"))
    assert sorted(map(tuple, trend.collect())) == sorted([
        (day(0), "opentable", 4, 2, 4, 2, 0.5, None),
        (day(6), "opentable", 2, 0, 6, 2, 2 / 6, None),
        (day(7), "opentable", 2, 1, 4, 1, 0.25, 0.5),
        (day(20), "opentable", 1, 1, 1, 1, 1.0, 0.5),
        (day(0), "resy", 1, 0, 1, 0, 0.0, None)])


def test_history_keeps_each_state_once(spark):
    at = dt.datetime(2026, 3, 1, 19)
    rows = [("a", day(0), None, "booked", at, 2, None),
            ("a", day(0), at, "booked", at, 3, None),      # updated later: counts
            ("a", day(1), at, "booked", at, 3, None),      # unchanged
            ("a", day(3), at, "cancelled", at, 3, None),
            ("a", day(3), at, "booked", at, 9, None),      # same update time, lesser status
            ("a", day(5), at, "booked", at, 3, None),      # back to an earlier state
            ("b", day(2), None, "booked", at, 1, "quiet")]
    sent = spark.createDataFrame(
        rows + rows, "reservation_id string, sent_on date, updated_at timestamp_ntz, status string, "
                     "reservation_date timestamp_ntz, party_size int, special_request string")
    assert sorted(map(tuple, history.state_periods(sent).collect()), key=repr) == sorted([
        ("a", day(0), day(3), "booked", at, 3, None),
        ("a", day(3), day(5), "cancelled", at, 3, None),
        ("a", day(5), None, "booked", at, 3, None),
        ("b", day(2), None, "booked", at, 1, "quiet")], key=repr)
