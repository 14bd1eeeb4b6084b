"""Monitoring reports against exact pandas computations on the same batch."""

import math

import pandas as pd
import pytest

from starfeed.jobs import common, star


@pytest.fixture(scope="module")
def batch_pdf(spark, sf001):
    return common.batch(spark, sf001).toPandas()


def test_guest_estimates_within_ten_percent(spark, sf001, batch_pdf):
    exact = (batch_pdf.groupby("restaurant_id")
             .apply(lambda g: len(g[["customer_name", "customer_phone",
                                     "customer_email"]].drop_duplicates()))
             .to_dict())
    bookings = batch_pdf.groupby("restaurant_id").size().to_dict()
    got = star.approx_distinct_guests(spark, sf001).toPandas()
    assert set(got["restaurant_id"]) == set(exact)
    for rid, b, est in zip(got["restaurant_id"], got["bookings"], got["guests_estimate"]):
        assert b == bookings[rid]
        assert abs(est - exact[rid]) <= 0.1 * exact[rid]


def _exact_quantile(values, q):
    ordered = sorted(values)
    n = len(ordered)
    for i, v in enumerate(ordered, start=1):
        if i / n >= q:
            return v
    return ordered[-1]


def test_amount_quantiles_within_one_percent_of_rank(spark, sf001, batch_pdf):
    got = star.amount_quantiles(spark, sf001).toPandas()
    for platform, bookings, p50, p90 in got.itertuples(index=False):
        values = [float(v) for v in batch_pdf.loc[batch_pdf["platform"] == platform,
                                                  "total_amount"]]
        assert bookings == len(values)
        for q, est in ((0.5, p50), (0.9, p90)):
            exact = _exact_quantile(values, q)
            rank_est = sum(v <= est for v in values)
            rank_exact = sum(v <= exact for v in values)
            assert abs(rank_est - rank_exact) <= math.ceil(0.01 * len(values)) + 1


def test_resent_reservations(spark, sf001, batch_pdf):
    stored = pd.read_parquet(f"{sf001}/loaded_reservations.parquet")
    both = set(stored["reservation_id"]) & set(batch_pdf["reservation_id"])
    got = star.resent_reservation_changes(spark, sf001).toPandas()
    assert set(got["reservation_id"]) == both
    for row in got.itertuples(index=False):
        s = stored[stored["reservation_id"] == row.reservation_id]
        b = batch_pdf[batch_pdf["reservation_id"] == row.reservation_id]
        assert row.stored_rows == len(s) and row.sent_rows == len(b)
        sent = sorted(set(b["status"]))
        kept = sorted(set(s["status"].str.strip(" \t\r\n")))
        assert list(row.sent_statuses) == sent and list(row.stored_statuses) == kept
        assert row.status_changed == bool(set(sent) - set(kept))


def test_payment_match_ambiguity_counts(spark, sf001):
    got = star.payment_match_ambiguity(spark, sf001).toPandas()
    keymap = star.payment_key_map(spark, sf001).toPandas()
    batch = common.batch(spark, sf001).select("object_key", "element_pos",
                                              "feed_date").toPandas()
    ids = keymap.groupby(["object_key", "element_pos"])["payment_id"].nunique()
    batch["ids"] = [ids.get((k, p), 0) for k, p in zip(batch["object_key"],
                                                        batch["element_pos"])]
    want = batch.groupby("feed_date").agg(records=("ids", "size"),
                                          no_match=("ids", lambda s: int((s == 0).sum())),
                                          several=("ids", lambda s: int((s >= 2).sum())))
    got = got.set_index("feed_date").sort_index()
    assert got["records"].tolist() == want["records"].tolist()
    assert got["no_match"].tolist() == want["no_match"].tolist()
    assert got["several"].tolist() == want["several"].tolist()
