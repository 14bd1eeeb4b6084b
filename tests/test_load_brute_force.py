"""The one-batch load against a brute-force pandas version of the same rules."""

import pandas as pd
import pytest

from starfeed.jobs import common
from starfeed.plans import star_load
from starfeed.operators import keymaps as K


def _pdf(df):
    return df.toPandas()


def _max(series):
    return int(series.max()) if len(series) and pd.notna(series.max()) else 0


def _number(rows: pd.DataFrame, order: list[str], start: int, id_col: str) -> pd.DataFrame:
    rows = rows.sort_values(order, kind="mergesort").reset_index(drop=True)
    rows[id_col] = range(start + 1, start + 1 + len(rows))
    return rows


def brute_force(batch: pd.DataFrame, star: dict[str, pd.DataFrame]):
    pay_cols = ["payment_method", "card_last_four", "amount_paid", "tip_amount", "service_fee",
                "total_amount"]
    payments = batch[pay_cols].drop_duplicates()
    stored = set(map(tuple, star["payments"][["payment_method", "card_last_four",
                                              "total_amount"]].dropna().itertuples(index=False)))
    payments = payments[[t not in stored for t in map(tuple, payments[
        ["payment_method", "card_last_four", "total_amount"]].itertuples(index=False))]]
    new_pay = _number(payments, pay_cols, _max(star["payments"]["payment_id"]), "payment_id")

    cust_cols = ["customer_name", "customer_phone", "customer_email"]
    customers = batch[cust_cols].drop_duplicates()
    stored = set(map(tuple, star["customers"][cust_cols].itertuples(index=False)))
    customers = customers[[t not in stored for t in map(tuple, customers.itertuples(index=False))]]
    new_cust = _number(customers, cust_cols, _max(star["customers"]["customer_id"]), "customer_id")

    names = batch[["platform"]].drop_duplicates().rename(columns={"platform": "platform_name"})
    names = names[~names["platform_name"].isin(set(star["platforms"]["platform_name"]))]
    new_plat = _number(names, ["platform_name"], _max(star["platforms"]["platform_id"]),
                       "platform_id")

    per_id = batch.groupby("restaurant_id")["restaurant_name"].min().reset_index()
    new_rest = per_id[~per_id["restaurant_id"].isin(set(star["restaurants"]["restaurant_id"]))]

    known = set(star["reservations"]["reservation_id"])
    new_facts = batch[~batch["reservation_id"].isin(known)]
    return {"payments": new_pay, "customers": new_cust, "platforms": new_plat,
            "restaurants": new_rest, "reservations": new_facts}


def _key_sets(df, cols):
    return sorted(tuple(None if pd.isna(v) else str(v) for v in r)
                  for r in df[cols].itertuples(index=False))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_load_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    batch = common.batch(spark, root).cache()
    star = common.loaded(spark, root)
    outcome = star_load.load(batch, star)
    pb = _pdf(batch)
    ps = {name: _pdf(df) for name, df in star.items()}
    want = brute_force(pb, ps)

    got_pay = _pdf(outcome.added["payments"])
    assert _key_sets(got_pay, list(want["payments"].columns)) == _key_sets(
        want["payments"], list(want["payments"].columns))
    got_cust = _pdf(outcome.added["customers"])
    assert _key_sets(got_cust, list(want["customers"].columns)) == _key_sets(
        want["customers"], list(want["customers"].columns))
    got_plat = _pdf(outcome.added["platforms"])
    assert _key_sets(got_plat, ["platform_id", "platform_name"]) == _key_sets(
        want["platforms"], ["platform_id", "platform_name"])
    got_rest = _pdf(outcome.added["restaurants"])
    assert _key_sets(got_rest, ["restaurant_id", "restaurant_name"]) == _key_sets(
        want["restaurants"], ["restaurant_id", "restaurant_name"])
    assert outcome.added["reservations"].count() == len(want["reservations"])

    # Lowest key per reservation id, brute force, against the enlarged dimensions.
    dims = {
        "payments": pd.concat([ps["payments"], want["payments"]]),
        "customers": pd.concat([ps["customers"], want["customers"]]),
        "platforms": pd.concat([ps["platforms"], want["platforms"]]),
        "restaurants": pd.concat([ps["restaurants"], want["restaurants"]]),
    }
    lows = {}
    maps = {
        "payment": (dims["payments"], ["card_last_four", "amount_paid", "total_amount"],
                    "payment_id", {}),
        "customer_id": (dims["customers"], ["customer_name", "customer_phone", "customer_email"],
                        "customer_id", {}),
        "platform": (dims["platforms"], ["platform_name"], "platform_id",
                     {"platform": "platform_name"}),
        "restaurant_id": (dims["restaurants"], ["restaurant_id", "restaurant_name"],
                          "restaurant_id", {}),
    }
    for column, (dim, keys, id_col, rename) in maps.items():
        left = pb.rename(columns=rename)[["reservation_id", *keys]]
        right = dim[keys].copy()
        right["_id"] = dim[id_col].values
        merged = left.merge(right.dropna(subset=keys), on=keys)
        lows[column] = merged.groupby("reservation_id")["_id"].min().to_dict()
    got_low = _pdf(K.lowest_keys(batch, star_load.enlarge(star, outcome.added)))
    for column, expected in lows.items():
        got = {r: int(v) for r, v in zip(got_low["reservation_id"], got_low[f"new_{column}"])
               if pd.notna(v)}
        assert got == {k: int(v) for k, v in expected.items()}, column
