"""Guests merged from customer rows, against a plain search along all links."""

import random
from collections import defaultdict

from starfeed.jobs import loads
from starfeed.operators import guests


def plain_guests(rows):
    by_key = defaultdict(set)
    for i, name, phone, email in rows:
        if email:
            by_key["email", "".join(c.lower() if c.isascii() else c for c in email)].add(i)
        if name and phone:
            by_key[name, phone].add(i)
    near = defaultdict(set)
    for ids in by_key.values():
        for i in ids:
            near[i].add(min(ids))
            near[min(ids)].add(i)
    result = {}
    for i in sorted(r[0] for r in rows):
        waiting = [i]
        while waiting:
            at = waiting.pop()
            if at not in result:
                result[at] = i
                waiting += near[at]
    return result


def test_rows_joined_by_links_are_one_guest(spark):
    rng = random.Random(5)
    rows = [(i, f"n{rng.randrange(60)}", rng.choice(["", f"p{rng.randrange(9)}"]),
             rng.choice(["", "É@x.y", f"M{rng.randrange(150)}@x.y", f"m{rng.randrange(150)}@X.y"]))
            for i in range(1, 400)]
    rows += [(1000 + i, "walk-in", str(i), "one@desk.example") for i in range(3000)]
    chain = list(range(5000, 5200))
    rng.shuffle(chain)
    rows += [(i, f"c{at // 2}", "1", f"{(at + 1) // 2}@chain") for at, i in enumerate(chain)]
    df = spark.createDataFrame(rows, "customer_id long, customer_name string, customer_phone string, "
                                     "customer_email string").repartition(5)
    found = {r.customer_id: r.guest_id for r in guests.merge_guests(df).collect()}
    assert found == plain_guests(rows)
    assert len({found[i] for i in chain}) == 1
    assert guests.merge_guests(df.where("false")).count() == 0


def test_facts_point_to_guests(spark, sf0001):
    found = loads.merge_split_guests(spark, sf0001).collect()
    size = defaultdict(int)
    for row in found:
        size[row.guest_id] += 1
    assert all(row.guest_rows == size[row.guest_id] for row in found)
    assert any(row.guest_id != row.customer_id for row in found) and sum(r.facts for r in found) > 0
