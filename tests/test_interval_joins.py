"""The month-binned interval joins against a brute-force pairing."""

import datetime as dt
import random

from tierline.operators.intervals import overlap_anti_join, overlap_left_join, overlap_pairs


def _ranges(seed, n, key_values):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        s = dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900), hours=rnd.choice([0, 0, 5]))
        e = s + dt.timedelta(days=rnd.choice([0, 1, 15, 31, 92, 400]))
        if rnd.random() < 0.1:
            s, e = e, s  # a reversed range
        out.append((i, rnd.choice(key_values), s, e))
    return out


def test_overlap_pairs_match_brute_force(spark):
    left = _ranges(1, 120, ["a", "b"])
    right = _ranges(2, 150, ["a", "b", "c"])
    ldf = spark.createDataFrame(left, "lid int, lk string, ls timestamp_ntz, le timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid int, rk string, rs timestamp_ntz, re timestamp_ntz")
    got = sorted((r.lid, r.rid) for r in overlap_pairs(ldf, rdf, [("lk", "rk")], ("ls", "le"), ("rs", "re")).collect())
    want = sorted(
        (a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    )
    assert got == want
    left_join = overlap_left_join(ldf, rdf, [("lk", "rk")], ("ls", "le"), ("rs", "re"), ["lid"]).collect()
    matched = {p[0] for p in want}
    assert sorted(r.lid for r in left_join if r.rid is None) == sorted(a[0] for a in left if a[0] not in matched)
    anti = {r.lid for r in overlap_anti_join(ldf, rdf, [("lk", "rk")], ("ls", "le"), ("rs", "re"), ["lid"]).collect()}
    assert anti == {a[0] for a in left if a[0] not in matched}
