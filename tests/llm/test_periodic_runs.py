"""Periodic runs against a search over all periods."""

import random
from fractions import Fraction
from hashlib import sha256

from tierline.llm.periodic_runs import find_runs, run_report, text_runs


def all_runs(words, repetitions, least):
    """Every maximal stretch for each period, without those that have a smaller one."""
    found = []
    for period in range(1, len(words)):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            stretch = words[start : i + period]
            smaller = any(stretch[:-q] == stretch[q:] for q in range(1, period))
            if len(stretch) >= max(least, repetitions * period) and i > start and not smaller:
                found.append((start, len(stretch), period))
            start = i + 1
    return sorted(found)


def test_runs_equal_a_search_over_all_periods():
    random.seed(5)
    for _ in range(4000):
        words = random.choices([b"a", b"b", b"c"], k=random.randrange(40))
        if words:
            loop = words[: random.randrange(1, 6)]
            words[random.randrange(len(words)) :] = loop * random.randrange(6)
        repetitions = random.choice([2, 3, 4])
        assert text_runs(words, repetitions, 6) == all_runs(words, repetitions, 6)


def test_overlapping_runs_and_what_is_left(spark):
    # Made up for the test: two runs that share words, one run of one word, none.
    texts = ["a b a b a b a b b b b b b", "x " * 7 + "end", "a b c", None, "", "x " * 7 + "end"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = find_runs(docs).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row["runs"]] for row in rows] == [
        [(0, 8, 2), (7, 6, 1)], [(0, 7, 1)], [], [], [], [(0, 7, 1)]
    ]
    assert [row["collapsed"] for row in rows] == ["a b", "x end", "a b c", "", "", "x end"]
    assert find_runs(docs.limit(0)).collect() == []


def test_long_loop(spark):
    phrase = [str(i).encode() for i in range(700)]
    assert text_runs(phrase * 30 + [b"end"], 4, 6) == [(0, 21_000, 700)]


def test_report_names_the_most_repeated_run(spark):
    random.seed(6)
    texts = [" ".join(random.choices("ab", k=60)) for _ in range(50)] + ["a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_report(docs).collect():
        runs = all_runs(texts[row["doc_id"]].split(), 4, 6)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["runs_sha256"] == sha256(lines.encode()).hexdigest()
