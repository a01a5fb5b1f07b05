"""Officers over time, misspelled names and releases on small tables made up for these tests."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from knotwork.graph import Graph
from knotwork.operators.history import officers_over_time
from knotwork.operators.misspellings import misspelled_names
from knotwork.sources.releases import ReleaseHistory

D = datetime.date


def test_periods_with_the_same_officers(spark):
    nodes = spark.createDataFrame([(1, "Entity"), (2, "Entity"), (3, "Entity"), (11, "Officer"), (12, "Officer"), (21, "Intermediary")],
                                  "node_id long, label string")
    served = [(1, 11, "1-JAN-10", "10-JAN-10"), (11, 1, "11-jan-10", "20-JAN-10"), (1, 11, "5-JAN-10", "8-JAN-10"),  # one unbroken spell
              (1, 12, "15-JAN-10", "15-JAN-10"), (1, 12, "1-FEB-10", "unknown"), (1, 21, "1-JAN-09", None),
              (2, 11, "2-JAN-10", "1-JAN-10"), (2, 11, None, None), (2, 99, "1-JAN-10", None), (3, 12, "31-DEC-99", None), (3, 12, "31-DEC-99", None)]
    edges = spark.createDataFrame([(s, d, "officer_of", a, b) for s, d, a, b in served] + [(2, 12, "similar", "1-JAN-10", None)],
                                  "src long, dst long, rel_type string, start_date string, end_date string")
    assert sorted(map(tuple, officers_over_time(Graph(nodes, edges)).collect())) == [
        (1, D(2010, 1, 1), D(2010, 1, 14), [11]), (1, D(2010, 1, 15), D(2010, 1, 15), [11, 12]), (1, D(2010, 1, 16), D(2010, 1, 20), [11]),
        (1, D(2010, 2, 1), None, [12]), (3, D(1999, 12, 31), None, [12])]


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and (a[off[0]], a[off[1]]) == (b[off[1]], b[off[0]])
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspelled_names_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = ["".join(rng.choice("AB É𝄞"[:rng.randint(2, 5)]) for _ in range(rng.randint(0, 6))) for _ in range(400)]
    names += ["Straße", "STRASE", "éa", " ab  a", " ", None, None]
    found = misspelled_names(spark.createDataFrame([(n,) for n in names], "name string"))
    counts: dict[str, int] = {}
    for name in names:
        name = " ".join((name or "").upper().replace("É", "É").split())
        if name:
            counts[name] = counts.get(name, 0) + 1
    plain = [(a, b, counts[a], counts[b]) for a, b in itertools.combinations(sorted(counts), 2) if one_error_apart(a, b)]
    assert ("STRASE", "STRASSE", 1, 1) in plain and len(plain) > 100
    assert sorted(map(tuple, found.collect())) == plain


def test_releases_keep_earlier_versions(spark, tmp_path):
    def release(*rows):
        return spark.createDataFrame(rows, "node_id long, name string, note string")

    days = [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]
    history = ReleaseHistory(spark, str(tmp_path / "history"))
    with pytest.raises(ValueError):
        history.read()
    history.apply(release((1, "same", None), (2, "old", None), (3, "gone", "x")), days[0])
    history.apply(release((1, "same", None), (2, "old", ""), (4, "new", None)), days[1])
    (tmp_path / "history" / "release=2020-03-01" / "run=unfinished").mkdir(parents=True)  # left behind by a run that failed
    second = [(1, "same", None, days[0], None), (2, "old", None, days[0], days[1]), (2, "old", "", days[1], None),
              (3, "gone", "x", days[0], days[1]), (4, "new", None, days[1], None)]
    for _ in range(2):
        assert sorted(map(tuple, history.read().collect()), key=lambda r: (r[0], r[3])) == second
        history.apply(release((9, "not read, as this release is stored", None)), days[1])
    history.apply(release((3, "gone", "x")), days[2])
    ended = [(*r[:4], r[4] or days[2]) for r in second]
    assert sorted(map(tuple, history.read().collect()), key=lambda r: (r[0], r[3])) == sorted(
        [*ended, (3, "gone", "x", days[2], None)], key=lambda r: (r[0], r[3]))
    with pytest.raises(ValueError):
        history.apply(release(), D(2020, 2, 2))
