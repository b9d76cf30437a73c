"""Channel label variants equal a brute-force grouping of the exact spellings in Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from decimal import Decimal

from orderlens.operators import reports
from orderlens.plans import report_jobs
from tests.sql_reference import duckdb_result


def _key(label):
    folded = "".join("-" if ch in reports.LOOKALIKE_HYPHENS else ch for ch in label)
    bare = "".join(ch for ch in unicodedata.normalize("NFD", folded) if not unicodedata.combining(ch))
    return bare.casefold()


def _brute_force(spellings):
    """spellings: (label, orders, revenue) per exact label -> the report's rows, in order."""
    groups = defaultdict(list)
    for label, orders, revenue in spellings:
        groups[None if label is None else _key(label)].append((label, orders, revenue))
    rows = []
    for members in groups.values():
        if len(members) < 2:
            continue
        canonical = sorted(members, key=lambda m: (-m[1], m[0]))[0][0]
        rows += [(canonical, label, orders, revenue, len(members)) for label, orders, revenue in members]
    return sorted(rows, key=lambda r: (r[0], -r[2], r[1]))


def test_made_up_labels(spark):
    # Made-up labels: case, accent and hyphen variants, a NULL label and labels with one spelling.
    rows = [
        ("Online", "10.00"), ("Online", "5.00"), ("ONLINE", "1.00"), ("online", "-2.50"),
        ("In-Store", "3.00"), ("In‑Store", "4.00"), ("In–Store", "0.00"),
        ("Région Nord", "7.25"), ("Region nord", "1.75"), ("REGION NORD", "1.00"), ("REGION NORD", "1.00"),
        ("Direct", "9.99"), (None, "1.00"), (None, "2.00"), ("Onl ine", "1.00"),
    ]
    view = spark.createDataFrame([(c, Decimal(v)) for c, v in rows], "channel string, total_revenue decimal(16,2)")
    totals = defaultdict(lambda: [0, Decimal(0)])
    for label, value in rows:
        totals[label][0] += 1
        totals[label][1] += Decimal(value)
    expected = _brute_force([(label, n, revenue) for label, (n, revenue) in totals.items()])
    ours = [tuple(r) for r in reports.channel_label_variants(view).collect()]
    assert ours == expected
    assert {r[1] for r in ours} == {"Online", "ONLINE", "online", "In-Store", "In‑Store", "In–Store",
                                    "Région Nord", "Region nord", "REGION NORD"}


def test_stored_table_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, spellings = duckdb_result(
        folder, "SELECT channel, count(*), sum(total_revenue) FROM order_book GROUP BY channel"
    )
    frame = report_jobs.channel_label_variants(spark, folder)
    assert frame.columns == ["canonical_label", "channel", "total_orders", "total_revenue", "spellings"]
    ours = [tuple(r) for r in frame.collect()]
    assert ours == _brute_force(spellings)
    assert ours
