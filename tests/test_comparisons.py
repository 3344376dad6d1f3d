"""Comparison reports: percentiles within their error, and a worked month-to-month ranking."""

import bisect
from collections import defaultdict
from decimal import Decimal

from ledgerlens.operators.comparisons import PERCENTILES, rank_movement, ticket_percentiles as ticket_percentiles_of
from ledgerlens.plans.inputs import typed_valid
from ledgerlens.plans.typed import ticket_percentiles
from tests.conftest import data_dir


def test_percentiles_are_own_amounts_at_their_share(spark):
    groups = defaultdict(list)
    for row in typed_valid(spark, data_dir("sf0.01")).where("txn_type IS NOT NULL").collect():
        groups[row.month, row.txn_type].append(row.amount)
    got = ticket_percentiles(spark, data_dir("sf0.01")).collect()
    assert {(r.month, r.txn_type): r.row_count for r in got} == {key: len(own) for key, own in groups.items()}
    for row in got:
        own = sorted(groups[row.month, row.txn_type])
        for name, share in PERCENTILES.items():
            smaller, up_to = bisect.bisect_left(own, row[name]), bisect.bisect_right(own, row[name])
            assert smaller < up_to
            assert smaller <= (share + 0.001) * len(own) and up_to >= (share - 0.001) * len(own)


def test_movement_counts_only_the_month_before(spark):
    rows = [("2024-12", "A", 5), ("2024-12", "B", 9), ("2025-01", "A", 7), ("2025-01", "B", 7), ("2025-03", "A", 1),
            ("2025-01", None, 50)]
    table = spark.createDataFrame([(m, i, Decimal(a)) for m, i, a in rows],
                                  "month string, institution string, amount decimal(18,2)")
    got = sorted((r.month, r.position, r.institution, r.previous_position, r.movement, r.total_change)
                 for r in rank_movement(table).collect())
    assert got == [("2024-12", 1, "B", None, None, None), ("2024-12", 2, "A", None, None, None),
                   ("2025-01", 1, "A", 2, 1, Decimal(2)), ("2025-01", 2, "B", 1, -1, Decimal(-2)),
                   ("2025-03", 1, "A", None, None, None)]


def test_percentiles_of_the_largest_amounts_keep_their_cents(spark):
    largest = [Decimal("9999999999999999.99"), Decimal("90071992547409.93"), Decimal("-9999999999999999.99")]
    rows = [("2024-01", str(n), amount) for n, amount in enumerate(largest)] + [("2024-01", "x", a) for a in largest]
    table = spark.createDataFrame(rows, "month string, txn_type string, amount decimal(18,2)")
    got = {r.txn_type: (r.row_count, r.p50, r.p99) for r in ticket_percentiles_of(table).collect()}
    assert got == {str(n): (1, a, a) for n, a in enumerate(largest)} | {"x": (3, largest[1], largest[0])}
