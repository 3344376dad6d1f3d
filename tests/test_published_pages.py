"""Pages and audits of published reports, read from folders and from lines."""

import pytest

from ledgerlens.__main__ import main

OLD_KPIS = "total_amount,txn_count,avg_amount,max_amount,min_amount\n30.5,2,15.25,20.5,10\n"


def publish(spark, root, batch, attempt, reports, committed_at=None):
    """Files as a publishing job leaves them; all figures are made up for the test."""
    at = f"{root}/batch={batch}/attempt={attempt}"
    for name, text in reports.items():
        spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(f"{at}/{name}")
    if committed_at:
        mark = f'{{"batch_id":{batch},"committed_at":"{committed_at}","attempt":"{attempt}"}}'
        spark.createDataFrame([(mark,)], "value string").coalesce(1).write.text(f"{at}/commit")


def test_page_from_the_command_line(spark, scratch, capsys):
    publish(spark, scratch, 1, "a1", {"kpis": OLD_KPIS}, "2025-01-01T00:00:00Z")
    assert main(["page", "--published", scratch], spark) == 0
    assert "R$ 30.50" in capsys.readouterr().out
