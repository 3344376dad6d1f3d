"""Worked examples: a small statement file end to end, and the dashboard cards."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.operators.parse import typed_fields
from ledgerlens.operators.validate import keep_valid
from ledgerlens.sources.ledger import encode_wire, ledger_records
from tests.test_reports import feed_master

# A made-up statement file: header, quoted name with doubled quotes, empty institution,
# a dotted amount, a blank line, an extra field and a short row; CRLF on one line.
STATEMENT = [
    "id,amount,date,time,institution,type",
    '1,"1.234,56",05/01/2025,09:15,"Banco ""A""",Cartão',
    '2,"-10,00",06/01/2025,10:00,,PIX\r',
    "3,12.50,07/01/2025,11:00,Beta,TED",
    "",
    '4,"R$ 1,00",08/01/2025,12:00,Beta,TED,extra',
    '5,"5,00",09/01/2025',
]

WIRE = [
    '1;1234.56;05/01/2025;09:15;Banco "A";Cartão',
    "2;-10.00;06/01/2025;10:00;;PIX",
    "3;1250;07/01/2025;11:00;Beta;TED",
    "4;R$ 1.00;08/01/2025;12:00;Beta;TED",
    "5;5.00;09/01/2025;;;",
]


def _lines(spark):
    return spark.createDataFrame([(7, i, line) for i, line in enumerate(STATEMENT)],
                                 "file_id long, line_no int, line string")


def test_statement_file_encodes_to_feed_lines(spark):
    encoded = encode_wire(ledger_records(_lines(spark))).orderBy("line_no")
    assert [r.value for r in encoded.collect()] == WIRE


def test_statement_file_validity(spark):
    typed = typed_fields(ledger_records(_lines(spark)), keep=("file_id", "line_no"), brazilian_amounts=True)
    kept = [(r.line_no, str(r.amount)) for r in keep_valid(typed).orderBy("line_no").collect()]
    assert kept == [(1, "1234.56"), (2, "-10.00"), (3, "1250.00"), (6, "5.00")]


def test_amount_rounding_and_non_finite(spark):
    lines = ["1;1.005;01/01/2025;10:00;A;PIX", "2;NaN;01/01/2025;10:00;A;PIX", "3;Infinity;01/01/2025;10:00;A;PIX"]
    master = feed_master(spark, lines)
    assert [(r.total_amount, r.txn_count) for r in master.collect()] == [(Decimal("1.01"), 1)]
    assert reports.kpi_summary(master).select(F.col("total_amount")).first()[0] == 1.01
