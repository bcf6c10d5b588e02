"""Large CSV exports with line breaks in quoted fields, read in many tasks, against Python's csv module."""

import csv
import io
import random

from tillroll.sources.csv_records import records
from tillroll.sources.tables import read_raw_csv

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def test_records_equal_those_of_one_reader(spark, tmp_path):
    # Made-up descriptions: quotes, commas, blank lines and text that looks like whole records.
    draw = random.Random(4)
    odd = ["plain", "two\nlines", 'a ""\n\n"quoted", "\nend', "x,\n1,2,3\n", '"', "caf\u00e9, \u00a3 5", "\n", '5" pipe']
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(HEADER)
    for i in range(400):
        writer.writerow([i, f"s{i}", draw.choice(odd), 1, "2010-01-01 10:00:00", 2.5, 7, "France"])
        if i % 50 == 0:
            out.write("\r\n")
        if i % 90 == 0:
            out.write(f'{i},raw,5" pipe,1,2010-01-01 10:00:00,2.5,7,France\r\n')
    content = out.getvalue()
    (tmp_path / "big.csv").write_bytes(content.encode("iso-8859-1"))
    want = [row for row in csv.reader(io.StringIO(content, newline="")) if row][1:]
    settings = {"spark.sql.files.maxPartitionBytes": "997", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert records(spark, str(tmp_path / "big.csv")).select("_block").distinct().count() > 10
        got = sorted(read_raw_csv(spark, str(tmp_path / "big.csv")).collect(), key=lambda r: r.line_no)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.line_no for r in got] == list(range(1, len(want) + 1))
    assert [(r.invoice, r.stockcode, r.description, r.country) for r in got] == [(w[0], w[1], w[2], w[7]) for w in want]
