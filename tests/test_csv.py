"""The CSV scan reads a single file in many blocks, wherever their edges fall."""

from __future__ import annotations

import csv

import pytest

from stackwise.sources.csv import scan_reports_csv


@pytest.mark.parametrize("quoting, line_end", [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\r\n")])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, quoting, line_end):
    # Made-up remarks with line breaks, quotes and separators, one of them longer than a block.
    rows = [(i, f' said "{i}",\n\nthen\r\nleft ' * (40 if i == 50 else i % 4), "NA" if i % 3 else "x") for i in range(200)]
    path = tmp_path / "reports.csv"
    with path.open("w", newline="") as out:
        writer = csv.writer(out, quoting=quoting, lineterminator=line_end)
        writer.writerows([("INDEX_NR", "REMARKS", "CODE"), *rows])
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        scanned = scan_reports_csv(spark, str(path))
        got = sorted(map(tuple, scanned.collect()))
        assert scanned.rdd.getNumPartitions() > 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert dict(scanned.dtypes) == {"INDEX_NR": "bigint", "REMARKS": "string", "CODE": "string"}
    assert got == [(i, text or None, None if code == "NA" else code) for i, text, code in rows]
