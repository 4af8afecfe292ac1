"""CSV files whose fields span lines are read by many tasks, and every text arrives as it was delivered."""

import random

import pytest

from svcmaturity.feeds import PRACTITIONER
from svcmaturity.sources import csv_landing, csv_records


@pytest.mark.parametrize(("ending", "range_bytes", "n_rows"), [("\n", 150, 8), ("\r\n", 2000, 80)])
def test_records_of_ranges(spark, tmp_path, monkeypatch, ending, range_bytes, n_rows):
    # Made up for the test: texts with every character that matters to a CSV reader.
    chance = random.Random(5)
    texts = ["a", 'say "x"', "two\r\nlines", ",", "\n\n\n", '"', "é,\n", " b ", '","\n","', "many\n" * 40]

    def field():
        plain = chance.choice([None, "plain", '5" wide', chance.choice(texts)])
        return plain, "" if plain is None else plain if plain in ("plain", '5" wide') else '"' + plain.replace('"', '""') + '"'

    rows = [[field() for _ in PRACTITIONER.raw_columns] for _ in range(n_rows)]
    lines = [",".join(PRACTITIONER.header), *(",".join(text for _, text in row) for row in rows)]
    path = tmp_path / "a file.csv"
    path.write_bytes(ending.join([*lines[:5], "", *lines[5:]]).encode())

    monkeypatch.setattr(csv_records.read_records, "__defaults__", (range_bytes,))
    found = csv_landing.read_delivery(spark, str(path), PRACTITIONER, line_breaks=True)
    assert found.rdd.getNumPartitions() == -(-path.stat().st_size // range_bytes)
    assert [list(r)[1:] for r in found.collect()] == [[value for value, _ in row] for row in rows]
