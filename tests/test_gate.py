"""Landing files with too many bad lines are held back. All lines are made up for the test."""

from __future__ import annotations

import os

from clickflow.plans.gate import gate_landing_files
from tests.fixtures import DIRTY_ROWS, event_line

GOOD = event_line(DIRTY_ROWS[0])


def test_files_are_admitted_whole_or_held_whole(spark, scratch):
    landing, bronze, held = (os.path.join(scratch, name) for name in ("landing", "bronze", "held"))
    os.makedirs(f"{landing}/new")
    files = {"good.json": [GOOD, GOOD, "", "{broken"], "new/bad +1.json": ["{broken", "{}", GOOD], "blank.json": ["", " \t"],
             "empty.json": []}
    for name, lines in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in lines))
    for _ in range(2):
        found = {tuple(r) for r in gate_landing_files(spark, landing, bronze, held, max_bad_share=0.4).collect()}
        assert found == {("good.json", 3, 1, True), ("new/bad +1.json", 3, 2, False), ("blank.json", 0, 0, True)}
        rows = spark.read.parquet(bronze)
        assert sorted(r.event_id or r._corrupt_record for r in rows.collect()) == ["e01", "e01", "{broken"]
        assert rows.filter("ingestion_timestamp IS NULL OR source_file NOT LIKE '%/good.json'").isEmpty()
        assert {tuple(r) for r in spark.read.parquet(held).collect()} == {
            ("new/bad +1.json", line) for line in files["new/bad +1.json"]}
