"""Participant folders give back every value as it was delivered."""

import datetime as dt
import math

import pytest

from anchorwise.session import new_work_dir
from anchorwise.sources.folders import export_folders, load_participant_folders, read_entity_folders
from anchorwise.sources.tables import MODALITIES, SCHEMAS, load_tables

# Made-up notes with everything that can upset a CSV file.
NOTES = ["", None, " padded ", 'a "quote", and a comma', "two\nlines", "cr\r\nlf\r", "\\N", "\\", "\\n", "back\\\\slash\\\n", "#", "null", "é😀 \u0085", "\t", "x" * 50_000, '"', "'", ","]


def test_odd_values_survive(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    lists = [[], None, [None], [1, None, 3], [0]]
    ids = ["p 1", "a/b", "50%", "x+y=z", "%41", "é:*", "p 1"]
    rows = [(i, ids[i % len(ids)], at, 0.1 + i if i % 3 else math.nan, None, 1e-300, lists[i % 5], note) for i, note in enumerate(NOTES)] + [(99, None, at, 1.0, 1.0, 1.0, [], "lost")]
    root = new_work_dir(spark, "delivery")
    export_folders({"mood_reports": spark.createDataFrame(rows, SCHEMAS["mood_reports"])}, root)
    got = {r["record_id"]: tuple(r) for r in read_entity_folders(spark, root, "mood_reports").collect()}
    assert got == {r[0]: tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows if r[1] is not None}
    assert read_entity_folders(spark, root, "hrv_readings") is None


def test_odd_tables_survive(spark, odd):
    tables = load_tables(spark, odd, MODALITIES)
    root = new_work_dir(spark, "delivery")
    export_folders(tables, root)
    counts = load_participant_folders(spark, root, new_work_dir(spark, "loaded"))
    want = {(r["participant_id"], m): r["count"] for m, df in tables.items() for r in df.where("participant_id is not null").groupBy("participant_id").count().collect()}
    assert {(r["participant_id"], r["modality"]): r["records"] for r in counts.collect()} == want


def test_a_participant_has_one_file_a_modality(spark):
    at = dt.datetime(2024, 1, 2)
    rows = [(i, f"p{i % 3}", at, 0.1, None, 1.0, [i], "made up") for i in range(60)]
    root = new_work_dir(spark, "delivery")
    export_folders({"mood_reports": spark.createDataFrame(rows, SCHEMAS["mood_reports"]).repartition(6)}, root)
    found = read_entity_folders(spark, root, "mood_reports")
    assert len(found.inputFiles()) == 3 and found.count() == 60


def test_no_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        load_participant_folders(spark, new_work_dir(spark, "nothing"), new_work_dir(spark, "loaded"))
