import math
from foldwise.sources import storage
from foldwise.sources.storage import read_csv, write_csv


def test_csv_keeps_odd_values(spark, tmp_path):
    # Made-up text that CSV readers often change.
    texts = [None, "", '""', '"', "\\N", "\\", "\\\\N", " a ", "a,b", "line\nbreak", "é", "NaN"]
    rows = spark.createDataFrame([(i, t, math.nan if i == 1 else None) for i, t in enumerate(texts)],
                                 "id long, t string, x double")
    write_csv(rows, str(tmp_path / "csv"))
    got = read_csv(spark, str(tmp_path / "csv"), rows.schema).orderBy("id").collect()
    assert [r.t for r in got] == texts
    assert math.isnan(got[1].x) and got[0].x is None


def test_stages_are_stored_in_files_of_few_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FILE_ROWS", 10)
    storage.write_stage(spark.range(95).coalesce(1), str(tmp_path / "stage"))
    assert len(list((tmp_path / "stage").glob("*.parquet"))) == 10
