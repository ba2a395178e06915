"""Tables that jobs add to or update in place, and the CSV round trip."""
from courtline.plans.cleaning import clean_lines
from courtline.sources.files import append_log, read_csv_extract, write_csv_extract


def test_csv_keeps_text_as_it_was(spark, tmp_path):
    texts = ["07", " 31 ", 'a "b", c', "back\\slash\\", "two\nlines", "cr\r\nlf", "Dončić", "\\N", "null", "#x", '"', None, ""]
    table = spark.createDataFrame([(i, t, i / 7) for i, t in enumerate(texts)] * 2, "id int, t string, x double")
    path = write_csv_extract(table, str(tmp_path / "csv"))
    got = read_csv_extract(spark, path, table.schema).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(i, t or None, i / 7) for i, t in enumerate(texts)]


def test_log_keeps_earlier_rows_of_a_run(spark, tmp_path):
    path = str(tmp_path / "log")
    for score in (0.1, 0.2):
        append_log(spark.createDataFrame([(score,)], "mean_score double"), path, "grid")
    assert sorted(r.mean_score for r in spark.read.parquet(path).where("run = 'grid'").collect()) == [0.1, 0.2]
