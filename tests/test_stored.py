import pytest
from pyspark.sql import functions as F

from warta.sources.stored import State, StoredTable


def test_appends_and_replacements(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "a long, b string", ["b"])
    assert table.read().collect() == [] and table.state() == State(0, [], {})
    written = table.append(spark.createDataFrame([(1, "x"), (2, None)], "a long, b string"), maker="me")
    table.append(spark.createDataFrame([("y", 3)], "b string, a long"))
    assert sorted(written.collect()) == [(1, "x"), (2, None)]
    assert sorted(r.a for r in table.read().collect()) == [1, 2, 3]
    assert table.state().about == {"maker": "me"} and table.files() == 3
    table.replace(table.read().where("a > 1").coalesce(1), size=2)
    assert sorted(r.a for r in table.read().collect()) == [2, 3]
    assert table.state().about == {"maker": "me", "size": 2}


def test_readers_keep_the_state_that_they_started_from(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "a long")
    table.append(spark.range(3).withColumnRenamed("id", "a"))
    reading = table.read()
    table.replace(spark.range(10, 12).withColumnRenamed("id", "a"))
    assert sorted(r.a for r in reading.collect()) == [0, 1, 2]
    assert sorted(r.a for r in table.read().collect()) == [10, 11]


def test_of_two_writers_none_is_lost(spark, tmp_path, monkeypatch):
    """The second writer finds the entry taken and adds its part after the first one's."""
    ones, twos = (spark.createDataFrame([(i,)], "a long") for i in (1, 2))
    table, other = (StoredTable(spark, str(tmp_path / "t"), "a long") for _ in range(2))
    states = [table.state()]
    other.append(twos)
    fresh = table.state
    monkeypatch.setattr(table, "state", lambda: states.pop() if states else fresh())
    table.append(ones)
    assert sorted(r.a for r in table.read().collect()) == [1, 2]
    with pytest.raises(RuntimeError, match="changed"):
        table.replace(ones, before=State(1, [], {}))


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "a long")
    table.append(spark.range(3).withColumnRenamed("id", "a"))
    with pytest.raises(Exception):
        table.append(spark.range(5).selectExpr("cast(assert_true(id < 4) as long) a"))
    assert table.read().count() == 3


def test_compaction_cuts_a_value_with_most_rows_into_several_files(spark, tmp_path):
    """No task sorts and writes all rows of a month, however many these are."""
    table = StoredTable(spark, str(tmp_path), "id long, month string", ["month"])
    for start in range(0, 8000, 1000):
        table.append(spark.range(start, start + 1000, 1, 2).withColumn("month", F.lit("2026-10")))
    size = sum(table._bytes(part) for part in table.state().parts)
    assert table.compact(file_bytes=size // 4)
    rows = [r["count"] for r in table.read().groupBy(F.input_file_name()).count().collect()]
    assert len(rows) == 4 and max(rows) < 4000 and sum(rows) == 8000
    assert not table.compact(file_bytes=size // 4)
