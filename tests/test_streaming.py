import datetime as dt
import os
import tempfile

from tests.rows import fact
from warta.operators import trends
from warta.schemas import LANDED_RAW_ARTICLE
from warta.sources.collection import VectorCollection
from warta.sources.warehouse import Warehouse
from warta.streaming import refresh


def _land(spark, folder, day, rows):
    # Lands made-up raw records for the test as one daily file.
    df = spark.createDataFrame([(*r, dt.datetime(2026, 10, day, 6)) for r in rows], LANDED_RAW_ARTICLE)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"day={day:02d}"))


def test_stream_appends_first_good_copy_and_replay_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="warta-stream-")
    landed = os.path.join(root, "landed")
    os.makedirs(landed)
    _land(spark, landed, 1, [("s", "short", "a", "", "2026-10-01", "id"),
                             ("s", "IHSG menguat pada hari pertama", "b", "", "2026-10-01", "id")])
    _land(spark, landed, 2, [("s", "artikel a versi yang bagus", "a", "", "2026-10-01", "id"),
                             ("s", "b versi yang lebih baru sekali", "b", "", "2026-10-02", "id")])
    _land(spark, landed, 3, [("s", "artikel a versi ketiga bagus", "a", "", "2026-09-01", "id")])
    snap = os.path.join(root, "snapshot")
    fact(spark, [(1, "s", "rupiah stabil sepanjang hari", "old", dt.date(2026, 9, 30))]).write.parquet(snap)
    wh = Warehouse(spark, os.path.join(root, "store"), snapshot=snap)
    col = VectorCollection(spark, os.path.join(root, "store"))
    ckpt = os.path.join(root, "checkpoint")
    refresh.incremental_refresh(spark, landed, wh, col, ckpt, files_per_trigger=1)
    got = {r.url: r.title for r in wh.appended().collect()}
    assert got == {"b": "IHSG menguat pada hari pertama", "a": "artikel a versi yang bagus"}
    assert sorted(map(tuple, wh.daily_trends().collect())) == sorted(
        map(tuple, trends.daily_entity_trends(wh.fact()).collect()))
    assert sorted(r.url for r in col.read().collect()) == ["a", "b", "old"]
    refresh.incremental_refresh(spark, landed, wh, col, ckpt)
    refresh.refresh_batch(spark.read.schema(LANDED_RAW_ARTICLE).parquet(landed), wh, col)
    assert wh.appended().count() == 2 and col.read().count() == 3
