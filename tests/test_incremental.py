import glob
import os

from cartwheel.sources import loads
from cartwheel.sources.incremental import incremental_append, load_new_files, stored_mark

P = "payment_id string, amount double, created_at long"


def test_cursor_load_appends_past_the_mark_and_new_rows_at_it(spark, tmp_dir):
    first = spark.createDataFrame([("a", 1.0, 10), ("b", 2.0, 20)], P)
    assert incremental_append(spark, first, f"{tmp_dir}/t", "created_at", f"{tmp_dir}/s", "p").count() == 2
    assert stored_mark(spark, f"{tmp_dir}/s", "p") == 20
    source = spark.createDataFrame([("a", 1.0, 10), ("b", 2.0, 20), ("c", 3.0, 20), ("d", 4.0, 30), ("d", 4.0, 30)], P)
    appended = sorted(r.payment_id for r in incremental_append(spark, source, f"{tmp_dir}/t", "created_at",
                                                               f"{tmp_dir}/s", "p").collect())
    assert appended == ["c", "d", "d"]
    assert stored_mark(spark, f"{tmp_dir}/s", "p") == 30
    again = incremental_append(spark, source, f"{tmp_dir}/t", "created_at", f"{tmp_dir}/s", "p")
    assert again.count() == 0


def test_each_file_is_loaded_once(spark, tmp_dir):
    landed = spark.createDataFrame([("o1", "f1"), ("o1", "f1"), ("o2", "f2")], "order_id string, source_file string")
    first = load_new_files(spark, landed, f"{tmp_dir}/raw", f"{tmp_dir}/ck")
    assert first.count() == 3
    more = landed.unionByName(spark.createDataFrame([("o3", "f3")], "order_id string, source_file string"))
    second = load_new_files(spark, more, f"{tmp_dir}/raw", f"{tmp_dir}/ck")
    assert [r.source_file for r in second.collect()] == ["f3"]
    assert loads.read(spark, f"{tmp_dir}/raw", landed.schema).count() == 4


def test_file_stream_loader_loads_each_landing_file_once(spark, tmp_dir):
    import json
    import os

    from cartwheel.sources.incremental import ingest_new_files
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)

    def land(name, rows):
        with open(f"{landing}/{name}.json", "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in rows))

    schema = "order_id string, total_amount string, updated_at long"
    land("f1", [{"order_id": "a", "total_amount": "1.0", "updated_at": 1}] * 2)
    assert ingest_new_files(spark, landing, schema, f"{tmp_dir}/raw", f"{tmp_dir}/ck").count() == 2
    assert ingest_new_files(spark, landing, schema, f"{tmp_dir}/raw", f"{tmp_dir}/ck").count() == 2
    land("f2", [{"order_id": "b", "total_amount": "N/A", "updated_at": 2}])
    assert ingest_new_files(spark, landing, schema, f"{tmp_dir}/raw", f"{tmp_dir}/ck").count() == 3


def break_last_load(folder):
    """Leave the newest load as a run does that died while it committed: some of its files, but no mark of success."""
    last = sorted(glob.glob(f"{folder}/load-*"))[-1]
    for path in [f"{last}/_SUCCESS", *sorted(glob.glob(f"{last}/part-*"))[1:]]:
        os.remove(path)


def test_a_half_written_load_is_repeated_whole(spark, tmp_dir):
    rows = [(f"p{i}", 1.0, 10 + i // 2) for i in range(40)]
    incremental_append(spark, spark.createDataFrame(rows[:5], P), f"{tmp_dir}/t", "created_at", f"{tmp_dir}/s", "p")
    source = spark.createDataFrame(rows, P).repartition(4)
    for _ in range(2):
        appended = incremental_append(spark, source, f"{tmp_dir}/t", "created_at", f"{tmp_dir}/s", "p")
        assert sorted(r.payment_id for r in appended.collect()) == sorted(r[0] for r in rows[5:])
        break_last_load(f"{tmp_dir}/t")

    landed = spark.createDataFrame([(f"o{i}", "f1") for i in range(40)], "order_id string, source_file string").repartition(4)
    loads.write(landed, f"{tmp_dir}/raw")
    break_last_load(f"{tmp_dir}/raw")
    assert load_new_files(spark, landed, f"{tmp_dir}/raw", f"{tmp_dir}/ck").count() == 40
    assert load_new_files(spark, landed, f"{tmp_dir}/raw", f"{tmp_dir}/ck").count() == 0
