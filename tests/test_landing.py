"""Loading what is large, deep or new, from tables and from folders."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakestar import jobs
from lakestar.functions import variant as V
from lakestar.functions.json_diagnostics import diagnose
from lakestar.pipeline import CricketPipeline
from lakestar.sources import landed
from lakestar.storage import BATCH_ROWS, DOCUMENTS_AT_ONCE, SPLIT_DOCUMENTS

DOC = '{"meta": {}, "info": {"x": %s}, "innings": []}'


def at(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)


def files(spark, rows):
    return spark.createDataFrame(rows, landed.LANDED_SCHEMA)


def test_array_files_above_the_size_of_one_variant_load_in_full(spark):
    one = F.concat(F.lit('{"meta": {}, "innings": [], "info": {"x": "'), F.repeat(F.lit("y"), 70_000), F.lit('"}}'))
    content = F.concat(F.lit("["), F.array_join(F.array_repeat(one, 2000), ","), F.lit("]"))
    big = spark.range(1).select(F.lit("big.json").alias("file_name"), F.lit(at(1)).alias("last_modified"), content.alias("content"))
    assert landed.load_raw(big).select("stg_file_row_number").distinct().count() == 2000


def test_deep_texts_and_long_numbers_load(spark):
    rows = [("deep", at(1), DOC % ("[" * 1200 + "]" * 1200)), ("long", at(1), DOC % ("1" * 1100))]
    assert {r.file_name: r.status for r in landed.load_audit(files(spark, rows)).collect()} == {"deep": "loaded", "long": "loaded"}


def test_only_one_strict_json_value_loads(spark):
    good = DOC % 1
    texts = [f"[{good}] x", f"[{good}],[{good}]", f"[{good}]]", f"{good}{good}", f"[{good}", "[{'meta': 1}]", DOC % "NaN", f"[{good}, null]", "[]"]
    audit = landed.load_audit(files(spark, [(str(i), at(1), t) for i, t in enumerate(texts)]))
    reasons = {int(r.file_name): r.reason for r in audit.collect()}
    expected = ["trailing_text", "trailing_text", "trailing_text", "trailing_text", "syntax", "syntax", "syntax", "missing_root", "missing_root"]
    assert [reasons[i] for i in range(len(texts))] == expected


def test_position_of_an_error_far_down():
    assert diagnose("[" * 6000 + "?") == ("syntax", 1, 6001)
    assert diagnose('{"a": ' * 3000 + "1" + "}" * 3000) == (None, None, None)


def test_a_folder_of_files_loads_like_a_table(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/match_files/cricket/json")
    texts = {"cricket/json/1 é.json": json.dumps([json.loads(DOC % 1)] * 2), "cricket/json/2.json": "", "other.json": DOC % 4}
    for name, text in texts.items():
        with open(f"{scratch_dir}/match_files/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    found = CricketPipeline(spark, scratch_dir).landed()
    assert {r.file_name: r.content for r in found.collect()} == texts
    part = landed.read_folder(spark, f"{scratch_dir}/match_files", "cricket/")
    assert {r.file_name: r["size"] for r in landed.list_files(part).collect()} == {"cricket/json/1 é.json": len(texts["cricket/json/1 é.json"]), "cricket/json/2.json": 0}
    assert landed.load_raw(part).count() == 2


def test_only_new_versions_are_parsed_when_the_input_grows(spark, scratch_dir, monkeypatch):
    def land(*rows):
        spark.createDataFrame(rows, landed.LANDED_SCHEMA).write.mode("overwrite").parquet(f"{scratch_dir}/match_files.parquet")

    parsed, parse = [], landed.diagnosed_versions

    def noted(files):
        parsed.append(sorted(r.file_name for r in files.collect()))
        return parse(files)

    monkeypatch.setattr(landed, "diagnosed_versions", noted)
    loaded = lambda: sorted((r.stg_file_name, r.stg_modified_ts.day) for r in CricketPipeline(spark, scratch_dir).raw().collect())
    first, second, broken = ("a", at(1), DOC % 1), ("b", at(1), DOC % 2), ("c", at(1), "{")
    land(first, second, broken)
    assert loaded() == [("a", 1), ("b", 1)]
    land(first, second, broken, ("a", at(2), DOC % 3))
    assert loaded() == [("a", 2), ("b", 1)]
    land(second, broken, ("d", at(2), DOC % 4))  # what has left the input leaves the table
    assert loaded() == [("b", 1), ("d", 2)]
    assert parsed == [["a", "b", "c"], ["a"], ["d"]]


def test_documents_are_stored_so_that_few_are_read_at_once(spark, scratch_dir):
    rows = [(f"{i}.json", at(1), DOC % i) for i in range(1000)]
    files(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/in/match_files.parquet")
    before = spark.conf.get(BATCH_ROWS)
    pipeline = CricketPipeline(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    pipeline.listing()
    for table in (pipeline.versions(), pipeline.raw()):
        stored = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in table.inputFiles()]
        groups = [part.row_group(i).num_rows for part in stored for i in range(part.num_row_groups)]
        assert sum(groups) == 1000 and max(groups) <= DOCUMENTS_AT_ONCE
    assert spark.conf.get(BATCH_ROWS) == before


def test_documents_are_stored_in_one_piece(spark, scratch_dir):
    files(spark, [(f"{i}.json", at(1), DOC % i) for i in range(100)]).write.parquet(f"{scratch_dir}/in/match_files.parquet")
    before = spark.conf.get(SPLIT_DOCUMENTS)
    table = CricketPipeline(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").raw()
    for path in table.inputFiles():
        columns = {column.path for column in pq.ParquetFile(path.removeprefix("file://")).schema}
        assert {c for c in columns if c.startswith("info.")} == {"info.value", "info.metadata"}
    assert spark.conf.get(SPLIT_DOCUMENTS) == before


def test_a_stage_folder_is_listed_once(spark, scratch_dir, monkeypatch):
    for i in range(3):
        with open(f"{scratch_dir}/{i}.json", "w") as out:
            out.write(DOC % i if i else "")
    listed, read_folder = [], landed.read_folder
    monkeypatch.setattr(landed, "read_folder", lambda *args: listed.append(args) or read_folder(*args))
    assert {r.stg_file_name for r in jobs.load_stage_folder(spark, scratch_dir).collect()} == {"1.json", "2.json"}
    assert len(listed) == 1


def test_arrays_and_objects_are_told_apart(spark):
    texts = ['[{"a": 1}, "x", 2, null, [true]]', "[]", '{"a": {"b": 1}, "c": "x", "d": [1]}', "{}", '"x"', "1", "true", "null"]
    value = F.parse_json("text")
    kinds = spark.createDataFrame([(t,) for t in texts], "text string").select(V.is_array(value), V.is_object(value))
    assert [tuple(r) for r in kinds.collect()] == [(True, False)] * 2 + [(False, True)] * 2 + [(False, False)] * 4
