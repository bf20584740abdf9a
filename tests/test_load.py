"""Landing -> raw: version choice, document splitting, audit reasons, against the brute-force model."""

import json

import pytest

from lakestar import jobs
from lakestar.functions.json_diagnostics import diagnose

import model


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_raw_matches_equals_model(spark, request, which):
    src = request.getfixturevalue(which)
    got = jobs.raw_matches(spark, src).collect()
    want = model.raw_matches(src)
    assert len(got) == len(want)
    by_key = {(w["stg_file_name"], w["stg_file_row_number"]): w for w in want}
    for r in got:
        w = by_key[(r.stg_file_name, r.stg_file_row_number)]
        assert json.loads(r.meta) == w["meta"]
        assert json.loads(r.info) == w["info"]
        assert json.loads(r.innings) == w["innings"]
        assert r.stg_file_hashkey == w["stg_file_hashkey"]
        assert r.stg_modified_ts.replace(tzinfo=None) == w["stg_modified_ts"].replace(tzinfo=None)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_audit_status_and_reason(spark, request, which):
    src = request.getfixturevalue(which)
    got = {(r.file_name, r.last_modified.replace(tzinfo=None)): r for r in jobs.load_audit(spark, src).collect()}
    versions = model.read_landed(src)
    assert len(got) == len(versions)
    for (name, ts), content in versions.items():
        r = got[(name, ts.replace(tzinfo=None))]
        ok, reason, docs = model.loadable(content)
        assert r.status == ("loaded" if ok else "rejected")
        assert r.reason == reason
        assert r.documents == (len(docs) if ok else 0)
        if reason == "trailing_text":
            end = json.JSONDecoder().raw_decode(content.lstrip(" \t\r\n"))[1]
            offset = len(content) - len(content.lstrip(" \t\r\n")) + end
            while content[offset] in " \t\r\n":
                offset += 1
            assert r.error_line == content.count("\n", 0, offset) + 1
        if reason in ("syntax", "trailing_text"):
            assert r.error_line >= 1 and r.error_column >= 1
        else:
            assert r.error_line is None and r.error_column is None


def test_split_and_list_files(spark, small_dir):
    versions = model.read_landed(small_dir)
    current = {}
    for (name, ts), content in versions.items():
        if name not in current or ts > current[name][0]:
            current[name] = (ts, content)
    listed = {r.file_name: r for r in jobs.list_files(spark, small_dir).collect()}
    assert set(listed) == set(current)
    for name, (ts, content) in current.items():
        assert listed[name].size == len(content.encode("utf-8"))
        assert listed[name].content_md5 == model.md5(content)
        assert listed[name].versions == len({t for (n, t) in versions if n == name})
    split = jobs.split_documents(spark, small_dir).collect()
    want = []
    for name, (ts, content) in current.items():
        status, value = model.parse(content)
        if status == "ok":
            want += [(name, i + 1, d) for i, d in enumerate(model.documents(value))]
    assert sorted((r.file_name, r.file_row_number) for r in split) == sorted((n, i) for n, i, _ in want)
    docs = {(r.file_name, r.file_row_number): json.loads(r.document) for r in split}
    for n, i, d in want:
        assert docs[(n, i)] == d


def test_preview_unknown_file_is_empty(spark, small_dir):
    assert jobs.preview_file(spark, small_dir, "no/such/file.json").count() == 0


# Made-up broken texts for the diagnostic.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("", ("empty", None, None)),
        ("  \n\t", ("empty", None, None)),
        ('{"a": 1}', (None, None, None)),
        ('{"a": 1', ("syntax", 1, 8)),
        ('{"a": tru', ("syntax", 1, 10)),
        ('{"a": trux}', ("syntax", 1, 10)),
        ('{\n  "a": "unterminated', ("syntax", 2, 21)),
        ('{"a": 01}', ("syntax", 1, 8)),
        ('{"a": 1} x', ("trailing_text", 1, 10)),
        ('{"a": 1}\n\n  {"b": 2}', ("trailing_text", 3, 3)),
        ('{"a": 1, "a": 2}', ("duplicate_key", None, None)),
        ('{"a": {"b": 1, "b": 1}', ("syntax", 1, 23)),
        ('[1, 2,]', ("syntax", 1, 7)),
        ('{"k\\u00e9": 1, "ké": 2}', ("duplicate_key", None, None)),
    ],
)
def test_diagnose_positions(text, expected):
    assert diagnose(text) == expected


def test_profile_json_equals_model(spark, small_dir):
    got = {(r.path, r.kind): (r.documents, r.values) for r in jobs.profile_json(spark, small_dir).collect()}
    assert got == model.profile(model.raw_matches(small_dir))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_list_files_equals_sql(spark, request, which):
    import duckdb

    from lakestar.sources.landed import CURRENT_FILE_INVENTORY_SQL

    src = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW match_files AS SELECT * FROM read_parquet('{src}/match_files.parquet')")
    want = {
        (name, size, ts.timestamp(), md5, versions)
        for name, size, ts, md5, versions in con.execute(CURRENT_FILE_INVENTORY_SQL).fetchall()
    }
    got = {
        (r.file_name, r.size, r.last_modified.timestamp(), r.content_md5, r.versions)
        for r in jobs.list_files(spark, src).collect()
    }
    assert got == want
