"""Flattening by path and structure profiles, on documents of any depth."""

import json

import pytest

from lakestar import jobs


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    rows = jobs.raw_matches(spark, small_dir).collect()
    return {(r.stg_file_name, r.stg_file_row_number): {c: json.loads(r[c]) for c in ("meta", "info", "innings")} for r in rows}


def _expected(documents, path):
    out = []
    for doc, value in documents.items():
        for name in path.split(".")[1:]:
            value = value.get(name) if isinstance(value, dict) else None
        if isinstance(value, dict) and value:
            out += [(*doc, None, k, json.dumps(v, sort_keys=True), f"{path}.{k}") for k, v in value.items()]
        elif isinstance(value, list) and value:
            out += [(*doc, i, None, json.dumps(v, sort_keys=True), f"{path}[{i}]") for i, v in enumerate(value)]
        else:
            out.append((*doc, None, None, None, None))
    return sorted(out, key=str)


@pytest.mark.parametrize("path", ["$", "$.info.officials", "$.info.teams", "$.info.city", "$.nothing", "$.info.nothing.more", "$.stg_file_name"])
def test_explode_path(spark, small_dir, documents, path):
    got = []
    for r in jobs.explode_path(spark, small_dir, path).collect():
        value = None if r.value is None else json.dumps(json.loads(r.value), sort_keys=True)
        got.append((r.stg_file_name, r.stg_file_row_number, r.pos, r.key, value, r.full_path))
    assert sorted(got, key=str) == _expected(documents, path)
