"""Recovering staged rows from stored files, against plain Python."""

from __future__ import annotations

import math
import re

import pytest

from framewise.functions.parsing import NUMBER_PATTERN
from framewise.plans import loading, queries as q
from framewise.schemas import CLEAN_SCHEMA
from framewise.sources.csv_records import csv_records
from framewise.sources.staging_files import STAGING_DIR, staging_records

from compare import _key


def plain_records(content: bytes) -> list[list[bytes]]:
    """Records and their fields, byte by byte."""
    out, fields, field, inside = [], [], b"", False
    for n in range(len(content) + 1):
        c = content[n: n + 1]
        if c == b'"':
            inside = not inside
        if not c or c == b"\n" and not inside:
            if fields or field:
                out.append([*fields, field])
            fields, field = [], b""
        elif c == b"," and not inside:
            fields, field = [*fields, field], b""
        else:
            field += c
    return out


def plain_value(raw: bytes, kind: str):
    text = raw.decode("utf-8", "replace")
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1].replace('""', '"')
    if text == "\\N":
        return None
    if kind == "int":
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text) + 0.5) < 2**31 else None
    if kind == "double":
        number = text.strip(" ")
        return float(number) if re.match(NUMBER_PATTERN.replace(r"\z", r"\Z"), number) and math.isfinite(float(number)) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_recovered_staging_against_plain_python(spark, request, scratch, which):
    folder = request.getfixturevalue("small_dir" if which == "sf0.001" else "odd_dir")
    files = spark.read.parquet(f"{folder}/staging_files.parquet")
    rows, broken = [], []
    for r in files.collect():
        name = r["path"].removeprefix(STAGING_DIR)
        if name == r["path"] or "/" in name or name[0] in "_.":
            continue
        for fields in plain_records(bytes(r["content"])):
            if len(fields) == len(CLEAN_SCHEMA):
                rows.append(tuple(plain_value(f, c.dataType.simpleString()) for f, c in zip(fields, CLEAN_SCHEMA)))
            else:
                broken.append((r["path"], b",".join(fields).decode("utf-8", "replace")))
    found = loading.recover_staging(files, f"{scratch}/staging", f"{scratch}/quarantine")
    assert found.schema == CLEAN_SCHEMA and rows and broken
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(rows, key=_key)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/quarantine").collect())) == sorted(broken)
    assert len(rows) + len(broken) == sum(r["rows"] for r in q.run_staging_inventory(spark, folder).collect())
    # A large file read in many small ranges has the same records.
    small = staging_records(files, range_bytes=700).collect()
    assert sorted(map(str, small)) == sorted(map(str, staging_records(files).collect()))


# Made-up files: quotes and line feeds at every place where a range may end.
ODD = [b"", b"\n\n", b"a,b", b"a,b\n", b'"x\ny",1\n2,"',
       b'a,"q""\n""z"\n\n,\nlong' + b"g" * 30 + b',"1\n\n\n2"\nbroken\n"un\nclosed,1\n2,3']


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_ranges_of_any_size_find_the_same_records(spark, size):
    files = spark.createDataFrame([(str(n), c) for n, c in enumerate(ODD)] + [("none", None)], "path string, content binary")
    want = [(str(n), f) for n, c in enumerate(ODD) for f in plain_records(c)]
    found = csv_records(files, 2, range_bytes=size).collect()
    got = [(r["path"], [bytes(f) for f in r["fields"]] if r["fields"] is not None else [bytes(r["record"])]) for r in found]
    assert sorted(got) == sorted((p, f if len(f) == 2 else [b",".join(f)]) for p, f in want)
