"""Test CSV delivery parsing against Python's CSV reader. All malformed files are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.queries import lookups
from rollcall.session import settings
from rollcall.sources import csv_folders
from rollcall.sources.deliveries import get_accepted_records, get_quarantined_records
from tests import by_hand
from tests.support import bag, read_table, traffic

HEADER = b"TITLE,NAME,EMAIL\n"
CHUNKED_READ_OPTIONS = {"large_file_bytes": 0, "chunk_lines": 1}


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(params=["sample_folder", "dirty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sheet"),
    [
        (lookups.delivered_contractors, schemas.CONTRACTORS),
        (lookups.delivered_accounts, schemas.DIRECTORY),
        (lookups.delivered_baselines, schemas.BASELINE),
    ],
)
def test_records_match_python_csv_reader(spark, folder, query, sheet):
    actual_df = query(spark, folder)
    expected_records = by_hand.read_delivered_records(folder, sheet)
    assert bag(actual_df) == Counter(
        tuple(map(record.get, actual_df.columns)) for record in expected_records
    )


@pytest.mark.parametrize("chunk_lines", [1, 3])
def test_chunked_read_matches_whole_file_read(
    spark, dirty_folder, tmp_path, chunk_lines
):
    files = read_table(dirty_folder, schemas.DELIVERIES_TABLE)
    input_dir = write_files(
        tmp_path, {file["file_path"]: file["file_bytes"] for file in files}
    )
    sort_columns = ["file_path", "record_number"]
    whole_file_rows = (
        csv_folders.parse_folder(spark, input_dir).orderBy(sort_columns).collect()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        chunked_df = csv_folders.parse_folder(
            spark, input_dir, large_file_bytes=0, chunk_lines=chunk_lines
        )
    assert chunked_df.orderBy(sort_columns).collect() == whole_file_rows
    assert len({record.file_path for record in whole_file_rows}) == len(files)


@pytest.mark.parametrize("chunk_lines", [1, 2])
def test_chunked_read_matches_whole_file_read_with_malformed_quotes(
    spark, tmp_path, chunk_lines
):
    # Generate deliberately malformed CSV files.
    rng = random.Random(chunk_lines)
    fragments = [b'"', b'"', b'""', b",", b"\n", b"\r\n", b"a"]
    bodies = [
        b"".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(150)
    ]
    bodies.append(b'"a\nb",c,"d\ne,f,g\nh,i,j\n')
    files = {f"contractors/{n}.csv": HEADER + body for n, body in enumerate(bodies)}
    input_dir = write_files(tmp_path, files)
    chunked_df = csv_folders.parse_folder(
        spark, input_dir, large_file_bytes=0, chunk_lines=chunk_lines
    )
    whole_file_df = csv_folders.parse_folder(spark, input_dir)
    assert sorted(map(str, chunked_df.collect())) == sorted(
        map(str, whole_file_df.collect())
    )


@pytest.mark.parametrize("options", [{}, CHUNKED_READ_OPTIONS], ids=["whole", "chunks"])
def test_preserves_edge_case_values(spark, tmp_path, options):
    long_value = 'x""' * 400_000
    lines = [
        b'5" disk,#hash,back\\\r\n',
        b'"a\r\n\r\nb,""\n""c",",\n",\x80 \x92\n',
        b" \n\n",
        f'"{long_value}"\n'.encode(),
        b'"never closed,b\nlast',
    ]
    input_dir = write_files(tmp_path, {"contractors/a.CSV": HEADER + b"".join(lines)})
    parsed_df = csv_folders.parse_folder(spark, input_dir, **options)
    assert set(bag(get_accepted_records(parsed_df, schemas.CONTRACTORS))) == {
        ('5" disk', "#hash", "back\\"),
        ('a\r\n\r\nb,"\n"c', ",\n", "€ ’"),
        (" ", None, None),
        ('x"' * 400_000, None, None),
        ("never closed", "b", None),
        ("last", None, None),
    }


@pytest.mark.parametrize("options", [{}, CHUNKED_READ_OPTIONS], ids=["whole", "chunks"])
def test_quarantined_records_include_rejection_reason(spark, tmp_path, options):
    files = {
        "contractors/lång 100%+1.csv": HEADER + b"a,b,c\na,b,c,d\n",
        "contractors/headers.csv": b"name,TITLE\nx,y",
        "contractors/blank.csv": b"\r\n",
        "contractors/no thing.csv": b"",
        "invoices/other.csv": b"sum\n",
    }
    parsed_df = csv_folders.parse_folder(spark, write_files(tmp_path, files), **options)
    file_name = F.substring_index("file_path", "/", -1)
    quarantined_df = get_quarantined_records(parsed_df).select(
        file_name, "record_number", "reason", "missing_headers", "record"
    )
    assert set(bag(quarantined_df)) == {
        ("lång 100%+1.csv", 2, "too_many_fields", None, "a,b,c,d"),
        ("headers.csv", 0, "missing_columns", "EMAIL,NAME", "name,TITLE"),
        ("headers.csv", 1, "missing_columns", "EMAIL,NAME", "x,y"),
        ("blank.csv", 0, "empty", "EMAIL,NAME,TITLE", None),
        ("no thing.csv", 0, "empty", "EMAIL,NAME,TITLE", None),
        ("other.csv", 0, "unknown_kind", None, "sum"),
    }


def test_read_sheet_raises_on_missing_columns(spark, tmp_path):
    input_dir = write_files(tmp_path, {"list.csv": b"TITLE,NAME\na,b\n"})
    with pytest.raises(schemas.InputError, match="list.csv: missing_columns: EMAIL"):
        csv_folders.read_sheet(spark, input_dir, schemas.CONTRACTORS)


def test_large_file_content_is_not_shuffled(spark, tmp_path):
    rng = random.Random(0)
    records = [(f"line\n{n}", rng.randbytes(100).hex(), "e") for n in range(5000)]
    content = HEADER + "".join(f'"{a}",{b},{c}\n' for a, b, c in records).encode()
    input_dir = write_files(tmp_path, {"contractors/large.csv": content})
    with traffic(spark) as metrics:
        parsed_df = csv_folders.parse_folder(
            spark, input_dir, large_file_bytes=0, chunk_lines=1000
        )
        assert bag(get_accepted_records(parsed_df, schemas.CONTRACTORS)) == Counter(
            records
        )
    assert 0 < metrics["shuffled_bytes"] < len(content) / 10
