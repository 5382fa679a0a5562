"""Test both CSV readers against Python's csv module. All file contents, valid or malformed, are synthetic."""

import csv
import hashlib
import io
import random

import pytest

from latelane.queries import uploads as upload_queries
from latelane.sources.schemas import SOURCES
from tests.support import assert_rows, make_table_df, read_rows

HEADER = b"seller_id,seller_city,seller_state"
VALIDATION_CASES = {
    HEADER + b"\na,b,c": "ok",
    b"\xef\xbb\xbf" + HEADER + b"\r\n\r\na\r\n": "ok",
    b'\xef\xbb\xbf"seller_state","seller_id",seller_city,_n\xc3\xa9e2\n"a,b,c,d,e\n,,,,"': "ok",
    HEADER + b",\xc3\xa9,\xc3\x89\n ": "ok",
    HEADER + b'\n""\n': "ok",
    HEADER + b"\n\xe9": "bad_encoding",
    HEADER + b"\n\xed\xa0\x80": "bad_encoding",
    b"bad header\xc3": "bad_encoding",
    b"": "bad_header",
    b"\xef\xbb\xbf": "bad_header",
    b"\n" + HEADER + b"\na": "bad_header",
    HEADER + b",\na": "bad_header",
    HEADER + b",__\na": "bad_header",
    HEADER + b",a b\na": "bad_header",
    HEADER + b",SELLER_ID\na": "bad_header",
    b"Seller_id,seller_city,seller_state\na,b,c,d": "missing_column",
    HEADER + b"\na,b,c\na,b,c,": "long_record",
    HEADER + b'\r\n"a",b,"c\n",d\r\n': "long_record",
    HEADER: "no_records",
    HEADER + b"\r\n\r\n\n": "no_records",
}
TEXT_FRAGMENTS = [
    "NA",
    "null",
    '""',
    '\\"',
    "\r\n",
    *'a ,"\\\n\t#\0\xe9\N{PACKAGE}\N{LINE SEPARATOR}\N{BYTE ORDER MARK}',
]


def random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))


def random_csv_file(rng, source):
    """Generate valid CSV in a random dialect, with shuffled, missing and extra columns, short rows and blank lines."""
    header = [
        column
        for column in source.columns
        if column in source.required or rng.random() < 0.7
    ]
    header += ["extra"] * rng.randint(0, 1)
    rng.shuffle(header)
    line_sep = rng.choice(["\n", "\r\n"])
    quote_all = rng.random() < 0.3

    def format_row(values):
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if quote_all or set(value) & set('",\r\n')
                else value
            )
            for value in values
        )

    lines = [format_row(header), format_row(["first"] * len(header))]
    for _ in range(rng.randint(0, 30)):
        num_fields = len(header) if rng.random() < 0.8 else rng.randrange(len(header))
        lines.append(format_row([random_text(rng) for _ in range(num_fields)]))
    return (
        rng.choice(["", "\ufeff"]) + line_sep.join(lines) + rng.choice(["", line_sep])
    ).encode()


def parse_csv_records(content, source):
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        [record.get(column) or None for column in source.columns] for record in reader
    ]


def make_uploads_df(spark, name, contents):
    rows = [
        {"file_name": str(i), "source_name": name, "content": content}
        for i, content in enumerate(contents)
    ]
    return make_table_df(spark, "csv_files", rows)


def write_export_folder(tmp_path, name, contents):
    parts_dir = tmp_path / "an export" / f"{name}.csv"
    parts_dir.mkdir(parents=True)
    for i, content in enumerate(contents):
        (parts_dir / f"part [{i}] 100%.csv").write_bytes(content)
    return str(parts_dir.parent)


def test_sample_uploads_match_python_csv_parser(spark, sample):
    files = read_rows(sample, "csv_files")
    verdicts = {
        row.file_name: row.verdict
        for row in upload_queries.csv_file_check(spark, sample).collect()
    }
    records = {
        file["file_name"]: parse_csv_records(
            file["content"], SOURCES[file["source_name"]]
        )
        for file in files
        if verdicts[file["file_name"]] == "ok"
    }
    assert len(files) / 2 < len(records) < len(files)
    source_by_file = {file["file_name"]: file["source_name"] for file in files}
    expected_rows = [
        (source_by_file[name], name, row)
        for name, rows in records.items()
        for row in rows
    ]
    assert_rows(upload_queries.csv_ingest(spark, sample).collect(), expected_rows)
    record_counts = {name: len(rows) for name, rows in records.items()}
    expected_manifest = [
        (
            name,
            source,
            len(content),
            hashlib.sha256(content).hexdigest(),
            record_counts.get(name),
        )
        for name, source, content in map(dict.values, files)
    ]
    assert_rows(
        upload_queries.source_manifest(spark, sample).collect(), expected_manifest
    )
