"""Tests for the CSV reader. All malformed and unusually quoted records are synthetic."""

import bz2
import gzip
import itertools
import random
import re

import pytest

from cardmart.functions.csv_fields import is_well_formed
from cardmart.sources.csv_files import MalformedRecordError, read_raw_csv
from cardmart.sources.deliveries import parse_records
from tests.builders import apply_rule, csv_record, delivery_lines, source_table
from tests.comparison import assert_same_rows

COLUMNS = ["a", "b", "c"]
EDGE_CASE_VALUES = [
    None,
    "",
    " padded ",
    "7",
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "\n\n",
    "cr\r\nlf",
    "\r",
    "back\\slash\\",
    "#hash",
    "nul\0",
    "\u0001",
    "é😀",
    '",\n"',
    "x" * 3000,
]
RECORD_LIKE_VALUE = "quoting\n1,2,3\n4,5,6\nabove"


def read(spark, directory, numbered=False, **files):
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    paths = [str(directory / f"{name}.csv") for name in files]
    return read_raw_csv(spark, paths, COLUMNS, numbered)


def to_csv_text(rows, line_end="\n", header=COLUMNS) -> str:
    return "".join(csv_record(row) + line_end for row in [header, *rows])


@pytest.mark.parametrize("extra", [[], [RECORD_LIKE_VALUE]])
def test_values_round_trip_across_input_splits(spark, tmp_path, settings, extra):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    rng = random.Random(5)
    rows = [tuple(rng.choices(EDGE_CASE_VALUES + extra, k=3)) for _ in range(150)] + [
        ("1", "2", "3")
    ] * 5
    assert_same_rows(read(spark, tmp_path, one=to_csv_text(rows)).collect(), rows)


def test_records_are_numbered_in_file_order(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 500})
    rows = [
        (str(n), RECORD_LIKE_VALUE if n % 7 == 0 else "x", None) for n in range(1, 201)
    ]
    second_csv = to_csv_text(rows[120:], "\r\n").removesuffix("\r\n")
    df = read(spark, tmp_path, numbered=True, b=second_csv, a=to_csv_text(rows[:120]))
    assert sorted(df.collect()) == [(int(row[0]), *row) for row in rows]


@pytest.mark.parametrize(
    "header", [["c1", "c2", "c3"], ["only one"], ["\ufeffa", "b\nb", "c"]]
)
def test_header_is_skipped_regardless_of_content(spark, tmp_path, header):
    rows = [("1", "2", "3"), ("a", "b", "c")]
    df = read(
        spark,
        tmp_path,
        one=to_csv_text(rows, header=header),
        none=to_csv_text([]),
        empty="",
    )
    assert sorted(df.collect()) == rows


def test_records_in_header_bucket_are_read_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardmart.sources.csv_files.LINE_BUCKETS", 5)
    rows = [(str(n), "x", None) for n in range(40)] + [
        ("a", "b", "c"),
        ("1", "two\nlines", "3"),
    ]
    assert_same_rows(read(spark, tmp_path, one=to_csv_text(rows)).collect(), rows)


@pytest.mark.parametrize("width", [1, 3])
def test_is_well_formed_matches_csv_grammar_for_all_short_strings(spark, width):
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product('é,"\r\n', repeat=n)
    ]
    record_pattern = re.compile(",".join(['("([^"]|"")*"|[^",\r\n]*)'] * width) + "\r?")
    expected = {text: bool(record_pattern.fullmatch(text)) for text in texts} | {
        None: None
    }
    assert (
        apply_rule(spark, lambda text: is_well_formed(text, width), expected)
        == expected
    )


@pytest.mark.parametrize("suffix, codec", [("gz", gzip), ("bz2", bz2)])
def test_reads_compressed_files(spark, tmp_path, settings, suffix, codec):
    settings({"spark.sql.files.maxPartitionBytes": 20_000})
    rows = [
        (n, str(n), "two\nlines" if n % 2 else "one", None) for n in range(1, 30_000)
    ]
    path = tmp_path / f"one.csv.{suffix}"
    path.write_bytes(
        codec.compress(to_csv_text(row[1:] for row in rows).encode(), compresslevel=1)
    )
    assert (
        sorted(read_raw_csv(spark, [str(path)], COLUMNS, numbered=True).collect())
        == rows
    )


@pytest.mark.parametrize(
    "bad", ["1,2", "1,2,3,4", "", '1,2,"open', '1,2"x",3', '1,"2"x,3']
)
def test_malformed_record_raises_with_file_and_line_number(spark, tmp_path, bad):
    with pytest.raises(MalformedRecordError, match="line 3 of .*one.csv"):
        read(spark, tmp_path, one=f"a,b,c\n1,2,3\n{bad}\n4,5,6\n")


def test_non_utf8_file_raises(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_bytes(to_csv_text([("1", "café", None)]).encode("latin-1"))
    with pytest.raises(MalformedRecordError, match="line 2"):
        read_raw_csv(spark, [str(path)], COLUMNS)


def test_delivery_records_are_parsed_strictly(spark):
    padding = "," * 9
    valid = [
        f'1,"",\\ {padding}\r',
        f'"a,""b""\n",,{padding}',
        f'"{"x" * 100_000}",,{padding}',
    ]
    malformed = [
        "",
        "1,2",
        f"1,2,3,{padding}",
        f'"open,,{padding}',
        f'a"b,,{padding}',
        f"1,,{padding}\r\r",
    ]
    lines_df = source_table(
        spark, "transaction_lines", delivery_lines("f.csv", valid + malformed)
    )
    parsed_df = parse_records(lines_df).orderBy("line_no")
    assert parsed_df.select("well_formed", "id", "date", "client_id").collect() == [
        (True, "1", "", "\\ "),
        (True, 'a,"b"\n', None, None),
        (True, "x" * 100_000, None, None),
        *[(False, None, None, None)] * len(malformed),
    ]


def test_reads_value_with_over_a_million_line_breaks(spark, tmp_path):
    rows = [("1", "\n" * 1_000_001, "3"), ("4", "5", "6")]
    assert sorted(read(spark, tmp_path, one=to_csv_text(rows)).collect()) == rows


@pytest.mark.parametrize("last", ["7,8,9", '7,8",9', '7",8,9', '7,"8",9\n"'])
def test_stray_quotes_raise_before_multiline_record_is_assembled(
    spark, tmp_path, monkeypatch, last
):
    monkeypatch.delattr("cardmart.sources.csv_files._join_pieces")
    with pytest.raises(MalformedRecordError, match="line 2 "):
        read(spark, tmp_path, one='a,b,c\n1,2,"3\n' + "4,5,6\n" * 50 + f"{last}\n")


@pytest.mark.parametrize("text", ["a,b,c\r1,2,3\r4,5,6\r", 'a,b,"c\n1,2,3\n'])
def test_unterminated_header_raises(spark, tmp_path, text):
    with pytest.raises(MalformedRecordError, match="line 1 "):
        read(spark, tmp_path, one=text)
