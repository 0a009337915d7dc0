"""Check that CSV round trips are lossless and that malformed input is rejected."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest

from scorewright import Store, load_tables, schema
from scorewright.plans.exchange import csv_round_trip, import_csv
from tests.support import (
    arrow_rows,
    assert_same_rows,
    with_sequential_ids,
    sql_rows,
    write_tables,
)


def assert_round_trip(spark, data_dir, output_dir):
    csv_round_trip(spark, data_dir, str(output_dir))
    imported = load_tables(spark, str(output_dir / "imported"))
    for table in schema.STORED_TABLES:
        rows = arrow_rows(imported.table(table.name).toArrow())
        assert_same_rows(rows, sql_rows(data_dir, f"FROM {table.name}"))


def write_csv(csv_dir, **csv_by_table):
    for table in schema.STORED_TABLES:
        (csv_dir / table.name).mkdir(parents=True)
        text = csv_by_table.get(table.name, ",".join(table.columns) + "\n")
        (csv_dir / table.name / "rows.csv").write_bytes(text.encode())
    return str(csv_dir)


def test_round_trip_preserves_all_tables(spark, awkward_dir, tmp_path):
    assert_round_trip(spark, awkward_dir, tmp_path)


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    # Synthetic strings that stress the CSV parser, placed in both a middle and a last column.
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "\N{BYTE ORDER MARK}",
        "a",
    ]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts.append('"x\r\n' * 400_000)
    data_dir = write_tables(
        tmp_path / "in",
        prompts=with_sequential_ids(
            (text, "code", None, datetime(1, 1, 1)) for text in texts
        ),
        evaluation_criteria=with_sequential_ids(
            ("name", text) for text in [*texts, None]
        ),
    )
    assert_round_trip(spark, data_dir, tmp_path / "out")


def test_import_parses_database_export(spark, tmp_path):
    prompts_csv = (
        "prompt_id,prompt_text,category,difficulty_level,created_at\n"
        '1,"a, ""b""","",,2025-01-02 03:04:05\n'
        "2,NULL,code,easy,2025-01-02 03:04:05.12\n"
    )
    import_csv(
        spark, write_csv(tmp_path / "csv", prompts=prompts_csv), str(tmp_path / "store")
    )
    assert_same_rows(
        arrow_rows(load_tables(spark, str(tmp_path / "store")).prompts.toArrow()),
        [
            (1, 'a, "b"', "", None, datetime(2025, 1, 2, 3, 4, 5)),
            (2, "NULL", "code", "easy", datetime(2025, 1, 2, 3, 4, 5, 120_000)),
        ],
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    [
        "criteria_id,criteria_name,description\nseven,truth,\n",
        "criteria_id,criteria_name,description\n1,truth\n",
        "criteria_id,criteria_name,description\n1,truth,a,b\n",
        "criteria_id,description,criteria_name\n1,,truth\n",
    ],
)
def test_import_fails_on_schema_mismatch(spark, tmp_path, body):
    csv_dir = write_csv(tmp_path / "csv", evaluation_criteria=body)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        import_csv(spark, csv_dir, str(tmp_path / "store"))
    assert Store(spark, str(tmp_path / "store")).tables == {}
