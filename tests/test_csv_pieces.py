"""Tests that a CSV file yields the same rows and validation status read whole or in splits."""

from random import Random

import pytest

from flatledger.ingest.landing import land_csv_snapshots, validate_csv_downloads
from flatledger.ingest.merging import get_main_table
from flatledger.plans.daily import ingest_day
from flatledger.schemas import RAW_COLUMNS
from flatledger.sources.csv_pieces import LINES_PER_PIECE_KEY
from flatledger.sources.inputs import read_download_pieces
from flatledger.sql import equivalent_sql
from tests.comparison import assert_same_rows, connect
from tests.conftest import create_session_with_conf
from tests.samples import (
    make_csv_text,
    make_edge_case_tables,
    make_sale,
    write_input_tables,
    write_download_files,
)
from tests.test_daily_run import MONDAY, TUESDAY

HEADER = ",".join(RAW_COLUMNS)


def create_small_split_session(spark, lines):
    return create_session_with_conf(
        spark, {LINES_PER_PIECE_KEY: lines, "spark.sql.files.maxPartitionBytes": "2k"}
    )


def make_edge_case_csv_files():
    """Return synthetic CSV contents with arbitrary sequences of quotes and line breaks."""
    rng = Random(3)
    tokens = ['"', '"', ',"', '""', ",", "\n", "\n", "\r\n", "\r", "é", "x", "\ufeff"]
    fuzzed_texts = [
        f"{HEADER}\n{''.join(rng.choices(tokens, k=n))}" for n in [80] * 12 + [3000] * 4
    ]
    return [
        *(text for _, text in make_edge_case_tables(seed=1)["downloads"][:10]),
        *fuzzed_texts,
        f'\ufeff\n\n\n"re\n\nmark",{HEADER}\n"a' + "\n" * 5000 + '",2024-03\r',
        f"{HEADER}\n2024-03\r",
        make_csv_text([make_sale()] * 60) + "," * 11 + '\n"open',
    ]


@pytest.mark.parametrize("lines", [1, 7])
def test_split_reads_match_whole_file_rows_and_validation(spark, tmp_path, lines):
    texts = make_edge_case_csv_files()
    write_download_files(tmp_path / "loose", MONDAY, texts)
    connection = connect(
        write_input_tables(
            tmp_path / "packed", downloads=[(MONDAY, text) for text in texts]
        )
    )
    session = create_small_split_session(spark, lines)
    csv_dir = str(tmp_path / "loose")

    expected_rows = connection.sql(
        equivalent_sql()["land_csv_snapshots"]
    ).to_arrow_table()
    assert_same_rows(land_csv_snapshots(session, csv_dir).toArrow(), expected_rows)
    expected_checks = connection.sql(
        equivalent_sql()["validate_csv_downloads"]
    ).to_arrow_table()
    actual_checks = validate_csv_downloads(session, csv_dir).toArrow()
    assert_same_rows(actual_checks.drop("file_id"), expected_checks.drop("file_id"))


def test_truncated_large_file_lands_no_rows(spark, store, tmp_path):
    valid_csv = make_csv_text([make_sale(block="1\nA")] * 100) + "2024-03,ALDER\n"
    write_download_files(tmp_path, MONDAY, [valid_csv + '2024-03,,,,,,,,,,"45', ""])
    write_download_files(tmp_path, TUESDAY, [valid_csv])
    session = create_small_split_session(spark, 16_384)
    data_dir = str(tmp_path)
    assert read_download_pieces(session, data_dir, TUESDAY).count() > 3

    assert ingest_day(session, data_dir, store.folder, MONDAY) == 0
    rejected_df = spark.read.parquet(
        store.current(f"unusable_files/snapshot_date={MONDAY}")
    )
    assert sorted(row.status for row in rejected_df.collect()) == [
        "empty",
        "open_quote",
    ]
    assert ingest_day(session, data_dir, store.folder, TUESDAY) == 101
    block_counts_df = get_main_table(store).read().groupBy("block").count()
    assert dict(block_counts_df.collect()) == {"1\nA": 100, None: 1}
