"""Tests that dictionary encoding and ID packing round-trip without data loss."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from flatledger import settings
from flatledger.functions.identity import unpack_id, pack_id
from flatledger.operators.codes import Codebook, join_dictionary_encoded
from flatledger.operators.copies import per_distinct_row
from flatledger.operators.skew import task_count
from flatledger.sources.workspace import measured
from tests.conftest import create_session_with_conf


@pytest.fixture
def large(spark):
    thresholds = {
        settings.LARGE_TABLE_ROWS_KEY: "1000",
        settings.HOT_KEY_ROWS_KEY: "500",
        settings.BROADCAST_BYTES_KEY: "40000",
    }
    return create_session_with_conf(spark, thresholds)


def collect_as_hex(df):
    return df.selectExpr(
        *(f"hex(string({name})) AS {name}" for name in df.columns)
    ).collect()


def test_dictionary_and_non_dictionary_values_round_trip(large):
    # The invalid UTF-8 strings are synthetic test data.
    towns_sql = "array('ALDER', '', NULL, 'É|', string(X'C3'), string(X'FF'), repeat('long', 50))"
    df = large.range(2100).selectExpr(
        f"{towns_sql}[int(id % 7)] AS town",
        "array(0D, -0D, double('NaN'), 60.3D, NULL)[int(id % 5)] AS area",
        "CAST(id % 3 / 7 AS decimal(38,9)) AS price",
        f"DATE'{date.max}' - int(id % 2) AS day",
    )
    codebook = Codebook.of(df)
    encoded_df = codebook.encoded(df)
    assert encoded_df.select(*map(count, df.columns)).first() == (300, 840, 700, 0)
    assert collect_as_hex(codebook.decoded(encoded_df)) == collect_as_hex(df)


def test_values_with_colliding_hashes_round_trip(large):
    candidates_df = large.range(400_000).selectExpr("md5(string(id)) AS text")
    by_hash_df = candidates_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, first, second = by_hash_df.where("a < b").first()
    df = large.range(2000).selectExpr(f"IF(id % 2 = 0, '{first}', '{second}') AS text")
    codebook = Codebook.of(df)
    assert (
        codebook.slots
        and codebook.decoded(codebook.encoded(df)).collect() == df.collect()
    )


def test_pack_id_round_trips_any_string(spark):
    hex_digest = "0123456789abcdef" * 2
    ids = [
        f"{hex_digest}-12",
        hex_digest,
        f"{hex_digest}-é",
        hex_digest.upper(),
        hex_digest[1:],
        "\x01é",
        "",
        None,
    ]
    df = spark.createDataFrame(zip(ids), "id string").withColumn("short", pack_id("id"))
    assert len(df.first().short) == 20
    assert [text for (text,) in df.select(unpack_id("short")).collect()] == ids


def test_large_table_aggregation_bounds_partition_size(large):
    df = large.range(16_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS block", "'ALDER' AS town"
    )
    grouped_df = per_distinct_row(df, count("*").alias("copies"), keys=df.columns)
    actual = grouped_df.withColumn("task", spark_partition_id()).toPandas()
    assert dict(zip(actual.block, actual.copies)) == {-1: 8000} | dict.fromkeys(
        range(1, 16000, 2), 1
    )
    assert len(actual) == 8001 and set(actual.town) == {"ALDER"}
    assert actual.task.value_counts().max() <= 500


@pytest.mark.parametrize("rows", [10**7, 10**9, 10**11])
def test_rows_per_task_stay_bounded_as_table_grows(spark, rows):
    assert rows / task_count(spark, rows) <= 3_000_000


def test_dictionary_encoded_join_matches_plain_join(large):
    df = large.range(4000).selectExpr("id", "string(id % 3) AS town")
    lookup = measured(large.range(0, 6000, 2).selectExpr("id", "-id AS found"))
    joined_df = join_dictionary_encoded(df, lookup, ["id"])
    assert not lookup.fits_broadcast
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup.rows, "id", "left").collect()
    )


def test_stored_hash_compresses_to_near_sixteen_bytes(spark, store):
    hashes_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    store.replace("hashes", hashes_df)
    files = Path(store.current("hashes")).glob("*.parquet")
    assert 16 < sum(file.stat().st_size for file in files) / 20_000 < 22


def test_encodes_high_cardinality_column_of_large_table(spark):
    df = spark.range(3_000_000).selectExpr(
        "'ROAD ' || id % 15000 AS street", "'ALDER' AS town"
    )
    codebook = Codebook.of(df)
    streets_df = spark.range(15_000).selectExpr(
        "'ROAD ' || id AS street", "'ALDER' AS town"
    )
    encoded_df = codebook.encoded(streets_df)
    assert encoded_df.where("street IS NOT NULL OR town IS NOT NULL").count() < 1000
    assert codebook.decoded(encoded_df).collect() == streets_df.collect()


def test_dictionaries_over_broadcast_limit_keep_most_frequent_values(large):
    street_sql = "IF(id % 2 = 0, 'OAK ROAD', 'ROAD ' || id % 4000) AS street"
    df = large.range(16_000).selectExpr(street_sql, "'ALDER' AS town")
    codebook = Codebook.of(df)
    encoded_df = codebook.encoded(df)
    assert encoded_df.where("street = 'OAK ROAD' OR town IS NOT NULL").isEmpty()
    assert all(entries.fits_broadcast for entries in codebook.entries.values())
    assert codebook.decoded(encoded_df).collect() == df.collect()
