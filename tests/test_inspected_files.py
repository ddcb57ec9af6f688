"""Tests for the intermediate copy of downloads written between validation and landing."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from flatledger.ingest.landing import inspected_downloads
from flatledger.sources.inputs import read_downloads


def test_inspected_downloads_use_zstd_compression(spark, odd_data):
    with inspected_downloads(read_downloads(spark, odd_data)) as inspected_df:
        footers = [
            pq.read_metadata(urlparse(file).path) for file in inspected_df.inputFiles()
        ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
