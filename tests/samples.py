"""Sample tables for the tests. All sales, names and malformed values are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flatledger import schemas, settings
from flatledger.schemas import RAW_COLUMNS

FORCE_SKEW_CONF = {settings.HOT_KEY_ROWS_KEY: "5", settings.BROADCAST_BYTES_KEY: "0"}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.PRICE_TYPE: pa.decimal128(38, 9),
}

TOWNS = [(1, "ALDER", "lakeside", True), (2, "BIRCH", "uplands", False)]
STOREYS = [(1, "01 TO 04", "Low"), (2, "05 TO 08", "High")]
EDGE_CASE_TOWNS = [
    *TOWNS,
    *TOWNS[:1],
    (3, "BIRCH", "lakeside", True),
    (3, "CÈDRE", None, None),
    (None, "DAMSON", "uplands", False),
    (4, None, "unzoned", False),
    (5, "ELDER", "lakeside", True),
]
EDGE_CASE_STOREYS = [
    *STOREYS,
    *STOREYS[1:],
    (3, "05 TO 12", None),
    (None, "09 TO 12", "High"),
    (4, "ROOFTOP", "High"),
    (5, "20 TO 17", "High"),
    (6, None, "Low"),
]

EDGE_CASE_VALUES = {
    "month": "2024-3; 2024-03\t;03/2021;2021-13;2021-00;2021-03-15;0000-01;0001-1;9999-12;2016-12;"
    "2017-01;2025-06;2025-07;+2021-03;2021-03\xa0;２０２１-03;2021",
    "town": "alder; ALDER;ALDR;ELDR;CEDRE;cèdre;CÈDRE;DAMSON;NOWHERE;ALDER\xa0",
    "flat_type": "4 room;4-ROOM;STUDIO",
    "block": "01;1a;1|A; ",
    "street_name": 'OAK RD;oak road ;OAK ROAB;OK ROAB;K RAB;A|OAK ROAD;ELM "WAY", EAST;ELM\nWAY;NA',
    "storey_range": "01 TO 05;03 TO 06;9 TO 12;05 to 08;08 TO 05; 05 TO 08;GROUND;01 TO 999999",
    "floor_area_sqm": "90.00;9e1;+90;.5;90.;-90;0;-0;NaN;inf;1e999;90d;0x5A;90 sqm;90,5; 90 ;60.3",
    "flat_model": "courtyard;庭院;🏠",
    "lease_commence_date": "1990.0;'90; 1990;+1990;-5;1e3;99999999999999999999",
    "remaining_lease": "1 year 3 months;9 months;61;61.5 years;61 YEARS;74 years 12 months;"
    "29 years 11 months;99999999999999999999 years;60 years 99999999999999999999 months",
    "resale_price": "0;-400000;4.5e5;450000.0;450,000;$450000;4500000;45000;1e29;1e-20;NaN;"
    "399999.9999999995;450000.5; 450000 ;600000;800000",
}


def make_sale(**overrides: str | None) -> dict[str, str | None]:
    """Return a valid raw sale record with the given overrides applied."""
    return {
        "month": "2024-03",
        "town": "ALDER",
        "flat_type": "4 ROOM",
        "block": "1",
        "street_name": "OAK ROAD",
        "storey_range": "01 TO 04",
        "floor_area_sqm": "90",
        "flat_model": "Courtyard",
        "lease_commence_date": "1990",
        "remaining_lease": "65 years",
        "resale_price": "450000",
    } | overrides


def make_csv_text(
    rows: Iterable[dict], header: Sequence[str] = RAW_COLUMNS, **dialect: object
) -> str:
    """Serialize rows to a CSV string with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[dict | tuple], columns: dict[str, str]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using the given column types."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], **columns: str
) -> DataFrame:
    """Build a DataFrame from rows, defaulting to the raw snapshot schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, columns or schemas.SNAPSHOT_SCHEMA)
    )


def write_input_tables(
    data_dir: Path,
    snapshot: Iterable[dict] = (),
    archive: dict[date, list[dict]] | None = None,
    downloads: Iterable[tuple[date, str]] = (),
    towns: Iterable[tuple] = TOWNS,
    storeys: Iterable[tuple] = STOREYS,
    enquiries: Iterable[dict] = (),
) -> str:
    """Write all input tables to a data directory as Parquet and return its path."""
    archive_rows = [
        {"snapshot_date": day, **row}
        for day, rows in (archive or {}).items()
        for row in rows
    ]
    download_rows = [(file_id, *file) for file_id, file in enumerate(downloads)]
    enquiry_rows = [
        {"enquiry_id": enquiry_id, **enquiry}
        for enquiry_id, enquiry in enumerate(enquiries)
    ]
    tables = {
        "resale_snapshot": make_arrow_table(snapshot, schemas.SNAPSHOT_SCHEMA),
        "resale_archive": make_arrow_table(archive_rows, schemas.ARCHIVE_SCHEMA),
        "resale_downloads": make_arrow_table(download_rows, schemas.DOWNLOADS_SCHEMA),
        "town_lookup": make_arrow_table(towns, schemas.TOWN_LOOKUP_SCHEMA),
        "storey_lookup": make_arrow_table(storeys, schemas.STOREY_LOOKUP_SCHEMA),
        "price_enquiries": make_arrow_table(enquiry_rows, schemas.ENQUIRIES_SCHEMA),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_download_files(data_dir: Path, day: date, texts: Iterable[str]) -> None:
    """Add individual CSV files to the downloads partition for the given day."""
    partition_dir = data_dir / "resale_downloads" / f"snapshot_date={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    for index, text in enumerate(texts, start=len(list(partition_dir.iterdir()))):
        temp_file = partition_dir / f"_{index}.csv"
        temp_file.write_bytes(text.encode())
        temp_file.rename(partition_dir / f"{index}.csv")


def make_edge_case_tables(seed: int) -> dict[str, object]:
    """Return :func:`write_input_tables` kwargs for a small dataset with many ties and bad values."""
    rng = Random(seed)
    snapshots = [[_random_edge_case_sale(rng) for _ in range(900)] + [make_sale()] * 60]
    for _ in range(4):
        snapshots.append(_make_next_snapshot(snapshots[-1], rng))
    truncated = snapshots[1][:300]
    days = [date(2025, 2, 28), date(2025, 4, 11), date(2025, 6, 28), date(2025, 6, 29)]
    return {
        "snapshot": snapshots[4],
        "archive": dict(
            zip(days, [snapshots[0], truncated, snapshots[2], snapshots[3]])
        ),
        "downloads": [
            *(
                (days[1], file)
                for file in _make_edge_case_files(snapshots[2][-200:], rng)
            ),
            (days[2], ""),
            *(
                (days[3], file)
                for file in _make_edge_case_files(snapshots[3][-260:], rng)
            ),
        ],
        "towns": EDGE_CASE_TOWNS,
        "storeys": EDGE_CASE_STOREYS,
        "enquiries": [_random_edge_case_enquiry(rng) for _ in range(200)],
    }


def _random_edge_case_value(column: str, rng: Random) -> str | None:
    return rng.choice([None, "", *EDGE_CASE_VALUES[column].split(";")])


def _random_edge_case_sale(rng: Random) -> dict[str, str | None]:
    row = make_sale(
        month=f"{rng.choice([2017, 2019, 2023, 2024, 2024, 2025])}-{rng.randint(1, 8):02d}",
        town=rng.choice(["ALDER", "ALDER", "BIRCH"]),
        flat_type=rng.choice(["3 ROOM", "4 ROOM", "4 ROOM"]),
        block=rng.choice("123"),
        street_name=rng.choice(["OAK ROAD", "OAK ROAD", "ELM WAY"]),
        storey_range=rng.choice(["01 TO 04", "05 TO 08", "09 TO 12"]),
        floor_area_sqm=str(rng.randrange(80, 101, 5)),
        lease_commence_date=rng.choice(["1990", "1991"]),
        remaining_lease=f"{rng.randint(55, 80)} years {rng.randint(0, 2):02d} months",
        resale_price=str(rng.randrange(380_000, 520_000, 5_000)),
    )
    return row | {
        name: _random_edge_case_value(name, rng) for name in row if rng.random() < 0.07
    }


def _make_next_snapshot(rows: list[dict], rng: Random) -> list[dict]:
    """Randomly delete, update, duplicate and insert rows, including some with colliding hashes."""
    next_rows = []
    for row in rows:
        column = rng.choice([*RAW_COLUMNS[5:], "resale_price"])
        corrected = row | {column: _random_edge_case_value(column, rng)}
        next_rows += rng.choices([[row], [], [corrected], [row, row]], [85, 4, 8, 3])[0]
    colliding = [
        make_sale(flat_model=None),
        make_sale(flat_model=""),
        make_sale(block="1|A"),
        make_sale(street_name="A|OAK ROAD"),
        make_sale(month="2024-03|", town="ALDER"),
        make_sale(town="|ALDER"),
        dict.fromkeys(RAW_COLUMNS),
    ]
    return (
        next_rows
        + rng.choices(colliding, k=8)
        + [_random_edge_case_sale(rng) for _ in range(20)]
    )


def _make_edge_case_files(rows: list[dict], rng: Random) -> list[str]:
    shuffled_columns = rng.sample([*RAW_COLUMNS, "remark"], 12)
    header = ",".join(RAW_COLUMNS)
    return [
        make_csv_text(rows[0::3]),
        "\ufeff"
        + make_csv_text(rows[1::3], shuffled_columns, quoting=csv.QUOTE_ALL).rstrip(),
        "\n" + make_csv_text(rows[2::3], lineterminator="\n\n"),
        f'{header},town\n2024-03,ALDER\n,,\n""\n \n"NA",null,a"b,"c"d,e\\,"f\r\ng",,,,,,BIRCH\n',
        header,
        "\r\n",
        make_csv_text(rows[:2], RAW_COLUMNS[2:]),
        make_csv_text(rows[:2]) + "," * 11,
        make_csv_text(rows[:2]) + '2024-03,"ALDER""\n',
    ]


def _random_edge_case_enquiry(rng: Random) -> dict[str, object]:
    sale = _random_edge_case_sale(rng)
    enquiry = {
        "asked_on": date(
            rng.choice([2018, 2023, 2024, 2025, 2025]), rng.randint(1, 12), 28
        ),
        **{name: sale[name] for name in ("town", "street_name", "flat_type")},
        "floor_area_sqm": rng.choice(
            [87.5, 87.5, 90, 95, 40, 1e18, 0, -1, float("nan")]
        ),
        "storey": rng.choice([1, 7, -3, 10**15]),
        "remaining_lease_years": rng.choice([60, 75, 0, -5]),
        "budget": rng.choice([0, 400_000, 450_000, 460_000, 2**62]),
    }
    return enquiry | {name: None for name in enquiry if rng.random() < 0.07}
