"""Reading landed files: schema drift across trip files, the zone CSV, suffix dispatch, listings."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripmart.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tripmart.sources.conform import read_trip_files, schema_drift
from tripmart.sources.zones import scan_zone_csv


def _write_trips(path: str, passenger, airport_name: str, vendor_type):
    # Two made-up trips; only the drifting columns matter here.
    table = pa.table(
        {
            "VendorID": pa.array([1, 2], vendor_type),
            "tpep_pickup_datetime": pa.array(pd.to_datetime(["2024-01-01 10:00", "2024-01-02 11:00"]), pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array(pd.to_datetime(["2024-01-01 10:10", "2024-01-02 11:30"]), pa.timestamp("us")),
            "passenger_count": passenger,
            "trip_distance": pa.array([1.5, float("nan")]),
            "store_and_fwd_flag": pa.array(["nan", "NaN"]),
            airport_name: pa.array([1.25, float("nan")]),
        }
    )
    pq.write_table(table, path)


def test_drifting_files_conform_by_name(spark, scratch_dir):
    a, b = os.path.join(scratch_dir, "a.parquet"), os.path.join(scratch_dir, "b.parquet")
    _write_trips(a, pa.array([1, None], pa.int64()), "Airport_fee", pa.int32())
    _write_trips(b, pa.array([2.5, float("nan")], pa.float64()), "airport_fee", pa.int64())
    raw = read_trip_files(spark, [b, a])
    assert raw.columns == RAW_TRIP_COLUMNS + ["source_file"]
    assert raw.schema["passenger_count"].dataType == RAW_TRIP_SCHEMA["passenger_count"].dataType
    rows = {(r.source_file, r.VendorID): r for r in raw.collect()}
    assert rows[("a.parquet", 1)].passenger_count == 1
    assert rows[("b.parquet", 1)].passenger_count == 3  # 2.5 rounds half away from zero
    assert rows[("b.parquet", 2)].passenger_count is None  # NaN
    assert rows[("b.parquet", 1)].Airport_fee == 1.25
    assert rows[("a.parquet", 2)].trip_distance is None
    assert rows[("a.parquet", 1)].store_and_fwd_flag is None
    assert rows[("a.parquet", 2)].store_and_fwd_flag == "NaN"
    drift = {(r.file_name, r.column_name): r for r in schema_drift(spark, [a, b]).collect()}
    assert drift[("b.parquet", "Airport_fee")].drift and drift[("b.parquet", "Airport_fee")].file_column == "airport_fee"
    assert drift[("a.parquet", "RatecodeID")].file_column is None and drift[("a.parquet", "RatecodeID")].drift
    assert not drift[("a.parquet", "tpep_pickup_datetime")].drift


def test_zone_csv_tokens_and_inference(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zones.csv")
    # A made-up lookup with padded, quoted, tokenised and non-ASCII cells.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        fh.write('1,"Manhattan","Alpha","Core"\n')
        fh.write('2,"Queens ","Bravo, East","Airport"\n')
        fh.write('3,"Unknown","N/A","N/A"\n')
        fh.write('4,"N/A","  Ça va  ",""\n')
        fh.write(',"queens","NULL","nan"\n')
    df = scan_zone_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "string", "string"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        (1, "Manhattan", "Alpha", "Core"),
        (2, "Queens ", "Bravo, East", "Airport"),
        (3, "Unknown", None, None),
        (4, None, "  Ça va  ", None),
        (None, "queens", None, None),
    ]


def test_upper_case_columns_and_folder_profile(spark, scratch_dir):
    from tripmart.operators.profiling import profile_folder
    from tripmart.sources.conform import upper_case_columns

    df = spark.createDataFrame([(1, "a")], "VendorID int, airport_fee string")
    assert upper_case_columns(df).columns == ["VENDORID", "AIRPORT_FEE"]
    with open(os.path.join(scratch_dir, "zones.csv"), "w", encoding="utf-8") as fh:
        fh.write("LocationID,Borough\n1,Queens\n2,NA\n")
    tmp = os.path.join(scratch_dir, "tmp")
    spark.range(4).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(scratch_dir, "ids.parquet"))
    rows = {(r.table_name, r.column_name): r for r in profile_folder(spark, scratch_dir).collect()}
    assert set(rows) == {("zones", "LocationID"), ("zones", "Borough"), ("ids", "id")}
    assert rows[("zones", "Borough")].null_count == 1 and rows[("zones", "LocationID")].data_type == "bigint"
    assert rows[("ids", "id")].row_count == 4


def test_layout_discovers_monthly_files(spark, scratch_dir):
    import datetime as dt

    from tripmart.jobs.layout import Layout, month_of

    for name in ("trips_2024-03.parquet", "trips_jan.parquet", "zones.csv"):
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(b"x")
    layout = Layout.discover(spark, scratch_dir, year=2024)
    assert [(f.name, f.period) for f in layout.trip_files] == [
        ("trips_jan.parquet", dt.date(2024, 1, 1)),
        ("trips_2024-03.parquet", dt.date(2024, 3, 1)),
    ]
    assert month_of("yellow_tripdata_2023-11.parquet") == dt.date(2023, 11, 1)
    with pytest.raises(ValueError):
        month_of("trips_latest.parquet", 2024)
