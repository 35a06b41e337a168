"""DuckDB statements that state, independently of Spark, what the jobs return.

They run over the landing folder's tables registered as views under their own
names (trips_jan, trips_feb, zone_lookup, landing_files). The test suite runs
each job in Spark and the matching statement in DuckDB and compares the rows.
"""

from __future__ import annotations

from tripmart.functions.nulls import MISSING_VALUE_TOKENS
from tripmart.schemas import RAW_TRIP_FIELDS


def _isnan(c: str) -> str:
    # The text round trip keeps DuckDB from folding isnan() to false from Parquet statistics.
    return f"isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _raw_select(table: str, markers: bool) -> str:
    cols = []
    for name, dtype in RAW_TRIP_FIELDS:
        kind = dtype.simpleString()
        if kind == "bigint":
            cols.append(f"CAST(round({_nan_null(name)}) AS BIGINT) AS {name}")
        elif kind == "double":
            cols.append(f"{_nan_null(name) if markers else f'CAST({name} AS DOUBLE)'} AS {name}")
        elif kind == "string":
            expr = f"CASE WHEN {name} IN ('nan', 'NaT') THEN NULL ELSE {name} END" if markers else name
            cols.append(f"{expr} AS {name}")
        else:
            cols.append(f"CAST({name} AS TIMESTAMP) AS {name}")
    return f"SELECT '{table}.parquet' AS file_name, " + ", ".join(cols) + f" FROM {table}"


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_tokens()}) THEN NULL ELSE {c} END"


RAW_TRIPS_CTE = f"""raw AS (
  {_raw_select("trips_jan", True)}
  UNION ALL
  {_raw_select("trips_feb", True)}
)"""

CONFORMED_TRIPS_CTE = f"""conformed AS (
  {_raw_select("trips_jan", False)}
  UNION ALL
  {_raw_select("trips_feb", False)}
)"""

RAW_ZONES_CTE = f"""raw_zones AS (
  SELECT CAST(round(TRY_CAST({_tok("LocationID")} AS DOUBLE)) AS BIGINT) AS LocationID,
         {_tok("Borough")} AS Borough, {_tok("Zone")} AS Zone, {_tok("service_zone")} AS service_zone
  FROM zone_lookup
)"""

_KEY = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount"
_ORDER = (
    "passenger_count, trip_distance, RatecodeID, payment_type, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, congestion_surcharge"
)
_ORDER_NL = ", ".join(f"{c} ASC NULLS LAST" for c in _ORDER.split(", "))

MODELS_CTE = f"""{RAW_TRIPS_CTE},
{RAW_ZONES_CTE},
valid AS (
  SELECT * FROM raw WHERE trip_distance > 0 AND fare_amount > 0 AND passenger_count > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER_NL}) AS row_num FROM valid
),
staged AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
         RatecodeID AS rate_code_id, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra AS extra_charge,
         mta_tax, tip_amount, tolls_amount, total_amount, congestion_surcharge
  FROM ranked WHERE row_num = 1
),
stg_zones AS (
  SELECT LocationID AS location_id, coalesce(Borough, 'Unknown') AS borough, Zone AS zone,
         coalesce(service_zone, 'Unknown') AS service_zone
  FROM raw_zones
),
enriched AS (
  SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance,
         t.rate_code_id, t.payment_type, t.fare_amount, t.extra_charge, t.mta_tax, t.tip_amount,
         t.tolls_amount, t.total_amount, t.congestion_surcharge,
         t.pickup_location_id, coalesce(p.borough, 'Unknown') AS pickup_borough,
         coalesce(p.zone, 'Unknown') AS pickup_zone, coalesce(p.service_zone, 'Unknown') AS pickup_service_zone,
         t.dropoff_location_id, coalesce(d.borough, 'Unknown') AS dropoff_borough,
         coalesce(d.zone, 'Unknown') AS dropoff_zone, coalesce(d.service_zone, 'Unknown') AS dropoff_service_zone
  FROM staged t
  LEFT JOIN stg_zones p ON t.pickup_location_id = p.location_id
  LEFT JOIN stg_zones d ON t.dropoff_location_id = d.location_id
),
fact AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(vendor_id AS VARCHAR), '_null_'),
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '_null_'),
           coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '_null_'),
           coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'),
           coalesce(CAST(dropoff_location_id AS VARCHAR), '_null_'),
           coalesce(CAST(CAST(total_amount AS DECIMAL(38,6)) AS VARCHAR), '_null_'))) AS trip_id,
         vendor_id, pickup_datetime, dropoff_datetime,
         date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes,
         trip_distance, passenger_count, rate_code_id, payment_type, fare_amount, extra_charge, mta_tax,
         tip_amount, tolls_amount, congestion_surcharge, total_amount,
         pickup_location_id, pickup_borough, pickup_zone, pickup_service_zone,
         dropoff_location_id, dropoff_borough, dropoff_zone, dropoff_service_zone
  FROM enriched
)"""

_STAGED_KEY = "vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount"
_RAW_COLS = ", ".join(n for n, _ in RAW_TRIP_FIELDS)


def _with(body: str) -> str:
    return f"WITH {MODELS_CTE}\n{body}"


RAW_TRIPS_SQL = f"WITH {RAW_TRIPS_CTE}\nSELECT {_RAW_COLS} FROM raw"
RAW_ZONES_SQL = f"WITH {RAW_ZONES_CTE}\nSELECT * FROM raw_zones"
def _normalized_select(table: str) -> str:
    cols = []
    for name, dtype in RAW_TRIP_FIELDS:
        kind = dtype.simpleString()
        if kind == "double":
            cols.append(f"CASE WHEN {_isnan(name)} THEN NULL ELSE {name} END AS {name}")
        elif kind == "string":
            cols.append(f"CASE WHEN {name} IN ('nan', 'NaT') THEN NULL ELSE {name} END AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + f" FROM {table}"


NORMALIZED_JANUARY_SQL = _normalized_select("trips_jan")
UNION_MONTHLY_SQL = (
    f"WITH {CONFORMED_TRIPS_CTE}\n"
    "SELECT file_name, VendorID, passenger_count, RatecodeID, Airport_fee FROM conformed"
)
LOAD_ROW_COUNTS_SQL = (
    f"WITH {RAW_TRIPS_CTE}\nSELECT file_name, count(*) AS row_count FROM raw GROUP BY file_name"
)
FULL_REFRESH_SQL = (
    "SELECT r AS run, t AS table_name, n AS row_count FROM (VALUES (1), (2)) AS runs(r), ("
    "SELECT 'raw_trips' AS t, (SELECT count(*) FROM trips_jan) + (SELECT count(*) FROM trips_feb) AS n "
    "UNION ALL SELECT 'raw_zones', (SELECT count(*) FROM zone_lookup)) AS counts"
)
VALID_TRIPS_SQL = _with(f"SELECT {_RAW_COLS} FROM valid")
REJECTED_TRIPS_SQL = _with(
    f"SELECT {_RAW_COLS}, list_filter(["
    "CASE WHEN coalesce(trip_distance > 0, false) THEN NULL ELSE 'trip_distance' END, "
    "CASE WHEN coalesce(fare_amount > 0, false) THEN NULL ELSE 'fare_amount' END, "
    "CASE WHEN coalesce(passenger_count > 0, false) THEN NULL ELSE 'passenger_count' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM raw WHERE NOT coalesce(trip_distance > 0 AND fare_amount > 0 AND passenger_count > 0, false)"
)
RANKED_DUPLICATES_SQL = _with(
    "SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, "
    "PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, total_amount, tip_amount, payment_type, "
    "CAST(row_num AS INTEGER) AS row_num FROM ranked"
)
DEDUPLICATED_TRIPS_SQL = _with(
    f"SELECT {_RAW_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER_NL}, "
    "store_and_fwd_flag ASC NULLS LAST, improvement_surcharge ASC NULLS LAST, Airport_fee ASC NULLS LAST) AS rn "
    "FROM valid) WHERE rn = 1"
)
STAGED_TRIPS_SQL = _with("SELECT * FROM staged")
STAGED_ZONES_SQL = _with("SELECT * FROM stg_zones")
ENRICHED_TRIPS_SQL = _with("SELECT * FROM enriched")
TRIP_FACTS_SQL = _with("SELECT * FROM fact")
ZONE_DIMENSION_SQL = STAGED_ZONES_SQL


def _role_join_sql(role: str) -> str:
    return _with(
        f"SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.pickup_location_id, t.dropoff_location_id, "
        f"t.total_amount, z.borough AS {role}_borough, z.zone AS {role}_zone, z.service_zone AS {role}_service_zone "
        f"FROM staged t LEFT JOIN stg_zones z ON t.{role}_location_id = z.location_id"
    )


PICKUP_ZONE_JOIN_SQL = _role_join_sql("pickup")
DROPOFF_ZONE_JOIN_SQL = _role_join_sql("dropoff")
TRIP_KEYS_SQL = _with(
    f"SELECT {_STAGED_KEY}, md5(concat_ws('-', "
    "coalesce(CAST(vendor_id AS VARCHAR), '_null_'), "
    "coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '_null_'), "
    "coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '_null_'), "
    "coalesce(CAST(pickup_location_id AS VARCHAR), '_null_'), "
    "coalesce(CAST(dropoff_location_id AS VARCHAR), '_null_'), "
    "coalesce(CAST(CAST(total_amount AS DECIMAL(38,6)) AS VARCHAR), '_null_'))) AS trip_id FROM staged"
)
TRIP_DURATIONS_SQL = _with(
    "SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime, trip_duration_minutes FROM fact"
)
NEGATIVE_DURATIONS_SQL = _with(
    "SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime, trip_duration_minutes FROM fact "
    "WHERE trip_duration_minutes < 0"
)
WEEKLY_VOLUME_SQL = _with(
    "SELECT CAST(date_trunc('week', CAST(pickup_datetime AS DATE)) AS DATE) AS week_start, count(*) AS trip_count "
    "FROM fact GROUP BY 1"
)
REVENUE_BY_BOROUGH_SQL = _with(
    "SELECT pickup_borough, CAST(sum(CAST(total_amount AS DECIMAL(28,2))) AS DOUBLE) AS revenue "
    "FROM fact GROUP BY pickup_borough"
)
AVG_FARE_SQL = _with(
    "SELECT payment_type, CAST(sum(CAST(fare_amount AS DECIMAL(28,2))) AS DOUBLE) / count(fare_amount) AS avg_fare "
    "FROM fact GROUP BY payment_type"
)
HEADLINE_TOTALS_SQL = _with(
    "SELECT count(*) AS trip_count, CAST(sum(CAST(total_amount AS DECIMAL(28,2))) AS DOUBLE) AS revenue FROM fact"
)
BOROUGH_SHARE_SQL = _with(
    "SELECT pickup_borough, CAST(c AS DOUBLE) AS revenue, "
    "CASE WHEN sum(c) OVER () <> 0 THEN CAST(c AS DOUBLE) / CAST(sum(c) OVER () AS DOUBLE) END AS revenue_share "
    "FROM (SELECT pickup_borough, sum(CAST(total_amount AS DECIMAL(28,2))) AS c FROM fact GROUP BY pickup_borough)"
)
TOP_PICKUP_ZONES_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pickup_zone) AS INTEGER) AS rank, pickup_zone, trip_count "
    "FROM (SELECT pickup_zone, count(*) AS trip_count FROM fact GROUP BY pickup_zone) "
    "ORDER BY trip_count DESC, pickup_zone LIMIT 10"
)
ZONE_MATCH_RATES_SQL = _with(
    "SELECT role, trips, matched, trips - matched AS unmatched, "
    "CASE WHEN trips > 0 THEN matched / trips END AS match_rate FROM ("
    "SELECT 'pickup' AS role, count(*) AS trips, "
    "count(*) FILTER (WHERE pickup_location_id IN (SELECT location_id FROM stg_zones WHERE location_id IS NOT NULL)) AS matched FROM staged "
    "UNION ALL SELECT 'dropoff', count(*), "
    "count(*) FILTER (WHERE dropoff_location_id IN (SELECT location_id FROM stg_zones WHERE location_id IS NOT NULL)) FROM staged)"
)
STAGE_ROW_COUNTS_SQL = _with(
    "SELECT 'raw' AS stage, count(*) AS row_count FROM raw UNION ALL SELECT 'valid', count(*) FROM valid "
    "UNION ALL SELECT 'staged', count(*) FROM staged UNION ALL SELECT 'enriched', count(*) FROM enriched "
    "UNION ALL SELECT 'fact', count(*) FROM fact"
)
DUPLICATE_GROUPS_SQL = _with(
    "SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, "
    "PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, total_amount, "
    f"sum(n) AS copies, count(*) AS distinct_rows FROM (SELECT {_RAW_COLS}, count(*) AS n FROM raw GROUP BY ALL) "
    f"GROUP BY {_KEY} HAVING sum(n) > 1"
)
OUT_OF_PERIOD_SQL = _with(
    "SELECT file_name, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS row_count "
    "FROM raw WHERE tpep_pickup_datetime IS NOT NULL AND CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> "
    "CASE file_name WHEN 'trips_jan.parquet' THEN DATE '2024-01-01' WHEN 'trips_feb.parquet' THEN DATE '2024-02-01' END "
    "GROUP BY 1, 2"
)

_CHECKS = [
    (1, "stg_yellow_trips", "pickup_datetime", "not_null", "staged", None),
    (2, "stg_yellow_trips", "trip_distance", "not_null", "staged", None),
    (3, "stg_yellow_trips", "fare_amount", "not_null", "staged", None),
    (4, "stg_yellow_trips", "payment_type", "not_null", "staged", None),
    (5, "stg_yellow_trips", "payment_type", "accepted_values", "staged", "1, 2, 3, 4, 5, 6"),
    (6, "stg_taxi_zones", "location_id", "not_null", "stg_zones", None),
    (7, "stg_taxi_zones", "location_id", "unique", "stg_zones", None),
    (8, "stg_taxi_zones", "borough", "not_null", "stg_zones", None),
    (
        9,
        "stg_taxi_zones",
        "borough",
        "accepted_values",
        "stg_zones",
        "'Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown'",
    ),
    (10, "fct_trips", "trip_id", "not_null", "fact", None),
    (11, "fct_trips", "trip_id", "unique", "fact", None),
    (12, "fct_trips", "pickup_datetime", "not_null", "fact", None),
    (13, "fct_trips", "total_amount", "not_null", "fact", None),
    (14, "fct_trips", "pickup_zone", "not_null", "fact", None),
    (15, "fct_trips", "dropoff_zone", "not_null", "fact", None),
    (16, "dim_zones", "location_id", "not_null", "stg_zones", None),
    (17, "dim_zones", "location_id", "unique", "stg_zones", None),
    (18, "dim_zones", "borough", "not_null", "stg_zones", None),
]


def _check_sql(no, model, col, kind, rel, accepted) -> str:
    head = f"SELECT CAST({no} AS INTEGER) AS check_no, '{model}' AS model, '{col}' AS column_name, '{kind}' AS check_name"
    if kind == "not_null":
        return f"{head}, count(*) FILTER (WHERE {col} IS NULL) AS failures, count(*) FILTER (WHERE {col} IS NULL) AS failing_rows FROM {rel}"
    if kind == "unique":
        return (
            f"{head}, count(*) AS failures, coalesce(sum(n), 0) AS failing_rows FROM "
            f"(SELECT {col}, count(*) AS n FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
        )
    return (
        f"{head}, count(DISTINCT {col}) FILTER (WHERE {col} NOT IN ({accepted})) AS failures, "
        f"count(*) FILTER (WHERE {col} NOT IN ({accepted})) AS failing_rows FROM {rel}"
    )


QUALITY_REPORT_SQL = _with(
    "SELECT *, failures = 0 AS passed FROM ("
    + " UNION ALL ".join(_check_sql(*c) for c in _CHECKS)
    + ")"
)
STAGED_QUALITY_SQL = _with(
    "SELECT *, failures = 0 AS passed FROM ("
    + " UNION ALL ".join(_check_sql(*c) for c in _CHECKS[:5])
    + ")"
)
NOT_NULL_CHECKS_SQL = _with(
    "SELECT model, column_name, failures, failures = 0 AS passed FROM ("
    + " UNION ALL ".join(_check_sql(*c) for c in _CHECKS if c[3] == "not_null")
    + ")"
)
UNIQUE_VIOLATIONS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {rel} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for _, m, c, k, rel, _a in _CHECKS
        if k == "unique"
    )
)
ACCEPTED_VALUE_VIOLATIONS_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({a}) GROUP BY {c}"
        for _, m, c, k, rel, a in _CHECKS
        if k == "accepted_values"
    )
)


# --- profiles ------------------------------------------------------------------------------

_TRIP_TABLES = ("trips_jan", "trips_feb")
_JAN_NUMERIC = (
    "VendorID", "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
)
_FEB_NUMERIC = _JAN_NUMERIC[:-1] + ("airport_fee",)
_TIMESTAMPS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _numeric_long(table: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CASE WHEN {_isnan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM {table}"
        for c in cols
    )


_ZONE_TYPED = f"SELECT CAST({_tok('LocationID')} AS BIGINT) AS LocationID, {_tok('Borough')} AS Borough, {_tok('Zone')} AS Zone, {_tok('service_zone')} AS service_zone FROM zone_lookup"

NUMERIC_PROFILE_SQL = f"""WITH long AS (
  {_numeric_long("trips_jan", _JAN_NUMERIC)}
  UNION ALL {_numeric_long("trips_feb", _FEB_NUMERIC)}
  UNION ALL SELECT 'zone_lookup', 'LocationID', CAST(LocationID AS DOUBLE) FROM ({_ZONE_TYPED})
)
SELECT table_name, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY table_name, column_name"""

TIMESTAMP_PROFILE_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, epoch_us({c}) AS v FROM {t}"
    for t in _TRIP_TABLES
    for c in _TIMESTAMPS
) + """)
SELECT table_name, column_name, count(v) AS count,
       make_timestamp(CAST(sum(CAST(v AS HUGEINT)) // count(v) AS BIGINT)) AS mean,
       make_timestamp(min(v)) AS min,
       make_timestamp(CAST(floor(quantile_cont(v, 0.25)) AS BIGINT)) AS p25,
       make_timestamp(CAST(floor(quantile_cont(v, 0.5)) AS BIGINT)) AS p50,
       make_timestamp(CAST(floor(quantile_cont(v, 0.75)) AS BIGINT)) AS p75,
       make_timestamp(max(v)) AS max
FROM long GROUP BY table_name, column_name"""

_TEXT_COLUMNS = (
    ("trips_jan", "store_and_fwd_flag", "SELECT * FROM trips_jan"),
    ("trips_feb", "store_and_fwd_flag", "SELECT * FROM trips_feb"),
    ("zone_lookup", "Borough", _ZONE_TYPED),
    ("zone_lookup", "Zone", _ZONE_TYPED),
    ("zone_lookup", "service_zone", _ZONE_TYPED),
)

CATEGORICAL_PROFILE_SQL = "WITH cols AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{c}')" for t, c, _ in _TEXT_COLUMNS
) + ") AS c(table_name, column_name)), long AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS v FROM ({src}) WHERE {c} IS NOT NULL"
    for t, c, src in _TEXT_COLUMNS
) + """), counted AS (
  SELECT table_name, column_name, v, count(*) AS n FROM long GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, v) AS r FROM counted
), summary AS (
  SELECT table_name, column_name, sum(n) AS count, count(*) AS distinct_count,
         max(CASE WHEN r = 1 THEN v END) AS top, max(n) AS freq
  FROM ranked GROUP BY table_name, column_name
)
SELECT c.table_name, c.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count,
       CAST(coalesce(s.distinct_count, 0) AS BIGINT) AS distinct_count, s.top, s.freq
FROM cols c LEFT JOIN summary s USING (table_name, column_name)"""


def _null_counts(table: str, src: str, cols_types) -> str:
    parts = []
    for c, kind in cols_types:
        cond = f"{c} IS NULL OR {_isnan(c)}" if kind == "double" else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS null_count FROM ({src})")
    return " UNION ALL ".join(parts)


def _trip_cols(feb: bool):
    out = []
    for n, t in RAW_TRIP_FIELDS:
        name = "airport_fee" if (feb and n == "Airport_fee") else n
        kind = t.simpleString()
        if feb and n in ("passenger_count", "RatecodeID"):
            kind = "double"
        out.append((name, kind))
    return out


NULL_COUNTS_SQL = " UNION ALL ".join(
    [
        _null_counts("trips_jan", "SELECT * FROM trips_jan", _trip_cols(False)),
        _null_counts("trips_feb", "SELECT * FROM trips_feb", _trip_cols(True)),
        _null_counts(
            "zone_lookup",
            _ZONE_TYPED,
            [("LocationID", "bigint"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string")],
        ),
    ]
)

SHAPE_SQL = (
    "SELECT 'trips_jan' AS table_name, count(*) AS row_count, 19 AS column_count FROM trips_jan "
    "UNION ALL SELECT 'trips_feb', count(*), 19 FROM trips_feb "
    "UNION ALL SELECT 'zone_lookup', count(*), 4 FROM zone_lookup"
)

PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS row_index, * FROM trips_jan LIMIT 3"
)


# --- schemas, notices and the lookup file ----------------------------------------------------

_DUCK_TYPES = (
    "CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"
)


def _inferred(c: str) -> str:
    v = _tok(c)
    return (
        f"(SELECT CASE WHEN count({v}) = 0 THEN 'string' "
        f"WHEN bool_and({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)) THEN 'bigint' "
        f"WHEN bool_and({v} IS NULL OR TRY_CAST({v} AS DOUBLE) IS NOT NULL) THEN 'double' ELSE 'string' END FROM zone_lookup)"
    )


_TYPES_CTE = f"""types AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name, {_DUCK_TYPES} AS data_type
  FROM information_schema.columns WHERE table_name IN ('trips_jan', 'trips_feb')
  UNION ALL
  SELECT 'zone_lookup', CAST(ordinal_position AS INTEGER), column_name,
         CASE column_name WHEN 'LocationID' THEN {_inferred('LocationID')} WHEN 'Borough' THEN {_inferred('Borough')}
              WHEN 'Zone' THEN {_inferred('Zone')} ELSE {_inferred('service_zone')} END
  FROM information_schema.columns WHERE table_name = 'zone_lookup'
)"""

COLUMN_TYPES_SQL = f"WITH {_TYPES_CTE} SELECT * FROM types"
UPPER_NAMES_SQL = f"WITH {_TYPES_CTE} SELECT table_name, position, column_name, upper(column_name) AS upper_name FROM types"
DIRECTORY_PROFILE_SQL = (
    f"WITH {_TYPES_CTE}, shape AS ({SHAPE_SQL}), nulls AS ({NULL_COUNTS_SQL}) "
    "SELECT t.table_name, t.position, t.column_name, t.data_type, s.row_count, n.null_count "
    "FROM types t JOIN shape s USING (table_name) JOIN nulls n USING (table_name, column_name)"
)

_RAW_TARGETS = "SELECT * FROM (VALUES " + ", ".join(
    f"('{n}', '{t.simpleString()}')" for n, t in RAW_TRIP_FIELDS
) + ") AS r(column_name, target_type)"

SCHEMA_DRIFT_SQL = f"""WITH targets AS ({_RAW_TARGETS}),
files AS (SELECT table_name || '.parquet' AS file_name, column_name, {_DUCK_TYPES} AS file_type
          FROM information_schema.columns WHERE table_name IN ('trips_jan', 'trips_feb')),
names AS (SELECT DISTINCT file_name FROM files)
SELECT n.file_name, t.column_name, f.column_name AS file_column, f.file_type, t.target_type,
       (f.column_name IS NULL OR f.column_name <> t.column_name OR f.file_type <> t.target_type) AS drift
FROM names n CROSS JOIN targets t
LEFT JOIN files f ON f.file_name = n.file_name AND lower(f.column_name) = lower(t.column_name)"""

ZONE_CSV_SQL = (
    f"SELECT CAST({_tok('LocationID')} AS BIGINT) AS LocationID, {_tok('Borough')} AS Borough, "
    f"{_tok('Zone')} AS Zone, {_tok('service_zone')} AS service_zone FROM zone_lookup"
)

_FOLDER = "regexp_extract(path, '^(.*)/[^/]*$', 1)"
_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_IN_BATCH = f"regexp_full_match({_FOLDER}, '/landing/taxi/batch_[0-9a-fA-F]+')"

SOURCE_INVENTORY_SQL = f"""SELECT {_FOLDER} AS folder, {_NAME} AS file_name, arg_max_null(size_bytes, (noticed_at, notice_id)) / 1000000 AS size_mb
FROM landing_files
WHERE {_IN_BATCH} AND (ends_with({_NAME}, '.parquet') OR ends_with({_NAME}, '.csv'))
GROUP BY path"""

READERS_SQL = """SELECT DISTINCT path, CASE WHEN ends_with(path, '.parquet') THEN 'parquet'
  WHEN ends_with(path, '.csv') THEN 'csv' END AS reader FROM landing_files"""

INGESTED_FILES_SQL = f"""SELECT f.path, notice_id, noticed_at, size_bytes, count(r.record_id) AS rows_landed FROM (
SELECT path, arg_min(modified_at, (noticed_at, notice_id)) AS modified_at, arg_min_null(notice_id, (noticed_at, notice_id)) AS notice_id,
  min(noticed_at) AS noticed_at, arg_min_null(size_bytes, (noticed_at, notice_id)) AS size_bytes
FROM landing_files
WHERE {_IN_BATCH} AND ends_with({_NAME}, '.parquet') AND NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.')
GROUP BY path) f LEFT JOIN landing_rows r ON r.path = f.path AND r.modified_at = f.modified_at
GROUP BY ALL"""

MART_COUNTS_SQL = _with(
    "SELECT 'raw_trips' AS table_name, count(*) AS row_count FROM raw UNION ALL "
    "SELECT 'raw_zones', count(*) FROM raw_zones UNION ALL SELECT 'fct_trips', count(*) FROM fact UNION ALL "
    "SELECT 'dim_zones', count(*) FROM stg_zones"
)
VIEW_COUNTS_SQL = _with(
    "SELECT 'stg_yellow_trips' AS view_name, count(*) AS row_count FROM staged UNION ALL "
    "SELECT 'stg_taxi_zones', count(*) FROM stg_zones UNION ALL SELECT 'int_trips_with_zones', count(*) FROM enriched"
)
REPORT_COUNTS_SQL = _with(
    "SELECT 'weekly_trip_volume' AS report_name, count(DISTINCT CAST(date_trunc('week', CAST(pickup_datetime AS DATE)) AS DATE)) "
    "+ max(CASE WHEN pickup_datetime IS NULL THEN 1 ELSE 0 END) AS row_count FROM fact UNION ALL "
    "SELECT 'revenue_by_borough', count(DISTINCT pickup_borough) FROM fact UNION ALL "
    "SELECT 'avg_fare_by_payment_type', count(DISTINCT payment_type) + max(CASE WHEN payment_type IS NULL THEN 1 ELSE 0 END) FROM fact UNION ALL "
    "SELECT 'headline_totals', 1 UNION ALL "
    "SELECT 'borough_revenue_share', count(DISTINCT pickup_borough) FROM fact UNION ALL "
    "SELECT 'top_pickup_zones', least(10, count(DISTINCT pickup_zone)) FROM fact"
)

ZONE_CONFLICTS_SQL = _with(
    "SELECT z.LocationID AS location_id, z.Borough AS borough, z.Zone AS zone, z.service_zone, r.listings "
    "FROM raw_zones z JOIN (SELECT LocationID, count(*) AS listings FROM raw_zones WHERE LocationID IS NOT NULL "
    "GROUP BY LocationID HAVING count(*) > 1) r USING (LocationID)"
)
HOURLY_PROFILE_SQL = _with(
    "SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS pickup_weekday, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, "
    "count(*) AS trip_count, CAST(sum(CAST(total_amount AS DECIMAL(28,2))) AS DOUBLE) AS revenue FROM fact GROUP BY 1, 2"
)

ZONE_FLOWS_SQL = _with(
    "SELECT pickup_zone, dropoff_zone, count(*) AS trip_count, CAST(sum(CAST(total_amount AS DECIMAL(28,2))) AS DOUBLE) AS revenue, "
    "count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS pickup_share, median(trip_duration_minutes) AS median_minutes "
    "FROM fact GROUP BY pickup_zone, dropoff_zone"
)

_ELIGIBLE = f"{_IN_BATCH} AND ends_with({_NAME}, '.parquet') AND NOT starts_with({_NAME}, '_') AND NOT starts_with({_NAME}, '.')"
_LANDED_COLS = _raw_select("landing_rows", True).removeprefix("SELECT 'landing_rows.parquet' AS file_name, ").removesuffix(" FROM landing_rows")
_CURRENT_UPLOADS = f"SELECT path, arg_max(modified_at, (noticed_at, notice_id)) AS modified_at FROM landing_files WHERE {_ELIGIBLE} GROUP BY path"
LANDED_TRIPS_SQL = f"SELECT record_id, path, {_LANDED_COLS} FROM landing_rows SEMI JOIN ({_CURRENT_UPLOADS}) USING (path, modified_at)"
#: The fact of the monthly files and the landed trips together.
UPDATED_FACT_SQL = TRIP_FACTS_SQL.replace(
    RAW_TRIPS_CTE, f"{RAW_TRIPS_CTE.removesuffix(')')}  UNION ALL SELECT path, {_RAW_COLS} FROM ({LANDED_TRIPS_SQL})\n)"
)


def _daily_update_sql(run: int, until: str, before: str | None) -> str:
    """Figures after the daily update that sees the notices raised before `until`; the last one saw those before `before`."""
    seen = lambda sql, time: sql.replace("FROM landing_files WHERE", f"FROM landing_files WHERE noticed_at < '{time}' AND")
    known = f"ANTI JOIN ({seen(_CURRENT_UPLOADS, before)}) USING (path, modified_at)" if before else ""
    landed = seen(LANDED_TRIPS_SQL, until)
    fact = HEADLINE_TOTALS_SQL.replace(RAW_TRIPS_CTE, f"{RAW_TRIPS_CTE.removesuffix(')')}  UNION ALL SELECT path, {_RAW_COLS} FROM ({landed})\n)")
    return f"""SELECT CAST({run} AS INTEGER) AS run_no, (SELECT count(*) FROM ({seen(_CURRENT_UPLOADS, until)}) {known}) AS files_changed,
  (SELECT count(*) FROM ({landed})) AS landed_rows, trip_count, revenue FROM ({fact})"""


DAILY_UPDATES_SQL = " UNION ALL ".join(
    (
        _daily_update_sql(1, "2024-02-01", None),
        _daily_update_sql(2, "2024-03-01", "2024-02-01"),
        _daily_update_sql(3, "infinity", "2024-03-01"),
    )
)
#: Rows of the published versions, and of those before, which were made from the February file alone.
REMAINING_VERSIONS_SQL = (
    f"SELECT table_name, true AS published, row_count FROM ({MART_COUNTS_SQL}) UNION ALL "
    f"SELECT table_name, false, row_count FROM ({MART_COUNTS_SQL.replace('FROM trips_jan', 'FROM trips_jan WHERE false')})"
)
UPLOAD_CHANGES_SQL = f"""WITH uploads AS (
  SELECT path, modified_at, lag(modified_at) OVER (PARTITION BY path ORDER BY modified_at) AS previous
  FROM (SELECT DISTINCT path, modified_at FROM landing_files WHERE {_ELIGIBLE})
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY path, modified_at, {_RAW_COLS}) AS copy
  FROM (SELECT path, modified_at, {_LANDED_COLS} FROM landing_rows)
),
added AS (
  SELECT u.path, u.modified_at, n.* EXCLUDE (path, modified_at) FROM uploads u JOIN numbered n USING (path, modified_at) WHERE previous IS NOT NULL
),
removed AS (
  SELECT u.path, u.modified_at, n.* EXCLUDE (path, modified_at) FROM uploads u JOIN numbered n ON n.path = u.path AND n.modified_at = u.previous
),
sums AS (
  SELECT path, modified_at, sum(b) AS rows_before, sum(a) AS rows_after, sum(CAST(total_amount AS DECIMAL(28,2)) * (a - b)) AS change
  FROM (SELECT *, 1 AS a, 0 AS b FROM added UNION ALL SELECT *, 0, 1 FROM removed) GROUP BY path, modified_at
),
gained AS (SELECT path, modified_at, count(*) AS n FROM (SELECT * FROM added EXCEPT SELECT * FROM removed) GROUP BY path, modified_at),
lost AS (SELECT path, modified_at, count(*) AS n FROM (SELECT * FROM removed EXCEPT SELECT * FROM added) GROUP BY path, modified_at)
SELECT path, modified_at, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
       coalesce(gained.n, 0) AS rows_added, coalesce(lost.n, 0) AS rows_removed, CAST(coalesce(change, 0) AS DOUBLE) AS revenue_change
FROM uploads LEFT JOIN sums USING (path, modified_at) LEFT JOIN gained USING (path, modified_at) LEFT JOIN lost USING (path, modified_at)
WHERE previous IS NOT NULL"""

#: Trips and zones behind a failed check are left out before the fact is built.
CHECKED_FACT_SQL = f"""WITH {MODELS_CTE.replace("raw_zones AS (", "all_zones AS (", 1)}
SELECT * FROM fact WHERE pickup_datetime IS NOT NULL AND payment_type BETWEEN 1 AND 6 AND total_amount IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY trip_id) = 1""".replace(
    "valid AS (",
    "raw_zones AS (SELECT * FROM all_zones WHERE LocationID IS NOT NULL AND coalesce(Borough, 'Unknown') IN "
    "('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR', 'Unknown') "
    "AND LocationID IN (SELECT LocationID FROM all_zones GROUP BY LocationID HAVING count(*) = 1)),\nvalid AS (",
    1,
)
