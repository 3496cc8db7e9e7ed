"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables, registered as views
under their own names (``crime_counts``, ``land_parcels``, ...).  They are
written straight from the definitions of the results, independently of the
DataFrame code, and the tests compare the two.  The SQL takes the plain,
unoptimized route (joining full tables, no pre-aggregation), which is fine
on test-sized data.

Dialect notes: rounding half away from zero goes through text and
``DECIMAL`` (DuckDB's ``round`` works on the binary value); ascending orders
put nulls first explicitly; integer results are cast to the column types.
"""

from __future__ import annotations

# Accented lower-case letters of Portuguese and their plain letters, position by position.
_ACCENTED = "áàâãäçéèêëíìîïñóòôõöúùûü"
_PLAIN = "aaaaaceeeeiiiinooooouuuu"


def _fold(x: str) -> str:
    return f"lower(rtrim({x}))"


def _name(x: str) -> str:
    return f"translate(lower(rtrim({x})), '{_ACCENTED}', '{_PLAIN}')"


def _round(x: str, places: int) -> str:
    return f"CAST(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,{places})) AS DOUBLE)"


# --- crime reports ------------------------------------------------------------


CRIME_EVENTS_BY_TERRITORY_SQL = f"""
SELECT min(territory) AS territory, year, count(*) AS rows, sum(events) AS events
FROM crime_counts GROUP BY {_fold('territory')}, year"""

MUNICIPALITY_NAME_VARIANTS_SQL = f"""
SELECT match_key, list_sort(list(municipality)) AS spellings, count(*) AS variants
FROM (SELECT DISTINCT {_name('municipality')} AS match_key, municipality
      FROM crime_counts WHERE municipality IS NOT NULL)
GROUP BY match_key HAVING count(*) >= 2"""

UNMATCHED_CRIME_PLACES_SQL = f"""
SELECT municipality, count(*) AS rows, sum(events) AS events
FROM crime_counts c
WHERE NOT EXISTS (
    SELECT 1 FROM indicator_readings r
    WHERE {_fold('r.indicator')} = 'area' AND {_name('r.municipality')} = {_name('c.municipality')})
GROUP BY municipality"""

CRIME_SERIES_GAPS_SQL = f"""
WITH known AS (
    SELECT DISTINCT {_name('municipality')} AS k, mun_code FROM indicator_readings
    WHERE {_fold('indicator')} = 'area'
),
rows_ AS (
    SELECT k.mun_code, c.crime_code, c.year
    FROM crime_counts c JOIN known k ON {_name('c.municipality')} = k.k
    WHERE {_fold('c.territory')} = 'continente' AND c.crime_code IS NOT NULL
),
span AS (
    SELECT CAST(trunc(min(year)) AS INTEGER) AS lo, CAST(trunc(max(year)) AS INTEGER) AS hi
    FROM crime_counts
),
groups_ AS (SELECT DISTINCT mun_code, crime_code FROM rows_),
missing AS (
    SELECT g.mun_code, g.crime_code, y.y
    FROM groups_ g, span s, range(s.lo, s.hi + 1) AS y(y)
    WHERE NOT EXISTS (SELECT 1 FROM rows_ r
                      WHERE r.mun_code IS NOT DISTINCT FROM g.mun_code
                        AND r.crime_code = g.crime_code AND r.year = y.y)
)
SELECT mun_code, crime_code, list_sort(list(CAST(y AS INTEGER))) AS missing_years,
       CAST(count(*) AS INTEGER) AS missing
FROM missing GROUP BY mun_code, crime_code"""


# --- population and police reports --------------------------------------------------

POPULATION_CODE_AUDIT_SQL = """
WITH codes AS (
    SELECT CASE WHEN length(rtrim(geo_code)) IN (3, 5) THEN '0' || geo_code ELSE geo_code END
               AS code
    FROM parish_population
),
kinds AS (
    SELECT CASE WHEN regexp_full_match(code, '[0-9]{6}') THEN 'parish'
                WHEN regexp_full_match(code, '[0-9]{4}') THEN 'municipality'
                ELSE 'other' END AS kind, code
    FROM codes
),
all_kinds AS (SELECT * FROM (VALUES ('parish'), ('municipality'), ('other')) t(kind))
SELECT a.kind, count(k.kind) AS rows, count(DISTINCT k.code) AS distinct_codes
FROM all_kinds a LEFT JOIN kinds k ON k.kind = a.kind GROUP BY a.kind"""


INDICATOR_DISTRICT_SUMMARY_SQL = f"""
SELECT substr(mun_code, 1, 2) AS district_code, min(indicator) AS indicator,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN mun_code END) AS municipalities,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT * FROM indicator_readings)
GROUP BY substr(mun_code, 1, 2), {_fold('indicator')}"""

HEADCOUNT_PROFILE_SQL = """
WITH kinds AS (SELECT * FROM (VALUES ('null'), ('blank'), ('number'), ('invalid')) t(kind)),
tagged AS (
    SELECT CASE WHEN headcount IS NULL THEN 'null'
                WHEN trim(headcount) = '' THEN 'blank'
                WHEN regexp_full_match(trim(headcount), '[0-9]+([.][0-9]+)?') THEN 'number'
                ELSE 'invalid' END AS kind
    FROM police_staffing
)
SELECT k.kind, count(t.kind) AS rows FROM kinds k LEFT JOIN tagged t ON t.kind = k.kind
GROUP BY k.kind"""

POST_SERVICE_SUMMARY_SQL = """
SELECT post_code, count(*) AS rows, count(DISTINCT parish_code) AS parishes,
       count(DISTINCT substr(parish_code, 1, 4)) AS municipalities,
       count(DISTINCT trim(headcount)) AS headcount_values
FROM police_staffing WHERE post_code IS NOT NULL GROUP BY post_code"""


# --- land reports -------------------------------------------------------------

LAND_USE_CHANGE_SQL = f"""
SELECT rtrim(parish_code) AS parish_code, min(land_class) AS land_class,
       coalesce(sum(CASE WHEN year = 2011 THEN area_km2 END), 0.0) AS km2_2011,
       coalesce(sum(CASE WHEN year = 2021 THEN area_km2 END), 0.0) AS km2_2021,
       coalesce(sum(CASE WHEN year = 2021 THEN area_km2 END), 0.0)
         - coalesce(sum(CASE WHEN year = 2011 THEN area_km2 END), 0.0) AS change_km2
FROM land_parcels
WHERE length(rtrim(parish_code)) = 6 AND year IN (2011, 2021)
GROUP BY rtrim(parish_code), {_fold('land_class')}"""

LAND_USE_SHARE_BY_MUNICIPALITY_SQL = f"""
WITH g AS (
    SELECT substr(rtrim(parish_code), 1, 4) AS mun_code, min(land_class) AS land_class, year,
           coalesce(sum(area_km2), 0.0) AS km2
    FROM land_parcels WHERE length(rtrim(parish_code)) = 6
    GROUP BY 1, {_fold('land_class')}, year
),
t AS (SELECT mun_code, year, sum(km2) AS total FROM g GROUP BY mun_code, year)
SELECT g.mun_code, g.land_class, g.year, g.km2,
       CASE WHEN t.total <> 0 THEN {_round('g.km2 / t.total', 4)} END AS share
FROM g JOIN t ON t.mun_code = g.mun_code AND t.year IS NOT DISTINCT FROM g.year"""

PARCEL_COVER_VS_PARISH_AREA_SQL = f"""
WITH cover AS (
    SELECT rtrim(parish_code) AS parish_code, year, coalesce(sum(area_km2), 0.0) AS parcel_km2
    FROM land_parcels WHERE year IS NOT NULL AND length(rtrim(parish_code)) = 6
    GROUP BY 1, 2
),
declared AS (SELECT rtrim(parish_code) AS parish_code, max(area) AS parish_area
             FROM parish_areas WHERE parish_code IS NOT NULL GROUP BY 1)
SELECT c.parish_code, c.year, c.parcel_km2, d.parish_area,
       CASE WHEN d.parish_area <> 0 THEN {_round('c.parcel_km2 / d.parish_area', 4)} END
           AS cover_ratio
FROM cover c LEFT JOIN declared d ON d.parish_code = c.parish_code"""

LATE_PARCEL_REPORT_SQL = """
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE received_at >= make_timestamptz(CAST(year AS INTEGER) + 2, 1, 1, 0, 0, 0, 'UTC'))
           AS late_rows,
       CAST(max(floor((epoch_us(received_at)
            - epoch_us(make_timestamptz(CAST(year AS INTEGER) + 1, 1, 1, 0, 0, 0, 'UTC')))
            / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM land_parcels WHERE year IS NOT NULL GROUP BY year"""


SUBMISSION_SESSIONS_SQL = """
WITH ordered AS (
    SELECT parish_code, received_at,
           lag(received_at) OVER (PARTITION BY parish_code ORDER BY received_at) AS prev
    FROM land_parcels
),
marked AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR received_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY parish_code ORDER BY received_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM ordered
)
SELECT parish_code, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS rows
FROM marked GROUP BY parish_code, session"""

STREAMING_LAND_USE_TOTALS_SQL = f"""
SELECT rtrim(parish_code) AS parish_code, {_fold('land_class')} AS land_class_key, year,
       count(*) AS rows, coalesce(sum(area_km2), 0.0) AS area_km2
FROM land_parcels GROUP BY 1, 2, 3"""

DAILY_PARCEL_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 DAY, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS rows, coalesce(sum(area_km2), 0.0) AS area_km2,
       count(*) FILTER (WHERE year IS NOT NULL AND received_at >=
                        make_timestamptz(CAST(year AS INTEGER) + 2, 1, 1, 0, 0, 0, 'UTC'))
           AS late_rows
FROM land_parcels GROUP BY 1"""

DEDUPLICATED_PARCELS_SQL = "SELECT DISTINCT * FROM land_parcels"

MERGE_PARCEL_BATCHES_SQL = f"""
SELECT rtrim(parish_code) AS parish_code, {_fold('land_class')} AS land_class_key, year,
       count(*) AS rows, coalesce(sum(area_km2), 0.0) AS area_km2,
       max(date_trunc('month', received_at AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS last_batch
FROM land_parcels GROUP BY 1, 2, 3"""

# --- data quality and sheets -------------------------------------------------------

SHEET_SCAN_EXCEPT_SQL = """
SELECT * FROM sheet_cells
WHERE sheet IS NULL OR lower(sheet) NOT IN ('procedures', 'log', 'data2', 'data', 'sheet1')"""

SHEET_LAST_ROWS_SQL = """
WITH widths AS (SELECT workbook, sheet, max(col_no) AS width FROM sheet_cells
                GROUP BY workbook, sheet),
cols AS (SELECT workbook, sheet, CAST(c AS INTEGER) AS col_no
         FROM widths, range(1, width + 1) AS t(c)),
last AS (SELECT workbook, sheet, col_no, max(row_no) AS last_row FROM sheet_cells
         WHERE value IS NOT NULL AND value <> '' GROUP BY workbook, sheet, col_no)
SELECT c.workbook, c.sheet, c.col_no, CAST(coalesce(l.last_row, 1) AS BIGINT) AS last_row
FROM cols c LEFT JOIN last l
  ON l.workbook = c.workbook AND l.sheet = c.sheet AND l.col_no = c.col_no"""

SHEET_HEADER_WIDTHS_SQL = """
SELECT workbook, sheet,
       CAST(coalesce(max(CASE WHEN row_no = 1 AND value IS NOT NULL AND value <> ''
                              THEN col_no END), 1) AS INTEGER) AS header_width
FROM sheet_cells GROUP BY workbook, sheet"""

_INPUT_TEXT_COLUMNS = {
    "crime_counts": ["territory", "district", "municipality", "crime_code"],
    "crime_catalog": ["crime_class", "crime_subclass", "crime_name", "description", "crime_code"],
    "indicator_readings": ["municipality", "mun_code", "indicator"],
    "indicator_catalog": ["indicator", "description"],
    "parish_population": ["geo_code", "name"],
    "parish_areas": ["parish_code"],
    "police_staffing": ["parish_code", "jurisdiction", "command", "detachment", "post",
                        "post_code", "headcount"],
    "land_parcels": ["parish_code", "land_class"],
}
_NARROW = {("indicator_readings", "mun_code"): 4, ("parish_population", "geo_code"): 6,
           ("police_staffing", "parish_code"): 6, ("police_staffing", "jurisdiction"): 6,
           ("police_staffing", "post_code"): 11}


def _width(table: str, column: str) -> int:
    return _NARROW.get((table, column), 255)


CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_width(t, c)} AS INTEGER) "
    f"AS declared_width, count(*) FILTER (WHERE length(rtrim({c})) > {_width(t, c)}) "
    f"AS violations FROM {t}"
    for t, cols in _INPUT_TEXT_COLUMNS.items() for c in cols)

LOAD_RAW_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"coalesce(length(rtrim({c})) > {_width(t, c)}, false)" for c in cols)
    + f") AS width_violations FROM {t}"
    for t, cols in _INPUT_TEXT_COLUMNS.items())

DUPLICATE_INPUT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS repeated_rows"
    for t in [*_INPUT_TEXT_COLUMNS, "sheet_cells"])


