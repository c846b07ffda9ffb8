"""DuckDB text of the star, used as the reference SQL of star-based reports in tests.

Each constant is a list of common table expressions over the delivered tables
(``delay_reports``, ``report_extracts``); a report's SQL appends its own SELECT.
"""

from __future__ import annotations

from tarmac.plans.current import CURRENT_REPORTS_SQL

STAGED_SQL = """
SELECT year, month, carrier, carrier_name, airport,
       split_part(airport_name, ': ', 2) AS airport_name,
       arr_flights, arr_del15, arr_cancelled, arr_diverted, arr_delay,
       carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
       extract_id,
       split_part(split_part(airport_name, ': ', 1), ', ', 1) AS city,
       split_part(split_part(airport_name, ': ', 1), ', ', 2) AS state
FROM cur
WHERE airport_name IS NOT NULL
  AND strpos(airport_name, ': ') > 0
  AND strpos(split_part(airport_name, ': ', 1), ', ') > 0
"""


def _clean(col: str) -> str:
    return f"CAST(trunc(coalesce(CASE WHEN isnan({col}) THEN 0 ELSE {col} END, 0)) AS INT)"


def star_ctes(match: str = "attributes") -> str:
    """The CTEs cur, staged, carrier, airport, kept, date and flights."""
    on = "k.airport = a.airport"
    if match == "attributes":
        on += " AND k.airport_name = a.airport_name AND k.city = a.city AND k.state = a.state"
    return f"""
cur AS ({CURRENT_REPORTS_SQL}),
staged AS ({STAGED_SQL}),
carrier AS (
  SELECT CAST(row_number() OVER (ORDER BY carrier, carrier_name NULLS LAST) AS INT) AS id,
         carrier, carrier_name
  FROM (SELECT DISTINCT carrier, carrier_name FROM staged)
),
airport AS (
  SELECT CAST(row_number() OVER (ORDER BY airport) AS INT) AS id, airport, airport_name, city, state
  FROM (SELECT DISTINCT ON (airport) airport, airport_name, city, state
        FROM staged ORDER BY airport, year, month, carrier)
),
kept AS (
  SELECT k.*, a.id AS airport_id FROM staged k JOIN airport a ON {on}
),
date AS (
  SELECT CAST(row_number() OVER (ORDER BY year, month) AS INT) AS id,
         make_date(year, month, 1) AS date, year, month
  FROM (SELECT DISTINCT year, month FROM kept)
),
flights AS (
  SELECT CAST(row_number() OVER (ORDER BY d.id, c.id, k.airport_id) AS INT) AS id,
         d.id AS date_id, c.id AS carrier_id, k.airport_id,
         {_clean('arr_flights')} AS num_flights,
         {_clean('arr_del15')} AS num_delay,
         {_clean('arr_cancelled')} AS num_cancelled,
         {_clean('arr_diverted')} AS num_diverted,
         {_clean('arr_delay')} AS total_delay_time,
         {_clean('carrier_delay')} AS carrier_delay,
         {_clean('weather_delay')} AS weather_delay,
         {_clean('nas_delay')} AS nas_delay,
         {_clean('security_delay')} AS security_delay,
         {_clean('late_aircraft_delay')} AS late_aircraft_delay
  FROM kept k
  JOIN carrier c ON c.carrier = k.carrier AND c.carrier_name IS NOT DISTINCT FROM k.carrier_name
  JOIN date d ON d.year = k.year AND d.month = k.month
)
"""


def _prefix(ctes: str, select: str) -> str:
    body = select.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def with_star(select: str, match: str = "attributes") -> str:
    return _prefix(star_ctes(match), select)


def with_current(select: str) -> str:
    return _prefix(f"cur AS ({CURRENT_REPORTS_SQL})", select)


def with_staged(select: str) -> str:
    return _prefix(f"cur AS ({CURRENT_REPORTS_SQL}), staged AS ({STAGED_SQL})", select)
