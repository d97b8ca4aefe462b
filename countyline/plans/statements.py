"""Plain SQL statements of what the main jobs compute, written independently of the Spark
code (the lake rule as a correlated subquery rather than a running maximum).  They run
unchanged in DuckDB over views named after the landed tables, and the tests compare each job
with its statement.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _trim(c: str) -> str:
    return f"NULLIF(trim({c}, {_WS}), '')"


_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{_NUMBER}') THEN TRY_CAST({x} AS DOUBLE) END"


_NUMS = ["total_population", "cumulative_cases", "cumulative_deaths", "new_cases", "new_deaths"]

# Landed rows with trimmed text (x_*), typed values (t_*) and an accepted flag.
ANNOTATED_FEED_CTE = f"""
trimmed AS (
  SELECT *,
    {_trim('uid')} AS x_uid, {_trim('location_name')} AS x_county, {_trim('state')} AS x_state,
    {_trim('date')} AS x_date, {_trim('fips_code')} AS x_fips_code,
    {', '.join(f"{_trim(c)} AS x_{c}" for c in _NUMS)}
  FROM case_feed
),
annotated AS (
  SELECT *,
    CASE WHEN regexp_full_match(x_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(x_date AS DATE) END AS t_date,
    CASE WHEN regexp_full_match(x_fips_code, '[+-]?[0-9]+')
         THEN TRY_CAST(x_fips_code AS INTEGER) END AS t_fips_code,
    {', '.join(f"{_num('x_' + c)} AS t_{c}" for c in _NUMS)}
  FROM trimmed
),
flagged AS (
  SELECT *,
    (t_date IS NOT NULL
     AND (x_fips_code IS NULL OR t_fips_code IS NOT NULL)
     {' '.join(f"AND (x_{c} IS NULL OR t_{c} IS NOT NULL)" for c in _NUMS)}) AS accepted
  FROM annotated
)"""

# Accepted rows of the landed feed in typed form.
TYPED_FEED_CTE = (
    ANNOTATED_FEED_CTE
    + """,
typed AS (
  SELECT x_uid AS uid, x_county AS county, t_fips_code AS fips_code, x_state AS state,
         t_date AS date, t_total_population AS total_population,
         t_cumulative_cases AS cumulative_cases, t_cumulative_deaths AS cumulative_deaths,
         t_new_cases AS new_cases, t_new_deaths AS new_deaths, delivery_id, landed_at,
         CAST(landed_at AS DATE) AS landing_day
  FROM flagged WHERE accepted
)"""
)

# The lake after one ingest run per landing day: a row stays when its date is later than
# every date landed on an earlier day.
LAKE_CTE = (
    TYPED_FEED_CTE
    + """,
lake AS (
  SELECT county, fips_code, state, date, total_population,
         cumulative_cases, cumulative_deaths, new_cases, new_deaths,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day
  FROM typed t
  WHERE t.date > COALESCE(
    (SELECT max(e.date) FROM typed e WHERE e.landing_day < t.landing_day), DATE '0001-01-01')
)"""
)

def star_block(source: str, suffix: str = "") -> str:
    """CTEs clean, location_dim, date_dim, fact and report (each name ending in ``suffix``)
    built over the lake-shaped relation ``source``; appended after other CTEs."""
    c, l, d, f, r = (f"{n}{suffix}" for n in ("clean", "location_dim", "date_dim", "fact", "report"))
    return f""",
{c} AS (
  SELECT * FROM {source}
  WHERE county IS NOT NULL AND fips_code IS NOT NULL AND state IS NOT NULL AND date IS NOT NULL
    AND total_population IS NOT NULL AND NOT isnan(total_population)
    AND cumulative_cases IS NOT NULL AND NOT isnan(cumulative_cases)
    AND cumulative_deaths IS NOT NULL AND NOT isnan(cumulative_deaths)
    AND new_cases IS NOT NULL AND NOT isnan(new_cases)
    AND new_deaths IS NOT NULL AND NOT isnan(new_deaths)
),
{l} AS (
  SELECT CAST(row_number() OVER (ORDER BY state, county, fips_code, total_population) AS INTEGER)
           AS location_key, state, county, fips_code, total_population
  FROM (SELECT DISTINCT state, county, fips_code, total_population FROM {c})
),
{d} AS (
  SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS date_key, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day
  FROM (SELECT DISTINCT date FROM {c})
),
{f} AS (
  SELECT l.location_key, d.date_key, c.cumulative_cases, c.cumulative_deaths,
         c.new_cases, c.new_deaths
  FROM {c} c
  JOIN {l} l ON c.state = l.state AND c.county = l.county
       AND c.fips_code = l.fips_code AND c.total_population = l.total_population
  JOIN {d} d ON c.date = d.date
),
{r} AS (
  SELECT l.state, d.date, sum(f.new_cases) AS new_cases, sum(f.new_deaths) AS new_deaths
  FROM {f} f JOIN {l} l USING (location_key) JOIN {d} d USING (date_key)
  GROUP BY l.state, d.date
)"""


# Lake rows complete in the nine data columns, and the star schema over them.
STAR_CTE = LAKE_CTE + star_block("lake")
CLEAN_CTE = STAR_CTE

# The latest landed version of every (uid, date) among typed rows.
SNAPSHOT_BLOCK = """,
snapshot AS (
  SELECT uid, county, fips_code, state, date, total_population, cumulative_cases,
         cumulative_deaths, new_cases, new_deaths, delivery_id, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, date ORDER BY
      landed_at DESC, delivery_id DESC, new_cases DESC NULLS LAST,
      cumulative_cases DESC NULLS LAST, new_deaths DESC NULLS LAST,
      cumulative_deaths DESC NULLS LAST, total_population DESC NULLS LAST,
      fips_code DESC NULLS LAST, county DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM typed) WHERE rn = 1
)"""


def with_ctes(ctes: str, body: str) -> str:
    """A statement made of CTE definitions and a final SELECT."""
    return f"WITH {ctes.strip()}\n{body.strip()}"
