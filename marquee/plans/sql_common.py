"""DuckDB SQL pieces that state, independently of the Spark code, what the
prepared rows are.  Query-specific SQL lives beside each job."""

VALID_RATINGS_CTE = """valid AS (
  SELECT * FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
)"""

PREPARED_CTE = VALID_RATINGS_CTE + """,
prepared AS (
  SELECT v.user_id, v.movie_id, v.rating, v.ts,
         regexp_replace(m.title, '[/(][0-9]{4}[/)]$', '') AS title,
         m.genres,
         TRY_CAST(NULLIF(regexp_extract(m.title, '[/(]([0-9]{4})[/)]$', 1), '') AS INTEGER) AS release_year,
         u.rating_variety
  FROM valid v
  LEFT JOIN movies m ON v.movie_id = m.movie_id
  LEFT JOIN (SELECT user_id, COUNT(DISTINCT rating) AS rating_variety FROM valid GROUP BY user_id) u
         ON v.user_id = u.user_id
)"""

UTC_YEAR_SQL = "year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"


def with_prepared(body: str) -> str:
    return "WITH " + PREPARED_CTE + "\n" + body
