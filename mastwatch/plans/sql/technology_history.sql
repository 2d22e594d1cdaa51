WITH days AS (
    SELECT tower_id, day, first(technology ORDER BY n DESC, technology) AS technology
    FROM (SELECT tower_id, publish_ts::DATE AS day, technology, count(*) AS n FROM ($history) GROUP BY ALL)
    GROUP BY ALL
), changes AS (
    SELECT * FROM days QUALIFY technology IS DISTINCT FROM lag(technology) OVER (PARTITION BY tower_id ORDER BY day)
), versions AS (
    SELECT tower_id, row_number() OVER w AS version_no, technology, day AS valid_from, lead(day) OVER w AS valid_to
    FROM changes
    WINDOW w AS (PARTITION BY tower_id ORDER BY day)
)
SELECT versions.*, count(*) AS active_days
FROM versions JOIN days
  ON days.tower_id = versions.tower_id AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)
GROUP BY ALL
