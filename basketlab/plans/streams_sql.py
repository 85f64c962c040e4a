"""Batch DuckDB SQL queries equivalent to the streaming jobs' final results."""

from basketlab.plans.shared_sql import (
    PLANT_MIN_COUNT,
    PLOTS,
    STATE_RULES,
    LATEST_REVISIONS_CTE,
    build_itemsets_cte,
)

_LAST_YEAR = """
    SELECT 0, survey_id, items FROM plots
    WHERE surveyed_at >= (
        SELECT date_trunc('month', max(surveyed_at)) - INTERVAL 11 MONTH FROM plots)"""

RECENT_ITEMSETS = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_LAST_YEAR, PLANT_MIN_COUNT)}
SELECT array_to_string(items, ',') AS items, freq FROM itemsets"""

LATEST_REVISIONS = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT plant, revision_id, op,
       if(op = 'put', coalesce(array_to_string(items, ','), ''), NULL) AS states
FROM winners"""

SIGHTED_PAIRS = """
SELECT state, plant, count(DISTINCT sighting_id) AS sighting_count,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM sightings WHERE plant <> '' AND state <> '' GROUP BY state, plant"""

MONTHLY_PAIRS = f"""
WITH {PLOTS},
timely AS (
    SELECT survey_id, items, strftime(surveyed_at, '%Y-%m') AS month,
           count(*) OVER (PARTITION BY month) AS baskets
    FROM plots WHERE received_at <= surveyed_at + INTERVAL 720 HOUR),
held AS (SELECT survey_id, month, baskets, unnest(items) AS plant FROM timely)
SELECT a.month, a.plant AS plant_a, b.plant AS plant_b, count(*) AS freq, a.baskets
FROM held a JOIN held b ON a.survey_id = b.survey_id AND a.plant < b.plant
GROUP BY ALL HAVING freq >= greatest(2, ceil(0.01::DOUBLE * a.baskets))"""

OUTINGS = """
WITH once AS (SELECT DISTINCT * FROM sightings WHERE observer_id NOTNULL AND observed_at NOTNULL),
gaps AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY observer_id ORDER BY observed_at) AS previous
    FROM once),
numbered AS (
    SELECT *, count(*) FILTER (observed_at > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY observer_id ORDER BY observed_at) AS outing
    FROM gaps)
SELECT observer_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS sighting_count,
       coalesce(string_agg(DISTINCT plant, ',' ORDER BY plant) FILTER (plant <> ''), '') AS plants
FROM numbered GROUP BY observer_id, outing"""

BEST_SUGGESTIONS = f"""
WITH RECURSIVE {STATE_RULES},
puts AS (
    SELECT DISTINCT revision_id, list_filter(coalesce(states, []), lambda s: s NOTNULL) AS held
    FROM plant_revisions WHERE op = 'put')
SELECT revision_id, consequent AS suggestion, confidence
FROM puts LEFT JOIN rules ON list_has_all(held, body) AND NOT list_contains(held, consequent)
QUALIFY row_number() OVER (PARTITION BY revision_id ORDER BY confidence DESC, consequent) = 1"""
