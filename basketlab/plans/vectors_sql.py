"""DuckDB SQL equivalents of the vector analyses."""

from basketlab.plans.shared_sql import CHECKLIST

_POINTS = """
points AS (
    FROM specimens
    WHERE len(traits) = 12 AND len(list_filter(traits, lambda x: isfinite(x))) = 12)"""

_DISTANCES = f"""{CHECKLIST},
sizes AS (SELECT state, count(plant) AS size FROM named LEFT JOIN ones USING (state) GROUP BY ALL),
overlapping AS (
    SELECT a.state AS state_a, b.state AS state_b, count(*) AS n
    FROM ones a JOIN ones b USING (plant) GROUP BY ALL),
distances AS (
    SELECT a.state AS state_a, b.state AS state_b, coalesce(n, 0) AS shared,
           a.size + b.size - 2 * shared AS distance
    FROM sizes a JOIN sizes b ON true
    LEFT JOIN overlapping o ON o.state_a = a.state AND o.state_b = b.state)"""

_CELLS = f"""{CHECKLIST},
numbered AS (SELECT *, row_number() OVER (ORDER BY first_pos) - 1 AS number FROM ranges),
listed AS (SELECT list(state) FROM named SEMI JOIN state_list USING (state)),
cells AS (
    SELECT state, number // 4096 AS block, number, plant, list_contains(items, state)::INT AS bit
    FROM (SELECT *, unnest((FROM listed)) AS state FROM numbered))"""

PRESENCE = f"""
WITH {CHECKLIST}
SELECT p.*, ones.state IS NOT NULL AS present
FROM presence_probes p LEFT JOIN ones ON ones.plant = p.plant AND ones.state = p.state"""

PROBED_DISTANCES = f"""
WITH {_DISTANCES}
SELECT probe_id, state_a, state_b, distance
FROM distance_probes LEFT JOIN distances USING (state_a, state_b)"""

INCIDENCE_PAIRS = (
    f"WITH {CHECKLIST} SELECT state, plant FROM named LEFT JOIN ones USING (state)"
)

PRESENCE_MAPS = f"""
WITH {_CELLS}
SELECT state, block, map(list(plant ORDER BY number), list(bit ORDER BY number)) AS presence
FROM cells GROUP BY state, block"""

DENSE_VECTORS = f"""
WITH {_CELLS}
SELECT state, block, list(bit::DOUBLE ORDER BY number) AS vector FROM cells GROUP BY state, block"""

DISTANCE_MATRIX = f"""
WITH {_DISTANCES}
SELECT *, row_number() OVER (PARTITION BY state_a ORDER BY distance, state_b)::INT AS neighbour_rank
FROM distances WHERE state_a <> state_b"""

SPECIMEN_DISTANCES = f"""
WITH {_POINTS}
SELECT pair_id, specimen_a, specimen_b,
       list_sum(list_transform(range(1, 13), lambda i: pow(a.traits[i] - b.traits[i], 2)))
           AS distance
FROM specimen_pairs
LEFT JOIN points a ON a.specimen_id = specimen_a
LEFT JOIN points b ON b.specimen_id = specimen_b"""

RANGE_NEIGHBOURS = f"""
WITH {CHECKLIST},
kinds AS (SELECT items, len(items) AS size, count(*) AS plants FROM ranges GROUP BY items),
gaps AS (
    SELECT a.items, b.plants, a.size + b.size - 2 * len(list_intersect(a.items, b.items)) AS gap
    FROM kinds a JOIN kinds b ON b.size BETWEEN a.size - 2 AND a.size + 2),
counts AS (
    SELECT items, sum(if(gap = 0, plants, 0))::BIGINT - 1 AS at_0,
           sum(if(gap = 1, plants, 0))::BIGINT AS at_1, sum(if(gap = 2, plants, 0))::BIGINT AS at_2
    FROM gaps GROUP BY items)
SELECT plant, at_0, at_1, at_2 FROM ranges JOIN counts USING (items)"""

UNLISTED_SIGHTINGS = f"""
WITH {CHECKLIST}
SELECT plant, state,
       if(plant IN (SELECT plant FROM ranges), 'outside_range', 'unknown_plant') AS reason,
       count(DISTINCT sighting_id) AS sighting_count, count(DISTINCT observer_id) AS observers
FROM sightings ANTI JOIN ones USING (plant, state)
WHERE plant <> '' AND state <> '' GROUP BY plant, state"""

COUNTRY_CENTROIDS = f"""
WITH {CHECKLIST},
members AS (
    SELECT state, country, count(*) OVER (PARTITION BY country) AS size
    FROM named JOIN state_names USING (state) WHERE country IS NOT NULL)
SELECT country, plant, count(*) AS total, size, total / size AS mean
FROM ones JOIN members USING (state) GROUP BY country, plant, size"""

HABIT_CENTROIDS = f"""
WITH {_POINTS}
SELECT habit, coordinate::INT AS coordinate, count(*) AS size, avg(value) AS mean
FROM (SELECT habit, unnest(range(12)) AS coordinate, unnest(traits) AS value FROM points)
WHERE habit IS NOT NULL GROUP BY habit, coordinate"""
