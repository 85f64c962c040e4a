"""DuckDB reference queries for the basket table analyses."""

from basketlab.plans.shared_sql import CHECKLIST, REVISED_CHECKLIST

NUMBERED_BASKETS = f"""
WITH {CHECKLIST}
SELECT row_number() OVER (ORDER BY line_pos) - 1 AS id, plant, states FROM lines"""

FIRST_BASKETS = f"""
SELECT *, concat(id, ',', plant, ',[',
                 array_to_string(list_transform(states, lambda s: '''' || s || ''''), ', '),
                 ']') AS report_line
FROM ({NUMBERED_BASKETS}) WHERE id < 11"""

REPORT_LINES = """
WITH quoted AS (
    SELECT *, list_transform(plants, lambda p: coalesce('''' || p || '''', 'None')) AS names,
           if(plants IS NULL, 'None', concat('[', array_to_string(names, ', '), ']')) AS list
    FROM surveys)
SELECT translate(concat_ws(',', survey_id, coalesce(state, 'None'), list), chr(13) || chr(10), '  ')
           AS report_line
FROM quoted"""

LINE_PROBLEMS = f"""
WITH {CHECKLIST}, written AS (FROM lines WHERE line <> '')
SELECT line_pos, 'blank_line' AS problem FROM lines WHERE line = ''
UNION SELECT line_pos, 'no_plant' FROM written WHERE plant = ''
UNION SELECT line_pos, 'no_states' FROM written WHERE len(states) = 0
UNION SELECT line_pos, 'empty_token' FROM written WHERE list_contains(tokens, '')
UNION SELECT line_pos, 'repeated_state' FROM written WHERE len(items) < len(states)
UNION SELECT line_pos, 'unknown_state'
      FROM (SELECT line_pos, unnest(items) AS state FROM written)
      ANTI JOIN state_names USING (state)
UNION SELECT line_pos, 'superseded' FROM written WHERE plant <> ''
      QUALIFY line_pos < max(line_pos) OVER (PARTITION BY plant)"""

CODE_COVERAGE = f"""
WITH {CHECKLIST},
used AS (SELECT state, count(*) AS n FROM (SELECT unnest(items) AS state FROM lines) GROUP BY ALL),
codes AS (FROM named UNION SELECT state FROM state_list UNION SELECT state FROM state_names)
SELECT state, coalesce(n, 0) AS line_count, state IN (SELECT state FROM state_list) AS listed,
       state IN (SELECT state FROM state_names) AS named, state_name
FROM codes LEFT JOIN used USING (state) LEFT JOIN state_names USING (state)"""

LISTED_BASKETS = f"""
WITH {CHECKLIST},
marked AS (SELECT *, (SELECT list(state) FROM state_list) AS allowed FROM lines),
cut AS (SELECT *, list_filter(states, lambda s: list_contains(allowed, s)) AS kept FROM marked)
SELECT line_pos, plant, kept AS states, (len(cut.states) - len(kept))::INT AS dropped FROM cut"""

SIGHTED_BASKETS = r"""
SELECT plant, plant || ',' || string_agg(DISTINCT state, ',' ORDER BY state) AS line,
       count(DISTINCT state)::INT AS state_count, count(DISTINCT sighting_id) AS sighting_count
FROM sightings
WHERE plant <> '' AND state <> '' AND NOT regexp_matches(plant || state, '[,\r\n]')
GROUP BY plant"""

MERGED_BASKETS = f"""
WITH {REVISED_CHECKLIST}
SELECT plant, coalesce(array_to_string(items, ','), '') AS states, revision_id FROM revised"""
