"""Shared CTEs for the DuckDB reference queries used to validate the analyses."""

# `lines` has one row per checklist line. `ranges` deduplicates by plant, keeping the last line's
# items. `named` lists the distinct states across all lines.
CHECKLIST = """
lines AS (
    SELECT line_pos, line, string_split(line, ',')[1] AS plant,
           string_split(line, ',')[2:] AS tokens,
           list_filter(tokens, lambda s: s <> '') AS states,
           list_sort(list_distinct(states)) AS items
    FROM plant_lines),
ranges AS (
    SELECT plant, min(line_pos) AS first_pos, arg_max(items, line_pos) AS items
    FROM lines GROUP BY plant),
named AS (SELECT DISTINCT unnest(items) AS state FROM lines),
ones AS (SELECT unnest(items) AS state, plant FROM ranges)"""

# `plots` contains the deduplicated surveys, each with its distinct plants as `items`.
PLOTS = """
plots AS (
    SELECT DISTINCT survey_id, state, surveyed_at, received_at,
           list_sort(list_distinct(list_filter(coalesce(plants, []), lambda p: p <> ''))) AS items
    FROM surveys)"""

# `winners` contains the latest valid revision for each plant.
LATEST_REVISIONS_CTE = """
winners AS (
    SELECT plant, revision_id, op,
           list_sort(list_distinct(list_filter(coalesce(states, []), lambda s: s <> ''))) AS items
    FROM plant_revisions
    WHERE plant IS NOT NULL AND revised_at IS NOT NULL AND op IN ('put', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY plant ORDER BY revised_at DESC, revision_id DESC) = 1)"""

# `revised` contains the checklist baskets after applying the latest upserts and deletes.
REVISED_CHECKLIST = f"""{CHECKLIST}, {LATEST_REVISIONS_CTE},
revised AS (
    SELECT plant, items, NULL::BIGINT AS revision_id FROM ranges ANTI JOIN winners USING (plant)
    UNION ALL
    SELECT plant, items, revision_id FROM winners WHERE op = 'put')"""

# Requires `itemsets`. `splits` has all candidate rules; `rules` keeps those with confidence >= 0.3.
RULES = """
splits AS (
    SELECT a.items AS body, array_to_string(a.items, ',') AS antecedent, s.consequent, s.freq, s.n,
           a.freq AS body_freq, c.freq AS consequent_freq, s.freq / a.freq AS confidence,
           abs(confidence - c.freq / s.n) AS interest
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) s
    JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> s.consequent)
    JOIN itemsets c ON c.items = [s.consequent]),
rules AS (FROM splits WHERE confidence >= 0.3::DOUBLE)"""

TOP_INTERESTS = """
SELECT row_number() OVER (ORDER BY len(body) DESC, interest DESC, antecedent, consequent)::INT
           AS rank,
       antecedent, consequent, confidence, consequent_freq, interest
FROM rules QUALIFY rank <= 15"""


def build_itemsets_cte(baskets_query: str, min_count_expr: str) -> str:
    """Build the `itemsets(grp, items, freq, n)` CTE from a query returning `grp, basket, items`.

    `min_count_expr` is the minimum support count for `n` baskets. Requires `WITH RECURSIVE`.
    """
    return f"""
baskets(grp, basket, items) AS ({baskets_query}),
sizes AS (SELECT grp, n, {min_count_expr} AS need FROM (SELECT grp, count(*) AS n FROM baskets GROUP BY grp)),
entries AS (
    FROM (SELECT grp, basket, unnest(items) AS item FROM baskets) JOIN sizes USING (grp)
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= need),
hits(grp, basket, items, tail) AS (
    SELECT grp, basket, [item], item FROM entries
    UNION ALL
    SELECT h.grp, h.basket, list_append(h.items, e.item), e.item
    FROM hits h JOIN entries e ON e.grp = h.grp AND e.basket = h.basket AND e.item > h.tail
    QUALIFY count(*) OVER (PARTITION BY h.grp, h.items, e.item) >= e.need),
itemsets AS (
    SELECT grp, items, count(*) AS freq, n FROM hits JOIN sizes USING (grp) GROUP BY ALL)"""


STATE_MIN_COUNT = "ceil(0.1::DOUBLE * n)"
PLANT_MIN_COUNT = "greatest(ceil(0.01::DOUBLE * n), 5)"
STATE_RULES = f"{CHECKLIST}, {build_itemsets_cte('SELECT 0, line_pos, items FROM lines', STATE_MIN_COUNT)}, {RULES}"

# Requires `itemsets` and `baskets` with groups 0 and 1. Counts each frequent itemset in both.
GROUP_COUNT_COMPARISON = """
compared AS (
    SELECT s.items, count(*) FILTER (b.grp = 0) AS first, count(*) FILTER (b.grp = 1) AS second
    FROM (SELECT DISTINCT items FROM itemsets) s JOIN baskets b ON list_has_all(b.items, s.items)
    GROUP BY s.items)"""
