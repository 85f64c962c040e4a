"""DuckDB reference queries for the state itemset and association rule analyses."""

from basketlab.plans.shared_sql import (
    CHECKLIST,
    GROUP_COUNT_COMPARISON,
    REVISED_CHECKLIST,
    RULES,
    STATE_MIN_COUNT,
    STATE_RULES,
    TOP_INTERESTS,
    build_itemsets_cte,
)

STATE_SUPPORT = f"""
WITH {CHECKLIST}
SELECT state, count(*) AS freq, freq / (SELECT count(*) FROM lines) AS support
FROM (SELECT unnest(items) AS state FROM lines) GROUP BY state"""

ITEMSETS = f"""
WITH RECURSIVE {STATE_RULES}
SELECT array_to_string(s.items, ',') AS items, len(s.items)::INT AS size, freq FROM itemsets s"""

LARGEST_ITEMSETS = f"""
SELECT row_number() OVER (ORDER BY size DESC, freq DESC, items)::INT AS rank, *
FROM ({ITEMSETS}) QUALIFY rank <= 15"""

CONFIDENT_RULES = f"""
WITH RECURSIVE {STATE_RULES} SELECT antecedent, consequent, confidence FROM rules"""

LONGEST_RULES = f"""
WITH RECURSIVE {STATE_RULES}
SELECT row_number() OVER (ORDER BY len(body) DESC, confidence DESC, antecedent, consequent)::INT
           AS rank,
       antecedent, consequent, confidence
FROM rules QUALIFY rank <= 15"""

RULE_INTERESTS = f"""
WITH RECURSIVE {STATE_RULES}
SELECT antecedent, consequent, confidence, consequent_freq, interest FROM rules"""

LONGEST_RULE_INTERESTS = f"WITH RECURSIVE {STATE_RULES} {TOP_INTERESTS}"

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {STATE_RULES}
SELECT array_to_string(s.items, ',') AS items, s.freq, count(larger.freq) = 0 AS maximal
FROM itemsets s
LEFT JOIN itemsets larger ON larger.items <> s.items AND list_has_all(larger.items, s.items)
GROUP BY s.items, s.freq HAVING coalesce(max(larger.freq), 0) < s.freq"""

PRODUCTIVE_RULES = f"""
WITH RECURSIVE {STATE_RULES}
SELECT r.antecedent, r.consequent, r.confidence,
       greatest(max(z.confidence), max(r.consequent_freq / r.n)) AS best_simpler
FROM rules r LEFT JOIN splits z
  ON z.consequent = r.consequent AND len(z.body) < len(r.body) AND list_has_all(r.body, z.body)
GROUP BY r.antecedent, r.consequent, r.confidence HAVING r.confidence > best_simpler"""

NEGATIVELY_CORRELATED_PAIRS = f"""
WITH {CHECKLIST},
holders AS (
    SELECT state, list(line_pos) AS held, len(held) AS size, (SELECT count(*) FROM lines) AS n
    FROM (SELECT line_pos, unnest(items) AS state FROM lines) GROUP BY state),
common AS (FROM holders WHERE size >= {STATE_MIN_COUNT})
SELECT a.state AS antecedent, b.state AS consequent, len(list_intersect(a.held, b.held)) AS freq,
       freq / a.size AS confidence, confidence - b.size / a.n AS signed_interest
FROM common a JOIN common b ON a.state <> b.state
WHERE freq * a.n < a.size * b.size"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {CHECKLIST},
{build_itemsets_cte("SELECT 0, line_pos, items FROM lines", "(8 * n + 99) // 100")}, {RULES},
grid AS (SELECT s, unnest([30, 50, 70, 90]) AS c FROM (SELECT unnest([8, 10, 15, 20, 30]) AS s))
SELECT s AS support_pct, c AS confidence_pct,
       (SELECT count(*) FROM itemsets WHERE freq * 100 >= s * n) AS itemsets,
       (SELECT coalesce(max(len(items)), 0) FROM itemsets WHERE freq * 100 >= s * n)::INT
           AS largest,
       (SELECT count(*) FROM splits WHERE freq * 100 >= greatest(s * n, c * body_freq)) AS rules
FROM grid"""

WATCHED_SUPPORT = f"""
WITH {CHECKLIST},
watched AS (
    SELECT watch_id, list_distinct(list_filter(coalesce(states, []), lambda s: s <> '')) AS wanted
    FROM watched_itemsets)
SELECT watch_id, len(wanted)::INT AS size, count(line_pos) AS freq,
       freq / nullif((SELECT count(*) FROM lines), 0) AS support
FROM watched LEFT JOIN lines ON list_has_all(items, wanted) GROUP BY watch_id, wanted"""

BEST_SHORT_RULES = f"""
WITH {CHECKLIST},
held AS (SELECT line_pos, unnest(items) AS state FROM lines),
bodies AS (
    SELECT line_pos, a.state AS x, b.state AS y FROM held a JOIN held b USING (line_pos)
    WHERE x <= y),
matches AS (SELECT x, y, count(*) AS matched FROM bodies GROUP BY ALL),
hits AS (
    SELECT x, y, state AS consequent, count(*) AS freq FROM bodies JOIN held USING (line_pos)
    WHERE state <> x AND state <> y GROUP BY ALL),
rules AS (
    SELECT consequent, if(x = y, x, x || ',' || y) AS antecedent, freq, freq / matched AS confidence
    FROM hits JOIN matches USING (x, y)
    WHERE freq >= (SELECT ceil(0.01::DOUBLE * count(*)) FROM lines) AND confidence >= 0.3::DOUBLE)
SELECT consequent, row_number() OVER best::INT AS rank, antecedent, freq, confidence FROM rules
WINDOW best AS (PARTITION BY consequent ORDER BY confidence DESC, freq DESC, antecedent)
QUALIFY rank <= 3"""

STATE_SUGGESTIONS = f"""
WITH RECURSIVE {STATE_RULES},
best AS (
    SELECT items, consequent AS state, antecedent, confidence
    FROM (SELECT DISTINCT items FROM lines)
    JOIN rules ON list_has_all(items, body) AND NOT list_contains(items, consequent)
    QUALIFY row_number() OVER (
        PARTITION BY items, consequent ORDER BY confidence DESC, len(body), antecedent) = 1)
SELECT line_pos, state, antecedent, confidence FROM lines JOIN best USING (items)"""

_BEFORE_AND_AFTER = """
    SELECT 0, plant, items FROM ranges UNION ALL SELECT 1, plant, items FROM revised"""

REFRESHED_ITEMSETS = f"""
WITH RECURSIVE {REVISED_CHECKLIST}, {build_itemsets_cte(_BEFORE_AND_AFTER, STATE_MIN_COUNT)}, {GROUP_COUNT_COMPARISON}
SELECT array_to_string(c.items, ',') AS items, first AS freq_before, second AS freq_after,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN max(grp) = 1 THEN 'entered' ELSE 'left' END AS status
FROM compared c JOIN itemsets s ON s.items = c.items GROUP BY c.items, first, second"""
