"""DuckDB reference queries for the plant itemset and association rule analyses."""

from basketlab.plans.shared_sql import (
    GROUP_COUNT_COMPARISON,
    PLANT_MIN_COUNT,
    PLOTS,
    RULES,
    build_itemsets_cte,
)

_ALL_BASKETS = "SELECT 0, survey_id, items FROM plots"
_TRAINING_BASKETS = f"{_ALL_BASKETS} WHERE year(surveyed_at) < 2024"
_BY_PERIOD = (
    "SELECT (year(surveyed_at) >= 2023)::INT, survey_id, items FROM plots "
    "WHERE surveyed_at IS NOT NULL"
)
_BY_GENUS = """
    SELECT 0, survey_id, list_filter(
        list_distinct(list_transform(items, lambda p: split_part(p, ' ', 1))), lambda g: g <> '')
    FROM plots"""

_PAIRS = """
held AS (SELECT survey_id, unnest(items) AS plant FROM plots),
pairs AS (
    SELECT a.plant, b.plant AS companion, count(*) AS freq
    FROM held a JOIN held b ON a.survey_id = b.survey_id AND a.plant <> b.plant GROUP BY ALL)"""

PAIR_COUNTS = f"WITH {PLOTS}, {_PAIRS} FROM pairs WHERE plant < companion"

PLANT_RULES = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_ALL_BASKETS, PLANT_MIN_COUNT)}, {RULES}
SELECT antecedent, consequent, freq, confidence, interest,
       confidence / (consequent_freq / n) AS lift
FROM rules"""

HOLDOUT_RULES = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_TRAINING_BASKETS, PLANT_MIN_COUNT)}, {RULES},
later AS (FROM plots WHERE year(surveyed_at) >= 2024)
SELECT antecedent, consequent, confidence, count(survey_id) AS test_matches,
       count(*) FILTER (list_contains(items, consequent)) AS test_hits,
       test_hits / nullif(test_matches, 0) AS test_confidence
FROM rules LEFT JOIN later ON list_has_all(items, body)
GROUP BY antecedent, consequent, confidence"""

_TOP_100_PAIR_MIN_COUNT = """coalesce(
    (SELECT freq FROM pairs WHERE plant < companion ORDER BY freq DESC LIMIT 1 OFFSET 99), 1)"""

TOP_FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {PLOTS}, {_PAIRS}, {build_itemsets_cte(_ALL_BASKETS, _TOP_100_PAIR_MIN_COUNT)},
combinations AS (
    SELECT array_to_string(s.items, ',') AS items, len(s.items)::INT AS size, freq
    FROM itemsets s WHERE size > 1)
SELECT row_number() OVER (ORDER BY freq DESC, size, items)::INT AS rank, *
FROM combinations QUALIFY rank <= 100"""

_BY_STATE = "SELECT state, survey_id, items FROM plots WHERE state <> ''"

ITEMSETS_PER_STATE = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_BY_STATE, "greatest(ceil(0.1::DOUBLE * n), 5)")}
SELECT grp AS state, array_to_string(items, ',') AS items, freq, n AS baskets FROM itemsets"""

GENUS_RULES = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_BY_GENUS, PLANT_MIN_COUNT)}, {RULES}
SELECT antecedent, consequent, freq, confidence FROM rules"""

EMERGING_ITEMSETS = f"""
WITH RECURSIVE {PLOTS}, {build_itemsets_cte(_BY_PERIOD, PLANT_MIN_COUNT)}, {GROUP_COUNT_COMPARISON},
scaled AS (
    SELECT *, first * coalesce((SELECT n FROM sizes WHERE grp = 1), 1) AS was,
              second * coalesce((SELECT n FROM sizes WHERE grp = 0), 1) AS became
    FROM compared)
SELECT array_to_string(items, ',') AS items, first AS freq_early, second AS freq_late,
       if(became > was, 'rising', 'fading') AS trend
FROM scaled WHERE became >= 2 * was OR was >= 2 * became"""

TOP_COOCCURRING_PLANTS = f"""
WITH {PLOTS}, {_PAIRS}, totals AS (SELECT plant, count(*) AS n FROM held GROUP BY plant)
SELECT plant, row_number() OVER (PARTITION BY plant ORDER BY freq DESC, companion)::INT AS rank,
       companion, freq, freq / n AS confidence
FROM pairs JOIN totals USING (plant) WHERE freq >= 2 QUALIFY rank <= 3"""
