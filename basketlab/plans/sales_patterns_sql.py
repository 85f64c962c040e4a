"""DuckDB reference queries for the sales analyses."""

from basketlab.plans.shared_sql import RULES, TOP_INTERESTS, build_itemsets_cte

RETURNED_PARTS = """
    SELECT 0, l_partkey, list_distinct(list(n_name))
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_returnflag = 'R' AND l_partkey IS NOT NULL
    GROUP BY l_partkey"""

_ORDERED_TYPES = """
    SELECT 0, l_orderkey, list_distinct(list(nullif(p_type, '')))
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
    GROUP BY l_orderkey"""

RETURN_INTERESTS = f"""
WITH RECURSIVE {build_itemsets_cte(RETURNED_PARTS, "ceil(0.04::DOUBLE * n)")}, {RULES} {TOP_INTERESTS}"""

TYPE_RULES = f"""
WITH RECURSIVE {build_itemsets_cte(_ORDERED_TYPES, "ceil(0.01::DOUBLE * n)")}, {RULES}
SELECT antecedent, consequent, freq, confidence FROM rules"""
