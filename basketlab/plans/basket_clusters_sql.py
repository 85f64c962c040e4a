"""DuckDB reference query for seed sampling. Iterative results are verified by brute force."""

from basketlab.plans.shared_sql import CHECKLIST

SEED_SAMPLE = f"""
WITH {CHECKLIST}
SELECT (row_number() OVER (ORDER BY md5('28447:' || plant), plant) - 1)::INT AS draw, plant
FROM ranges QUALIFY draw < 14"""
