"""Small edge-case tables for testing the analyses.

All data is synthetic, including the deliberately malformed text. Most feeds are skewed, with a third
of their rows on one hot key. Timestamps fall on DST transitions and exactly on the jobs' thresholds.
"""

import math
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from basketlab.sources.tables import SCHEMAS

TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
UNICODE_EDGE_CASES = ["\ufeffmark", "\uff5e", "\U0001f331", "e\u0301", "\xe9"]
TEXT_EDGE_CASES = [" ", "o'hara", '"q"', "None", *UNICODE_EDGE_CASES, "a\\b\t"]
CSV_UNSAFE_VALUES = ["with,comma", "two\nlines", "return\r", "", None]
LISTED_STATES = [f"s{number:02d}" for number in range(66)] + ["s01 x", "\U0001f331"]
REGIONS = [
    ["s01", "s01 x", "s02", "s06", "s30", "unlisted"],
    ["s34", "s14", "s15", "s52", "\U0001f331", "\uff5e"],
    ["s45", "s53", "s24", "s00"],
]
PLANTS = [
    f"genus{number % 9} species{number}" for number in range(150)
] + TEXT_EDGE_CASES
DST_START = datetime(2023, 3, 12, 1, 0)


def write_edge_case_tables(folder):
    rng = Random(7)
    rows = (
        _generate_checklist_tables(rng)
        | _generate_feed_tables(rng)
        | _generate_specimen_tables(rng)
        | _generate_sales_tables(rng)
    )
    write_tables(folder, rows)


def write_tables(folder, rows_by_table):
    """Write every table as Parquet with its rows shuffled. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = list(rows_by_table.get(name, ()))
        Random(0).shuffle(records)
        fields = [field.split() for field in schema.split(", ")]
        columns = {
            column: pa.array([record[i] for record in records], TYPES[data_type])
            for i, (column, data_type) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def _sample_fraction(rng, values, fraction):
    return [value for value in values if rng.random() < fraction]


def _inject_edge_case(rng, default, *edge_cases):
    return default if rng.random() < 0.88 else rng.choice(edge_cases)


def _choose_skewed_key(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _generate_plant_states(rng):
    states = _sample_fraction(rng, rng.choice(REGIONS), 0.8) + _sample_fraction(
        rng, LISTED_STATES[12:40], 0.02
    )
    states += _sample_fraction(rng, REGIONS[0], 0.6) if rng.random() < 0.3 else []
    # These two sampled states always co-occur, so their vectors are identical.
    return states + (["s55", "s57"] if rng.random() < 0.1 else [])


def _generate_checklist_tables(rng):
    lines = ["\ufeffstart,s01", "gone,s11,only here", "gone,s01"]
    for _ in range(330):
        tokens = _generate_plant_states(rng) + _inject_edge_case(
            rng, [], [""], ["s01"], [" s01"], ["S01", ""]
        )
        lines.append(
            ",".join([_choose_skewed_key(rng, "\ufeffhot", PLANTS + [""]), *tokens])
        )
    lines += ["", "", "bare", "trailing,", ",,", ""]
    states = [
        *LISTED_STATES[:16],
        *REGIONS[1],
        "unlisted",
        "only here",
        "nowhere",
        "",
        None,
    ]
    plants = [*PLANTS[:20], *TEXT_EDGE_CASES, "gone", "\ufeffstart", "start", "", None]
    countries = ["north", "south", "", None]
    return {
        "plant_lines": [(7 * i - 20, line) for i, line in enumerate(lines)],
        "state_list": list(enumerate(LISTED_STATES)),
        "state_names": [
            (
                state,
                _inject_edge_case(rng, f"{state}, name", None),
                rng.choice(countries),
            )
            for state in [*LISTED_STATES[1:], "only here", "unused"]
        ],
        "presence_probes": [
            (i, _choose_skewed_key(rng, "\ufeffhot", plants), rng.choice(states))
            for i in range(600)
        ],
        "distance_probes": [
            (i, _choose_skewed_key(rng, "s01", states), rng.choice(states))
            for i in range(300)
        ],
        "watched_itemsets": [
            (
                watch_id,
                _inject_edge_case(
                    rng,
                    _generate_plant_states(rng)[:3],
                    None,
                    [],
                    [None, ""],
                    ["s01", "s01", "no"],
                ),
            )
            for watch_id in range(120)
        ],
    }


def _generate_event_time(rng):
    months = [
        (2022, 12),
        (2023, 1),
        (2023, 3),
        (2023, 4),
        (2023, 11),
        (2024, 1),
        (2024, 3),
    ]
    return datetime(*rng.choice(months), 1) + timedelta(
        hours=rng.choice([0, 0, 2, 266])
    )


def _generate_arrival_time(rng, event_time):
    delays = [
        timedelta(days=30),
        timedelta(days=30, microseconds=1),
        timedelta(days=400),
    ]
    return (event_time or DST_START) + _inject_edge_case(
        rng, timedelta(hours=1), timedelta(-1), *delays
    )


def _add_duplicates(rng, records):
    return records + _sample_fraction(rng, records, 0.1) + records[:1] * 40


def _generate_plot_plants(rng, survey_index):
    if survey_index % 60 == 0:
        rare_species = rng.sample(range(900), 65 + survey_index % 180)
        return [f"rare {species}" for species in rare_species] + PLANTS[:2]
    community = rng.choice(
        [PLANTS[:5], PLANTS[4:9], TEXT_EDGE_CASES[3:8], PLANTS[9:12] + [" lead"]]
    )
    plants = _sample_fraction(rng, community, 0.7) + _sample_fraction(
        rng, PLANTS[:40], 0.03
    )
    return _inject_edge_case(
        rng, plants, None, [], plants * 2, plants + CSV_UNSAFE_VALUES[1:]
    )


def _generate_feed_tables(rng):
    revisions, sightings, surveys = [], [], []
    for i in range(260):
        event_time = _inject_edge_case(rng, _generate_event_time(rng), None)
        plant = _choose_skewed_key(rng, PLANTS[0], [*PLANTS[90:], "new", "", None])
        op = _inject_edge_case(
            rng, rng.choice(["put", "put", "delete"]), "PUT", "review", None
        )
        default_states = _generate_plant_states(rng) + REGIONS[2][:2]
        states = _inject_edge_case(
            rng, default_states, None, [], [None, "", "s01", "s01"]
        )
        revisions.append(
            (i, plant, op, states, event_time, _generate_arrival_time(rng, event_time))
        )
    for i in range(700):
        offset = timedelta(
            minutes=15 * rng.randrange(120), microseconds=_inject_edge_case(rng, 0, 1)
        )
        start = _inject_edge_case(
            rng, DST_START, datetime(1969, 12, 31, 12), datetime(2024, 11, 3)
        )
        event_time = _inject_edge_case(rng, start + offset, None)
        plant = _choose_skewed_key(
            rng, PLANTS[0], [*PLANTS[130:], "unheard of", *CSV_UNSAFE_VALUES]
        )
        state = rng.choice([*REGIONS[0], *REGIONS[1], *CSV_UNSAFE_VALUES])
        observer = _choose_skewed_key(rng, 1, [*range(2, 9), None])
        sightings.append(
            (
                2**40 + i,
                plant,
                state,
                observer,
                event_time,
                _generate_arrival_time(rng, event_time),
            )
        )
    for i in range(420):
        event_time = _inject_edge_case(rng, _generate_event_time(rng), None)
        state = _choose_skewed_key(rng, "s01", [*REGIONS[1], *CSV_UNSAFE_VALUES])
        surveys.append(
            (
                i - 5,
                state,
                _generate_plot_plants(rng, i),
                event_time,
                _generate_arrival_time(rng, event_time),
            )
        )
    return {
        "plant_revisions": _add_duplicates(rng, revisions),
        "sightings": _add_duplicates(rng, sightings),
        "surveys": _add_duplicates(rng, surveys),
    }


def _generate_specimen_tables(rng):
    centroids = [[1e4 + rng.uniform(0, 40) for _ in range(12)] for _ in range(7)]
    specimens = []
    for i in range(360):
        cluster = rng.randrange(len(centroids))
        traits = _choose_skewed_key(
            rng, centroids[0], [[x + rng.gauss(0, 3) for x in centroids[cluster]]]
        )
        invalid_traits = (
            [*traits[:5], value, *traits[6:]]
            for value in (None, math.nan, math.inf, -math.inf)
        )
        traits = _inject_edge_case(
            rng, traits, None, [], traits[1:], traits + [1.0], *invalid_traits
        )
        habit = _inject_edge_case(rng, f"habit{cluster % 4}", None, "", "Habit0")
        event_time = (
            datetime(2024, 1, 1)
            if cluster == 6
            else _inject_edge_case(rng, _generate_event_time(rng), None)
        )
        specimens.append((3 * i - 40, None, habit, traits, event_time))
    ids = [*range(-40, 100), None]
    pairs = [(i, _choose_skewed_key(rng, -1, ids), rng.choice(ids)) for i in range(900)]
    return {"specimens": specimens, "specimen_pairs": pairs}


def _generate_sales_tables(rng):
    def generate_foreign_key(parent_count):
        return _inject_edge_case(
            rng, rng.randrange(parent_count), None, parent_count + 1
        )

    part_types = ["bolt", "nut", "nut ", "washer", "", None]
    return {
        "nation": [(i, f"NATION_{i}") for i in range(8, 14)],
        "customer": [
            (i, _inject_edge_case(rng, 8 + i % 6, None, 0)) for i in range(40)
        ],
        "orders": [(i, generate_foreign_key(40)) for i in range(200)],
        "part": [(i, rng.choice(part_types)) for i in range(90)],
        "lineitem": [
            (
                rng.randrange(210),
                generate_foreign_key(90),
                rng.choice(["R", "R", "r", None]),
            )
            for _ in range(800)
        ],
    }
