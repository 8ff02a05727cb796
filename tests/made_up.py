"""Generate small input tables with planted themes and edge-case rows. All persons, codes and texts are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairloom.sources.clinical import FACT_TABLES

NUM_THEMES = 6
CODES_PER_THEME = 4
LOCAL_CODE = 2_000_000_001
_LOOKALIKE_IDS = [
    "",
    " ",
    "0",
    "7",
    "007",
    "NULL",
    "null",
    " padded ",
    "nul\0a",
    "nul\0b",
    "x" * 400,
]
_PUNCTUATED_IDS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "end\\",
    "#hash",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "return\r",
]
_UNICODE_IDS = ["café", "café", "CAFÉ", "﻿mark", "Ｚ", "\U0001d6fc"]
EDGE_CASE_IDS = _LOOKALIKE_IDS + _PUNCTUATED_IDS + _UNICODE_IDS

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "person": {
        "person_id": _LONG,
        "gender_concept_id": _LONG,
        "year_of_birth": pa.int32(),
        "care_site_id": _LONG,
    },
    "concept": {
        "concept_id": _LONG,
        "concept_name": _TEXT,
        "domain_id": _TEXT,
        "invalid_reason": _TEXT,
    },
    "concept_relationship": {
        "concept_id_1": _LONG,
        "concept_id_2": _LONG,
        "relationship_id": _TEXT,
    },
    "term_mentions": {
        **dict.fromkeys(
            ["node_id", "occurrence_id", "node_description", "section_name"], _TEXT
        ),
        **{"char_offset": pa.int32(), "noted_at": _TIME, "loaded_at": _TIME},
    },
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    **{
        table.name: {
            **dict.fromkeys(
                [f"{table.name}_id", "person_id", table.concept_column], _LONG
            ),
            **{
                table.date_column: pa.date32(),
                "visit_occurrence_id": _LONG,
                "loaded_at": _TIME,
            },
        }
        for table in FACT_TABLES
    },
}


def concept_id(table_index: int, theme: int, code: int) -> int:
    return 1000 * (table_index + 1) + 10 * theme + code


def get_theme(concept: int) -> int | None:
    return None if concept == LOCAL_CODE else concept % 1000 // 10


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]] | None = None) -> str:
    """Write the given tables and leave the rest empty, or write the full synthetic dataset if `tables` is None."""
    if tables is None:
        rng = random.Random(7)
        tables = {
            **_generate_clinical_tables(rng),
            **_generate_vocabulary_tables(),
            **_generate_mention_tables(rng),
            **_generate_other_tables(rng),
        }
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _with_outliers(rng: random.Random, value, *outliers):
    return rng.choice(outliers) if rng.random() < 0.04 else value


def _generate_arrival_time(rng: random.Random, event_date: date) -> datetime:
    return datetime.combine(event_date, time(12)) + timedelta(
        days=_with_outliers(rng, 2, 400)
    )


def _generate_clinical_tables(rng: random.Random) -> dict[str, list[tuple]]:
    person_ids = [*range(3, 330), *range(3, 30), None]
    person_rows = [
        (
            person_id,
            _with_outliers(rng, rng.choice([1, 2]), 0, None),
            _with_outliers(rng, rng.randrange(1958, 1982), 1900, None),
            _with_outliers(rng, rng.choice([1, 1, 1, 2, 3]), None),
        )
        for person_id in person_ids
    ]
    facts = [[] for _ in FACT_TABLES]
    for person_id in range(300):
        start_date = date(2022, 1, 1) + timedelta(days=rng.randrange(900))
        # Person 3 is a skewed key: it simulates an incorrectly merged patient chart with a large share of all rows.
        for _ in range(900 if person_id == 3 else rng.randrange(4, 14)):
            table_index = rng.randrange(len(facts))
            theme = (
                rng.randrange(NUM_THEMES)
                if person_id == 3 or rng.random() < 0.06
                else person_id % NUM_THEMES
            )
            concept = concept_id(table_index, theme, rng.randrange(CODES_PER_THEME))
            concept = _with_outliers(rng, concept, 0, None, LOCAL_CODE, 1000)
            event_date = start_date + timedelta(
                days=rng.choice([0, 30, 61, 62, 123, 200])
            )
            recorded_person_id = _with_outliers(rng, person_id, None)
            recorded_date = _with_outliers(rng, event_date, None, date(1970, 1, 1))
            record = (
                len(facts[table_index]),
                recorded_person_id,
                concept,
                recorded_date,
            )
            row = (
                *record,
                _with_outliers(rng, 100 * person_id + event_date.month, None),
                _generate_arrival_time(rng, event_date),
            )
            corrected_ids = (rng.choice([person_id, 5]), rng.choice([0, 1001]))
            correction = (
                row[0],
                *corrected_ids,
                *row[3:5],
                row[5] + timedelta(days=300),
            )
            facts[table_index] += [row, *_with_outliers(rng, [], [row], [correction])]
    return {
        "person": person_rows,
        **{table.name: rows for table, rows in zip(FACT_TABLES, facts)},
    }


def _generate_vocabulary_tables() -> dict[str, list[tuple]]:
    concepts = [
        (
            concept_id(table_index, theme, code),
            f'Thème "{theme}", code {code}',
            FACT_TABLES[table_index].domain,
            "U" if (theme, code) == (0, 3) else None,
        )
        for table_index, theme, code in product(
            range(len(FACT_TABLES)), range(NUM_THEMES), range(CODES_PER_THEME)
        )
    ]
    class_edges = [
        (concept_id(0, theme, code), 9000 + theme)
        for theme in range(NUM_THEMES)
        for code in range(3)
    ]
    chain_into_cycle = [
        (9000, 9100),
        *((9100 + step, 9101 + step) for step in range(10)),
        (9110, 9105),
        (9001, 9100),
    ]
    is_a_edges = [
        *class_edges,
        *chain_into_cycle,
        (1000, 9001),
        (1011, 1010),
        (1020, 1020),
        (1030, 0),
        (0, 9002),
    ]
    maps_to_edges = [(1003, 1001), (1003, 1002), (2003, 0), (3003, 3002), (3002, 3001)]
    may_treat_edges = [
        (concept_id(1, theme, drug), concept_id(0, theme, condition))
        for theme, drug, condition in product(
            range(NUM_THEMES), range(CODES_PER_THEME), range(3)
        )
    ]
    relationships = {
        "Is a": is_a_edges,
        "Maps to": maps_to_edges,
        "May treat": may_treat_edges,
    }
    return {
        "concept": [(0, "No matching concept", "Metadata", None), *concepts],
        "concept_relationship": [
            (*edge, relationship_id)
            for relationship_id, edges in relationships.items()
            for edge in edges
        ],
    }


def _generate_mention_tables(rng: random.Random) -> dict[str, list[tuple]]:
    rows = []
    for doc_index, doc_id in enumerate(
        ["unlinked", "", *(f"note/{index}" for index in range(240))]
    ):
        doc_date = date(2023, 1, 20) + timedelta(days=rng.randrange(600))
        for _ in range(700 if doc_id == "unlinked" else rng.randrange(1, 12)):
            # Adjacent themes overlap, so some terms share neighbours without ever co-occurring.
            theme_term = f"term-{5 * (doc_index % 8) + rng.randrange(8):02d}"
            term = _with_outliers(rng, theme_term, None, *EDGE_CASE_IDS)
            description = rng.choice([f"about {term}", f"About {term} ", None])
            description = {
                "7": None,
                "0": "",
                "007": "z",
                "term-01": "twin",
                "term-02": "twin",
            }.get(term, description)
            event_date = doc_date + timedelta(days=rng.choice([0, 0, 20]))
            noted_at = _with_outliers(
                rng, datetime.combine(event_date, time(23, 59)), None
            )
            rows.append(
                (
                    term,
                    _with_outliers(rng, doc_id, None),
                    description,
                    None,
                    len(rows),
                    noted_at,
                    _generate_arrival_time(rng, event_date),
                )
            )
    isolated_node_row = (
        "hermit",
        "own note",
        "long " * 900,
        "summary",
        0,
        None,
        datetime(2024, 1, 1),
    )
    null_occurrence_row = (
        "homeless",
        None,
        "never in a document",
        None,
        None,
        None,
        datetime(2023, 12, 31, 23, 59, 59),
    )
    return {
        "term_mentions": [*rows, *rows[::40], isolated_node_row, null_occurrence_row]
    }


def _generate_other_tables(rng: random.Random) -> dict[str, list[tuple]]:
    centroids = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(10)]
    clustered = [
        [value + rng.gauss(0, 0.4) for value in rng.choice(centroids)]
        for _ in range(700)
    ]
    invalid = [
        None,
        [],
        [0.0] * 12,
        [None] * 12,
        [float("nan")] * 12,
        [float("inf")] * 12,
    ]
    vectors = [
        *clustered,
        *[clustered[0]] * 300,
        *invalid,
        [1.0, 0.0],
        [1.0, 1.0],
        [-1.0, 0.0],
        [1.0],
    ]
    return {
        "lineitem": [
            (rng.randrange(150), _with_outliers(rng, rng.randrange(60), None, 0))
            for _ in range(600)
        ],
        "embeddings": list(enumerate(vectors)),
    }
