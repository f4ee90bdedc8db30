"""Generate small test tables with nulls, duplicates, hot keys and edge-case values."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelake.sources.tables import SCHEMAS
from tests.support import parse_utc

# These values are synthetic test data and are intentionally malformed.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\N{NO-BREAK SPACE}\t",
    "\N{IDEOGRAPHIC SPACE}padded\n",
    "0",
    "nan",
    "NA",
    "null",
    "#hash",
    "\N{BYTE ORDER MARK}mark",
    "nul\0inside",
    'say "hi", \\ back\\',
    '""',
    "two\r\nlines\rmore\nstill",
    "it's ${odd} %s",
    "a|b",
    "محاسب أول",
    "ÉCOLE 😀 d'été",
    "very long " * 20,
]
NUMERIC_STRINGS = [
    "1e4",
    " +7000.5\t",
    "-3",
    ".5e5",
    "9000.",
    "1e999",
    "inf",
    "15d",
    "0x10",
    "3e9",
    "1_0",
]
TIMESTAMP_STRINGS = [
    "2026-04-01",
    "2026-04-01 23:59:59.1234567",
    "2026-03-08T02:30:00",
    "2026-04-20T01:00:00+04:00",
    "2027-01-01T00:00:00-09:30",
    "1969-12-31T23:59:59.5Z",
    "2026-02-30",
    "2026-04-01T25:00:00",
    "2026-04-01T10:00",
    "2026-4-1",
    " 2026-04-01",
    "2026-04-01\n",
]
BOUNDARY_TIMESTAMP = parse_utc("2026-03-22")
EDGE_CASE_TIMESTAMPS = [
    BOUNDARY_TIMESTAMP,
    BOUNDARY_TIMESTAMP - timedelta(microseconds=1),
    BOUNDARY_TIMESTAMP - timedelta(days=30),
    parse_utc("1969-12-28T12:00:00"),
    parse_utc("2025-11-02T04:00:00.000001"),
]
EDGE_CASE_AMOUNTS = [-5.0, 0.0, 1_999.0, 2_000.0, 200_000.0, 200_001.0]

NON_NULL_COLUMNS = {"landed_at", "company_key"}
HOT_COLUMNS = {
    "flat_feed": ["job_id", "employer_name"],
    "nested_feed": ["id"],
    "clean_batches": ["job_id"],
    "jobs": ["company", "apply_link"],
    "job_skills": ["skill"],
}


def write_corrupted_tables(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Write a corrupted copy of each table, preserving first-column keys and valid match rules."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name != "match_rules":
            _corrupt_rows(name, rows, table.schema, rng)
        # Rows that share a key (the first column) must remain exact duplicates.
        rows_by_key = {row[table.schema[0].name]: row for row in rows}
        rows = [rows_by_key[row[table.schema[0].name]] for row in rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def _corrupt_rows(
    table_name: str, rows: list[dict], schema: pa.Schema, rng: random.Random
) -> None:
    protected_columns = (
        {"run_id", "ingestion_timestamp"}
        if table_name == "clean_batches"
        else NON_NULL_COLUMNS
    )
    mutable_fields = [
        field for field in list(schema)[1:] if field.name not in protected_columns
    ]
    hot_keys = {column: rows[0][column] for column in HOT_COLUMNS.get(table_name, ())}
    for row in rows:
        if rng.random() < 0.1:
            source_row = rng.choice(rows)
            row.update({field.name: source_row[field.name] for field in mutable_fields})
        row.update(
            {
                column: value
                for column, value in hot_keys.items()
                if rng.random() < 1 / 3
            }
        )
        for field in mutable_fields:
            if rng.random() < 0.12:
                row[field.name] = rng.choice(
                    [None, rng.choice(_get_edge_case_values(field))]
                )


def _get_edge_case_values(field: pa.Field) -> list:
    if field.type == pa.string():
        if "posted_at" in field.name or field.name == "created":
            return TIMESTAMP_STRINGS
        is_numeric = field.name.endswith(
            ("_salary", "_min", "_max", "_monthly", "_count", "_score")
        )
        return NUMERIC_STRINGS if is_numeric else EDGE_CASE_TEXTS
    if field.name in ("company", "location"):
        return [{"display_name": text} for text in [None, *EDGE_CASE_TEXTS]]
    if pa.types.is_timestamp(field.type):
        return EDGE_CASE_TIMESTAMPS
    return EDGE_CASE_AMOUNTS if field.name.endswith("_monthly") else [None]
