"""Helpers for building test input tables from handwritten rows or from a dirty copy of the sample data."""

import csv
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.functions.clock import parse_clock
from panelwright.sources.schemas import TABLE_SCHEMAS

DAY = date(2024, 3, 4)

# Table name -> (columns to inject nulls into, whether to add duplicate rows).
DIRTY_DATA_SPECS = {
    "survey_dict": (
        [
            "entry_text",
            "entry_text_eng",
            "parent_id",
            "category_id",
            "sort_order",
            "dt_begin",
        ],
        False,
    ),
    "survey_answer": (["category_id", "brand_id", "answer"], True),
    "survey_weight": ([], False),
    "search_dict": (["master_brand_id", "brand", "dashboard_category"], False),
    "search_activity": (["category1_id", "category3_id", "brand_id", "weight"], True),
    "search_socdem": (["sex", "age_group", "income", "region"], False),
    "delivery_file": (["payload"], False),
    "media_catalog": (
        [
            "holding",
            "themes",
            "is_thematic",
            "buying_audience",
            "resource_name",
            "rules",
            "brand",
            "campaign",
        ],
        False,
    ),
    "panel_day": (["education", "income_group", "city"], False),
    "tv_viewing": (["channel_id", "end_s", "location_code"], True),
    "tv_airing": (
        [
            "program_airing_id",
            "break_airing_id",
            "program_id",
            "genre",
            "distribution",
            "duration_rule",
            "products",
        ],
        False,
    ),
    "web_contact": (
        [
            "resp_id",
            "object_id",
            "usetype",
            "duration_s",
            "url",
            "tag_name",
            "area_type",
        ],
        True,
    ),
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables with shuffled rows, injected nulls, duplicates, and weights jittered to cause rounding error."""
    rng = np.random.default_rng(7)
    for name, (nullable_cols, add_duplicates) in DIRTY_DATA_SPECS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        indices = np.arange(table.num_rows)
        # Rows with the same contact_id must remain exact duplicates, so they share a random draw.
        draw_indices = (
            np.unique(table["contact_id"], return_inverse=True)[1]
            if name == "web_contact"
            else indices
        )
        null_masks = {
            column: rng.random(len(indices))[draw_indices] < 0.04
            for column in nullable_cols
        }
        dirty_cols = {
            column: table[column].take(pa.array(indices, mask=mask))
            for column, mask in null_masks.items()
        }
        if "weight" in table.column_names:
            weights = dirty_cols.get(
                "weight", table["weight"]
            ).to_numpy() * rng.uniform(0.9, 1.1, len(indices))
            dirty_cols["weight"] = pa.array(weights, from_pandas=True)
        table = pa.table(
            {
                column: dirty_cols.get(column, table[column])
                for column in table.column_names
            }
        )
        if add_duplicates:
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, len(indices) // 20),
                    np.full(len(indices) // 10, indices[0]),
                ]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    unknown_cols = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_cols, f"{table_name} has no columns {unknown_cols}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables. Omitted tables are empty and omitted columns are null."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def person(resp_id: int, weight: float, day: date = DAY, **attributes: object) -> dict:
    defaults = {
        "day_type": "W",
        "household_id": resp_id,
        "household_weight": weight,
        "sex": 1,
        "age": 30,
        "region": "N",
    }
    return {
        "resp_id": resp_id,
        "research_date": day,
        "weight": weight,
        **defaults,
        **attributes,
    }


def session(
    resp_id: int,
    channel_id: int | None,
    start: str,
    end: str | None,
    day: date = DAY,
    **overrides: object,
) -> dict:
    times = {
        "research_date": day,
        "start_s": parse_clock(start),
        "end_s": end and parse_clock(end),
        "received_on": day,
    }
    return {
        "resp_id": resp_id,
        "channel_id": channel_id,
        "location_code": 1,
        "platform": 1,
        "playback": 0,
        **times,
        **overrides,
    }


def airing(
    airing_id: int,
    kind: str,
    channel_id: int,
    start: str,
    end: str,
    day: date = DAY,
    **overrides: object,
) -> dict:
    times = {
        "research_date": day,
        "start_s": parse_clock(start),
        "end_s": parse_clock(end),
    }
    return {
        "airing_id": airing_id,
        "kind": kind,
        "channel_id": channel_id,
        **times,
        **overrides,
    }


def make_catalog_entry(
    object_id: int, kind: str, name: str, **overrides: object
) -> dict:
    return {"object_id": object_id, "kind": kind, "object_name": name, **overrides}


def make_contact(
    contact_id: int,
    resp_id: int | None,
    object_id: int | None,
    time: str,
    day: date = DAY,
    **overrides: object,
) -> dict:
    ts = datetime.fromisoformat(f"{day} {time}")
    ids = {"contact_id": contact_id, "resp_id": resp_id, "object_id": object_id}
    return {
        **ids,
        "ts": ts,
        "received_at": ts,
        "side": "media",
        "usetype": 1,
        **overrides,
    }


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_sheet(report_dir: Path, sheet_name: str) -> list[dict[str, str]]:
    rows = []
    for path in sorted((report_dir / "sheets" / sheet_name).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
