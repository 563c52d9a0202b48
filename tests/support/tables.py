"""Helpers for writing small source tables from Python rows."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from acreline.sources.schemas import ALL_SCHEMAS, SCHEMAS

Rows = Iterable[Mapping[str, Any]]

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with a source schema. Omitted columns are null; dates and decimals may be strings."""
    schema = ALL_SCHEMAS[name]

    def parse_value(column: str, value: Any) -> Any:
        parser = _PARSERS.get(type(schema[column].dataType))
        return value if value is None or parser is None else parser(str(value))

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all twelve tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() | tables.keys():
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict[str, list[dict[str, Any]]]:
    """Read all twelve tables from a directory as Python rows."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
