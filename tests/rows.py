"""Helpers for building small test inputs."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)
HOUR, DAY = 3_600, 86_400

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(offset_seconds: float) -> datetime:
    """Return the timestamp `offset_seconds` after midnight UTC on 1 March 2024."""
    return START + timedelta(seconds=offset_seconds)


def epoch_ms_at(offset_seconds: float) -> int:
    return round(timestamp_at(offset_seconds).timestamp() * 1000)


def make_launch(seq: int, mid: str | None, offset_seconds: float, **fields) -> dict:
    return {
        "seq": seq,
        "arrival_ts": timestamp_at(offset_seconds),
        "mid": mid,
        "type": "startup",
        "ts": epoch_ms_at(offset_seconds),
    } | fields


def make_event(
    seq: int,
    mid: str | None,
    offset_seconds: float,
    evid: str | None,
    uid: str | None = None,
    **fields,
) -> dict:
    return {
        "seq": seq,
        "arrival_ts": timestamp_at(offset_seconds),
        "mid": mid,
        "uid": uid,
        "evid": evid,
        "ts": epoch_ms_at(offset_seconds),
    } | fields


def make_order(
    seq: int,
    order_id: str | None,
    offset_seconds: float,
    amount: str | None = "10.00",
    **fields,
) -> dict:
    payload = {
        "id": order_id,
        "create_time": f"{timestamp_at(offset_seconds):%Y-%m-%d %H:%M:%S}",
        "total_amount": amount,
    }
    return {"seq": seq, "arrival_ts": timestamp_at(offset_seconds)} | payload | fields


def make_order_line(
    seq: int,
    line_id: str | None,
    order_id: str | None,
    offset_seconds: float = 0,
    **fields,
) -> dict:
    return {
        "seq": seq,
        "arrival_ts": timestamp_at(offset_seconds),
        "id": line_id,
        "order_id": order_id,
    } | fields


def make_profile(
    seq: int, user_id: str | None, offset_seconds: float = 0, **fields
) -> dict:
    return {
        "seq": seq,
        "arrival_ts": timestamp_at(offset_seconds),
        "id": user_id,
    } | fields


def make_message(seq: int, value: str | None, offset_seconds: float = 0) -> dict:
    return {"seq": seq, "arrival_ts": timestamp_at(offset_seconds), "value": value}


def make_cdc_message(
    seq: int, table: str, operation: str, *rows: dict, offset_seconds: float = 0
) -> dict:
    """Build a CDC message for the shop database from routed-stream rows, dropping their `seq` and `arrival_ts`."""
    data = [
        {
            name: value
            for name, value in row.items()
            if name not in ("seq", "arrival_ts")
        }
        for row in rows
    ]
    entry = {
        "database": "shop",
        "table": table,
        "entry_type": "ROWDATA",
        "type": operation,
        "data": data,
    }
    return make_message(seq, json.dumps(entry), offset_seconds)


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [
                (column.strip("`"), _ARROW_TYPES[sql_type])
                for column, sql_type in columns
            ]
        ),
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table, and create any other missing input tables empty."""
    for name in INPUT_SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_input_table(name, tables.get(name, [])),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    fields = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(table)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
