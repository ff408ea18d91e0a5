"""Helpers for building small test exports and comparing results."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moorline.schemas import INPUT_SCHEMAS
from moorline.sources.paths import SharedPath


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    unknown_cols = {name for row in rows for name in row} - set(
        INPUT_SCHEMAS[table].names
    )
    assert not unknown_cols, f"{table} has no columns {unknown_cols}"
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write a source folder of Parquet tables. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def visit(number: int, site: str | None = "BAY", **columns) -> dict:
    return {
        "objectid": number,
        "globalid": f"v{number}",
        "site": site,
        "cmp_type": "mooring",
    } | columns


def make_record(number: int, parent: int = 1, **columns) -> dict:
    return {
        "objectid": number,
        "globalid": f"r{number}",
        "parentglobalid": f"v{parent}",
    } | columns


def mooring(number: int, name: str | None = "Reef", parent: int = 1, **columns) -> dict:
    return (
        make_record(number, parent, utr_deployment=name, utr_array_type="30m") | columns
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted_rows(zip(*(column.to_pylist() for column in table.columns)))


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result has the expected rows, including duplicates, ignoring order."""
    actual_rows = rows_of(result)
    expected_rows = sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def get_reference_sql(job) -> str | None:
    """Look up a job's reference SQL by its uppercased name in the sibling ``_sql`` module, or return None."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL run on the source tables."""
    actual = result.toArrow()
    expected = run_sql(source, sql)
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert_rows_equal(actual, rows_of(expected))


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(result: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def group_by_label(labelled_df: DataFrame) -> set[frozenset]:
    """Group the values of the first column into sets by the label in the second column."""
    groups = defaultdict(set)
    for member, label in rows_of(labelled_df):
        groups[repr(label)].add(member)
    return set(map(frozenset, groups.values()))


def reference_connected_components(nodes, edges) -> set[frozenset]:
    """Compute connected components in memory by merging the sets at both ends of each edge."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def great_circle_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) points."""
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(haversine)))


@contextmanager
def buckets_opened() -> Iterator[dict[str, set[str]]]:
    """Record which buckets Spark reads from each stored table. Reading a whole folder is recorded as ``all``."""
    buckets_by_table = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader: DataFrameReader, *paths: str) -> DataFrame:
        for table, bucket in re.findall(
            r"(\w+)/\d{8}\.\w+(?:/_bucket=(\d+))?", " ".join(paths)
        ):
            buckets_by_table[table].add(bucket or "all")
        return original_parquet(reader, *paths)

    with patch.object(DataFrameReader, "parquet", spy_parquet):
        yield buckets_by_table


class PowerCut(Exception):
    """A failure injected by a test to simulate a crash."""


@contextmanager
def power_cut(table: str) -> Iterator[None]:
    """Make writes to a table fail after the data files are written but before the commit."""
    original_write_note = SharedPath.write_note

    def fail_on_commit(path: SharedPath, metadata: dict) -> None:
        if f"/{table}/" in str(path):
            raise PowerCut(table)
        original_write_note(path, metadata)

    with patch.object(SharedPath, "write_note", fail_on_commit):
        yield
