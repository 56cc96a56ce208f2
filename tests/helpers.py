"""Helpers for building small test inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from placebook.schemas import FIELDS, RECORD_SCHEMA, TABLE_SCHEMAS
from placebook.summaries import create_summary_df

# Computed floating-point columns are compared with a tolerance. All others must match exactly.
COMPUTED_COLUMNS = {"distance_km", "share"}


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or an input table name."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    )
    return create_summary_df(spark, row_dicts, schema)


def record(city_id, language="en", **values):
    """Build a city record from `values`, with a default name and point and nulls elsewhere."""
    defaults = {"city_name": f"Name of {city_id}", "latitude": 1.0, "longitude": 2.0}
    return (
        dict.fromkeys(FIELDS)
        | defaults
        | {"city_id": city_id, "language": language}
        | values
    )


def records(spark, *rows):
    return table(spark, RECORD_SCHEMA, rows)


def city(city_id, point="Point(2 1)", **labels):
    """Build the triples for a city. `labels` maps language tags to label text."""
    label_triples = [(city_id, "label", text, tag) for tag, text in labels.items()]
    return [(city_id, "P31", "Q515"), (city_id, "P625", point), *label_triples]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_unique_tuples(df, *columns):
    """Collect rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))]
    assert len(rows) == len(set(rows))
    return set(rows)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement, data_dir=None, **tables):
    """Run a DuckDB query over the Parquet tables in `data_dir` and the named Arrow `tables`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - tables.keys():
            if data_dir and (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two collections of row dicts match, ignoring order."""

    def row_sort_key(row):
        return [_sort_key(row[key]) for key in sorted(row.keys() - COMPUTED_COLUMNS)]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        computed = COMPUTED_COLUMNS & expected_row.keys()
        assert actual_row == expected_row | {
            key: pytest.approx(expected_row[key], abs=1e-9) for key in computed
        }
    assert len(actual) == len(expected)


def assert_matches_sql(df, statement, data_dir=None, **tables):
    expected = run_sql(statement, data_dir, **tables)
    assert len(expected), "the tables give this statement nothing to return"
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark):
    """Yield a list that captures the physical plan of each DataFrame written in the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    with mock.patch.object(df_class, "write", property(capture_plan)):
        yield plans


def _sort_key(value):
    # Adding zero turns -0.0 into 0.0, so these equal values get the same sort key.
    return value is None, str(value + 0 if isinstance(value, float) else value)
