"""Fixtures that provide small tables for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, since Python task startup dominates on tables this small."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl, rows=()):
        row_type = pa.struct(to_arrow_schema(StructType.fromDDL(ddl)))
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(list(rows), row_type))
        )

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda texts=(): table("doc_id long, text string", enumerate(texts))


@pytest.fixture(scope="session")
def generated(medium_dir):
    """Return a function that reads a generated table as a list of dicts."""
    return lambda name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
