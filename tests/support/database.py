"""In-memory Derby database that runs inside the Spark driver JVM."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from fraudmart.runtime import create_small_df
from fraudmart.schemas import SOURCE_TABLES, Dimension
from fraudmart.sources.database import Database


def create_source_database(
    spark: SparkSession, rows: Mapping[Dimension, Sequence[tuple]]
) -> Database:
    """Create a database with the three source tables in the ``info`` schema."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    # The username is a placeholder; this database does not authenticate.
    database = Database(spark, url, {"user": "info"}, namespace="info", connections=4)
    for dimension, table_schema in SOURCE_TABLES.items():
        table_df = create_small_df(spark, rows.get(dimension, []), table_schema)
        database.append(
            table_df.toDF(*map(str.upper, table_schema.names)), dimension.name
        )
    return database
