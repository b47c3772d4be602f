"""Builders for small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def documents(spark, texts):
    """Create a DataFrame of documents, numbered from 0."""
    return frame(spark, "doc_id long, text string", enumerate(texts))


def random_words(count, seed):
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def random_text(word_count, seed):
    """Generate space-separated text using :func:`random_words`."""
    return " ".join(random_words(word_count, seed))


def read_table_rows(data_dir, table_name):
    """Read a dataset table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_duckdb_sql(sql, df):
    """Run DuckDB SQL on a DataFrame registered as ``documents`` and return the rows sorted by the first column."""
    conn = duckdb.connect()
    conn.from_arrow(df.toArrow()).create("documents")
    return conn.sql(f"FROM ({sql}) ORDER BY 1").fetchall()


def uses_python_workers(df):
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
