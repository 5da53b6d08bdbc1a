"""Query the sample corpora with DuckDB, independently of Spark."""

import duckdb

from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.sources.dataset import table_path


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()
