"""Writers for external systems, using their public Spark connectors.

The connector package must be on the classpath. Credentials come from the session configuration,
such as ``spark.cassandra.auth.username`` or ``spark.es.net.http.auth.user``, never from the location URL.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from hitloom import schemas
from hitloom.functions.times import to_instant
from hitloom.stores.tables import WriteResult


def send(df: DataFrame, connector: str, options: Mapping[str, object]) -> WriteResult:
    """Append rows through a connector. Connectors don't support ``timestamp_ntz``, so it is converted to instants."""
    instant_cols = {
        field.name: to_instant(col(field.name))
        for field in df.schema
        if field.dataType == schemas.TIMESTAMP_NTZ
    }
    observation = Observation()
    observed_df = df.withColumns(instant_cols).observe(
        observation, count("*").alias("rows")
    )
    observed_df.write.format(connector).options(**options).mode("append").save()
    return WriteResult(observation.get["rows"])


class CassandraTable:
    """A raw request store at ``cassandra://host[:port]/keyspace/table``.

    The table's primary key is ``((day_bucket), timestamp, ip)``, which makes every write an upsert.
    """

    SCHEME = "cassandra://"

    def __init__(self, location: str) -> None:
        url = urlsplit(location)
        keyspace, table = url.path.strip("/").split("/")
        self._options = {
            "spark.cassandra.connection.host": url.hostname,
            "spark.cassandra.connection.port": url.port or 9042,
            "keyspace": keyspace,
            "table": table,
        }

    def definition(self) -> str:
        """Return the CQL ``CREATE TABLE`` statement, derived from the record schema."""
        cql_types = {schemas.STRING: "text", schemas.TIMESTAMP_NTZ: "timestamp"}
        columns = (
            f"{f.name} {cql_types.get(f.dataType, f.dataType.simpleString())}"
            for f in schemas.STORED_RECORD
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self._options['keyspace']}.{self._options['table']} "
            f"({', '.join(columns)}, PRIMARY KEY ((day_bucket), timestamp, ip)) "
            "WITH CLUSTERING ORDER BY (timestamp DESC, ip ASC);"
        )

    def write(self, records: DataFrame) -> WriteResult:
        """Upsert records, which must already be deduplicated by primary key."""
        return send(
            records.select(*schemas.STORED_RECORD.names),
            "org.apache.spark.sql.cassandra",
            self._options,
        )
