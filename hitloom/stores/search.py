"""Search index for report documents, backed by Elasticsearch or a Parquet directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unix_micros

from hitloom import schemas
from hitloom.functions.times import to_instant
from hitloom.operators.metrics import DIMENSIONS
from hitloom.operators.ordering import top_n_per_group
from hitloom.stores.connectors import send
from hitloom.stores.tables import ParquetTable, WriteResult

_TIMES = {"timestamp", "window_start"}


@dataclass(frozen=True)
class IndexOptions:
    """Options for indexing report rows as documents.

    Attributes:
        document_id: Columns that form the document ID: ``timestamp`` (a window's latest event time) or
            ``window_start``, plus any dimensions. Including all four dimensions keeps every report row;
            otherwise the first row per ID in report order is kept. Micro-batch reports also have a ``batch_id``.
        bulk_size: Number of documents per bulk request.
        refresh: When written documents become searchable: ``true``, ``false`` or ``wait_for``.
    """

    document_id: tuple[str, ...] = ("timestamp",)
    bulk_size: int = 1000
    refresh: str = "wait_for"

    def __post_init__(self) -> None:
        if _TIMES.isdisjoint(self.document_id) or set(self.document_id) - {
            *_TIMES,
            *DIMENSIONS,
            "batch_id",
        }:
            raise ValueError(
                f"a document id is timestamp or window_start, and any dimensions; got {self.document_id}"
            )

    def documents(self, report_rows: DataFrame) -> DataFrame:
        """Deduplicate report rows, keeping one complete row per document ID."""
        if set(DIMENSIONS) <= set(self.document_id):
            return report_rows
        return top_n_per_group(
            report_rows, self.document_id, DIMENSIONS, 1, "_rank"
        ).drop("_rank")


DEFAULT_INDEX_OPTIONS = IndexOptions()


class SearchIndex:
    """An index at ``elasticsearch://host[:port]/index``. Query parameters add options, e.g. ``?es.net.ssl=true``."""

    SCHEME = "elasticsearch://"
    _CONNECTOR = "org.elasticsearch.spark.sql"

    def __init__(
        self, location: str, options: IndexOptions = DEFAULT_INDEX_OPTIONS
    ) -> None:
        url = urlsplit(location)
        self._options = options
        self._connection = {
            "es.nodes": url.hostname,
            "es.port": url.port or 9200,
            "es.resource": url.path.strip("/"),
            "es.batch.size.entries": options.bulk_size,
            "es.batch.write.refresh": options.refresh,
            "es.mapping.id": "document_id",
            "es.mapping.exclude": "document_id",
            **dict(parse_qsl(url.query)),
        }

    def write(self, report_rows: DataFrame) -> WriteResult:
        """Index report rows as documents, overwriting existing documents with the same ID."""
        documents = self._options.documents(report_rows).withColumn(
            "document_id", self._id()
        )
        schema_with_id = schemas.struct(schemas.DOCUMENT, document_id=schemas.STRING)
        return send(
            schemas.conform_to_schema(documents, schema_with_id),
            self._CONNECTOR,
            self._connection,
        )

    def update(
        self, report_rows: DataFrame, previous_windows: DataFrame
    ) -> WriteResult:
        """Index the rows of changed windows and delete stale documents keyed by a window's previous ``timestamp``."""
        result = self.write(report_rows)
        if "timestamp" in self._options.document_id:
            ids = report_rows.select(
                *{"window_start", *self._options.document_id}
            ).distinct()
            previous_timestamps = previous_windows.select("window_start", "timestamp")
            stale_ids = ids.withColumnRenamed("timestamp", "latest").join(
                previous_timestamps, "window_start"
            )
            stale_ids = stale_ids.filter("timestamp != latest").select(
                self._id().alias("document_id")
            )
            send(
                stale_ids,
                self._CONNECTOR,
                {**self._connection, "es.write.operation": "delete"},
            )
        return result

    def _id(self) -> Column:
        # Hash the ID columns because URL paths can exceed the index's maximum ID length.
        epoch_micros = {name: unix_micros(to_instant(col(name))) for name in _TIMES}
        id_cols = (
            epoch_micros.get(name, col(name)).alias(name)
            for name in self._options.document_id
        )
        return sha2(to_json(struct(*id_cols), {"ignoreNullFields": "false"}), 256)


class FolderIndex:
    """A document table partitioned like the report, so overwriting a period removes its stale documents."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        periods: Mapping[str, Column],
        options: IndexOptions,
    ) -> None:
        self._table = ParquetTable(spark, path, schemas.DOCUMENT, periods)
        self._options = options

    def update(
        self, report_rows: DataFrame, previous_windows: DataFrame
    ) -> WriteResult:
        """Overwrite the affected period partitions. ``report_rows`` must include the first row for each ID."""
        return self._table.replace_partitions(
            schemas.conform_to_schema(
                self._options.documents(report_rows), schemas.DOCUMENT
            )
        )

    def read(self) -> DataFrame:
        """Read all documents."""
        return self._table.read()


def open_index(
    spark: SparkSession,
    location: str,
    periods: Mapping[str, Column],
    options: IndexOptions = DEFAULT_INDEX_OPTIONS,
) -> SearchIndex | FolderIndex:
    """Return a ``SearchIndex`` for an ``elasticsearch://`` URL, else a ``FolderIndex`` partitioned by ``periods``."""
    if str(location).startswith(SearchIndex.SCHEME):
        return SearchIndex(location, options)
    return FolderIndex(spark, location, periods, options)


def index_mapping() -> dict:
    """Return the Elasticsearch index mapping, derived from the document schema."""
    field_types = {
        schemas.TIMESTAMP_NTZ: "date",
        schemas.INT: "integer",
        schemas.LONG: "long",
        schemas.FLOAT: "float",
        schemas.STRING: "keyword",
        schemas.BOOLEAN: "boolean",
    }
    properties = {
        field.name: {"type": field_types[field.dataType]} for field in schemas.DOCUMENT
    }
    properties["path"]["fields"] = {"text": {"type": "text"}}
    return {"mappings": {"properties": properties}}
