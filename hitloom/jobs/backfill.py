"""Load a set of historical log files in one run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from hitloom import schemas
from hitloom.operators import metrics, parsing, trends
from hitloom.session import run_concurrently
from hitloom.settings import DEFAULTS, Settings
from hitloom.sources.log_files import read_log_files
from hitloom.stores import raw
from hitloom.stores.metrics import window_table
from hitloom.stores.tables import ParquetTable

METRIC_FAMILIES = {
    "traffic": (metrics.traffic, schemas.TRAFFIC),
    "paths": (metrics.by_path, schemas.PATH_METRICS),
    "browsers": (metrics.by_browser, schemas.BROWSER_METRICS),
    "ip_classes": (metrics.by_ip_class, schemas.IP_CLASS_METRICS),
    "response_sizes": (metrics.response_sizes, schemas.RESPONSE_SIZES),
    "methods": (metrics.by_method, schemas.METHOD_METRICS),
}


class Backfill:
    """Batch job that loads log files into the following tables, each a directory under ``output``.

    * ``lines/outcome=parsed``: raw records, partitioned by day and sorted newest first.
    * ``lines/outcome=no_match`` and ``lines/outcome=bad_time``: quarantined lines, partitioned by reason.
    * One table for each of the ``METRIC_FAMILIES``.
    * ``windows``: each window's summary with its moving averages and spike flags.

    Parsed records and rejected lines are partitions of the same table so that a single write
    produces both. The text is parsed once, and nothing has to be cached between two writes.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        line_schema = schemas.struct(
            schemas.STORED_RECORD, schemas.LINE, outcome=schemas.STRING
        )
        partition_by = {"outcome": col("outcome"), "day_bucket": to_date("timestamp")}
        self._lines = ParquetTable(
            spark,
            f"{output}/lines",
            line_schema,
            partition_by,
            raw.newest_first_order(),
        )
        self.families = {
            name: window_table(spark, f"{output}/{name}", schema)
            for name, (_, schema) in METRIC_FAMILIES.items()
        }
        self.windows = window_table(
            spark,
            f"{output}/windows",
            schemas.struct(schemas.WINDOW_SUMMARY, schemas.TRENDS),
        )

    def run(
        self, log_dir: str, settings: Settings = DEFAULTS, *, apply_offset: bool = False
    ) -> None:
        """Parse the files under ``log_dir`` and populate all tables.

        Each run fully overwrites every table, so always pass the complete set of files.
        """
        self.load(
            read_log_files(self._spark, log_dir), settings, apply_offset=apply_offset
        )

    def load(
        self,
        lines_df: DataFrame,
        settings: Settings = DEFAULTS,
        *,
        apply_offset: bool = False,
    ) -> None:
        """Like :meth:`run`, but for an existing DataFrame of log lines."""
        inspected_df = parsing.inspect_lines(lines_df, apply_offset=apply_offset)
        outcome = col("outcome")
        rejected_text = when(outcome != parsing.PARSED, col("line"))
        self._lines.replace_all(
            inspected_df.filter(outcome != parsing.BLANK).withColumn(
                "line", rejected_text
            )
        )

        # Column pruning lets each metric family read only the stored columns it needs.
        records_df = self.records()
        run_concurrently(
            self._spark,
            (
                partial(self._fill, name, records_df, settings)
                for name in METRIC_FAMILIES
            ),
        )

        traffic_df = self.families["traffic"].read()
        sizes_df = self.families["response_sizes"].read()
        summary_df = traffic_df.join(sizes_df, ["window_start", "window_end"])
        self.windows.replace_all(trends.with_trends(summary_df, settings))

    def records(self) -> DataFrame:
        """Read the successfully parsed records."""
        return self._lines.read([parsing.PARSED]).select(*schemas.STORED_RECORD.names)

    def rejects(self) -> DataFrame:
        """Read the quarantined lines with their source file and rejection ``reason``."""
        rejected_df = self._lines.read([parsing.NO_MATCH, parsing.BAD_TIME])
        return rejected_df.select(*schemas.LINE.names, col("outcome").alias("reason"))

    def _fill(self, name: str, records_df: DataFrame, settings: Settings) -> None:
        compute_metrics, _ = METRIC_FAMILIES[name]
        self.families[name].replace_all(compute_metrics(records_df, settings))
