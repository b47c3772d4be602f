"""Load numbered lines into record and quarantine tables, and recover valid requests from the quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from hitloom.operators import parsing
from hitloom.session import persisted, run_concurrently
from hitloom.stores import raw
from hitloom.stores.tables import WriteResult


def load_lines(lines_df: DataFrame, quarantine_path: str, records_path: str) -> None:
    """Overwrite the record store with the parsed lines and the quarantine with all other non-blank lines."""
    spark = lines_df.sparkSession
    inspected_df = parsing.inspect_lines(lines_df)
    records_df = parsing.get_valid_records(inspected_df).withColumn(
        "is_recovered", lit(False)
    )
    writes = [
        lambda: raw.line_records(spark, records_path).replace_all(records_df),
        lambda: raw.quarantine(spark, quarantine_path).replace_all(
            parsing.get_rejected_lines(inspected_df)
        ),
    ]
    run_concurrently(spark, writes)


def recover_lines(
    spark: SparkSession, quarantine_path: str, records_path: str
) -> WriteResult:
    """Move quarantined lines that pass lenient parsing to the record store.

    Records are appended before their lines are removed from the quarantine, and a ``line_id`` is never appended
    twice, so an interrupted run loses no data and is safe to retry. Lines with a null id stay in the quarantine.
    """
    quarantine_table = raw.quarantine(spark, quarantine_path)
    records_table = raw.line_records(spark, records_path)
    is_recovered = isnotnull("timestamp") & isnotnull("line_id")
    with persisted(
        parsing.inspect_lines_lenient(quarantine_table.read()).withColumn(
            "is_recovered", is_recovered
        )
    ) as reparsed_df:
        recovered_df = parsing.get_valid_records(reparsed_df.filter("is_recovered"))
        days = records_table.partitions_of(recovered_df)
        if not days:
            return WriteResult(0)
        result = records_table.append(
            recovered_df.join(
                records_table.read(days).filter("is_recovered"), "line_id", "anti"
            )
        )
        quarantine_table.empty_all_but(
            quarantine_table.rewrite_partitions(reparsed_df.filter("NOT is_recovered"))
        )
    return result
