"""Replay a stored table as a stream so that streaming jobs can reprocess historical data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from hitloom.functions.columns import first_match
from hitloom.sources.topics import ROWS_PER_FILE, stream_folder
from hitloom.workspace import Folder

# Number of quantiles from which chunk boundaries are selected.
_NUM_QUANTILES = 100


def _get_chunk_boundaries(quantiles: list[str], instalments: int) -> list[str]:
    """Return the inclusive upper bound of each chunk except the last. No chunk is empty, even if most rows tie."""
    candidates = {
        i for i in range(len(quantiles) - 1) if quantiles[i] != quantiles[i + 1]
    }
    selected: set[int] = set()
    for chunk_number in range(1, min(instalments, len(candidates) + 1)):
        target_index = chunk_number * _NUM_QUANTILES / instalments
        selected.add(min((abs(i - target_index), i) for i in candidates - selected)[1])
    return [quantiles[i] for i in sorted(selected)]


class Replay:
    """Replays a table's rows, unchanged, into the ``inbox`` directory in chunks.

    The table is split at quantiles of ``order``, so chunks are ordered by that column and roughly
    equal in size. Rows with equal values stay in the same chunk. Rows are not shuffled.

    Args:
        rows: The DataFrame to replay.
        order: A non-null numeric or timestamp column to order the chunks by.
        folder: An empty working directory.
        instalments: Number of chunks. Fewer are created if ``order`` has too few distinct values.
        rows_per_file: Maximum rows per file. Readers that limit their batch size require the default.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Column,
        folder: str,
        instalments: int = 3,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self._schema = rows.schema
        self._folder = Folder(rows.sparkSession, folder)
        self._folder.create("inbox")
        self.inbox = f"{folder}/inbox"

        probabilities = ", ".join(
            f"{i} / {_NUM_QUANTILES}" for i in range(_NUM_QUANTILES + 1)
        )
        quantiles_col = percentile_approx(
            order, expr(f"array({probabilities})"), _NUM_QUANTILES
        ).cast("array<string>")
        (quantiles,) = rows.agg(quantiles_col).first()
        boundaries = _get_chunk_boundaries(quantiles or [], instalments)
        order_type = rows.select(order).schema[0].dataType
        cases = (
            (order <= lit(boundary).cast(order_type), index)
            for index, boundary in enumerate(boundaries)
        )
        (
            rows.withColumn("instalment", first_match(cases, len(boundaries)))
            .write.option("maxRecordsPerFile", rows_per_file)
            # These files are read only once, so dictionary encoding would cost more time than it saves.
            .option("parquet.enable.dictionary", "false")
            .parquet(f"{folder}/waiting", partitionBy="instalment")
        )
        chunk_dirs = (f"instalment={index}" for index in range(instalments))
        self._pending = [
            chunk_dir
            for chunk_dir in chunk_dirs
            if self._folder.exists(f"waiting/{chunk_dir}")
        ]

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the rows delivered to ``inbox``."""
        return stream_folder(self._folder.spark, self.inbox, self._schema)

    def deliveries(self) -> Iterator[int]:
        """Move chunks into ``inbox`` one at a time, yielding the chunk index after each move."""
        for index, chunk_dir in enumerate(self._pending):
            self._folder.rename(f"waiting/{chunk_dir}", f"inbox/{chunk_dir}")
            yield index
