"""Structured Streaming jobs over folders where message text files land.

The file source lists the folder at every trigger and records each file it
has taken in the checkpoint, so every file counts exactly once, even when the
job stopped while processing it; a re-uploaded copy under a new path is a new
file. Files are taken oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import n_unique, words
from wordtide.sources.text_files import number_lines, with_file_columns
from wordtide.streaming import tables
from wordtide.streaming.feed_streams import _start, running_median_step, start_word_count


def line_source(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of files landing anywhere under `folder`: text (terminator removed), `_file`, `_start`."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_file_columns(reader.text(folder), by_arrival=True)


def start_file_word_count(spark: SparkSession, folder: str, checkpoint: str, table: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Word totals over every line of every landed file, published per micro-batch."""
    lines = line_source(spark, folder, files_per_batch).select("text")
    return start_word_count(lines, checkpoint, table, available_now=available_now)


def start_file_medians(spark: SparkSession, folder: str, checkpoint: str, out: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running median of distinct words per line as files land, one output per line.

    Lines are numbered in arrival order: earlier micro-batches first, then,
    within a batch, by the time the file was written, its path and line position. The numbering offset and
    the value histogram of all earlier lines are saved per batch.
    """
    hist_table = f"{checkpoint.rstrip('/')}/histograms"
    lines = line_source(spark, folder, files_per_batch)

    def step(batch: DataFrame, batch_id: int) -> None:
        prior = tables.read_batch_before(batch.sparkSession, hist_table, batch_id)
        offset = 0
        if prior is not None:
            offset = prior.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        numbered = (number_lines(batch)
                    .select((F.col("seq") + F.lit(offset)).alias("seq"),
                            F.coalesce(n_unique(words("text")), F.lit(0).cast("long")).alias("n_unique"))
                    .persist())
        try:
            running_median_step(numbered, batch_id, hist_table, out)
        finally:
            numbered.unpersist()

    return _start(lines.writeStream.foreachBatch(step), checkpoint, available_now)
