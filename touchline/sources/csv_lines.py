"""Read headers and numbered lines from CSV files with differing schemas.

The input DataFrame has one row per file, with either its ``content`` or its ``location``. Files given by location are
scanned in blocks, so large files are read in parallel.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import filesystem
from touchline.functions.columns import with_columns_computed_once
from touchline.functions.csv_text import split_fields, split_lines, strip_bom_and_cr
from touchline.operators.joins import lookup
from touchline.workspace import stage


class InlineFiles:
    """Files whose text is stored inline in the ``content`` column."""

    def __init__(self, files_df: DataFrame):
        split_df = with_columns_computed_once(
            files_df, lines=split_lines(F.col("content"))
        ).drop("content")
        non_empty_lines = F.array_remove("lines", "")
        self.heads = split_df.withColumns(
            {
                "header": F.coalesce(
                    split_fields(F.get(non_empty_lines, 0)), F.array()
                ),
                "header_no": F.array_position("lines", F.get(non_empty_lines, 0)),
                "n_lines": F.size(non_empty_lines),
            }
        )

    def lines(self, headers_df: DataFrame, *columns: str) -> DataFrame:
        """Return each ``line`` of the files in ``headers_df``, with its ``line_no`` and the requested file columns."""
        lines_df = headers_df.select(
            *columns, F.posexplode("lines").alias("line_no", "line")
        )
        return lines_df.withColumn("line_no", F.col("line_no") + 1)


class BlockScannedFiles:
    """Files scanned in blocks. A line's number is its position in its block plus the line count of preceding blocks."""

    def __init__(self, files_df: DataFrame, locations: list[str]):
        text_df = files_df.sparkSession.read.text(
            [filesystem.escape_glob(unquote(location)) for location in locations],
            lineSep="\n",
        )
        # Materialize the generated IDs with the lines, because another scan might split the files differently.
        self._lines = stage(
            text_df.select(
                F.col("_metadata.file_path").alias("location"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("serial"),
                strip_bom_and_cr(F.col("value")).alias("line"),
            )
        )
        non_empty_serial = F.when(F.col("line") != "", F.col("serial"))
        blocks_df = self._lines.groupBy("location", "block").agg(
            F.count("*").alias("size"),
            F.min("serial").alias("first"),
            F.count(non_empty_serial).alias("n_lines"),
            F.min(non_empty_serial).alias("first_filled"),
        )
        preceding_window = (
            Window.partitionBy("location")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        self._blocks = stage(
            blocks_df.withColumn(
                "shift",
                F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first") + 1,
            )
        )

        first_non_empty_line_no = F.col("first_filled") + F.col("shift")
        header_positions_df = self._blocks.groupBy("location").agg(
            F.min_by("first_filled", first_non_empty_line_no).alias("serial"),
            F.min(first_non_empty_line_no).alias("header_no"),
            F.sum("n_lines").alias("n_lines"),
        )
        header_lines_df = lookup(
            self._lines.select("serial", "line"), header_positions_df, ["serial"]
        )
        header = F.coalesce(split_fields(F.col("line")), F.array())
        self.heads = stage(
            files_df.join(header_lines_df, "location", "left")
            .withColumn("header", header)
            .drop("serial", "line")
        )

    def lines(self, headers_df: DataFrame, *columns: str) -> DataFrame:
        """Return each ``line`` of the files in ``headers_df``, with its ``line_no`` and the requested file columns."""
        blocks_df = self._blocks.select("location", "block", "shift").join(
            headers_df.select("location", *columns), "location"
        )
        line_no = (F.col("serial") + F.col("shift")).cast("int").alias("line_no")
        return lookup(self._lines, blocks_df, ["location", "block"]).select(
            *columns, line_no, "line"
        )


def open_files(files_df: DataFrame) -> InlineFiles | BlockScannedFiles:
    """Return a reader for only the files in ``files_df``.

    The reader's ``heads`` DataFrame adds the ``header`` fields, ``header_no`` and the non-empty line count ``n_lines``.
    The header is the first non-empty line; ``header_no`` is null if there is none. Locations are collected to the
    driver because Spark needs the file list to plan a scan.
    """
    if "content" in files_df.columns:
        return InlineFiles(files_df)
    if locations := [row.location for row in files_df.select("location").collect()]:
        return BlockScannedFiles(files_df, locations)
    return InlineFiles(files_df.withColumn("content", F.lit("")))
