"""CSV shop exports: header rows, quoted fields, text that spans lines.

Columns are found by their header name and get the same declared types as the
Parquet exports, so zip prefixes stay text (leading zeros kept) and nothing is
inferred. A missing export is an error, not an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.raw import RAW_SCHEMAS, SHOP_TABLES, RawTables


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One export (a file, or a folder of part files) with the declared columns of `name`.

    An empty field is NULL, quoted or not. Any text may hold line breaks, so a
    file cannot be cut: each is parsed in one task, and a large export should
    come as many part files. Reviews get `source_line`, their place in file order.
    """
    text = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").option("enforceSchema", False).option("multiLine", True).csv(path))
    columns = [F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name)
               for f in RAW_SCHEMAS[name].fields if f.name != "source_line"]
    if name == "order_reviews":
        columns.append(F.struct(F.col("_metadata.file_path"), F.monotonically_increasing_id().alias("row"))
                       .alias("source_line"))
    return text.select(*columns)


class CsvTables(RawTables):
    """The shop exports of a folder that holds `<name>.csv` for each."""

    def _path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.csv"

    @property
    def inputs(self) -> list[str]:
        return [self._path(name) for name in SHOP_TABLES]

    def _read(self, name: str) -> DataFrame:
        return read_csv_export(self.spark, self._path(name), name)
