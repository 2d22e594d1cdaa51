"""Raw text archives with one message per line and no publish time."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the fully qualified paths of the files in a folder or matching a glob pattern."""
    return sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )


def read_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read each line of the given files as one message ``payload``."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    return spark.read.text(escaped_paths).selectExpr("binary(value) AS payload")


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a text column to a new folder, one value per line.

    Readers strip a byte order mark at the start of a file, so an empty line is written before any
    value that starts with one.
    """
    line_expr = rf"if(startswith({column}, '\uFEFF'), concat('\n', {column}), {column})"
    df.selectExpr(line_expr).write.text(path)
