"""File writers: CSV, pipe-delimited gzip, single-part CSV, Parquet, JSON Lines.

Text writers keep leading and trailing whitespace (Spark trims it by
default), write NULL as an unquoted empty field and the blank string as a
quoted empty field, so both read back as they were.

Writers refuse a folder that already exists unless ``mode="overwrite"`` is
asked for: replacing earlier output is a decision of the job that owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Timestamps in text files keep all six fraction digits.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _text_options(sep: str, header: bool, compression: str | None) -> dict:
    opts = {
        "sep": sep,
        "header": str(header).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_TEXT,
        "timestampNTZFormat": TIMESTAMP_TEXT,
    }
    if compression:
        opts["compression"] = compression
    return opts


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              compression: str | None = None, mode: str = "errorifexists") -> str:
    """Write delimited text with one part per task."""
    df.write.mode(mode).options(**_text_options(sep, header, compression)).csv(path)
    return path


def write_gzip_delimited(df: DataFrame, path: str, header: bool = False, sep: str = "|",
                         mode: str = "errorifexists") -> str:
    """Pipe-delimited, gzip-compressed parts for bulk loading elsewhere."""
    return write_csv(df, path, header=header, sep=sep, compression="gzip", mode=mode)


def write_single_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",") -> str:
    """Exactly one headerless CSV part, replacing the folder's contents.

    Meant for small results: the last stage runs as a single task.  The
    folder's earlier contents are replaced, as the single-file contract asks.
    """
    return write_csv(df.coalesce(1), path, header=header, sep=sep, mode="overwrite")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per row and line; NULL fields are left out."""
    df.write.mode(mode).json(path)
    return path
