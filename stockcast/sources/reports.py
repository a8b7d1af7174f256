"""Write reports as CSV folders and rejected rows as quarantine tables.

A report is a folder of CSV part files with a header line, overwritten on
every run. Spark's output committer only publishes the parts (and the
``_SUCCESS`` marker) once every task has finished, so a run that stops half
way never leaves a report that looks complete; the next run overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV; NULL and '' both become an empty field, other text is kept exactly.

    ``single_file=True`` coalesces to one part for small hand-off reports; keep
    it off for large outputs so that every task writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_quarantine(df: DataFrame, path: str) -> None:
    """Overwrite the quarantine table at ``path`` (Parquet keeps every type exact)."""
    df.write.mode("overwrite").parquet(path)
