"""Writers for the inspection's machine-readable reports.

Reports are small (one row per column, per check or per sampled row), so
each is written as a single file by coalescing to one partition; the data
they summarise never passes through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_profile_csv(profile: DataFrame, path: str, sort_by=("table_name", "column_name")) -> None:
    """One headered CSV of the column profile, sorted, replacing earlier output."""
    (profile.coalesce(1).sortWithinPartitions(*sort_by).write.mode("overwrite")
     .option("header", True).option("escape", '"').csv(path))


def json_document(sections: DataFrame) -> DataFrame:
    """One row ``document``: a JSON object with one member per section.

    ``sections`` holds (position, section, body) with ``body`` already JSON
    text; members appear in position order.
    """
    member = F.struct("position", F.format_string('"%s":%s', "section", "body").alias("text"))
    return sections.agg(F.array_sort(F.collect_list(member)).alias("m")).select(
        F.concat(F.lit("{"), F.array_join(F.transform("m", lambda x: x["text"]), ","), F.lit("}"))
        .alias("document"))


def write_json_document(document: DataFrame, path: str) -> None:
    """Write the one-row document as a single text file."""
    document.coalesce(1).write.mode("overwrite").text(path)


def write_sample_csv(sample: DataFrame, path: str) -> None:
    """One headered CSV of sampled rows in their file order."""
    (sample.coalesce(1).sortWithinPartitions("row_number").drop("row_number").write.mode("overwrite")
     .option("header", True).option("escape", '"').csv(path))
