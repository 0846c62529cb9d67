"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.llm.jaccard_join import drop_near_duplicates
from outreach.llm.line_dedup import drop_repeated_lines
from outreach.llm.packing import pack_documents
from outreach.llm.quality import filter_by_quality
from outreach.llm.queries import read_table
from outreach.llm.secret_scan import mask_secrets
from outreach.llm.tasks import Stages
from outreach.session import table_scope
from outreach.sinks.tables import write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text.

    Duplicate rows get the same result.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that also occur in a lower doc_id, and drop documents left with no words.

    Null and empty texts pass through unchanged. Duplicate rows have the same lines removed.
    """
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (80% similarity on five-word shingles).

    Duplicate rows are reduced to one. Null and empty texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in every document. Keeps all rows, including duplicates and null texts."""
    return mask_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence and offset.

    A null or empty text occupies one position, for its end token. Duplicate rows are each packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    If `output` is set, each stage's table is kept in that directory under the stage name; the packed
    chunks reference the texts in `secret_scan`. Otherwise each intermediate table is deleted as soon
    as the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_staging = Stages(spark)
    for name, stage in STAGES:
        current_staging = Stages(spark)
        with previous_staging, table_scope():
            result_df = stage(spark, docs, sf_dir)
            docs = (
                write_table(result_df, output, name)
                if output
                else current_staging.store(result_df)
            )
        previous_staging = current_staging
    return docs
