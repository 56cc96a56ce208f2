"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input yields no rows at any stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from placebook.llm import queries
from placebook.llm.near_duplicates import drop_near_duplicates
from placebook.llm.shipping import prepare_workers
from placebook.llm.substrings import remove_duplicate_substrings
from placebook.scratch import Workspace, materialize
from placebook.session import create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's threshold.

    Rows are scored on text only, with null treated as empty. Without labels, all rows are kept.
    """
    quality_score = queries.fit_quality_score(
        docs, queries.read(spark, sf_dir, "labels")
    )
    return docs.filter(quality_score >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster.

    Null and blank texts are treated as duplicates of each other. All rows with a null ID are kept.
    """
    prepare_workers(spark)
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long paragraphs and substrings that already appear in an earlier document.

    Documents with no words left after removal are dropped. Input rows with null or empty text,
    or with a null ID, are kept.
    """
    prepare_workers(spark)
    return remove_duplicate_substrings(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per segment with `ids` and their checksum.

    Null or empty text is encoded as a single end-of-document token.
    """
    prepare_workers(spark)
    return queries.pack_training_sequences(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        intermediate_dfs = []
        for _, stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
            workspace.discard(*intermediate_dfs)
            intermediate_dfs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to store the pieces of the sequences")
    options = parser.parse_args()
    run(create_session(), options.tables).write.parquet(options.output)
