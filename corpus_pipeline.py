"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Every stage takes a session, the output of the previous stage, and the directory of the input
tables. All stages except the last preserve the input schema, including any extra columns, and all
of them accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from starwright.llm.decontamination import drop_leaks
from starwright.llm.frames import stored
from starwright.llm.jaccard import drop_near_duplicates
from starwright.llm.lines import drop_common_lines
from starwright.llm.pieces import load_vocabulary
from starwright.llm.quality import drop_low_quality
from starwright.llm.queries import read_table
from starwright.llm.tokens import encode
from starwright.session import get_session
from starwright.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is junk, null, shorter than 50 words or highly repetitive."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents. Rows are kept even if left empty."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a ``benchmark`` item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and add ``n_tokens``. Null text yields nulls."""
    encoded_df = encode(docs, load_vocabulary(spark))
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), scratch)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
