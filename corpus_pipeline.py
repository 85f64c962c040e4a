"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the input columns. See each stage's operator for how it handles nulls, duplicate
rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from basketlab import llm
from basketlab.llm import queries
from basketlab.llm.support.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return llm.filter_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest `doc_id`. Null and empty texts are treated as equal."""
    return llm.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per connected component of near duplicates.

    Documents are linked when the similarity of their five-word shingles is at least 80%.
    """
    return llm.drop_near_duplicates(docs, llm.Similarity(width=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document at most three times."""
    return llm.mix_sources(docs, queries.DEFAULT_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including duplicates, into sequences and return the chunks."""
    chunks_df = llm.pack_documents(
        docs, queries.tokenizer_path(), queries.SEQUENCE_TOKENS
    )
    return queries.with_checksums(chunks_df)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with llm.temporary_work_tables():
            result = workspace.store(stage(spark, docs, sf_dir))
        workspace.keep_only(result)
        docs = result.frame
    return docs
