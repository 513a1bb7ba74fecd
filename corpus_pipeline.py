"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Long texts are not
truncated, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm.decontamination import drop_contaminated
from cohortflow.llm.near_duplicates import drop_near_duplicates
from cohortflow.llm.pseudonyms import pseudonymise
from cohortflow.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    get_pseudonym_key,
    read_table,
    get_tokenizer_path,
)
from cohortflow.llm.rule_ledger import filter_by_policy
from cohortflow.llm.suffix_encoding import encode_documents
from cohortflow.session import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Identical rows are reduced to one, and null ids rank last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words, or an entire shorter item, from the benchmark in ``sf_dir``.

    Null and empty texts count as uncontaminated. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise personal data and update ``n_chars``, since replacing a month name can change the text length.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows remain identical.
    """
    return pseudonymise(docs, get_pseudonym_key(spark), length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and check that they decode back to the original.

    Returns one row per input row and drops the other columns. Null and empty texts have no token ids.
    """
    return encode_documents(docs, get_tokenizer_path(spark, SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", protect_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
