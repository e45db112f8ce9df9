"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept. All but the last return the same columns.
Run it with ``run(spark, folder)``, where the folder holds documents.parquet and benchmark.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epistar.llm.decontamination import remove_contaminated
from epistar.llm.near_duplicates import keep_one_of_each
from epistar.llm.packing import pack, tokenize_pieces, word_tokenizer
from epistar.llm.quality import clean_documents
from epistar.llm.secrets import redact_secrets
from epistar.workspace import materialize, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines, and documents that are repetitive or lose too much text."""
    return clean_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_benchmark_quotations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; all documents stay."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 4096 tokens."""
    return pack(tokenize_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotations),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
