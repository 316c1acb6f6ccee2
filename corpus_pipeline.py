"""Prepare a training corpus: filter toxic text, deduplicate documents and passages, mix sources, and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last return the ``documents`` schema and drop any extra input columns. Every stage passes through nulls in any column,
empty or very long texts, duplicate rows and empty tables unless its docstring says otherwise.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercast.llm import bpe
from ledgercast.llm.jaccard import jaccard_join
from ledgercast.llm.mixing import mix_sources, explode_copies
from ledgercast.llm.queries import TOXIC_FROM, cyclic_weights, toxicity_model
from ledgercast.llm.substrings import remove_repeated_passages
from ledgercast.llm.tables import DOCUMENT_COLUMNS, read_documents, read_vocabulary
from ledgercast.llm.toxicity import score_toxicity
from ledgercast.runtime import (
    broadcast_if_small,
    build_session,
    materialize,
    new_scratch_path,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.7, using a model trained on the labelled documents in ``sf_dir``.

    All rows are kept if there are no labels. Duplicate rows get the same score, and null text is treated as empty.
    """
    scored = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir)
    )
    return scored.where(F.col("score") < TOXIC_FROM).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows sharing an id are kept if any of them is a cluster representative, and are deduplicated if their texts also
    match. Texts with no words and rows with a null id are never treated as near-duplicates.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids, ids.count()), F.expr("doc_id <=> id"), how
        )

    by_id = jaccard_join(docs, count_links=False).groupBy(F.col("doc_id").alias("id"))
    by_id = by_id.agg(
        F.expr("every(component_id < doc_id) AS is_copy"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(by_id.where("is_copy OR rows > 1"))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
            "source", "lang", "n_chars"
        )
    )
    ranked = join_on_doc_id(
        duplicate_ids.where("is_copy IS NOT TRUE"), "left_semi"
    ).withColumn("repeat", row_num)
    return join_on_doc_id(duplicate_ids, "left_anti").union(
        ranked.where("repeat = 1").drop("repeat")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a lower id.

    Documents that lose all their words are dropped. Duplicate rows are neither matched against each other nor merged.
    """
    trimmed = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return trimmed.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, with cyclic source weights 1, 2, 3, 1, ...

    A document sampled twice yields two identical rows. Duplicate input rows each count towards their source and are
    sampled the same number of times.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return explode_copies(mix_sources(docs, cyclic_weights(docs))).select(
        *DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing its text with ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded = bpe.encode(
        docs.select("doc_id", "text", "lang", "source"), read_vocabulary()
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
