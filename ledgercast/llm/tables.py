"""Readers for the corpus tables, which use the same folder layout as the library's other input tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import ConfigurationError
from ledgercast.llm.vocabulary import Vocabulary
from ledgercast.sources.filesystem import Location
from ledgercast.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
RANK_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# Default Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. A single small file is read by one task, so it is repartitioned across all cores."""
    docs = read_corpus_table(spark, folder, "documents")
    location = Location(spark, table_path(folder, "documents"))
    if location.is_file() and location.size() <= ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    return Vocabulary.read(tokenizer_path(RANK_FILE, folder))
