"""Table readers for a text corpus, plus the shared holdout split and tokenizer file paths."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
N_FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Readers for ``<folder>/<table>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """One row per document, with its declared language and its source."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Quality and toxicity labels for a subset of the documents."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """One row per fetched web page."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """One row per chat turn."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation holdout; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
