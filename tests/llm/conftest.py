"""Shared fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from releasewake.llm.corpus import SCHEMAS, Corpus


@pytest.fixture(scope="session")
def corpus(sample):
    """Return the supplied sample corpus."""
    return Corpus(sample.spark, sample.folder)


@pytest.fixture(scope="session")
def corpus_of(spark, tmp_path_factory):
    """Return a factory that builds a corpus from rows.

    Missing trailing columns are null, and omitted tables are empty.
    """

    def build_corpus(**tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return Corpus(spark, str(data_dir))

    return build_corpus
