import os

import pytest


@pytest.fixture
def table(spark, tmp_path):
    """Store rows as a table and read it back, as the operators meet them."""
    def make(rows, schema, name="table"):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(path)
        return spark.read.parquet(path)
    return make


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
