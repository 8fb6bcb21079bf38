from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents, with columns whose names might clash with results."""

    def make(rows):
        from pyspark.sql import functions as F

        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        extra = ["row", "score", "kept", "fingerprint", "toxic", "spans", "missing", "shard", "content", "gone_id"]
        return frame.withColumns({name: F.lit("x") for name in extra})

    return make
