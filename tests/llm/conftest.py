import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

# Python workers import the operators, wherever pytest was started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))

CLASHING = ["hash", "place", "score", "fingerprint", "component_id", "spans", "root", "near", "n_words", "token_ids", "n_tokens", "decoded", "key", "source"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, an empty and a very long text, repeated rows, odd characters, and columns named like the operators' own."""
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, long + " end"), (7, "a" * 50_000), (8, "a b c d e f g " * 40),
            (8, "a b c d e f g " * 40), (None, "no id here"), (None, None), (9, "naïve \U0001F600 \u3000 x\x00y\x1cz </s>"), (10, "one")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING})
