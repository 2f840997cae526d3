"""Lets Python workers import the library, and offers the odd rows that every operator must bear."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

#: Made up: two patterns of a and b that sums of powers modulo 2^64 cannot tell apart.
_TWINS = ["".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")]
#: Made up: texts with nothing, little, much and strange in them.
ODD_TEXTS = [None, "", "   ", "one", "Two words", "a b c d e f g h i j k l", "a b c d e f g h i j k l", "x" * 5000, "line one\nline two\n" * 30, "é è  ñ\t<|endoftext|> \x1c ###"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under unique ids, beside columns whose names clash with the operators' own."""
    rows = [(i, t, None, i, "n") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, signature string, n_tokens long, component string").cache()
