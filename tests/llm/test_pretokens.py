"""Ids from an encoder that remembers words, against the library's own."""

import os
import subprocess
import sys
import random

import pyarrow as pa
import pytest

from crashlens.llm import pretokens
from crashlens.llm.queries import tokenizer_file

# Made-up parts that meet every way a text is cut: words, runs of spaces, special tokens, zero bytes.
PARTS = ["a", "word", " ", "  ", "\n", ".", "'s", "don't", "éa", "漢字", "23", ",", "\t", "\x00", "<|endoftext|>", "\r\n", "W" * 70]


@pytest.mark.parametrize("remembered", [0, 40, 1_000_000])
def test_ids_do_not_depend_on_earlier_batches(monkeypatch, remembered):
    monkeypatch.setattr(pretokens, "_REMEMBERED", remembered)
    encoder, draw = pretokens.PretokenEncoder(tokenizer_file("byte_bpe_50k.json").decode()), random.Random(5)
    library = encoder._library
    for _ in range(12):
        texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(100)] + [None, ""]
        want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        ids, n = encoder.encode(pa.array(texts))
        assert ids.tolist() == sum(want, [])
        assert n.tolist() == [len(w) for w in want] == encoder.count(pa.array(texts)).tolist()
    assert encoder.encode(pa.array([], pa.string()))[0].tolist() == []


COUNT_TOKENS = """
import sys
sys.path.insert(0, sys.argv[1])  # of this process only: Spark's workers can't import the package
from pyspark.sql import SparkSession
from crashlens.llm import token_counts
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
print([tuple(r) for r in token_counts.count_tokens(docs, open(sys.argv[2]).read()).collect()])
"""


def test_executors_need_not_have_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    done = subprocess.run([sys.executable, "-c", COUNT_TOKENS, root, file], cwd=tmp_path, env=plain, capture_output=True, text=True, timeout=300)
    assert "(2, 0, 0, False)" in done.stdout, done.stderr[-2000:]
