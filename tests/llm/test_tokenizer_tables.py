"""Tests that tokenizer lookup tables are compiled on an executor, so the driver only holds the result."""

import json
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import bpe, pieces
from halfstar.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import DOCS_SCHEMA


def test_encoding_stage_loads_tokenizer_only_on_executors(
    spark, table, tmp_path, monkeypatch
):
    def load_in_task(tokenizer_json):
        if TaskContext.get() is None:
            raise RuntimeError("The tokenizer was loaded outside a task.")
        return Tokenizer.from_str(tokenizer_json)

    text = "Every word of this text is encoded."
    tokenizer = Tokenizer.from_str(pieces.read_tokenizer(WORD_TOKENIZER))
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / WORD_TOKENIZER))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    for module in (bpe, pieces):
        monkeypatch.setattr(module, "Tokenizer", SimpleNamespace(from_str=load_in_task))
    assert corpus_pipeline.encode_tokens(
        spark, table(DOCS_SCHEMA, [(1, text)]), ""
    ).collect() == [(1, expected_ids, len(expected_ids))]


def test_unsupported_tokenizer_raises_eagerly(table):
    tokenizer_config = json.loads(pieces.read_tokenizer(WORD_TOKENIZER))
    tokenizer_config["model"]["dropout"] = 0.5
    with pytest.raises(ValueError, match="Only plain BPE"):
        bpe.encode_documents(table(DOCS_SCHEMA, []), json.dumps(tokenizer_config))
