"""Ids of odd texts against the vocabulary's own tokenizer."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm import packing


def test_pieces_hold_the_ids_of_the_whole_text(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a" + " " * 1_000_000 + "b", "<|endoftext|> x", "", None, "x" * 50_000, "\r\n \t" * 9000, "naïve 漢字 🙂", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in packing.token_pieces(docs, "text", vocabulary, 2048, 1).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        parts = [ids[k : k + 2048] for k in range(0, len(ids), 2048)]
        expected = [(k * 2048, len(p), zlib.crc32(p.tobytes()), len(ids)) for k, p in enumerate(parts)]
        assert sorted(found[i]) == expected
