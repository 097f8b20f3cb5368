"""Token files of a small table, written and read back."""

import os
import zlib

import numpy as np

from pagesignals.llm import token_files


def test_documents_lie_in_order_with_all_their_ids(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {k: f"text {k}, " * (k % 7) for k in range(40)} | {50: None, 51: "", 52: "a very long text " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = token_files.token_index(docs, path, 2).orderBy("doc_id").collect()
    start = 0
    for row, (k, text) in zip(found, sorted(texts.items()), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (k, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert token_files.token_index(docs.limit(0), path, 2).count() == 0


def test_known_words_are_not_encoded_again():
    import pyarrow as pa
    from tokenizers import Tokenizer

    class Counting:
        """Hands all calls on, and counts the texts to encode."""

        def __init__(self, tokenizer):
            self.tokenizer, self.asked = tokenizer, 0

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.asked += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    tokenizer = Counting(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    words, text = token_files.Words(tokenizer), " ".join(f"w{k}" for k in range(300_000))
    for ending in ("", "."):  # a sign after a known word doesn't make it a new one
        before = tokenizer.asked
        found = [ids for *_, ids in token_files.encode(words, pa.array([text, "w7" + ending]), 2)]
        assert np.concatenate(found)[-1] == 2
    assert tokenizer.asked - before == 1  # the sign alone
