"""Ids put together from words equal those of the tokenizer itself, for any text."""

import os
import random

import pytest

from tidepool.llm.tokenize import WordEncoder

# Made up for the test: pieces whose borders tokenizers treat in different ways.
PIECES = ["a", "B", "é", "ß", "'", "'s", " ", "  ", "\n", ".", ",", "<|endoftext|>", "<", "|", "3", "_", "́", "日", "\t", "Ω", "Σ", "½", "-", "word"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_own(file):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    pick = random.Random(5)
    texts = [None, "", " ", "don't we'll x.\nY z.\n\nW"] + ["".join(pick.choices(PIECES, k=pick.randint(1, 14))) for _ in range(5000)]
    own = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for text, ids, wanted in zip(texts, encoder.encode(texts), own, strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in wanted.ids), text
