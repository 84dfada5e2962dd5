"""Word-by-word encoding gives the ids of the whole text."""

import random

import numpy as np
import pytest

from quaycast.llm.tokens import TextEncoder, vocabulary

# Made up for the test: runs of white space, special tokens, upper case and combining marks.
ODD = ["", " ", "  ", "a  b", "a   b c ", "\n\n x\n y", "x \n y\t\tz \r\n", "a \x1cb\x1c c", "a \x85b", "A　 B\xa0c",
       "foo <|endoftext|> bar<|endoftext|>", "<|ENDOFTEXT|> A", "don't  I'll 's", "ÀB À ΣΑΣ", "İ I", "x" * 200 + " y"]


@pytest.mark.parametrize("name, keeps_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_those_of_whole_texts(name, keeps_spaces):
    pick = random.Random(3)
    texts = ODD + ["".join(pick.choices([" ", " ", "\n", "\t", "a", "B", "1", ",", "'s", "\xa0", "é", "<|"], k=12)) for _ in range(3000)]
    encoder = TextEncoder(vocabulary(name), keeps_spaces)
    whole = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole
    assert encoder.encode(texts) == whole  # now from the kept parts
    assert encoder.encode([]) == []
