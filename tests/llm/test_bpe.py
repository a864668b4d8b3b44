import os
import random

import pytest
from tokenizers import Tokenizer

from lakeops.llm.bpe import Encoder, encode_documents
from lakeops.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def test_ids_and_decoded_text_match_the_library(path):
    rng = random.Random(1)
    letters = [chr(c) for c in [*range(32, 127), *range(0xA1, 0x250), *range(0x391, 0x3A2), *range(0x4E00, 0x4E40)]] + ["\n", "\x1c", " ", "😀", "́"]
    texts = ["", " ", "it's we'll DON'T", "ΑΣ ΑΣΑ", "a<|endoftext|>b <|EndOfText|>", "a" * 3000, "x\x1cy z"]
    texts += ["".join(rng.choices(letters, k=80)) for _ in range(500)]
    library, own = Tokenizer.from_file(path), Encoder(open(path).read())
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_odd_rows(path, odd_rows):
    rows = encode_documents(odd_rows, open(path).read()).collect()
    assert len(rows) == 9
    assert [r.token_ids for r in rows if r.doc_id in (1, 2, 3)] == [[], [], []]
    assert encode_documents(odd_rows.limit(0), open(path).read()).collect() == []
