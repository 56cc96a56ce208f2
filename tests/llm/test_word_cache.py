"""Compare the cached encoder with whole-text `tokenizers` encoding on synthetic edge cases."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from placebook.llm import queries
from placebook.llm.word_cache import _WORD_END, ID_TYPE, library_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS

PIECES = [
    *"   \n\t\r\xa0\x1c\x00'stAΣİ1²!.,é\u0301東😀",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|end",
]


@pytest.mark.parametrize("name", [queries.STORAGE_TOKENIZER, queries.PACKING_TOKENIZER])
@pytest.mark.parametrize(
    "pieces", [PIECES, [*PIECES, _WORD_END]], ids=["plain", "with the mark"]
)
def test_cached_encoder_matches_reference_tokenizer_on_random_texts(name, pieces):
    tokenizer_json = Path(queries.tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(5)
    random_texts = (
        "".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(5000)
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts]

    actual = (
        library_encoder(tokenizer_json).encode(pa.array(texts, pa.string())).to_pylist()
    )

    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text, ids in zip(texts, actual, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == expected
