"""BPE by pair index against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np

from ledgerloom.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    draw = random.Random(1)
    mixed = ["".join(draw.choices("ab \n\t.,'<|>sé中\U0001F600́\xa0 \x1f\x00১", k=draw.randrange(60))) for _ in range(3000)]
    return ["", " ", "aaaaaaa aaaaaaaa", "<|endoftext|>x <|endoftext|><|endoftext|>", "don't I'll 're", " a  b \n\n c\t", "ab" * 5000, *mixed]


def test_ids_and_texts_equal_the_library():
    from tokenizers import Tokenizer

    library, decoder, texts = Tokenizer.from_file(FILE), bpe.Decoder(FILE), odd_texts()
    for text, ids in zip(texts, bpe.Encoder(FILE).encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert decoder.decode(ids) == library.decode(expected, skip_special_tokens=False)
    draw = random.Random(2)
    for _ in range(500):  # most of these ids are no whole characters together
        ids = [draw.randrange(library.get_vocab_size()) for _ in range(draw.randrange(8))]
        assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(None, None, 1), (3, "", 2), (3, "", 2), (4, "One text. " * 50_000, 3), (5, "a\nb", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    back = bpe.decoded(bpe.encoded(docs, FILE), FILE)
    assert back.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((r.doc_id or 0, r.decoded) for r in back.collect()) == sorted((i or 0, t or "") for i, t, _ in rows)
    checked = bpe.encoded(docs, FILE, back="decoded").where("decoded = coalesce(text, '')")
    assert checked.columns == back.columns and checked.count() == len(rows)
    assert bpe.decoded(bpe.encoded(docs.limit(0), FILE), FILE).count() == 0
