"""The encoder of token files against the tokenizers library on whole texts.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ticketlens.llm.tokens import Encoder

PARTS = [
    *"' \" . - _ a é ß й к 漢字 かな ế ა 7 12 ² ٣ the end 's 'll !! <| <|endoftext|> 🙂 “".split(), " ", " ", " ", "  ", "\n", "\n", "\t", "\r\n",
    "\x00", "\x1c", "\x7f", "\x85", "\xa0", "\u0301", "\u1680", "\u180e", "\u2003", "\u2028", "\u200b", "\u202f", "\u205f", "\u3000",
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(encoder: Encoder, plain: Tokenizer, texts: list[str]) -> None:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    want = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(x) for x in want]
    assert ids.tolist() == [k for x in want for k in x]


def test_pieces_give_the_ids_of_whole_texts(plain):
    draw, encoder = random.Random(5), Encoder(plain.to_str())
    check(encoder, plain, [""])
    for _ in range(20):
        check(encoder, plain, ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(500)])


def test_texts_stay_whole_where_a_first_space_is_added(plain):
    spaced = Tokenizer.from_str(plain.to_str())
    spaced.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    check(Encoder(spaced.to_str()), spaced, ["one.two", " one", "<|endoftext|>one two", ""])


def test_a_word_is_encoded_once_whatever_follows_it(plain):
    class Recorder:
        seen: list[str] = []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return plain.encode_batch_fast(texts, **options)

    encoder = Encoder(plain.to_str())
    encoder.tokenizer = Recorder()
    texts = [f"a house{sign} a house{sign}\nIt is" for sign in (".", ",", "!", "?", ";", ":", ")", "'s", "-boat", "2")]
    check(encoder, plain, texts)
    assert "".join(Recorder.seen).count("house") == 1
