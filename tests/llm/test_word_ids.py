"""Hashed word ids against the tokenizer itself, over made-up texts."""

import os
import random

from tokenizers import Tokenizer

from adtrail.llm.word_ids import WordIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = ["Haus", "ÉTÉ", "don't", "IT'S", "J̌x", "İx", "ΣΑΣ", "réseau", "漢字", "x1y2", "́a", "a\tb", "\x00", "é", "≠", "K9"]
MARKS = ["", ".", ",", "!!", ",&&&", "...", "'", ".'s", "≠", "́", "-a", "|"]


def texts(rng, extra=()):
    made = [rng.choice([" ", "  ", "\n", " \n"]).join(rng.choice([*WORDS, *extra]) + rng.choice(MARKS) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return ["", " ", "\n\n", *made, "", "a" * 5_000]


def test_ids_equal_the_tokenizers(monkeypatch):
    monkeypatch.setattr("adtrail.llm.word_ids.REMEMBERED", 300)
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    encoder, tokenizer, rng = WordIds(definition), Tokenizer.from_str(definition), random.Random(4)
    for extra in ((), ("<|endoftext|>", "<|ENDOFTEXT|>", "x<|endoftext|>.")):
        for _ in range(4):
            batch = texts(rng, extra)
            ids, size = encoder.encode([x.encode() for x in batch])
            at = 0
            for text, n in zip(batch, size.tolist()):
                assert ids[at : at + n].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
                at += n
            assert at == len(ids)
    ids, size = encoder.encode([])
    assert len(ids) == len(size) == 0
