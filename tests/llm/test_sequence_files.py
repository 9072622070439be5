"""Token ids of words against those of the tokenizer."""

import random

import numpy as np

from folio.llm import sequence_files


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_known_words_with_other_signs_are_not_encoded_again():
    known = sequence_files.WordIds(sequence_files.read_tokenizer(), "<u2")
    known.tokenizer = Counting(known.tokenizer)
    first = known.of(["harbour lantern ... !?"], b"")[0]
    done = known.tokenizer.texts
    assert known.of(["harbour... lantern!? lantern..."], b"")[0] != first and known.tokenizer.texts == done


def test_ids_equal_those_of_whole_texts():
    """Made-up texts with marks that join letters or signs, apostrophes, other scripts and special tokens."""
    pick = random.Random(5)
    signs = "abAZz\u00e9\u00df\u00ff\u00d7'\u2019\"!#=<>|0 9\n\t.,\u0338\u0301\u03a3\u0130\u4e2d\u00b2"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(40))) for _ in range(3000)]
    texts += [None, "", "x<|endoftext|>y <|startoftext|>", "don't DON'TX 's x's's '' `'t"]
    known = sequence_files.WordIds(sequence_files.read_tokenizer(), "<u2")
    assert known.of(texts, b"") == [
        np.array(known.tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u2").tobytes()
        for text in texts]
