import random

from tokenizers import Tokenizer

from starhouse.llm import bpe
from tests.llm.odd_rows import ODD_TEXTS, documents


def test_equals_the_tokenizers_library(spark):
    rng = random.Random(4)
    letters = "aaabeehtinrsäöéßñ  \n\t''sdlm.,!#0123456789中文🙂<|>"
    texts = [*ODD_TEXTS, "<|endoftext|> a<|endoftext|><|endoftext|>b", "a" * 3000, " " * 99, "it's we'll\n\n\n x"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 200))) for _ in range(500)]
    reference = Tokenizer.from_file(bpe.tokenizer_path())
    for row in bpe.encode_decode(documents(spark, texts), bpe.tokenizer_path()).collect():
        text = texts[row["doc_id"]] or ""
        assert row["tokens"] == reference.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_partial_characters_decode_to_replacements():
    codec = bpe.codec(bpe.tokenizer_path())
    reference = Tokenizer.from_file(bpe.tokenizer_path())
    tokens = codec.encode(["🙂"])[0][:1]
    assert codec.decode(tokens) == reference.decode(tokens.tolist(), skip_special_tokens=False)


def test_no_rows(spark):
    assert bpe.encode_decode(documents(spark, ["a"]).limit(0), bpe.tokenizer_path()).collect() == []
