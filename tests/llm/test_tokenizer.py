import random

from hireledger.llm.queries import load_default_vocabulary


def test_batch_encoder_matches_single_text_encoder():
    # Synthetic texts covering every kind of whitespace, some with deliberately invalid UTF-8.
    symbols = [
        symbol.encode() for symbol in "    \n\n\t\r\x1c\x85\xa0  　abé7'.s—語"
    ] + [b"\xff", b"\xe2"]
    rng = random.Random(0)
    vocabulary = load_default_vocabulary()
    texts = [b"".join(rng.choices(symbols, k=size % 30)) for size in range(20_000)]
    encode = vocabulary.encoder()
    encode_batch = vocabulary.batch_encoder({})
    for batch in (texts, texts[::-1], [b""], [b" "], []):
        assert encode_batch(batch) == [
            encode(text.decode(errors="replace")) for text in batch
        ]
