import hashlib
import json
import random
import struct

import pytest
from tokenizers import Tokenizer

from rosterlake.llm import bpe, queries
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer() -> bpe.ByteLevelBpe:
    return bpe.ByteLevelBpe.load(queries.resolve_tokenizer_file("byte_bpe_50k.json"))


def test_encode_matches_reference_across_blocks_and_shards(
    library, tokenizer, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)
    # Fuzz with synthetic texts built from fragments that affect token boundaries.
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 ᠎'.,-_<|>7é中",
        "  ",
        "ab",
        "'s",
        "'ll",
        "\U00011f04",
    ]
    fragments.append("<|endoftext|>")
    fuzz_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzz_texts]),
        (None, "no id"),
        (3, "x"),
        (3, "same id"),
    ]

    encoded = bpe.encode(
        make_texts_df(rows), tokenizer, block_words=1000, shard_words=1500
    ).collect()
    assert bag((row.doc_id, *row.token_ids) for row in encoded) == bag(
        (doc_id, *library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    for row in encoded:
        assert row.token_bytes == struct.pack(f"<{len(row.token_ids)}I", *row.token_ids)


def test_round_trip_preserves_edge_case_and_long_texts(library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 30_000),
        "a<|endoftext|> b",
        "z" * 20_000,
    ]

    def compute_expected(text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *[hashlib.sha256(payload).hexdigest() for payload in payloads]

    assert bag(queries.encode_and_decode(make_texts_df(enumerate(texts)))) == bag(
        (doc_id, *compute_expected(text or "")) for doc_id, text in enumerate(texts)
    )


def test_decode_matches_reference_for_arbitrary_ids(library, tokenizer, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)
    sequences = [[rng.randrange(256) for _ in range(length)] for length in range(70)]
    sequences += [None, [50256, 99_999, None, 13], [*range(0, 50257, 50)]]
    df = with_conflicting_columns(
        make_df(enumerate(sequences), "doc_id long, token_ids array<int>")
    )
    decoded = bpe.decode(df, tokenizer)
    assert decoded.columns == [*df.drop("token_ids").columns, "text"]
    assert bag(decoded.select("doc_id", "text")) == bag(
        (
            doc_id,
            library.decode(
                [n for n in ids or [] if n is not None], skip_special_tokens=False
            ),
        )
        for doc_id, ids in enumerate(sequences)
    )


def test_empty_input_returns_no_rows():
    assert queries.encode_and_decode(make_texts_df([])).isEmpty()


def test_input_without_words_yields_zero_tokens():
    assert bag(
        queries.encode_and_decode(make_texts_df([(1, None)])).select("n_tokens")
    ) == bag([(0,)])


def test_rejects_tokenizer_that_crosses_word_boundaries(tokenizer):
    with pytest.raises(ValueError, match="word by word"):
        bpe.ByteLevelBpe.load(queries.resolve_tokenizer_file("word_bpe_49k.json"))
    rstrip_config = json.loads(tokenizer.json)
    rstrip_config["added_tokens"][0]["rstrip"] = True
    with pytest.raises(ValueError, match="word by word"):
        bpe.ByteLevelBpe(rstrip_config)
