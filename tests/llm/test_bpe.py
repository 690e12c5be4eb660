"""Test the automaton against a reference BPE implementation, and the codec against the tokenizers library."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.automaton import START_STATE, TokenAutomaton
from tallymill.llm.bpe import ByteBpe
from tallymill.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_edge_case_texts
from tests.support import to_multiset


@pytest.fixture(scope="module")
def codecs(tokenizer_dir):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER, tokenizer_dir)
    return ByteBpe.from_file(path), Tokenizer.from_file(path)


def reference_bpe_merge(word, merges):
    tokens = [word[i : i + 1] for i in range(len(word))]
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_reference_tokenizations(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = (rng.choice(vocab), rng.choice(vocab[:5]))
        if b"".join(pair) not in vocab:
            vocab.append(b"".join(pair))
            merges.append(pair)
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )

    for word in (
        bytes(letters)
        for length in range(10)
        for letters in product(b"ab", repeat=length)
    ):
        assert [
            vocab[token_id] for token_id in automaton.path(word)
        ] == reference_bpe_merge(word, merges)
    for first, second in product(range(len(vocab)), repeat=2):
        state = automaton.step(START_STATE, first)
        pair = [vocab[first], vocab[second]]
        assert (state >= 0 and automaton.step(state, second) >= 0) == (
            reference_bpe_merge(b"".join(pair), merges) == pair
        )


def test_rejects_out_of_order_merges_and_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="merge 0"):
        TokenAutomaton({b"a": 0, b"aa": 1, b"aaa": 2}, [(b"aa", b"a"), (b"a", b"a")])
    with pytest.raises(ValueError, match="plain BPE"):
        ByteBpe.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER, tokenizer_dir))


def test_encode_matches_library_and_round_trips_on_edge_cases(spark, codecs):
    bpe, tokenizer = codecs
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [*generate_edge_case_texts(3_000), "a" * 100_001, " " * 5_000 + "=" * 5_001]
        )
    )
    encoded_df = documents(spark, rows).select(
        "doc_id", bpe.encode(F.col("text")).alias("ids")
    )
    expected = (
        (
            row[0],
            str(tokenizer.encode(row[1] or "", add_special_tokens=False).ids),
            row[1] or "",
        )
        for row in rows
    )
    assert to_multiset(
        encoded_df.select(
            "doc_id", F.col("ids").cast("string"), bpe.decode(F.col("ids"))
        )
    ) == to_multiset(expected)
    assert documents(spark, []).select(bpe.round_trip(F.col("text"))).collect() == []


def test_decode_matches_library_on_arbitrary_ids(spark, codecs):
    bpe, tokenizer = codecs
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(6)] for _ in range(500)
    ]
    ids_df = create_local_df(
        spark, [(ids,) for ids in [*sequences, None, [None, -5, 64]]], "ids array<int>"
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert [
        text for (text,) in ids_df.select(bpe.decode(F.col("ids"))).collect()
    ] == expected


def test_corpus_round_trip_digests_match_library(
    spark, codecs, corpus_dir, corpus_rows
):
    def build_expected_row(doc_id, text, *_):
        ids = codecs[1].encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(t.encode()).hexdigest()
                for t in (",".join(map(str, ids)), text)
            ),
        )

    assert to_multiset(queries.bpe_round_trip(spark, corpus_dir)) == to_multiset(
        build_expected_row(*row) for row in corpus_rows
    )
