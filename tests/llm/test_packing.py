import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careledger.llm.packing import WordTokens, best_fit, pack_pieces, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best_fit(lengths, window):
    """The same rule with a search through all open windows."""
    room = []
    for n in lengths:
        fits = [r for r in room if r >= n]
        if fits:
            room[room.index(min(fits))] -= n
        else:
            room.append(window - n)
    return sorted(room)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([50, 63, 64]))
def test_best_fit_leaves_the_same_room_as_a_full_search(lengths, window):
    lengths = sorted(lengths, reverse=True)
    number, offset = best_fit(np.array(lengths, np.int64), window)
    used = {}
    for n, at, begin in zip(lengths, number, offset):
        assert used.get(at, 0) == begin
        used[at] = begin + n
    assert sorted(window - u for u in used.values()) == plain_best_fit(lengths, window)


def test_ids_equal_those_of_whole_texts():
    tokens, whole = WordTokens(FILE), Tokenizer.from_file(FILE)
    for text in ["", "It's 1234  o'clock\n\nÉté  l'été", "a\x1cb\x85c d ́e", "x" * 300, "<|endoftext|> ΟΔΟΣ 漢字!?"] * 2:
        assert np.frombuffer(tokens.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_documents_lie_whole_in_windows(spark):
    rows = [(i % 7, "some words here " * (i * 3)) for i in range(40)] + [(None, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, offset int")
    pieces = token_pieces(docs, FILE, window=64)
    packed = pack_pieces(pieces.drop("ids"), window=64).toPandas()
    assert packed["length"].sum() == sum(3 * i * 3 + 1 for i in range(40)) + 3
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert packed.groupby("sequence_id").ngroups <= 1.02 * packed["length"].sum() / 64 + 1
    assert pack_pieces(pieces.limit(0)).count() == 0
