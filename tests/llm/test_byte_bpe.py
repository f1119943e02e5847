import os

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm.byte_bpe import PIECES, ByteBpe, Utf8Stream, encode_documents, read_ranks

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
CODER = ByteBpe(FILE)
LIBRARY = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=read_ranks(FILE), special_tokens={})
TEXTS = ["", " a   b  ", "x\n \ny\n z", "aaaa" * 900, "漢字かな🙂👩‍👧", "don't I'LL \x00\x1f", "=-" * 2000]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcdethn é漢🙂'1.-=\n\t ", max_size=60) | st.text(max_size=40))
def test_ids_equal_those_of_the_library(text):
    text = text.encode("utf-8", "replace").decode()
    ids = CODER.encode(text)
    assert ids.tolist() == LIBRARY.encode_ordinary(text)
    assert CODER.decode(ids) == text


def test_long_pieces_are_emitted_in_parts():
    for text in TEXTS:
        assert CODER.encode(text).tolist() == LIBRARY.encode_ordinary(text)


def test_characters_split_over_tokens_come_out_whole():
    stream = Utf8Stream()
    assert [stream.feed(bytes([b])) for b in "é🙂a".encode()] == ["", "é", "", "", "", "🙂", "a"]
    assert stream.feed(b"\xf0\x9f") == "" and stream.close() == "\ufffd"


def test_documents_come_back(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, None), (1, TEXTS[1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    got = encode_documents(docs, FILE, decoded=True).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.decoded) for r in got) == sorted(
        (i if i is not None else -1, t or "") for i, t in rows)
    assert all(r.ids == LIBRARY.encode_ordinary(r.decoded) for r in got)
    assert encode_documents(docs.limit(0), FILE).count() == 0
