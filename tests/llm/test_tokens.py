"""Token counts and byte-level BPE against the libraries that define the vocabularies."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, queries, token_counts
from orderlens.llm.pretokens import split

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_counts_equal_the_library(spark, odd_folder, odd_rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_token_counts(spark, odd_folder).collect()}
    want = {}
    for i, text in odd_rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want[i] = (len((text or "").encode()), n, n > 1024)
    assert got == want


def test_encodings_equal_the_library_and_decode_to_the_text(spark, odd_folder, odd_rows, library):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.document_encodings(spark, odd_folder).collect()}
    want = {}
    for i, text in odd_rows:
        ids = library.encode_ordinary(text or "")
        want[i] = (len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode()))
    assert got == want


def test_decoding_a_table_of_ids_gives_the_texts(spark, odd_folder, odd_rows):
    path = queries.vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode(queries.table(spark, odd_folder, "documents"), path)
    assert {r.doc_id: bytes(r.data).decode() for r in byte_bpe.decode(coded, path).collect()} == {i: t or "" for i, t in odd_rows}


def test_random_texts_split_as_the_pattern_says():
    import regex

    rng = random.Random(1)
    texts = ["".join(rng.choice("aslvremtd''  \n\t\u00a01?\u00e9") for _ in range(rng.randrange(40))) for _ in range(3000)]
    pieces, counts = split(texts)
    want = [regex.findall(PATTERN, t) for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert pieces == [p for w in want for p in w]


def test_empty_tables_and_odd_ids(no_docs, no_ids):
    counts, ranks = queries.vocabulary("byte_bpe_50k.json"), queries.vocabulary("byte_bpe_multi_50k.tiktoken")
    assert token_counts.count_tokens(no_docs, counts).collect() == []
    assert byte_bpe.encode(no_docs, ranks).collect() == []
    assert sorted(str(r.doc_id) for r in token_counts.count_tokens(no_ids, counts).collect()) == ["3", "7", "7", "7", "None", "None"]
    assert byte_bpe.encode(no_ids, ranks).count() == 6
