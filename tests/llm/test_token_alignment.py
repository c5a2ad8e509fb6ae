import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from encore.llm import token_alignment
from encore.llm.token_alignment import Sparse, TokenizerPair, aligned_tokens, groups, overlaps, product, same_group


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair()


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    signs |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in signs)}

    def tokens(text):
        if not text:
            return [], []
        a = [(i, bytes(signs[s] for s in one.id_to_token(i))) for i in one.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
             for i in two.encode(text) for p in [two.id_to_piece(i)]]
        whole = f" {text}".encode()
        return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    def spans(tokens):
        end = 0
        for i, t in tokens:
            yield i, end, (end := end + len(t))

    def brute(rows):
        docs = []
        for doc_id, text in rows:
            a, b = (list(spans(t)) for t in tokens(text))
            cuts = sorted({e for *_, e in a} & {e for *_, e in b})
            parts = [[[i for i, s, e in side if start <= s and e <= end] for side in (a, b)] for start, end in zip([0, *cuts], cuts)]
            linked = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] if len(a) < 2000 else None
            docs.append((doc_id, len(a), len(b), parts, linked))
        often = Counter(link for *_, linked in docs for link in linked)
        best = {j: max(n for (_, k), n in often.items() if k == j) for _, j in often}
        return sorted((str(i), a, b, len(parts), len(linked), sum(len(x) * len(y) for x, y in parts), sum(often[x] == best[x[1]] for x in linked), sum(often[x] for x in linked),
                       ";".join("|".join(",".join(map(str, side)) for side in part) for part in parts)) for i, a, b, parts, linked in docs)
    return brute


def found(df):
    return sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_shared, r.n_best, r.count_sum, r.groups) for r in df.collect())


def test_odd_rows(documents, pair, expected):
    texts = [None, "", " ", "a", "\n", "  two  spaces ", "日本語のテキスト", "🙂🙃é", "a▁b", "<|endoftext|> <s> </s> <0x0A>", "\0\x01", "-" * 300, " x y　", "tab\t\tend\r\n"]
    rows = [*enumerate(texts), (None, "no id"), (3, "a"), (3, "a")]
    assert found(aligned_tokens(documents(rows), pair)) == expected(rows)


def test_part_of_a_table_in_small_runs(spark, documents, pair, expected, sf0001, monkeypatch):
    monkeypatch.setattr(token_alignment, "_PART_CHARS", 50)
    monkeypatch.setattr(token_alignment, "_RUN_BYTES", 100)
    assert aligned_tokens(documents([]), pair).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 1500")
    result = aligned_tokens(docs.withColumns({"block": docs.lang, "groups": docs.lang, "pairs": docs.lang}), pair)
    assert result.where("block <> lang or pairs <> lang").count() == 0
    assert found(result) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_products_equal_dense_ones():
    rng = random.Random(3)
    for _ in range(50):
        left, right = (np.array([[rng.random() < 0.3 for _ in range(m)] for _ in range(n)]) for n, m in ((4, 6), (6, 5)))
        sparse = [Sparse(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
        wanted = np.nonzero(left.astype(int) @ right.astype(int))
        assert [x.tolist() for x in product(*sparse)] == [x.tolist() for x in wanted]


def test_links_of_tokens():
    a, b = np.array([2, 3, 6, 7]), np.array([1, 3, 4, 7])
    assert [x.tolist() for x in next(overlaps(a, b))] == [[0, 0, 1, 2, 2, 3], [0, 1, 1, 2, 3, 3]]
    assert [x.tolist() for x in groups(a, b)] == [[0, 0, 1, 1], [0, 0, 1, 1]]
    assert [x.tolist() for x in same_group(*groups(a, b))] == [[0, 0, 1, 1, 2, 2, 3, 3], [0, 1, 0, 1, 2, 3, 2, 3]]
