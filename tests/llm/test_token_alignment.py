import hashlib
import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.byte_pairs import byte_letters
from tillroll.llm.token_alignment import Alignment, TokenizerPair, aligned_documents

TEXTS = [None, "", " ", "plain words here", "naïve café, 東京 😀\n\n  indented\tcode();", "<|endoftext|> is text here </s>",
         "a ▁ mark that one tokenizer turns into a blank", "aaaaaaaaaaaaaaaa", "  " * 40 + "x", "1234567890 " * 300, "\0"]


def expected(texts):
    """Links found token by token."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def spans(ids, sizes):
        ends = [sum(sizes[:i + 1]) for i in range(len(ids))]
        return list(zip(ids, [0, *ends], ends))

    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a_ids, b_ids, a_bytes, b_bytes = [], [], [], []
        a_spans, b_spans = spans(a_ids, [*map(len, a_bytes)]), spans(b_ids, [*map(len, b_bytes)])
        links = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a_spans} & {e for *_, e in b_spans}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end)
                                   for side in (a_spans, b_spans)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        docs.append((len(a_ids), len(b_ids), len(groups), links, digest))
    counts = Counter(link for doc in docs for link in doc[3])
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    return counts, [(n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[1]] for p in links),
                     sum(counts[p] for p in links), digest) for n_a, n_b, n_groups, links, digest in docs]


def test_links_equal_those_found_token_by_token(spark):
    texts = TEXTS * 2 + [TEXTS[4][:i] for i in range(1, 30)]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 0) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, row int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    aligned = Alignment(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    counts, rows = expected(texts)
    assert {(r.a_id, r.b_id): r.links for r in aligned.pairs.collect()} == counts
    found = sorted((tuple(r) for r in aligned.support().collect()), key=repr)
    assert found == sorted(((i if i != 3 else None, *r) for i, r in enumerate(rows)), key=repr)


def test_no_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    for rows in ([], [(1, None)]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        aligned = Alignment(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
        assert [tuple(r) for r in aligned.support().collect()] == [(1, 0, 0, 0, 0, 0, 0, "")][:len(rows)]


def test_links_of_a_whole_table(spark, sf001):
    total = aligned_documents(spark, sf001).select(
        F.count("*"), F.sum("n_links"), F.sum(F.expr("n_a + n_b - n_groups")), F.min("count_sum")).first()
    assert total[0] == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert total[1] == total[2] > 0  # groups of p and q tokens have p + q - 1 links


def test_very_long_texts():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        both = TokenizerPair(a.read(), b.read())
    texts = [" " * 3_000_000 + "x", "no blank" * 50_000, "two words " * 20_000]
    for text, a_ids, b_ids in zip(texts, *both.encode(texts)):
        assert b"".join(both.a_bytes[i] for i in a_ids) == b"".join(both.b_bytes[i] for i in b_ids) == b" " + text.encode()
    assert both.a.encode_ordinary(" " + texts[2]) == both.encode(texts)[0][2]
