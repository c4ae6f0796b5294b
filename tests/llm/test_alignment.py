import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from sluice.llm.alignment import align_tokens
from sluice.llm.word_store import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def test_alignment_equals_comparing_all_pairs_of_tokens(spark):
    # Made-up texts with control strings and characters that one of the tokenizers changes.
    texts = [None, "", " ", "an inth of the", "an inth of the", "a▁b", "x <|endoftext|> </s> y", "\x00é 漢字  😀\n\n q", "The internationalisation of 12345."]
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte_of = byte_characters()

    def ends(tokens):
        found = [0]
        for token in tokens:
            found.append(found[-1] + len(token))
        return found

    plain = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            plain.append((0, 0, 0, [], ""))
            continue
        x, y = ends(a_bytes), ends(b_bytes)
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if max(x[i], y[j]) < min(x[i + 1], y[j + 1])]
        cuts = sorted(set(x) & set(y))
        groups = ";".join("|".join(",".join(str(ids[k]) for k in range(len(ids)) if low <= at[k] < high)
                                   for ids, at in ((a, x), (b, y))) for low, high in zip(cuts, cuts[1:]))
        plain.append((len(a), len(b), len(cuts) - 1, links, groups))
    counts = Counter(pair for row in plain for pair in set(row[3]))
    most = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    want = [(i, *row[:3], len(row[3]), sum(counts[p] == most[p[0]] for p in row[3]), sum(counts[p] for p in row[3]), row[4])
            for i, row in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for at_once in (1000, 5):  # in one round, and in many
        assert sorted(map(tuple, align_tokens(docs, *FILES, pairs_at_once=at_once).collect())) == want
    assert sum(row[0] > 0 for row in plain) == 6
    assert align_tokens(docs.limit(0), *FILES).count() == 0
