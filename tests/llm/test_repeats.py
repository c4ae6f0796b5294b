import random

from sluice.llm.repeats import common_prefix, merge_runs, remove_repeats


def brute_force(texts, length):
    """What stays of each text, by a table of all its strings."""
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    kept = []
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return kept


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rnd = random.Random(4)
    runs = [sorted({bytes(rnd.choices(b"ab", k=9)) for _ in range(rnd.randrange(30))}) for _ in range(7)]
    coded = [[(common_prefix(a, b, 0) if a else 0, b) for a, b in zip([b"", *run], run)] for run in runs]
    merged = list(merge_runs([iter(run) for run in coded]))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    assert all(known == common_prefix(a[1], b[1], 0) for a, b in zip(merged, merged[1:]) for known in [b[0]])


def test_repeats_equal_brute_force(spark):
    rnd = random.Random(9)
    prose = lambda size: "".join(rnd.choices("abcdefgh é漢.\n", k=size))
    # Passages just below, at and above the length, alone, overlapping, and around changed letters.
    passages = [prose(n) for n in (60, 99, 100, 101, 130, 250, 700)]
    texts = [None, "", "short", "x" * 99, "y" * 100, "z" * 101, "ab" * 200, passages[6], passages[6], passages[6][:350] + "#" + passages[6][351:]]
    for _ in range(120):
        parts = [prose(rnd.randrange(80)) if rnd.random() < 0.5 else rnd.choice(passages) for _ in range(rnd.randrange(6))]
        text = "".join(parts)
        cut = rnd.randrange(len(text) + 1)
        texts.append(text[:cut] + rnd.choice(["", "!", prose(3)]) + text[cut:])
    docs = spark.createDataFrame([(i if i % 10 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = remove_repeats(docs.repartition(5), length=100).collect()
    want = brute_force([(t or "").encode() for t in texts], 100)
    assert sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in found) == sorted(
        (i if i % 10 else 0, len((t or "").encode()), kept) for (i, t), kept in zip(enumerate(texts), want))
    assert all(r.n_bytes == len(r.kept) + sum(s.stop - s.start for s in r.spans) for r in found)
    assert remove_repeats(docs.limit(0)).count() == 0
