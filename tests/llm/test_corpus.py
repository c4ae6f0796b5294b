"""The corpus operators against brute force, on small rows made up for the tests."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm.archives import parse_record, read_archive, read_archives, write_archive, write_archives
from sluice.llm.chat import chat_windows, read_targets, read_turns
from sluice.llm import near_duplicates
from sluice.llm.components import connected_components
from sluice.llm.decontamination import benchmark_matches
from sluice.llm.near_duplicates import near_duplicate_classes
from sluice.llm.personal_data import find_personal_data, masked, span_list
from sluice.llm.shards import assign_shards, write_shards
from sluice.llm.token_files import decode_file, encode_file, pack, unpack
from sluice.llm.token_output import read_token_files, write_token_files
from sluice.llm.top_k import top_inner_products
from sluice.llm.toxicity import fit_toxicity, maximal_segments

DOCS = "doc_id long, text string"


def words(seed, count, size=500):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(size)}" for _ in range(count)]


def test_near_duplicates_equal_all_pairs(spark):
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE two"), (4, "one  two three"), (None, "one two")]
    for base in range(12):
        text = words(base, 30 + 17 * base)
        for copy in range(6):
            changed = list(text)
            for k in range(copy):
                changed[(k * 13) % len(text)] = f"x{base}{copy}{k}"
            rows.append((10 + base * 10 + copy, " ".join(changed)))
    rows.append(rows[-1])
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted([(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)], key=repr)
    found = near_duplicate_classes(spark.createDataFrame(rows, DOCS).withColumn("class_id", F.lit("other")))
    assert sorted([(r[0], r[1], r[3]) for r in found.collect()], key=repr) == expected


def test_large_group_of_near_copies_is_not_paired_with_itself(spark, monkeypatch):
    # Made-up copies of one text, each with up to six words of its own.
    text, chosen = words(1, 150), random.Random(2)
    rows = []
    for i in range(300):
        changed = list(text)
        for k in chosen.sample(range(150), i % 7):
            changed[k] = f"x{i}y{k}"
        rows.append((i, " ".join(changed)))
    proposed = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda pairs, *rest: proposed.append(pairs.count()) or links(pairs, *rest))
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(146)} for w in (r[1].split() for r in rows)]
    group = list(range(300))
    for a, b in itertools.combinations(range(300), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))
    assert len(proposed) == 2 and proposed[1] < 30


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(201)}) == 1 and roots[500] == roots[501] != roots[0]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_top_scores_equal_brute_force(spark):
    made = np.random.default_rng(3).normal(size=(120, 6)).tolist()
    rows = [(i, v) for i, v in enumerate(made)] + [(120, None), (121, [1.0, None]), (122, [float("nan")]), (123, made[0])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 120 or i == 123}
    expected = set()
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("scale", [256, 2**28])
def test_top_scores_over_several_blocks_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr("sluice.llm.top_k.BLOCK_ROWS", 60)
    made = np.random.default_rng(4)
    centres = made.normal(size=(7, 9))
    vectors = centres[made.integers(0, 7, 400)] + made.normal(size=(400, 9)) / 8
    vectors[200:230] = vectors[5]  # ties
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0,
                               scale=scale)
    whole = np.floor(scale * vectors).astype(np.int64)
    scores = whole @ whole.T
    expected = set()
    for q in range(0, 400, 5):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("ids", [[], [0] * 700, [2**64 - 1, 5, 2**61], list(range(50_000)), [1 << (i % 60) for i in range(999)]])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, dtype=np.uint64)
    assert (unpack(*pack(ids), len(ids)) == ids).all()
    data = encode_file([3, None], np.array([len(ids), 0]), ids)
    assert decode_file(data)[0] == [3, None] and (decode_file(data)[2] == ids).all()
    with pytest.raises(ValueError):
        decode_file(data[:-1])


def test_packed_words_hold_the_stated_number_of_ids():
    words, starts = pack(np.arange(600, dtype=np.uint64))
    for bad in ((words, starts, 601), (words[1:], starts, 600), (words, starts + np.uint64(1), 600)):
        with pytest.raises(ValueError):
            unpack(*bad)


def test_token_files_keep_id_order(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(5, "a  b\n c"), (2, None), (9, "one two, three."), (None, " x "), (2, "again"), (7, "é" * 500)]
    found = sorted(read_token_files(write_token_files(spark.createDataFrame(rows, DOCS), path, file_ids=4)).collect(),
                   key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 2, 2, 5, 7, 9]
    encode = lambda t: np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert sorted(r["ids"] for r in found) == sorted(encode(t) for _, t in rows)
    assert [r["start"] for r in found] == [0, *itertools.accumulate(r["n_tokens"] for r in found)][:-1]


def test_archives_store_equal_pages_once(spark):
    rows = [(3, "http://a/\r\nX: y", "<p>é"), (1, None, "<p>é"), (2, "u", None), (4, "u", ""), (None, "u", "<p>é"), (5, "u", "z" * 99999)]
    found = {r["page_id"]: r for r in read_archives(write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, None: None}
    assert found[3]["payload"] is None and found[3]["payload_bytes"] == 5 and found[1]["payload"] == "<p>é".encode()
    assert found[3]["url"] == "http://a/%0D%0AX:%20y"


def test_damaged_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: x\r\nWARC-Record-ID: x\r\nWARC-Date: x\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    data = b"".join(write_archive([record] * 3))
    assert [block for _, block in read_archive(data)] == [b"ab"] * 3
    for bad in (data[:-3], b"x" + data, data[:9]):
        with pytest.raises(ValueError):
            list(read_archive(bad))
    with pytest.raises(ValueError):
        parse_record(record.replace(b"Length: 2", b"Length: 3"))


def test_chat_windows_hold_every_target_once(spark):
    # Made-up turns, some of which look like markup.
    said = ["<|im_end|>", "<\\|x", "", None, "word " * 90, "a\nb", "<<|>|"]
    turns = [(1, i, "system" if i == 0 else ("user", "assistant", None)[i % 3], said[i % 7]) for i in range(60)]
    turns += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    found = chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 120, 20)
    rows = found.select("*", read_turns(F.col("text")).alias("turns"),
                        read_targets(F.col("text"), F.col("loss_spans")).alias("targets")).orderBy("window").collect()
    mine = [r for r in rows if r["conv_id"] == 1]
    new = [tuple(t) for r in mine for t in r["turns"][r["n_repeated"]:]]
    assert new == [(role or "", text or "") for _, _, role, text in turns[:60]]
    assert [t for r in mine for t in r["targets"]] == [text or "" for _, _, role, text in turns[:60] if role == "assistant"]
    assert len(mine) > 3 and all(r["turns"][0]["role"] == "system" for r in mine)
    assert [r["targets"] for r in rows if r["conv_id"] is None] == [["x", "x"]]


def test_benchmark_items_are_found_despite_case_and_one_edit(spark):
    item = words(1, 50)
    texts = [" ".join(words(2, 40) + item + words(3, 9)), ". ".join(item).upper(), " ".join(item[:20] + ["edit"] + item[21:]),
             " ".join(item[:25] + words(4, 25)), None, "", " ".join(words(5, 3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_matches(docs, tests).collect()}
    assert set(found) == {0, 1, 2} and found[0]["first_word"] == 40 and found[0]["similarity"] == 1
    assert benchmark_matches(docs.limit(0), tests).count() == 0


def best_window(text, item, weight):
    """The highest similarity of any window of ``text`` as long as ``item``, by comparing them all."""
    runs = lambda some: {tuple(some[i:i + 5]) for i in range(len(some) - 4)}
    wanted, best = runs(item), 0
    for s in range(5 - len(item), len(text) - 4):
        held = runs(text[max(s, 0):s + len(item)])
        common = sum(weight[r] for r in held & wanted)
        whole = sum(weight[r] for r in wanted)
        best = max(best, common / (whole + len(held - wanted) * whole / len(wanted)))
    return best


def test_benchmark_matches_equal_all_windows(spark):
    items = {i: words(100 + i, 15 + i) for i in range(45)}
    items[45] = items[3][:9] + words(99, 20)
    texts = []
    for i, item in items.items():
        for cut in range(1, 7):  # passages cut short or changed at either end, inside a text or at its edge
            other = words(1000 * i + cut, 30)
            texts += [other[:12] + item[cut:] + other[12:], other[:12] + item[:-cut] + other[12:], item[cut:] + other,
                      other + item[:-cut], other[:5] + item[:9] + other[:cut] + item[9:] + other]
    holders = {}
    for i, item in items.items():
        for k in range(len(item) - 4):
            holders.setdefault(tuple(item[k:k + 5]), set()).add(i)
    weight = {run: 1 / len(of) for run, of in holders.items()}
    expected = {}
    for d, text in enumerate(texts):
        for i in {i for k in range(len(text) - 4) for i in holders.get(tuple(text[k:k + 5]), ())}:
            if (best := best_window(text, items[i], weight)) >= 0.8 - 1e-12:
                expected[d, i] = round(best, 9)
    found = benchmark_matches(spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], DOCS),
                              spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found.collect()} == expected


def test_changed_copies_of_repeated_items_are_found(spark):
    item, passage = words(1, 50), words(2, 40)
    tests = [" ".join(item)] * 3 + [" ".join(passage + words(10 + i, 10)) for i in range(3)]
    texts = [item[:25] + ["edit"] + item[26:], passage[:20] + ["edit"] + passage[21:] + words(10, 10)]
    found = benchmark_matches(spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], DOCS),
                              spark.createDataFrame(list(enumerate(tests)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (0, 1), (0, 2), (1, 3)}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    tests = [(1, "Blue moon?"), (2, "吾輩は猫である名前はまだ無い"), (3, "seven"), (4, "one two three four"), (5, "?!")]
    texts = ["a blue, blue moon", "昨日吾輩は猫である名前はまだ無いと言った", "moon blue seventy", "zero one two three four", "one two four three"]
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), DOCS),
                              spark.createDataFrame(tests, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1.0, 2, 2), (1, 2, 1.0, 2, 14), (3, 4, 1.0, 1, 4)}


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.co_x@d.ee a@@b.c 1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112",
             "+1 (255) 555-8013 +49..12345 678 90- ++1", None, "", "﷐ é a@b.cc", "x" * 9000 + "@a.b " + "1-" * 9000]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).select(
        "doc_id", span_list(F.col("base")).alias("base"), masked(F.col("text"), F.col("spans")).alias("masked"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[0]["base"] == "email:0:6,email:6:13,ip:21:28,ip:29:36"
    assert rows[1]["base"] == "card:0:19"
    assert rows[2]["masked"] == "<phone> <phone>- ++1" and rows[3]["masked"] is None and rows[5]["base"] == "email:4:10"


def test_identifiers_are_learned_from_their_context(spark):
    rows = [(i, f"please call +4930{i:07d}1 now") for i in range(40)] + [(99, "please call 0301-998877 or see 0301-998878")]
    found = find_personal_data(spark.createDataFrame(rows, DOCS)).where("doc_id = 99")
    assert found.select(span_list(F.col("spans"))).first()[0] == "phone:12:23"


def test_secrets_and_other_values_of_their_names_are_found(spark):
    # Made-up access tokens.
    rows = [(i, f'the token = "{i:08x}9b8c45435718dcc700c184a7e303cdc6" of') for i in range(40)]
    rows += [(97, "a token: Zq81-77x, and 'quoted words'"), (98, 'note: "plain quoted words in a row"'),
             (99, "key='AB12cd34EF56gh78IJ90' end")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_seeds", F.lit(1)).withColumn("kept", F.lit(2))
    found = {r["doc_id"]: r for r in find_personal_data(docs).withColumn("said", masked(F.col("text"), F.col("spans"))).collect()}
    assert found[7]["said"] == 'the token = "<secret>" of' and found[7]["base"] == [] and found[7]["kept"] == 2
    assert found[97]["said"] == "a token: <secret>, and 'quoted words'"
    assert found[98]["spans"] == [] and found[99]["said"] == "key='<secret>' end"


def test_learned_identifiers_are_masked_whole(spark):
    # Made-up numbers, none of which fits a fixed pattern.
    numbers = ["4111 1111 1111 1112", "(030) 123 4567", "(017) 555-7713", "DE89 3704 0044 0532 0130 01", "C01X00T47",
               "GB29 NWBK 6016 1331 9268 18", "1234-" * 20 + "5", "0301-998877"]
    rows = [(i, f"please call +4930{i:07d}1 now") for i in range(200)]
    rows += [(1000 + i, f"please call {number}, or write to 1.2.3.4") for i, number in enumerate(numbers)]
    rows += [(2000, "please call 0301-998877 1.2.3.4")]
    found = find_personal_data(spark.createDataFrame(rows, DOCS)).where("doc_id >= 1000")
    texts = {r[0]: r[1] for r in found.select("doc_id", masked(F.col("text"), F.col("spans"))).collect()}
    assert texts.pop(2000) == "please call <phone> <ip>"
    assert texts == {1000 + i: "please call <phone>, or write to <ip>" for i in range(len(numbers))}


def test_shards_fit_even_for_one_hot_key(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(1, "y" * 20)] * 400 + [(2, "z" * 5000), (None, None)]
    found = assign_shards(spark.createDataFrame(rows, DOCS), 1000, ["doc_id"], F.octet_length("text")).collect()
    sizes = {}
    for r in found:
        sizes.setdefault(r["shard"], []).append(r["n_bytes"])
    assert len(found) == len(rows) and all(sum(s) <= 1000 or len(s) == 1 for s in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_shards_are_written_whole(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(1, "y" * 20)] * 400 + [(None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("path", F.lit("p")).withColumn("_hash", F.lit(1))
    found = write_shards(docs, 1000, ["doc_id"], F.octet_length("text"))
    back = found.collect()
    assert sorted([(r["doc_id"], r["text"]) for r in back], key=repr) == sorted(rows, key=repr)
    assert {(r["path"], r["_hash"]) for r in back} == {("p", 1)}
    sizes = {}
    for r in back:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len(r["text"] or "")
    assert max(sizes.values()) <= 1000 and len(found.inputFiles()) == len(sizes)
    assert write_shards(docs.limit(0), 1000, ["doc_id"], F.octet_length("text")).count() == 0


def test_maximal_segments_equal_their_definition():
    def slow(scores, first=0):
        sums = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, _, a, b = max(sums, default=(0, 0, 0, 0))
        if total <= 0:
            return []
        return slow(scores[:a], first) + [(first + a, first + b - 1, total)] + slow(scores[b:], first + b)
    for seed in range(60):
        scores = np.random.default_rng(seed).normal(-0.2, 1, 25)
        found = maximal_segments(scores)
        assert [f[:2] for f in found] == [f[:2] for f in slow(scores.tolist())]


def test_toxicity_on_held_out_texts(spark):
    rude = ["blorg", "snarfy", "grumf"]  # made-up insults
    def text(i):
        return " ".join(words(i, 80) + ([f"{r}{i % 7}" for r in rude] if i % 4 == 0 else []) + words(-i, 60))
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(600, None), (601, "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    find = fit_toxicity(docs, labels).passages()
    rows = {r["doc_id"]: r["f"] for r in docs.select("doc_id", find("text").alias("f")).collect()}
    right = sum((rows[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 190 and rows[600]["score"] == rows[601]["score"] < 0.3
    assert any(p["first"] <= 81 <= p["last"] for p in rows[404]["passages"])
    assert fit_toxicity(docs, labels.limit(0)).probability(0, 10) < 0.3


def test_toxic_passages_late_in_a_clause_without_spaces_are_found(spark):
    rnd = random.Random(2)
    # Made-up clauses of random characters; the last two characters of the insult mark toxic texts.
    clause = lambda toxic: "".join(chr(0x4E00 + rnd.randrange(300)) for _ in range(30)) + ("\u9f98\u9f96" if toxic else "\u4e01\u4e03")
    docs = spark.createDataFrame([(i, clause(i % 4 == 0)) for i in range(500)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    find = fit_toxicity(docs, labels).passages()
    rows = {r["doc_id"]: r["score"] for r in docs.select("doc_id", find("text")["score"].alias("score")).collect()}
    assert sum((rows[i] >= 0.3) == (i % 4 == 0) for i in range(300, 500)) >= 190
