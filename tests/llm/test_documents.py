"""Jobs on documents, against plain versions of what they compute.  All texts are made up for the tests."""

import os
import re
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from shelfbook.llm.decontamination import find_leaks, without_leaks
from shelfbook.llm.near_duplicates import near_duplicates, without_near_duplicates
from shelfbook.llm.packing import deal, difference, pack_documents
from shelfbook.llm.secrets import find_secrets
from shelfbook.llm.token_files import describe_token_files, pack_bits, unpack_bits, write_token_files
from shelfbook.llm.token_ids import encoder, tokenizer_file
from shelfbook.llm.toxicity import score_toxicity

WORDS = np.array([a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "ai", "ou")])
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc int, size string"


def words(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


def table(spark, texts: dict):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, x, None, None, len(x or ""), 1, "s") for i, x in texts.items()], SCHEMA)


def shingles(text: str | None) -> set:
    found = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.fixture(scope="module")
def texts() -> dict:
    """Copies, near copies around the threshold, a shared passage, and odd texts."""
    made, shared = {0: None, 1: "", 2: " \n\t", 3: "one two", 4: "ONE  two", 5: "one two three"}, words(99, 60)
    for group in range(6):
        base = words(group, 120)
        for copy in range(12):
            changed = list(base)
            for at in np.random.default_rng(100 * group + copy).integers(0, 120, copy // 2):
                changed[at] = "zz" + changed[at]
            made[100 * group + copy + 10] = " ".join(changed)
    for i in range(20):
        made[1000 + i] = " ".join(words(2000 + i, 50) + shared)
    made[2000] = " ".join(words(7, 30_000))
    return made


def test_components_equal_those_of_all_pairs(spark, texts):
    sets, least = {i: shingles(x) for i, x in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in texts}
    assert len(set(least.values())) < len(texts) - 30


def test_one_of_each_group_stays(spark):
    docs = table(spark, {1: " ".join(words(1, 40)), 2: " ".join(words(1, 40)), 3: None, 4: None})
    kept = without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == docs.columns
    unnamed = table(spark, {None: " ".join(words(1, 40))})
    assert sorted(r.doc_id or 0 for r in without_near_duplicates(docs.union(unnamed)).collect()) == [0, 1, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_leaks_are_found_in_whole_texts(spark):
    items = [" ".join(words(50 + i, 25)).capitalize() + "?\n" + " ".join(words(80 + i, 3)) for i in range(30)]
    bench = spark.createDataFrame([*enumerate(items), (30, None), (31, "")], "item_id long, text string")
    docs = table(spark, {1: " ".join(words(1, 9000)) + " " + items[3].upper() + " " + " ".join(words(2, 50)), 2: items[29],
                         3: " ".join(words(3, 500)), 4: None, 5: items[4].split("?")[0][:60]})
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()) == [(1, 3), (2, 29)]
    assert sorted(r.doc_id for r in without_leaks(docs, bench).collect()) == [3, 4, 5]
    assert find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_alone_give_the_ids_of_the_whole_text(name):
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "　", " ", "é", "É.", "ß", "÷", "́", "Σ", "'s", "'", "12", "<|endoftext|>", "😀", ".", "!!"]
    drawn = np.random.default_rng(3)
    odd = ["".join(drawn.choice(parts, drawn.integers(0, 12))) for _ in range(3000)]
    whole = Tokenizer.from_file(tokenizer_file(name))
    found = list(encoder(tokenizer_file(name)).encode(pa.array([*odd, None])))
    assert [x.tolist() for x in found] == [x.ids for x in whole.encode_batch([*odd, ""], add_special_tokens=False)]


def test_bits_are_packed_and_unpacked():
    for bits in range(1, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 77).astype(np.uint32)
        packed = pack_bits(ids, bits)
        assert len(packed) == -(-77 * bits // 8)
        assert (unpack_bits(packed, bits, 0, 77) == ids).all() and (unpack_bits(packed, bits, 13, 50) == ids[13:50]).all()


def test_token_files_hold_every_id_in_order(spark, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_files(table(spark, texts), str(tmp_path / "ids"), path)
    start, wanted = 0, {}
    for i in sorted(texts):
        ids = np.append(next(encoder(path).encode(pa.array([texts[i]], pa.string()))), np.uint32(0)).astype("<u4")
        wanted[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = describe_token_files(spark, str(tmp_path / "ids")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == wanted


def test_packed_pieces_give_back_every_document(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack_documents(table(spark, texts).repartition(3), path, capacity=512).toPandas()
    for i, pieces in rows.sort_values("start").groupby("doc_id"):
        assert np.concatenate(pieces["ids"].tolist()).tolist() == [
            *next(encoder(path).encode(pa.array([texts[i]], pa.string()))).tolist(), 2]
    assert set(rows["doc_id"]) == set(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all() and pieces["length"].sum() <= 512


def test_sequences_are_nearly_equal():
    sizes = np.minimum(np.random.default_rng(1).exponential(700, 1500) + 1, 4095).astype(int).tolist()
    found = deal(sizes)
    assert sorted(i for part in found for i in part) == list(range(1500))
    sums = [sum(sizes[i] for i in part) for part in found]
    assert max(sums) <= 4096 and sum(sums) > 0.99 * 4096 * len(sums)
    assert deal([]) == [] and sorted(deal([4096, 4096, 1])) == [[0], [1], [2]]


def test_merging_partitions_takes_no_step_per_sequence():
    sizes = np.random.default_rng(2).integers(1, 4096, 500).tolist()

    def steps(ways: int) -> int:
        def count(frame, event, arg):
            nonlocal taken
            frame.f_trace_opcodes = True
            taken += event == "opcode"
            return count

        taken, before = 0, sys.gettrace()
        sys.settrace(count)
        try:
            difference(sizes, ways)
        finally:
            sys.settrace(before)
        return taken

    assert steps(250) < 1.5 * steps(25)


def test_secrets_are_told_from_checksums(spark):
    token = "7f3a91c04be2d85566f0a1b2c3d4e5f60718293a"  # made up for the test
    docs = table(spark, {1: f'the token = "{token}" and', 2: f"fixed in commit {token} by", 3: None, 4: "",
                         5: "mail to 1234567812345678 now", 6: f"{'word ' * 3000}with password={token[:18]} in"})
    found = [(r.doc_id, r.word, r.secret) for r in find_secrets(docs).collect()]
    assert sorted(found) == [(1, 3, token), (6, 3001, token[:18])]


def test_every_secret_of_a_word_is_found(spark):
    one, two = "7f3a91c04be2d85566f0a1b2c3d4e5f60718293a", "c04be2d85566f0a1b2c3d4e5f607182937f3a91a"  # made up for the test
    docs = table(spark, {1: f"export aws_secret_access_key={one} in", 2: f"GITHUB_ACCESS_TOKEN={two}",
                         3: f'{{"commit":"{two}","access_token":"{one}","password":"{two}"}}'})
    found = [(r.doc_id, r.word, r.secret) for r in find_secrets(docs).collect()]
    assert sorted(found) == [(1, 1, one), (2, 0, two), (3, 0, one), (3, 0, two)]


def test_one_harsh_word_does_not_condemn_a_long_text(spark):
    made = {i: " ".join(words(i, 80) + ["clown"] * (i % 9 == 0)) for i in range(300)}
    labels = spark.createDataFrame([(i, int(i % 4 == 1 and i % 9 > 0)) for i in made], "doc_id long, toxic int")
    long = {1000 + i: " ".join([*words(i, 200), word, *words(i + 9, 200)])
            for i, word in enumerate(("trash", "loser", "retardant", "clown"))}
    docs = table(spark, made | long | {2000: "what a clown", 2001: "you worthless trash"})
    for known, clown in ((labels, 0), (labels.limit(0), 1)):
        found = {r.doc_id: r.predicted for r in score_toxicity(docs, known).where("doc_id >= 1000").collect()}
        assert found == dict.fromkeys(long, 0) | {2000: clown, 2001: 1}


def test_toxicity_on_held_out_documents(spark):
    made, toxic = {}, {}
    for i in range(600):
        text, toxic[i] = words(i, 80), int(i % 4 == 0)
        if toxic[i]:  # an insult that only the labels of this test tell of
            text[i % 80] = "quorv" + text[0]
            text[(i + 9) % 80] = "quorv" + text[1]
        made[i] = " ".join(text)
    made |= {1000: None, 1001: "", 1002: "You idiot"}
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table(spark, made), labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].predicted == toxic[i] for i in toxic if found[i].held_out)
    assert [found[i].predicted for i in (1000, 1001, 1002)] == [0, 0, 1]
    nothing = score_toxicity(table(spark, {1: "stupid idiot", 2: None}), labels.limit(0)).orderBy(F.col("doc_id")).collect()
    assert [r.predicted for r in nothing] == [1, 0]


def test_long_words_made_to_look_alike_are_told_apart(spark):
    # Made up for the test: a Thue-Morse word and its mirror have equal sums in any odd base.
    swapped, word = str.maketrans("ab", "ba"), "a"
    while len(word) < 4096:
        word += word.translate(swapped)
    pair = pa.array([word, word.translate(swapped)])
    one, two = encoder(tokenizer_file("word_bpe_49k.json")).encode(pair)
    assert one.tolist() != two.tolist()
    found = near_duplicates(table(spark, dict(enumerate(pair.to_pylist()))))
    assert found.select("component_id").distinct().count() == 2


def test_encoding_a_large_batch_takes_little_memory():
    texts = pa.array([" ".join(words(i, 200_000)) for i in range(8)])
    tokenizer = encoder(tokenizer_file("word_bpe_49k.json"))
    tracemalloc.start()
    try:
        assert sum(1 for _ in tokenizer.encode(texts)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 80 << 20
