"""Operators on documents, each held against a plain version of what it promises, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")

from tidemark.llm import (
    byte_bpe, near_duplicates, packing, quality_rules, repeated_passages, token_files, unigram_counts, word_ids)

SCHEMA = "doc_id long, text string, kept string, start string, n_words string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


def test_ordinary_texts_of_other_scripts_are_kept(spark):
    plain = {
        "ru": "Вчера мы долго гуляли по старому городу и смотрели на реку. Потом пошёл дождь, и все вернулись домой. "
              "Вечером соседи пришли пить чай и рассказали много весёлых историй о своей деревне.",
        "el": "Χθες περπατήσαμε πολλή ώρα στην παλιά πόλη και κοιτάζαμε το ποτάμι. Μετά άρχισε να βρέχει και όλοι γύρισαν "
              "στο σπίτι. Το βράδυ ήρθαν οι γείτονες για τσάι και είπαν πολλές ιστορίες.",
        "ar": "أمس مشينا طويلا في المدينة القديمة ونظرنا إلى النهر ثم نزل المطر وعاد الجميع إلى البيت وفي المساء جاء "
              "الجيران لشرب الشاي وحكوا لنا قصصا كثيرة عن قريتهم البعيدة الجميلة",
        "pl": "Wczoraj długo chodziliśmy po starym mieście i patrzyliśmy na rzekę. Potem zaczął padać deszcz, więc wszyscy "
              "wrócili do domu. Wieczorem przyszli sąsiedzi i opowiadali wesołe historie o swojej wsi.",
        "none": "xqzt brrk plomf " * 3 + " ".join(f"w{chr(97 + i)}rgl" for i in range(20))}
    docs = spark.createDataFrame(list(plain.items()), "doc_id string, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {
        "ru": True, "el": True, "ar": True, "pl": True, "none": False}


def test_unigram_counts_of_whole_texts_equal_a_plain_search(spark, texts, docs, nothing):
    scores = {bytes([b]): -9.0 for b in range(256)} | {w.encode(): -3.0 - len(w) / 7 for w in (
        " a", " b", "ab", " ab", "de", "ccc", "word", " word", "é", " Éa", "aa", "bd")}

    def best(piece):
        ways = [(0.0, 0)]
        for end in range(1, len(piece) + 1):
            ways.append(max((ways[i][0] + scores[piece[i:end]], ways[i][1] - 1)
                            for i in range(max(0, end - 6), end) if piece[i:end] in scores))
        return -ways[-1][1]

    expected = {i: sum(best(p.encode()) for p in byte_bpe.PRE_TOKEN.findall(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in unigram_counts.count_tokens(docs, scores).collect()} == expected
    assert unigram_counts.count_tokens(nothing, scores).isEmpty()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a shared passage, odd white space, empty, null and a long one."""
    rng = random.Random(7)
    base = [words(rng, 120) for _ in range(6)]
    near = base[0].split(" ")
    near[50] = "changed"
    rows = [*base, base[0], base[1].upper() + "\t", " ".join(near), "", None, "  \n ", "one two", "One  TWO",
            words(rng, 40) + "\n" + base[2][:300] + "\n" + words(rng, 40), "word " * 300, "a\u3000b  c\x85 d<|endoftext|>e",
            base[3] + " " + base[3], "Éa " * 4000, "x"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, "k", "s", "w") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_are_the_components_of_exact_overlaps(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and not ids & {6, 8} and {9, 10, 11} <= ids


def test_groups_linked_only_between_blocks_and_buckets_join(spark, monkeypatch):
    # A chain in which each text shares most words with the next, and little with those further on.
    rng = random.Random(3)
    stream = words(rng, 400).split(" ")
    rows = [(i, " ".join(stream[12 * i:12 * i + 200])) for i in range(15)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}


def test_repeated_bytes_go_where_they_start_earlier(docs, texts, nothing):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)),
                       bytes(b for b, g in zip(data, gone) if not g))
    rows = repeated_passages.remove_repeated(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_texts_without_doc_id_lose_only_their_own_passages(spark):
    rng = random.Random(3)
    # Made-up texts that share a passage at different places; the characters around it differ.
    shared = "".join(rng.choices("abcdefgh", k=150))
    parts = [(f"{i} {words(rng, rng.randint(1, 20))}", f"{words(rng, rng.randint(1, 20))} {i}") for i in range(800)]
    texts = [f"{a}{chr(0x4e00 + i)}{shared}{chr(0x4e00 + i)}{b}" for i, (a, b) in enumerate(parts)]
    rows = repeated_passages.drop_repeated(spark.createDataFrame(
        [(None, i, t) for i, t in enumerate(texts)], "doc_id long, i int, text string")).collect()
    assert len(rows) == len(texts) and sum(shared in r.text for r in rows) == 1
    assert all(r.text.startswith(parts[r.i][0]) and r.text.endswith(parts[r.i][1]) for r in rows)
    assert all(len(r.text) <= sum(map(len, parts[r.i])) + 2 for r in rows if shared not in r.text)


def test_rows_that_are_there_twice_keep_their_text(spark):
    rng = random.Random(6)
    first, second = words(rng, 100), words(rng, 100)
    # Made-up rows; the last text repeats a passage of the first within a longer run of its own.
    passage = first[50:250]
    rows = [(1, first), (None, second), (2, f"x{passage}y")] * 2
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0)] + [(2, len(passage.encode()))] * 2


def test_documents_lose_passages_and_keep_columns(docs, texts):
    rest = repeated_passages.drop_repeated(docs)
    assert rest.columns == docs.columns
    left = {r.doc_id: r.text for r in rest.collect()}
    assert 6 not in left and left[1] == texts[1] and left[10] is None and texts[2][20:200] not in left[14]


def test_quality_counts_equal_a_plain_count(docs, texts, nothing):
    def count(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered))

    rows = quality_rules.judge(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: count(t) for i, t in texts.items()}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(nothing).count() == 0


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(docs, texts, nothing):
    path = word_ids.tokenizer_path(byte_bpe.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path, lexicon_words=50), path).collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {
        i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts.items()}
    assert byte_bpe.encode_documents(nothing, path).count() == 0


def test_long_words_merge_as_the_library_merges_them():
    path = word_ids.tokenizer_path(byte_bpe.TOKENIZER_FILE)
    rng = random.Random(5)
    bpe, library = byte_bpe.ByteBpe(open(path).read()), tokenizers.Tokenizer.from_file(path)
    for n in (3, 60, 101, 5000):
        word = "".join(rng.choices("thenaio", k=n))
        assert bpe.merge(word.encode()) == library.encode(word).ids


def test_unigram_counts_equal_the_best_cut_of_each_word():
    rng = random.Random(1)
    scores = {bytes([b]): -9.0 for b in b" abc"} | {
        "".join(rng.choices(" abc", k=rng.randint(2, 4))).encode(): -rng.uniform(3, 12) for _ in range(40)}

    def best(word):
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways.append(max((ways[s][0] + scores[word[s:end]], ways[s][1] - 1) for s in range(end)
                            if word[s:end] in scores))
        return -ways[-1][1]

    many = {"".join(rng.choices("abc", k=rng.randint(1, 12))).encode() for _ in range(300)}
    assert unigram_counts.UnigramCounter(scores).count_words(many) == {w: best(w) for w in many}


def test_token_files_give_back_what_the_library_encodes(spark, docs, texts, scratch):
    path = word_ids.tokenizer_path(token_files.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    stored = token_files.read_token_files(spark, f"{scratch}/tokens")
    rows = {r.doc_id: r for r in token_files.with_starts(stored).collect()}
    at = 0
    for i, t in sorted(texts.items()):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (rows[i].ids, rows[i].start, rows[i].n_tokens) == (ids, at, len(ids))
        at += len(ids)


def test_every_letter_before_a_comma_is_encoded_as_in_the_whole_text():
    path = word_ids.tokenizer_path(token_files.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    # Made-up words: each letter that normalising changes, alone and with a mark behind it.
    changed = [c for c in map(chr, range(0x30000)) if c.isalpha() and unicodedata.normalize("NFC", c) != c]
    assert "\u095c" in changed and "\ufb2a" in changed
    words_ = [f"{c}{end}" for c in changed for end in ("", ",", ".")] + ["\u092c\u095c,", "abc,"]
    encoded = word_ids.WordEncoder(open(path, encoding="utf-8").read()).encode(words_)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [
        library.encode(w, add_special_tokens=False).ids for w in words_]


def test_words_before_marks_are_encoded_together_and_as_in_the_whole_text(monkeypatch):
    path = word_ids.tokenizer_path(token_files.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    # Made-up words with rows of marks behind them; special tokens, apostrophes and a letter with a sign are there too.
    marked = [w + m for w in words(random.Random(5), 300).split() for m in ("$$$", ".***", "!!", ",")]
    odd = ["ab<|endoftext|>", "<|endoftext|>", "it's", "it''", "ab'.", "'s,", "***", "a\u0338=", "=\u0338", "ΑΣ.", "İx!!", "x" * 70 + "..",
           "\u1c89b,", "\ua7cb!!", "a1.", "été...", "e\u0301te\u0301..."]
    encoder, alone = word_ids.WordEncoder(open(path, encoding="utf-8").read()), []
    encode_one = encoder._encode_one
    monkeypatch.setattr(encoder, "_encode_one", lambda word: alone.append(word) or encode_one(word))
    encoded = encoder.encode(marked)
    assert set(alone) <= {"$$$", ".***", "!!", ","}
    encoded += encoder.encode(odd) + encoder.encode(odd)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [
        library.encode(w, add_special_tokens=False).ids for w in marked + odd + odd]


def test_checksums_of_token_files_read_the_ids_once(spark, docs, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    plan = token_files.token_file_digests(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_packing_places_every_token_once(docs, texts, nothing):
    path = word_ids.tokenizer_path(packing.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, size=64).collect()
    for i, t in texts.items():
        ids, at = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_patterns_hold_each_length_as_often_as_asked():
    rng = random.Random(4)
    wanted = Counter(rng.choices(range(1, 101), k=5000))
    patterns = packing.pack_lengths(wanted, 100)
    assert sum((Counter({n: c * count for n, c in Counter(lengths).items()}) for count, lengths in patterns),
               Counter()) == wanted
    assert all(sum(lengths) <= 100 for _, lengths in patterns)
    assert sum(n * c for n, c in wanted.items()) / 100 / sum(c for c, _ in patterns) > 0.97


def test_digests_of_null_text_are_those_of_nothing(spark, scratch):
    spark.createDataFrame([(1, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    row = byte_bpe.round_trip_digests(spark, scratch).first()
    assert (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
