"""Corpus operators against brute-force versions and library round trips on small odd tables.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from hackney.llm import (hash_forest, id_store, language, line_dedup, near_dedup, ngram_lm, packing,
                         pieces, quality_rules, repeats, shards, tokens)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    base, shared = prose(120), prose(14)
    near = base.split(" ")
    near[60] = "changed"
    return [None, "", " ", "\n", "one", "one two three", base, base, base.upper(), " ".join(near),
            prose(90) + "\n" + shared + "\n" + prose(40), shared + " tail\n" + prose(60),
            "the the " * 400, prose(20_000), "日本語 テスト 😀", "a  b <|endoftext|> \x85 c ▁x",
            *[prose(rng.randint(1, 90)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(make_texts())]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    return table.repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(make_texts()))


def test_quality_counts_match_a_plain_count(docs, texts):
    found = docs.select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s"))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1
                   for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.s.n_words, row.s.word_chars, row.s.n_dup_lines, row.s.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 2))
    y = (x[:, 0] + 0.2 * rng.standard_normal(3000) < 0.5).astype(float)
    model = quality_rules.fit_trees(x[:2000], y[:2000], [-1, 0])
    assert ((model.probability(x[2000:]) > 0.5) == (y[2000:] > 0.5)).mean() > 0.8
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(model.probability(grid)) <= 1e-12).all()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5
                   else {tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if _ > 3:
            break
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()}
    assert near_dedup.keep_one_per_group(docs).columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a, "x"), (1, a, "x"), (None, a, "y"), (2, a.upper(), "z"), (3, b, "x"), (3, c, "x"),
            (None, c + " more", "x"), (4, "", "x"), (5, None, "x"), (6, "", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, `a.b` string")
    found = near_dedup.keep_one_per_group(table)
    assert found.columns == table.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, a, "x"), (3, b, "x"), (3, c, "x"), (4, "", "x"), (5, None, "x"), (6, "", "x")]))


def check_repeats(table, texts):
    first = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i, text in data.items():
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    rows = repeats.remove_repeats(table).select("doc.doc_id", "*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = data[row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < row.doc_id:
                gone[p:p + 50] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            len(text), gone.sum(), (gone[:-1] & ~gone[1:]).sum())


def test_repeated_strings_match_a_plain_search(docs, texts):
    check_repeats(docs, texts)


def test_repeated_strings_where_little_or_nothing_repeats(spark):
    rng = random.Random(9)
    a, b, shared = ("".join(rng.choices("abcdefgh ", k=n)) for n in (3000, 2000, 95))
    for texts in (["short", "short", "", None], [a, b], [a + shared, shared + b, "x"]):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        check_repeats(table.repartition(2), dict(enumerate(texts)))


def test_edit_distance():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(10))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert line_dedup.edit_distance(a, b) == row[-1]


def test_repeated_lines_keep_their_first_occurrence(spark):
    line = "This line has SEVEN words, number 12 too"
    other = "quite another line with nothing in common here"
    rows = [(2, f"{line}!\n{other}", "a"), (1, f"short one\n{line}", "b"), (3, None, "c"),
            (4, "short one\n" + line.lower().replace("12", "57"), "d"), (5, "", "e")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, line string")
    found = {r.doc_id: (r.text, r.line) for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: (f"short one\n{line}", "b"), 2: (other, "a"), 3: (None, "c"),
                     4: ("", "d"), 5: ("", "e")}


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    long = "これは空白のない長い行でありほかの行とほとんど同じです"
    rows = [(1, f"Contents\n---\n{long}\nred apple"), (2, f"contents:\n---\n{long[:9]}に{long[10:]}\nno"),
            (3, "red apples\nblue apple\nyes")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: rows[0][1], 2: "---\nno", 3: "blue apple\nyes"}


def test_lines_with_exactly_one_edit_in_five_characters_are_linked(spark):
    rows = [(1, "abcdefghij\nklmnopqr"), (2, "abcdefghxy\nklmnopqrst"), (3, "abcdefwvuj")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: rows[0][1], 2: "", 3: "abcdefwvuj"}


def test_rows_of_different_figures_stay(spark):
    rows = [(1, "12 345 67 890\n5"), (2, "98 761 23 454\n6"), (3, "12, 345, 67, 890")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: ""}


def test_lines_with_a_changed_word_are_found(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 9)))
                  for _ in range(2000)]
    rows = []
    for i in range(200):
        words = rng.choices(vocabulary, k=rng.choice([8, 10, 12, 20, 50, 200]))
        changed = list(words)
        changed[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows += [(i, " ".join(words)), (1000 + i, " ".join(changed))]
    texts = dict(rows)
    similar = {i for i in range(200) if 5 * line_dedup.edit_distance(texts[i], texts[1000 + i])
               <= max(len(texts[i]), len(texts[1000 + i]))}
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    gone = {r.doc_id - 1000 for r in line_dedup.remove_repeated_lines(table).collect()
            if r.lines_removed}
    assert len(similar) > 150 and gone <= similar and len(gone) >= 0.97 * len(similar)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_unlike_lines_with_much_in_common_are_not_paired_in_tables(spark, monkeypatch):
    """Made-up lines that share two thirds of their text: few are alike, but most meet in blocks."""
    rng = random.Random(12)

    def made_up(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n))

    shared = made_up(13)
    lines = [f"{shared} {made_up(7)}" for _ in range(300)]
    # These two are like line 7 and no other.
    lines += [lines[7][:-12] + made_up(2), lines[7][20:]]
    sizes = []

    def counted(df, purpose, *more):
        saved = save(df, purpose, *more)
        sizes.append(saved.count())
        return saved

    save = line_dedup.save
    monkeypatch.setattr(line_dedup, "save", counted)
    monkeypatch.setattr(line_dedup, "TILE", 100, raising=False)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    gone = line_dedup.remove_repeated_lines(docs).where("lines_removed > 0").collect()
    assert sorted(r.doc_id for r in gone) == [300, 301]
    assert max(sizes) <= 24 * len(lines)


def test_only_lines_that_may_be_alike_are_exchanged(spark):
    """Made-up lines: two are alike, and only these two have their keys and texts compared."""
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) for _ in range(200)]
    lines.append("x" + lines[3][1:])
    docs = spark.createDataFrame(list(enumerate(lines)), "row bigint, text string")
    met = line_dedup._blocks_met(docs, len(lines))
    keys = met.select("key").distinct()
    assert keys.count() == 2 and met.where("first > key").count() == 0
    texts = {r.text for r in line_dedup._texts(keys, docs).join(keys, "key").collect()}
    assert texts == {" ".join(lines[i].split()) for i in (3, 200)}


def test_tokens_that_may_stand_together_are_those_that_merging_leaves_apart():
    codec = pieces.codec(tokenizer("piece_bpe_32k.model"))
    rng = random.Random(6)
    # Short tokens often merge, equal ones test the order of merges.
    known = [i for text, i in codec.id_of.items() if text in codec.tokens and len(text) < 5]
    pairs = [(rng.choice(known), rng.choice(known)) for _ in range(2000)] + [(i, i) for i in known[:2000]]
    for a, b in pairs:
        texts = [codec.text[a], codec.text[b]]
        assert codec.may_follow(a, b) == (codec.merge("".join(texts)) == texts), texts


def test_new_words_cost_only_what_follows_their_longest_known_prefix(monkeypatch):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    codec, library = pieces.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    looked_up = []
    last_token = codec.last_token
    monkeypatch.setattr(codec, "last_token", lambda part, end, before: looked_up.append(part[:end])
                        or last_token(part, end, before))
    codec.encode_texts(pa.array(["remaining"]))
    looked_up.clear()
    codec.encode_texts(pa.array(["remainders!", "remain"]))
    assert looked_up[0] == " remaind" and looked_up[-1] == "!" and len(looked_up) == 5

    rng = random.Random(8)
    texts = ["a" * 500, "=" * 300 + "-", " " * 90, *(
        "".join(rng.choices("aeinorst " * 9 + "\n.,\u00e9\u0416\u4e00\U0001f600", k=200)) for _ in range(100))]
    for most in (pieces.KNOWN_PREFIXES, 0):
        monkeypatch.setattr(pieces, "KNOWN_PREFIXES", most)
        codec.known.clear()
        found = [ids.tolist() for ids in codec.encode_texts(pa.array(texts))]
        assert found == library.encode(texts, add_eos=True)
        assert codec.decode(pa.array(found)) == [library.decode(ids) for ids in found]


def test_latin_texts_are_encoded_without_a_memory_of_words():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    encoder, library = tokens.FileEncoder(path), Tokenizer.from_file(path)
    rng = random.Random(3)
    signs = "".join(map(chr, [9, 10, 13, *range(32, 127), *range(0xA0, 0x300)]))
    texts = ["", " ", "It's DON'T 'S 12 345</w> </w>", signs, "\u0130\xdf\u01c5", *(
        "".join(rng.choices(signs[:200] + "aeinorst ' " * 20, k=200)) for _ in range(300))]
    found = encoder.encode(texts)
    assert not encoder.known
    # Texts with other characters still go through the library.
    texts += ["\u039f\u03a3 a", "e\u0301 a", "a\0b", "\u4e00\u4e8c"]
    found += encoder.encode(texts[-4:])
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_and_store_hold_the_tokenizers_ids(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    def expected(name, end):
        known = Tokenizer.from_file(tokenizer(name))
        return {i: np.array(known.encode(t or "", add_special_tokens=False).ids + [end], "<u4")
                for i, t in texts.items()}

    ids = expected("byte_bpe_50k.json", packing.END_ID)
    pieces_, sequences = {}, {}
    for r in packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect():
        pieces_.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: b"".join(x for _, x in sorted(p)) for i, p in pieces_.items()} == {
        i: x.tobytes() for i, x in ids.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS

    ids = expected("word_bpe_49k.json", id_store.END_ID)
    folder = f"{scratch}/store"
    id_store.write_store(docs, folder, tokenizer("word_bpe_49k.json"))
    start = 0
    for r in id_store.read_store(spark, folder).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids[r.doc_id]),
                                                       ids[r.doc_id].tobytes())
        start += r.n_tokens
    assert bytes(id_store.read_document(spark, folder, 9).first().ids) == ids[9].tobytes()


def test_pieces_equal_the_librarys(docs, texts):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = docs.select("doc_id", pieces.encode_pieces(F.col("text"), path).alias("ids"))
    for r in ids.select("*", pieces.decode_pieces(F.col("ids"), path).alias("text")).collect():
        known = model.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.text) == (known, model.decode(known))


def test_language_model_base_score_and_gain(docs, texts):
    training = F.col("doc_id") % 3 != 0
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t in texts.items()}
    count = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(count.values())
    for r in ngram_lm.score_texts(docs, training).collect():
        words = tokens[r.doc_id]
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and -1e9 < r.score < 0


def test_counts_of_any_size_reach_the_shards_that_ask():
    parts, most = 3, 1 << 40
    keys = np.arange(1, 8, dtype=np.uint64) << np.uint64(33)
    counts = np.array([1, 300, 70_000, most, 0, 5, 6])
    deal = shards.Deal(keys, parts)
    asked = pa.Table.from_batches(deal.ask(4, counts=counts))
    assert b"".join(asked["keys"].to_pylist()) == keys[deal.order].tobytes()
    answers = asked.select(["part"]).append_column("answer", pa.array(
        [shards.packed(counts[deal.order[deal.begin[p]:deal.begin[p + 1]]] * 2)
         for p in asked["part"].to_pylist()], pa.binary()))
    assert deal.read(answers, np.float64).tolist() == (counts * 2).tolist()


def test_language_model_score_by_hand(spark):
    rows = [(1, "a b a b c"), (2, "b a"), (3, "a b d"), (4, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in ngram_lm.score_texts(table, F.col("doc_id") < 3).collect()}
    sequences = {i: [*(text or "").split(), "end"] for i, text in rows}
    learned = [sequences[1], sequences[2]]
    word = Counter(w for s in learned for w in s)
    pair = Counter(p for s in learned for p in zip(["start", *s], s))
    word["start"], tokens, uniform = 2, sum(word.values()), 1 / (len(word) + 1)

    def parts(before, this, own):
        seen = max(word[before] - own, 0)
        return (int(np.ceil(np.log2(seen + 1))), max(pair[before, this] - own, 0) / max(seen, 1),
                max(word[this] - own, 0) / (tokens - own))

    held = Counter(parts(*p, 1) for s in learned for p in zip(["start", *s], s))
    steps = pd.DataFrame([(b, *ngram_lm._step(np.array([x, y])), n) for (b, x, y), n in held.items()],
                         columns=["bucket", "pair", "word", "n"])
    weights = ngram_lm.fit_weights(steps, uniform)
    for i, sequence in sequences.items():
        mixed = [weights[b] @ [x, y, uniform]
                 for b, x, y in (parts(*p, 0) for p in zip(["start", *sequence], sequence))]
        assert found[i] == pytest.approx(np.log10(mixed).sum())


def test_language_by_family(spark):
    rng = random.Random(5)
    words = {"en": "the and with this that house", "de": "der und mit dieses haus nicht",
             "fr": "le et avec cette maison pas", "es": "el y con esta casa que"}
    rows = [(i, " ".join(rng.choices(words[name].split(), k=30)), name)
            for i, name in enumerate(sorted(words) * 40)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !?", None)],
                                  "doc_id bigint, text string, lang string")
    model = language.fit_languages(table.where("doc_id % 4 != 2 or doc_id % 8 = 2"))
    found = table.select("lang", "text", language.identify_language(F.col("text"), model)
                         .alias("p")).collect()
    assert all(r.p.lang == ("und" if r.text in (None, "12 !?") else r.lang) for r in found)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((600, 16))
    x[5] = x[50]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = hash_forest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), candidates=600)
    near = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for r in found.collect():
        score = near @ near[r.query_id]
        score[r.query_id] = -2
        hits += r.vec_id in np.argsort(-score, kind="stable")[:5]
        assert r.score == pytest.approx(score[r.vec_id])
    assert hits >= 0.9 * 12 * 5


def test_neighbours_are_found_in_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(hash_forest, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hash_forest, "QUERIES_AT_ONCE", 10)
    x = np.random.default_rng(7).standard_normal((900, 16))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)],
                                  "vec_id bigint, embedding array<double>")
    # Small tables would otherwise end up in one task, where all blocks meet.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = hash_forest.nearest_neighbours(table, table.where("vec_id % 30 = 0")).collect()
    finally:
        spark.conf.unset(merging)
    near = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for r in found:
        score = near @ near[r.query_id]
        score[r.query_id] = -2
        hits += r.vec_id in np.argsort(-score)[:5]
    assert len(found) == 30 * 5 and hits >= 0.95 * 30 * 5


@pytest.mark.parametrize("width, noise", [(2048, 1.0), (64, 1.0), (64, 0.1)])
def test_forest_finds_neighbours_however_vectors_are_spread(width, noise):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((5, width))[rng.integers(0, 5, 6500)] * (noise < 1)
    x = x + noise * rng.standard_normal(x.shape)
    ids, near = np.arange(len(x)), x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, (found, _) in enumerate(hash_forest.search_block(ids, x, ids[:60], x[:60], 5)):
        score = near @ near[q]
        score[q] = -2
        hits += len(set(found) & set(np.argsort(-score)[:5]))
    assert hits >= 0.95 * 60 * 5


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_dedup.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert ngram_lm.score_texts(none, F.lit(True)).count() == 0


def test_ranked_ids_match_the_tokenizer_file():
    encoder = tokens.file_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder.ranked is not None
    texts = ["".join(f"a{chr(c)}1 {chr(c)}{chr(c)} b{chr(c)}? " for c in range(at, at + 64))
             for at in range(1, 0x3400, 64)]
    texts += [t or "" for t in make_texts()] + [" " * 1_000_000, "a" * 100_000, "\n \n  x\t\t y"]
    found = encoder.encode(texts)
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert found == [np.array(one.ids, "<u4").tobytes() for one in plain]
