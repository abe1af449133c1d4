"""Corpus operators against brute force on small made-up rows with nulls, repeats and clashing names."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from voltaic.llm import jaccard, mixing, packing, pii, quality_model, quality_rules, repeated_lines, sharding, token_files, tokens, topk

PROSE = "the cat and the dog of the house went to see a bird that was in the garden with some other birds"
# Made-up texts and personal data.
TEXTS = [
    None, "", " \n\t", "one", PROSE, PROSE, PROSE.upper(), PROSE + " today", "x y " * 300,
    "mail a.b@c.org or +1 (244) 555-4688\n" + PROSE, "from 10.0.0.256 and 10.0.0.25 card 4111 1111 1111 1111", "É é ñ " + PROSE,
    "\n".join([PROSE, "short", PROSE, "short"]), "word " * 9000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "kept") for i, t in enumerate(TEXTS)]
    rows += [(4, PROSE, "en", "s1", len(PROSE), "kept"), (None, PROSE, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.default_tokenizer("word_bpe_49k.json")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs):
    for row in quality_rules.judge(docs).collect():
        w = words(row.text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        twice = {g for g, n in Counter(windows).items() if n > 1}
        covered = {j for i, g in enumerate(windows) if g in twice for j in range(i, i + 3)}
        lines = [x for x in (row.text or "").split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))


def test_length_alone_fails_no_long_text(spark):
    measures = dict(n_words=3_000_000, word_chars=15_000_000, n_symbols=0, n_stop_words=40, n_lines=9, n_dup_lines=0, n_repeat_words=0, n_ellipsis_lines=0, n_bullet_lines=0)
    assert spark.createDataFrame([measures]).select(quality_rules.failed_rules().alias("failed")).first().failed == []


def test_shards_are_even_and_gapless(spark):
    rows = [(i % 50 if i % 3 else 7, 16 + i % 11, "x") for i in range(3000)] + [(None, 16, None)] * 40
    found = sharding.shard(spark.createDataFrame(rows, "k long, bytes long, shard string"), 7, "k", "bytes").toPandas()
    sizes = found.groupby("shard").bytes.sum()
    assert len(found) == len(rows) and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * found.bytes.max()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert sharding.shard(spark.createDataFrame([], "k long, bytes long"), 7, "k", "bytes").count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", 1 + i % 9) for i in range(4000)] + [(5, "tiny", 3)] * 5 + [(None, "tiny", 0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), mixing.cycling_weight()).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 and ((by.taken - by.target).abs() <= 10).all()
    assert by.loc["tiny"].target == 3 * 15  # its share is above three rounds


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mixed_documents(docs, mixing.cycling_weight())
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} <= {"kept", None}
    assert mixing.mixed_documents(docs.limit(0), mixing.cycling_weight()).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 41 == 0 and i else [float(x) for x in rng.normal(size=8)]) for i in range(700)]
    rows += [(20, [0.5] * 8), (None, [1.0] * 8), (901, [float("nan")] * 8), *[(i, [1.0] * 8) for i in range(1000, 1060)]]
    found = topk.top_k(topk.index_blocks(spark.createDataFrame(rows, "v long, e array<double>"), "v", "e", 64.0), every=20, k=5).collect()
    whole = [(i, np.floor(64 * np.array(e)).astype(int)) for i, e in rows if i is not None and e and not np.isnan(e).any()]
    expected = []
    for at, (q, vector) in enumerate(whole):
        if q % 20 == 0:
            best = sorted((-int(vector @ v), i) for k, (i, v) in enumerate(whole) if k != at)[:5]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_k_keeps_large_components_whole(spark):
    def scores(*vectors):
        rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "v long, e array<double>")
        return [(r.vec_id, r.score) for r in topk.top_k(topk.index_blocks(rows, "v", "e", 64.0), every=20, k=2).orderBy("rank").collect()]

    assert scores([1, 0], [300_000, 0], [400_000, 0]) == [(2, 64 * 64 * 400_000), (1, 64 * 64 * 300_000)]
    # The first row's product with itself is beyond a long, but is no score.
    assert scores([2**40, 1], [1, 0], [0, 1]) == [(1, 2**52), (2, 2**12)]
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        scores([2**40, 1], [2**40, 0])


def test_word_by_word_ids_equal_the_tokenizers(tokenizer):
    encoder = tokens.Encoder(tokenizer)
    odd = ["It's DON'T 're", "a_b--c!! <|endoftext|> éÉ", "\x1c  İſ ²½ 中文 😀", *[t or "" for t in TEXTS]]
    for text in odd:
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder._whole([text])[0]


def test_token_files_round_trip(spark, docs, tokenizer, scratch):
    token_files.write_token_files(docs, scratch, tokenizer, 2)
    rows = sorted(token_files.read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    encoder = tokens.Encoder(tokenizer)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    for row in rows:
        if row.doc_id is not None:
            ids = [*encoder._whole([TEXTS[row.doc_id] or ""])[0], 2]
            assert np.frombuffer(row.ids, "<u4").tolist() == ids


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, [2**32 - 1, 0] * 900, list(range(5000))])
def test_coded_ids_round_trip_and_damage_is_found(ids):
    data = token_files.compress(np.array(ids, np.uint32))
    assert token_files.decompress(data).tolist() == ids
    if ids:
        with pytest.raises(ValueError):
            token_files.decompress(data[:8] + bytes([data[8] ^ 1]) + data[9:])


def test_packing_fills_sequences_without_gaps(docs, tokenizer):
    packed = packing.packed_documents(docs, tokenizer).toPandas()
    assert packed.length.sum() == sum(len(tokens.Encoder(tokenizer)._whole([r.text or ""])[0]) + 1 for r in docs.collect())
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 4096 and (group.offset == group.length.cumsum() - group.length).all()


def test_best_fit_respects_every_limit():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    sequence, _ = packing.best_fit(lengths, packing.Limits(tokens=100, documents=4, attention=5000))
    for s in set(sequence):
        mine = lengths[sequence == s]
        assert mine.sum() <= 100 and len(mine) <= 4 and (mine**2).sum() <= 5000


def test_pipeline_sequences_keep_all_limits(spark, docs, tokenizer):
    short = spark.createDataFrame([(100 + i, "one") for i in range(200)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(short)
    packed = corpus_pipeline.pack_sequences(spark, texts, "").toPandas()
    assert packed.length.sum() == sum(len(tokens.Encoder(tokenizer)._whole([r.text or ""])[0]) + 1 for r in texts.collect())
    for _, group in packed.groupby("sequence_id"):
        assert group.length.sum() <= 4096 and len(group) <= 32 and (group.length**2).sum() <= 4096**2 // 2


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_linked_documents_match_brute_force(spark, n, percent):
    rng = np.random.default_rng(n)
    base = [[f"w{x}" for x in rng.integers(0, 400, 150)] for _ in range(12)]
    texts = [*TEXTS]
    for i in range(150):
        text = list(base[i % 12])
        for at in rng.integers(0, len(text), i % 5):
            text[at] = f"new{i}"
        texts.append(" ".join(text))
    low = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)]
    sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if (w := low(t)) else set() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = jaccard.linked_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), n, percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_rows_without_id_link_others(spark):
    word = [f"w{i}" for i in range(130)]
    text = lambda a: " ".join(word[a:a + 100])
    # Neighbours share over 80 percent of their n-grams, the first and the last do not.
    rows = [(1, text(0)), (None, text(9)), (2, text(18)), (None, "a text of its own with a few words")]
    found = jaccard.linked_documents(spark.createDataFrame(rows, "id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, 96, 1), (None, 96, 1), (2, 96, 1), (None, 5, None)])


def test_one_of_each_keeps_unlinked_rows_whole(docs):
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    # Two texts without words, a null, and one each of the rest; all copies of the prose are one.
    assert Counter(r.text for r in kept.collect())[PROSE] == 1


def test_repeated_lines(spark):
    rows = [(2, f"own line of the second one\n{PROSE}\nend"), (1, f"{PROSE}\n  {PROSE.upper()}"), (None, PROSE), (3, None), (4, ""), (5, "own words here and more\n")]
    found = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    n = len(PROSE)
    assert found[1] == (PROSE + "\n", [(n + 1, 2 * n + 3)])
    assert found[2] == ("own line of the second one\nend", [(27, 28 + n)])
    assert found[None] == ("", [(0, n)]) and found[3] == (None, []) and found[4] == ("", []) and found[5] == (rows[5][1], [])


def test_repeated_sentences_go_from_lines_that_differ(spark):
    shared = "The same five words here. "
    rows = [(1, f"First of all lines is this. {shared}Yes."), (2, f"Here a line of another kind. {shared.upper()}\nNo. {shared}It goes on in its own way."),
            (3, f"First of all lines is this. {shared}Yes.\nthe end"), (4, f"{shared}{shared}\nthe end")]
    found = {r.doc_id: (r.text, [rows[r.doc_id - 1][1][a:b] for a, b in r.removed]) for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (rows[0][1], [])
    assert found[2] == ("Here a line of another kind. \nNo. It goes on in its own way.", [shared.upper(), shared])
    assert found[3] == ("the end", [rows[2][1][:-7]]) and found[4] == ("the end", [shared * 2 + "\n"])


def test_personal_data_matches_plain_patterns():
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("+41- .()@ab"), rng.integers(0, 60))) for _ in range(5000)] + [t or "" for t in TEXTS]
    for text in texts:
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        expected += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and pii._luhn(digits(m))]
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == expected
    # A made-up credential.
    assert pii.redact_text("password=abc12345 a@b.org.") == "password=<ACCOUNT> <EMAIL>."


def test_long_tokens_and_spaced_ibans_are_masked():
    # Made-up credentials and the usual sample IBANs.
    token = "a1B2" * 20
    assert pii.redact_text(f"token = {token}, next") == "token = <ACCOUNT>, next"
    for iban in ("DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "DE89 37040044 0532013000", "DE89370400440532013000"):
        assert [s for s in pii.find_spans(f"IBAN: {iban} and more") if s[0] == "account"] == [("account", 6, 6 + len(iban))]
    assert not [s for s in pii.find_spans("iban DE88 3704 0044 0532 0130 00") if s[0] == "account"]
    assert pii.redact_text("token: password: abc12345") == "token: password: <ACCOUNT>"
    assert pii.find_spans("token" * 200_000) == []


def test_text_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = {r.doc_id: r for r in quality_model.text_quality(spark, folder).collect()}
    held = [(scores[r.doc_id], r.quality) for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(held) > 40 and all(s.held_out for s, _ in held)
    assert np.mean([s.predicted == q for s, q in held]) > 0.93


def test_quality_without_labels_keeps_everything(docs, spark):
    kept = quality_model.good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns and kept.count() == docs.count()
