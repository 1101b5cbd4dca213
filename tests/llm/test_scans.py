import base64
import json
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loupe.llm import bpe, decontamination, language, licenses, secrets, topk, toxicity
from tests.llm.rows import LINE, ODD, documents


def test_languages_of_held_out_texts(spark):
    known = {"en": "the cat and the dog went with that thing to the house ", "de": "der hund und die katze sind nicht in das haus gegangen "}
    rows = [(text * (i + 1), name) for name, text in known.items() for i in range(4)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    docs = documents(spark, ["the thing that went with the cat", "die katze und der hund", *ODD])
    found = [r["found"] for r in docs.select(language.language_of(F.col("text"), model).alias("found")).collect()]
    assert [f["lang_pred"] for f in found[:2]] == ["en", "de"]
    assert [(f["lang_pred"], f["score"]) for f in found[2:6]] == [("und", 0.0)] * 4
    assert all(0 <= f["score"] <= 1 for f in found)


def test_rare_languages_stay_in_a_sample(spark):
    rows = [(f"the cat number {i} went to the house", "en") for i in range(3000)] + [("der hund und die katze", "de")] + [("le chat", "fr")] * 500
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_rows=200)
    assert model.languages == ("de", "en", "fr")


def test_texts_without_any_known_language(spark):
    import corpus_pipeline

    for texts, kept in ((ODD, {5, 6, 7, 8, 9, 10}), ([], set())):
        docs = documents(spark, texts)
        model = language.fit_languages(docs)
        found = docs.select(language.language_of(F.col("text"), model).alias("found")).collect()
        assert [(r["found"]["lang_pred"], r["found"]["score"]) for r in found] == [("und", 0.0)] * len(texts)
        assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == kept


def test_each_text_is_judged_once_for_a_filter_and_a_column(spark, capsys):
    import corpus_pipeline

    docs = spark.createDataFrame([("the cat", "en"), ("der hund", None)], "text string, lang string")
    corpus_pipeline.keep_known_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_toxicity_learns_words_and_scores_odd_rows(spark):
    # "grumblefish" is made up for the test as an insult
    texts = [f"a plain text number {i}" + (" you grumblefish" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i + 1, int(i % 4 == 0), None) for i in range(400)] + [(None, 1, ""), (5, None, "")], "doc_id long, toxic int, text string")
    model = toxicity.fit_toxicity(documents(spark, texts), labels, l1=0.5)
    docs = documents(spark, ["what a grumblefish", "what a day", *ODD])
    scores = [r["s"] for r in docs.select(toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)


def test_a_sample_keeps_all_rows_of_a_rare_label(spark):
    # "grumblefish" is made up for the test as an insult
    texts = [f"text {i} says" + (f" grumblefish {i}" if i % 100 == 0 else " good day") for i in range(5000)]
    labels = spark.createDataFrame([(i + 1, int(i % 100 == 0)) for i in range(5000)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    sample, excess = toxicity._sampled(docs, labels, "doc_id", "text", "toxic", 400, 10**9)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts[1.0] == 50 and 120 < counts[0.0] < 280
    assert 2.5 < excess < 4.0
    model = toxicity.fit_toxicity(docs.limit(0), labels)
    assert [r["s"] for r in documents(spark, ["x"]).select(toxicity.toxicity_of(F.col("text"), model).alias("s")).collect()] == [0.5]


def test_tokens_equal_the_tokenizers_library(spark):
    path = bpe.default_tokenizer()
    own = Tokenizer.from_file(path)
    texts = [*ODD, "It's <|endoftext|> don't 'LL 12½ ＡＢＣ ﬁ é", "aaaaaaaaaaaa hahahahah", "\x1c\x85​"]
    rows = documents(spark, texts).select(bpe.encoded(F.col("text"), bpe.read_tokenizer(path)).alias("found")).collect()
    for text, row in zip(texts, rows, strict=True):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert row["found"]["tokens"] == ids
        assert row["found"]["decoded"] == own.decode(ids, skip_special_tokens=False)


def test_only_words_of_the_benchmark_are_hashed():
    hashes = decontamination.word_hashes([("i", "Two wörds"), ("j", "two")])
    assert set(hashes) == {b"two", "wörds".encode()}
    assert decontamination.hashed(decontamination.words_of("TWO other_WöRDS, Two"), hashes).astype(bool).tolist() == [True, False, True, True]


def test_decontamination_finds_whole_windows_only(spark, monkeypatch):
    items = spark.createDataFrame([("a", LINE), ("b", "tiny item"), ("c", None), (None, "x"), ("d", "!")], "item_id string, text string")
    docs = documents(spark, ["Zero " + LINE.upper(), LINE[: LINE.index("ten")], "a tiny, item here", *ODD])
    for block in (16_000_000, 5):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = {r["row"]["doc_id"]: r["leaks"] for r in decontamination.find_leaks(docs, items).collect()}
        assert (found[1]["items"], found[1]["hit"]) == (["a"], list(range(1, 13)))
        assert found[2]["items"] == [] and (found[3]["items"], found[3]["hit"]) == (["b"], [1, 2])
        assert found[4]["n_words"] == 0 and len(found[13]["hit"]) == 600
    assert decontamination.find_leaks(documents(spark, []), items).count() == 0


def test_license_finds_and_what_covers_them(spark):
    texts = ["Under CC-BY-SA 4.0. ALL RIGHTS reserved", "the GNU General Public License, version 3", *ODD]
    rows = documents(spark, texts).select(licenses.licenses_of(F.col("text")).alias("f")).collect()
    finds = [[(f["label"], f["start"], f["end"], f["covered"]) for f in r["f"]["finds"]] for r in rows]
    assert finds[0] == [("cc-by-sa-4.0", 1, 6, False), ("cc-by-sa", 1, 4, True), ("cc-by", 1, 3, True), ("reserved", 6, 9, False)]
    assert ("gpl-3.0", 1, 7, False) in finds[1] and ("gpl", 2, 5, True) in finds[1]
    assert not any(finds[2:]) and rows[2]["f"]["n_words"] == 0


def _der(tag, value):
    size = len(value)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + value


def test_secrets_are_confirmed_by_their_structure():
    # all credentials here are made up for the test
    key = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([i]) * 60) for i in range(1, 9)))
    body = base64.encodebytes(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    text = f"é\n{body}-- Password: 'abc123' token=ab {header}.e30.c2ln AKIA{'A1' * 8} {'0f' * 12}"
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)]
    assert [k for k, _ in found] == ["private_key", "assign", "signed_token", "access", "hex"]
    assert base64.b64decode(found[0][1]) == key and found[1][1] == "Password: 'abc123"
    assert secrets.find_secrets(body[:200]) == [] and secrets.find_secrets(None) == []
    assert secrets.find_secrets("eyJhYmMiOjF9Cg.e30.c2ln") == []


def test_private_keys_in_json_and_indented():
    # the key is made up for the test
    key = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([i]) * 60) for i in range(1, 9)))
    pem = "-----BEGIN RSA PRIVATE KEY-----\n" + base64.encodebytes(key).decode() + "-----END RSA PRIVATE KEY-----\n"
    body = pem.split("-----")[2].strip()
    for text, gap in ((json.dumps({"key": pem}), "\\n"), (json.dumps(json.dumps(pem)), "\\\\n"), ("key: |\n    " + pem.replace("\n", "\n    "), "\n    ")):
        assert [(kind, text[a:b]) for kind, a, b in secrets.find_secrets(text)] == [("private_key", body.replace("\n", gap))]


def test_dsa_and_encrypted_keys():
    # all keys are made up for the test
    dsa = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([i]) * 40) for i in range(1, 6)))

    def encrypted(name):
        return _der(0x30, _der(0x30, _der(6, bytes.fromhex(name)) + _der(0x30, _der(4, b"salt" * 2))) + _der(4, b"\7" * 80))

    for key in (dsa, encrypted("2a864886f70d01050d"), encrypted("2a864886f70d010c0103")):
        assert [kind for kind, _, _ in secrets.find_secrets(f"x {base64.b64encode(key).decode()} y")] == ["private_key"]
        assert secrets.find_secrets(key.hex().upper())[0][0] == "private_key"
    # a digest has the same shape, but names no encryption; seven numbers are no key
    others = [encrypted("608648016503040201"), _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([i]) * 40) for i in range(1, 7)))]
    assert all(secrets.find_secrets(base64.b64encode(data).decode()) == [] for data in others)


def test_arcs_are_dropped_at_their_limit(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_ARCS", 3)
    merges = [("a", "b"), ("ab", "c"), ("c", "a"), ("b", "b")]
    tokens = ["a", "b", "c", "b</w>", *(a + b for a, b in merges)]
    few = bpe.MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    assert [few.labels[t] for t in few.encode("abcabbcacab")] == ["abc", "ab", "b", "ca", "ca", "b</w>"]
    assert len(few.arcs) <= 3


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(0, 0.2, (300, 8))]
    rows = [*enumerate([*vectors, vectors[0], vectors[0]]), (900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (0, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()
    whole = np.floor(np.array([*vectors, vectors[0], vectors[0]]) * 256).astype(int)
    expected = {}
    for query in range(0, 302, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(302), -scores)).tolist() if i != query][:5]
        expected |= {(query, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == expected
    assert topk.top_k(table.where("vec_id < 0"), F.lit(True), 5).count() == 0


def test_a_search_stops_before_the_last_segment():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(0, 40, (2000, 32))).astype(int)
    index = topk.ImpactIndex(vectors)
    found = index.search(vectors[:50], 6)
    assert np.mean([read < len(index.segments) for _, _, read in found]) > 0.9
    for query, (members, scores, _) in enumerate(found):
        every = vectors @ vectors[query]
        assert set(np.flatnonzero(every >= np.sort(every)[-6])) <= set(members.tolist()) and (scores == every[members]).all()
    same = topk.ImpactIndex(np.zeros((5, 3), int)).search(np.zeros((1, 3), int), 2)
    assert same[0][0].tolist() == [0, 1, 2, 3, 4]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    docs = documents(spark, [*ODD, "the last of these texts"]).withColumn("lang", F.lit("en"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert after.columns == docs.columns
        docs = after.cache()
    assert {r["doc_id"] for r in docs.collect()} >= {5, 6, 7, 11}
