"""Language, personal data, tokens, pieces and source mix, on small rows made up by the tests."""

import random
import re
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm.language_id import document_languages, fit_language_model, predict_language
from tierline.llm.personal_data import find_personal_data, find_spans, luhn
from tierline.llm.sentencepiece_codec import (
    Merges,
    decode_documents,
    encode_documents,
    encode_units,
    merge_long,
    packed,
    read_model,
    read_vocabulary,
    spelled,
)
from tierline.llm.source_mix import mix_sources
from tierline.llm.token_counts import PairTransducer, count_tokens

DOC = "doc_id long, text string"


def noise(alphabet, number, longest, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice(alphabet) for _ in range(r.randint(0, longest))) for _ in range(number)]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", None), (5, "", "de")]
    docs = spark.createDataFrame(rows, DOC + ", lang string")
    found = predict_language(docs, fit_language_model(docs, "doc_id", "text", "lang")).orderBy("doc_id").collect()
    assert [x.lang_pred for x in found] == ["en", "de", "und", "und", "und"]
    empty = predict_language(docs, fit_language_model(docs.limit(0), "doc_id", "text", "lang"))
    assert {x.lang_pred for x in empty.collect()} == {"und"}


def test_language_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "some words", "en", 3, 4)], "doc_id long, text string, lang string, _language int, Found int")
    got = predict_language(docs, fit_language_model(docs, "doc_id", "text", "lang"))
    assert tuple(got.first())[:6] == (1, "some words", "en", 3, 4, "en")
    assert got.columns == [*docs.columns, "lang_pred", "score"]
    assert predict_language(docs.limit(0), fit_language_model(docs, "doc_id", "text", "lang")).count() == 0


def test_base_spans_equal_plain_patterns():
    def plain(text):
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
            yield "email", *m.span()
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(p) <= 255 for p in m[0].split(".")):
                yield "ip", *m.span()
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                yield "card", *m.span()
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                yield "phone", *m.span()

    for text in noise("ab.@-1%é ", 4000, 30) + noise("12345.+ -(", 4000, 40) + noise("0123. ", 4000, 20):
        assert [s[:3] for s in find_spans(text) if s.kind in ("email", "ip", "card", "phone")] == list(plain(text))


def test_scored_spans(spark):
    # Made-up account and phone numbers.
    texts = ["iban GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", "call 0301 234 5678", "part 0301 234 5678", None]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOC)).orderBy("doc_id").collect()
    assert [[s.kind for s in x.pii] for x in found] == [["iban"], [], ["local_phone"], [], []]


def test_account_numbers_end_at_their_length(spark):
    # Made-up texts around the usual sample numbers.
    first, second = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    texts = [f"{first} BIC: x", f"{first} 2024", f"AB12 {first} {second} EUR", f"{first}1", f"{first.replace(' ', '')} BIC"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOC)).orderBy("doc_id").collect()
    spans = [[t[s.start : s.end] for s in x.pii if s.kind == "iban"] for t, x in zip(texts, found)]
    assert spans == [[first], [first], [first, second], [], [first.replace(" ", "")]]


def test_token_counts_equal_the_library(spark):
    definition = read_model("word_bpe_49k.json").decode()
    library, own = Tokenizer.from_str(definition), PairTransducer(definition)
    texts = noise("abcdeinthé'sßΣΑİ 12½²\x1c\x85\xa0 !?<|endoftext|>日本語😀", 3000, 60)
    texts += ["a" * 100_000, "ab" * 900 + "<|endoftext|>x", "it's we'LL don't", "x" * 65_536 + " " + "y" * 70_000, ""]
    assert [own.count(t.encode()) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(1, "two words"), (2, None)], DOC)
    assert [x.n_tokens for x in count_tokens(docs, definition).orderBy("doc_id").collect()] == [2, 0]


def test_pieces_equal_the_library_and_decode(spark):
    model = read_model("piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model), read_vocabulary(model)
    texts = [*noise("abcdeinthé'sßΑ  1\n\t日本語😀", 1500, 40), "a" * 5000, " " * 500, None]
    docs = decode_documents(encode_documents(spark.createDataFrame(list(enumerate(texts)), DOC), model), model)
    for row in docs.collect():
        assert row.piece_ids == library.encode(row.text or "") and row.decoded == (row.text or "")
    units = sorted({"▁" + u for u in noise("thenigar", 300, 12)})
    encoded = dict(zip(units, Merges(vocabulary).encode(units)))
    for unit, ids in encoded.items():
        assert ids == packed(vocabulary, merge_long(vocabulary.ranks, list(unit)))
    folded = encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), vocabulary).collect()
    assert len(folded) == len(units)
    for row in folded:
        ids = [i for piece in row.pieces for i in spelled(vocabulary, piece)]
        assert ids == np.frombuffer(encoded[row.unit], "<i4").tolist()


def test_mix_reaches_targets(spark):
    r = random.Random(5)
    sources = [None, "a", "b", "c", "é"]
    rows = [(i, "w " * r.randint(1, 60), r.choice([*sources, *["a"] * 6])) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "", "empty")], DOC + ", source string")
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len(text) // 2
    weight = {"a": 1, "b": 2, "c": 3, "empty": 1, "é": 2, None: 3}
    target, full = {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        share = left / sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * size[s] if s in full else w * share for s, w in weight.items()}
        above = {s for s in weight if target[s] > 3 * size[s]}
        if not above:
            break
        full |= above
    mixed = mix_sources(docs).collect()
    source = {row[0]: row[2] for row in rows} | {5000: "a", 5001: "empty"}
    taken = defaultdict(int)
    for x in mixed:
        assert 0 <= x.taken <= 3 * x.size and abs(x.target - target[source[x.doc_id]]) < 1e-6
        taken[source[x.doc_id]] += x.taken
    assert len(mixed) == len(source) and all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 60 for s in weight)
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(7)).collect())
    assert mix_sources(docs.limit(0)).isEmpty()
