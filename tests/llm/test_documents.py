"""Document operators against plain Python on small tables with odd rows."""

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import decontamination, near_duplicates, personal_data, quality, repeated_passages, token_counts, token_shards, unigram
from crashlens.llm.queries import tokenizer_file

COLUMNS = "doc_id long, text string, id string, n_words int, score double, component string"  # the last four clash with inner names


def made_up_texts() -> list[str | None]:
    """Invented texts: near and exact copies, shared passages, personal data that belongs to nobody."""
    draw = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ré", "st", "un") for b in ("n", "tor", "va", "x", "")]
    fresh = lambda n: [draw.choice(words) + draw.choice(("", "", ",", ".")) for _ in range(n)]
    passage, base = fresh(60), fresh(120)
    texts = [" ".join(fresh(draw.randint(1, 200))) for _ in range(30)]
    texts += [" ".join(base)] * 3 + [" ".join(base[:k] + fresh(1) + base[k + 1 :]) for k in range(0, 120, 9)]
    texts += [" ".join(fresh(20) + passage + fresh(15)) for _ in range(6)]
    texts += [None, "", " ", "one", "One", "one two three", "\n\t", "x" * 50_000, "ab " * 20_000, "a  b\u00a0 c \u2003d", "<|endoftext|> end", "🎉\x00▁ é"]
    texts += ["mail a.b@c.example, 1.2.3.4 or 256.1.1.1", "4111 1111 1111 1111 and 4111 1111 1111 1112", "+1 (407) 555-7710 call", "_x@y.zz_x@y.zz"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, None, None) for k, t in texts.items()], COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_many_distinct_words_are_split_in_little_memory():
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(130_000))  # made up for the test
    model = unigram.UnigramModel(tokenizer_file("piece_bpe_32k.model"))
    tracemalloc.start()
    ids, n = model.encode(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.decode(ids, n) == [text.encode()] and peak < 100 * len(text)


def test_token_counts_equal_the_library(docs, no_docs, texts):
    file = tokenizer_file("byte_bpe_50k.json").decode()
    library, got = Tokenizer.from_str(file), by_id(token_counts.count_tokens(docs, file))
    for k, t in texts.items():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert tuple(got[k]) == (k, len((t or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(no_docs, file).count() == 0


def test_token_shards_give_back_all_ids(spark, docs, no_docs, texts, tmp_path):
    file, path = tokenizer_file("byte_bpe_50k.json").decode(), str(tmp_path / "shards")
    token_shards.write_shards(docs, path, file, end_id=2)
    library, got, start, places = Tokenizer.from_str(file), by_id(token_shards.read_documents(spark, path)), 0, []
    for k, t in texts.items():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert tuple(got[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        places += [(k, i) for i, x in enumerate(ids) if x == 11]
    assert sorted(map(tuple, token_shards.find_token(spark, path, 11).collect())) == places
    token_shards.write_shards(no_docs, path, file, end_id=2)
    assert token_shards.read_documents(spark, path).count() == 0


def test_pieces_score_best_and_decode_to_the_text(docs, no_docs, texts):
    file = tokenizer_file("piece_bpe_32k.model")
    model, got = unigram.UnigramModel(file), by_id(unigram.encode_pieces(docs, file))
    library = sentencepiece.SentencePieceProcessor(model_proto=file)
    for k, t in texts.items():
        assert got[k]["round_trip"] and got[k]["n_pieces"] == len(got[k]["piece_ids"])
        if t and len(t) < 300 and "▁" not in t:
            assert library.decode(got[k]["piece_ids"]) == t
            assert sum(model.scores[got[k]["piece_ids"]]) == pytest.approx(best_score(model, library, t))
    assert unigram.encode_pieces(no_docs, file).count() == 0


def best_score(model, library, text):
    """The score of the best split, without trie or words; bytes of bare characters count nothing."""
    text, best = "▁" + text.replace(" ", "▁"), {0: (0.0, 0.0)}
    for i in range(len(text)):
        spans = [(i + n, library.piece_to_id(text[i : i + n])) for n in range(1, 17) if i + n <= len(text)]
        known = [(j, model.scores[p], 0.0) for j, p in spans if p]
        if not any(j == i + 1 for j, *_ in known):
            known.append((i + 1, 0.0, model.unknown))
        for j, score, bare in known:
            best[j] = max(best.get(j, (-1e9, 0.0)), (best[i][0] + score, best[i][1] + bare), key=sum)
    return best[len(text)][0]


def test_passages_of_test_items(spark, docs, no_docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {k: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t in texts.items()}
    items = {1: " ".join(texts[3].split()[5:40]), 2: "one", 3: " ".join(texts[46].split()[:70]), 4: None, 5: "", 6: "two three"}
    windows = defaultdict(set)
    for k, t in items.items():
        w = word.findall(t or "")
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(str(k))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for max_words in (300_000, 40):  # in one pass and in several
        got = by_id(decontamination.find_passages(docs, benchmark, max_words=max_words))
        for k, w in words.items():
            hits = [(i, len(x), n) for x, n in windows.items() for i in range(len(w) - len(x) + 1) if tuple(w[i : i + len(x)]) == x]
            runs = got[k]["runs"]
            assert {i for a, b in zip(runs[::2], runs[1::2], strict=True) for i in range(a, b)} == {j for i, n, _ in hits for j in range(i, i + n)}
            assert got[k]["items"] == sorted({x for *_, n in hits for x in n}) and got[k]["n_words"] == len(w)
    left = by_id(decontamination.remove_passages(docs, benchmark))
    assert 46 not in left and left[3]["text"].split()[:5] == texts[3].split()[:5] and left[0]["text"] == texts[0]
    assert decontamination.find_passages(no_docs, benchmark).count() == 0 and decontamination.remove_passages(docs, benchmark.limit(0)).count() == len(texts)


def test_passages_are_removed_alike_in_one_pass_and_in_several(spark):
    words = [f"w{k}" for k in range(100)]
    part = lambda a, b: " ".join(words[a:b])
    items = [part(10, 25), part(20, 32), part(60, 80), " ".join(["x"] * 5 + ["y"] * 5)]
    texts = {
        1: (part(0, 100), part(0, 10) + "  " + part(32, 60) + "  " + part(80, 100)),  # the second item overlaps the first
        2: (part(10, 32) + " " + part(60, 80) + " z" * 36, None),  # more than half, but not by any one item
        3: ("x " * 5 + part(10, 25) + " y" * 5 + " z" * 20, "x " * 5 + " y" * 5 + " z" * 20),  # the cut joins the words of an item
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string").coalesce(1)
    for max_words in (300_000, 1):
        left = {k: r["text"].split() for k, r in by_id(decontamination.remove_passages(docs, benchmark, max_words=max_words)).items()}
        assert left == {k: t.split() for k, (_, t) in texts.items() if t}


def test_near_duplicates_equal_comparing_all_pairs(docs, no_docs, texts):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = by_id(near_duplicates.group_near_duplicates(docs.unionByName(docs.limit(3))))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in got.items()} == {k: (len(sets[k]), least[k]) for k in sets}
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values())) and kept.columns == docs.columns
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_repeated_passages_equal_looking_at_all_windows(docs, no_docs, texts):
    words, first = {k: (t or "").encode().split() for k, t in texts.items()}, {}
    for k, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    got = by_id(repeated_passages.remove_repeated_passages(docs))
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k for j in range(i, i + 50)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert tuple(got[k]) == (k, len(w), len(gone), kept)
    assert sum(r["n_removed"] for r in got.values()) > 500
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_personal_data_equals_plain_patterns(docs, no_docs, texts):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda n: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: max(map(int, m.split("."))) < 256),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    got = by_id(personal_data.find_personal_data(docs))
    for k, t in texts.items():
        if not t or len(t) < 10_000:
            expected = [(kind, m.start(), m.end()) for kind, (p, ok) in kinds.items() for m in re.finditer(p, t or "") if ok(m[0])]
            assert [(s["kind"], s["start"], s["end"]) for s in got[k]["_base"] or []] == expected
            assert set(expected) <= {tuple(s) for s in got[k]["_spans"]}
    clean = by_id(personal_data.redact(docs))
    at = next(k for k, t in texts.items() if t and t.startswith("mail"))
    assert clean[at]["text"] == "mail <email>, <ip> or 256.1.1.1" and clean[0]["text"] == texts[0] and clean[at]["id"] == "x"
    assert personal_data.redact(no_docs).count() == 0


def test_secrets_of_any_length_are_redacted(spark):
    draw = random.Random(5)
    key = lambda n: "".join(draw.choice("0123abcdef") for _ in range(n))  # made up for the test, opens nothing
    sizes = [40] * 30 + [200, 201, 3000]
    rows = [f"token: {key(n)} end" for n in sizes] + ["see the-long-name-of-some-page-here end"] * 30
    left = by_id(personal_data.redact(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")))
    assert [left[k]["text"] for k in range(len(rows))] == ["token: <secret> end"] * len(sizes) + rows[len(sizes) :]


def test_quality_is_learned_without_bad_examples(spark, no_docs):
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("aeiourstln") for _ in range(draw.randint(2, 9)))
    good = [" ".join(word() for _ in range(draw.randint(30, 90))) + "." for _ in range(500)]
    bad = [" ".join(word().upper() + "!!" for _ in range(draw.randint(30, 90))) for _ in range(120)]
    docs = spark.createDataFrame([*enumerate(good + bad), (999, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(250)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = by_id(quality.score(docs, model))
    right = [got[k]["score"] >= 0.7 for k in range(250, 500)] + [got[k]["score"] < 0.7 for k in range(500, 620)]
    assert np.mean(right) > 0.97
    assert {r["doc_id"] for r in quality.keep_good(docs, model).collect()} >= {k for k in range(500) if got[k]["score"] >= 0.5}
    assert quality.train(docs, labels.limit(0)) is None and quality.score(docs, None).agg(F.max("score")).first()[0] == 0.5
    assert quality.score(no_docs, model).count() == 0


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_class_prior_is_estimated_from_good_rows_only(share):
    draw = np.random.default_rng(5)
    good, bad = draw.normal(0, 1, (6000, 3)), draw.normal(2.5, 1, (3000, 3))
    mixed = np.concatenate([good[3000 : 3000 + int(3000 * share)], bad[: int(3000 * (1 - share))]])
    assert abs(quality.estimate_prior(good[:3000], draw.permutation(mixed)) - share) < 0.08
    assert quality.estimate_prior(good[:1], mixed) == 0.5


def test_different_texts_with_one_id_are_different_documents(spark):
    draw = random.Random(8)
    long = [" ".join(draw.choice("abcdefgh") * draw.randint(1, 9) for _ in range(80)) for _ in range(4)]
    rows = [(1, long[0]), (1, long[1]), (1, long[1]), (1, None), (2, long[1] + " end"), (3, long[2]), (3, long[3]), (4, long[3]), (None, long[0]), (None, long[0])]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, _key string, column0 int").repartition(3)
    kept = near_duplicates.keep_one_of_each(docs)
    texts = Counter((r["doc_id"] is None, (r["text"] or "").removesuffix(" end")) for r in kept.collect())
    assert kept.columns == docs.columns and texts == Counter([*((False, t) for t in ("", *long)), (True, long[0]), (True, long[0])])


def test_redaction_keeps_columns_with_inner_names(spark):
    docs = spark.createDataFrame([(1, "a@b.example", "x", "y", "z"), (2, None, "x", "y", "z"), (3, "", "x", "y", "z")], "doc_id long, text string, _email string, _base string, _spans string")
    got = personal_data.redact(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "<email>", "x", "y", "z"), (2, None, "x", "y", "z"), (3, "", "x", "y", "z")]
