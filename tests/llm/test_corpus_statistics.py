"""Mixing, token alignment and collocations against plain-Python versions, on made-up documents."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.llm import alignment, byte_pairs, mixing, phrases, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words():
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def test_mixture_meets_targets_exactly(spark):
    rows = [(i, "big" if i % 3 else ["s1", "s2", "s3", None][i % 4], "w " * (i * 7 % 50)) for i in range(600)]
    rows += [(5000, "tiny", "one two"), (5001, "empty", None), (5001, "empty", ""), (None, "big", "a b c"), (None, "big", "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("weight", F.lit("clash"))
    weights = spark.createDataFrame([("big", 1), ("s1", 5), ("s2", 2), ("s3", 1), (None, 2), ("tiny", 5), ("empty", 1)], "source string, weight int")
    mixed = mixing.mix_sources(docs, weights, _words()).collect()
    assert len(mixed) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        assert r.size >= 0 and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert sizes == {r.source: r.source_size for r in mixed}
    # Share the total by weight, again and again, until no source is above three times its size.
    weight = {r.source: r.weight for r in weights.collect()}
    full, want = set(), {}
    while len(full) < len(weight):
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * w / sum(weight[t] for t in weight if t not in full) for s, w in weight.items()}
        over = {s for s in weight if s not in full and want[s] >= 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert targets == pytest.approx(want) and "tiny" in full and "big" not in full
    assert all(taken[s] == round(want[s]) for s in want)
    again = mixing.mix_sources(docs.repartition(7), weights, _words()).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix_sources(docs, weights, _words()).count() == 0
    empty = spark.createDataFrame([(1, "a", None)], docs.schema)
    assert [(r.target, r.taken) for r in mixing.mix_sources(empty, weights, _words()).collect()] == [(0.0, 0)]


@pytest.fixture
def tokenizer_files(tokenizers):
    ranks = byte_pairs.Ranks.read(f"{tokenizers}/byte_bpe_50k.tiktoken", queries.BYTE_PATTERN)
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as file:
        return ranks, file.read()


def test_alignment_matches_all_pairs(spark, odd_documents, tokenizers, tokenizer_files):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    extra = [(900, "an </s> <unk> and <|endoftext|> <0x41>"), (901, "naïve 😀 ﬁne"), (None, "one"), (902, "x" * 3000)]
    docs = odd_documents.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.withColumn("copies", F.lit("clash"))

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    def bytes_of(piece):
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()

    decoded = {i: token for token, i in tokenizer_files[0].tokens.items()}
    rows = []
    for r in docs.collect():
        text = r.text or ""
        a = [(i, decoded[i]) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes_of(second.id_to_piece(i))) for i in second.encode(text)]
        if not text or any(b"".join(d for _, d in t) != (" " + text).encode() for t in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        links = Counter()
        at = 0
        for i, start, end in a:
            while at < len(b) and b[at][2] <= start:
                at += 1
            k = at
            while k < len(b) and b[k][1] < end:
                links[i, b[k][0]] += 1
                k += 1
        groups, i, j = [], 0, 0
        for end in sorted({t[2] for t in a} & {t[2] for t in b}):
            parts = []
            for tokens, start in ((a, i), (b, j)):
                stop = next(k for k in range(start, len(tokens)) if tokens[k][2] == end) + 1
                parts.append((stop, ",".join(str(t[0]) for t in tokens[start:stop])))
            (i, left), (j, right) = parts
            groups.append(f"{left}|{right}")
        rows.append((r.doc_id, len(a), len(b), links, ";".join(groups), len(groups)))
    held = Counter(pair for r in rows for pair in r[3])
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    want = [(doc, na, nb, ng, sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in links.items()), groups) for doc, na, nb, links, groups, ng in rows]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for block in (alignment.BLOCK_PAIRS, 50):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(alignment, "BLOCK_PAIRS", block)
            got = alignment.align_tokenizers(docs, *tokenizer_files)
            assert sorted(map(str, map(tuple, got.select(names).collect()))) == sorted(map(str, want))


def test_alignment_of_nothing(spark, tokenizer_files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, *tokenizer_files).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], docs.schema)
    assert [(r.n_links, r.groups) for r in alignment.align_tokenizers(blank, *tokenizer_files).collect()] == [(0, "")] * 2


def _plain_collocations(rows, least, top):
    count, total = Counter(), Counter()
    for _, lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in count.items() if a >= least and len(p[1]) > 1}
    out = {}
    for (lang, words), a in candidates.items():
        inside = any(g == lang and len(w) > len(words) and 100 * b >= 80 * a
                     and any(w[i:i + len(words)] == words for i in range(len(w))) for (g, w), b in candidates.items())
        if not inside:
            cuts = [(2000000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, words[:k]], count[lang, words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, found in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)}


def test_collocations_match_plain_counts(spark):
    base = "New York is big, new york is old. The new car of new york; la la la la la\tfin\x1cé\r\nNEW YORK is"
    rows = [(i % 40, "en" if i % 3 else "fr", base.replace("big", f"big{i % 4}") + f" rare{i}") for i in range(90)]
    rows += [(1, "en", None), (None, "en", ""), (2, "en", "..."), (3, "de", "über alle maßen " * 3000), (4, "de", "kurz")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("phrase", F.lit("clash")).repartition(5)
    for top in (2000, 7):
        got = phrases.best_collocations(docs, F.col("lang"), least=30, top=top).collect()
        assert {tuple(r) for r in got} == _plain_collocations(rows, 30, top) and len(got) > 7


def test_equal_fingerprints_are_told_apart(monkeypatch):
    """Where all words have one hash, n-grams of different words still don't count as one."""
    texts = [f"a b c{i % 3} d. a b e".encode() for i in range(50)]
    monkeypatch.setattr(phrases.xxhash, "xxh3_64_intdigest", lambda data: 1)
    _, sizes, counts, text, place = phrases.fingerprints(texts, np.ones(50, np.uint64), 2)
    found = Counter()
    for n, c, t, p in zip(sizes, counts, text, place):
        found[b" ".join(phrases.tokens_of(texts[t])[p:p + n])] += int(c)
    pairs = [w[i:i + 2] for t in texts for piece in t.split(b". ") for w in [piece.split()] for i in range(len(w) - 1)]
    singles = [w for t in texts for w in t.replace(b".", b"").split()]
    assert found == Counter([b" ".join(p) for p in pairs]) + Counter(singles) + Counter([b""] * len(singles))


def test_finding_phrases_takes_little_memory():
    rng = np.random.default_rng(1)
    texts = [b" ".join(b"w%d" % i for i in rng.integers(0, 3000, 300)) for _ in range(300)]
    tracemalloc.start()
    try:
        found = phrases.fingerprints(texts, np.zeros(len(texts), np.uint64), 4)
        held, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 26 * len(found[0]) and peak < 80 * len(found[0])


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert phrases.best_collocations(docs, F.col("lang")).count() == 0
